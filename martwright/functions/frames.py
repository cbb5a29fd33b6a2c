"""Helpers for common window frames."""

from pyspark.sql import Window, WindowSpec


def preceding_rows(window: WindowSpec) -> WindowSpec:
    """Set the frame to all rows in the partition strictly before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def all_rows(window: WindowSpec) -> WindowSpec:
    """Set the frame to the entire partition.

    Preserving the ordering lets Spark evaluate all expressions over the window in one pass.
    """
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
