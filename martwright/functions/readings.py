"""Validity checks for temperature readings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Exports write this value where a temperature was not measured.
MISSING_SENTINEL = -99


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return (value > -math.inf) & (value < math.inf)


def is_valid_reading(temperature: Column) -> Column:
    """Return true for finite, non-sentinel values. Supports Parquet predicate pushdown."""
    return is_finite(temperature) & (temperature != MISSING_SENTINEL)


def exceeds_threshold(difference: Column, threshold: float) -> Column:
    """Return true if a difference exceeds the threshold, ignoring floating-point error.

    ``45.2 - 15.2`` is slightly over 30, so the difference is rounded to six decimals. Rounding is
    slow, so it is skipped for the many differences that are clearly below the threshold.
    """
    return when(difference < threshold - 1e-6, False).otherwise(
        F.round(difference, 6) > threshold
    )
