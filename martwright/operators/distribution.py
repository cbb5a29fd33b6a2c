"""Exact ranks and percentiles within groups of any size.

Both come from a table of how often each value occurs. Rows are counted before they are shuffled,
and the counts are summed up in slices, so no group's rows or values meet in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from martwright.operators.running import RunningAggregate, with_running_aggregates
from martwright.workspace import materialize


def cumulative_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """One row per group and value, with its ``equal_rows``, ``lower_rows`` and ``group_rows``."""
    counts = df.groupBy(*keys, column).agg(count("*").alias("equal_rows"))
    return with_running_aggregates(
        counts,
        keys,
        [column],
        lower_rows=RunningAggregate("sum", col("equal_rows"), "before"),
        group_rows=RunningAggregate("sum", col("equal_rows"), "all"),
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percents: Sequence[int]
) -> DataFrame:
    """Per group, its ``row_count`` and one column such as ``p05`` for each percentage.

    A percentile is the lowest value with at least that share of the rows at or below it.
    """
    reached = (col("lower_rows") + col("equal_rows")) * 100
    percentiles = (
        F.min(when(reached >= col("group_rows") * share, col(column))).alias(
            f"p{share:02d}"
        )
        for share in percents
    )
    counts = cumulative_counts(df, keys, column)
    return counts.groupBy(*keys).agg(
        F.sum("equal_rows").alias("row_count"), *percentiles
    )


def with_rank(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add ``rank``, from 1 and shared by ties, and ``share_at_or_below`` within the group.

    Neither the keys nor the column may be null.
    """
    lower = col("lower_rows")
    ranks = cumulative_counts(df, keys, column).select(
        *keys,
        column,
        (lower + 1).alias("rank"),
        ((lower + col("equal_rows")) / col("group_rows")).alias("share_at_or_below"),
    )
    # Once its size is known, a short table of ranks is broadcast and the rows need no shuffle.
    ranked = df.join(materialize(ranks, "ranks"), [*keys, column], "left")
    return ranked.select(*df.columns, "rank", "share_at_or_below")
