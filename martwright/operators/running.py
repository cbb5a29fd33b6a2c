"""Skew-tolerant running sums, minimums and maximums per group.

A window sends each group to one task, which fails when one country, folder or reading holds a
third of the rows. Here, large groups are split into range slices at pseudorandomly sampled
boundaries. A window runs within each slice, and its result is combined with one summary row from
each of the group's other slices. The choice of boundaries does not affect the result, and the
rows are shuffled only once.

``row_number`` can be expressed as a running sum of 1. Given a struct that starts with the ordering
columns, ``lag`` is its maximum over preceding rows and ``lead`` its minimum over following rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from martwright.functions.frames import preceding_rows
from martwright.operators.columns import with_columns_computed_once
from martwright.workspace import materialize

_GROUP = "_group"
_SLICE = "_slice"
_IS_CUT = "_is_cut"
# Slices vary in size, so assigning several to each task balances the load.
_BOUNDARIES_PER_PARTITION = 8

# Aggregate type -> (function to aggregate rows, function to merge two partial results).
_AGGREGATE_FUNCTIONS = {
    "sum": (F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a group's strictly preceding, strictly following, or all rows.

    For an empty frame, the sum is zero and the minimum and maximum are null.
    """

    total: Literal["sum", "min", "max"]
    value: Column
    rows: Literal["before", "after", "all"]

    def aggregate(self, value: Column) -> Column:
        """Apply the aggregate function to ``value``."""
        return _AGGREGATE_FUNCTIONS[self.total][0](value)

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        """Merge a row's partial aggregates; ``across_slices`` is null if its group is unsplit."""
        if self.rows == "all":
            return coalesce(across_slices, within_slice)
        return _AGGREGATE_FUNCTIONS[self.total][1](within_slice, across_slices)

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Apply the aggregate as a standard window function."""
        window = Window.partitionBy(*keys)
        if self.rows != "all":
            # Spark recomputes an unbounded-following frame for every row; reversing the sort
            # order turns it into an expanding frame that is computed incrementally.
            direction = asc if self.rows == "before" else desc
            window = preceding_rows(window.orderBy(*map(direction, order_by)))
        return self.aggregate(value).over(window)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: RunningAggregate
) -> DataFrame:
    """Add one column per measure. ``order_by`` must uniquely identify each row within its group."""
    sliced_df = assign_range_slices(materialize(df, "running"), keys, order_by)
    within_slice = {
        name: measure.over(measure.value, [_GROUP, _SLICE], order_by)
        for name, measure in measures.items()
    }
    combined = {
        name: measure.combine(col(name), col("_across")[name])
        for name, measure in measures.items()
    }
    # Safe to broadcast: at most two rows per boundary, and the number of boundaries is capped.
    across_slices_df = broadcast(
        _aggregate_across_slices(sliced_df.filter(_IS_CUT), measures)
    )
    return (
        sliced_df.withColumns(within_slice)
        .join(across_slices_df, [_GROUP, _SLICE], "left")
        .withColumns(combined)
        .drop(_GROUP, _SLICE, _IS_CUT, "_across")
    )


def assign_range_slices(
    materialized_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the group key (``_group``), a split flag (``_is_cut``) and the slice index (``_slice``).

    The index counts the group's boundaries up to the row, using a binary search with no shuffle.
    """
    num_partitions = int(
        materialized_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    target_boundaries = _BOUNDARIES_PER_PARTITION * num_partitions
    max_boundaries = 2 * target_boundaries - 1
    stride = materialized_df.count() // target_boundaries + 1
    keyed_df = materialized_df.withColumn(_GROUP, struct(*keys))
    sort_key = struct(*order_by)
    hashed_df = keyed_df.select(
        xxhash64(*keys, *order_by).alias("lot"), _GROUP, sort_key.alias("place")
    )
    sampled_df = (
        hashed_df.filter(col("lot") % stride == 0)
        .orderBy(*hashed_df.columns)
        .limit(max_boundaries)
    )
    boundaries_df = sampled_df.groupBy(_GROUP).agg(
        sort_array(collect_list("place")).alias("_cuts")
    )
    sliced_df = keyed_df.join(broadcast(boundaries_df), _GROUP, "left").withColumn(
        _SLICE, lit(0)
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_slice = col(_SLICE) + (1 << bit)
        reaches_boundary = get("_cuts", candidate_slice - 1) <= sort_key
        # As plain columns, the steps would be inlined into one expression of exponential size.
        step_df = with_columns_computed_once(
            sliced_df,
            _next=when(reaches_boundary, candidate_slice).otherwise(col(_SLICE)),
        )
        sliced_df = step_df.drop(_SLICE).withColumnRenamed("_next", _SLICE)
    return sliced_df.withColumn(_IS_CUT, col("_cuts").isNotNull()).drop("_cuts")


def _aggregate_across_slices(
    sliced_df: DataFrame, measures: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute each measure across the slices of every split group, returning one row per slice."""
    partials_df = sliced_df.groupBy(_GROUP, _SLICE).agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    across_slices = (
        measure.over(col(name), [_GROUP], [_SLICE]).alias(name)
        for name, measure in measures.items()
    )
    return partials_df.select(_GROUP, _SLICE, struct(*across_slices).alias("_across"))
