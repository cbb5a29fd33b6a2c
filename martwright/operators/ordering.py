"""Global sorting and row numbering without moving all rows to a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from martwright.functions.names import named
from martwright.workspace import checkpoint

# Number of low bits ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


def sort_by(df: DataFrame, column: str, tiebreak_cols: Sequence[str] = ()) -> DataFrame:
    """Sort all rows in ascending order by ``column``, then by ``tiebreak_cols``.

    Remaining ties are broken by source partition ID. This lets a range partition boundary fall
    between equal rows, so a heavily skewed value is spread across tasks.
    """
    sort_cols = [named(name) for name in (column, *tiebreak_cols)]
    partition_col = "_origin"
    return (
        df.withColumn(partition_col, spark_partition_id())
        .orderBy(*sort_cols, partition_col)
        .drop(partition_col)
    )


def number_rows(
    df: DataFrame, column: str, tiebreak_cols: Sequence[str] = ()
) -> DataFrame:
    """Sort with :func:`sort_by` and prepend a consecutive, 1-based ``row_no`` column.

    A row's number is its position in its partition plus the row counts of earlier partitions.
    Checkpointing freezes the partitions, so the counts stay valid when a task is retried.
    Only one count per partition is collected to the driver.
    """
    row_id = col("_place")
    sorted_df = sort_by(df, column, tiebreak_cols)
    indexed_df = checkpoint(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright(row_id, _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    first_row_no = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id
    ]
    row_no = first_row_no + row_id.bitwiseAND(2**_ROW_BITS - 1)
    return indexed_df.select(
        row_no.alias("row_no"), *(named(name) for name in df.columns)
    )
