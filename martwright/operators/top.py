"""Top-k selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
)

from martwright.workspace import materialize

# Column of the cutoffs DataFrame that holds the row count of the group's largest bucket.
MAX_BUCKET_SIZE_COL = "_fullest_bucket"


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered in ``row_no``.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default), Spark limits every
    group to ``k`` rows in each task before the shuffle, so a huge group costs no more than others.
    Each task still sorts its rows; use :func:`filter_by_cutoffs` first to shrink that sort.
    """
    row_no = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("row_no", row_no).filter(col("row_no") <= k)


def find_cutoffs(
    df: DataFrame,
    key: Column,
    value: Column,
    row_hash: Column,
    k: int,
    buckets_per_row: int = 4,
) -> DataFrame:
    """Compute an upper bound on each group's ``k`` lowest values without sorting its rows.

    A group's rows are assigned to ``k * buckets_per_row`` buckets by ``row_hash``. Each bucket's
    minimum comes from a different row, so at least ``k`` rows, and rarely many more, are at or
    below the ``k``-th lowest minimum. Groups with fewer than ``k`` non-empty buckets get no cutoff.
    """
    buckets_df = df.groupBy(
        key.alias("_group"), pmod(row_hash, lit(k * buckets_per_row))
    ).agg(F.min(value).alias("_lowest"), count("*").alias("_rows"))
    cutoffs_df = buckets_df.groupBy("_group").agg(
        get(sort_array(collect_list("_lowest")), k - 1).alias("_cutoff"),
        F.max("_rows").alias(MAX_BUCKET_SIZE_COL),
    )
    return materialize(cutoffs_df.filter(col("_cutoff").isNotNull()), "cutoffs")


def filter_by_cutoffs(
    df: DataFrame, key: Column, value: Column, cutoffs_df: DataFrame
) -> DataFrame:
    """Drop the rows whose value is above their group's cutoff."""
    exceeds_cutoff = key.eqNullSafe(col("_group")) & (value > col("_cutoff"))
    return df.join(cutoffs_df, exceeds_cutoff, "left_anti")
