"""Fixed-size stratified sampling that is deterministic for a given seed and row contents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType

from martwright.functions.names import named
from martwright.functions.numbers import array_sum
from martwright.operators.top import (
    MAX_BUCKET_SIZE_COL,
    find_cutoffs,
    top_k_per_group,
    filter_by_cutoffs,
)

# In a large group without heavy duplication, roughly one in this many rows is shuffled.
_BUCKETS_PER_ROW = 20


def sample_per_group(
    df: DataFrame, key: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` rows per group without replacement, or all rows of a smaller group.

    Each row gets an exponentially distributed score, and the lowest scores are selected. Scores
    come from a hash of the seed and the row's content, so row order and partitioning do not matter.
    Duplicates need independent scores despite hashing equally, so they are counted and their lowest
    scores are generated directly: a billion duplicates cost no more than ``sample_size`` of them.
    """
    columns = [named(name) for name in df.columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(lit(seed), *columns, *(column.isNull() for column in columns))
    group_key = named(key)
    one = lit(1)
    duplicate_count = col("_copies")
    # Duplicates only lower a row's minimum score, so cutoffs that ignore them remain valid.
    base_score = _exponential_increment(row_hash, one, one)
    cutoffs_df = find_cutoffs(
        df, group_key, base_score, row_hash, sample_size, _BUCKETS_PER_ROW
    )
    # Duplicates share a bucket, so bucket size bounds their count and prunes most rows early.
    candidates_df = filter_by_cutoffs(
        df, group_key, base_score / col(MAX_BUCKET_SIZE_COL), cutoffs_df
    )
    exploded_df = filter_by_cutoffs(
        _count_duplicates(candidates_df),
        group_key,
        base_score / duplicate_count,
        cutoffs_df,
    ).select(
        group_key.alias("key"),
        struct(*columns).alias("row"),
        row_hash.alias("content"),
        duplicate_count,
        explode(
            sequence(one, least(duplicate_count, lit(sample_size)).cast("int"))
        ).alias("turn"),
    )
    increments = transform(
        sequence(one, "turn"),
        lambda n: _exponential_increment(col("content"), duplicate_count, n),
    )
    scored_df = exploded_df.withColumn("wait", array_sum(increments))
    return top_k_per_group(scored_df, ["key"], ["wait", "row"], sample_size).select(
        "row.*"
    )


def _count_duplicates(df: DataFrame) -> DataFrame:
    """Return distinct rows with a ``_copies`` count. Unlike a plain groupBy, this preserves -0.0."""
    float_cols = [
        f.name for f in df.schema if isinstance(f.dataType, (FloatType, DoubleType))
    ]
    zero_cols = {name: f"_zero_{index}" for index, name in enumerate(float_cols)}
    zero_strings = (
        when(named(name) == 0, named(name).cast("string")).alias(zero_col)
        for name, zero_col in zero_cols.items()
    )
    counts_df = df.groupBy(*map(named, df.columns), *zero_strings).agg(
        count("*").alias("_copies")
    )
    restored_cols = {
        name: coalesce(col(zero_col).cast(df.schema[name].dataType), named(name))
        for name, zero_col in zero_cols.items()
    }
    return counts_df.withColumns(restored_cols).drop(*zero_cols.values())


def _exponential_increment(
    row_hash: Column, duplicate_count: Column, rank: Column
) -> Column:
    """Return the score increment between the duplicate at ``rank`` and the previous one.

    With m exponentially distributed scores remaining, the gap to the next lowest is exponential
    with rate m (Renyi's representation of order statistics).
    """
    uniform = (shiftrightunsigned(xxhash64(row_hash, rank), 11) + 1) / float(2**53)
    return -log(uniform) / (duplicate_count - rank + 1)
