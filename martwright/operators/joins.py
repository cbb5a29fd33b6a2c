"""Skew-tolerant joins that stay parallel when one key accounts for much of the table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Maximum number of 64-bit words in the Bloom filter, and bits set per key within a single word.
_FILTER_WORDS, _BITS_PER_KEY = 1 << 22, 3


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint Spark to use a sort-merge join for the next join of this DataFrame.

    Spark estimates table size from compressed Parquet file sizes, and could otherwise
    broadcast millions of readings to join them with a few thousand cities.
    """
    return df.hint("merge")


def prepare_for_skew_join(lookup_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to potentially skewed data on its grouping keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle. An aggregate is already partitioned by its keys and would not be
    shuffled again, so this forces a shuffle at the cost of moving one row per key.
    """
    return lookup_df.hint("rebalance")


def prefiltered_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join with a Bloom filter to avoid shuffling most unmatched rows; best for wide rows."""
    candidates_df, _ = split_by_candidate_keys(df, keys_df, key)
    return candidates_df.join(keys_df.select(key), key, "left_semi")


def split_by_candidate_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that cannot.

    The join key must have the same type on both sides. Keys are tested against a Bloom filter of
    bounded size, whose false positive rate climbs beyond roughly ten million keys in ``keys_df``.
    """
    word_index = pmod(xxhash64(key), lit(_FILTER_WORDS))
    bit_positions = (
        pmod(F.hash(key, lit(seed)), lit(64)) for seed in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    candidates_df, unmatched_df = (
        df.join(broadcast(bloom_df), may_match, how) for how in ("semi", "anti")
    )
    return candidates_df, unmatched_df


def join_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without sending a whole group to one task as a window would.

    Rows with a null key are dropped. ``df`` is read twice, so it should be cheap or materialized.
    """
    agg_df = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return df.join(prepare_for_skew_join(agg_df), list(keys))


def join_in_blocks(
    left: DataFrame, right: DataFrame, key: str, block_rows: int = 512
) -> DataFrame:
    """Perform a salted inner join for keys that may have many rows on both sides.

    AQE detects skew from a join's input size, so it misses keys whose small input produces a huge
    output. The right rows of each key are salted into blocks of about ``block_rows``, and the left
    rows are replicated to every block. A key with few rows has one block and is not replicated.
    """
    num_blocks = ceil(count("*") / block_rows).cast("int").alias("_blocks")
    block_counts = prepare_for_skew_join(right.groupBy(key).agg(num_blocks))
    salt = pmod(F.hash(*right.columns), col("_blocks"))
    all_salts = explode(sequence(lit(0), col("_blocks") - 1))
    salted_df = right.join(block_counts, key).withColumn("_block", salt).drop("_blocks")
    replicated_df = (
        left.join(block_counts, key).withColumn("_block", all_salts).drop("_blocks")
    )
    return replicated_df.join(salted_df, [key, "_block"]).drop("_block")
