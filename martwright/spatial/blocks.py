"""Daily values packed into arrays, for jobs that replicate each value to every neighbour.

That fan-out is those jobs' largest shuffle. A block holds 16 consecutive days of one city, with
null for a missing day, so keys are repeated, sorted and joined once per block instead of per value.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    date_add,
    date_sub,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
    xxhash64,
)

# Larger blocks are slower: the generated aggregation code gets too large for the JVM to compile.
BLOCK_DAYS = 16


def pack_blocks(daily: DataFrame) -> DataFrame:
    """Return ``city_id``, ``block_start`` and a ``temps`` array per block, partitioned by city."""
    return highest_in_blocks(daily.repartition("city_id"))


def highest_in_blocks(readings: DataFrame) -> DataFrame:
    """Pack each day's maximum reading into blocks, with partial aggregation before the shuffle."""
    day_offset = pmod(unix_date("obs_date"), lit(BLOCK_DAYS))
    value = col("avgtemperature")
    temps = array(
        *(F.max(when(col("slot") == day, value)) for day in range(BLOCK_DAYS))
    )
    return (
        readings.withColumn("slot", day_offset)
        .groupBy("city_id", date_sub("obs_date", "slot").alias("block_start"))
        .agg(temps.alias("temps"))
    )


def approx_block_count() -> Column:
    """Return an aggregate expression estimating the number of distinct blocks in the readings."""
    return approx_count_distinct(xxhash64("city_id", _block_number()))


def repartition_by_block(readings: DataFrame, num_partitions: int) -> DataFrame:
    """Rebalance by city and block into ``num_partitions``; Spark may split skewed partitions."""
    keyed_df = readings.withColumn("block", _block_number())
    return keyed_df.hint("rebalance", num_partitions, "city_id", "block").drop("block")


def aggregate_per_day(array_col: str, agg_fn: Callable[[Column], Column]) -> Column:
    """Aggregate blocks element-wise into an array with one value per day."""
    return array(*(agg_fn(get(array_col, day)) for day in range(BLOCK_DAYS)))


def unpack_blocks(blocks: DataFrame, *array_cols: str) -> DataFrame:
    """Explode blocks into one row per day, with ``obs_date`` and that day's array elements."""
    exploded_df = blocks.withColumn(
        "slot", explode(sequence(lit(0), lit(BLOCK_DAYS - 1)))
    )
    elements = {name: get(name, "slot") for name in array_cols}
    daily = exploded_df.withColumns(
        {"obs_date": date_add("block_start", "slot"), **elements}
    )
    return daily.drop("block_start", "slot")


def _block_number() -> Column:
    return floor(unix_date("obs_date") / BLOCK_DAYS)
