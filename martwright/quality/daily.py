"""Deduplicate readings to one value per city and day, the input to every time series job.

Each task partially aggregates its rows before the shuffle, leaving at most one row per city and
calendar day. Downstream steps can therefore process a whole city in one window partition,
regardless of how many rows that city has in the export.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    make_date,
    row_number,
    unix_date,
    when,
)

from martwright.functions.dates import is_valid_date
from martwright.functions.readings import is_valid_reading
from martwright.sources.datasets import load
from martwright.spatial.blocks import (
    approx_block_count,
    highest_in_blocks,
    repartition_by_block,
    unpack_blocks,
)
from martwright.warehouse.datamart import Table
from martwright.warehouse.write import replace_with_quarantine
from martwright.workspace import with_parallelism, measure_max_scan_task_size

DAY_KEY = ["city_id", "obs_date"]

# A block uses about 200 bytes, so a task stays under 1 GB even if no two readings share a block.
_READINGS_PER_TASK = 4_000_000
# One reading per block is typical during the scan: the more cities there are, the fewer days per
# city each file holds. The scan therefore uses this many times more tasks than the post-shuffle
# stage, where each block's days are co-located.
_SCAN_SPLIT_FACTOR = 4


def city_date_window() -> WindowSpec:
    """Return a window partitioned by city and ordered by date."""
    return Window.partitionBy("city_id").orderBy("obs_date")


def consecutive_run_id() -> Column:
    """Return an ID for each run of consecutive dates within a city (gaps and islands)."""
    return unix_date("obs_date") - row_number().over(city_date_window())


def _build_validation_rules() -> dict[str, Column]:
    """Return the conditions a valid export row must satisfy, keyed by rejection reason."""
    return {
        "no_city": col("city_id").isNotNull(),
        "bad_date": is_valid_date(col("obs_year"), col("obs_month"), col("obs_day")),
        "no_value": is_valid_reading(col("avgtemperature")),
    }


def valid_readings(export: DataFrame) -> DataFrame:
    """Select ``city_id``, ``obs_date`` and ``avgtemperature`` where all three are valid."""
    for rule in _build_validation_rules().values():
        export = export.filter(rule)
    obs_date = make_date("obs_year", "obs_month", "obs_day").alias("obs_date")
    return export.select("city_id", obs_date, "avgtemperature")


def get_rejected_rows(export: DataFrame) -> DataFrame:
    """Return invalid rows with all their columns, plus the first failed rule as ``reason``."""
    checks = {
        name: rule.eqNullSafe(True) for name, rule in _build_validation_rules().items()
    }
    reason = coalesce(*(when(~passed, name) for name, passed in checks.items()))
    return export.withColumn("reason", reason).filter(col("reason").isNotNull())


def clean_daily(export: DataFrame) -> DataFrame:
    """Return the maximum valid value per city and day, with ``source_rows`` and a conflict flag."""
    max_temp = F.max("avgtemperature")
    return (
        valid_readings(export)
        .groupBy(DAY_KEY)
        .agg(
            max_temp.alias("avgtemperature"),
            count("*").alias("source_rows"),
            (F.min("avgtemperature") != max_temp).alias("conflicting"),
        )
    )


def _exceeds_task_block_limit(export: DataFrame, scan_tasks: int) -> bool:
    """Check if a scan task would hold too many blocks. Reads columns only for high row counts."""
    if measure_max_scan_task_size(export, count("*"), scan_tasks) <= _READINGS_PER_TASK:
        return False
    max_blocks = measure_max_scan_task_size(
        valid_readings(export), approx_block_count(), scan_tasks
    )
    return max_blocks > _READINGS_PER_TASK


def daily_values(export: DataFrame) -> DataFrame:
    """Return the maximum valid ``avgtemperature`` per ``city_id`` and ``obs_date``.

    Days are aggregated in blocks, so a task holds one entry per block instead of one per day. A
    block's days also stay in one task, which can pre-aggregate by month before the next shuffle.

    The export is counted first (metadata only in Parquet), so that larger inputs get more tasks
    instead of larger tasks. If that is more than Spark would use, the aggregation runs eagerly.

    A scan cannot split a Parquet row group. If one exceeds the per-task block limit, the readings
    are repartitioned first.
    """
    size_ratio = export.count() / _READINGS_PER_TASK
    shuffle_tasks = math.ceil(size_ratio)
    scan_tasks = math.ceil(size_ratio * _SCAN_SPLIT_FACTOR)
    readings = valid_readings(export)
    if shuffle_tasks > 1 and _exceeds_task_block_limit(export, scan_tasks):
        readings = repartition_by_block(readings, shuffle_tasks)
    blocks = with_parallelism(highest_in_blocks(readings), shuffle_tasks, scan_tasks)
    daily = unpack_blocks(blocks, "temps").dropna(subset="temps")
    return daily.select(*DAY_KEY, col("temps").alias("avgtemperature"))


def load_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export from ``data_dir`` and return its daily values."""
    return daily_values(load(spark, data_dir, "city_temps"))


def publish_clean(export: DataFrame, table: Table) -> DataFrame:
    """Publish the result of :func:`clean_daily` and quarantine the rejected rows."""
    return replace_with_quarantine(
        clean_daily(export),
        get_rejected_rows(export),
        table,
        input_rows=export.count(),
        stands_for=col("source_rows"),
    )
