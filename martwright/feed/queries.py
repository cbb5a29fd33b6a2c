"""Batch jobs over the feed in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from martwright.feed.history import build_version_history
from martwright.feed.messages import MONTH_COLUMN
from martwright.feed.refresh import (
    merge_feed,
    publish_daily,
    publish_monthly,
    refresh_monthly,
)
from martwright.sources.datasets import load
from martwright.warehouse.datamart import Table
from martwright.warehouse.scratch import make_scratch_table
from martwright.warehouse.write import replace_table


def upsert_feed(
    spark: SparkSession, data_dir: str, table: Table | None = None
) -> DataFrame:
    """Publish the daily values, then merge new days, corrections and withdrawals into them."""
    table = table or make_scratch_table(spark, "daily")
    publish_daily(load(spark, data_dir, "city_temps"), table)
    return merge_feed(load(spark, data_dir, "temp_feed"), table).drop(MONTH_COLUMN)


def refresh_changed_months(
    spark: SparkSession, data_dir: str, table: Table | None = None
) -> DataFrame:
    """Publish the monthly summary, then overwrite only the partitions affected by the feed."""
    table = table or make_scratch_table(spark, "monthly")
    export = load(spark, data_dir, "city_temps")
    publish_monthly(export, table)
    refreshed = refresh_monthly(export, load(spark, data_dir, "temp_feed"), table)
    return refreshed.select(
        "city_id", MONTH_COLUMN, "day_count", "mean_temp", "rewritten"
    )


def reading_history(
    spark: SparkSession, data_dir: str, table: Table | None = None
) -> DataFrame:
    """Publish every version of each reading with its validity interval."""
    table = table or make_scratch_table(spark, "reading_history")
    versions = build_version_history(load(spark, data_dir, "temp_feed"))
    return replace_table(versions, table)
