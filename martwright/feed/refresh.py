"""Incrementally refresh published tables by overwriting only the affected month partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from martwright.feed.messages import MONTH_COLUMN, get_latest_changes
from martwright.functions.dates import month_start
from martwright.quality.daily import DAY_KEY, daily_values
from martwright.warehouse.catalog import read_table
from martwright.warehouse.datamart import Table
from martwright.warehouse.merge import apply_changes, merge_rows
from martwright.warehouse.partitions import get_partition_values, replace_partitions
from martwright.warehouse.write import replace_table
from martwright.workspace import temporary_table


def publish_daily(export: DataFrame, table: Table) -> DataFrame:
    """Publish the export's daily values, partitioned by month, with a null ``message_id``."""
    daily = daily_values(export).withColumns(
        {"message_id": lit(None).cast("bigint"), MONTH_COLUMN: month_start("obs_date")}
    )
    return replace_table(daily, table, partition_by=MONTH_COLUMN)


def merge_feed(feed: DataFrame, table: Table) -> DataFrame:
    """Apply upserts and deletes to a table created by :func:`publish_daily`, and return it.

    The latest message in ``feed`` always overwrites the stored row, so ``feed`` must contain the
    full message history for the days it covers. For out-of-order messages, use the streaming job.
    """
    merge_rows(get_latest_changes(feed).drop("sent_at"), table, DAY_KEY, MONTH_COLUMN)
    return read_table(feed.sparkSession, table)


def publish_monthly(export: DataFrame, table: Table) -> DataFrame:
    """Publish each city's day count and mean temperature, partitioned by month."""
    summary = _aggregate_monthly(daily_values(export), rewritten=False)
    return replace_table(summary, table, partition_by=MONTH_COLUMN)


def refresh_monthly(export: DataFrame, feed: DataFrame, table: Table) -> DataFrame:
    """Recompute the months affected by the feed, mark them ``rewritten``, and return the table.

    ``feed`` must contain the full message history for those months. Other partitions are untouched.
    """
    with temporary_table(get_latest_changes(feed)) as changes:
        months = get_partition_values(changes, MONTH_COLUMN)
        years = sorted({int(month.rsplit("-", 2)[0]) for month in months})
        # The year filter is what allows the scan to skip files.
        daily = daily_values(export.filter(col("obs_year").isin(years)))
        affected_daily = daily.filter(month_start("obs_date").isin(months))
        summary = _aggregate_monthly(
            apply_changes(affected_daily, changes, DAY_KEY), rewritten=True
        )
        return replace_partitions(summary, table, MONTH_COLUMN, months)


def _aggregate_monthly(daily: DataFrame, rewritten: bool) -> DataFrame:
    return daily.groupBy("city_id", month_start("obs_date").alias(MONTH_COLUMN)).agg(
        count("*").alias("day_count"),
        avg("avgtemperature").alias("mean_temp"),
        lit(rewritten).alias("rewritten"),
    )
