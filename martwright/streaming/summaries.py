"""Streaming aggregations of the feed.

Streaming aggregations do not support distinct counts, and collecting the values would put a whole
group into one state entry. Instead, each entity to count is deduplicated separately, with one small
state entry per key, and the deduplicated streams are unioned and counted together. In the union,
only rows that represent a message have a ``message_id``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, hour, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from martwright.feed.messages import MONTH_COLUMN, reported_temperature
from martwright.functions.dates import to_microseconds, month_start
from martwright.quality.daily import DAY_KEY
from martwright.streaming.changes import MergeSpec
from martwright.streaming.dedup import deduplicate_stream
from martwright.streaming.sinks import append_to_changelog, merge_into_table
from martwright.warehouse.datamart import Table

UNKNOWN_REGION = "unknown"
LATENESS_THRESHOLD = timedelta(hours=1)

_REGION_TOTALS_SPEC = MergeSpec("""
    SELECT world_region, obs_date, sum(message_count) AS message_count,
           sum(city_count) AS city_count, min(lowest) AS lowest, max(highest) AS highest
    FROM {changes} GROUP BY world_region, obs_date
""")


def keep_region_days(
    feed: DataFrame,
    cities: DataFrame,
    countries: DataFrame,
    table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain message counts, city counts and min/max temperatures per world region and date.

    Only messages with a reading are included. Each batch is pre-aggregated by city and date before
    it is joined to the static lookup tables, so a high-volume city does not skew the join.
    """
    has_reading = col("obs_date").isNotNull() & reported_temperature().isNotNull()
    readings = feed.filter(has_reading).select("message_id", *DAY_KEY, "avgtemperature")
    messages = deduplicate_stream(readings, ["message_id"])
    city_days = deduplicate_stream(readings.select(DAY_KEY).dropna(), DAY_KEY)
    partial_aggregates = messages.unionByName(
        city_days, allowMissingColumns=True
    ).select(
        *DAY_KEY,
        col("message_id").isNotNull().cast("int").alias("message_count"),
        col("message_id").isNull().cast("int").alias("city_count"),
        col("avgtemperature").alias("lowest"),
        col("avgtemperature").alias("highest"),
    )
    regions = cities.join(countries, "country").select("city_id", "world_region")

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        enriched = _merge_partial_aggregates(batch_df, "city_id").join(
            regions, "city_id", "left"
        )
        return _merge_partial_aggregates(
            enriched.fillna({"world_region": UNKNOWN_REGION}), "world_region"
        )

    return append_to_changelog(
        partial_aggregates, table, aggregate_batch, _REGION_TOTALS_SPEC, every
    )


def _merge_partial_aggregates(
    partial_aggregates: DataFrame, group_col: str
) -> DataFrame:
    return partial_aggregates.groupBy(group_col, "obs_date").agg(
        F.sum("message_count").alias("message_count"),
        F.sum("city_count").alias("city_count"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )


def keep_hourly_delays(
    feed: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain delivery, distinct message and late message counts and maximum delay per send hour.

    The current hour appears in the table as soon as its first message is processed.
    """
    midnight = col("sent_at").cast("date").cast("timestamp_ntz")
    deliveries = feed.select(
        "message_id",
        (midnight + make_dt_interval(lit(0), hour("sent_at"))).alias("hour_start"),
        to_microseconds(col("received_at") - col("sent_at")).alias("delay_us"),
    )
    is_message = col("message_id").isNotNull()
    is_late = col("delay_us") > to_microseconds(lit(LATENESS_THRESHOLD))
    hourly_stats = (
        deduplicate_stream(deliveries, ["message_id"])
        .unionByName(deliveries.drop("message_id"), allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(
            count_if(~is_message).alias("delivery_count"),
            count_if(is_message).alias("message_count"),
            count_if(is_message & is_late).alias("late_messages"),
            F.max("delay_us").alias("max_delay_us"),
        )
        .withColumn(MONTH_COLUMN, month_start(col("hour_start").cast("date")))
    )
    return merge_into_table(hourly_stats, table, ["hour_start"], MONTH_COLUMN, every)
