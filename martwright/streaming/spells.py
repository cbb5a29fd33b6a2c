"""Sessionization of each city's messages. Gaps between sessions indicate outages.

Spark's session windows need a watermark, and would drop a late message that bridges two sessions.
Instead, each batch stores partial sessions, and adjacent or overlapping ones are merged on read.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import to_microseconds
from martwright.streaming.changes import MergeSpec
from martwright.streaming.dedup import deduplicate_stream
from martwright.streaming.sinks import append_to_changelog
from martwright.warehouse.datamart import Table

SESSION_GAP = timedelta(hours=48)

# Merge a city's sessions that overlap or are separated by no more than the session gap.
_MERGE_SESSIONS_SQL = """
    WITH marked AS (
        SELECT *, first_sent_at - max(last_sent_at) OVER (
                      PARTITION BY city_id ORDER BY first_sent_at
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                  ) > INTERVAL '{seconds:.6f}' SECOND AS is_new
        FROM {{changes}}
    ), numbered AS (
        SELECT *, count_if(is_new) OVER (PARTITION BY city_id ORDER BY first_sent_at) AS spell
        FROM marked
    )
    SELECT city_id, min(first_sent_at) AS first_sent_at, max(last_sent_at) AS last_sent_at,
           sum(message_count) AS message_count
    FROM numbered GROUP BY city_id, spell
"""


def message_bursts(messages: DataFrame, pause: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate deduplicated messages into one partial session per city and tumbling window.

    Windows are ``pause`` long, so no gap within one can end a session. This also limits skew: a
    city produces at most one row per window, however many messages it sends.
    """
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    sent_at_us = to_microseconds(col("sent_at") - epoch)
    window_start = sent_at_us - pmod(sent_at_us, to_microseconds(lit(pause)))
    partial_sessions = messages.groupBy("city_id", window_start.alias("slot")).agg(
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        count("*").alias("message_count"),
    )
    return partial_sessions.drop("slot")


def keep_spells(
    feed: DataFrame,
    table: Table,
    pause: timedelta = SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table with each session's first and last send time and ``message_count``."""
    messages = feed.select("message_id", "city_id", "sent_at").dropna(subset="city_id")
    merge_spec = MergeSpec(_MERGE_SESSIONS_SQL.format(seconds=pause.total_seconds()))
    aggregate_batch = partial(message_bursts, pause=pause)
    return append_to_changelog(
        deduplicate_stream(messages, ["message_id"]),
        table,
        aggregate_batch,
        merge_spec,
        every,
    )
