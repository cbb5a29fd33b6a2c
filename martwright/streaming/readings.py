"""Streaming jobs that build tables of readings from raw lines or feed messages."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, date_from_unix_date, struct, unix_date
from pyspark.sql.streaming import StreamingQuery

from martwright.feed.messages import MONTH_COLUMN, get_latest_changes
from martwright.operators.inspection import PAGE_ROWS
from martwright.quality.daily import DAY_KEY
from martwright.quality.lines import (
    get_accepted_lines,
    validate_lines,
    get_rejected_lines,
)
from martwright.sources.local_rows import create_local_df
from martwright.streaming.changes import MergeSpec, append_changes
from martwright.streaming.sinks import (
    append_to_table,
    append_to_changelog,
    for_each_batch,
    read_live_table,
)
from martwright.warehouse.catalog import read_table, table_exists
from martwright.warehouse.datamart import Table
from martwright.warehouse.merge import DELETED
from martwright.warehouse.write import publish_version, get_quarantine_table
from martwright.workspace import temporary_table

# Keep the latest message per city and date. A message without a reading is retained as a
# tombstone, so that it still supersedes older ones.
_LATEST_MESSAGE_SPEC = MergeSpec(
    fold="""
        SELECT city_id, obs_date, newest.avgtemperature, newest.message_id, newest.sent_at
        FROM (SELECT city_id, obs_date, max(struct(sent_at, message_id, avgtemperature)) AS newest
              FROM {changes} GROUP BY city_id, obs_date)
    """,
    is_shown="avgtemperature IS NOT NULL",
)
# Size of the buffer of lowest readings, as a multiple of k.
_TOP_K_BUFFER = 10
# Dates are collected as epoch days, since Python dates cannot go past the year 9999.
_CANDIDATE_SCHEMA = "avgtemperature double, city_id bigint, day int"


def append_lines(
    lines: DataFrame, table: Table, every: str | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append readings from valid lines to a table, and rejected lines to its quarantine table."""
    validated = validate_lines(lines)
    return (
        append_to_table(get_accepted_lines(validated), table, every),
        append_to_table(
            get_rejected_lines(validated), get_quarantine_table(table), every
        ),
    )


def keep_current_readings(
    feed: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per city and date whose latest message contains a reading.

    Deletes are retained as tombstones, so an older message that arrives out of order can neither
    overwrite a value nor restore a deleted row. The stream itself is stateless.
    """
    return append_to_changelog(
        feed, table, _get_latest_messages, _LATEST_MESSAGE_SPEC, every
    )


def keep_lowest_readings(
    feed: DataFrame, table: Table, k: int = PAGE_ROWS, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of the ``k`` lowest current readings.

    Streaming state tracks the latest message per city and date. ``<table>_reserve`` buffers the
    ``k`` lowest readings plus the next lowest, so a batch does not need to scan all readings. The
    buffer is refilled from the full ``<table>_readings`` only when retractions leave it with fewer
    than ``k`` rows.
    """
    readings_table = table.companion("readings")
    buffer_table = table.companion("reserve")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark, lowest = batch_df.sparkSession, []
        with temporary_table(batch_df) as changes:
            append_changes(changes, batch_id, readings_table, _LATEST_MESSAGE_SPEC)
            if table_exists(spark, buffer_table):
                lowest = _lowest(
                    _update_top_k_buffer(read_table(spark, buffer_table), changes),
                    _TOP_K_BUFFER * k,
                )
        if len(lowest) < k:
            lowest = _lowest(read_live_table(spark, readings_table), _TOP_K_BUFFER * k)
        _overwrite_if_changed(spark, lowest, buffer_table)
        _overwrite_if_changed(spark, lowest[:k], table)

    return for_each_batch(_get_latest_messages(feed), table, process_batch, every)


def _get_latest_messages(feed: DataFrame) -> DataFrame:
    return get_latest_changes(feed).drop(DELETED, MONTH_COLUMN)


def _lowest(readings: DataFrame, count: int) -> list[Row]:
    candidates = readings.select(
        "avgtemperature", "city_id", unix_date("obs_date").alias("day")
    )
    return candidates.orderBy(*candidates.columns).take(count)


def _overwrite_if_changed(spark: SparkSession, lowest: list[Row], table: Table) -> None:
    """Overwrite the table with a small list of rows, unless its contents already match."""
    if (
        table_exists(spark, table)
        and _lowest(read_table(spark, table), len(lowest) + 1) == lowest
    ):
        return
    ranked_rows = ((row_no, *row) for row_no, row in enumerate(lowest, start=1))
    ranked_df = create_local_df(
        spark, ranked_rows, f"row_no int, {_CANDIDATE_SCHEMA}"
    ).coalesce(1)
    publish_version(
        ranked_df.withColumn("obs_date", date_from_unix_date("day")).drop("day"), table
    )


def _update_top_k_buffer(buffer_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes to the buffer.

    Readings that sort after its last row are not added, since unbuffered readings may be lower.
    """
    sort_cols = ["avgtemperature", *DAY_KEY]
    upper_bound = buffer_df.agg(F.max(struct(*sort_cols))).scalar()
    inserts = changes.dropna(subset="avgtemperature").filter(
        struct(*sort_cols) <= upper_bound
    )
    matched_changes = changes.join(broadcast(buffer_df), DAY_KEY, "left_semi")
    return (
        buffer_df.join(matched_changes, DAY_KEY, "left_anti")
        .select(sort_cols)
        .union(inserts.select(sort_cols))
    )
