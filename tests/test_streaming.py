"""Test streaming jobs against plain Python results, restarting them between input batches."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martwright import drop_table, read_table
from martwright.quality.lines import build_line_audit
from martwright.sources.datasets import TEMP_FEED_SCHEMA, TEMP_LINES_SCHEMA
from martwright.sources.filesystem import FileSystem
from martwright.sources.local_rows import create_local_df
from martwright.streaming import readings
from martwright.streaming.changes import get_changelog_table, compact_changes
from martwright.streaming.readings import (
    append_lines,
    keep_current_readings,
    keep_lowest_readings,
)
from martwright.streaming.sinks import await_and_read_table
from martwright.streaming.sources import feed_stream, line_stream
from martwright.streaming.spells import keep_spells
from martwright.streaming.summaries import keep_hourly_delays, keep_region_days
from martwright.warehouse.write import get_quarantine_table
from tests.made_up import generate_export_lines, generate_feed_messages, write_rows
from tests.support import assert_same_table, list_data_files, run_reference_sql, rows

FEED = generate_feed_messages(random.Random(11))
HOUR = timedelta(hours=1)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(spark, table, inbox):
    def run_batch(job, messages):
        if messages:
            write_rows(
                inbox / f"{len(list(inbox.iterdir()))}.parquet",
                TEMP_FEED_SCHEMA,
                messages,
            )
        result_df = await_and_read_table(
            spark, table, job(feed_stream(spark, str(inbox)), table)
        )
        return rows(result_df.drop("month_start"))

    return run_batch


def delete_last_commit(table):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(table.checkpoint_folder, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()


def count_written_rows(table):
    """Count all rows written to the table's datamart, whose data files are never deleted."""
    return sum(
        pq.read_metadata(Path(table.root, file)).num_rows
        for file in list_data_files(table.root)
    )


def make_message(
    message_id, city_id, value=1.0, hours=0, day=date(2024, 1, 1), withdrawn=None
):
    sent_at = datetime(2024, 1, 29) + hours * HOUR
    return message_id, city_id, day, value, withdrawn, sent_at, sent_at


def is_valid_reading(value, withdrawn):
    return not withdrawn and value is not None and math.isfinite(value) and value != -99


def test_lines_are_written_exactly_once_on_batch_replay(
    spark, table, inbox, awkward_dir
):
    lines = generate_export_lines()
    quarantine = get_quarantine_table(table)
    for batch in (0, 1):
        write_rows(inbox / f"{batch}.parquet", TEMP_LINES_SCHEMA, lines[batch::2])
        valid_df = await_and_read_table(
            spark, table, *append_lines(line_stream(spark, str(inbox)), table)
        )
        delete_last_commit(table)
        delete_last_commit(quarantine)
    audit_df = build_line_audit(valid_df, read_table(spark, quarantine))
    assert_same_table(audit_df, run_reference_sql("line_verdicts", awkward_dir))


def test_current_readings_use_latest_message_across_batches(deliver):
    latest_by_key = {(m[1], m[2]): m for m in sorted(FEED, key=lambda m: (m[5], m[0]))}
    expected = [
        (city_id, day, value, message_id, sent_at)
        for message_id, city_id, day, value, withdrawn, sent_at, _ in latest_by_key.values()
        if None not in (city_id, day) and is_valid_reading(value, withdrawn)
    ]
    deliver(keep_current_readings, FEED[::2])
    assert deliver(keep_current_readings, FEED[1::2]) == sorted(expected)


def test_running_stream_processes_new_files(spark, table, inbox, tmp_path):
    query = keep_current_readings(
        feed_stream(spark, str(inbox)), table, every="200 milliseconds"
    )
    try:
        for batch, value in enumerate([3.0, 4.0]):
            write_rows(
                tmp_path / "new",
                TEMP_FEED_SCHEMA,
                [make_message(batch, 1, value, batch)],
            )
            (tmp_path / "new").rename(inbox / f"{batch}.parquet")
            query.processAllAvailable()
            current_df = read_table(spark.newSession(), table)
            assert rows(current_df.select("avgtemperature")) == [(value,)]
        assert not query.lastProgress["stateOperators"]
    finally:
        query.stop()


def test_lowest_readings_rerank_on_delete_and_reinsert_only_newer_messages(
    deliver, table
):
    def ingest_and_rank(*messages):
        ranked = deliver(
            lambda feed, table: keep_lowest_readings(feed, table, k=2), messages
        )
        return [city_id for _, _, city_id, _ in ranked]

    initial = [
        make_message(1, 1, -5.0),
        make_message(2, 2, -4.0),
        make_message(3, 3, -3.0, day=date(2022, 5, 5)),
    ]
    assert ingest_and_rank(*initial) == [1, 2]
    files_before = list_data_files(table.root)
    assert ingest_and_rank(
        make_message(4, 1, hours=2, withdrawn=True),
        make_message(5, 2, hours=2, value=None),
    ) == [3]
    delete_last_commit(table)
    assert ingest_and_rank(
        make_message(6, 1, -9.0, hours=1), make_message(7, 2, 8.0, hours=3)
    ) == [3, 2]
    assert files_before and files_before.items() <= list_data_files(table.root).items()


def test_late_corrections_write_only_changed_rows(spark, deliver, table, monkeypatch):
    days = [date(2022, 1, 1) + timedelta(n) for n in range(700)]
    deliver(
        keep_current_readings,
        [make_message(n, 1, day=day) for n, day in enumerate(days)],
    )
    with monkeypatch.context() as patch:
        patch.delattr(FileSystem, "names_in")
        for batch in range(10):
            count_before = count_written_rows(table)
            corrections = [
                make_message(1000 + n, 1, 2.0, 1, days[n], n < 10)
                for n in range(batch, 700, 100)
            ]
            current_rows = deliver(keep_current_readings, corrections)
            assert count_written_rows(table) - count_before == len(corrections)
    assert Counter(row[2] for row in current_rows) == {1.0: 630, 2.0: 60}
    compact_changes(spark, table)
    assert read_table(spark, get_changelog_table(table)).count() == 707
    drop_table(spark, table)
    drop_table(spark, get_changelog_table(table))
    assert (
        deliver(keep_current_readings, [make_message(0, 1, day=days[0])])
        == current_rows
    )


@pytest.mark.parametrize("job", [keep_lowest_readings, keep_region_days, keep_spells])
def test_one_late_message_writes_one_row(spark, deliver, table, job):
    lookup_df = spark.sql(
        "SELECT 1L AS city_id, 'A' AS country, 'North' AS world_region"
    )
    lookup_dfs = [lookup_df.drop("world_region"), lookup_df.drop("city_id")]

    def start_query(feed, table):
        return job(feed, *(lookup_dfs if job is keep_region_days else []), table)

    days = [date(2022, 1, 1) + timedelta(n) for n in range(300)]
    deliver(
        start_query,
        [make_message(n, n % 30, float(n), 24 * n, day) for n, day in enumerate(days)],
    )
    count_before = count_written_rows(table)
    deliver(start_query, [make_message(999, 20, 500.0, 24 * 291, days[290])])
    assert count_before >= 300 and count_written_rows(table) == count_before + 1


def test_lowest_readings_use_buffered_candidates_until_exhausted(deliver, monkeypatch):
    def ingest_and_rank(*messages):
        ranked = deliver(
            lambda feed, table: keep_lowest_readings(feed, table, k=2), messages
        )
        return [value for _, value, _, _ in ranked]

    assert ingest_and_rank(
        *(make_message(n, n, float(n), hours=1) for n in range(50))
    ) == [0, 1]
    with monkeypatch.context() as patch:
        patch.delattr(readings, "read_live_table")
        corrections = [make_message(100 + n, n, 90.0, hours=2) for n in range(19)]
        assert ingest_and_rank(
            *corrections,
            make_message(200, 40, -1.0),
            make_message(201, 41, 5.5, hours=2),
        ) == [5.5, 19]
    assert ingest_and_rank(make_message(300, 19, 25.5, hours=3)) == [5.5, 20]


def test_region_days_count_distinct_messages_and_cities(spark, deliver):
    cities = [(0, "A"), (1, "A"), (2, "B"), (3, "a"), (4, None)]
    lookup_dfs = (
        create_local_df(spark, cities, "city_id bigint, country string"),
        create_local_df(
            spark, [("A", "North"), ("B", None)], "country string, world_region string"
        ),
    )
    groups = defaultdict(dict)
    for message_id, city_id, day, value, withdrawn, *_ in FEED:
        if day and is_valid_reading(value, withdrawn):
            groups["North" if city_id in (0, 1) else "unknown", day][message_id] = (
                city_id,
                value,
            )
    expected = []
    for key, group in sorted(groups.items()):
        city_ids, values = zip(*group.values())
        expected.append(
            (*key, len(group), len(set(city_ids) - {None}), min(values), max(values))
        )

    def start_query(feed, table):
        return keep_region_days(feed, *lookup_dfs, table)

    deliver(start_query, FEED[::2])
    assert deliver(start_query, FEED[1::2]) == expected


def test_hourly_delays_count_redeliveries_but_not_batch_replays(deliver, table):
    delivery_counts = Counter()
    delays_by_hour = defaultdict(dict)
    for message_id, *_, sent_at, received_at in FEED:
        hour = sent_at.replace(minute=0, second=0, microsecond=0)
        delivery_counts[hour] += 1
        delays_by_hour[hour][message_id] = (received_at - sent_at) // timedelta(
            microseconds=1
        )
    expected = [
        (
            hour,
            delivery_counts[hour],
            len(delays_us),
            sum(d > 3.6e9 for d in delays_us.values()),
            max(delays_us.values()),
        )
        for hour, delays_us in sorted(delays_by_hour.items())
    ]
    deliver(keep_hourly_delays, FEED[::2])
    delete_last_commit(table)
    assert deliver(keep_hourly_delays, FEED[1::2]) == expected


def test_most_duplicates_are_dropped_before_state_store(spark, table, inbox):
    write_rows(inbox / "0.parquet", TEMP_FEED_SCHEMA, [make_message(1, 7)] * 50_000)
    query = keep_spells(feed_stream(spark, str(inbox)), table)
    assert rows(await_and_read_table(spark, table, query).select("message_count")) == [
        (1,)
    ]
    (state_operator,) = query.lastProgress["stateOperators"]
    assert state_operator["customMetrics"]["numDroppedDuplicateRows"] < 50
    assert "rocksdbPutCount" in state_operator["customMetrics"]


def test_sessionization_is_independent_of_batching_and_replay(spark, deliver, table):
    expected = []
    for city_id, sent_at, _ in sorted(
        {(m[1], m[5], m[0]) for m in FEED if m[1] is not None}
    ):
        if (
            expected
            and expected[-1][0] == city_id
            and sent_at - expected[-1][2] <= 48 * HOUR
        ):
            expected[-1] = (city_id, expected[-1][1], sent_at, expected[-1][3] + 1)
        else:
            expected.append((city_id, sent_at, sent_at, 1))
    deliver(keep_spells, FEED[::4])
    deliver(keep_spells, FEED[2::4])
    compact_changes(spark, table)
    delete_last_commit(table)
    assert deliver(keep_spells, FEED[1::2]) == expected


def test_late_message_merges_two_sessions_across_months(deliver):
    assert deliver(keep_spells, [make_message(0, None)]) == []
    assert (
        len(deliver(keep_spells, [make_message(1, 7), make_message(2, 7, hours=96)]))
        == 2
    )
    merged = deliver(keep_spells, [make_message(3, 7, hours=48), make_message(1, 7)])
    assert merged == [(7, datetime(2024, 1, 29), datetime(2024, 2, 2), 3)]
