from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from martwright import read_table
from martwright.feed.refresh import (
    merge_feed,
    publish_daily,
    publish_monthly,
    refresh_monthly,
)
from martwright.sources.datasets import TEMP_FEED_SCHEMA
from martwright.sources.local_rows import create_local_df
from tests.support import list_data_files, rows


@pytest.fixture
def export(spark):
    readings = [(1, 1, 10.0), (2, 1, 20.0), (2, 2, 30.0), (3, 1, 40.0)]
    schema = "city_id bigint, obs_year int, obs_month int, obs_day int, avgtemperature double"
    return create_local_df(spark, [(1, 2023, *reading) for reading in readings], schema)


@pytest.fixture
def feed(spark):
    changes = [(2, 2, 50.0, None), (3, 1, 41.0, True), (4, 1, 60.0, False)]
    ts = datetime(2024, 1, 1)
    messages = [
        (m, 1, date(2023, m, d), temp, deleted, ts, ts)
        for m, d, temp, deleted in changes
    ]
    return create_local_df(spark, messages, TEMP_FEED_SCHEMA)


def test_refresh_rewrites_only_affected_partitions_and_drops_empty_ones(
    export, feed, table
):
    publish_monthly(export, table)
    files_before = list_data_files(table.location)
    assert rows(refresh_monthly(export, feed, table)) == [
        (1, 1, 10.0, False, date(2023, 1, 1)),
        (1, 1, 60.0, True, date(2023, 4, 1)),
        (1, 2, 35.0, True, date(2023, 2, 1)),
    ]
    unchanged = files_before.items() & list_data_files(table.location).items()
    assert {path.split("/")[0] for path, _ in unchanged} == {"month_start=2023-01-01"}


def test_merge_preserves_table_on_failure_and_is_idempotent(export, feed, table):
    initial_rows = rows(publish_daily(export, table))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        merge_feed(
            feed.withColumn("avgtemperature", 1 / (col("message_id") - 4)), table
        )
    assert rows(read_table(export.sparkSession, table)) == initial_rows
    merged_rows = rows(merge_feed(feed, table))
    assert [row[2:4] for row in merged_rows] == [
        (10.0, None),
        (20.0, None),
        (50.0, 2),
        (60.0, 4),
    ]
    assert (
        rows(merge_feed(feed, table))
        == rows(merge_feed(feed.limit(0), table))
        == merged_rows
    )
