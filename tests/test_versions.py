from concurrent.futures import ThreadPoolExecutor, wait
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException

from martwright import (
    drop_table,
    merge_rows,
    publish_version,
    read_table,
    replace_table,
    restore_previous,
)
from martwright.sources.filesystem import FileSystem
from martwright.warehouse import catalog
from martwright.warehouse.staging import stage
from tests.support import list_data_files, rows


def day(day_of_month):
    return datetime(2024, 1, day_of_month, tzinfo=timezone.utc)


def test_existing_reader_keeps_snapshot_and_new_reader_sees_latest_version(
    spark, table, monkeypatch
):
    monkeypatch.delattr(FileSystem, "move")
    reader_session = spark.newSession()
    publish_version(spark.range(2), table)
    snapshot_df = read_table(reader_session, table)
    publish_version(spark.sql("SELECT 'new' AS name"), table)
    assert (rows(snapshot_df), rows(read_table(reader_session, table))) == (
        [(0,), (1,)],
        [("new",)],
    )
    assert catalog.list_table_names(spark, table.database) == [table.name]


def test_late_run_does_not_replace_newer_version(spark, table):
    publish_version(spark.range(2), table, day(2))
    late_df = publish_version(spark.range(1), table, day(1))
    assert (read_table(spark, table).count(), late_df.count()) == (2, 1)


def test_last_published_version_is_current_unless_scheduled_earlier(spark, table):
    far_future = datetime(2999, 1, 1, tzinfo=timezone.utc)
    for row_count, scheduled_at in enumerate([day(1)] * 8 + [far_future, None]):
        publish_version(spark.range(row_count), table, scheduled_at)
        assert read_table(spark, table).count() == row_count


def test_concurrent_publishes_are_atomic_for_readers(spark, table):
    def publish(row_count):
        publish_version(
            spark.newSession().range(row_count).toDF(f"run_{row_count}"),
            table,
            day(row_count),
        )

    publish(1)
    with ThreadPoolExecutor(3) as pool:
        futures = [pool.submit(publish, row_count) for row_count in (3, 2, 7, 5, 4, 6)]
        while wait(futures, timeout=0).not_done:
            snapshot_df = read_table(spark, table).dropna()
            assert snapshot_df.columns == [f"run_{snapshot_df.count()}"]
    assert [future.exception() for future in futures] == [None] * 6
    assert read_table(spark, table).columns == ["run_7"]


def test_failed_run_adds_no_version(spark, table):
    publish_version(spark.range(2), table)
    files = list_data_files(table.root)
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        publish_version(spark.range(4).selectExpr("1 / (3 - id) AS id"), table)
    assert list_data_files(table.root) == files
    assert read_table(spark, table).count() == 2


def test_restore_previous_rolls_back_latest_version(spark, table):
    publish_version(spark.range(1), table)
    latest_df = publish_version(spark.range(2), table)
    restore_previous(spark, table)
    assert read_table(spark, table).count() == 1
    assert latest_df.count() == 2
    restore_previous(spark, table)
    assert not catalog.table_exists(spark, table)
    with pytest.raises(LookupError):
        restore_previous(spark, table)


def test_refresh_on_object_store_never_moves_or_deletes_data_files(
    spark, table, monkeypatch
):
    snapshot_df = replace_table(spark.range(1), table)
    monkeypatch.setattr(FileSystem, "is_object_store", lambda _: True)
    monkeypatch.delattr(FileSystem, "move")
    for row_count in (2, 3):
        files_before = list_data_files(table.location)
        assert replace_table(spark.range(row_count), table).count() == row_count
        assert files_before.items() < list_data_files(table.location).items()
    assert (
        spark.catalog.getTable(str(table)).tableType == "EXTERNAL"
        and snapshot_df.count() == 1
    )


def test_versioned_table_supports_merge_and_drop(spark, table):
    snapshot_df = publish_version(
        spark.sql("SELECT 1 AS id, 'a' AS part"), table, partition_by="part"
    )
    merge_rows(spark.sql("SELECT 2 AS id, 'b' AS part"), table, ["id"], "part")
    assert rows(read_table(spark, table)) == [(1, "a"), (2, "b")]
    drop_table(spark, table)
    assert catalog.list_table_names(spark, table.database) == [] and rows(
        snapshot_df
    ) == [(1, "a")]
