"""Test table compaction and catalog recovery from table directories."""

import shutil
from pathlib import Path

import pytest

from martwright import (
    compact_table,
    publish_version,
    read_table,
    recover_catalog,
    replace_table,
    restore_previous,
)
from martwright.warehouse import compaction
from martwright.warehouse.staging import stage
from martwright.warehouse.write import RowCountMismatchError
from tests.support import list_data_files, rows


@pytest.fixture
def scattered(spark):
    return spark.range(0, 100, 1, 12).selectExpr(
        "id % 70 AS id", "nullif(id % 3, 0) AS part"
    )


@pytest.mark.parametrize(
    ("partition_by", "target", "most"), [(None, 40, 6), ("part", 25, 11)]
)
def test_compaction_is_idempotent_and_preserves_rows_and_active_readers(
    spark, table, scattered, partition_by, target, most
):
    snapshot_df = replace_table(scattered, table, partition_by)
    assert compact_table(spark, table.database, table.name, target)
    compacted_df = read_table(spark, table)
    rows_per_file = [
        count
        for _, count in compacted_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert len(rows_per_file) <= most and max(rows_per_file) <= target
    assert rows(compacted_df) == rows(snapshot_df) == rows(scattered)
    files = list_data_files(table.root)
    assert not compact_table(spark, table.database, table.name, target)
    assert list_data_files(table.root) == files
    replace_table(spark.range(3), table)
    assert spark.read.parquet(table.location).count() == 3


def test_compaction_leaves_table_unchanged_on_row_count_mismatch(
    spark, table, scattered, monkeypatch
):
    replace_table(scattered, table)
    files = list_data_files(table.root)
    original_rewrite = compaction.rewrite
    monkeypatch.setattr(
        compaction,
        "rewrite",
        lambda lock, table, df, *args: original_rewrite(
            lock, table, df.limit(9), *args
        ),
    )
    with pytest.raises(RowCountMismatchError):
        compact_table(spark, table.database, table.name)
    assert (rows(read_table(spark, table)), list_data_files(table.root)) == (
        rows(scattered),
        files,
    )
