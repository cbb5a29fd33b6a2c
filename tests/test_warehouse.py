from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql.functions import isnull, raise_error

from martwright import (
    Datamart,
    ForeignTableError,
    create_table,
    describe_table,
    drop_table,
    ensure_database,
    merge_rows,
    read_table,
    replace_table,
    restore_previous,
)
from martwright.session import session_settings
from martwright.sources.filesystem import FileSystem
from martwright.sources.local_rows import create_local_df
from martwright.warehouse import catalog, scratch
from martwright.warehouse.health import get_datamart_health
from martwright.warehouse.partitions import replace_partitions
from martwright.warehouse.staging import stage
from martwright.warehouse.write import (
    RowCountMismatchError,
    get_quarantine_table,
    replace_with_quarantine,
)
from tests.faults import failing_at
from tests.support import list_data_files, rows


@pytest.fixture
def parts(spark):
    return lambda *records: create_local_df(
        spark, records, "id int, value string, part string"
    )


def test_create_table_is_noop_if_table_exists(spark, table):
    create_table(spark.range(3), table)
    files = list_data_files(table.location)
    result_df = create_table(spark.range(1).select(raise_error("never run")), table)
    assert (rows(result_df), list_data_files(table.location)) == (
        [(0,), (1,), (2,)],
        files,
    )


def test_drop_table_preserves_files_and_database(spark, table):
    replace_table(spark.range(3), table)
    drop_table(spark, table)
    drop_table(spark, table)
    assert catalog.list_table_names(spark, table.database) == []
    assert spark.read.parquet(table.location).count() == 3


@pytest.mark.parametrize(
    "layout",
    [
        "csv OPTIONS (sep ';', header 'true')",
        "orc",
        "parquet PARTITIONED BY (part)",
        "parquet CLUSTERED BY (id) INTO 2 BUCKETS",
    ],
)
def test_any_external_table_can_be_replaced_restored_and_dropped(spark, table, layout):
    ensure_database(spark, table.database)
    query = "SELECT id, id AS part FROM range(2)"
    spark.sql(
        f"CREATE TABLE {table} USING {layout} LOCATION '{table.location}' AS {query}"
    )
    old_entry = catalog.get_entry(spark, table)
    new_df = spark.sql("SELECT 7L AS id, 8L AS part")
    with failing_at(1, OSError("made-up storage fault"), only="move"):
        replace_table(new_df, table)
    assert rows(read_table(spark, table)) == [(0, 0), (1, 1)]
    assert rows(replace_table(new_df, table)) == [(7, 8)]
    assert catalog.get_entry(spark, table) == catalog.build_entry(
        new_df, table.location
    )
    restore_previous(spark, table)
    assert (catalog.get_entry(spark, table), rows(read_table(spark, table))) == (
        old_entry,
        [(0, 0), (1, 1)],
    )
    drop_table(spark, table)
    assert not catalog.table_exists(spark, table) and any(
        Path(table.location).rglob("part-*")
    )


def test_views_are_skipped_by_health_check_and_cannot_be_dropped(spark, mart, table):
    replace_table(spark.range(3), table)
    view = mart.table("a_view")
    spark.sql(f"CREATE VIEW {view} AS TABLE {table}")
    assert rows(get_datamart_health(spark, mart)) == [(table.name, 1, 3)]
    with pytest.raises(ForeignTableError):
        drop_table(spark, view)


def test_scratch_databases_can_be_dropped(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_made", [])
    table = scratch.make_scratch_table(spark, "passing")
    replace_table(spark.range(3), table)
    scratch.drop_scratch_databases(spark)
    assert not spark.catalog.databaseExists(table.database)


def test_managed_table_cannot_be_dropped_or_replaced(spark, table):
    ensure_database(spark, table.database)
    spark.range(3).write.saveAsTable(str(table))
    with pytest.raises(ForeignTableError):
        drop_table(spark, table)
    with pytest.raises(ForeignTableError):
        replace_table(spark.range(1), table)
    assert read_table(spark, table).count() == 3


def test_replace_table_archives_preexisting_files(spark, table):
    Path(table.location).mkdir(parents=True)
    Path(table.location, "notes.txt").write_text("not ours")
    assert replace_table(spark.range(3), table).count() == 3
    assert [path.read_text() for path in Path(table.root).rglob("notes.txt")] == [
        "not ours"
    ]
    assert not any(Path(table.staging_folder).iterdir())


def test_special_characters_in_column_names_and_paths_are_preserved(spark, mart):
    table = Datamart(mart.database.upper(), mart.root + "/it's 100% odd").table(
        "Select"
    )
    df = spark.sql(
        "SELECT 1 AS `a.b`, 2 AS `c ``d```, count(*), INTERVAL 1 DAY AS `Wind, höchst`"
    )
    assert replace_table(df, table).collect() == df.collect()
    assert [
        row.col_name for row in describe_table(spark, table).collect()
    ] == df.columns


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_refresh_with_same_schema_preserves_catalog_entry(
    spark, table, parts, partition_by
):
    replace_table(parts((1, "old", "a"), (2, "old", "b")), table, partition_by)
    spark.sql(f"ALTER TABLE {table} ALTER COLUMN id COMMENT 'set by a person'")
    new_rows = [(2, "new", "b"), (3, "new", "c")]
    assert rows(replace_table(parts(*new_rows), table, partition_by)) == new_rows
    assert rows(describe_table(spark, table))[0] == (1, "id", "int", "set by a person")


def test_catalog_entry_is_recreated_if_in_place_update_is_unsupported(
    spark, table, parts, monkeypatch
):
    monkeypatch.setattr(catalog, "is_in_memory", lambda _: False)
    replace_table(spark.range(2), table)
    assert rows(replace_table(parts((1, "new", "a")), table, "part")) == [
        (1, "new", "a")
    ]
    restore_previous(spark, table)
    assert rows(read_table(spark, table)) == [(0,), (1,)]


def test_refresh_supports_non_default_hadoop_filesystem(spark, mart, tmp_path):
    table = Datamart(mart.database, f"viewfs://store{id(mart)}/data/mart").table(
        "target"
    )
    mount_conf = {f"fs.viewfs.mounttable.store{id(mart)}.link./data": tmp_path.as_uri()}
    with session_settings(spark, mount_conf):
        replace_table(spark.range(3), table)
        assert replace_table(spark.range(5), table).count() == 5
        restore_previous(spark, table)
        fs = FileSystem(spark, table.root)
        fs.create_note(f"{table.root}/note", "first")
        with pytest.raises(FileExistsError):
            fs.create_note(f"{table.root}/note", "second")
    assert spark.read.parquet(f"{mart.root}/target").count() == 3


def test_table_can_move_to_another_root(spark, mart, table):
    replace_table(spark.range(3), table)
    moved_table = Datamart(mart.database, mart.root + "-new").table(table.name)
    assert replace_table(spark.range(5), moved_table).count() == 5
    assert spark.read.parquet(table.location).count() == 3


def test_concurrent_refreshes_leave_table_consistent(spark, table):
    staging_barrier = Barrier(4, timeout=120)

    def refresh(row_count):
        with stage(
            spark.newSession().range(row_count).toDF(f"run_{row_count}"), table
        ) as staged:
            staging_barrier.wait()
            staged.install()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(refresh, [1, 2, 3, 4]))
    final_df = read_table(spark, table).dropna()
    assert final_df.columns == [f"run_{final_df.count()}"]


def test_restore_previous_rolls_back_one_change_at_a_time(spark, table):
    for value in ("1", "'two'", "3.0"):
        replace_table(spark.sql(f"SELECT {value} AS value"), table)
    for expected in ("two", 1):
        restore_previous(spark, table)
        assert rows(read_table(spark, table)) == [(expected,)]
    restore_previous(spark, table)
    assert not catalog.table_exists(spark, table)
    with pytest.raises(LookupError):
        restore_previous(spark, table)


def test_merge_rewrites_only_changed_partitions(spark, table, parts):
    initial_df = parts(
        (1, "a", "x/1"), (2, "b", "x/1"), (3, "c", "emptied"), (4, "d", "quiet")
    )
    replace_table(initial_df, table, "part")
    unchanged_files = list_data_files(f"{table.location}/part=quiet")
    changes_df = parts(
        (1, "A", "x/1"), (3, None, "emptied"), (5, "E", "new"), (6, None, "absent")
    )
    for _ in range(2):
        merge_rows(
            changes_df.withColumn("deleted", isnull("value")), table, ["id"], "part"
        )
        merged = rows(read_table(spark, table))
        assert merged == [
            (1, "A", "x/1"),
            (2, "b", "x/1"),
            (4, "d", "quiet"),
            (5, "E", "new"),
        ]
    assert list_data_files(f"{table.location}/part=quiet") == unchanged_files
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 3
    assert describe_table(spark, table).count() == 3


def test_partition_writes_reject_invalid_partition_values_and_missing_columns(
    spark, table, parts
):
    replace_table(parts((1, "a", "x")), table, "part")
    with pytest.raises(ValueError, match="other partitions"):
        replace_partitions(parts((2, "b", "x")), table, "part", ["y"])
    with pytest.raises(ValueError, match="columns"):
        replace_partitions(parts((2, "b", "x")).drop("value"), table, "part", ["x"])
    with pytest.raises(ValueError, match="nulls"):
        merge_rows(parts((2, "b", None)), table, ["id"], "part")
    assert rows(read_table(spark, table)) == [(1, "a", "x")]


def test_nothing_is_published_on_row_count_mismatch(spark, table):
    with pytest.raises(RowCountMismatchError):
        replace_with_quarantine(spark.range(3), spark.range(1), table, input_rows=5)
    assert not any(
        catalog.table_exists(spark, target)
        for target in (table, get_quarantine_table(table))
    )
