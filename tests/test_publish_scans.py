"""Test that successive publish runs avoid redundant scans without changing their output."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from martwright import (
    SELECT_ALL,
    Datamart,
    ParsedSources,
    PublishRequest,
    build_datamart,
    count_rows,
    publish_csv,
    replace_table,
)
from martwright.plans import publish, selects
from martwright.plans.attempts import log_attempts
from martwright.session import session_settings
from martwright.warehouse.datamart import generate_unique_name
from martwright.warehouse.staging import StagedRows
from tests.support import list_data_files, rows

HEADER = "city_id,city,AvgTemperature\n"
# Synthetic data: null keys and strings, duplicates, and blank, short and long lines. The second
# file has only the sentinel and NaN, which Parquet statistics must not treat as sentinel-only.
EDGE_CASE_FILES = {
    "a.csv": '1, Oslo ,5.5\n1, Oslo ,5.5\n,Nowhere,-0.0\n2,,-99\n3,"",\n,,\n\n4\n5,Rome,7,extra\n',
    "b.csv": "6,Lima,-99\n6,Lima,NaN\n",
}
# Maps each query to its expected log row: an initial run, two injected failures and a retry.
EXPECTED_ATTEMPTS = {
    SELECT_ALL: (1, True, 3, 10, 2),
    "SELECT nothing FROM _src_": (2, False, 3, 10, 2),
    "SELECT if(city_id = 6, raise_error('stop'), city_id) AS id FROM _src_": (
        3,
        False,
        3,
        10,
        2,
    ),
    selects.CITY_AND_TEMPERATURE: (4, True, 2, 5, 0),
}


@pytest.fixture
def job(tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    for name, lines in EDGE_CASE_FILES.items():
        (source / name).write_text(HEADER + lines)
    return PublishRequest(
        str(source), str(tmp_path), "m", generate_unique_name("db"), "t", SELECT_ALL
    )


@pytest.fixture
def formats(monkeypatch):
    """Record the input file extensions of each staged DataFrame."""
    extensions, original_stage = [], publish.stage

    def stage_spy(df, *args):
        extensions.extend({Path(path).suffix for path in df.inputFiles()})
        return original_stage(df, *args)

    monkeypatch.setattr(publish, "stage", stage_spy)
    return extensions


@pytest.fixture
def counted(spark, monkeypatch):
    """Record the input directory names of each aggregation over Parquet files."""
    scanned_dirs, df_class = [], type(spark.range(0))
    original_agg = df_class.agg

    def agg_spy(df, *exprs):
        files = [Path(path) for path in df.inputFiles() if path.endswith(".parquet")]
        scanned_dirs.extend({file.parent.name for file in files})
        return original_agg(df, *exprs)

    monkeypatch.setattr(df_class, "agg", agg_spy)
    return scanned_dirs


def with_markers(table):
    return count_rows(table, markers=table.AvgTemperature == -99)


@pytest.mark.parametrize("versioned", [False, True])
def test_refresh_from_parquet_copy_matches_refresh_from_csv(
    spark, job, formats, versioned
):
    job = replace(job, versioned=versioned)
    cache = ParsedSources()
    settings = spark.conf.getAll
    request = replace(job, select=selects.NOT_MISSING)
    from_csv = publish_csv(spark, replace(request, table="other"))
    source_rows = rows(publish_csv(spark, job, types=cache).rows)
    from_parquet = publish_csv(spark, request, types=cache)
    assert formats == [".csv", ".csv", ".parquet"]
    assert from_parquet.rows.dtypes == from_csv.rows.dtypes
    assert (rows(from_parquet.rows), from_parquet.row_count) == (rows(from_csv.rows), 5)
    assert rows(from_parquet.preview) == rows(from_csv.preview)
    assert (rows(spark.table("_src_")), spark.conf.getAll) == (source_rows, settings)


def test_parquet_copy_of_empty_source_preserves_schema(spark, job):
    for name in EDGE_CASE_FILES:
        Path(job.src, name).write_text(HEADER)
    cache = ParsedSources()
    first, second = (publish_csv(spark, job, types=cache) for _ in range(2))
    assert (second.rows.dtypes, second.row_count) == (first.rows.dtypes, 0)


@pytest.mark.parametrize("event", ["arrival", "refresh", "loss", "damage"])
def test_reparses_csv_when_source_or_parquet_copy_changes(spark, job, formats, event):
    cache = ParsedSources()
    expected = rows(publish_csv(spark, job, types=cache).rows)
    part_file = Path(job.target.location, min(list_data_files(job.target.location)))
    if event == "arrival":
        Path(job.src, "c.csv").write_text(HEADER + "7,Bern,1.5\n")
        expected.append((7, "Bern", 1.5))
    elif event == "refresh":
        replace_table(spark.range(3), job.target)
    elif event == "loss":
        part_file.unlink()
    else:
        part_file.write_bytes(b"")
    assert rows(publish_csv(spark, job, types=cache).rows) == expected
    assert formats == [".csv", ".csv"]


def test_concurrent_overwrite_is_not_reused_as_parquet_copy(spark, job, monkeypatch):
    cache = ParsedSources()
    original_install = StagedRows.install

    def install_then_overwrite(staged):
        monkeypatch.undo()
        is_current = original_install(staged)
        replace_table(spark.range(3), job.target)
        return is_current

    monkeypatch.setattr(StagedRows, "install", install_then_overwrite)
    publish_csv(spark, job, types=cache)
    assert publish_csv(spark, job, types=cache).row_count == 10


def test_parquet_copy_is_read_with_same_parallelism_as_csv(spark, job, formats):
    for name in EDGE_CASE_FILES:
        Path(job.src, name).write_text(HEADER + "1,Oslo,5.5\n" * 5000)
    cache = ParsedSources()
    conf = {"maxPartitionBytes": "64k", "openCostInBytes": "1k", "minPartitionNum": "1"}
    with session_settings(
        spark, {f"spark.sql.files.{key}": value for key, value in conf.items()}
    ):
        for _ in range(2):
            publish_csv(spark, job, types=cache)
            assert len(list_data_files(job.target.location)) == 2
    assert formats == [".csv", ".parquet"]


@pytest.mark.parametrize("versioned", [False, True])
@pytest.mark.parametrize(
    ("select", "totals"), [(SELECT_ALL, (10, 2)), (selects.NO_ROWS, (0, 0))]
)
def test_totals_and_row_count_share_one_scan(
    spark, job, counted, versioned, select, totals
):
    request = replace(job, select=select, versioned=versioned)
    report = publish_csv(spark, request, tally=with_markers)
    assert (report.totals, report.row_count, len(counted)) == (totals, totals[0], 1)


def test_superseded_run_reports_own_row_count_and_current_table_totals(spark, job):
    job = replace(job, versioned=True)
    publish_csv(spark, replace(job, scheduled_at=datetime(2020, 1, 2)))
    stale_request = replace(
        job, select=selects.NOT_MISSING, scheduled_at=datetime(2020, 1, 1)
    )
    report = publish_csv(spark, stale_request, tally=with_markers)
    assert (report.is_current, report.row_count, report.totals) == (False, 5, (10, 2))


@pytest.mark.parametrize(
    ("parse_once", "retried_from"), [(False, ".csv"), (True, ".parquet")]
)
def test_retries_can_reuse_parquet_copy(spark, job, formats, parse_once, retried_from):
    requests = [replace(job, select=sql) for sql in EXPECTED_ATTEMPTS]
    log = log_attempts(spark, requests, "avgtemperature", parse_once=parse_once)
    assert formats == [".csv", retried_from, retried_from]
    assert rows(log.drop("error")) == list(EXPECTED_ATTEMPTS.values())
    readings = [(None, -0.0), (1, 5.5), (1, 5.5), (5, 7.0), (6, "NaN")]
    assert rows(spark.table(str(job.target))) == readings


def test_table_is_counted_once_per_attempt(spark, job, counted):
    log = log_attempts(
        spark, [replace(job, select=sql) for sql in EXPECTED_ATTEMPTS], "avgtemperature"
    )
    assert counted == [job.table] * len(EXPECTED_ATTEMPTS)
    assert rows(log.drop("error")) == list(EXPECTED_ATTEMPTS.values())


def test_build_datamart_counts_each_table_once_for_reports_and_health_check(
    spark, job, counted
):
    mart = Datamart(job.database, job.target.root)
    replace_table(spark.range(3), mart.table("older"))
    queries = {
        "Whole": SELECT_ALL,
        "ids": selects.REPORTING_CITIES,
        "nothing": selects.NO_ROWS,
    }
    requests = [replace(job, table=name, select=sql) for name, sql in queries.items()]
    report = build_datamart(spark, mart, requests, parse_once=True)
    assert sorted(counted) == ["Whole", "ids", "nothing", "older"]
    assert [run.row_count for run in report.runs] == [10, 6, 0]
    expected_health = [
        ("ids", 1, 6),
        ("nothing", 3, 0),
        ("older", 1, 3),
        ("whole", 3, 10),
    ]
    assert rows(report.health) == expected_health


def test_superseded_datamart_run_reports_own_row_count(spark, job):
    job = replace(job, versioned=True)
    publish_csv(spark, replace(job, scheduled_at=datetime(2020, 1, 2)))
    stale_request = replace(
        job, select=selects.NOT_MISSING, scheduled_at=datetime(2020, 1, 1)
    )
    report = build_datamart(
        spark, Datamart(job.database, job.target.root), [stale_request]
    )
    assert (report.runs[0].row_count, rows(report.health)) == (5, [("t", 3, 10)])


@pytest.mark.parametrize(
    "second", [{"table": "T"}, {"table": "u", "database": "elsewhere"}]
)
def test_build_datamart_rejects_duplicate_table_or_other_database_before_write(
    spark, job, second
):
    mart = Datamart(job.database, job.target.root)
    with pytest.raises(ValueError, match="a different table"):
        build_datamart(spark, mart, [job, replace(job, **second)])
    assert not spark.catalog.databaseExists(job.database)
