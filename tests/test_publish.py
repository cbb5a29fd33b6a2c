from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader

from martwright import (
    SELECT_ALL,
    Datamart,
    InferredTypes,
    NotAQueryError,
    PublishRequest,
    explore_csv,
    publish_all,
    publish_csv,
)
from martwright.plans import selects
from martwright.plans.attempts import log_attempts
from martwright.plans.request import REQUIRED_FIELDS
from martwright.warehouse.datamart import build_storage_uri, generate_unique_name
from martwright.warehouse.health import get_datamart_health
from tests.support import list_data_files, rows

HEADER = "city_id,obs_year,obs_month,obs_day,AvgTemperature\n"


@pytest.fixture
def job(tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    (source / "a.csv").write_text(
        HEADER + "1,2020,2,29,50.0\n1,2020,2,3,-99\n1,2020,2,30,7\n"
    )
    (source / "b.csv").write_text(
        HEADER + "1,2020,2,1,-0.25\n" * 2 + "2,2020,3,1,NaN\n,,,,\n"
    )
    return PublishRequest(
        str(source), str(tmp_path), "/m//", generate_unique_name("db"), "t", SELECT_ALL
    )


@pytest.fixture
def inferences(monkeypatch):
    """Record the CSV paths read without a schema; each costs an extra schema inference pass."""
    paths, original_csv = [], DataFrameReader.csv

    def csv_spy(reader, path, schema=None):
        if schema is None:
            paths.append(path)
        return original_csv(reader, path, schema)

    monkeypatch.setattr(DataFrameReader, "csv", csv_spy)
    return paths


def test_publish_creates_external_table_and_returns_report(spark, job, tmp_path):
    report = publish_csv(spark, job)
    assert report.row_count == report.rows.count() == report.preview.count() == 7
    assert spark.catalog.getTable(f"{job.database}.t").tableType == "EXTERNAL"
    assert rows(spark.read.parquet(str(tmp_path / "m" / "t"))) == rows(report.rows)
    assert {(job.database, "t", False), ("", "_src_", True)} <= set(rows(report.tables))
    assert rows(report.columns)[::4] == [
        (1, "city_id", "int", None),
        (5, "AvgTemperature", "double", None),
    ]


def test_republish_overwrites_rows_schema_and_files(spark, job):
    publish_csv(spark, job)
    first_files = list_data_files(job.target.location)
    report = publish_csv(spark, replace(job, select=selects.REPORTING_CITIES))
    assert (report.rows.columns, rows(report.rows)) == (["city_id"], [(1,), (2,)])
    assert not first_files.keys() & list_data_files(job.target.location).keys()


def test_session_reads_fresh_data_after_republish(spark, job):
    assert (
        publish_csv(spark, job).row_count == spark.table(str(job.target)).count() == 7
    )
    Path(job.src, "c.csv").write_text(HEADER + "3,2021,1,1,1.5\n")
    assert (
        publish_csv(spark, job).row_count == spark.table(str(job.target)).count() == 8
    )


def test_failed_runs_preserve_last_good_table_and_next_run_succeeds(spark, job):
    queries = [
        "SELECT nothing FROM _src_",
        SELECT_ALL,
        "SELECT nothing FROM _src_",
        "SELECT if(city_id = 2, raise_error('made-up fault'), city_id) AS id FROM _src_",
        selects.CITY_AND_TEMPERATURE,
    ]
    log = log_attempts(
        spark, [replace(job, select=sql) for sql in queries], "avgtemperature"
    )
    assert rows(log.drop("error")) == [
        (1, False, None, None, None),
        (2, True, 5, 7, 1),
        (3, False, 5, 7, 1),
        (4, False, 5, 7, 1),
        (5, True, 2, 5, 0),
    ]
    assert "made-up fault" in log.collect()[3].error


def test_retry_publishes_file_added_after_failure(spark, job):
    def generate_requests():
        yield replace(job, select="SELECT nothing FROM _src_")
        Path(job.src, "c.csv").write_text(HEADER + "3,2021,1,1,1.5\n")
        yield job

    log = log_attempts(spark, generate_requests(), "avgtemperature")
    assert rows(log.select("succeeded", "row_count")) == [(False, None), (True, 8)]


def test_retries_reuse_inferred_schema_until_file_changes(spark, job, inferences):
    def generate_requests():
        yield from (job, replace(job, select="SELECT nothing FROM _src_"), job)
        assert len(inferences) == 1
        source_file = Path(job.src, "b.csv")
        source_file.write_text(source_file.read_text().replace("2,2020", "x,2020"))
        yield job

    log_attempts(spark, generate_requests(), "avgtemperature")
    assert len(inferences) == 2
    assert rows(spark.table(str(job.target)).select("city_id"))[-1] == ("x",)


def test_versioned_refreshes_reuse_inferred_schema_until_file_is_added(
    spark, job, inferences
):
    request = replace(job, versioned=True)
    schema_cache = InferredTypes()
    first, second = (
        publish_csv(spark, request, types=schema_cache).rows for _ in range(2)
    )
    assert (second.dtypes, rows(second), len(inferences)) == (
        first.dtypes,
        rows(first),
        1,
    )
    Path(job.src, "c.csv").write_text(HEADER + "3000000000,2021,1,1,1.5\n")
    third = publish_csv(spark, request, types=schema_cache).rows
    assert (rows(third)[-1], len(inferences)) == ((3_000_000_000, 2021, 1, 1, 1.5), 2)


def test_audit_receives_staged_rows_and_can_abort_publish(spark, job):
    def fail_audit(staged_df):
        raise ValueError(f"only {staged_df.count()} rows")

    publish_csv(spark, job)
    with pytest.raises(ValueError, match="only 2 rows"):
        publish_csv(spark, replace(job, select=selects.REPORTING_CITIES), fail_audit)
    assert spark.table(str(job.target)).count() == 7


@pytest.mark.parametrize("parameter", REQUIRED_FIELDS)
@pytest.mark.parametrize("blank", [None, "", "  "])
def test_rejects_blank_required_fields(job, parameter, blank):
    with pytest.raises(ValueError, match=parameter):
        replace(job, **{parameter: blank})


@pytest.mark.parametrize("parameter", ["database", "table"])
@pytest.mark.parametrize("name", ["..", "a/b", "a.b", "a b", "a`", "é", "a\n"])
def test_rejects_unsafe_identifiers(job, parameter, name):
    with pytest.raises(ValueError, match=f"Invalid {parameter} name"):
        replace(job, **{parameter: name})


@pytest.mark.parametrize(
    "src",
    [
        "{}/m/t",
        "file:{}//m/t/",
        "{}/m/t/x.csv",
        "{}/in/../m/t",
        "{}/m/*/*.csv",
        "{}/{{in,m/t}}",
    ],
)
def test_rejects_source_inside_target_before_writing(spark, job, tmp_path, src):
    with pytest.raises(ValueError, match="inside the target"):
        publish_csv(spark, replace(job, src=src.format(tmp_path)))
    assert not (tmp_path / "m").exists() and not spark.catalog.databaseExists(
        job.database
    )


def test_allows_source_sharing_name_prefix_with_target(spark, job):
    assert (
        publish_csv(spark, replace(job, datamart_folder="/", table="i")).row_count == 7
    )


def test_ddl_statement_or_missing_source_creates_no_database(spark, job):
    with pytest.raises(NotAQueryError):
        publish_csv(spark, replace(job, select="DROP DATABASE default"))
    with pytest.raises(AnalysisException):
        publish_csv(spark, replace(job, src=job.src + "-absent"))
    assert not spark.catalog.databaseExists(job.database)


@pytest.mark.parametrize(
    ("bucket", "folder", "root"),
    [
        ("weather", "/marts//x.db/", "s3a://weather/marts/x.db"),
        ("weather/", "/", "s3a://weather"),
        ("hdfs://node:8020/data/", "x", "hdfs://node:8020/data/x"),
        ("file:///data", "x", "file:///data/x"),
        ("/data//", "/x", "/data/x"),
    ],
)
def test_build_storage_uri_normalizes_slashes(bucket, folder, root):
    assert build_storage_uri(bucket, folder) == root


@pytest.mark.parametrize("versioned", [False, True])
def test_partitioned_table_has_one_directory_per_value_including_null(
    spark, job, versioned
):
    report = publish_csv(
        spark, replace(job, partition_by="Obs_Month", versioned=versioned)
    )
    assert (
        len({Path(path).parent for path in list_data_files(report.table.location)}) == 3
    )
    month_counts = spark.table(str(job.target)).groupBy("obs_month").count()
    assert rows(month_counts) == [(None, 1), (2, 5), (3, 1)]


def test_versioned_table_stays_versioned(spark, job):
    first = publish_csv(spark, replace(job, versioned=True))
    publish_csv(spark, replace(job, select=selects.REPORTING_CITIES))
    assert (first.rows.count(), spark.table(str(job.target)).count()) == (7, 2)


def test_publish_all_creates_one_table_per_request(spark, job):
    queries = {
        "valid": selects.NOT_MISSING,
        "nothing": selects.NO_ROWS,
        "celsius": selects.CELSIUS_READINGS,
        "joined": f"SELECT * FROM _src_ LEFT ANTI JOIN {job.database}.celsius USING (city_id)",
    }
    publish_all(
        spark, [replace(job, table=name, select=sql) for name, sql in queries.items()]
    )
    health = get_datamart_health(spark, Datamart(job.database, job.target.root))
    assert rows(health) == [
        ("celsius", 3, 3),
        ("joined", 5, 2),
        ("nothing", 5, 0),
        ("valid", 5, 5),
    ]
    assert rows(spark.table(f"{job.database}.celsius"))[-1] == (
        1,
        date(2020, 2, 29),
        10.0,
    )


def test_publish_preserves_arrays_structs_maps_and_decimals(spark, job):
    months = publish_csv(spark, replace(job, select=selects.CITY_MONTHS)).rows
    readings = [(1, -0.25), (1, -0.25), (29, 50.0)]
    assert rows(months) == [
        (1, date(2020, 2, 1), readings, Decimal("-0.3"), {"valid": 3, "missing": 1}),
        (2, date(2020, 3, 1), [], None, {"valid": 0, "missing": 1}),
    ]


def test_explore_csv_returns_lowest_readings_with_nan_last(spark, job):
    report = explore_csv(spark, job, "AvgTemperature")
    lowest_rows = rows(report.lowest.select("row_no", "AvgTemperature"))
    assert lowest_rows == [(1, -0.25), (2, -0.25), (3, 7.0), (4, 50.0), (5, "NaN")]
    assert (job.database,) in rows(report.databases)


def test_parse_once_reuses_full_copy_of_source_until_overwritten(spark, job):
    origin_sql = (
        "SELECT DISTINCT endswith(input_file_name(), '.csv') AS is_csv FROM _src_"
    )
    queries = [
        ("from_text", selects.NOT_MISSING),
        ("whole", SELECT_ALL),
        ("from_copy", selects.NOT_MISSING),
        ("origin", origin_sql),
        ("whole", selects.NO_ROWS),
        ("later_origin", origin_sql),
    ]
    requests = [replace(job, table=name, select=sql) for name, sql in queries]
    tables = {
        run.table.name: run.rows
        for run in publish_all(spark, requests, parse_once=True)
    }
    assert tables["from_copy"].dtypes == tables["from_text"].dtypes
    assert rows(tables["from_copy"]) == rows(tables["from_text"])
    assert (rows(tables["origin"]), rows(tables["later_origin"])) == (
        [(False,)],
        [(True,)],
    )
