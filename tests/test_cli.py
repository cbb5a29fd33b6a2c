import random

import pytest

from martwright import drop_table, read_table, replace_table
from martwright.cli import jobs, main
from martwright.sources.datasets import TEMP_FEED_SCHEMA
from martwright.warehouse.write import get_quarantine_table
from tests.made_up import generate_feed_messages, write_rows
from tests.support import assert_same_table, run_reference_sql, rows


@pytest.fixture
def call(spark, table):
    options = {"bucket": table.root, "datamartFolder": "/", "database": table.database}
    options |= {"table": table.name, "catalog": "in-memory"}
    return lambda *args: main(
        [*map(str, args), *(f"--{k}={v}" for k, v in options.items())]
    )


def test_publish_prints_report_and_restore_rolls_back(
    spark, table, call, tmp_path, capsys
):
    source = tmp_path / "in.csv"
    source.write_text("town;degrees\nAville;-99\nBeton;3.5\n")
    publish_args = ["publish", "--src", source, "--csv-option", "sep", ";", "--select"]
    call(*publish_args, "SELECT * FROM _src_", "--lowest", "degrees")
    output = capsys.readouterr().out
    assert all(
        part in output
        for part in ("Aville", "_src_", "double", "holds 2 rows", "row_no")
    )
    call(*publish_args, "SELECT town FROM _src_")
    call("restore")
    assert rows(read_table(spark, table)) == [("Aville", -99.0), ("Beton", 3.5)]


def test_missing_argument_exits_with_error(call, capsys):
    with pytest.raises(SystemExit) as exc_info:
        call("publish", "--src", "anything")
    assert exc_info.value.code == 2 and "--select" in capsys.readouterr().err


def test_run_publishes_job_result(spark, table, call, awkward_dir):
    call("run", "publish_request_check", "--data-dir", awkward_dir)
    assert_same_table(
        read_table(spark, table), run_reference_sql("request_verdicts", awkward_dir)
    )


def test_run_passes_target_table_to_self_publishing_job(
    spark, table, call, awkward_dir
):
    call("run", "publish_clean_daily", "--data-dir", awkward_dir)
    reasons = read_table(spark, get_quarantine_table(table)).select("reason").distinct()
    assert rows(reasons) == [("bad_date",), ("no_city",), ("no_value",)]


def test_indexed_uploads_can_be_checked_for_duplicates(spark, table, call, tmp_path):
    source = tmp_path / "in"
    data_dir = tmp_path / "data"
    source.mkdir()
    for name, text in {"a": "id\n1\n2\n", "b": "id\n2\n1\n", "c": "id\n1\n2\n"}.items():
        (source / f"{name}.csv").write_text(text)
    main(["index", f"--src={source}", f"--data-dir={data_dir}", "--catalog=in-memory"])
    call("run", "duplicate_uploads", "--data-dir", data_dir)
    assert rows(read_table(spark, table).drop("src_folder")) == [(3, 1, 3)]


def test_stream_processes_available_data_and_stops(spark, table, call, tmp_path):
    messages = generate_feed_messages(random.Random(1))
    (tmp_path / "inbox").mkdir()
    write_rows(tmp_path / "inbox" / "0.parquet", TEMP_FEED_SCHEMA, messages)
    call("stream", "hourly_delays", "--src", tmp_path / "inbox", "--batch-bytes", 10**6)
    assert read_table(spark, table).groupBy().sum("delivery_count").first()[0] == len(
        messages
    )


def test_compact_merges_files_and_recover_reregisters_table(spark, table, call, capsys):
    replace_table(spark.range(0, 40, 1, 4), table)
    call("compact")
    drop_table(spark, table)
    mart_args = [
        f"--bucket={table.root}",
        "--datamartFolder=/",
        f"--database={table.database}",
    ]
    main(["recover", *mart_args, "--catalog=in-memory"])
    assert (
        "40" in capsys.readouterr().out
        and len(read_table(spark, table).inputFiles()) == 1
    )


def test_every_job_has_single_line_help_text():
    assert "heat_waves" in jobs() and "load" not in jobs()
    assert all(job.__doc__ and "\n" not in job.__doc__ for job in jobs().values())
