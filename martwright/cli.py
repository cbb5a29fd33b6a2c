"""Command-line interface: ``python -m martwright`` or ``spark-submit martwright/__main__.py``."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.inspection import lowest
from martwright.plans.publish import publish_csv
from martwright.plans.request import PublishRequest
from martwright.sources.datasets import load, save
from martwright.streaming import readings, spells, summaries
from martwright.streaming.changes import compact_changes, is_changelog_view
from martwright.streaming.sinks import await_streams
from martwright.streaming.sources import feed_stream, line_stream
from martwright.uploads.index import index_files
from martwright.warehouse.compaction import ROWS_PER_FILE, compact_table
from martwright.warehouse.datamart import Datamart, Table, build_storage_uri
from martwright.warehouse.health import get_datamart_health
from martwright.warehouse.recovery import recover_catalog
from martwright.warehouse.write import replace_table, restore_previous

_JOB_PACKAGES = "operators uploads audits quality feed climate spatial models".split()
_FEED_STREAMS = {
    "current_readings": readings.keep_current_readings,
    "lowest_readings": readings.keep_lowest_readings,
    "hourly_delays": summaries.keep_hourly_delays,
    "reporting_spells": spells.keep_spells,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The Spark launcher configures the master, storage and metastore."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    builder = SparkSession.builder.config(
        "spark.sql.catalogImplementation", args.catalog
    )
    args.command(builder.getOrCreate(), args)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the available jobs by name: the public functions of the ``queries`` modules."""
    modules = (
        importlib.import_module(f"{__package__}.{name}.queries")
        for name in _JOB_PACKAGES
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--catalog", choices=["hive", "in-memory"], default="hive"
    )
    mart_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    mart_parser.add_argument(
        "--bucket", required=True, help="an S3 bucket's name, or any storage URI"
    )
    mart_parser.add_argument(
        "--datamart-folder", "--datamartFolder", required=True, metavar="FOLDER"
    )
    mart_parser.add_argument("--database", required=True)
    table_parser = argparse.ArgumentParser(add_help=False, parents=[mart_parser])
    table_parser.add_argument("--table", required=True)

    parser = argparse.ArgumentParser(prog="martwright")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, parent: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=[parent]
        )
        subparser.set_defaults(command=handler)
        return subparser

    _add_publish_options(add_command("publish", _publish, table_parser))
    _add_run_options(add_command("run", _run, table_parser))
    _add_stream_options(add_command("stream", _stream, table_parser))
    add_command("restore", _restore, table_parser)
    add_command("recover", _recover, mart_parser)
    compact_parser = add_command("compact", _compact, table_parser)
    compact_parser.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    index_parser = add_command("index", _index, session_parser)
    index_parser.add_argument(
        "--src", required=True, help="the folder of the uploaded CSV files"
    )
    index_parser.add_argument(
        "--data-dir", required=True, help="the data folder to add them to"
    )
    return parser


def _add_publish_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--src", required=True, help="a CSV file, folder or glob pattern"
    )
    parser.add_argument("--select", required=True, help="a query over the view _src_")
    parser.add_argument(
        "--schema", help="the files' columns, such as 'id bigint, name string'"
    )
    parser.add_argument(
        "--csv-option", nargs=2, action="append", metavar=("NAME", "VALUE")
    )
    parser.add_argument(
        "--wall-clock", action="store_true", help="infer times as timestamp_ntz"
    )
    parser.add_argument(
        "--partition-by", metavar="COLUMN", help="write a folder per value"
    )
    parser.add_argument(
        "--versioned", action="store_true", help="add a version; move no files"
    )
    parser.add_argument("--scheduled-at", type=datetime.fromisoformat, metavar="TIME")
    parser.add_argument(
        "--lowest", metavar="COLUMN", help="also show its 20 lowest readings"
    )


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    job_descriptions = (
        f"  {name}\n      {job.__doc__}" for name, job in jobs().items()
    )
    parser.epilog = "\n".join(["jobs:", *job_descriptions])
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.add_argument(
        "job", choices=jobs(), metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the Parquet data sets"
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=["lines", "region_days", *_FEED_STREAMS])
    parser.add_argument(
        "--src", required=True, help="the folder into which Parquet files arrive"
    )
    parser.add_argument(
        "--data-dir", help="for region_days, the folder of the two registers"
    )
    parser.add_argument(
        "--every", help="keep running, with a batch this often: '10 minutes'"
    )
    parser.add_argument(
        "--batch-bytes", help="how many bytes of new files a batch takes at most"
    )


def _get_target_table(args: argparse.Namespace) -> Table:
    return Table(
        args.database, args.table, build_storage_uri(args.bucket, args.datamart_folder)
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a query over CSV files as an external Parquet table, and check the table."""
    request = PublishRequest(
        args.src,
        args.bucket,
        args.datamart_folder,
        args.database,
        args.table,
        args.select,
        schema=args.schema,
        csv_options=dict(args.csv_option or ()),
        wall_clock=args.wall_clock,
        partition_by=args.partition_by,
        versioned=args.versioned,
        scheduled_at=args.scheduled_at,
    )
    report = publish_csv(spark, request)
    for df in (report.preview, report.tables, report.columns):
        df.show(df.count())
    if report.is_current:
        print(f"{report.table} holds {report.row_count} rows")
    else:
        print(
            f"{report.row_count} rows were written, but {report.table} shows a newer run"
        )
    if args.lowest:
        lowest(report.rows, args.lowest).show()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a validation or analysis job on a data directory and publish its result."""
    job = jobs()[args.job]
    table = _get_target_table(args)
    if "table" in inspect.signature(job).parameters:
        job(spark, args.data_dir, table=table).show()
    else:
        replace_table(job(spark, args.data_dir), table).show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table from the files that have arrived since the last run."""
    table = _get_target_table(args)
    options = {"maxBytesPerTrigger": args.batch_bytes} if args.batch_bytes else {}
    source = (line_stream if args.job == "lines" else feed_stream)(
        spark, args.src, **options
    )
    if args.job == "lines":
        queries = readings.append_lines(source, table, args.every)
    elif args.job == "region_days":
        if not args.data_dir:
            raise SystemExit("region_days needs --data-dir")
        lookup_tables = (
            load(spark, args.data_dir, name) for name in ("cities", "countries")
        )
        queries = [
            summaries.keep_region_days(source, *lookup_tables, table, args.every)
        ]
    else:
        queries = [_FEED_STREAMS[args.job](source, table, every=args.every)]
    await_streams(*queries)


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back a table's latest refresh."""
    restore_previous(spark, _get_target_table(args))


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register all tables in a datamart directory in a new or lost database and report counts."""
    mart = Datamart(args.database, build_storage_uri(args.bucket, args.datamart_folder))
    recover_catalog(spark, mart)
    health = get_datamart_health(spark, mart)
    health.show(health.count())


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table's small files or the changelog written by a stream."""
    table = _get_target_table(args)
    if is_changelog_view(spark, table):
        compact_changes(spark, table, args.rows_per_file)
    else:
        compact_table(spark, table.database, table.name, args.rows_per_file)


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Index a directory of uploaded CSV files into the two datasets used by the upload checks."""
    files, lines = index_files(spark, args.src)
    save(lines, args.data_dir, "upload_lines")
    save(files, args.data_dir, "upload_files")
