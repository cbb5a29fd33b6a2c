"""Compact a table's small files into fewer, larger files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, struct

from martwright.functions.names import named
from martwright.sources.filesystem import FileSystem
from martwright.warehouse import catalog
from martwright.warehouse.datamart import Table
from martwright.warehouse.swap import Turn, changing
from martwright.warehouse.write import RowCountMismatchError

log = logging.getLogger(__name__)

ROWS_PER_FILE = 500_000
# The folder where Spark's streaming file sink logs its committed files.
SINK_METADATA_DIR = "_spark_metadata"


def compact_table(
    spark: SparkSession, database: str, name: str, rows_per_file: int = ROWS_PER_FILE
) -> bool:
    """Rewrite an external Parquet table into files of at most ``rows_per_file`` rows.

    The output is written as a new version and the old files are retained, so readers are
    unaffected. Refreshes block until compaction finishes. Returns False and writes nothing if no
    file exceeds the limit and, excluding one per partition, files are at least half full on average.
    """
    table = catalog.find_table(spark, database, name)
    with changing(spark, table) as turn:
        entry = catalog.get_entry(spark, table)
        df = catalog.read_table(spark, table)
        is_streaming_sink = FileSystem(spark, entry.location).exists(
            f"{entry.location}/{SINK_METADATA_DIR}"
        )
        if is_streaming_sink or entry.using != catalog.PARQUET:
            raise catalog.ForeignTableError(
                f"{table} is a stream's sink or not plain Parquet"
            )
        partition_columns = [named(column) for column in entry.partition_by]
        file_path, row_index = (
            df.metadataColumn("_metadata")[key] for key in ("file_path", "row_index")
        )
        row_counts_df = df.groupBy(
            struct(*partition_columns).alias("partition"), file_path
        ).count()
        aggregates = F.sum("count"), F.max("count"), count_distinct("partition")
        total_rows, max_file_rows, num_partitions = (
            value or 0 for value in row_counts_df.agg(*aggregates).first()
        )
        max_files = max(num_partitions, 1) + 2 * total_rows // rows_per_file
        if max_file_rows <= rows_per_file and len(df.inputFiles()) <= max_files:
            return False
        # Each task writes at most one undersized file per partition.
        num_tasks = max(-(-total_rows // rows_per_file), 1)
        if partition_columns:
            compacted_df = df.repartitionByRange(
                num_tasks, *partition_columns, file_path, row_index
            )
        else:
            compacted_df = df.coalesce(num_tasks)
        rewrite(turn, table, compacted_df, rows_per_file, total_rows)
    log.info("Compacted the %d rows of %s", total_rows, table)
    return True


def rewrite(
    turn: Turn,
    table: Table,
    rows: DataFrame,
    rows_per_file: int,
    expected: int | None = None,
) -> None:
    """Write a new table version, check its row count if ``expected`` is given, and publish it."""
    spark, is_validated = rows.sparkSession, False
    entry = catalog.get_entry(spark, table)
    fs = FileSystem(spark, table.root)
    with fs.temporary_folder(
        table.versions_folder, keep=lambda: is_validated
    ) as version_folder:
        output_folder = fs.qualified(f"{version_folder}/rows")
        writer = rows.write.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(output_folder, partitionBy=entry.partition_by or None)
        written_count = spark.read.schema(entry.columns).parquet(output_folder).count()
        if expected not in (None, written_count):
            raise RowCountMismatchError(
                f"{table}: {written_count} of {expected} rows were written"
            )
        is_validated = True
    turn.show_version(entry.at(output_folder))
