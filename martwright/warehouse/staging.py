"""Staged writes: write a table's new data to a location that is not yet visible to readers.

The table is only updated after the write succeeds, so a failed query, a lost executor or a
killed run leaves the last good table in place.

The data is published as a *version*, written directly to its final location, if the run requests
it, if the table is already versioned, or on an object store, where a move would copy every file.
An in-flight query then keeps reading the same version, even across several refreshes.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.names import named
from martwright.sources.filesystem import FileSystem
from martwright.warehouse import catalog
from martwright.warehouse.datamart import Table
from martwright.warehouse.journal import Journal, Run
from martwright.warehouse.swap import WHOLE_TABLE, changing

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedRows:
    """Data that has been fully written but not yet published to its table."""

    spark: SparkSession
    table: Table
    entry: catalog.Entry
    run: Run

    def read(self) -> DataFrame:
        """Read the staged files so they can be validated before publishing."""
        return self.spark.read.schema(self.entry.columns).parquet(self.entry.location)

    def install(self) -> bool:
        """Publish the staged data. Return False if it is a version superseded by a newer run."""
        with changing(self.spark, self.table) as txn:
            current_change = (
                catalog.table_exists(self.spark, self.table) and txn.in_effect
            )
            if not self.run.versioned:
                txn.swap_table(self.entry, self.run)
            elif current_change and self.run.is_older_than(current_change.run):
                log.warning(
                    "%s already shows a newer run than %s",
                    self.table,
                    self.entry.location,
                )
                return False
            else:
                txn.show_version(self.entry, self.run)
            log.info("Published %s at %s", self.table, txn.folder())
        return True

    def is_shown_version(self) -> bool:
        """Return whether the table's catalog entry currently points to the staged location."""
        current_entry = catalog.get_entry(self.spark, self.table)
        return (
            current_entry is not None and current_entry.location == self.entry.location
        )

    def folder(self) -> str | None:
        """Return the published data's location, or None if another change may have replaced it."""
        if self.run.versioned:
            return self.entry.location
        change, pending_change = Journal(self.spark, self.table).state()
        is_own_swap = (
            change and change.run == self.run and WHOLE_TABLE in change.existed
        )
        return self.table.location if is_own_swap and not pending_change else None


@contextmanager
def stage(
    df: DataFrame, table: Table, partition_by: str | None = None, run: Run | None = None
) -> Iterator[StagedRows]:
    """Stage a table's full contents. A fully written version is retained even if unpublished."""
    spark, run = df.sparkSession, run or Run()
    fs = FileSystem(spark, table.root)
    # Fail before writing anything if the name refers to an object that must not be replaced.
    catalog.get_entry(spark, table)
    current_change = Journal(spark, table).state().in_effect
    if (
        run.versioned
        or fs.is_object_store()
        or current_change
        and current_change.run.versioned
    ):
        entry = None
        with fs.temporary_folder(
            table.versions_folder, keep=lambda: bool(entry)
        ) as version_dir:
            entry = _write(df, f"{version_dir}/rows", partition_by)
        yield StagedRows(spark, table, entry, replace(run, versioned=True))
    else:
        with staged_files(df, table, partition_by) as entry:
            yield StagedRows(spark, table, entry, run)


@contextmanager
def staged_files(
    df: DataFrame, table: Table, partition_by: str | None
) -> Iterator[catalog.Entry]:
    """Write ``df`` to a new staging directory and clean up any files left there on exit."""
    spark, entry = df.sparkSession, None
    fs = FileSystem(spark, table.root)

    def is_in_use() -> bool:
        """Check if the catalog points here after a swap that neither completed nor rolled back."""
        if entry is None or Journal(spark, table).state().unfinished is None:
            return False
        live_entry = catalog.get_entry(spark, table)
        return (
            live_entry is not None
            and staging_dir.rpartition("/")[2] in live_entry.location
        )

    with fs.temporary_folder(table.staging_folder, is_in_use) as staging_dir:
        entry = _write(df, f"{staging_dir}/rows", partition_by)
        yield entry


def _write(df: DataFrame, path: str, partition_by: str | None) -> catalog.Entry:
    if partition_by:
        # The catalog lists the partition column last, and directory names must match its casing.
        partition_col = named(partition_by).alias(partition_by)
        df = df.select(*map(named, df.drop(partition_by).columns), partition_col)
        # Rebalance to write one file per small partition and split large ones across tasks.
        df = df.hint("rebalance", named(partition_by))
    df.write.parquet(path, partitionBy=partition_by)
    return catalog.build_entry(df, path, partition_by)
