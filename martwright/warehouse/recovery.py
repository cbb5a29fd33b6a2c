"""Rebuild a lost catalog, or populate a new one, from a datamart's root folder."""

from dataclasses import replace

from pyspark.sql import SparkSession

from martwright.functions.names import is_valid_name
from martwright.sources.filesystem import FileSystem
from martwright.warehouse import catalog
from martwright.warehouse.compaction import SINK_METADATA_DIR
from martwright.warehouse.datamart import HISTORY, Datamart, Table
from martwright.warehouse.journal import Change, Journal
from martwright.warehouse.swap import (
    WHOLE_TABLE,
    get_backup_folder,
    resolve_committed_folder,
)

# Marker file that Spark creates after committing a batch write.
_SUCCESS = "_SUCCESS"


def recover_catalog(spark: SparkSession, mart: Datamart) -> list[Table]:
    """Register and return Parquet tables under the datamart root that are missing from the catalog.

    Each table is recovered as of its last committed change; earlier versions and incomplete writes
    are ignored. Folders committed by other Spark jobs also count as tables. Existing catalog
    entries are left unchanged. No files are written, and none are moved unless a killed run left a
    partition swap incomplete.
    """
    catalog.ensure_database(spark, mart.database)
    fs = FileSystem(spark, mart.root)
    registered_tables = []
    # A table whose refresh was killed between its two renames has a history but no data folder.
    names = {*fs.names_in(mart.root), *fs.names_in(f"{mart.root}/{HISTORY}")}
    for table in map(mart.table, sorted(filter(is_valid_name, names))):
        if not catalog.table_exists(spark, table) and (
            entry := _infer_published_entry(spark, table)
        ):
            catalog.register(spark, table, entry)
            registered_tables.append(table)
    return registered_tables


def _infer_published_entry(spark: SparkSession, table: Table) -> catalog.Entry | None:
    fs = FileSystem(spark, table.root)
    committed_change, pending_change = Journal(spark, table).state()
    folder = _find_original_folder(spark, table, pending_change)
    if folder is None:
        return None
    folder = fs.qualified(
        folder + (committed_change.version if committed_change else "")
    )
    if committed_change and committed_change.after.partition_by and fs.exists(folder):
        # Partition column types are recorded only in the journal, not in the folder names.
        return committed_change.after.at(folder)
    if not (
        committed_change
        or any(
            fs.exists(f"{folder}/{marker}") for marker in (_SUCCESS, SINK_METADATA_DIR)
        )
    ):
        return None
    partition_by, leaf_folder = [], folder
    while partitions := fs.names_in(leaf_folder, "*=*"):
        partition_by = [*partition_by, partitions[0].partition("=")[0]]
        leaf_folder = f"{leaf_folder}/{partitions[0]}"
    if not fs.names_in(leaf_folder, "*.parquet"):
        return None
    return replace(
        catalog.build_entry(spark.read.parquet(folder), folder),
        partition_by=partition_by,
    )


def _find_original_folder(
    spark: SparkSession, table: Table, pending_change: Change | None
) -> str | None:
    """Locate the table's folder from before ``pending_change``, or return None if it had none."""
    if pending_change is None or not pending_change.existed:
        return table.location
    if WHOLE_TABLE not in pending_change.existed:
        resolve_committed_folder(spark, table)
        return table.location
    if not pending_change.existed[WHOLE_TABLE]:
        return None
    backup_folder = get_backup_folder(table, pending_change)
    return (
        backup_folder
        if FileSystem(spark, backup_folder).exists(backup_folder)
        else table.location
    )
