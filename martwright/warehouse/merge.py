"""Upsert and delete rows in a partitioned table by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from martwright.warehouse.datamart import Table
from martwright.warehouse.partitions import (
    get_partition_values,
    read_partitions,
    replace_partitions,
)
from martwright.workspace import temporary_table

# Optional boolean column in a change set that marks a key for deletion.
DELETED = "deleted"


def apply_changes(
    target_df: DataFrame, changes_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` with the upserts and deletes in ``changes_df`` applied by key."""
    is_deletion = (
        col(DELETED).eqNullSafe(True) if DELETED in changes_df.columns else lit(False)
    )
    upserts_df = changes_df.filter(~is_deletion).select(*target_df.columns)
    return upserts_df.unionByName(
        target_df.join(changes_df, list(key_columns), "left_anti")
    )


def merge_rows(
    changes_df: DataFrame, table: Table, key_columns: Sequence[str], partition_by: str
) -> list[str]:
    """Merge one change per key into a table and return the rewritten partitions.

    Each row of ``changes_df`` is upserted by key, or deletes the matching row if it is marked
    ``deleted``. Keys must be non-null and determine the partition. Only affected partitions are
    read and written. The merge is idempotent, and a failure leaves the table unchanged. Merges
    into the same table must not run concurrently.
    """
    with temporary_table(changes_df) as materialized_df:
        affected_partitions = get_partition_values(materialized_df, partition_by)
        target_df = read_partitions(
            table, affected_partitions, like=materialized_df.drop(DELETED)
        )
        replace_partitions(
            apply_changes(target_df, materialized_df, key_columns),
            table,
            partition_by,
            affected_partitions,
        )
    return affected_partitions
