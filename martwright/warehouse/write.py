"""Create and fully refresh external Parquet tables. A failed write leaves the table unchanged."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from martwright.warehouse import catalog
from martwright.warehouse.datamart import Table
from martwright.warehouse.journal import Run
from martwright.warehouse.staging import stage
from martwright.warehouse.swap import changing, resolve_committed_folder


class RowCountMismatchError(RuntimeError):
    """Raised when the output row counts do not reconcile with the input row count."""


def replace_table(
    df: DataFrame, table: Table, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table's data and schema with ``df`` and return the table."""
    with stage(df, table, partition_by) as staged:
        staged.install()
    return catalog.read_table(df.sparkSession, table)


def publish_version(
    df: DataFrame,
    table: Table,
    scheduled_at: datetime | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Like :func:`replace_table`, but move no files and return a DataFrame pinned to this version.

    Among concurrent runs, readers see the one with the latest ``scheduled_at``, falling back to the
    latest start time. A slow run that finishes after a newer one does not replace it.
    """
    run = Run(True, scheduled_at and scheduled_at.timestamp())
    with stage(df, table, partition_by, run) as staged:
        staged.install()
    return staged.read()


def create_table(
    df: DataFrame, table: Table, partition_by: str | None = None
) -> DataFrame:
    """Return the table, creating it from ``df`` if missing. Otherwise ``df`` is not evaluated."""
    spark = df.sparkSession
    resolve_committed_folder(spark, table)
    if catalog.table_exists(spark, table):
        return catalog.read_table(spark, table)
    return replace_table(df, table, partition_by)


def restore_previous(spark: SparkSession, table: Table) -> None:
    """Roll back the table's latest change, restoring its previous data and schema."""
    with changing(spark, table) as txn:
        txn.restore_previous()


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table that holds the input rows rejected from ``table``."""
    return table.companion("quarantine")


def replace_with_quarantine(
    valid_df: DataFrame,
    rejected_df: DataFrame,
    table: Table,
    input_rows: int,
    stands_for: Column | int = 1,
) -> DataFrame:
    """Refresh a table and its quarantine table if their row counts reconcile with the input.

    Counts are read from the staged files, and neither table is updated on a mismatch.
    ``stands_for`` is the number of input rows that each valid row represents.
    """
    with stage(valid_df, table) as valid, stage(
        rejected_df, get_quarantine_table(table)
    ) as rejected:
        (valid_count,) = valid.read().agg(zeroifnull(F.sum(lit(stands_for)))).first()
        rejected_count = rejected.read().count()
        if valid_count + rejected_count != input_rows:
            raise RowCountMismatchError(
                f"{table}: {valid_count} kept and {rejected_count} set aside of {input_rows}"
            )
        rejected.install()
        valid.install()
    return catalog.read_table(valid_df.sparkSession, table)
