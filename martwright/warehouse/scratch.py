"""Scratch datamarts for jobs whose caller does not specify a destination.

Their files are stored in the shared folder, which may be cleared after the application ends. Their
catalog entries are dropped when Python exits, to avoid stale entries in a persistent metastore.
"""

import atexit

from pyspark.sql import SparkSession

from martwright.functions.names import quote_name
from martwright.warehouse import catalog
from martwright.warehouse.datamart import Datamart, Table, generate_unique_name
from martwright.workspace import make_temp_path

_made: list[Datamart] = []


def make_scratch_datamart(spark: SparkSession, database: str | None = None) -> Datamart:
    """Create a datamart at a new path in the shared folder, with a new database by default."""
    mart = Datamart(
        database or generate_unique_name("scratch"), make_temp_path(spark, "datamart")
    )
    catalog.ensure_database(spark, mart.database, f"{mart.root}/{mart.database}.db")
    if database is None:
        _made.append(mart)
    return mart


def make_scratch_table(spark: SparkSession, name: str) -> Table:
    """Return a table reference in a new scratch datamart, without creating the table."""
    return make_scratch_datamart(spark).table(name)


def drop_scratch_databases(spark: SparkSession) -> None:
    """Drop the auto-named databases created by this process. Call before ``spark.stop()``."""
    while _made:
        mart = _made.pop()
        if spark.catalog.databaseExists(mart.database):
            for row in catalog.list_tables(spark, mart.database).collect():
                if not row.isTemporary:
                    catalog.drop_table(spark, mart.table(row.tableName))
            spark.sql(f"DROP DATABASE {quote_name(mart.database)}")


@atexit.register
def _drop_scratch_databases_at_exit() -> None:
    spark = _made and SparkSession.getActiveSession()
    if spark and not catalog.is_in_memory(spark):
        drop_scratch_databases(spark)
