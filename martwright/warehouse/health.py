"""Health checks that verify published tables can be described and read."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from martwright.functions.names import named
from martwright.operators.inspection import count_rows
from martwright.sources.local_rows import create_local_df
from martwright.warehouse import catalog
from martwright.warehouse.datamart import Datamart, Table

log = logging.getLogger(__name__)

_HEALTH_SCHEMA = "tbl_name string, column_count int, row_count bigint"
_COLUMN_SCHEMA = (
    "tbl_name string, col_no int, col_name string, data_type string, "
    "row_count bigint, value_count bigint"
)


def log_row_count(spark: SparkSession, table: Table) -> int:
    """Log and return a table's row count. This runs eagerly and opens every data file."""
    row_count = count_rows(catalog.read_table(spark, table)).first().row_count
    log.info("%s holds %d rows", table, row_count)
    return row_count


def get_table_health(spark: SparkSession, table: Table) -> DataFrame:
    """Return one row with the table's name, column count and row count."""
    columns = catalog.describe_table(spark, table).collect()
    return count_rows(catalog.read_table(spark, table)).select(
        lit(table.name).alias("tbl_name"),
        lit(len(columns)).alias("column_count"),
        "row_count",
    )


def get_datamart_health(spark: SparkSession, mart: Datamart) -> DataFrame:
    """Union :func:`get_table_health` for all tables in the database, counting them in parallel."""
    table_names = catalog.list_table_names(spark, mart.database)
    health_dfs = [get_table_health(spark, mart.table(name)) for name in table_names]
    return reduce(
        lambda acc, df: acc.union(df),
        health_dfs,
        create_local_df(spark, [], _HEALTH_SCHEMA),
    )


def get_column_health(spark: SparkSession, mart: Datamart) -> DataFrame:
    """Return the data type, row count and non-null count for each column of each table."""

    def profile_columns(table: Table) -> DataFrame:
        columns = catalog.describe_table(spark, table).drop("comment").collect()
        column_stats = (
            struct(*map(lit, column), count("*"), count(named(column.col_name)))
            for column in columns
        )
        stats_df = catalog.read_table(spark, table).agg(
            array(*column_stats).alias("columns")
        )
        return stats_df.select(lit(table.name), inline("columns"))

    health_dfs = [
        profile_columns(mart.table(name))
        for name in catalog.list_table_names(spark, mart.database)
    ]
    return reduce(
        lambda acc, df: acc.union(df),
        health_dfs,
        create_local_df(spark, [], _COLUMN_SCHEMA),
    )
