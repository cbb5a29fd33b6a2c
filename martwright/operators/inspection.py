"""Table inspection helpers: previews, row counts and lowest values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count, count_if, row_number

from martwright.functions.names import named
from martwright.functions.readings import MISSING_SENTINEL

PAGE_ROWS = 20


def preview(df: DataFrame, n: int = PAGE_ROWS) -> DataFrame:
    """Return up to ``n`` arbitrary rows. Spark stops scanning once it reaches the limit."""
    return df.limit(n)


def count_rows(df: DataFrame, **conditions: Column) -> DataFrame:
    """Return a single row with ``row_count``. On Parquet, this count reads no column data.

    Each entry in ``conditions`` adds a column that counts the matching rows in the same scan.
    """
    match_counts = (
        count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return df.agg(count("*").alias("row_count"), *match_counts)


def drop_sentinel(
    df: DataFrame, column: str, sentinel: float = MISSING_SENTINEL
) -> DataFrame:
    """Drop rows where ``column`` is null or equals the missing-value sentinel. NaN is kept."""
    return df.filter(_measure(df, column) != sentinel)


def lowest(
    df: DataFrame,
    column: str,
    k: int = PAGE_ROWS,
    sentinel: float = MISSING_SENTINEL,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` rows with the lowest non-missing ``column`` values, numbered in ``row_no``.

    Each task keeps only its ``k`` lowest rows, which avoids a global sort, and the row-numbering
    window processes at most ``k`` rows.
    """
    sort_keys = [_measure(df, column), *map(named, tiebreak)]
    bottom_k = drop_sentinel(df, column, sentinel).orderBy(*sort_keys).limit(k)
    return bottom_k.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("row_no"), "*"
    )


def _measure(df: DataFrame, column: str) -> Column:
    """Return the column, casting strings to double and unparseable values to null.

    A single non-numeric value makes schema inference read a numeric column as strings.
    """
    ((_, data_type),) = df.select(named(column)).dtypes
    return named(column).try_cast("double") if data_type == "string" else named(column)
