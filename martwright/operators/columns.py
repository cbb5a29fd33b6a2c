"""Column projection helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import StructType

from martwright.functions.names import named


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to its types."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return df.select(*(named(f.name).cast(f.dataType).alias(f.name) for f in fields))


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that are evaluated once per row, even if later filters reuse them.

    Predicate pushdown through ``withColumn`` inlines the column's expression at every reference in
    the filter. Spark cannot do that with the output of a generator.
    """
    row = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(row)))
