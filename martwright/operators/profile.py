"""Column-level data profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when
from pyspark.sql.types import DataType, StructField

from martwright.functions.names import named
from martwright.sources.local_rows import create_local_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, distinct count and top value frequency.

    All counts are exact and computed in one scan. Values keep their types instead of being cast
    to strings, so Spark's equality semantics apply: all NaNs are equal, as are 0.0 and -0.0.
    """
    data_types = dict.fromkeys(field.dataType for field in df.schema)
    value_cols = {
        data_type: f"value_{index}" for index, data_type in enumerate(data_types)
    }
    cells = [
        _to_typed_cell(col_no, field, value_cols)
        for col_no, field in enumerate(df.schema)
    ]
    frequencies_df = (
        df.select(inline(array(*cells)))
        .groupBy("col_no", "is_null", *value_cols.values())
        .count()
    )
    frequency = col("count")
    is_null = col("is_null")
    profile_df = frequencies_df.groupBy("col_no").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(is_null, frequency)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.max(when(~is_null, frequency)).alias("top_count"),
    )
    names_df = create_local_df(
        df.sparkSession, enumerate(df.columns), "col_no int, col_name string"
    )
    return names_df.join(profile_df, "col_no", "left").drop("col_no").fillna(0)


def _to_typed_cell(
    col_no: int, field: StructField, value_cols: dict[DataType, str]
) -> Column:
    """Build a struct with the column's value in the field for its type and null for other types."""
    value = named(field.name)
    return struct(
        lit(col_no).alias("col_no"),
        value.isNull().alias("is_null"),
        *(
            (value if data_type == field.dataType else lit(None).cast(data_type)).alias(
                name
            )
            for data_type, name in value_cols.items()
        ),
    )
