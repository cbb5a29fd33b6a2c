"""CSV files stored as a table with one row per line, in columns ``line_no`` and ``line_text``.

This layout lets one job process thousands of files with different schemas, and distributes a
single large file across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from martwright.functions.csv_fields import field_at, split_fields
from martwright.functions.literals import to_declared_type
from martwright.functions.text import is_blank
from martwright.operators.columns import with_columns_computed_once

HEADER_LINE = 1


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file."""
    return lines.filter(col("line_no") == HEADER_LINE)


def get_data_lines(lines: DataFrame) -> DataFrame:
    """Return all lines except file headers and blank lines."""
    return lines.filter((col("line_no") != HEADER_LINE) & ~is_blank(col("line_text")))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``, the array of each line's unquoted fields."""
    return with_columns_computed_once(lines, fields=split_fields(col("line_text")))


def parse_lines(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse each data line into one row of ``schema``, mapping fields to columns by position.

    Missing fields, empty fields and values that cannot be cast to the column type become null.
    Extra fields are ignored. No data line is dropped.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return with_fields(get_data_lines(lines)).select(
        *(
            to_declared_type(field_at(col("fields"), index), field.dataType).alias(
                field.name
            )
            for index, field in enumerate(struct_type)
        )
    )
