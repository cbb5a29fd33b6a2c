"""CSV header parsing and schema drift detection between consecutive file versions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    count,
    least,
    lit,
    lower,
    nullif,
    posexplode,
    size,
    sort_array,
    when,
)

from martwright.functions.csv_fields import split_fields
from martwright.sources.csv_lines import get_header_lines
from martwright.uploads.succession import with_previous_file


def extract_header_fields(lines: DataFrame) -> DataFrame:
    """Return ``file_id``, 1-based ``col_no`` and ``raw_name`` (null if empty) per header field."""
    fields = get_header_lines(lines).select(
        "file_id", posexplode(split_fields(col("line_text")))
    )
    raw_name = nullif(col("col"), lit(""))
    return fields.select(
        "file_id", (col("pos") + 1).alias("col_no"), raw_name.alias("raw_name")
    )


def lower_case_names(header: Column) -> Column:
    """Split a header line into lowercase names, since Spark resolves columns case-insensitively."""
    return split_fields(lower(header))


def column_names(lines: DataFrame) -> DataFrame:
    """Return each header field with the ``col_name`` that queries use to reference it.

    An empty name becomes ``_c`` followed by its 0-based position. Duplicate names, compared
    case-insensitively, get their position appended.
    """
    raw_name = col("raw_name")
    position = (col("col_no") - 1).cast("string")
    is_duplicate = count("*").over(Window.partitionBy("file_id", lower(raw_name))) > 1
    col_name = (
        when(raw_name.isNull(), concat(lit("_c"), position))
        .when(is_duplicate, concat(raw_name, position))
        .otherwise(raw_name)
    )
    return extract_header_fields(lines).withColumn("col_name", col_name)


def detect_header_drift(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Find files whose column names differ from their folder's previous file with a header.

    ``added`` and ``removed`` columns change the published schema. ``shifted`` means that a position
    has a different name, so reading both files together would misalign their columns.
    """
    headers = get_header_lines(lines).select(
        "file_id", lower_case_names(col("line_text")).alias("names")
    )
    versions = files.select("file_id", "src_folder", "arrived_at").join(
        headers, "file_id"
    )
    names = col("names")
    previous_names = col("previous.names")
    min_length = least(size(names), size(previous_names))
    return (
        with_previous_file(versions, carry=["names"])
        .filter(names != previous_names)
        .select(
            "file_id",
            "src_folder",
            col("previous.file_id").alias("previous_file_id"),
            sort_array(array_except(names, previous_names)).alias("added"),
            sort_array(array_except(previous_names, names)).alias("removed"),
            (
                F.slice(names, 1, min_length) != F.slice(previous_names, 1, min_length)
            ).alias("shifted"),
        )
    )
