"""Validation of file row counts against the counts declared by their senders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, size, when, zeroifnull

from martwright.functions.csv_fields import split_fields
from martwright.functions.text import is_blank
from martwright.sources.csv_lines import HEADER_LINE


def check_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``data_rows``, ``ragged_rows`` and a row count ``verdict`` for each listed file.

    Ragged rows have more or fewer fields than the header, so a permissive read would truncate or
    pad them. Lines are pre-aggregated by field count, which leaves only a few rows per file.
    """
    is_header = col("line_no") == HEADER_LINE
    text = col("line_text")
    by_field_count = lines.groupBy("file_id", size(split_fields(text))).agg(
        bool_or(is_header).alias("is_header_width"),
        count_if(~is_header & ~is_blank(text)).alias("rows"),
    )
    counts = by_field_count.groupBy("file_id").agg(
        F.sum("rows").alias("all_rows"),
        F.sum(when(col("is_header_width"), col("rows"))).alias("regular_rows"),
    )
    data_rows = zeroifnull("all_rows")
    declared_rows = col("declared_rows")
    status = (
        when(col("regular_rows").isNull(), "no_header")
        .when(declared_rows.isNull(), "undeclared")
        .when(data_rows < declared_rows, "too_few")
        .when(data_rows > declared_rows, "too_many")
        .otherwise("ok")
    )
    return files.join(counts, "file_id", "left").select(
        "file_id",
        "declared_rows",
        data_rows.alias("data_rows"),
        zeroifnull(col("all_rows") - col("regular_rows")).alias("ragged_rows"),
        status.alias("verdict"),
    )
