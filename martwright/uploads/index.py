"""Indexing of CSV files into the ``files`` and ``lines`` DataFrames used by the upload checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
)

from martwright.operators.ordering import number_rows
from martwright.operators.running import RunningAggregate, with_running_aggregates
from martwright.workspace import materialize


def index_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return ``files`` and ``lines`` for all non-empty text files at or under ``path``.

    ``arrived_at`` is the file's modification time, and ``declared_rows`` is always null.
    Large files are read in parallel splits. A line's number is its position in its split plus the
    line counts of the file's earlier splits, so no file has to be sorted or read by a single task.
    """
    raw_lines = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("arrived_at"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        ),
        "text",
    )
    splits = with_running_aggregates(
        raw_lines.groupBy("uri", "arrived_at", "split").agg(
            F.min("place").alias("first_place"), count("*").alias("size")
        ),
        ["uri"],
        ["split"],
        lines_before=RunningAggregate("sum", col("size"), "before"),
    )
    listing = number_rows(
        splits.filter("lines_before = 0").select("uri", "arrived_at"), "uri"
    )
    file_id = col("row_no").alias("file_id")
    split_offsets = splits.join(listing, "uri").select(
        "uri",
        "split",
        file_id,
        (col("first_place") - col("lines_before")).alias("start"),
    )
    lines = raw_lines.join(
        materialize(split_offsets, "starts"), ["uri", "split"], "left"
    ).select("file_id", (col("place") - col("start") + 1).alias("line_no"), "line_text")
    # Escape plus signs first: they are literal in a URI, but url_decode treats them as spaces.
    decoded_path = url_decode(replace("uri", lit("+"), lit("%2B")))
    files = listing.select(
        file_id,
        regexp_replace(decoded_path, "/[^/]*$", "").alias("src_folder"),
        substring_index(decoded_path, "/", -1).alias("file_name"),
        "arrived_at",
        lit(None).cast("bigint").alias("declared_rows"),
    )
    return files, lines
