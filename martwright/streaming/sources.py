"""Streaming Parquet file sources with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.datasets import TEMP_FEED_SCHEMA, TEMP_LINES_SCHEMA


def feed_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Read feed messages as a stream. Options such as ``maxBytesPerTrigger`` limit batch size."""
    return spark.readStream.schema(TEMP_FEED_SCHEMA).options(**options).parquet(folder)


def line_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Read raw export lines as a stream. Accepts the same options as :func:`feed_stream`."""
    return spark.readStream.schema(TEMP_LINES_SCHEMA).options(**options).parquet(folder)
