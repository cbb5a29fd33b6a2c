"""Audit jobs over the run log in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from martwright.audits.freshness import find_stale_tables
from martwright.audits.targets import validate_run_parameters, find_collisions
from martwright.sources.datasets import load


def publish_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each submission for missing parameters, unsafe names and a source inside its target."""
    return validate_run_parameters(load(spark, data_dir, "publish_runs"))


def location_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of tables where refreshing one would overwrite the other's files."""
    return find_collisions(load(spark, data_dir, "publish_runs"))


def stale_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that need a refresh because their source has new files."""
    runs = load(spark, data_dir, "publish_runs")
    files = load(spark, data_dir, "upload_files")
    return find_stale_tables(runs, files)
