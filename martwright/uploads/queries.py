"""Upload validation queries over the file listing and raw lines in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.datasets import load
from martwright.uploads.contents import diff_versions, find_duplicate_files
from martwright.uploads.counts import check_counts
from martwright.uploads.headers import column_names, detect_header_drift
from martwright.uploads.inference import infer_types
from martwright.uploads.union import uploaded_temperatures
from martwright.warehouse.datamart import Table
from martwright.warehouse.scratch import make_scratch_table
from martwright.warehouse.write import replace_table


def _load_uploads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "upload_files"), load(spark, data_dir, "upload_lines")


def csv_scan_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file."""
    return infer_types(load(spark, data_dir, "upload_lines"))


def csv_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names of each uploaded file, renaming blank and duplicate ones."""
    return column_names(load(spark, data_dir, "upload_lines"))


def union_uploads_by_name(
    spark: SparkSession, data_dir: str, table: Table | None = None
) -> DataFrame:
    """Publish all uploaded temperatures as one table, matching columns by their header names."""
    table = table or make_scratch_table(spark, "uploaded_temperatures")
    temperatures_df = uploaded_temperatures(load(spark, data_dir, "upload_lines"))
    return replace_table(temperatures_df, table)


def upload_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads whose header differs from that of the previous upload in the same folder."""
    return detect_header_drift(*_load_uploads(spark, data_dir))


def upload_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each upload's actual row count with its declared row count."""
    return check_counts(*_load_uploads(spark, data_dir))


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file in their folder and would double-count its rows."""
    return find_duplicate_files(*_load_uploads(spark, data_dir))


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, added and removed rows in each new version of a dataset."""
    return diff_versions(*_load_uploads(spark, data_dir))
