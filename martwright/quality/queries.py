"""Cleaning jobs and data quality checks for the exports in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from martwright.quality.completeness import (
    fill_gaps,
    find_gaps,
    compute_yearly_coverage,
)
from martwright.quality.daily import load_daily, publish_clean
from martwright.quality.faults import flag_sensor_faults
from martwright.quality.lines import build_line_audit, publish_lines
from martwright.quality.register import check_against_registry
from martwright.sources.csv_lines import parse_lines
from martwright.sources.datasets import CITY_TEMPS_SCHEMA, load
from martwright.warehouse.catalog import read_table
from martwright.warehouse.datamart import Table
from martwright.warehouse.health import log_row_count
from martwright.warehouse.scratch import make_scratch_table
from martwright.warehouse.write import get_quarantine_table, replace_table


def publish_raw_files(
    spark: SparkSession, data_dir: str, table: Table | None = None
) -> DataFrame:
    """Publish uncleaned exports with a declared schema, keeping every data line."""
    table = table or make_scratch_table(spark, "raw_readings")
    df = replace_table(
        parse_lines(load(spark, data_dir, "temp_lines"), CITY_TEMPS_SCHEMA), table
    )
    log_row_count(spark, table)
    return df


def publish_with_quarantine(
    spark: SparkSession, data_dir: str, table: Table | None = None
) -> DataFrame:
    """Publish valid lines from raw exports, quarantine the rest, and return a per-line audit."""
    table = table or make_scratch_table(spark, "readings")
    published_df = publish_lines(load(spark, data_dir, "temp_lines"), table)
    return build_line_audit(
        published_df, read_table(spark, get_quarantine_table(table))
    )


def publish_clean_daily(
    spark: SparkSession, data_dir: str, table: Table | None = None
) -> DataFrame:
    """Publish one valid reading per city and day, and quarantine the invalid rows."""
    table = table or make_scratch_table(spark, "daily")
    return publish_clean(load(spark, data_dir, "city_temps"), table)


def register_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export rows whose city is missing from the registry or named differently there."""
    export = load(spark, data_dir, "city_temps")
    cities = load(spark, data_dir, "cities")
    return check_against_registry(export, cities)


def coverage_by_city_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completeness metrics per city and year."""
    return compute_yearly_coverage(load(spark, data_dir, "city_temps"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a city has no valid reading."""
    return find_gaps(load_daily(spark, data_dir))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's time series with gaps of up to a week interpolated."""
    return fill_gaps(load_daily(spark, data_dir))


def suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings flagged as one-day spikes or stuck values."""
    return flag_sensor_faults(load_daily(spark, data_dir)).dropna(subset="fault")
