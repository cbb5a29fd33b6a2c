"""Climate jobs over the temperature export and city lookup table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from martwright.climate.extremes import find_heat_waves, find_record_temperatures
from martwright.climate.monthly import (
    pivot_monthly_normals,
    with_anomaly,
    compute_year_over_year,
)
from martwright.climate.trends import fit_decadal_trend, compute_rolling_summary
from martwright.quality.daily import load_daily
from martwright.sources.datasets import load
from martwright.warehouse.datamart import Table
from martwright.warehouse.scratch import make_scratch_table
from martwright.warehouse.write import replace_table


def monthly_city_climate(
    spark: SparkSession, data_dir: str, table: Table | None = None
) -> DataFrame:
    """Publish each city's monthly summary with the mean for the same month a year earlier."""
    table = table or make_scratch_table(spark, "monthly_city_climate")
    summary = compute_year_over_year(load_daily(spark, data_dir))
    return replace_table(summary, table)


def month_normals_wide(
    spark: SparkSession, data_dir: str, table: Table | None = None
) -> DataFrame:
    """Publish climate normals with one row per city and one column per calendar month."""
    table = table or make_scratch_table(spark, "month_normals")
    normals = pivot_monthly_normals(load_daily(spark, data_dir))
    return replace_table(normals, table)


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily value with its city's normal for that calendar month."""
    return with_anomaly(load_daily(spark, data_dir))


def rolling_mean_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's trailing 30-day mean and range."""
    return compute_rolling_summary(load_daily(spark, data_dir))


def warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's seasonally adjusted temperature trend."""
    return fit_decadal_trend(load_daily(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive days among each city's hottest five percent."""
    return find_heat_waves(load_daily(spark, data_dir))


def record_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a city broke its record low or high for that calendar day."""
    return find_record_temperatures(load_daily(spark, data_dir))
