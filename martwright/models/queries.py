"""Queries that run the models on the temperature export and cities table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from martwright.models.clusters import cluster_cities
from martwright.models.country_levels import fit_country_levels
from martwright.models.forecast import forecast_next_day
from martwright.models.infill import estimate_daily
from martwright.models.seasonal import fit_cycles
from martwright.quality.daily import load_daily
from martwright.sources.datasets import load


def seasonal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's annual temperature cycle."""
    return fit_cycles(load_daily(spark, data_dir))


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each day from 2023 onwards with a model trained on earlier years."""
    return forecast_next_day(load_daily(spark, data_dir))


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into five climate clusters by their monthly temperatures."""
    return cluster_cities(load_daily(spark, data_dir))


def country_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate one monthly series per country from cities with different reporting periods."""
    return fit_country_levels(
        load_daily(spark, data_dir), load(spark, data_dir, "cities")
    )
