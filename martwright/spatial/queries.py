"""Spatial jobs that read the temperature export and cities dataset from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from martwright.quality.daily import load_daily
from martwright.sources.datasets import load
from martwright.spatial.frost import find_frost_events
from martwright.spatial.grid import anomaly_grid
from martwright.spatial.nearest import find_nearest_cities, get_reporting_cities


def gridded_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly temperature anomalies on a five-degree grid."""
    return anomaly_grid(load_daily(spark, data_dir), load(spark, data_dir, "cities"))


def nearest_reporting_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's three nearest neighbours that have valid readings."""
    cities = load(spark, data_dir, "cities")
    return find_nearest_cities(
        cities, get_reporting_cities(cities, load(spark, data_dir, "city_temps"))
    )
