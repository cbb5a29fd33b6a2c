"""Queries that apply the generic operators to the temperature export in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators import inspection
from martwright.operators.ordering import number_rows
from martwright.operators.profile import profile_columns
from martwright.operators.sampling import sample_per_group
from martwright.operators.select import SELECT_ALL, select_from
from martwright.sources.datasets import load

SAMPLE_ROWS_PER_COUNTRY = 100


def source_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the full export through the ``_src_`` temporary view."""
    return select_from(load(spark, data_dir, "city_temps"), SELECT_ALL)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 arbitrary rows of the export."""
    return inspection.preview(load(spark, data_dir, "city_temps"))


def filter_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out export rows whose temperature is null or the sentinel value -99."""
    return inspection.drop_sentinel(
        load(spark, data_dir, "city_temps"), "avgtemperature"
    )


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and number all non-missing readings by ascending temperature."""
    tiebreak_cols = ["city_id", "obs_year", "obs_month", "obs_day"]
    readings_df = filter_sentinel(spark, data_dir).select(
        "avgtemperature", *tiebreak_cols
    )
    return number_rows(readings_df, "avgtemperature", tiebreak_cols)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and top value frequency of each export column."""
    return profile_columns(load(spark, data_dir, "city_temps"))


def sample_by_country(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a reproducible random sample of up to 100 rows per country."""
    export_df = load(spark, data_dir, "city_temps")
    return sample_per_group(export_df, "country", SAMPLE_ROWS_PER_COUNTRY, seed)
