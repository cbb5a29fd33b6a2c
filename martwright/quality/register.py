"""Validate the export's city IDs and names against the city registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from martwright.functions.text import normalize_text


def check_against_registry(export: DataFrame, cities: DataFrame) -> DataFrame:
    """Count each city's rows by ``problem``, excluding rows that match the registry exactly.

    ``spelling`` is harmless: the names differ only in surrounding spaces, case or Unicode form.
    ``unknown_id``, ``other_country`` and ``other_name`` are real mismatches. Each distinct spelling
    is checked once, and exact matches skip Unicode normalization.
    """
    spellings = (
        export.dropna(subset="city_id").groupBy("city_id", "country", "city").count()
    )
    registry = cities.select("city_id", struct("country", "city").alias("registered"))
    registry_entry = col("registered")

    def differs_from_registry(name: str) -> Column:
        return ~normalize_text(col(name)).eqNullSafe(
            normalize_text(registry_entry[name])
        )

    problem = (
        when(registry_entry.isNull(), "unknown_id")
        .when(differs_from_registry("country"), "other_country")
        .when(differs_from_registry("city"), "other_name")
        .otherwise("spelling")
    )
    return (
        spellings.join(registry, "city_id", "left")
        .filter(~registry_entry.eqNullSafe(struct("country", "city")))
        .groupBy("city_id", problem.alias("problem"))
        .agg(F.sum("count").alias("row_count"))
    )
