"""Detect heat waves and record temperatures in each city's time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, month, row_number, when

from martwright.functions.frames import all_rows, preceding_rows
from martwright.quality.daily import consecutive_run_id

HOT_PERCENTILE = 95
MIN_HEAT_WAVE_DAYS = 3
MIN_RECORD_HISTORY_YEARS = 2


def find_heat_waves(
    daily: DataFrame,
    percentile: int = HOT_PERCENTILE,
    min_days: int = MIN_HEAT_WAVE_DAYS,
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days above the city's exact ``percentile``."""
    temperature = col("avgtemperature")
    city_window = Window.partitionBy("city_id")
    rank_window = city_window.orderBy(temperature)
    day_count = count("*").over(all_rows(rank_window))
    flagged = daily.withColumn(
        "is_top", row_number().over(rank_window) * 100 >= day_count * percentile
    )
    hot_days = (
        flagged.filter("is_top")
        .withColumn("threshold", F.min(temperature).over(city_window))
        .filter(temperature > col("threshold"))
    )
    return (
        hot_days.withColumn("run", consecutive_run_id())
        .groupBy("city_id", "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            count("*").cast("int").alias("day_count"),
            F.max(temperature).alias("peak"),
            F.max("threshold").alias("threshold"),
        )
        .filter(col("day_count") >= min_days)
        .drop("run")
    )


def find_record_temperatures(
    daily: DataFrame, min_years: int = MIN_RECORD_HISTORY_YEARS
) -> DataFrame:
    """Find days that broke a city's record low or high for that calendar day, excluding ties.

    At least ``min_years`` earlier years must have a value for the day. Each row includes the
    previous record and the year it was first set.
    """
    temperature = col("avgtemperature")
    year = col("year")
    history_window = preceding_rows(
        Window.partitionBy("city_id", "calendar_day").orderBy("year")
    )
    with_history = daily.withColumns(
        {
            "calendar_day": month("obs_date") * 100 + dayofmonth("obs_date"),
            "year": F.year("obs_date"),
        }
    ).withColumns(
        {
            "low": F.min(temperature).over(history_window),
            "high": F.max(temperature).over(history_window),
            "earlier_years": count("*").over(history_window).cast("int"),
        }
    )
    is_first_year = col("earlier_years") == 0
    is_new_low = temperature < col("low")
    is_new_high = temperature > col("high")
    # The existing record was set in the last year that strictly beat the previous record.
    low_year = F.max(when(is_first_year | is_new_low, year)).over(history_window)
    high_year = F.max(when(is_first_year | is_new_high, year)).over(history_window)
    return with_history.select(
        "city_id",
        "obs_date",
        when(is_new_low, "low").when(is_new_high, "high").alias("record_kind"),
        temperature,
        when(is_new_low, col("low")).otherwise(col("high")).alias("previous_record"),
        when(is_new_low, low_year).otherwise(high_year).alias("previous_year"),
        "earlier_years",
    ).filter(col("record_kind").isNotNull() & (col("earlier_years") >= min_years))
