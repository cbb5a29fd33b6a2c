"""Rolling statistics and long-term temperature trends per city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    month,
    regr_sxx,
    regr_sxy,
    try_divide,
    unix_date,
)

ROLLING_DAYS = 30
MIN_TREND_DAYS = 730


def compute_rolling_summary(
    daily: DataFrame, window_days: int = ROLLING_DAYS
) -> DataFrame:
    """Compute each city's rolling count, mean, min and max over the last ``window_days`` days.

    The window spans calendar days rather than rows, so missing days leave it with fewer values.
    """
    window = (
        Window.partitionBy("city_id").orderBy("day").rangeBetween(1 - window_days, 0)
    )
    return daily.withColumn("day", unix_date("obs_date")).select(
        "city_id",
        "obs_date",
        count("*").over(window).alias("day_count"),
        avg("avgtemperature").over(window).alias("mean_temp"),
        F.min("avgtemperature").over(window).alias("lowest"),
        F.max("avgtemperature").over(window).alias("highest"),
    )


def fit_decadal_trend(daily: DataFrame, min_days: int = MIN_TREND_DAYS) -> DataFrame:
    """Fit each city's least-squares ``trend_per_decade``, with one intercept per calendar month.

    This controls for seasonality: a January is only compared with other Januaries, so a series
    that starts in winter and ends in summer shows no spurious warming.
    """
    temperature = col("avgtemperature")
    year = F.year("obs_date")
    monthly_stats = daily.groupBy("city_id", month("obs_date")).agg(
        count("*").alias("days"),
        regr_sxy(temperature, year).alias("covariation"),
        regr_sxx(temperature, year).alias("variation"),
    )
    slope = try_divide(F.sum("covariation"), F.sum("variation"))
    return (
        monthly_stats.groupBy("city_id")
        .agg(F.sum("days").alias("day_count"), (10 * slope).alias("trend_per_decade"))
        .filter(col("day_count") >= min_days)
    )
