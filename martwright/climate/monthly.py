"""Monthly summaries, climate normals and anomalies per city."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    avg,
    col,
    count,
    first,
    size,
    stddev_samp,
    try_divide,
    when,
)

from martwright.functions.dates import to_epoch_month, month_start
from martwright.workspace import with_parallelism, repartition_by_keys, get_task_count

# Minimum number of daily values for a representative monthly mean.
MIN_DAYS_PER_MONTH = 20


def monthly_summary(daily: DataFrame) -> DataFrame:
    """Compute the count, mean, min, max and standard deviation per city and ``month_start``."""
    return daily.groupBy("city_id", month_start("obs_date").alias("month_start")).agg(
        count("*").alias("day_count"),
        avg("avgtemperature").alias("mean_temp"),
        F.min("avgtemperature").alias("lowest"),
        F.max("avgtemperature").alias("highest"),
        stddev_samp("avgtemperature").alias("std_dev"),
    )


def compute_monthly_means(
    daily: DataFrame, min_days: int = MIN_DAYS_PER_MONTH
) -> DataFrame:
    """Return ``city_id``, ``month_start`` and ``mean_temp`` for months with enough daily values.

    If ``daily`` has more partitions than there are cores, it is aggregated eagerly using that many
    partitions.
    """
    monthly = monthly_summary(daily).filter(col("day_count") >= min_days)
    return with_parallelism(
        monthly.select("city_id", "month_start", "mean_temp"), get_task_count(daily)
    )


def compute_year_over_year(daily: DataFrame) -> DataFrame:
    """Return the monthly summary with ``mean_year_before``, the mean exactly 12 months earlier.

    The column is null if that month has no data.
    """
    prior_year_window = (
        Window.partitionBy("city_id")
        .orderBy(to_epoch_month("month_start"))
        .rangeBetween(-12, -12)
    )
    monthly = repartition_by_keys(
        with_parallelism(monthly_summary(daily), get_task_count(daily)), "city_id"
    )
    return monthly.withColumn(
        "mean_year_before", first("mean_temp").over(prior_year_window)
    )


def monthly_normals(daily: DataFrame) -> DataFrame:
    """Compute each city's ``normals``: 12 calendar-month means over all years, null if missing."""
    with_month = daily.withColumn("month", F.month("obs_date"))
    means = (
        avg(when(col("month") == month, col("avgtemperature")))
        for month in range(1, 13)
    )
    return with_month.groupBy("city_id").agg(array(*means).alias("normals"))


def has_all_months() -> Column:
    """Return true if all 12 months in a :func:`monthly_normals` row are non-null."""
    return size(array_compact("normals")) == 12


def pivot_monthly_normals(daily: DataFrame) -> DataFrame:
    """Pivot the normals to columns ``m01`` to ``m12``, with ``annual_range`` if none is null."""
    month_columns = (
        col("normals")[index].alias(f"m{index + 1:02d}") for index in range(12)
    )
    annual_range = when(has_all_months(), array_max("normals") - array_min("normals"))
    return monthly_normals(daily).select(
        "city_id", *month_columns, annual_range.alias("annual_range")
    )


def with_anomaly(daily: DataFrame) -> DataFrame:
    """Add the ``normal_temp`` for the city and calendar month, the ``anomaly`` and its ``z_score``.

    The z-score is null when all values for that calendar month are equal.
    """
    temperature = col("avgtemperature")
    normal = col("normal_temp")
    city_month_window = Window.partitionBy("city_id", "month")
    with_stats = daily.withColumn("month", F.month("obs_date")).withColumns(
        {
            "normal_temp": avg(temperature).over(city_month_window),
            "spread": stddev_samp(temperature).over(city_month_window),
        }
    )
    return with_stats.select(
        *daily.columns,
        normal,
        (temperature - normal).alias("anomaly"),
        try_divide(temperature - normal, "spread").alias("z_score"),
    )
