"""Harmonic regression that models each city's annual cycle as a single sine wave."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    covar_pop,
    greatest,
    lit,
    sin,
    sqrt,
    try_divide,
    unix_date,
)

MIN_CYCLE_DAYS = 365
_DAYS_PER_YEAR = 365.25


def _phase(date: Column) -> Column:
    return 2 * math.pi * unix_date(date) / _DAYS_PER_YEAR


def fit_cycles(daily: DataFrame, min_days: int = MIN_CYCLE_DAYS) -> DataFrame:
    """Fit ``mean_level + cos_part * cos(w) + sin_part * sin(w)`` per city, by least squares.

    The phase ``w`` starts at 1970-01-01 and has a period of one year. With two regressors, the
    coefficients and ``rmse`` follow from the covariances, so the fit is a single aggregation.
    """
    phase = _phase(col("obs_date"))
    terms = daily.withColumns(
        {"c": cos(phase), "s": sin(phase), "y": col("avgtemperature")}
    )
    covariance_pairs = ("cc", "cs", "ss", "cy", "sy", "yy")
    moments = terms.groupBy("city_id").agg(
        count("*").alias("day_count"),
        *(avg(name).alias(name) for name in "csy"),
        *(covar_pop(*pair).alias(pair) for pair in covariance_pairs),
    )
    cc, cs, ss, cy, sy, yy = map(col, covariance_pairs)
    determinant = cc * ss - cs * cs
    cos_part = try_divide(cy * ss - sy * cs, determinant)
    sin_part = try_divide(sy * cc - cy * cs, determinant)
    return moments.filter(col("day_count") >= min_days).select(
        "city_id",
        "day_count",
        (col("y") - cos_part * col("c") - sin_part * col("s")).alias("mean_level"),
        cos_part.alias("cos_part"),
        sin_part.alias("sin_part"),
        sqrt(greatest(yy - cos_part * cy - sin_part * sy, lit(0.0))).alias("rmse"),
    )


def cycle_value(date: Column) -> Column:
    """Return the fitted temperature on ``date``. Requires the columns from :func:`fit_cycles`."""
    phase = _phase(date)
    return (
        col("mean_level") + col("cos_part") * cos(phase) + col("sin_part") * sin(phase)
    )
