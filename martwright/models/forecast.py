"""Next-day temperature forecasts per city.

Temperatures are mean-reverting, so the daily change is regressed on the previous day's deviation
from the city's rolling means and annual cycle. Coefficients are shared across cities, so new cities
also get a forecast; cities without a fitted cycle use a separate set of coefficients.
"""

import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, date_sub, lit, unix_date, when

from martwright.functions.numbers import clamp
from martwright.models.seasonal import cycle_value, fit_cycles
from martwright.workspace import checkpoint, materialize

FIRST_TEST_DAY = datetime.date(2023, 1, 1)

_ROLLING_MEAN_DAYS = (3, 14)
# Daily changes rarely exceed this, and larger ones are usually faulty readings. In the features the
# excess gets its own coefficient; in the target it is clipped.
_TYPICAL_LIMIT_DEGREES = 20.0
# Features are clipped to this magnitude so that a single outlier cannot distort the shared fit.
_FEATURE_LIMIT_DEGREES = 150.0
# Ridge penalty, in squared degrees, that shrinks the coefficients when training data is scarce.
_RIDGE_PENALTY = 100.0
_CYCLE_FEATURES = ("above_cycle", "cycle_step")


def forecast_next_day(
    daily: DataFrame, test_start: datetime.date = FIRST_TEST_DAY
) -> DataFrame:
    """Train on days before ``test_start`` and forecast each remaining day with a prior-day value.

    Returns ``actual``, ``previous_temp`` and ``predicted`` per city and date. Each forecast uses
    only earlier data. Without training examples, it falls back to the previous day's value.
    """
    date = col("obs_date")
    materialized = materialize(daily, "daily")
    training = materialized.filter(date < lit(test_start))
    cycles = checkpoint(fit_cycles(training))
    with_cycle, without_cycle = _fit_regressions(_build_examples(training, cycles))
    change = when(col("mean_level").isNotNull(), with_cycle).otherwise(without_cycle)
    recent = materialized.filter(
        date >= date_sub(lit(test_start), max(_ROLLING_MEAN_DAYS))
    )
    test_examples = _build_examples(recent, cycles).filter(date >= lit(test_start))
    return test_examples.select(
        "city_id",
        "obs_date",
        col("avgtemperature").alias("actual"),
        "previous_temp",
        (col("previous_temp") + change).alias("predicted"),
    )


def _build_examples(daily: DataFrame, cycles: DataFrame) -> DataFrame:
    """Add ``previous_temp`` and all features, dropping rows with no value for the previous day."""
    city_window = Window.partitionBy("city_id").orderBy("day")
    lookback_days = {
        "previous_temp": 1,
        **{f"mean_{days}": days for days in _ROLLING_MEAN_DAYS},
    }
    rolling_means = {
        name: avg("avgtemperature").over(city_window.rangeBetween(-days, -1))
        for name, days in lookback_days.items()
    }
    return (
        daily.withColumn("day", unix_date("obs_date"))
        .withColumns(rolling_means)
        .dropna(subset="previous_temp")
        .join(cycles, "city_id", "left")
        .withColumns(_build_features())
    )


def _build_features() -> dict[str, Column]:
    previous_temp = col("previous_temp")
    previous_cycle_temp = cycle_value(date_sub("obs_date", 1))
    deviation = previous_temp - col(f"mean_{max(_ROLLING_MEAN_DAYS)}")
    features = {
        **{
            f"above_mean_{days}": previous_temp - col(f"mean_{days}")
            for days in _ROLLING_MEAN_DAYS
        },
        "spike": deviation - clamp(deviation, _TYPICAL_LIMIT_DEGREES),
        "above_cycle": previous_temp - previous_cycle_temp,
        "cycle_step": cycle_value(col("obs_date")) - previous_cycle_temp,
    }
    return {
        name: clamp(feature, _FEATURE_LIMIT_DEGREES)
        for name, feature in features.items()
    }


def _fit_regressions(examples: DataFrame) -> tuple[Column, Column]:
    """Fit ridge regressions and return the predicted change for cities with and without a cycle.

    The second model omits the cycle features, so it can train on all examples. Only two rows of
    Gram matrix entries are collected to the driver.
    """
    features = list(_build_features())
    terms = [*features, "target"]
    upper = np.triu_indices(len(terms))
    sums = array(*(F.sum(col(terms[i]) * col(terms[j])) for i, j in zip(*upper)))
    target = clamp(col("avgtemperature") - col("previous_temp"), _TYPICAL_LIMIT_DEGREES)
    totals = (
        examples.withColumn("target", target)
        .groupBy(col("mean_level").isNotNull())
        .agg(sums)
    )
    grams = {
        has_cycle: np.zeros((len(terms), len(terms))) for has_cycle in (True, False)
    }
    for has_cycle, products in totals.collect():
        grams[has_cycle][upper] = grams[has_cycle].T[upper] = products

    def fit_ridge(gram: np.ndarray, input_cols: list[str]) -> Column:
        indices = [terms.index(name) for name in input_cols]
        penalized = gram[np.ix_(indices, indices)] + _RIDGE_PENALTY * np.eye(
            len(indices)
        )
        weights = np.linalg.solve(penalized, gram[indices, -1])
        return sum(
            col(name) * weight for name, weight in zip(input_cols, weights.tolist())
        )

    base_features = [name for name in features if name not in _CYCLE_FEATURES]
    return fit_ridge(grams[True], features), fit_ridge(
        grams[True] + grams[False], base_features
    )
