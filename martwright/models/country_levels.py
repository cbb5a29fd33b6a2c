"""Monthly temperature series per country, adjusted for changes in which cities report.

A two-way fixed effects model, fitted by least squares, expresses each city's monthly mean as a city
offset plus a monthly level. A city's optimal offset is its mean minus the mean level of its months.
Substituting this leaves equations in the levels alone, whose coefficients are sums over cities.
Spark aggregates those sums, so each task solves a system with one unknown per month, regardless of
the number of cities.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    struct,
    transform,
)

from martwright.climate.monthly import compute_monthly_means
from martwright.functions.dates import from_epoch_month, to_epoch_month
from martwright.workspace import checkpoint


def fit_country_levels(daily: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the observed ``city_count`` and exact fitted ``level_temp`` per country and month.

    The offsets sum to zero within each group of cities connected by shared months.
    """
    observation = struct(to_epoch_month("month_start").alias("month"), "mean_temp")
    city_series = checkpoint(
        compute_monthly_means(daily)
        .groupBy("city_id")
        .agg(
            collect_list(observation).alias("observations"),
            avg("mean_temp").alias("city_mean"),
            (1 / count("*")).alias("share"),
        )
        .join(cities.select("city_id", "country").dropna(), "city_id")
    )
    levels = (
        _aggregate_monthly_totals(city_series)
        .groupBy("country")
        .cogroup(_compute_coupling_deltas(city_series).groupBy("coupled_country"))
        .applyInPandas(
            _solve_country_levels,
            "country string, month int, city_count bigint, level_temp double",
        )
    )
    return levels.select(
        "country",
        from_epoch_month("month").alias("month_start"),
        "city_count",
        "level_temp",
    )


def _aggregate_monthly_totals(city_series: DataFrame) -> DataFrame:
    observations = city_series.select(
        "country", "city_mean", "share", inline("observations")
    )
    return observations.groupBy("country", "month").agg(
        count("*").alias("city_count"),
        F.sum(col("mean_temp") - col("city_mean")).alias("departure"),
        F.sum("share").alias("weight"),
        F.sum(col("share") * col("city_mean")).alias("weighted_mean"),
    )


def _compute_coupling_deltas(city_series: DataFrame) -> DataFrame:
    """Compute the month-by-month coupling matrix, delta-encoded along each row.

    A city adds its ``share`` to every pair of its observed months. These months form a few
    contiguous ranges, so only the start and exclusive end of each range need to be recorded.
    """
    months = col("observations.month")
    next_months = transform(months, lambda month: month + 1)

    def to_deltas(positions: Column, sign: int) -> Column:
        return transform(
            positions, lambda x: struct(x.alias("at"), lit(sign).alias("sign"))
        )

    boundaries = concat(
        to_deltas(array_except(months, next_months), 1),
        to_deltas(array_except(next_months, months), -1),
    )
    return (
        city_series.select(
            "country", "share", months.alias("months"), inline(boundaries)
        )
        .withColumn("row", explode("months"))
        .groupBy(col("country").alias("coupled_country"), "row", "at")
        .agg(
            F.sum(col("sign") * col("share")).alias("tie"),
            F.sum("sign").alias("cities"),
        )
    )


def _solve_country_levels(totals: pd.DataFrame, steps: pd.DataFrame) -> pd.DataFrame:
    """Solve the normal equations for one country's monthly levels."""
    totals = totals.sort_values("month")
    months = totals["month"].to_numpy()
    indices = months.searchsorted(steps["row"]), months.searchsorted(steps["at"])

    def decode_matrix(column: str) -> np.ndarray:
        deltas = np.zeros((len(months), len(months) + 1))
        np.add.at(deltas, indices, steps[column])
        return deltas.cumsum(axis=1)[:, :-1]

    # Within each connected component of months, levels are only determined up to a constant. Adding
    # the component's sum-to-zero offset constraint to each equation makes the solution unique.
    labels = _label_connected_components(decode_matrix("cities") > 0)
    same_component = labels[:, None] == labels
    lhs = (
        np.diag(totals["city_count"])
        - decode_matrix("tie")
        + same_component * totals["weight"].to_numpy()
    )
    rhs = (
        totals["departure"].to_numpy()
        + same_component @ totals["weighted_mean"].to_numpy()
    )
    return totals[["country", "month", "city_count"]].assign(
        level_temp=np.linalg.solve(lhs, rhs)
    )


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each month with the index of the first month in its connected component."""
    labels = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
