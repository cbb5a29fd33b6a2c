"""Imputation of a city's daily temperature from neighbouring cities."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    col,
    date_add,
    datediff,
    explode,
    isnan,
    lead,
    lit,
    sequence,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from martwright.functions.frames import all_rows
from martwright.functions.numbers import array_sum, clamp
from martwright.operators.joins import force_sort_merge_join
from martwright.quality.daily import DAY_KEY
from martwright.spatial.agreement import beside_sites, means_of_housemates, site_totals
from martwright.spatial.blocks import BLOCK_DAYS, unpack_blocks
from martwright.spatial.districts import analyze_cities
from martwright.spatial.neighbourhoods import Neighbourhoods
from martwright.workspace import materialize

# The prior for each neighbour, weighted as this many days of overlapping observations:
# zero offset and this error variance, in squared degrees.
_PRIOR_DAYS = 2
_PRIOR_VARIANCE = 25.0
# Daily differences are clipped to this magnitude to limit the influence of faulty readings.
_MAX_DIFFERENCE = 100.0


def estimate_daily(daily: DataFrame, hoods: Neighbourhoods) -> DataFrame:
    """Return ``actual`` and ``estimate`` for each day in a city's date range with neighbour data.

    The offset and error variance between a city and each neighbouring site are estimated from their
    overlapping days. The estimate is the inverse-variance weighted mean of the offset-adjusted site
    values. ``actual`` is null on the city's missing days.
    """
    schema = "actual double, estimate double"
    estimates = analyze_cities(
        daily, hoods, schema, _estimate_city, _estimate_large_neighbourhoods
    )
    return estimates.withColumn("actual", when(~isnan("actual"), col("actual")))


def _estimate_city(
    own: np.ndarray, others: np.ndarray, sites: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a mask of days with neighbour data, and the city's actual and estimated values."""
    site_means = np.array(
        [_daily_means(others[sites == site]) for site in np.unique(sites)]
    )
    diffs = np.clip(own - site_means, -_MAX_DIFFERENCE, _MAX_DIFFERENCE)
    days = (~np.isnan(diffs)).sum(axis=1, keepdims=True) + _PRIOR_DAYS
    total, sum_squares = (
        np.nansum(x, axis=1, keepdims=True) for x in (diffs, diffs * diffs)
    )
    weight = days / (sum_squares - total * total / days + _PRIOR_DAYS * _PRIOR_VARIANCE)
    is_observed = ~np.isnan(site_means)
    weighted_sum = ((site_means + total / days) * weight).sum(axis=0, where=is_observed)
    return (
        is_observed.any(axis=0),
        own,
        weighted_sum / (weight * is_observed).sum(axis=0),
    )


def _daily_means(series: np.ndarray) -> np.ndarray:
    is_observed = ~np.isnan(series)
    return series.sum(axis=0, where=is_observed) / is_observed.sum(axis=0)


def _estimate_large_neighbourhoods(
    blocks: DataFrame, hoods: Neighbourhoods
) -> DataFrame:
    """Compute the same estimates with joins, so no task holds all of a city's neighbours."""
    comparisons = _with_site_offset_and_weight(_join_site_means(blocks, hoods))
    # Repartition by city and block before unpacking, so the data is shuffled in packed form.
    partitioned = comparisons.withColumn("block", col("block_start")).repartition(
        "city_id", "block"
    )
    weight = col("weight")
    return (
        unpack_blocks(partitioned, "own", "other")
        .dropna(subset="other")
        .filter(col("obs_date").between(col("first_date"), col("last_date")))
        .groupBy(*DAY_KEY, "block")
        .agg(
            F.max("own").alias("actual"),
            (F.sum((col("other") + col("offset")) * weight) / F.sum(weight)).alias(
                "estimate"
            ),
        )
        .drop("block")
    )


def _join_site_means(blocks: DataFrame, hoods: Neighbourhoods) -> DataFrame:
    """Join each block in a city's date range (``own``) to other cities' site means (``other``)."""
    filled_blocks = materialize(_fill_missing_blocks(blocks), "spans")
    neighbours = hoods.neighbouring_sites()
    is_same_site = col("near_site_id") == col("site_id")
    other_sites = beside_sites(
        filled_blocks,
        neighbours.filter(~is_same_site),
        site_totals(blocks, hoods.members),
    )
    other_sites = other_sites.withColumn(
        "other", zip_with("totals", "counts", lambda a, b: try_divide(a, b))
    )
    same_site = force_sort_merge_join(filled_blocks).join(
        neighbours.filter(is_same_site), "city_id"
    )
    same_site = same_site.join(
        means_of_housemates(filled_blocks, hoods.members), ["city_id", "block_start"]
    )
    return same_site.unionByName(
        other_sites.drop("totals", "counts")
    ).withColumnRenamed("temps", "own")


def _fill_missing_blocks(blocks: DataFrame) -> DataFrame:
    """Fill long gaps with empty blocks and add each city's ``first_date`` and ``last_date``."""
    start = col("block_start")
    city_window = Window.partitionBy("city_id").orderBy(start)
    unbounded_window = all_rows(city_window)
    dates = transform(
        "temps", lambda temp, day: when(temp.isNotNull(), date_add(start, day))
    )
    blocks_with_gaps = blocks.select(
        "*",
        F.min(array_min(dates)).over(unbounded_window).alias("first_date"),
        F.max(array_max(dates)).over(unbounded_window).alias("last_date"),
        zeroifnull(datediff(lead(start).over(city_window), start) - BLOCK_DAYS).alias(
            "gap"
        ),
    )
    day_offset = explode(sequence(lit(0), "gap", lit(BLOCK_DAYS)))
    return (
        blocks_with_gaps.withColumn("shift", day_offset)
        .withColumn("temps", when(col("shift") == 0, col("temps")))
        .withColumn("block_start", date_add(start, "shift"))
        .drop("gap", "shift")
    )


def _with_site_offset_and_weight(comparisons: DataFrame) -> DataFrame:
    """Add the ``offset`` and inverse-variance ``weight`` for each city-site pair."""
    clipped_diffs = transform(
        array_compact(zip_with("own", "other", lambda own, other: own - other)),
        lambda diff: clamp(diff, _MAX_DIFFERENCE),
    )
    pair_window = Window.partitionBy("city_id", "near_site_id")
    diffs = col("differences")
    days = F.sum(zeroifnull(array_size(diffs))).over(pair_window) + _PRIOR_DAYS
    total = F.sum(array_sum(diffs)).over(pair_window)
    sum_squares = F.sum(array_sum(transform(diffs, lambda x: x * x))).over(pair_window)
    squared_error = sum_squares - total * total / days + _PRIOR_DAYS * _PRIOR_VARIANCE
    return (
        comparisons.withColumn("differences", clipped_diffs)
        .withColumns({"offset": total / days, "weight": days / squared_error})
        .drop("differences")
    )
