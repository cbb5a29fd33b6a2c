"""K-means clustering of cities by their twelve monthly climate normals.

Centroids are initialised from equal-sized buckets of annual mean temperature. No iteration can
increase the cost, so the result is deterministic and at least as good as that baseline. MLlib's
``KMeans`` does not accept initial centroids, so the algorithm is implemented here.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    desc,
    floor,
    from_json,
    lit,
    transform,
    zip_with,
)

from martwright.climate.monthly import has_all_months, monthly_normals
from martwright.functions.numbers import array_sum
from martwright.operators.ordering import number_rows
from martwright.workspace import checkpoint

DEFAULT_NUM_CLUSTERS = 5
# Stop iterating when at most this fraction of cities would be reassigned to another cluster.
CONVERGENCE_THRESHOLD = 0.01

Centroids = list[list[float]]


def cluster_cities(daily: DataFrame, k: int = DEFAULT_NUM_CLUSTERS) -> DataFrame:
    """Return ``city_id``, ``annual_mean`` and ``cluster_id`` for cities with all twelve normals."""
    annual_mean = sum(col("normals")[month] for month in range(12)) / 12
    profiles = checkpoint(
        monthly_normals(daily)
        .filter(has_all_months())
        .withColumn("annual_mean", annual_mean)
    )
    city_count = profiles.count()
    cluster = (
        _nearest_centroid(_fit_kmeans(profiles, city_count, k))
        if city_count
        else lit(0)
    )
    return profiles.select("city_id", "annual_mean", cluster.alias("cluster_id"))


def _fit_kmeans(profiles: DataFrame, city_count: int, k: int) -> Centroids:
    """Run Lloyd's algorithm. Each iteration is one aggregation that collects up to ``k`` rows.

    Every iteration lowers the cost, so centroids cannot repeat and the loop must terminate.
    """
    ranked = number_rows(profiles, "annual_mean", ["city_id"])
    centroids, _ = _update_centroids(
        ranked, floor((col("row_no") - 1) * k / city_count), lit(0)
    )
    means, _ = _update_centroids(profiles, _nearest_centroid(centroids), lit(0))
    visited = []
    while (centroids, means) not in visited:
        visited.append((centroids, means))
        replacements = _find_farthest_profiles(profiles, means, k - len(means))
        candidates = means + replacements
        next_means, num_reassigned = _update_centroids(
            profiles, _nearest_centroid(candidates), _nearest_centroid(centroids)
        )
        if num_reassigned <= CONVERGENCE_THRESHOLD * city_count and not replacements:
            return centroids
        centroids, means = candidates, next_means
    raise RuntimeError("Rounding errors keep the clusters from settling")


def _update_centroids(
    profiles: DataFrame, cluster: Column, previous_cluster: Column
) -> tuple[Centroids, int]:
    """Return the centroids of the non-empty clusters and the number of reassigned cities."""
    cluster_stats = (
        profiles.select(
            "normals", cluster.alias("group"), previous_cluster.alias("earlier")
        )
        .groupBy("group")
        .agg(
            array(*(avg(col("normals")[month]) for month in range(12))).alias("mean"),
            count_if(col("group") != col("earlier")).alias("moved"),
        )
        .collect()
    )
    return [row.mean for row in sorted(cluster_stats)], sum(
        row.moved for row in cluster_stats
    )


def _find_farthest_profiles(
    profiles: DataFrame, centroids: Centroids, count: int
) -> Centroids:
    """Return up to ``count`` distinct profiles far from all centroids, to reseed empty clusters."""
    if count == 0:
        return []
    distances = profiles.select(
        "normals", array_min(_squared_distances(centroids)).alias("misfit")
    )
    # Use a relative tolerance: rounding can make the mean of identical profiles differ from them.
    squared_norm = array_sum(transform("normals", lambda x: x * x))
    candidates = distances.filter(col("misfit") > 1e-20 * squared_norm).distinct()
    return [
        row.normals for row in candidates.orderBy(desc("misfit"), "normals").take(count)
    ]


def _squared_distances(centroids: Centroids) -> Column:
    """Return the squared Euclidean distance from a profile to each centroid."""

    def squared_distance(centroid: Column) -> Column:
        return array_sum(zip_with("normals", centroid, lambda a, b: (a - b) * (a - b)))

    centroid_array = from_json(lit(json.dumps(centroids)), "array<array<double>>")
    return transform(centroid_array, squared_distance)


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
