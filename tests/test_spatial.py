"""Test grid-based searches against a brute-force pairwise comparison."""

import numpy as np
import pytest
from martwright.spatial.nearest import find_nearest_cities
from tests.support import make_cities_df, rows


@pytest.fixture(scope="module")
def places():
    """Return uniform, duplicate, densely clustered, antimeridian and polar city coordinates."""
    rng = np.random.default_rng(5)
    points = np.vstack(
        [
            rng.uniform((-90, -180), (90, 180), (150, 2)),
            np.tile((48.0, 11.0), (150, 1)),
            rng.normal((48.0, 11.0), 0.01, (300, 2)),
            rng.normal((-17.0, 180.0), 0.4, (60, 2)),
            rng.uniform((89.5, -180), (90, 180), (40, 2)),
        ]
    )
    points[:, 1] = (points[:, 1] + 180) % 360 - 180
    return rng.permutation(points)


@pytest.fixture(scope="module")
def distances(places):
    lat, lon = np.radians(places).T
    lon_term = (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return (
        2 * 6371 * np.arcsin(np.sqrt(np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term))
    )


@pytest.mark.parametrize(
    ("candidate_count", "cell_capacity"), [(2, 256), (700, 256), (500, 5)]
)
def test_nearest_cities_match_brute_force_at_any_distance(
    spark, places, distances, monkeypatch, candidate_count, cell_capacity
):
    monkeypatch.setattr("martwright.spatial.nearest._CELL_CAPACITY", cell_capacity)
    cities = make_cities_df(spark, places)
    actual = rows(
        find_nearest_cities(cities, cities.filter(cities.city_id < candidate_count))
    )
    expected = []
    for city_id, dists in enumerate(distances[:, :candidate_count]):
        nearest = [
            n for n in np.rint(dists * 1000).argsort(kind="stable")[:4] if n != city_id
        ]
        expected += [
            (city_id, rank, n, dists[n]) for rank, n in enumerate(nearest[:3], start=1)
        ]
    np.testing.assert_allclose(actual, expected, atol=1e-6)
