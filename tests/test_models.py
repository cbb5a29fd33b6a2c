from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from martwright.models import queries
from martwright.models.clusters import cluster_cities
from martwright.models.forecast import forecast_next_day
from martwright.quality.daily import DAY_KEY
from tests.support import make_daily_df, run_reference_sql, rows


def frame(name, data_dir):
    return run_reference_sql(name, data_dir).to_pandas()


def result(df):
    return df.toArrow().to_pandas()


def generate_temperatures(rng, num_days):
    noise = np.zeros(num_days)
    for day in range(1, num_days):
        noise[day] = 0.7 * noise[day - 1] + rng.normal(0, 4)
    return 55 - 20 * np.cos(2 * np.pi * np.arange(num_days) / 365.25) + noise


def test_country_levels_match_least_squares_solution(spark, data_dir):
    months = frame("monthly_summary", data_dir).query("day_count >= 20")
    observed = months.merge(pd.read_parquet(f"{data_dir}/cities.parquet"))
    actual = result(queries.country_series(spark, data_dir)).set_index(
        ["country", "month_start"]
    )
    assert (
        actual["city_count"].to_dict()
        == observed.groupby(actual.index.names).size().to_dict()
    )
    for country, group in observed.groupby("country"):
        cities, levels = (
            pd.get_dummies(group[key]) for key in ("city_id", "month_start")
        )
        connected = cities.T.to_numpy() @ levels.to_numpy()
        for _ in cities:
            connected = connected @ connected.T
        zero_sum_constraints = np.pad(connected, ((0, 0), (0, levels.shape[1])))
        design = np.vstack([np.hstack([cities, levels]), zero_sum_constraints]).astype(
            float
        )
        solution = np.linalg.lstsq(
            design, np.pad(group["mean_temp"], (0, len(connected)))
        )[0]
        computed = actual.loc[country].loc[levels.columns, "level_temp"]
        np.testing.assert_allclose(
            computed, solution[len(connected) :], rtol=0, atol=1e-4
        )


def test_clusters_converge_and_beat_annual_mean_quantile_baseline(spark, data_dir):
    normals = frame("monthly_normals", data_dir).dropna()
    actual = result(queries.climate_clusters(spark, data_dir)).merge(
        normals, how="outer"
    )
    actual = actual.sort_values(["annual_mean", "city_id"], ignore_index=True)
    profiles = actual.filter(regex=r"^m\d\d$")

    def compute_inertia(labels):
        return (
            ((profiles - profiles.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    np.testing.assert_allclose(actual["annual_mean"], profiles.mean(axis=1))
    assert set(actual["cluster_id"]) == set(range(5))
    centroids = profiles.groupby(actual["cluster_id"]).mean().to_numpy()
    nearest = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest == actual["cluster_id"]).mean() >= 0.99
    assert compute_inertia(actual["cluster_id"]) <= compute_inertia(
        actual.index * 5 // len(actual)
    )


@pytest.mark.parametrize(
    "levels", [[10.1] * 40 + [11, 12, 30, 31, 90], [10.1] * 9 + [20]]
)
def test_identical_profiles_share_a_cluster_and_no_cluster_is_empty(spark, levels):
    daily = make_daily_df(
        spark, {city_id: [level] * 365 for city_id, level in enumerate(levels)}
    )
    actual = result(cluster_cities(daily))
    assert actual["cluster_id"].nunique() == min(5, len(set(levels)))
    assert actual.query("annual_mean < 10.5")["cluster_id"].nunique() == 1


def test_forecast_covers_test_set_and_beats_persistence_baseline(spark, sample_dir):
    daily = frame("daily_values", sample_dir)
    lagged = daily.assign(obs_date=daily["obs_date"] + pd.Timedelta(days=1))
    expected = daily.merge(lagged, on=DAY_KEY)
    expected = expected[expected["obs_date"] >= date(2023, 1, 1)].sort_values(DAY_KEY)
    forecast = result(queries.next_day_forecast(spark, sample_dir)).sort_values(DAY_KEY)
    assert forecast.iloc[:, :4].to_numpy().tolist() == expected.to_numpy().tolist()
    errors = (
        forecast[["predicted", "previous_temp"]].sub(forecast["actual"], axis=0).abs()
    )
    assert (
        errors["predicted"].mean(skipna=False) < 0.95 * errors["previous_temp"].mean()
    )


def test_forecast_does_not_leak_same_day_or_future_data(spark):
    rng = np.random.default_rng(1)
    new_city_temps = np.where(
        np.arange(600) < 520, np.nan, generate_temperatures(rng, 600)
    )
    daily = make_daily_df(
        spark, {1: generate_temperatures(rng, 600), 2: new_city_temps}
    )
    test_from = date(2020, 5, 15)
    cutoff = lit(date(2020, 7, 1))
    corrupted_temp = when(col("obs_date") >= cutoff, 1e300).otherwise(
        col("avgtemperature")
    )
    baseline, corrupted = (
        result(forecast_next_day(df, test_from))
        .set_index(DAY_KEY)["predicted"]
        .sort_index()
        for df in (daily, daily.withColumn("avgtemperature", corrupted_temp))
    )
    through_cutoff = baseline.index.get_level_values("obs_date") <= date(2020, 7, 1)
    np.testing.assert_allclose(baseline[through_cutoff], corrupted[through_cutoff])
    assert np.isfinite(corrupted).all() and len(baseline.loc[2]) == 79


def test_forecast_falls_back_to_previous_day_without_training_data(spark):
    forecast = forecast_next_day(
        make_daily_df(spark, {1: [3.0, 9.0, 4.0]}), date(2019, 1, 1)
    )
    assert [row[2:] for row in rows(forecast)] == [(9.0, 3.0, 3.0), (4.0, 9.0, 9.0)]


def generate_differences(rng, days):
    seasonality = rng.uniform(0, 8) * np.sin(
        days * 2 * np.pi / 365.25 + rng.uniform(0, 6)
    )
    return rng.normal(0, 1.5, len(days)) + seasonality
