"""Test that larger exports increase task count rather than task size, with identical results."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count_if, spark_partition_id

from martwright.climate.monthly import compute_monthly_means, compute_year_over_year
from martwright.models.country_levels import fit_country_levels
from martwright.quality.daily import clean_daily, daily_values, load_daily
from martwright.session import session_settings
from martwright.spatial.blocks import highest_in_blocks
from martwright.spatial.grid import anomaly_grid
from martwright.spatial.queries import gridded_anomaly
from martwright.workspace import with_parallelism, materialize
from tests.support import (
    assert_same_table,
    run_reference_sql,
    get_final_plan,
    make_cities_df,
    rows,
    get_shuffle_row_counts,
)


@pytest.fixture
def small_tasks(monkeypatch):
    """Shrink tasks so a few thousand readings need more than the session's 8 shuffle partitions."""
    monkeypatch.setattr("martwright.quality.daily._READINGS_PER_TASK", 730)


@pytest.fixture
def packed(monkeypatch, many_partitions):
    """Capture the DataFrames passed to `highest_in_blocks`, preserving their partitioning."""
    captured_dfs = []

    def spy(readings_df):
        captured_dfs.append(readings_df)
        return highest_in_blocks(readings_df)

    monkeypatch.setattr("martwright.quality.daily.highest_in_blocks", spy)
    return captured_dfs


def make_export_df(spark: SparkSession, city_count: int) -> DataFrame:
    """Build synthetic daily readings for each city: 21 degrees in 2021 and 22 in 2022."""
    return spark.range(730 * city_count, numPartitions=2).selectExpr(
        f"id % {city_count} AS city_id",
        f"date_add(DATE '2021-01-01', int(id DIV {city_count})) AS measured",
        "year(measured) AS obs_year",
        "month(measured) AS obs_month",
        "day(measured) AS obs_day",
        "double(obs_year - 2000) AS avgtemperature",
    )


def get_max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("cities", [10, 40])
def test_country_levels_task_size_is_bounded(spark, cities):
    daily_df = daily_values(make_export_df(spark, cities))
    assert get_max_partition_rows(daily_df) < 2 * 730
    cities_df = spark.range(cities).selectExpr("id AS city_id", "'A' AS country")
    actual_df = (
        fit_country_levels(daily_df, cities_df)
        .groupBy("city_count", F.round("level_temp", 9))
        .count()
    )
    assert rows(actual_df) == [(cities, 21.0, 12), (cities, 22.0, 12)]


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("cities", [10, 40])
def test_anomaly_grid_monthly_aggregation_task_count_scales_with_cities(spark, cities):
    daily_df = daily_values(make_export_df(spark, cities))
    assert daily_df.rdd.getNumPartitions() == cities
    grid_df = anomaly_grid(daily_df, make_cities_df(spark, [(48.0, 11.0)] * cities))
    assert max(get_shuffle_row_counts(grid_df)) < 730 * cities / 8
    actual_df = grid_df.groupBy(
        "cell_south", "cell_west", "city_count", "mean_anomaly"
    ).count()
    assert rows(actual_df) == [(45, 10, cities, -0.5, 12), (45, 10, cities, 0.5, 12)]


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("files", [16, 64])
def test_scan_task_size_is_bounded_for_single_day_files_with_many_cities(spark, files):
    single_day_df = spark.range(180 * files, numPartitions=files).selectExpr(
        "id AS city_id", "2021 AS obs_year", "1 AS obs_month", "1 AS obs_day"
    )
    # Each reading occupies its own block and uses its scan partition ID as its value.
    partition_id = spark_partition_id().cast("double")
    daily_df = daily_values(
        materialize(single_day_df, "export").withColumn("avgtemperature", partition_id)
    )
    blocks_by_task = daily_df.groupBy("avgtemperature").count()
    max_blocks, total_blocks = blocks_by_task.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_blocks <= 730 / 4 and total_blocks == 180 * files


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("cities", [20, 80])
def test_packing_task_size_is_bounded_for_row_group_with_many_cities(
    spark, packed, cities
):
    row_group_df = materialize(make_export_df(spark, cities).coalesce(1), "export")
    grid_df = anomaly_grid(
        daily_values(row_group_df), make_cities_df(spark, [(48.0, 11.0)] * cities)
    )
    assert get_max_partition_rows(*packed) < 2 * 730
    actual_df = grid_df.groupBy(
        "cell_south", "cell_west", "city_count", "mean_anomaly"
    ).count()
    assert rows(actual_df) == [(45, 10, cities, -0.5, 12), (45, 10, cities, 0.5, 12)]


@pytest.mark.usefixtures("small_tasks")
def test_large_row_group_with_few_blocks_is_not_shuffled_before_packing(spark, packed):
    row_group_df = materialize(make_export_df(spark, 10).coalesce(1), "export")
    assert daily_values(row_group_df).count() == 7300
    assert "Exchange" not in get_final_plan(*packed)


@pytest.mark.usefixtures("small_tasks")
def test_skewed_key_alongside_large_row_group_is_split_across_tasks(spark, packed):
    row_group_df = materialize(
        make_export_df(spark, 20).drop("measured").coalesce(1), "export"
    )
    skewed_df = spark.range(20_000, numPartitions=20).selectExpr(
        "0", "2021", "1", "1", "double(id)"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    ):
        daily_df = daily_values(row_group_df.union(skewed_df))
        # Spark splits by bytes, and a plain count would prune the value column from the shuffle.
        row_count = count_if(col("avgtemperature") >= 0).alias("size")
        rows_by_task = packed[0].groupBy(spark_partition_id()).agg(row_count)
        max_rows, total_rows = rows_by_task.agg(F.max("size"), F.sum("size")).first()
    assert max_rows < 20_000 / 4 and total_rows == 20 * 730 + 20_000
    actual_df = daily_df.groupBy("avgtemperature").count()
    assert rows(actual_df) == [(21.0, 7299), (22.0, 7300), (19_999.0, 1)]


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("cities", [10, 40])
def test_monthly_means_task_size_is_bounded(spark, cities):
    monthly_df = compute_monthly_means(daily_values(make_export_df(spark, cities)))
    assert get_max_partition_rows(monthly_df) < 2 * 24
    assert rows(monthly_df.groupBy("mean_temp").count()) == [
        (21.0, 12 * cities),
        (22.0, 12 * cities),
    ]


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("cities", [10, 40])
def test_year_over_year_task_count_scales_with_cities(spark, cities):
    summary_df = compute_year_over_year(daily_values(make_export_df(spark, cities)))
    assert summary_df.rdd.getNumPartitions() == cities
    actual_df = summary_df.groupBy("mean_temp", "mean_year_before").count()
    assert rows(actual_df) == [(21.0, None, 12 * cities), (22.0, 21.0, 12 * cities)]


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("cities", [10, 40])
def test_anomalies_scale_task_count_with_cities_and_shuffle_once(spark, cities):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cities_df = make_cities_df(spark, [(48.0, 11.0)] * cities)
        grid_df = anomaly_grid(daily_values(make_export_df(spark, cities)), cities_df)
        partial_sum_count, *upstream_counts = get_shuffle_row_counts(grid_df)
    # Each non-empty task emits one partial sum for each of the cell's 24 months.
    assert partial_sum_count / 24 >= cities / 2
    assert sorted(upstream_counts) == [cities, 24 * cities]


def test_anomaly_grid_is_lazy_for_small_export(spark):
    daily_df = daily_values(make_export_df(spark, 2))
    cities_df = make_cities_df(spark, [(48.0, 11.0)] * 2)
    failing_df = daily_df.filter(assert_true(col("city_id") < 0).isNull())
    original_conf = spark.conf.getAll
    assert (
        anomaly_grid(failing_df, cities_df).columns
        == anomaly_grid(daily_df, cities_df).columns
    )
    assert spark.conf.getAll == original_conf
    assert daily_df.rdd.getNumPartitions() == 1


def test_dirty_export_anomaly_grid_matches_reference_with_many_tasks(
    spark, awkward_dir, monkeypatch
):
    reading_count = spark.read.parquet(f"{awkward_dir}/city_temps.parquet").count()
    monkeypatch.setattr(
        "martwright.quality.daily._READINGS_PER_TASK", reading_count // 20
    )
    assert_same_table(
        gridded_anomaly(spark, awkward_dir),
        run_reference_sql("anomaly_grid", awkward_dir),
    )


def test_dirty_export_daily_values_are_independent_of_task_count(
    spark, awkward_dir, monkeypatch
):
    expected = rows(load_daily(spark, awkward_dir))
    reading_count = spark.read.parquet(f"{awkward_dir}/city_temps.parquet").count()
    monkeypatch.setattr(
        "martwright.quality.daily._READINGS_PER_TASK", reading_count // 20
    )
    daily_df = load_daily(spark, awkward_dir)
    assert daily_df.rdd.getNumPartitions() >= 20 and rows(daily_df) == expected


def test_repartitioning_dirty_row_group_preserves_daily_values(
    spark, awkward_dir, packed, monkeypatch
):
    export_df = spark.read.parquet(f"{awkward_dir}/city_temps.parquet").coalesce(1)
    monkeypatch.setattr(
        "martwright.quality.daily._READINGS_PER_TASK", export_df.count() // 50
    )
    daily_df = daily_values(materialize(export_df, "export"))
    assert "Exchange" in get_final_plan(*packed)
    assert rows(daily_df) == rows(clean_daily(export_df).select(daily_df.columns))


def test_with_parallelism_applies_to_scan_and_preserves_session_config(spark):
    source_df = materialize(spark.range(4000, numPartitions=40), "numbers")
    original_conf = spark.conf.getAll
    rows_by_task = with_parallelism(source_df.groupBy(spark_partition_id()).count(), 40)
    assert spark.conf.getAll == original_conf
    max_rows, total_rows = rows_by_task.agg(F.max("count"), F.sum("count")).first()
    assert max_rows <= 200 and total_rows == 4000
