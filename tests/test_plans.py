"""Test the physical plan properties that scalability depends on."""

import re
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from martwright import count_rows, lowest
from martwright.climate import queries as climate
from martwright.climate.monthly import compute_monthly_means, compute_year_over_year
from martwright.feed.history import build_version_history
from martwright.operators.distribution import with_rank
from martwright.operators.joins import join_group_aggregates, prefiltered_semi_join
from martwright.operators.running import assign_range_slices
from martwright.quality import queries as quality
from martwright.quality.daily import daily_values
from martwright.quality.lines import get_accepted_lines, validate_lines
from martwright.session import session_settings
from martwright.sources.datasets import load
from martwright.spatial.grid import anomaly_grid
from martwright.uploads import queries as uploads
from martwright.uploads.contents import diff_versions
from martwright.uploads.union import fields_by_name
from tests.support import get_final_plan, make_cities_df, rows, get_shuffle_row_counts


@pytest.fixture
def export(spark, sample_dir):
    return load(spark, sample_dir, "city_temps")


@pytest.fixture
def nothing_is_small(spark):
    """Disable auto-broadcast and lower AQE thresholds so a few thousand rows count as skew."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def lines(spark):
    """Skewed file lines, half of which share one file_id."""
    return spark.range(1, 20_000).selectExpr(
        "if(id < 10000, 0, id DIV 10) AS file_id",
        "if(id < 10000, id, id % 10) AS line_no",
        "if(line_no = 1, 'name', string(id)) AS line_text",
    )


@pytest.fixture
def two_years(spark):
    """Daily values for ten cities over 730 consecutive days."""
    readings = spark.range(7300, numPartitions=2).selectExpr(
        "id % 10 AS city_id",
        "date_add(DATE '2021-01-01', int(id DIV 10)) AS measured",
        "year(measured) AS obs_year",
        "month(measured) AS obs_month",
        "day(measured) AS obs_day",
        "double(obs_year - 2000) AS avgtemperature",
    )
    return daily_values(readings)


def test_lowest_avoids_global_sort_and_pushes_down_filter(export):
    plan = get_final_plan(lowest(export, "avgtemperature"))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert "Not(EqualTo(avgtemperature,-99.0))" in plan


def test_count_rows_prunes_all_columns(export):
    assert "ReadSchema: struct<>" in get_final_plan(count_rows(export))


def test_running_aggregates_shuffle_rows_once_and_summarize_only_split_groups(
    spark, sample_dir
):
    plan = get_final_plan(build_version_history(load(spark, sample_dir, "temp_feed")))
    assert re.search(r"partial_sum.*BroadcastHashJoin[^\n]*Inner", plan, re.DOTALL)
    # Two of the exchanges shuffle only one row per slice.
    assert plan.count("Exchange hashpartitioning") == 3 and plan.count("FileScan") == 3


def test_range_slices_are_planned_quickly_for_thousands_of_partitions(
    spark, sample_dir
):
    feed = load(spark, sample_dir, "temp_feed")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        start_time = time.monotonic()
        plan = get_final_plan(assign_range_slices(feed, ["city_id"], ["message_id"]))
    assert time.monotonic() - start_time < 60 and plan.count("CASE WHEN") == 16


@pytest.mark.usefixtures("nothing_is_small")
def test_selective_semi_join_applies_bloom_filter_before_shuffle(lines):
    subset = lines.filter("file_id % 100 = 7")
    df = prefiltered_semi_join(lines, subset, "file_id")
    assert re.search(
        "SortMergeJoin.*Exchange.*BroadcastHashJoin", get_final_plan(df), re.DOTALL
    )
    assert rows(df) == rows(subset)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (quality.coverage_by_city_year, 1),
        (uploads.csv_scan_infer, 1),
        (quality.suspect_readings, 2),
        (climate.heat_waves, 2),
        (climate.record_days, 2),
    ],
)
def test_input_is_scanned_once_and_aggregated_before_shuffle(
    spark, sample_dir, query, shuffles
):
    plan = get_final_plan(query(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert "partial_" in plan.split("Exchange")[-1] and "world_region" not in plan


def test_year_over_year_does_not_shuffle_daily_rows(two_years):
    summary = compute_year_over_year(two_years)
    assert max(get_shuffle_row_counts(summary)) < two_years.count() / 8
    assert rows(summary.agg(F.sum("day_count"), avg("mean_year_before"))) == [
        (7300, 21.0)
    ]


def test_monthly_means_do_not_shuffle_daily_rows(two_years):
    monthly_means = compute_monthly_means(two_years)
    assert max(get_shuffle_row_counts(monthly_means)) < two_years.count() / 8
    assert rows(monthly_means.groupBy("mean_temp").count()) == [
        (21.0, 120),
        (22.0, 120),
    ]


def test_anomaly_grid_does_not_shuffle_daily_rows(spark, two_years):
    grid = anomaly_grid(two_years, make_cities_df(spark, [(48.0, 11.0)] * 10))
    assert max(get_shuffle_row_counts(grid)) < two_years.count() / 8
    assert rows(grid.groupBy("mean_anomaly").count()) == [(-0.5, 12), (0.5, 12)]


def test_validation_splits_each_line_once_for_all_rules(spark, sample_dir):
    plan = get_final_plan(
        get_accepted_lines(validate_lines(load(spark, sample_dir, "temp_lines")))
    )
    assert plan.count("regexp_extract_all") == 1 and "Exchange" not in plan


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "job",
    [
        lambda lines: join_group_aggregates(lines, ["file_id"], size=count("*")),
        lambda lines: with_rank(lines.withColumn("key", lit(1)), ["key"], "file_id"),
        lambda lines: fields_by_name(lines, ["name"]),
        lambda lines: diff_versions(
            lines.selectExpr(
                "file_id", "'f' AS src_folder", "file_id AS arrived_at"
            ).distinct(),
            lines,
        ),
    ],
    ids=["group_summary", "rank", "fields_by_name", "diff_versions"],
)
def test_hot_key_triggers_skew_join_optimization(lines, job):
    assert "skew=true" in get_final_plan(job(lines))
