import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    cume_dist,
    expr,
    least,
    lit,
    rank,
    sort_array,
    spark_partition_id,
    when,
    zeroifnull,
)

from martwright import drop_sentinel, lowest, number_rows, preview, sort_by
from martwright.operators import queries
from martwright.operators.components import connected_components
from martwright.operators.distribution import exact_percentiles, with_rank
from martwright.operators.joins import join_in_blocks
from martwright.operators.profile import profile_columns
from martwright.operators.running import (
    RunningAggregate,
    assign_range_slices,
    with_running_aggregates,
)
from martwright.operators.sampling import sample_per_group
from martwright.sources.datasets import load
from martwright.sources.local_rows import create_local_df
from tests.support import assert_same_table, get_final_plan, rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def measures(spark):
    values = [-99.0, None, 5.5, -3.0, math.nan, -99.0, -math.inf, 5.5]
    return create_local_df(spark, enumerate(values), "id int, `deg.F` double")


@pytest.fixture
def lopsided(spark):
    """Skewed data with duplicate values: half the rows share a key, a quarter have a null key."""
    key = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 37 END AS key"
    return spark.range(2000).selectExpr(key, "id", "double(hash(id) % 300) AS value")


def test_drops_sentinels_and_nulls_and_sorts_nan_last(measures):
    sorted_df = sort_by(drop_sentinel(measures, "deg.F"), "deg.F", ["id"])
    assert [row.id for row in sorted_df.collect()] == [6, 3, 2, 7, 4]
    assert drop_sentinel(measures, "deg.F", 5.5).count() == 5


def test_lowest_returns_k_numbered_rows(measures):
    actual = lowest(measures, "deg.F", k=3, tiebreak=["id"])
    assert rows(actual.select("row_no", "id")) == [(1, 6), (2, 3), (3, 2)]


def test_lowest_compares_string_column_numerically(spark):
    df = create_local_df(
        spark, [("10.5",), ("n/a",), ("-99.0",), ("9",), (None,)], "degrees string"
    )
    assert rows(lowest(df, "Degrees")) == [(1, "9"), (2, "10.5")]


def test_preview_returns_up_to_twenty_complete_rows(lopsided, measures):
    preview_rows = rows(preview(lopsided))
    assert len(set(preview_rows)) == 20 and set(preview_rows) <= set(rows(lopsided))
    assert rows(preview(measures)) == rows(measures)


def test_rows_are_sorted_and_numbered_across_partitions(lopsided):
    numbered = number_rows(lopsided.select(zeroifnull("key").alias("key")), "key")
    expected = sorted(row.key or 0 for row in lopsided.collect())
    assert numbered.collect() == list(enumerate(expected, start=1))
    partition_sizes = numbered.groupBy(spark_partition_id()).count()
    assert max(size for _, size in partition_sizes.collect()) < expected.count(0) / 3


def test_running_aggregates_match_window_functions(lopsided):
    window = Window.partitionBy("key").orderBy("id")
    frames = {
        "before": window.rowsBetween(Window.unboundedPreceding, -1),
        "after": window.rowsBetween(1, Window.unboundedFollowing),
        "all": window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    }
    value = when(col("value") > -200, col("value"))
    cases = [(func, frame) for func in ("sum", "min", "max") for frame in frames]
    aggs = {
        f"{func}_{frame}": RunningAggregate(func, value, frame) for func, frame in cases
    }
    windowed = {
        name: getattr(F, a.total)(value).over(frames[a.rows])
        for name, a in aggs.items()
    }
    expected = lopsided.withColumns(windowed).fillna(
        0, [f"sum_{frame}" for frame in frames]
    )
    assert_same_table(
        with_running_aggregates(lopsided, ["key"], ["id"], **aggs), expected
    )


def test_hot_key_is_split_into_ordered_slices_without_shuffle(lopsided):
    sliced = assign_range_slices(lopsided, ["key"], ["id"])
    assert "partitioning" not in get_final_plan(sliced)
    for is_hot in ("key = 0", "key IS NULL"):
        slice_ids = [
            slice_id
            for _, slice_id in rows(sliced.filter(is_hot).select("id", "_slice"))
        ]
        assert slice_ids == sorted(slice_ids)
        assert max(map(slice_ids.count, set(slice_ids))) < len(slice_ids) / 3


def test_ranks_and_percentiles_match_spark_builtins(lopsided):
    df = lopsided.dropna()
    window = Window.partitionBy("key").orderBy("value")
    windowed = {"rank": rank().over(window).cast("bigint")}
    windowed["share_at_or_below"] = cume_dist().over(window)
    assert_same_table(with_rank(df, ["key"], "value"), df.withColumns(windowed))
    percentile_cols = (
        expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY value)").alias(f"p{p}")
        for p in (25, 50, 100)
    )
    expected = df.groupBy("key").agg(count("*").alias("row_count"), *percentile_cols)
    assert_same_table(exact_percentiles(df, ["key"], "value", [25, 50, 100]), expected)


def test_join_in_blocks_matches_inner_join(lopsided):
    left = lopsided.filter("id < 100").select("key", "id")
    right = lopsided.filter("id >= 1800").select("key", "value")
    assert rows(join_in_blocks(left, right, "key", block_rows=7)) == rows(
        left.join(right, "key")
    )


def test_profile_columns_supports_any_flat_schema(spark):
    df = spark.sql("""
        SELECT * FROM VALUES
            (0.0D, '', NULL::date, 1.5, true), (-0.0D, 'a', NULL, 1.50, true),
            ('NaN'::double, 'A', NULL, NULL, true), ('NaN'::double, 'a ', NULL, 2.0, false)
        AS t(`a.b`, count, col_no, value_0, is_null)
    """)
    assert rows(profile_columns(df)) == [
        ("a.b", 4, 0, 2, 2),
        ("col_no", 4, 4, 0, 0),
        ("count", 4, 0, 4, 1),
        ("is_null", 4, 0, 2, 3),
        ("value_0", 4, 1, 2, 2),
    ]
    assert rows(profile_columns(df.select("count").limit(0))) == [("count", 0, 0, 0, 0)]


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(lopsided):
    sample = rows(sample_per_group(lopsided, "key", 15, seed=1))
    sizes = Counter(row.key for row in lopsided.collect())
    assert Counter(key for key, *_ in sample) == {
        key: min(n, 15) for key, n in sizes.items()
    }
    assert len(set(sample)) == len(sample) and set(sample) <= set(rows(lopsided))
    repartitioned = lopsided.repartition(3).sortWithinPartitions("value")
    assert rows(sample_per_group(repartitioned, "key", 15, seed=1)) == sample
    assert rows(sample_per_group(lopsided, "key", 15, seed=2)) != sample


def test_duplicate_and_distinct_rows_are_sampled_at_same_rate(spark):
    # In each of 40 groups, a third of the rows are duplicates of -0.0 and a third come in pairs.
    value = (
        "CASE id % 3 WHEN 0 THEN -0.0D WHEN 1 THEN -1 - id DIV 6 ELSE id END AS value"
    )
    df = spark.range(40 * 900).selectExpr("id DIV 900 AS key", value)
    sample = sample_per_group(df, "key", 60).collect()
    sign_counts = Counter((row.value > 0) - (row.value < 0) for row in sample)
    assert all(abs(sign_counts[sign] - 800) < 100 for sign in (-1, 0, 1))
    zero_counts = Counter(row.key for row in sample if str(row.value) == "-0.0")
    assert zero_counts.total() == sign_counts[0] and all(
        5 < zero_counts[k] < 35 for k in range(40)
    )


def test_connected_components_handles_long_chains_stars_and_self_loops(spark):
    chain = list(range(300))
    random.Random(3).shuffle(chain)
    edges = [*zip(chain, chain[1:]), *zip(range(400, 700), range(401, 701))]
    edges += [
        *((999, leaf) for leaf in range(800, 900)),
        (5000, 5001),
        (5001, 5000),
        (7000, 7000),
    ]
    labels = connected_components(create_local_df(spark, edges, "a int, b int"))
    components = labels.groupBy("component").agg(sort_array(collect_list("node")))
    assert sorted(nodes for _, nodes in components.collect()) == [
        [*range(300)],
        [*range(400, 701)],
        [*range(800, 900), 999],
        [5000, 5001],
    ]
    # A size estimate that compounds across iterations would stall query planning on longer chains.
    assert labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**200


def test_preview_and_stratified_sample_are_subsets_of_source(spark, sample_dir):
    source = load(spark, sample_dir, "city_temps")
    head = queries.preview(spark, sample_dir)
    sample = queries.sample_by_country(spark, sample_dir)
    assert head.count() == 20 and all(
        df.exceptAll(source).isEmpty() for df in (head, sample)
    )
    expected = source.groupBy("country").agg(least(count("*"), lit(100)))
    assert rows(sample.groupBy("country").count()) == rows(expected)
