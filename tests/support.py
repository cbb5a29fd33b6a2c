"""Test helpers for building small DataFrames, comparing results and inspecting query plans."""

import math
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martwright.definitions import load_sql_definition
from martwright.sources.local_rows import create_local_df


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each dataset in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL definitions in DuckDB and return the result."""
    return run_sql(load_sql_definition(name), data_dir)


def assert_same_table(
    actual: DataFrame, expected: DataFrame | pa.Table, tolerance=1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point values may differ by up to ``tolerance``.
    """
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_table.column_names == expected_table.column_names
    scalar_fields = [
        field for field in expected_table.schema if not pa.types.is_nested(field.type)
    ]
    assert {f.name: actual_table[f.name].type for f in scalar_fields} == {
        f.name: f.type for f in scalar_fields
    }
    assert actual_table.num_rows == expected_table.num_rows
    fields_floats_last = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual_table, expected_table = actual_table.sort_by(
        sort_keys
    ), expected_table.sort_by(sort_keys)
    for name in expected_table.column_names:
        actual_col = actual_table[name]
        expected_col = expected_table[name]
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-12, atol=tolerance, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            for i, (actual_value, expected_value) in enumerate(
                zip(actual_col.to_pylist(), expected_col.to_pylist())
            ):
                assert actual_value == expected_value, (
                    actual_table.take([i]).to_pylist(),
                    expected_table.take([i]).to_pylist(),
                )


def rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first. NaN becomes "NaN" so it compares equal."""

    def normalize_nan(value):
        return "NaN" if isinstance(value, float) and math.isnan(value) else value

    def sort_key(row):
        return [(value is not None, isinstance(value, str), value) for value in row]

    return sorted(
        (tuple(map(normalize_nan, row)) for row in df.collect()), key=sort_key
    )


def make_daily_df(
    spark: SparkSession, series_by_city: Mapping[int, Sequence[float]]
) -> DataFrame:
    """Build daily temperatures per city starting on 2019-01-01. NaN marks a missing day."""
    records = [
        (city_id, date(2019, 1, 1) + timedelta(day), float(value))
        for city_id, values in series_by_city.items()
        for day, value in enumerate(values)
        if not math.isnan(value)
    ]
    return create_local_df(
        spark, records, "city_id bigint, obs_date date, avgtemperature double"
    )


def make_cities_df(
    spark: SparkSession, coordinates: Sequence[Sequence[float]]
) -> DataFrame:
    """Build a cities DataFrame from (latitude, longitude) pairs, with IDs starting at zero."""
    records = [(city_id, *lat_lon) for city_id, lat_lon in enumerate(coordinates)]
    return create_local_df(
        spark, records, "city_id bigint, latitude double, longitude double"
    )


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_data_files(directory: str) -> dict[str, int]:
    """Map the relative path of each Parquet file under a local directory to its mtime (ns)."""
    paths = Path(directory).rglob("*.parquet")
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in paths}


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Run a query and return the number of rows written by each shuffle, last shuffle first."""

    def collect_counts(node) -> list[int]:
        if node.nodeName().endswith("QueryStage"):
            return collect_counts(node.plan())
        is_shuffle = node.nodeName() == "Exchange"
        children = node.children()
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if is_shuffle
            else []
        )
        return node_counts + [
            count
            for i in range(children.size())
            for count in collect_counts(children.apply(i))
        ]

    df.collect()
    return collect_counts(df._jdf.queryExecution().executedPlan().executedPlan())
