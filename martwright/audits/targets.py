"""Check whether a run's target path would overwrite its source or another table."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, explode, lit, lower, regexp_replace, when

from martwright.functions.names import is_safe_name
from martwright.functions.paths import ancestor_paths, is_within_folder, normalize_path
from martwright.functions.text import is_blank
from martwright.operators.joins import join_in_blocks
from martwright.warehouse.datamart import BUCKET_SCHEME

_DESTINATION_COLUMNS = ["bucket_name", "datamart_folder", "db_name", "tbl_name"]
_PARAMETER_COLUMNS = ["src", *_DESTINATION_COLUMNS, "select_text"]


def qualified_name() -> Column:
    """Return a run's lowercase ``database.table`` name, or null if either part is null."""
    return lower(concat("db_name", lit("."), "tbl_name"))


def _target_path() -> Column:
    return normalize_path(col("bucket_name"), col("datamart_folder"), col("tbl_name"))


def validate_run_parameters(runs: DataFrame) -> DataFrame:
    """Return each run's validation ``verdict`` and ``target_uri``.

    ``target_uri`` is null if a parameter is missing or a name is invalid.
    """
    has_missing_params = reduce(
        or_, (is_blank(col(name)) for name in _PARAMETER_COLUMNS)
    )
    has_valid_names = is_safe_name(col("db_name")) & is_safe_name(col("tbl_name"))
    source_path = normalize_path(regexp_replace("src", f"^{BUCKET_SCHEME}", ""))
    verdict = (
        when(has_missing_params, "missing_parameter")
        .when(~has_valid_names, "bad_name")
        .when(is_within_folder(source_path, col("target")), "source_in_target")
        .otherwise("ok")
    )
    target_uri = when(
        ~has_missing_params & has_valid_names, concat(lit(BUCKET_SCHEME), "target")
    )
    return runs.withColumn("target", _target_path()).select(
        "run_id", verdict.alias("verdict"), target_uri.alias("target_uri")
    )


def find_collisions(runs: DataFrame) -> DataFrame:
    """Find tables whose location equals or contains another's, so a refresh would overwrite both.

    Only successful runs are considered, deduplicated to distinct (table, path) pairs. Each path is
    then exploded into its ancestor paths, so overlaps can be found with an equi-join.
    """
    table_locations = (
        runs.filter(col("exit_code") == 0)
        .dropna(subset=_DESTINATION_COLUMNS)
        .select(qualified_name().alias("table"), _target_path().alias("path"))
        .distinct()
    )
    writer_tables = table_locations.toDF("writer_table", "writer_path")
    affected_tables = table_locations.toDF("victim_table", "victim_path").withColumn(
        "writer_path", explode(ancestor_paths(col("victim_path")))
    )
    overlap = when(col("writer_path") == col("victim_path"), "same").otherwise("nested")
    return (
        join_in_blocks(affected_tables, writer_tables, "writer_path")
        .filter(col("writer_table") != col("victim_table"))
        .select(
            *writer_tables.columns,
            "victim_table",
            "victim_path",
            overlap.alias("overlap"),
        )
    )
