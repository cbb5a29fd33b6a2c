"""Freshness checks for published tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from martwright.audits.targets import qualified_name
from martwright.functions.paths import strip_trailing_slashes
from martwright.operators.running import RunningAggregate, with_running_aggregates
from martwright.workspace import checkpoint


def find_stale_tables(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Find tables whose source directory has received files since their last successful run.

    Each row has that run's ``run_id``, the ``pending_files`` count, their earliest arrival time
    (``oldest_pending_at``), and the number of subsequent failed runs (``failed_since``).
    """
    runs = runs.withColumn("qualified_name", qualified_name()).dropna(
        subset="qualified_name"
    )
    latest_successes = checkpoint(_get_latest_successful_runs(runs))
    failure_counts = (
        runs.filter(col("exit_code") != 0)
        .select("qualified_name", "submitted_at")
        .join(latest_successes, "qualified_name")
        .filter(col("submitted_at") > col("moment"))
        .groupBy("run_id")
        .agg(count("*").alias("failed_since"))
    )
    return (
        latest_successes.join(
            _find_pending_files(latest_successes, files), ["folder", "moment"]
        )
        .join(failure_counts, "run_id", "left")
        .select(
            "qualified_name",
            "run_id",
            "pending_files",
            "oldest_pending_at",
            zeroifnull("failed_since").alias("failed_since"),
        )
    )


def _get_latest_successful_runs(runs: DataFrame) -> DataFrame:
    """Return each table's latest successful run: ``moment``, ``run_id`` and source ``folder``."""
    run = struct(
        col("submitted_at").alias("moment"),
        "run_id",
        strip_trailing_slashes(col("src")).alias("folder"),
    )
    successes_by_table = runs.filter(col("exit_code") == 0).groupBy("qualified_name")
    return successes_by_table.agg(F.max(run).alias("latest")).select(
        "qualified_name", "latest.*"
    )


def _find_pending_files(successful_runs: DataFrame, files: DataFrame) -> DataFrame:
    """For each source directory and read time, summarize the files that arrived later, if any.

    Many tables may read a directory of many files. To avoid a many-to-many join, reads and arrivals
    are unioned into one timeline per directory, with running aggregates in reverse time order.
    """
    arrivals = files.select(
        strip_trailing_slashes(col("src_folder")).alias("folder"),
        col("arrived_at").alias("moment"),
        lit(False).alias("is_read"),
    )
    reads = successful_runs.select("folder", "moment", lit(True).alias("is_read"))
    timeline = (
        arrivals.unionByName(reads)
        .groupBy("folder", "moment")
        .agg(
            count_if(~col("is_read")).alias("arrived"),
            bool_or("is_read").alias("was_read"),
        )
    )
    totals = with_running_aggregates(
        timeline,
        ["folder"],
        ["moment"],
        pending_files=RunningAggregate("sum", col("arrived"), "after"),
        oldest_pending_at=RunningAggregate(
            "min", when(col("arrived") > 0, col("moment")), "after"
        ),
    )
    return totals.filter(col("was_read") & (col("pending_files") > 0))
