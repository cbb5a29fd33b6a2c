"""Build a datamart by publishing its tables and running a health check across them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.publish import PublishReport, publish_all
from martwright.plans.request import PublishRequest
from martwright.sources.local_rows import create_local_df
from martwright.warehouse.datamart import Datamart
from martwright.warehouse.health import get_datamart_health


@dataclass(frozen=True)
class DatamartReport:
    """Per-run reports and the health of every table in the database after the final run."""

    runs: list[PublishReport]
    health: DataFrame


def build_datamart(
    spark: SparkSession,
    mart: Datamart,
    requests: Sequence[PublishRequest],
    parse_once: bool = False,
) -> DatamartReport:
    """Publish one table per request with :func:`publish_all`, then check the datamart's health.

    Row counts are computed in parallel once all tables are published. The health check and the run
    reports share these counts, so each request must target a different table in the datamart.
    """
    target_tables = {
        r.table.lower() for r in requests if r.database.lower() == mart.database.lower()
    }
    if len(target_tables) != len(requests):
        raise ValueError(f"Each request must name a different table of {mart.database}")
    reports = publish_all(spark, requests, parse_once, count_later=True)
    health_df = get_datamart_health(spark, mart)
    health_rows = health_df.collect()
    row_counts = {row.tbl_name.lower(): row.row_count for row in health_rows}
    completed_reports = [
        (
            report.counted(row_counts[report.table.name.lower()])
            if report.row_count is None
            else report
        )
        for report in reports
    ]
    return DatamartReport(
        completed_reports, create_local_df(spark, health_rows, health_df.schema)
    )
