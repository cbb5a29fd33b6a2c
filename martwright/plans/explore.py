"""Exploratory analysis of a new file: publish it, list databases and find its lowest values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.readings import MISSING_SENTINEL
from martwright.operators.inspection import PAGE_ROWS, lowest
from martwright.plans.publish import PublishReport, publish_csv
from martwright.plans.request import PublishRequest
from martwright.warehouse import catalog


@dataclass(frozen=True)
class ExplorationResult:
    """The publish report, the catalog's databases, and the rows with the lowest measure values."""

    report: PublishReport
    databases: DataFrame
    lowest: DataFrame


def explore_csv(
    spark: SparkSession,
    request: PublishRequest,
    measure: str,
    k: int = PAGE_ROWS,
    sentinel: float = MISSING_SENTINEL,
    tiebreak_cols: Sequence[str] = (),
) -> ExplorationResult:
    """Publish a source, then query the ``k`` rows with the lowest non-missing ``measure``."""
    report = publish_csv(spark, request)
    lowest_df = lowest(
        catalog.read_table(spark, request.target), measure, k, sentinel, tiebreak_cols
    )
    return ExplorationResult(report, catalog.list_databases(spark), lowest_df)
