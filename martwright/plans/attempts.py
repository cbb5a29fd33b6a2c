"""Sequential publish attempts that record failures and continue with the next request."""

import logging
from collections.abc import Iterable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martwright.functions.names import named
from martwright.functions.readings import MISSING_SENTINEL
from martwright.operators.inspection import count_rows
from martwright.plans.publish import ParsedSources, MetricsFn, publish_csv
from martwright.plans.request import PublishRequest
from martwright.sources.csv_files import InferredTypes
from martwright.sources.local_rows import create_local_df
from martwright.warehouse import catalog
from martwright.warehouse.datamart import Table

log = logging.getLogger(__name__)

_LOG_SCHEMA = (
    "attempt int, succeeded boolean, error string, "
    "column_count int, row_count bigint, sentinel_rows bigint"
)
_RUN_ERRORS = (
    PySparkException,
    Py4JJavaError,
    OSError,
    ValueError,
    catalog.ForeignTableError,
)


def log_attempts(
    spark: SparkSession,
    requests: Iterable[PublishRequest],
    measure: str,
    sentinel: float = MISSING_SENTINEL,
    parse_once: bool = False,
) -> DataFrame:
    """Run requests in order and return one row each with the outcome and post-run table metrics.

    Each attempt lists its source again, and re-infers the schema if the files have changed.
    With ``parse_once``, attempts also share the parsed data; see :class:`ParsedSources`.
    ``sentinel_rows`` counts the table's rows whose ``measure`` equals the missing-value sentinel.
    The metrics are null until a run has published the table.
    """
    entries = []
    schema_cache = ParsedSources() if parse_once else InferredTypes()
    metrics_fn = partial(_compute_metrics, measure=measure, sentinel=sentinel)
    for attempt, request in enumerate(requests, start=1):
        error = None
        try:
            metrics = publish_csv(
                spark, request, types=schema_cache, tally=metrics_fn
            ).totals
        except _RUN_ERRORS as exc:
            error = str(exc).strip().partition("\n")[0]
            log.warning(
                "Attempt %d to publish %s failed: %s", attempt, request.target, error
            )
            metrics = _read_table_metrics(spark, request.target, metrics_fn)
        entries.append((attempt, error is None, error, *metrics))
    return create_local_df(spark, entries, _LOG_SCHEMA)


def _read_table_metrics(
    spark: SparkSession, table: Table, metrics_fn: MetricsFn
) -> tuple:
    """Recompute the table's metrics after a failed run instead of assuming it is still intact."""
    if not catalog.table_exists(spark, table):
        return None, None, None
    return metrics_fn(catalog.read_table(spark, table)).first()


def _compute_metrics(rows: DataFrame, measure: str, sentinel: float) -> DataFrame:
    has_measure = measure.lower() in map(str.lower, rows.columns)
    is_sentinel = (
        named(measure).try_cast("double") == sentinel if has_measure else lit(False)
    )
    counts_df = count_rows(rows, sentinel_rows=is_sentinel)
    return counts_df.select(lit(len(rows.columns)).alias("column_count"), "*")
