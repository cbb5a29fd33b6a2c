"""The publishing job: read CSV files, run the caller's query, publish the result and check it."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from martwright.operators.columns import conform_to_schema
from martwright.operators.inspection import count_rows, preview
from martwright.operators.select import SELECT_ALL, select_from
from martwright.plans.request import PublishRequest
from martwright.session import session_settings
from martwright.sources.csv_files import InferredTypes, read_csv
from martwright.sources.filesystem import FileSystem
from martwright.sources.local_rows import create_local_df
from martwright.warehouse import catalog
from martwright.warehouse.datamart import Table
from martwright.warehouse.journal import Run
from martwright.warehouse.staging import stage

log = logging.getLogger(__name__)

# Validates a run's staged rows before they are committed. Raises to abort the run.
AuditFn = Callable[[DataFrame], object]
# Aggregates a table into one row containing ``row_count`` and any additional metrics.
MetricsFn = Callable[[DataFrame], DataFrame]

_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class PublishReport:
    """The results of a successful publish run.

    Attributes:
        table: The table that was published.
        is_current: False if the table already pointed to a newer version, which remains current.
        rows: A scan of the table, or of this run's version of it.
        preview: The first rows of the source, cast to strings.
        tables: The tables in the destination database.
        columns: The table's columns according to the catalog.
        row_count: The number of rows read back from the files of ``rows``; None if the count
            was deferred with ``count_later`` and the caller has not supplied it yet.
        totals: The result of the optional ``tally`` metrics function, computed by reading the
            table by name immediately after the run.
    """

    table: Table
    is_current: bool
    rows: DataFrame
    preview: DataFrame
    tables: DataFrame
    columns: DataFrame
    row_count: int | None = None
    totals: Row | None = None

    def counted(self, row_count: int) -> "PublishReport":
        """Log the published row count and return a copy of the report that includes it."""
        log.info("%d rows were published for %s", row_count, self.table)
        return replace(self, row_count=row_count)


@dataclass
class _Source:
    rows: DataFrame
    preview: DataFrame
    # Report of the run that published these rows unchanged. Later runs read its Parquet copy.
    copy: PublishReport | None = None
    scan_settings: dict[str, str] = field(default_factory=dict)


class ParsedSources(InferredTypes):
    """An inferred schema cache that also tracks Parquet copies to avoid reparsing sources.

    Once a run has published a source unpartitioned with ``SELECT_ALL`` and an inferred schema,
    later runs in the session read its Parquet files and reuse its preview. The cached copy is
    invalid if any source file or any of those Parquet files is added, removed or modified.
    The limitations of ``parse_once`` in :class:`Publisher` also apply.
    """

    def __init__(self) -> None:
        super().__init__()
        self._copies: dict[tuple, tuple[PublishReport, str, tuple]] = {}

    def keep(
        self,
        spark: SparkSession,
        request: PublishRequest,
        copy: PublishReport,
        folder: str,
    ) -> None:
        """Register ``folder`` as a full Parquet copy of the source that was just read."""
        fingerprint = self._state(spark, request, folder)
        self._copies[spark, _source_key(request)] = copy, folder, fingerprint

    def find(
        self, spark: SparkSession, request: PublishRequest, rows: DataFrame
    ) -> _Source | None:
        """Return the source just read as ``rows`` with its copy, or None if missing or stale."""
        if not (cache_entry := self._copies.get((spark, _source_key(request)))):
            return None
        copy, folder, fingerprint = cache_entry
        if self._state(spark, request, folder) != fingerprint:
            return None
        # Spark sizes input partitions by bytes. Without a minimum partition count, each task
        # would read the compressed equivalent of many CSV splits.
        file_count, *_ = fingerprint
        return _Source(
            rows, copy.preview, copy, {_MIN_PARTITION_NUM_KEY: str(max(file_count, 1))}
        )

    def _state(
        self, spark: SparkSession, request: PublishRequest, folder: str
    ) -> tuple:
        source_state = self.last_seen(request.src, **_get_read_options(request))
        return *FileSystem(spark, folder).fingerprint(folder, "*.parquet"), source_state


class Publisher:
    """Runs publish requests sequentially.

    Requests with the same source and read options share one file listing and one schema inference
    pass, so they see the same rows. Use a new publisher to pick up newly arrived files; given
    the same ``types`` cache, it infers the schema again only if the files have changed.

    With ``parse_once``, a source that has been published unpartitioned with ``SELECT_ALL`` is
    subsequently read from that table's Parquet files. No other run may refresh that table in the
    meantime, and ``input_file_name()`` returns the Parquet paths instead of the CSV paths.

    With ``count_later``, the caller counts rows by table name after the last run and updates the
    reports. Versioned runs are still counted immediately, because the table name may resolve to
    a different version.
    """

    def __init__(
        self,
        spark: SparkSession,
        types: InferredTypes | None = None,
        parse_once: bool = False,
        count_later: bool = False,
    ) -> None:
        self._spark, self._types = spark, types
        self._parse_once = parse_once
        self._count_later = count_later
        self._parsed = types if isinstance(types, ParsedSources) else None
        self._sources: dict[tuple, _Source] = {}

    def run(
        self,
        request: PublishRequest,
        audit: AuditFn | None = None,
        tally: MetricsFn | None = None,
    ) -> PublishReport:
        """Refresh one table, committing only after the query result has been fully written."""
        spark, target = self._spark, request.target
        run = Run(
            request.versioned, request.scheduled_at and request.scheduled_at.timestamp()
        )
        _check_source_outside_table(spark, request)
        source = self._open(request)
        # The Parquet copy may be the target itself, whose files remain until new ones are written.
        result_df = select_from(
            source.rows, request.select, source.copy and source.copy.rows
        )
        self._forget_copies_in(target)
        catalog.ensure_database(spark, target.database)
        with (
            session_settings(spark, source.scan_settings),
            stage(result_df, target, request.partition_by, run) as staged,
        ):
            if audit:
                audit(staged.read())
            is_current = staged.install()
        # The table name may now resolve to a concurrent run's version, which must not be reported.
        published_df = (
            staged.read() if staged.run.versioned else catalog.read_table(spark, target)
        )
        metrics = tally(catalog.read_table(spark, target)).first() if tally else None
        if metrics and (not staged.run.versioned or staged.is_shown_version()):
            row_count = metrics.row_count
        elif self._count_later and not staged.run.versioned:
            row_count = None
        else:
            row_count = count_rows(published_df).first().row_count
        report = PublishReport(
            table=target,
            is_current=is_current,
            rows=published_df,
            preview=source.preview,
            tables=catalog.list_tables(spark, target.database),
            columns=catalog.describe_table(spark, target),
            totals=metrics,
        )
        if row_count is not None:
            report = report.counted(row_count)
        is_copy = request.select == SELECT_ALL and not request.partition_by
        if is_copy and self._parse_once:
            source.copy = report
        if (
            is_copy
            and self._parsed
            and request.schema is None
            and (folder := staged.folder())
        ):
            self._parsed.keep(spark, request, report, folder)
        return report

    def _forget_copies_in(self, table: Table) -> None:
        """Invalidate cached source copies stored in ``table``.

        Match on table name only, since same-named tables in other databases may share its location.
        """
        for source in self._sources.values():
            if source.copy and source.copy.table.name.lower() == table.name.lower():
                source.copy = None

    def _open(self, request: PublishRequest) -> _Source:
        key = _source_key(request)
        if key not in self._sources:
            read_options = _get_read_options(request)
            cached_source = None
            if request.schema is None and self._types:
                source_df = self._types.read_csv(
                    self._spark, request.src, **read_options
                )
                cached_source = self._parsed and self._parsed.find(
                    self._spark, request, source_df
                )
            else:
                source_df = read_csv(
                    self._spark, request.src, request.schema, **read_options
                )
            self._sources[key] = cached_source or _Source(
                source_df, _fetch_preview(source_df)
            )
        return self._sources[key]


def publish_csv(
    spark: SparkSession,
    request: PublishRequest,
    audit: AuditFn | None = None,
    types: InferredTypes | None = None,
    tally: MetricsFn | None = None,
) -> PublishReport:
    """Run the job once. Rerunning it overwrites the table's rows and schema; it never appends.

    Runs that share a ``types`` cache reuse the inferred schema until the source files change.
    If the cache is a :class:`ParsedSources`, they also reuse the parsed rows. ``tally`` computes
    additional metrics in the same scan that counts the published table's rows.
    """
    return Publisher(spark, types).run(request, audit, tally)


def publish_all(
    spark: SparkSession,
    requests: Iterable[PublishRequest],
    parse_once: bool = False,
    count_later: bool = False,
) -> list[PublishReport]:
    """Publish several tables in order, so a query may use the tables published before it.

    See :class:`Publisher` for ``parse_once`` and ``count_later``.
    """
    publisher = Publisher(spark, parse_once=parse_once, count_later=count_later)
    return [publisher.run(request) for request in requests]


def _source_key(request: PublishRequest) -> tuple:
    return (
        request.src,
        request.schema,
        request.wall_clock,
        frozenset(request.csv_options.items()),
    )


def _get_read_options(request: PublishRequest) -> dict:
    return {"wall_clock": request.wall_clock, **request.csv_options}


def _check_source_outside_table(spark: SparkSession, request: PublishRequest) -> None:
    """Reject a source inside the target table's directory, since the refresh would delete it."""
    location = request.target.location
    qualified_location = FileSystem(spark, location).qualified(location)
    if FileSystem(spark, request.src).reaches_into(request.src, qualified_location):
        raise ValueError(
            f"The source {request.src} lies inside the target folder {location}"
        )


def _fetch_preview(rows: DataFrame) -> DataFrame:
    """Collect the preview eagerly so that the report does not depend on the source files."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in rows.columns]
    )
    return create_local_df(
        rows.sparkSession,
        preview(conform_to_schema(rows, string_schema)).collect(),
        string_schema,
    )
