"""An index of line hashes stored as a log-structured merge (LSM) tree (O'Neil et al., 1996).

A run is a Parquet folder, bucketed and sorted by ``line_hash``, that covers a range of batches. It
stores each line's document count (``n_docs``) and largest document id (``keeper``). Each batch adds
one level-0 run, and once a level has ``fanout`` runs they are compacted into one run at the next
level. All runs use the same bucketing, so they merge without a shuffle; only the batch is shuffled.

Runs are immutable and never deleted. A run is active from when it is marked complete until a
compacted run supersedes it, so a partial write from a failed job leaves the index unchanged.
"""

import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from martwright.functions.names import quote_sql_string
from martwright.sources.filesystem import FileSystem
from martwright.warehouse.datamart import generate_unique_name

_COLUMN_TYPES = {"line_hash": "binary", "n_docs": "bigint", "keeper": "bigint"}
_RUN_NAME_PATTERN = re.compile(r"level(\d+)_batches(\d+)to(\d+)_buckets(\d+)_[0-9a-f]+")


class IndexRun(NamedTuple):
    """A run's folder name and the metadata parsed from it."""

    name: str
    level: int
    first_batch: int
    last_batch: int
    buckets: int


class LineIndex:
    """A new or existing index in ``folder``. An existing one must have the same ``min_docs``.

    Concurrent writers are not supported, and each document must appear in only one batch. The
    bucket count is fixed at creation to the session's number of shuffle partitions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_docs: int = 3, fanout: int = 3
    ) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._files = FileSystem(spark, folder)
        self._folder = self._files.qualified(folder)
        self._min_docs, self._fanout = min_docs, fanout
        # Counting stops once a line is known to be repeated, so runs are valid for one threshold.
        for run in self.runs()[-1:]:
            if (
                stored_min_docs := self._files.read_note(self._marker(run.name))
            ) != str(min_docs):
                raise ValueError(
                    f"The index in {folder} was built with min_docs={stored_min_docs}"
                )

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first."""
        completed_runs = [
            IndexRun(name, *map(int, match.groups()))
            for name in self._files.names_in(self._folder)
            if (match := _RUN_NAME_PATTERN.fullmatch(name))
            and self._files.read_note(self._marker(name))
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(
            completed_runs, key=lambda run: (run.first_batch, -run.last_batch)
        ):
            if not active_runs or run.first_batch > active_runs[-1].last_batch:
                active_runs.append(run)
        return active_runs

    def add(self, lines: DataFrame, batch_no: int | None = None) -> None:
        """Add a batch, given as rows of ``doc_id`` and ``line_hash``.

        A line is skipped if a run already records it as repeated with an equal or larger
        ``keeper``, since the batch cannot change the result for that line.

        Batch numbers are optional and must increase. A batch numbered at or below the latest
        indexed batch is skipped, so a retried job does not double-count its documents.
        """
        runs = self.runs()
        next_batch_id = runs[-1].last_batch + 1 if runs else 0
        batch_id = next_batch_id if batch_no is None else batch_no
        if batch_id < 0:
            raise ValueError("batch_no must not be negative")
        if batch_id < next_batch_id:
            return
        entries = (
            lines.filter(col("doc_id").isNotNull())
            .groupBy("line_hash")
            .agg(
                count_distinct("doc_id").alias("n_docs"),
                F.max("doc_id").alias("keeper"),
            )
        )
        is_redundant = (col("line_hash") == col("known")) & (
            col("keeper") <= col("holder")
        )
        for run in runs:
            known_duplicates = self._repeated(self._read(run)).toDF("known", "holder")
            entries = entries.join(
                known_duplicates.hint("merge"), is_redundant, "left_anti"
            )
        n_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        self._write(
            entries,
            0,
            range(batch_id, batch_id + 1),
            runs[0].buckets if runs else n_partitions,
        )
        self._compact()

    def repeated_lines(self) -> DataFrame:
        """Return ``line_hash`` and ``keeper`` for lines in at least ``min_docs`` documents."""
        return self._repeated(self._merged(self.runs()))

    def _marker(self, run_name: str) -> str:
        return f"{self._folder}/{run_name}/_COMPLETE"

    def _repeated(self, entries: DataFrame) -> DataFrame:
        return entries.filter(col("n_docs") >= self._min_docs).select(
            "line_hash", "keeper"
        )

    def _compact(self) -> None:
        """Compact runs until the newest run's level has fewer than ``fanout`` runs."""
        while True:
            runs = self.runs()
            level_runs = [run for run in runs if run.level == runs[-1].level]
            if len(level_runs) < self._fanout:
                return
            batch_range = range(
                level_runs[0].first_batch, level_runs[-1].last_batch + 1
            )
            self._write(
                self._merged(level_runs),
                level_runs[0].level + 1,
                batch_range,
                level_runs[0].buckets,
            )

    def _merged(self, runs: list[IndexRun]) -> DataFrame:
        if not runs:
            return self._spark.range(0).select(
                *(
                    lit(None).cast(dtype).alias(column)
                    for column, dtype in _COLUMN_TYPES.items()
                )
            )
        # Spark 4.1 plans a bucket-aware union, but only executes it that way on row-based input,
        # not on the columnar batches of plain scans. This always-true filter converts them to rows.
        entries = (self._read(run).filter(col("n_docs") > 0) for run in runs)
        by_line = reduce(DataFrame.union, entries).groupBy("line_hash")
        return by_line.agg(
            F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
        )

    def _write(
        self, entries: DataFrame, level: int, batch_range: range, n_buckets: int
    ) -> None:
        """Write a run through a short-lived table, since Spark only buckets catalog tables."""
        run_name = generate_unique_name(
            f"level{level}_batches{batch_range[0]}to{batch_range[-1]}_buckets{n_buckets}"
        )
        typed = entries.select(
            *(col(column).cast(dtype) for column, dtype in _COLUMN_TYPES.items())
        )
        writer = typed.repartition(n_buckets, "line_hash").write.bucketBy(
            n_buckets, "line_hash"
        )
        writer.sortBy("line_hash").saveAsTable(
            run_name, "parquet", path=f"{self._folder}/{run_name}"
        )
        self._spark.sql(f"DROP TABLE {run_name}")
        self._files.write_note(self._marker(run_name), str(self._min_docs))

    def _read(self, run: IndexRun) -> DataFrame:
        table_name = generate_unique_name("line_run")
        schema_ddl = ", ".join(
            f"{column} {dtype}" for column, dtype in _COLUMN_TYPES.items()
        )
        self._spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS "
            f"LOCATION {quote_sql_string(f'{self._folder}/{run.name}')}"
        )
        try:
            return self._spark.table(table_name).select(*_COLUMN_TYPES)
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")
