"""Streaming sinks for external Parquet tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martwright.session import is_single_machine, session_settings
from martwright.streaming.changes import MergeSpec, append_changes, get_changelog_table
from martwright.warehouse import catalog
from martwright.warehouse.datamart import Table
from martwright.warehouse.merge import merge_rows

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def append_to_table(
    stream: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Append each row exactly once: Spark reads only the files that its sink has committed."""
    spark = stream.sparkSession
    entry = catalog.build_entry(stream, table.location)
    if catalog.get_entry(spark, table) not in (None, entry):
        raise catalog.ForeignTableError(
            f"{table} exists with other columns or in another folder"
        )
    catalog.register(spark, table, entry)
    return (
        _build_stream_writer(stream, table, every)
        .format("parquet")
        .start(table.location)
    )


def merge_into_table(
    changes: DataFrame,
    table: Table,
    key: Sequence[str],
    partition_by: str,
    every: str | None,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation. Replaying a batch is idempotent."""
    return for_each_batch(
        changes,
        table,
        lambda batch_df, _: merge_rows(batch_df, table, key, partition_by),
        every,
    )


def append_to_changelog(
    stream: DataFrame,
    table: Table,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge_spec: MergeSpec,
    every: str | None,
) -> StreamingQuery:
    """Apply ``aggregate_batch`` to each batch and append the result to the table's changelog."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_changes(aggregate_batch(batch_df), batch_id, table, merge_spec)

    return for_each_batch(stream, table, append_batch, every)


def for_each_batch(
    stream: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], object],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each batch's new or updated rows and its ID."""
    with session_settings(
        stream.sparkSession, _get_state_store_settings(stream.sparkSession)
    ):
        return (
            _build_stream_writer(stream, table, every)
            .outputMode("update")
            .foreachBatch(write_batch)
            .start()
        )


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, stop the others and raise its error."""
    running = queries
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def await_and_read_table(
    spark: SparkSession, table: Table, *queries: StreamingQuery
) -> DataFrame:
    """Wait for the queries to terminate, then read the table, which exists once a batch has run."""
    await_streams(*queries)
    return read_live_table(spark, table)


def read_live_table(spark: SparkSession, table: Table) -> DataFrame:
    """Read a stream's table, invalidating cached file listings to include all batches so far."""
    catalog.invalidate_file_cache(spark, get_changelog_table(table))
    return catalog.read_table(spark, table)


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, with defaults for any that the session has not set."""
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        # With changelog checkpointing, a batch uploads only the state that it changed.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Each partition has its own state store, and the partition count cannot change later.
        # Leave headroom on a cluster, which may scale out.
        "spark.sql.shuffle.partitions": str(
            cores if is_single_machine(spark) else max(cores, 200)
        ),
    }
    return {key: spark.conf.get(key, None) or value for key, value in defaults.items()}


def _build_stream_writer(
    stream: DataFrame, table: Table, every: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", table.checkpoint_folder)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
