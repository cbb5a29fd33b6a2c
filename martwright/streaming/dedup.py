"""Stream deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key: list[str]) -> DataFrame:
    """Emit one row per key, in the batch where it first arrives. Rows sharing a key must be equal.

    On a stream, Spark shuffles all rows before dropping any, so a heavily duplicated key would
    skew one task. To avoid this, rows are first deduplicated map-side within each Arrow batch.
    """
    return stream.mapInArrow(_deduplicate_per_batch, stream.schema).dropDuplicates(key)


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        arrow_table = pa.Table.from_batches([batch])
        yield from arrow_table.group_by(
            arrow_table.column_names, use_threads=False
        ).aggregate([]).to_batches()
