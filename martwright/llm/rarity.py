"""Rarest-shingle selection for prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

Under any global shingle ordering, two texts with similarity at least t must share a shingle within
the first (1 - t) fraction of each. The ordering only affects the number of candidates, so
approximate counts from a fixed-size sketch are sufficient. Shingles are never shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from martwright.llm.bags import hash_shingle_occurrences
from martwright.llm.texts import map_texts, iter_slices
from martwright.llm.vectors import SEGMENT_SCHEMA, sum_vectors, split_into_segments

_SKETCH_SIZE = 1 << 21


def rarest_shingles(texts: DataFrame, shingle_words: int, threshold: float) -> Column:
    """Return a column of each text's rarest shingles, enough that similar texts must share one."""
    sketch = texts.sparkSession.sparkContext.broadcast(
        _count_shingles(texts, shingle_words)
    )

    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        counts = sketch.value[shingles % _SKETCH_SIZE]
        prefix_length = len(shingles) - math.floor(len(shingles) * threshold) + 1
        prefix_idx = np.lexsort((shingles, counts))[:prefix_length]
        # The sketch never undercounts, so a shingle with a count of 1 appears in no other text.
        return shingles[prefix_idx[counts[prefix_idx] > 1]]

    def compute_prefixes(batch: pa.Array) -> pa.Array:
        sizes, hashes = hash_shingle_occurrences(batch, shingle_words)
        return pa.array(
            map(select_prefix, np.split(hashes, np.cumsum(sizes)[:-1])),
            pa.list_(pa.int64()),
        )

    return map_texts("text", compute_prefixes, "array<bigint>")


def _count_shingles(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Build a frequency sketch by counting the shingles that hash to each bucket."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SKETCH_SIZE, np.float32)
        for batch in batches:
            for text_slice in iter_slices(batch["text"]):
                np.add.at(
                    counts,
                    hash_shingle_occurrences(text_slice, shingle_words)[1]
                    % _SKETCH_SIZE,
                    np.float32(1),
                )
        yield from split_into_segments(counts).to_batches()

    return sum_vectors(
        texts.select("text").mapInArrow(sketch_partition, SEGMENT_SCHEMA)
    )
