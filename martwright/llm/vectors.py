"""Element-wise summation of long, equal-length vectors, one per task.

Vectors are aggregated by segment, so no single task receives all the data and only the sum is
collected to the driver.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from martwright.llm.texts import to_list_array

SEGMENT_SCHEMA = "segment bigint, numbers array<float>"

_SEGMENT_LENGTH = 1 << 12


def split_into_segments(vector: np.ndarray) -> pa.Table:
    """Split a task's vector into rows matching ``SEGMENT_SCHEMA``."""
    lengths = np.diff([*range(0, len(vector), _SEGMENT_LENGTH), len(vector)])
    segments = to_list_array(vector.astype(np.float32, copy=False), lengths)
    return pa.table({"segment": np.arange(len(lengths)), "numbers": segments})


def sum_vectors(segments: DataFrame) -> np.ndarray:
    """Sum all vectors, accumulating in double precision to avoid order-dependent rounding."""

    def sum_segment(group: pa.Table) -> pa.Table:
        values = pc.list_flatten(group["numbers"]).to_numpy().reshape(len(group), -1)
        total = values.sum(axis=0, dtype=np.float64).astype(np.float32)
        return pa.table({"segment": group["segment"][:1], "numbers": [total]})

    totals = (
        segments.groupBy("segment").applyInArrow(sum_segment, SEGMENT_SCHEMA).toArrow()
    )
    return np.concatenate(totals["numbers"].to_numpy()[np.argsort(totals["segment"])])
