"""Helpers for text columns and for applying Arrow UDFs to them in slices of bounded size."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
)

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sized so that NumPy's temporary arrays for one slice fit in the CPU cache.
SLICE_BYTES = 1 << 17
SLICE_ROWS = 1 << 10


def sanitize_text(text: Column | str = "text") -> Column:
    """Coerce text to valid UTF-8 and replace nulls with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def digest(text: Column) -> Column:
    """Return a 128-bit content hash. Collision risk is negligible at any realistic corpus size."""
    return unhex(substring(sha2(text, 256), 1, 32))


def document_join_key() -> Column:
    """Return a composite join key of ID and digest, usable even with null or duplicate IDs."""
    return struct("doc_id", digest(sanitize_text()).alias("digest"))


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Pack each document into ``key`` and ``row`` structs to avoid name collisions in joins."""
    return docs.select(document_join_key().alias("key"), struct("*").alias("row"))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a column, replacing any existing column with the same name."""
    temp_name = f"result_{uuid.uuid4().hex}"
    packed = df.withColumn(temp_name, struct_col)
    fields = {
        name: col(temp_name)[name] for name in packed.schema[temp_name].dataType.names
    }
    return packed.withColumns(fields).drop(temp_name)


def unpack_rows(packed: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct, replacing or appending columns with the fields of ``result``."""
    result_cols = {
        name: col("result")[name] for name in packed.schema["result"].dataType.names
    }
    columns = [
        (
            result_cols.pop(name.lower()).alias(name.lower())
            if name.lower() in result_cols
            else col("row")[name].alias(name)
        )
        for name in packed.schema["row"].dataType.names
    ]
    return packed.select(
        *columns, *(value.alias(name) for name, value in result_cols.items())
    )


def iter_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[pa.Array]:
    """Yield slices within the byte and row limits. A text over ``max_bytes`` gets its own slice."""
    offsets = np.append(
        0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    )
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
        )
        stop = min(max(int(byte_limit_stop), start + 1), start + max_rows)
        yield texts[start:stop]
        start = stop


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, passing it sanitized slices with no nulls."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_slices(texts, max_bytes, max_rows)]
        )

    return arrow_udf(apply_to_slices, return_type)(sanitize_text(text))


def to_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )
