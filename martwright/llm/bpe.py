"""Chunked byte-level BPE encoding, and decoding.

Long texts are split into overlapping chunks that tasks pre-tokenize independently. A chunk may
start in the middle of a pre-token, but the split pattern has no lookbehind: once a chunk finds one
true boundary, all its later boundaries are correct too. Boundaries are therefore merged at an offset
that a chunk shares with the previous one, and the resulting pre-tokens are encoded. A text that fits
in one chunk needs no merging and is encoded without a shuffle.
"""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    octet_length,
    posexplode,
    sort_array,
    struct,
)

from martwright.llm.pre_tokens import LOOKAHEAD, pre_token
from martwright.llm.texts import (
    digest,
    to_list_array,
    map_texts,
    unpack_rows,
    sanitize_text,
)
from martwright.llm.vocabulary import ID_BYTES, Vocabulary
from martwright.operators.joins import prepare_for_skew_join

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256


def encode_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add a ``token_ids`` column, identical to the result of encoding each text without chunking.

    The ids do not depend on ``chunk_chars`` or ``overlap_chars``. Empty or null text yields no ids.
    Special tokens are not recognized and are encoded as ordinary text.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError(
            "chunk_chars must be positive and overlap_chars must not be negative"
        )
    rows_df = docs_df.select(struct("*").alias("row"), sanitize_text().alias("text"))
    is_single_chunk = octet_length("text") <= chunk_chars
    short_df = rows_df.filter(is_single_chunk).withColumn(
        "token_ids", _encode_unchunked(vocabulary)
    )
    long_df = rows_df.filter(~is_single_chunk).withColumn("digest", digest(col("text")))
    chunked_df = long_df.join(
        prepare_for_skew_join(
            _find_chunk_boundaries(long_df, chunk_chars, overlap_chars)
        ),
        "digest",
    )
    merged_df = chunked_df.select(
        "row", "text", _encode_chunked(vocabulary).alias("token_ids")
    )
    encoded_df = short_df.unionByName(merged_df)
    return unpack_rows(encoded_df.select("row", struct("token_ids").alias("result")))


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to binary rather than string, because the ids may end mid-character."""

    def decode_batch(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return arrow_udf(decode_batch, "binary")(token_ids)


def sure_boundaries(chunk: str) -> np.ndarray:
    """Return 0 and the pre-token end offsets that do not depend on the text after the chunk."""
    ends = np.cumsum(
        [len(piece) for piece in pre_token().findall(chunk)], dtype=np.int32
    )
    return np.append(np.int32(0), ends[ends <= len(chunk) - LOOKAHEAD])


def merge_chunk_boundaries(
    text: str, boundaries_by_chunk: Iterable[np.ndarray]
) -> list[int]:
    """Merge per-chunk boundaries into all pre-token boundaries, as offsets into the full text.

    If a chunk is not aligned by the end of the overlap, e.g. after a pre-token longer than the
    overlap, the text is rescanned from the last confirmed boundary until the boundaries match.
    """
    boundaries = [0]
    for candidates in boundaries_by_chunk:
        while boundaries[-1] < candidates[-1]:
            idx = np.searchsorted(candidates, boundaries[-1])
            if candidates[idx] == boundaries[-1]:
                boundaries.extend(candidates[idx + 1 :].tolist())
            else:
                boundaries.append(pre_token().match(text, boundaries[-1]).end())
    boundaries.extend(
        match.end() for match in pre_token().finditer(text, boundaries[-1])
    )
    return boundaries


def _find_chunk_boundaries(
    texts_df: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return the per-chunk boundaries of each distinct text, ordered by chunk offset."""

    def split_into_chunks(batch: pa.Array) -> pa.Array:
        width = chunk_chars + overlap_chars
        chunks = (
            [text[start : start + width] for start in range(0, len(text), chunk_chars)]
            for text in batch.to_pylist()
        )
        return pa.array(chunks, pa.list_(pa.string()))

    def pre_tokenize(batch: pa.Array) -> pa.Array:
        return pa.array(map(sure_boundaries, batch.to_pylist()), pa.list_(pa.int32()))

    indexed_chunks = posexplode(
        map_texts("text", split_into_chunks, "array<string>")
    ).alias("number", "chunk")
    # A single shuffle both distributes a text's chunks across tasks and deduplicates them.
    chunks_df = texts_df.select("digest", indexed_chunks).dropDuplicates(
        ["digest", "number"]
    )
    chunk_boundaries = struct(
        (col("number") * chunk_chars).alias("start"),
        map_texts("chunk", pre_tokenize, "array<int>").alias("boundaries"),
    )
    by_digest = chunks_df.select("digest", chunk_boundaries.alias("found")).groupBy(
        "digest"
    )
    return by_digest.agg(sort_array(collect_list("found")).alias("chunks"))


def _encode_unchunked(vocabulary: Vocabulary) -> Column:
    piece_ids = vocabulary.piece_ids()

    def encode(texts: pa.Array) -> pa.Array:
        split = pre_token().findall
        return _unpack_token_ids(
            [piece_ids.of_all(split(text)) for text in texts.to_pylist()]
        )

    return map_texts("text", encode, "array<int>")


def _encode_chunked(vocabulary: Vocabulary) -> Column:
    piece_ids = vocabulary.piece_ids()

    def encode_text(text: str, chunks: pa.ListScalar) -> bytes:
        boundaries = (
            c["boundaries"].values.to_numpy() + c["start"].as_py() for c in chunks
        )
        return piece_ids.of_all(
            [text[a:b] for a, b in pairwise(merge_chunk_boundaries(text, boundaries))]
        )

    def encode(texts: pa.Array, chunks: pa.Array) -> pa.Array:
        return _unpack_token_ids(
            [
                encode_text(text.as_py(), text_chunks)
                for text, text_chunks in zip(texts, chunks)
            ]
        )

    return arrow_udf(encode, "array<int>")("text", "chunks")


def _unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    return to_list_array(
        np.frombuffer(b"".join(packed), "<i4"), [len(ids) // ID_BYTES for ids in packed]
    )
