"""Fuzzy text fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash of the last few bytes determines chunk boundaries, so an edit only affects nearby
boundaries. Each chunk maps to one signature character, so similar texts have signatures with a small
edit distance. The format is ``<block size>:<signature>:<signature at twice that size>``. Regardless
of text length, a fingerprint is typically about 75 characters long and always under 300.
"""

import math
import string
import zlib
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from martwright.llm.hashing import GOLDEN_GAMMA, mix64
from martwright.llm.texts import map_texts

_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_WINDOW_BYTES = 7
_MIN_BLOCK_SIZE = 3
_TARGET_CHUNK_COUNT = 64
# Similar signatures must share a substring long enough that a chance match is less likely than this.
_RANDOM_MATCH_PROBABILITY = 1e-4


def fingerprint_documents(docs_df: DataFrame) -> DataFrame:
    """Add a deterministic ``fingerprint`` of the text. Empty or null text yields ``3::``."""
    return docs_df.withColumn("fingerprint", fingerprint("text"))


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of each full text in a column."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(data) for data in texts.cast(pa.binary()).to_pylist()]
        )

    return map_texts(text, fingerprint_batch, "string")


def fingerprint_similarity(left_col: Column | str, right_col: Column | str) -> Column:
    """Score fingerprint similarity from 0 (unrelated) to 1 (identical); null if either is null."""

    def compare_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [compare_fingerprints(*p) if all(p) else None for p in pairs], pa.float64()
        )

    return arrow_udf(compare_batch, "double")(left_col, right_col)


def compute_fingerprint(data: bytes) -> str:
    """Pick a block size for the target signature length, then hash at that size and twice it."""
    get_signature = cache(partial(_compute_signature, data, _rolling_hashes(data)))
    block_size = _MIN_BLOCK_SIZE
    while block_size * _TARGET_CHUNK_COUNT < len(data):
        block_size *= 2
    while (
        block_size > _MIN_BLOCK_SIZE
        and len(get_signature(block_size)) < _TARGET_CHUNK_COUNT // 8
    ):
        block_size //= 2
    while (
        max(len(get_signature(block_size)), len(get_signature(2 * block_size)))
        > 2 * _TARGET_CHUNK_COUNT
    ):
        block_size *= 2
    return f"{block_size}:{get_signature(block_size)}:{get_signature(2 * block_size)}"


def compare_fingerprints(left: str, right: str) -> float:
    """Return the highest signature similarity at a shared block size, or 0 if none is shared."""
    if left == right:
        return 1.0
    left_sigs = _parse_signatures(left)
    right_sigs = _parse_signatures(right)
    return max(
        (
            _signature_similarity(left_sigs[size], right_sigs[size])
            for size in left_sigs
            if size in right_sigs
        ),
        default=0.0,
    )


def edit_distance(left: str, right: str) -> int:
    """Compute the insertion/deletion distance with a bit-parallel algorithm (Hyyrö, 2004)."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(left):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for character in right:
        matches = unmatched & char_masks.get(character, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(right) - len(left) + 2 * unmatched.bit_count()


def _rolling_hashes(data: bytes) -> np.ndarray:
    """Hash the sliding window ending at each byte, reading each window from a 64-bit word."""
    windows = np.ndarray(len(data), "<u8", buffer=b"\xff" * 7 + data, strides=1)
    return mix64((windows >> 8 * (8 - _WINDOW_BYTES)) + GOLDEN_GAMMA)


def _compute_signature(data: bytes, rolled: np.ndarray, block: int) -> str:
    """Build a signature with one character per distinct chunk of about ``block`` bytes.

    Chunks are deduplicated so that repeated content does not dominate the signature.
    """
    boundaries = (np.flatnonzero(rolled < 2**64 // block) + 1).tolist()
    checksums = [
        zlib.crc32(data[a:b]) for a, b in pairwise([0, *boundaries, len(data)]) if a < b
    ]
    return "".join(
        [_ALPHABET[checksum % len(_ALPHABET)] for checksum in dict.fromkeys(checksums)]
    )


def _parse_signatures(fingerprint_text: str) -> dict[int, str]:
    block_size, fine, coarse = fingerprint_text.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _signature_similarity(left: str, right: str) -> float:
    min_match_len = math.ceil(
        math.log(
            max(len(left) * len(right), 1) / _RANDOM_MATCH_PROBABILITY, len(_ALPHABET)
        )
    )
    if not any(
        left[i : i + min_match_len] in right
        for i in range(len(left) - min_match_len + 1)
    ):
        return 0.0
    return 1 - edit_distance(left, right) / (len(left) + len(right))
