"""Vectorized word and n-gram hashing for batches of texts.

Results are flat arrays. A non-decreasing ``text_idx`` array maps each item to the index of the text
it came from.
"""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants: the state increment and the finalizer multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# A prime close to 2**32 divided by the golden ratio.
_GOLDEN_32 = np.uint32(0x9E3779B1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(length)`` for each length: ``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes and the offsets that delimit each string."""
    _, offset_buffer, data = strings.buffers()
    dtype = np.int64 if pa.types.is_large_string(strings.type) else np.int32
    offsets = np.frombuffer(
        offset_buffer, dtype, len(strings) + 1, strings.offset * dtype().nbytes
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and code point of every character."""
    joined = utf8_bytes(strings)[0].tobytes().decode()
    text_idx = np.repeat(
        np.arange(len(strings), dtype=np.uint32), pc.utf8_length(strings).to_numpy()
    )
    return text_idx, np.frombuffer(joined.encode("utf-32-le"), "<u4")


def pad_strings(strings: pa.Array, padding: str) -> pa.Array:
    """Add ``padding`` to both ends of each string."""
    empty = pa.scalar("", strings.type)
    separator = pa.scalar(padding, strings.type)
    return pc.binary_join_element_wise(empty, strings, empty, separator)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace and return the text indices and the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    strings = word_lists.flatten()
    is_word = pc.binary_length(strings).to_numpy() > 0
    return pc.list_parent_indices(word_lists).to_numpy()[is_word], strings.filter(
        is_word
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string from the sum of its (position, byte) hashes."""
    data, offsets = utf8_bytes(strings)
    terms = mix64(
        ((positions_in_runs(np.diff(offsets)) + 1) << 8 | data).view(np.uint64)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(terms))
    return mix64(np.diff(prefix_sums[offsets]))


def window_hashes(
    text_idx: np.ndarray, hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each sliding window that lies within a single text."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows]
    for shift in range(1, window_size):
        combined = combined * GOLDEN_GAMMA + hashes[shift : shift + num_windows]
    starts = np.flatnonzero(text_idx[:num_windows] == text_idx[window_size - 1 :])
    return starts, mix64(combined[starts])


def char_ngrams(
    strings: pa.Array, sizes: Collection[int], hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the text indices and ``hash_bits``-bit hashes of character n-grams."""
    text_idx, char_codes = code_points(strings)
    state = np.full(len(char_codes), _GOLDEN_32)
    for size in range(1, max(sizes) + 1):
        last_chars = char_codes[size - 1 :]
        state = (state[: len(last_chars)] ^ last_chars) * _GOLDEN_32
        state ^= state >> 15
        if size in sizes:
            is_same_text = text_idx[: len(last_chars)] == text_idx[size - 1 :]
            yield text_idx[: len(last_chars)][is_same_text], (
                state[is_same_text] * _GOLDEN_32
            ) >> (32 - hash_bits)
