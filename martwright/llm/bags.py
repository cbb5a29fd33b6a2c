"""BagMinHash signatures and exact similarity for texts represented as bags of word shingles.

The similarity of two bags is the weighted Jaccard index: the sum of the per-shingle minimum counts
divided by the sum of the per-shingle maximum counts.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.hashing import (
    GOLDEN_GAMMA,
    positions_in_runs,
    mix64,
    split_words,
    string_hashes,
    window_hashes,
)
from martwright.llm.texts import SLICE_ROWS, iter_slices

# The text index and shingle hash share a 64-bit key, so one sort counts the shingles of all texts.
_TEXT_INDEX_BITS = (SLICE_ROWS - 1).bit_length()
_SHINGLE_BITS = 64 - _TEXT_INDEX_BITS
_PRODUCT_COLUMNS = 1 << 12


class ShingleBags(NamedTuple):
    """Distinct shingles in a slice of texts, with text index (``owner``) and count (``weight``)."""

    owner: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Count shingles of ``shingle_size`` lowercased words. A shorter text yields one shingle."""
    word_text_idx, words = split_words(pc.utf8_lower(texts))
    word_counts = np.bincount(word_text_idx, minlength=len(texts))
    padded_counts = np.maximum(word_counts, shingle_size)
    text_idx = np.repeat(np.arange(len(texts)), padded_counts)
    hashes = np.zeros(len(text_idx), np.uint64)
    hashes[positions_in_runs(padded_counts) < word_counts[text_idx]] = string_hashes(
        words
    )
    starts, shingles = window_hashes(text_idx, hashes, shingle_size)
    keys = (
        text_idx[starts].view(np.uint64) << _SHINGLE_BITS | shingles >> _TEXT_INDEX_BITS
    )
    keys, weights = np.unique(keys, return_counts=True)
    return ShingleBags(
        (keys >> _SHINGLE_BITS).view(np.int64), keys & (1 << _SHINGLE_BITS) - 1, weights
    )


def signatures(bags: ShingleBags, signature_size: int) -> np.ndarray:
    """Compute BagMinHash signatures (Ertl, 2018).

    The probability that two signatures match in a component equals the similarity of their bags.

    Each unit of a shingle's weight generates points from a Poisson process. Each point is assigned
    to a random component, which keeps the minimum arrival time. Instead of being processed
    individually, units form the leaves of a tree whose branches (0, 1], (1, 2], (2, 4], (4, 8], ...
    each run one process at the combined rate of their leaves. Random bits assign a point to a leaf,
    and the point is accepted if that leaf is within the shingle's weight. A process stops once its
    time exceeds every component of its text, so most shingles of a long text need only one point.
    """
    branch_counts = np.frexp(bags.weight - 1)[1] + 1
    shingle_idx = np.repeat(np.arange(len(branch_counts)), branch_counts)
    level = positions_in_runs(branch_counts)
    lower_bound = 1 << level >> 1
    leaf_counts = np.maximum(lower_bound, 1)
    thresholds = (
        np.minimum(bags.weight[shingle_idx] - lower_bound, leaf_counts)
        * 65536
        // leaf_counts
    )
    seed = mix64(bags.shingle[shingle_idx] << _TEXT_INDEX_BITS | level.view(np.uint64))
    text_idx = bags.owner[shingle_idx]
    last_times = np.zeros(len(shingle_idx))
    min_times = np.full((bags.owner[-1] + 1, signature_size), np.inf)
    num_draws = 0
    while len(text_idx):
        # All processes use the same doubling batch sizes, so a point's time is equal across texts.
        draw_idx = np.arange(num_draws + 1, max(2 * num_draws, 1) + 1, dtype=np.uint64)
        bits = mix64(seed + GOLDEN_GAMMA * draw_idx[:, None])
        intervals = -np.log(((bits >> 32).view(np.int64) + 0.5) / 2**32) / leaf_counts
        times = last_times + np.cumsum(intervals, axis=0)
        leaf = bits.view(np.int64) >> 16 & 0xFFFF
        component = bits.view(np.int64) & 0xFFFF
        flat_idx = text_idx * signature_size + (component * signature_size >> 16)
        accepted_times = np.where(leaf < thresholds, times, np.inf)
        np.minimum.at(min_times.ravel(), flat_idx.ravel(), accepted_times.ravel())
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_idx])
        text_idx = text_idx[active]
        seed = seed[active]
        leaf_counts = leaf_counts[active]
        thresholds = thresholds[active]
        last_times = times[-1][active]
        num_draws = int(draw_idx[-1])
    # The last bit of a logarithm varies between CPUs; casting to float32 hides the difference.
    return min_times.astype(np.float32)


def compute_band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each text's LSH bands of consecutive components. Different bands never share a key."""
    positions = np.arange(signature.shape[1], dtype=np.uint64) << 32
    terms = mix64(signature.view(np.uint32) | positions)
    return terms.reshape(len(signature), num_bands, -1).sum(axis=2).view(np.int64)


def hash_shingle_occurrences(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle count per text and a hash of each (shingle, occurrence index) pair.

    This converts bags to sets whose Jaccard index equals the weighted Jaccard index of the bags.
    """
    sizes, hashes = [], []
    for batch in iter_slices(texts):
        bags = build_shingle_bags(batch, shingle_size)
        sizes.append(np.bincount(bags.owner, bags.weight).astype(np.int64))
        occurrence_idx = positions_in_runs(bags.weight).view(np.uint64)
        hashes.append(
            np.repeat(bags.shingle, bags.weight) + GOLDEN_GAMMA * occurrence_idx
        )
    return np.concatenate(sizes), np.concatenate(hashes).view(np.int64)


def compute_similarity_matrix(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Compute the exact pairwise similarity matrix for a small number of texts."""
    sizes, hashes = hash_shingle_occurrences(texts, shingle_size)
    order = np.argsort(hashes)
    _, doc_freqs = np.unique(hashes[order], return_counts=True)
    # Only hashes that occur in at least two texts get a column in the incidence matrix.
    text_idx = np.repeat(np.arange(len(texts)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    intersection = np.zeros((len(texts), len(texts)))
    offset = 0
    for start in range(0, len(doc_freqs), _PRODUCT_COLUMNS):
        counts = doc_freqs[start : start + _PRODUCT_COLUMNS]
        column_idx = np.repeat(np.arange(len(counts)), counts)
        incidence = np.zeros((len(texts), len(counts)), np.float32)
        incidence[text_idx[offset : offset + len(column_idx)], column_idx] = 1
        intersection += incidence @ incidence.T
        offset += len(column_idx)
    np.fill_diagonal(intersection, sizes)
    return intersection / (sizes[:, None] + sizes - intersection)
