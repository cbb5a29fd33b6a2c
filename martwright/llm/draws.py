"""Assign source blocks to the slots of a data mixture.

The assignment is deterministic given the seed and source sizes, so any task can compute any shard
independently and reproduce it on retry.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from martwright.llm.hashing import GOLDEN_GAMMA, positions_in_runs, mix64

SLOT_SCHEMA = "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, block_size bigint"


def allocate_by_weight(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate a total by weight, redistributing any excess until no share exceeds its cap."""
    shares = [0.0] * len(weights)
    remaining = Fraction(total)
    remaining_weight = sum(map(Fraction, weights))
    nonzero_indices = [idx for idx, weight in enumerate(weights) if weight]
    # Caps are reached in ascending order of cap-to-weight ratio, so one pass is enough.
    for idx in sorted(
        nonzero_indices, key=lambda i: Fraction(caps[i]) / Fraction(weights[i])
    ):
        weight = Fraction(weights[idx])
        share = min(Fraction(caps[idx]), remaining * weight / remaining_weight)
        shares[idx], remaining, remaining_weight = (
            float(share),
            remaining - share,
            remaining_weight - weight,
        )
    return shares


def permute(indices: np.ndarray, lengths: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(length)``.

    Uses cycle walking (Black and Rogaway, 2002): a Feistel network over the next power of four is
    applied until the value is in range. The permutation is never materialized.
    """
    half_bits = ((np.frexp(lengths - 1)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(6):
            key = key + GOLDEN_GAMMA
            left, right = right, left ^ mix64(right ^ key) & mask
        values[pending] = left << bits | right
        pending = pending[values[pending].view(np.int64) >= lengths[pending]]
    return values.view(np.int64)


@dataclass(frozen=True)
class SamplingSchedule:
    """A schedule for sampling ``quotas`` words from sources containing ``sizes`` words.

    Each source is sampled in epochs, without replacement within an epoch. An epoch takes all full
    blocks in a newly shuffled order, followed by the trailing partial block. The last sampled block
    is truncated to meet the quota exactly.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    def per_source(self) -> np.ndarray:
        """Return the number of blocks sampled from each source."""
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self._blocks(self.sizes) + self._blocks(remainder)

    def shards(self) -> int:
        """Return the shard count. Only the last may have fewer than ``shard_blocks`` blocks."""
        return -(-int(self.per_source().sum()) // self.shard_blocks)

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return the slot assignments for one shard."""
        offsets, counts = self._source_counts(shard)
        source_idx = np.repeat(np.arange(len(counts)), counts)
        size = self.sizes[source_idx]
        epoch, position = np.divmod(
            offsets[source_idx] + positions_in_runs(counts), self._blocks(size)
        )
        remaining_words = (
            np.minimum(size, self.quotas[source_idx] - epoch * size)
            - position * self.block_words
        )
        keys = mix64(
            mix64((source_idx << 32 | epoch).view(np.uint64)) + np.uint64(self.seed)
        )
        full_blocks = size // self.block_words
        block = position.copy()
        is_full = position < full_blocks
        block[is_full] = permute(position[is_full], full_blocks[is_full], keys[is_full])
        return pa.record_batch(
            {
                "shard": np.full(len(source_idx), shard),
                "slot": np.random.default_rng([self.seed, shard]).permutation(
                    len(source_idx)
                ),
                "source_no": source_idx,
                "epoch": epoch,
                "block": block,
                "block_size": np.minimum(remaining_words, self.block_words),
            }
        )

    def _blocks(self, word_counts: np.ndarray) -> np.ndarray:
        return -(-word_counts // self.block_words)

    def _source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source block counts for all preceding shards and for this shard.

        The counts are one multinomial draw per shard, conditioned on each source's total matching
        its quota. They are computed by bisecting the shard range, so no shard waits for another.
        """
        counts = self.per_source()
        low = 0
        high = self.shards()
        offsets = np.zeros_like(counts)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = _split_block_counts(
                rng, counts, (middle - low) * self.shard_blocks
            )
            if shard < middle:
                counts, high = left_counts, middle
            else:
                offsets = offsets + left_counts
                counts = counts - left_counts
                low = middle
        return offsets, counts


def _split_block_counts(
    rng: np.random.Generator, counts: np.ndarray, target: int
) -> np.ndarray:
    """Randomly split per-source block counts in two and return the part that sums to ``target``."""
    left_counts = np.zeros_like(counts)
    while deficit := target - left_counts.sum():
        available = counts - left_counts if deficit > 0 else left_counts
        move_prob = abs(deficit) / available.sum()
        left_counts = (
            left_counts
            + np.sign(deficit)
            * rng.multinomial(available, [move_prob, 1 - move_prob])[:, 0]
        )
    return left_counts
