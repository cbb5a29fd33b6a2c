"""Document quality filters based on fertility metrics from public tokenizers.

Ordinary prose in a language has a typical characters-per-token ratio, byte fallback rate and token
entropy. Gibberish, all-caps text and corrupted encodings produce many tokens; lists and padded or
repetitive text have few distinct tokens. A document is rejected if any metric is outside the bounds
for its language and script. Whitespace is excluded, so layout does not affect the metrics.
"""

from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    percentile,
    struct,
    when,
)

from martwright.llm.hashing import positions_in_runs, split_words
from martwright.llm.surface import (
    SURFACE_COUNTS,
    detect_dominant_scripts,
    build_script_table,
    compute_surface_counts,
)
from martwright.llm.texts import (
    map_texts,
    to_struct_array,
    unpack_rows,
    with_struct_fields,
)
from martwright.llm.vocabulary import ID_BYTES, Vocabulary
from martwright.operators.joins import prepare_for_skew_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


class Tolerance(NamedTuple):
    """Minimum distance from the median to each bound; None leaves that side unbounded."""

    below: float | None
    above: float | None


# Values within these distances of the median are accepted, however low a language's variance is.
TOLERANCES = {
    "chars_per_token": Tolerance(0.35, 2.5),
    "chars_per_piece": Tolerance(0.45, 2.5),
    "byte_fallback_share": Tolerance(None, 0.05),
    "token_entropy": Tolerance(0.06, None),
}

# Each distinct word in a slice is tokenized once, so large slices save work.
_SLICE_BYTES = 1 << 21
# Prose entropy grows with length and plateaus near that of this many equally likely tokens.
_ENTROPY_TOKENS = 256


def compute_fertility_metrics(
    docs_df: DataFrame, vocabulary: Vocabulary, model_path: str | Path
) -> DataFrame:
    """Add the :func:`compute_surface_counts` columns, the dominant ``script`` and four metrics.

    - ``chars_per_token``: word characters per token of the byte-level ``vocabulary``.
    - ``chars_per_piece``: word characters per piece of the SentencePiece model at ``model_path``.
    - ``byte_fallback_share``: the fraction of those pieces that fall back to raw bytes.
    - ``token_entropy``: piece entropy, normalized to be roughly independent of length for prose.

    A text without words gets zero counts, and nulls for the script and the metrics.
    """
    sc = docs_df.sparkSession.sparkContext
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    is_byte = np.array(
        [model.is_byte(piece_id) for piece_id in range(model.get_piece_size())]
    )
    model_broadcast = sc.broadcast((model, is_byte, build_script_table()))
    piece_ids = vocabulary.piece_ids()

    def compute_metrics(texts: pa.Array) -> pa.Array:
        processor, byte_mask, script_table = model_broadcast.value
        text_idx, words = split_words(texts)
        encoded_words = words.dictionary_encode()
        word_idx = encoded_words.indices.to_numpy()
        distinct_words = encoded_words.dictionary.to_pylist()
        counts = compute_surface_counts(texts, text_idx, encoded_words)
        tokens_per_word = (
            np.array([len(piece_ids[f" {word}"]) for word in distinct_words])
            // ID_BYTES
        )
        token_counts = np.bincount(text_idx, tokens_per_word[word_idx], len(texts))
        pieces_by_word = pa.array(
            processor.encode(distinct_words, num_threads=1), pa.list_(pa.int32())
        )
        piece_counts, fallback_counts, entropy = _compute_piece_stats(
            text_idx, word_idx, pieces_by_word, byte_mask, len(texts)
        )
        return to_struct_array(
            **counts,
            script=detect_dominant_scripts(texts, script_table),
            chars_per_token=_safe_divide(counts["word_chars"], token_counts),
            chars_per_piece=_safe_divide(counts["word_chars"], piece_counts),
            byte_fallback_share=_safe_divide(fallback_counts, piece_counts),
            token_entropy=_safe_divide(
                entropy,
                np.log2(1 + piece_counts / (1 + piece_counts / _ENTROPY_TOKENS)),
            ),
        )

    schema_fields = [f"{name} bigint" for name in SURFACE_COUNTS]
    schema_fields += ["script string", *(f"{name} double" for name in TOLERANCES)]
    return with_struct_fields(
        docs_df,
        map_texts("text", compute_metrics, ", ".join(schema_fields), _SLICE_BYTES),
    )


def fit_metric_bounds(metrics_df: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Compute the accepted range of each metric as a struct of ``low`` and ``high``.

    Returns one row per ``script`` and ``lang``, plus a script-level row with a null ``lang``. Bounds
    extend ``iqr_multiplier`` interquartile ranges, and at least the metric's tolerance, from the
    median of the documents that pass the base rules. Quartiles are exact to three decimals, which
    keeps the aggregation state small for groups of any size.
    """
    lang_groups = explode(array_distinct(array("lang", lit(None)))).alias("lang")
    valid_df = metrics_df.filter(~fails_base_rules() & col("script").isNotNull())

    def compute_bounds(name: str, tolerance: Tolerance) -> Column:
        quartiles = percentile(F.round(name, 3), [0.25, 0.5, 0.75])
        margin = iqr_multiplier * (quartiles[2] - quartiles[0])
        lower_margin, upper_margin = (
            lit(None) if min_margin is None else greatest(margin, lit(min_margin))
            for min_margin in tolerance
        )
        bounds = (quartiles[1] - lower_margin).alias("low"), (
            quartiles[1] + upper_margin
        ).alias("high")
        return struct(*bounds).alias(name)

    grouped = valid_df.select("script", lang_groups, *TOLERANCES).groupBy(
        "script", "lang"
    )
    return grouped.agg(
        *(compute_bounds(name, tolerance) for name, tolerance in TOLERANCES.items())
    )


def apply_metric_bounds(metrics_df: DataFrame, bounds_df: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``reason``, which names the first rule a document fails.

    Documents with a null ``lang`` are checked against the script-level bounds, and those with no
    matching bounds against the base rules only. Texts without letters are rejected. Bounds are
    inclusive.
    """
    join_key = struct("script", col("lang").cast("string")).alias("group")
    base_failed = fails_base_rules().alias("base_failed")
    rows_df = metrics_df.select(join_key, struct("*").alias("row"), base_failed)
    joined_df = rows_df.join(
        prepare_for_skew_join(bounds_df.select(join_key, *TOLERANCES)), "group", "left"
    )

    def check_bounds(name: str) -> Column:
        value, bounds = col("row")[name], col(name)
        return when((value < bounds["low"]) | (value > bounds["high"]), name)

    reason = coalesce(
        when(col("base_failed"), "base_rules"),
        when(col("row.script").isNull(), "no_letters"),
        *map(check_bounds, TOLERANCES),
    )
    result = struct(
        "base_failed", reason.isNull().alias("kept"), reason.alias("reason")
    )
    return unpack_rows(joined_df.select("row", result.alias("result")))


def fails_base_rules() -> Column:
    """Return true if a document's word counts show that it is too short or too repetitive."""
    num_words = col("n_words")
    return (num_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * num_words
    )


def _compute_piece_stats(
    text_idx: np.ndarray,
    word_idx: np.ndarray,
    pieces_by_word: pa.ListArray,
    is_byte: np.ndarray,
    num_texts: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's piece count, byte fallback count and piece entropy in bits."""
    offsets = pieces_by_word.offsets.to_numpy()
    lengths = np.diff(offsets)[word_idx]
    positions = np.repeat(offsets[word_idx], lengths) + positions_in_runs(lengths)
    ids = pc.list_flatten(pieces_by_word).to_numpy()[positions]
    keys, counts = np.unique(
        np.repeat(text_idx, lengths) * len(is_byte) + ids, return_counts=True
    )
    piece_text_idx, piece_ids = np.divmod(keys, len(is_byte))
    totals = np.bincount(piece_text_idx, counts, num_texts)
    probs = counts / totals[piece_text_idx]
    entropy = np.bincount(piece_text_idx, probs * np.log2(1 / probs), num_texts)
    return (
        totals,
        np.bincount(piece_text_idx, counts * is_byte[piece_ids], num_texts),
        entropy,
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> pa.Array:
    return pa.array(
        numerator / np.where(denominator == 0, 1, denominator), mask=denominator == 0
    )
