"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A document's
embeddings are averaged, and a softmax layer converts the result to class probabilities. Training
uses SGD with iterative parameter mixing: each task trains on its own shard of the examples, and
the models are averaged after each pass (McDonald, Hall and Mann, 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from martwright.llm.hashing import (
    char_ngrams,
    pad_strings,
    split_words,
    string_hashes,
    window_hashes,
)
from martwright.llm.texts import map_texts, iter_slices, sanitize_text
from martwright.llm.vectors import SEGMENT_SCHEMA, sum_vectors, split_into_segments
from martwright.workspace import temporary_table

_HASH_BITS = 18
_NGRAM_SIZES = (3, 4)
# Repeated-word bigrams carry the same signal regardless of the word, so they share one embedding.
_REPETITION_FEATURE_ROW = 0
# Zero vectors added to each average, so that very short texts cannot get confident predictions.
_SMOOTHING_ITEMS = 8
_SHARD_EXAMPLES = 1000
_STEPS_PER_PASS = 3 * _SHARD_EXAMPLES
_EMBEDDING_RATE, _OUTPUT_RATE = 0.5, 0.01


@dataclass(frozen=True)
class QualityModel:
    """The embedding table and output weights for labels 0 and 1, with biases in the last column."""

    embeddings: np.ndarray
    output: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    embedding_dim: int = 8,
    passes: int = 3,
    seed: int = 0,
) -> QualityModel:
    """Train a text classifier on a deterministic sample of at most ``max_examples`` documents.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 and labels for
    unknown documents are ignored; conflicts resolve to 0. With no examples, all scores are 0.5.
    """
    valid_labels = labels.filter(col("label").isin(0, 1)).join(
        docs, "doc_id", "left_semi"
    )
    deduplicated = valid_labels.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label")
    )
    sampled_labels = deduplicated.orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id"
    ).limit(max_examples)
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = sample.groupBy("doc_id", "label").agg(F.max(sanitize_text()).alias("text"))
    model = _init_model(embedding_dim, seed)
    with temporary_table(texts) as examples:
        n_shards = -(-examples.count() // _SHARD_EXAMPLES)
        for pass_idx in range(passes if n_shards else 0):
            model = _train_pass(
                model, examples, n_shards, 1 - pass_idx / passes, seed + pass_idx
            )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1. Texts with no words are scored by bias alone."""
    # A two-class softmax depends only on the logit difference, which is linear in the embeddings,
    # so it can be precomputed for each embedding row before averaging.
    weight_diff = model.output[1] - model.output[0]
    broadcast_margins = docs.sparkSession.sparkContext.broadcast(
        model.embeddings @ weight_diff[:-1]
    )
    bias = float(weight_diff[-1])

    def score_batch(texts: pa.Array) -> pa.Array:
        margin = np.full(len(texts), bias)
        for text_idx, feature_ids, weights in _extract_features(texts):
            margin += (
                np.bincount(text_idx, broadcast_margins.value[feature_ids], len(texts))
                * weights
            )
        return pa.array(0.5 + 0.5 * np.tanh(margin / 2))

    return docs.withColumn("score", map_texts("text", score_batch, "double"))


def keep_good_documents(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to documents that score at least ``threshold``, leaving their columns unchanged."""
    scored = score_quality(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") >= threshold).select("row.*")


def compute_pooling_weights(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature IDs (embedding rows) and their pooling weights."""
    results = []
    for batch in iter_slices(texts):
        features = _extract_features(batch)
        keys = np.concatenate(
            [text_idx << _HASH_BITS | ids for text_idx, ids, _ in features]
        )
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        weights = np.bincount(
            inverse,
            np.concatenate([weight[text_idx] for text_idx, _, weight in features]),
        )
        offsets = np.searchsorted(unique_keys >> _HASH_BITS, np.arange(1, len(batch)))
        feature_ids = (unique_keys & (1 << _HASH_BITS) - 1).astype(np.int32)
        results.extend(
            zip(
                np.split(feature_ids, offsets),
                np.split(weights.astype(np.float32), offsets),
            )
        )
    return results


def _extract_features(
    texts: pa.Array,
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return (text indices, feature IDs, per-text feature weight) for each feature type.

    Feature types are weighted equally in a text's average; otherwise n-grams would dominate words.
    """
    text_idx, words = split_words(texts)
    hashes = string_hashes(words)
    starts, bigrams = window_hashes(text_idx, hashes, 2)
    bigram_ids = np.where(
        hashes[starts] == hashes[starts + 1],
        _REPETITION_FEATURE_ROW,
        bigrams >> 64 - _HASH_BITS,
    )
    features = [(text_idx, hashes >> 64 - _HASH_BITS), (text_idx[starts], bigram_ids)]
    features += [
        (text_idx[word_idx], ids)
        for word_idx, ids in char_ngrams(
            pad_strings(words, " "), _NGRAM_SIZES, _HASH_BITS
        )
    ]

    def compute_weights(indices: np.ndarray) -> np.ndarray:
        counts = np.diff(np.searchsorted(indices, np.arange(len(texts) + 1)))
        return 1 / (len(features) * (counts + _SMOOTHING_ITEMS))

    return [
        (indices, ids.astype(np.int64), compute_weights(indices))
        for indices, ids in features
    ]


def _init_model(embedding_dim: int, seed: int) -> QualityModel:
    """Initialize a model with zero embeddings, so features unseen in training have no effect."""
    weights = np.random.default_rng(seed).normal(size=(2, embedding_dim))
    weights /= np.linalg.norm(weights[1] - weights[0])
    output = np.column_stack([weights, np.zeros(2)]).astype(np.float32)
    return QualityModel(np.zeros((1 << _HASH_BITS, embedding_dim), np.float32), output)


def _train_pass(
    model: QualityModel, examples: DataFrame, n_shards: int, lr_scale: float, seed: int
) -> QualityModel:
    """Run SGD on each shard, starting from ``model``, and average the resulting parameters."""
    broadcast_params = examples.sparkSession.sparkContext.broadcast(
        (model.embeddings, model.output)
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        embeddings, output = (array.copy() for array in broadcast_params.value)
        _run_sgd(
            QualityModel(embeddings, output), shard.sort_by("doc_id"), lr_scale, seed
        )
        # Append a 1 so that the last element of the sum is the shard count.
        return split_into_segments(
            np.concatenate([embeddings.ravel(), output.ravel(), np.float32([1])])
        )

    sharded = examples.groupBy(pmod(xxhash64("doc_id"), lit(n_shards)))
    param_sum = sum_vectors(sharded.applyInArrow(train_shard, SEGMENT_SCHEMA))
    broadcast_params.destroy()
    embeddings, output = np.split(
        param_sum[:-1] / param_sum[-1], [model.embeddings.size]
    )
    return QualityModel(
        embeddings.reshape(model.embeddings.shape), output.reshape(2, -1)
    )


def _run_sgd(model: QualityModel, shard: pa.Table, lr_scale: float, seed: int) -> None:
    """Update the model in place using per-example SGD on the cross-entropy loss."""
    examples = compute_pooling_weights(shard["text"].combine_chunks())
    labels = shard["label"].to_numpy()
    n_steps = max(_STEPS_PER_PASS, len(examples))
    for example_idx in np.random.default_rng(seed).permutation(n_steps) % len(examples):
        feature_ids, weights = examples[example_idx]
        vectors = model.embeddings.take(feature_ids, axis=0)
        hidden = np.append(weights @ vectors, np.float32(1))
        logits = model.output @ hidden
        grad_logits = np.exp(logits - np.logaddexp(*logits))
        grad_logits[labels[example_idx]] -= 1
        if len(feature_ids):
            # Divide by the squared weight norm so long and short texts train at the same rate.
            step_sizes = lr_scale * _EMBEDDING_RATE / (weights @ weights) * weights
            model.embeddings[feature_ids] = vectors - np.outer(
                step_sizes, grad_logits @ model.output[:, :-1]
            )
        model.output[:] -= lr_scale * _OUTPUT_RATE * np.outer(grad_logits, hidden)
