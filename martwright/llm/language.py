"""Language identification with a string kernel and kernel ridge regression.

The kernel of two texts is the number of character n-grams (lengths 1 to 4) they share, divided by
the geometric mean of their distinct n-gram counts: the blended-spectrum presence kernel (Ionescu,
Popescu and Cahill, 2016). The Nystroem method (Williams and Seeger, 2001) approximates it with a
small set of landmark texts, and a one-vs-rest ridge regression is fitted for each language.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, when, xxhash64

from martwright.llm.hashing import char_ngrams, pad_strings
from martwright.llm.texts import (
    to_list_array,
    map_texts,
    to_struct_array,
    sanitize_text,
    with_struct_fields,
)
from martwright.operators.sampling import sample_per_group
from martwright.operators.top import top_k_per_group
from martwright.workspace import temporary_table

UNDETERMINED = "und"

_NGRAM_SIZES = (1, 2, 3, 4)
_NGRAM_HASH_BITS = 18
# Maximum texts and n-grams per matrix multiplication, which bounds memory for any writing system.
_BATCH_TEXTS, _BATCH_GRAMS = 64, 1 << 13


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier with one weight per hashed n-gram and language.

    Each regression is a weighted sum of landmark kernels, so it is linear in a text's n-grams.
    Precomputing the n-gram weights makes scoring cost independent of the number of landmarks.
    """

    languages: tuple[str, ...]
    gram_weights: np.ndarray


def train_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 8000,
    landmarks: int = 256,
    ridge: float = 1e-4,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` of a deterministic sample of at most ``max_examples`` rows.

    Both ``max_examples`` and ``landmarks`` are split evenly across languages, so each must be at
    least the number of languages. Rows with a null id, a null language or no letters are ignored.
    """
    labels = labelled_docs.select("doc_id", "lang").dropna()
    max_landmarks = min(landmarks, max_examples)
    n_languages = max(labels.select("lang").distinct().count(), 1)
    if n_languages > max_landmarks:
        raise ValueError(
            f"{n_languages} languages need at least as many landmarks and examples"
        )
    per_language = max_examples // n_languages
    sampled_ids = broadcast(sample_per_group(labels, "lang", per_language))
    sample = labelled_docs.join(sampled_ids, ["doc_id", "lang"], "left_semi").groupBy(
        "doc_id", "lang"
    )
    texts = sample.agg(F.max(sanitize_text()).alias("text")).filter(_has_letter())
    ranked = top_k_per_group(
        texts, ["lang"], [xxhash64("text"), "doc_id"], per_language
    )
    is_landmark = (col("row_no") <= max_landmarks // n_languages).alias("is_landmark")
    with temporary_table(
        ranked.select("lang", "row_no", "text", is_landmark)
    ) as examples:
        return _fit(examples, ridge)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, that language's share of all positive regression outputs.

    Only ``text`` is used. Ties resolve to the language that sorts first. Null texts and texts with
    no letters get ``und`` and a score of 0, as does every text if the model had no training data.
    """
    unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return with_struct_fields(docs, unknown)
    languages = pa.array(model.languages)
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.gram_weights)

    def predict(texts: pa.Array) -> pa.Array:
        scores = _project_texts(
            texts, lambda ngrams: broadcast_weights.value[ngrams].astype(np.float64)
        )
        clipped_scores = np.maximum(scores, 1e-12)
        return to_struct_array(
            lang_pred=languages.take(scores.argmax(axis=1)),
            score=np.round(clipped_scores.max(axis=1) / clipped_scores.sum(axis=1), 6),
        )

    prediction = map_texts(
        "text", predict, "lang_pred string, score double", max_rows=_BATCH_TEXTS
    )
    return with_struct_fields(docs, when(_has_letter(), prediction).otherwise(unknown))


def hash_distinct_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices and hashes of each text's distinct n-grams, ignoring case."""
    normalized = pad_strings(pc.replace_substring(pc.utf8_lower(texts), "\n", " "), " ")
    by_size = char_ngrams(normalized, _NGRAM_SIZES, _NGRAM_HASH_BITS)
    keys = np.sort(
        np.concatenate(
            [text_idx << _NGRAM_HASH_BITS | hashes for text_idx, hashes in by_size]
        )
    )
    distinct = keys[np.append(True, keys[1:] != keys[:-1])]
    return distinct >> _NGRAM_HASH_BITS, distinct & (1 << _NGRAM_HASH_BITS) - 1


def fit_nystrom_ridge(
    kernels: np.ndarray, is_landmark: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit one coefficient per landmark and target from the example-by-landmark kernel matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernels[is_landmark])
    # Duplicate landmarks produce zero-variance directions, so drop near-zero eigenvalues.
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    features = kernels @ whitening
    penalty = ridge * len(features) * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(
        features.T @ features + penalty, features.T @ targets
    )


def _has_letter() -> Column:
    return sanitize_text().rlike(r"\p{L}")


def _project_texts(
    texts: pa.Array, get_matrix_rows: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Multiply the texts' L2-normalized presence vectors by a matrix with one row per n-gram."""
    text_idx, hashes = hash_distinct_ngrams(texts)
    hash_to_column = np.zeros(1 << _NGRAM_HASH_BITS, np.int32)
    hash_to_column[hashes] = 1
    vocab = np.flatnonzero(hash_to_column != 0)
    hash_to_column[vocab] = np.arange(len(vocab))
    presence = np.zeros((len(texts), len(vocab)), np.uint8)
    presence[text_idx, hash_to_column[hashes]] = 1
    batches = (
        slice(start, start + _BATCH_GRAMS)
        for start in range(0, len(vocab), _BATCH_GRAMS)
    )
    product = sum(
        presence[:, batch] @ get_matrix_rows(vocab[batch]) for batch in batches
    )
    return product / np.sqrt(np.bincount(text_idx))[:, None]


def _fit(examples: DataFrame, ridge: float) -> LanguageModel:
    landmarks = _collect_landmark_ngrams(examples.filter("is_landmark"))
    if not landmarks:
        return LanguageModel((), np.zeros((1 << _NGRAM_HASH_BITS, 0), np.float32))
    kernels = _landmark_kernels(examples, landmarks)
    rows = _collect_sorted(
        examples.select("lang", "row_no", "is_landmark", kernels.alias("kernels"))
    )
    languages, language_idx = np.unique(rows["lang"].to_numpy(), return_inverse=True)
    coefficients = fit_nystrom_ridge(
        pc.list_flatten(rows["kernels"]).to_numpy().reshape(len(rows), -1),
        rows["is_landmark"].to_numpy(),
        np.eye(len(languages))[language_idx],
        ridge,
    )
    weights = np.zeros((1 << _NGRAM_HASH_BITS, len(languages)), np.float32)
    for ngrams, landmark_coefficients in zip(landmarks, coefficients):
        weights[ngrams] += landmark_coefficients / np.sqrt(len(ngrams))
    return LanguageModel(tuple(languages), weights)


def _collect_landmark_ngrams(landmarks: DataFrame) -> list[np.ndarray]:
    def extract_ngrams(texts: pa.Array) -> pa.Array:
        text_idx, hashes = hash_distinct_ngrams(texts)
        return to_list_array(hashes.astype(np.int32), np.bincount(text_idx))

    ngrams = map_texts("text", extract_ngrams, "array<int>").alias("grams")
    return list(
        _collect_sorted(landmarks.select("lang", "row_no", ngrams))["grams"].to_numpy()
    )


def _landmark_kernels(examples: DataFrame, landmarks: list[np.ndarray]) -> Column:
    """Build a column of text-to-landmark kernels, broadcasting the landmark n-grams as a bitmap."""
    n_landmarks = len(landmarks)
    norms = np.sqrt([len(ngrams) for ngrams in landmarks])
    bitmap = np.zeros((1 << _NGRAM_HASH_BITS, -(-n_landmarks // 8)), np.uint8)
    for landmark_idx, ngrams in enumerate(landmarks):
        bitmap[ngrams, landmark_idx // 8] |= 128 >> landmark_idx % 8
    broadcast_bitmap = examples.sparkSession.sparkContext.broadcast(bitmap)

    def unpack_presence(ngrams: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            broadcast_bitmap.value[ngrams], axis=1, count=n_landmarks
        ).astype(np.float32)

    def compute_kernels(texts: pa.Array) -> pa.Array:
        return to_list_array(
            (_project_texts(texts, unpack_presence) / norms).ravel(),
            [n_landmarks] * len(texts),
        )

    return map_texts("text", compute_kernels, "array<double>", max_rows=_BATCH_TEXTS)


def _collect_sorted(examples: DataFrame) -> pa.Table:
    return examples.toArrow().sort_by([("lang", "ascending"), ("row_no", "ascending")])
