"""Queries that run the operators with production settings on the datasets in a data directory.

Inputs are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and ``pages``
(page_id, url, html).
"""

import hashlib
from itertools import cycle, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, length, sha2

from martwright.llm.bpe import encode_documents
from martwright.llm.fertility import (
    TOLERANCES,
    apply_metric_bounds,
    fit_metric_bounds,
    compute_fertility_metrics,
)
from martwright.llm.language import identify_language, train_language_model
from martwright.llm.line_dedup import dedup_lines
from martwright.llm.main_text import extract_main_text
from martwright.llm.mixing import MixPlan, mix_sources
from martwright.llm.near_duplicates import cluster_near_duplicates
from martwright.llm.quality_model import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from martwright.llm.surface import SURFACE_COUNTS
from martwright.llm.texts import to_struct_array, sanitize_text
from martwright.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from martwright.sources.datasets import load
from martwright.workspace import materialize

_DECODE_BATCH_SIZE = 256


def load_default_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the vocabulary used to encode the corpus and count its tokens."""
    return Vocabulary(spark, resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


def build_default_mix(docs: DataFrame) -> MixPlan:
    """Build a mix targeting 150% of the total word count, with at most two epochs per source.

    Source weights cycle through 3, 1, 2 in name order.
    """

    def assign_weights(sources: list[str | None]) -> list[int]:
        return list(islice(cycle((3, 1, 2)), len(sources)))

    return mix_sources(docs, assign_weights, total_factor=1.5, max_epochs=2)


def train_default_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, holding out one third."""
    labels = load(spark, data_dir, "labels").filter(~_is_quality_holdout())
    train_labels = labels.select("doc_id", col("quality").alias("label"))
    return train_quality_model(load(spark, data_dir, "documents"), train_labels)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the default mix, and its source's target."""
    return build_default_mix(load(spark, data_dir, "documents")).usage()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(load(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on an 80% split."""
    docs = load(spark, data_dir, "documents").withColumn("held_out", _fold_id(5) == 0)
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def encoding_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and checksums of both results."""
    vocabulary = load_default_vocabulary(spark)

    def compute_checksums(ids: pa.Array) -> pa.Array:
        batches = (
            ids[start : start + _DECODE_BATCH_SIZE]
            for start in range(0, len(ids), _DECODE_BATCH_SIZE)
        )
        decoded = (
            data for batch in batches for data in vocabulary.decode(batch).to_pylist()
        )
        packed_ids = (
            token_ids.astype("<u4") for token_ids in ids.to_numpy(zero_copy_only=False)
        )
        return to_struct_array(
            n_tokens=pc.list_value_length(ids).cast(pa.int64()),
            ids_sha256=[hashlib.sha256(data).hexdigest() for data in packed_ids],
            decoded_sha256=[hashlib.sha256(data).hexdigest() for data in decoded],
        )

    checksum_udf = arrow_udf(
        compute_checksums, "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, vocabulary)
    return encoded.select("doc_id", checksum_udf("token_ids").alias("sums")).select(
        "doc_id", "sums.*"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return cluster_near_duplicates(load(spark, data_dir, "documents"))


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base rules and its language's tokenizer fertility bounds."""
    docs = load(spark, data_dir, "documents").select("doc_id", "lang", "text")
    vocabulary = Vocabulary(
        spark, resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    metrics = compute_fertility_metrics(
        docs, vocabulary, resolve_tokenizer_path("piece_bpe_32k.model")
    )
    metrics = materialize(metrics.drop("text"), "fertility")
    return apply_metric_bounds(metrics, fit_metric_bounds(metrics)).select(
        "doc_id",
        *SURFACE_COUNTS,
        "base_failed",
        "kept",
        "reason",
        "script",
        *TOLERANCES
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality and its prediction at a 0.5 threshold."""
    model = train_default_quality_model(spark, data_dir)
    return score_quality(load(spark, data_dir, "documents"), model).select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, returning per-document line counts and a checksum of the remaining text."""
    deduplicated = dedup_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    checksum = sha2(sanitize_text(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", checksum)


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_quality_holdout() -> Column:
    return _fold_id(3) == 1
