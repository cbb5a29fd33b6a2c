"""Turn raw documents into token IDs: filter by quality, deduplicate, mix sources and tokenize.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve their input columns. See ``martwright.llm`` for how the stages handle nulls,
empty texts and duplicate rows.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size, struct

from martwright.llm.bpe import encode_documents
from martwright.llm.line_dedup import dedup_lines
from martwright.llm.near_duplicates import drop_near_duplicates
from martwright.llm.quality_model import keep_good_documents
from martwright.llm.queries import (
    build_default_mix,
    train_default_quality_model,
    load_default_vocabulary,
)
from martwright.llm.stages import materialize_stage
from martwright.llm.texts import unpack_rows
from martwright.sources.datasets import load
from martwright.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    return keep_good_documents(docs, train_default_quality_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate frequent lines, keeping each in only one document. No document is dropped."""
    deduplicated = dedup_lines(docs.select("doc_id", "text", struct("*").alias("row")))
    return _refresh_char_counts(
        unpack_rows(deduplicated.select("row", struct("text").alias("result")))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Documents may be repeated, truncated or dropped."""
    return _refresh_char_counts(build_default_mix(docs).documents())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``source``, ``token_ids`` and ``n_tokens``."""
    encoded = encode_documents(
        docs.select("doc_id", "source", "text"), load_default_vocabulary(spark)
    )
    return encoded.drop("text").withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix_to_weights),
    ("bpe_encode", encode),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    Outputs go to ``work_dir`` if given, otherwise to the shared directory. Reusing an interrupted
    run's ``work_dir`` resumes the pipeline after the last stage completed for the same input.
    """
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        run_stage = partial(stage, spark, docs, sf_dir)
        if work_dir:
            inputs = [docs, load(spark, sf_dir, "labels")]
            docs = materialize_stage(run_stage, inputs, f"{work_dir}/{name}")
        else:
            docs = materialize(run_stage(), name)
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the token IDs to a new Parquet directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="has documents and labels as Parquet"
    )
    parser.add_argument("--out", required=True, help="a folder that does not exist yet")
    parser.add_argument(
        "--work-dir", help="keeps finished stages, so that a restart skips them"
    )
    args = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), args.data_dir, args.work_dir).write.parquet(
        args.out
    )


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from the current text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("bigint"))


if __name__ == "__main__":
    main()
