import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import quality_model, queries
from martwright.llm.quality_model import (
    compute_pooling_weights,
    keep_good_documents,
    score_quality,
    train_quality_model,
)
from martwright.sources.datasets import load
from martwright.sources.local_rows import create_local_df
from tests.llm.made_up import documents, make_edge_case_rows, generate_prose
from tests.support import rows

LABELS_SCHEMA = "doc_id bigint, label int"


def generate_mixed_quality_texts(rng, count):
    """Generate prose at odd indices and low-quality text (all caps or repetitive) at even ones."""

    def generate_text(index):
        words = generate_prose(rng, 60).split()
        low_quality_words = (
            [w.upper() + "!!" for w in words] if index % 4 else sorted(words[:4] * 15)
        )
        return " ".join(words if index % 2 else low_quality_words)

    return [generate_text(index) for index in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, generate_mixed_quality_texts(random.Random(1), 120))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality_model, "_SHARD_EXAMPLES", 40)
        return train_quality_model(
            docs,
            create_local_df(spark, [(n, n % 2) for n in range(120)], LABELS_SCHEMA),
        )


def test_shard_averaged_model_classifies_unseen_documents(spark, model):
    docs = documents(spark, generate_mixed_quality_texts(random.Random(2), 60))
    assert rows(keep_good_documents(docs, model).select("doc_id")) == [
        (n,) for n in range(1, 60, 2)
    ]


def test_score_is_softmax_of_averaged_embeddings(odd_docs, model):
    scored_rows = score_quality(odd_docs, model).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    for row, (feature_ids, weights) in zip(
        scored_rows,
        compute_pooling_weights(pa.array(r.text or "" for r in scored_rows)),
    ):
        exp_logits = np.exp(
            model.output @ np.append(weights @ model.embeddings[feature_ids], 1)
        )
        assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)


def test_filtering_preserves_columns(odd_docs, model):
    assert rows(keep_good_documents(odd_docs, model, threshold=0)) == rows(odd_docs)


def test_training_ignores_invalid_labels_and_is_deterministic(spark, odd_docs):
    valid_labels = [(0, 0), (2, 0), (11, 0), (100, 1), (101, 1), (102, 0)]
    invalid_labels = [(None, 1), (103, None), (104, 7), (999, 0), (102, 1), (100, 1)]
    model_a, model_b = (
        train_quality_model(
            docs, create_local_df(spark, labels, LABELS_SCHEMA), passes=1
        )
        for docs, labels in [
            (odd_docs, valid_labels),
            (odd_docs.repartition(3), invalid_labels + valid_labels),
        ]
    )
    assert model_a.embeddings.any() and (model_a.embeddings == model_b.embeddings).all()


def test_all_scores_are_one_half_without_training_examples(spark, odd_docs, no_docs):
    untrained_model = train_quality_model(
        no_docs, create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert set(rows(score_quality(odd_docs, untrained_model).select("score"))) == {
        (0.5,)
    }
    assert score_quality(no_docs, untrained_model).collect() == []


def test_meets_minimum_recall_on_held_out_sample_documents(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir)
    scored_rows = scores_df.join(load(spark, sample_dir, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        held_out = [row for row in scored_rows if row.held_out and row.quality == label]
        assert np.mean([row.predicted == label for row in held_out]) >= min_recall
