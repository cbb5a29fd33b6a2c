import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from martwright.llm import queries
from martwright.llm.language import identify_language, train_language_model
from martwright.sources.datasets import load
from martwright.sources.local_rows import create_local_df
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import rows

LANGUAGES = ["aa", "bb", "cc"]


def presence_kernel(left, right):
    def ngrams(text):
        padded = " " + text.lower().replace("\n", " ") + " "
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    return (
        len(ngrams(left) & ngrams(right))
        / (len(ngrams(left)) * len(ngrams(right))) ** 0.5
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    rng = random.Random(1)
    train, test = (
        [generate_prose(rng, 25, lang) for lang in LANGUAGES * per_lang]
        for per_lang in (5, 2)
    )
    train_df = create_local_df(
        spark,
        [(n, t, LANGUAGES[n % 3], "") for n, t in enumerate(train)],
        DOCUMENTS_SCHEMA,
    )
    model = train_language_model(train_df, ridge=0.01)
    predictions = rows(identify_language(documents(spark, test), model).drop("text"))
    k_train, k_test = (
        [[presence_kernel(a, b) for b in train] for a in split]
        for split in (train, test)
    )
    outputs = k_test @ np.linalg.solve(
        k_train + 0.15 * np.eye(15), np.tile(np.eye(3), (5, 1))
    )
    assert [lang for _, lang, _ in predictions] == LANGUAGES * 2
    expected_scores = outputs.max(axis=1) / np.maximum(outputs, 0).sum(axis=1)
    np.testing.assert_allclose(
        [score for *_, score in predictions], expected_scores, atol=0.01
    )


def test_identifies_language_of_held_out_sample_docs(spark, sample_dir):
    docs = load(spark, sample_dir, "documents").select("doc_id", "lang")
    predictions = (
        queries.predicted_languages(spark, sample_dir).join(docs, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.97
    )
    assert len(predictions) == docs.count() and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_only_texts_without_letters_are_undetermined(odd_docs):
    model = train_language_model(odd_docs, max_examples=20, landmarks=8)
    predictions = identify_language(odd_docs, model).collect()
    assert len(predictions) == len(make_edge_case_rows()) and model.languages == (
        "",
        "aa",
    )
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred in model.languages, row.score > 0) == (
            has_letter,
            has_letter,
        )


def test_empty_training_set_predicts_undetermined(odd_docs, no_docs):
    model = train_language_model(no_docs)
    assert set(
        rows(identify_language(odd_docs, model).select("lang_pred", "score"))
    ) == {("und", 0)}
    assert identify_language(no_docs, model).collect() == []


def test_rejects_more_languages_than_landmarks(odd_docs):
    with pytest.raises(ValueError, match="languages"):
        train_language_model(
            odd_docs.withColumn("lang", col("doc_id").cast("string")), landmarks=4
        )
