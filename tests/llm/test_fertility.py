import math
import random
import re
from collections import Counter

import pytest
import sentencepiece

from martwright.llm import queries
from martwright.llm.fertility import (
    apply_metric_bounds,
    fit_metric_bounds,
    compute_fertility_metrics,
)
from martwright.llm.surface import SURFACE_COUNTS
from martwright.llm.texts import WORD_PATTERN
from martwright.llm.vocabulary import resolve_tokenizer_path
from martwright.sources.datasets import load
from martwright.sources.local_rows import create_local_df
from martwright.workspace import materialize
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import rows


@pytest.fixture
def measure(vocabulary):
    model_path = resolve_tokenizer_path("piece_bpe_32k.model")
    return lambda docs: materialize(
        compute_fertility_metrics(docs.coalesce(1), vocabulary, model_path), "measured"
    )


def compute_reference_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbols = len(re.findall("[#*$%&|<>]", text))
    return [
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    ]


def test_edge_case_counts_match_python_reference(measure, odd_docs, no_docs):
    metrics_df = measure(odd_docs)
    actual = apply_metric_bounds(metrics_df, fit_metric_bounds(metrics_df)).collect()
    assert len(actual) == len(make_edge_case_rows())
    for row in actual:
        assert [row[name] for name in SURFACE_COUNTS] == compute_reference_counts(
            row.text or ""
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert (row.kept, row.chars_per_token is None) == (
            not row.base_failed,
            row.n_words == 0,
        )
    empty_df = measure(no_docs)
    assert apply_metric_bounds(empty_df, fit_metric_bounds(empty_df)).collect() == []


def test_metrics_match_reference_tokenizers_on_full_text(spark, measure, plain_encode):
    text = " ".join(generate_prose(random.Random(1), 300).split()) + " 🦩 ᚠᚢᚦ"
    model = sentencepiece.SentencePieceProcessor(
        str(resolve_tokenizer_path("piece_bpe_32k.model"))
    )
    pieces = model.encode(text)
    num_chars = len(text.replace(" ", ""))
    entropy = sum(
        n / len(pieces) * math.log2(len(pieces) / n) for n in Counter(pieces).values()
    )
    row = measure(documents(spark, [text])).first()
    assert row.chars_per_token == pytest.approx(
        num_chars / len(plain_encode(f" {text}"))
    )
    assert row.chars_per_piece == pytest.approx(num_chars / len(pieces))
    assert 0 < row.byte_fallback_share == sum(map(model.is_byte, pieces)) / len(pieces)
    assert row.token_entropy == pytest.approx(
        entropy / math.log2(1 + 1 / (1 / len(pieces) + 1 / 256))
    )


def test_bounds_are_applied_per_language_and_script(spark, measure):
    rng = random.Random(2)
    clean = [(generate_prose(rng, 200, lang), lang) for lang in ["aa", "bb", "cc"] * 20]
    clean += [(generate_prose(rng, 200, "cc"), None), (generate_prose(rng, 5000), "aa")]
    # Synthetic low-quality texts: random keys, corrupted encoding, a padded list and only numbers.
    junk = {
        " ".join(f"Q{rng.getrandbits(64):X}" for _ in range(90)): "chars_per_token",
        generate_prose(rng, 200)
        .replace(", ", " ᚠ ")
        .replace(". ", " ᚠ "): "byte_fallback_share",
        " the ".join(generate_prose(rng, 200).split()): "token_entropy",
        " ".join(map(str, range(99))): "no_letters",
    }
    texts = [*clean, *((text, "aa") for text in junk), (next(iter(junk)), None)]
    metrics_df = measure(
        create_local_df(
            spark, [(n, *t, "") for n, t in enumerate(texts)], DOCUMENTS_SCHEMA
        )
    )
    actual = rows(
        apply_metric_bounds(metrics_df, fit_metric_bounds(metrics_df)).select(
            "doc_id", "reason", "script"
        )
    )
    assert [row[1] for row in actual] == [None] * len(clean) + [
        *junk.values(),
        "chars_per_piece",
    ]
    assert [row[2] for row in actual[:3]] == ["Latin", "Latin", "Cyrillic"]


def test_filter_drops_low_quality_and_keeps_high_quality_sample_docs(spark, sample_dir):
    docs, labels = (load(spark, sample_dir, name) for name in ("documents", "labels"))
    verdicts_df = queries.fertility_verdicts(spark, sample_dir)
    actual = verdicts_df.join(docs, "doc_id").join(labels, "doc_id", "left").collect()
    assert all(
        [row[name] for name in SURFACE_COUNTS] == compute_reference_counts(row.text)
        for row in actual
    )
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in actual if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 4 * confusion_matrix[0, True]
