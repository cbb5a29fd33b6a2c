import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import near_duplicates
from martwright.llm.bags import (
    build_shingle_bags,
    signatures,
    compute_similarity_matrix,
)
from martwright.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_prose,
    replace_random_words,
)
from tests.support import rows


def bag(text):
    words = (text or "").lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def jaccard_similarity(left, right):
    return (left & right).total() / (left | right).total()


def compute_reference_clusters(texts):
    bags, cluster_ids = list(map(bag, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and jaccard_similarity(bags[a], bags[b]) >= 0.8
        ):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if label == max_id else label for label in cluster_ids
            ]
    return [(n, label, cluster_ids.count(label)) for n, label in enumerate(cluster_ids)]


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [2]),
        ([3, 1], [1, 5]),
        ([700, 2, 0], [1000, 1, 9]),
        ([1] * 90 + [0] * 10, [1] * 100),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    texts = [
        " ".join(f"w{n} " * count for n, count in enumerate(counts))
        for counts in (one, other)
    ]
    signature_a, signature_b = signatures(build_shingle_bags(pa.array(texts), 1), 8192)
    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert np.mean(signature_a == signature_b) == pytest.approx(expected, abs=0.02)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_prose(random.Random(1), 3000)
    ]
    unbatched_signatures = [
        signatures(build_shingle_bags(pa.array([text]), 5), 160)[0] for text in texts
    ]
    assert np.isfinite(unbatched_signatures).all()
    assert (
        signatures(build_shingle_bags(pa.array(texts), 5), 160) == unbatched_signatures
    ).all()


def test_similarity_matrix_counts_repeated_shingles():
    rng = random.Random(2)
    base = generate_prose(rng, 6000)
    texts = [
        base,
        base.upper(),
        replace_random_words(rng, base, 99),
        f"{base} {base}",
        "a " * 9,
        "a " * 30,
        "",
    ]
    expected = [[jaccard_similarity(bag(a), bag(b)) for b in texts] for a in texts]
    assert compute_similarity_matrix(pa.array(texts), 5).tolist() == expected


@pytest.mark.parametrize("block_texts", [256, 4])
def test_clusters_match_brute_force_reference(spark, block_texts):
    rng = random.Random(3)
    base = generate_prose(rng, 150)
    passage = generate_prose(rng, 120)
    numbered_words = [f"w{n}" for n in range(104)]
    texts = [generate_prose(rng, 120)]
    for _ in range(12):
        texts.append(replace_random_words(rng, texts[-1], 2))
    texts += [replace_random_words(rng, base, rng.randint(1, 4)) for _ in range(50)]
    texts += [replace_random_words(rng, text, 2) for text in texts[-15:]]
    texts += [f"{passage} {generate_prose(rng, 40)}" for _ in range(25)]
    # Threshold boundary: similarity to the first text is exactly 0.8 for the second, 0.79 for the third.
    texts += [
        " ".join(numbered_words),
        " ".join(numbered_words[:84]),
        " ".join(numbered_words[21:]),
    ]
    texts += [texts[20]] * 30 + EDGE_CASE_TEXTS[:6] + ["ONE", "one two"]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), NearDuplicateConfig(block_texts=block_texts)
    )
    assert rows(clusters_df) == compute_reference_clusters(texts)


def test_large_near_duplicate_cluster_skips_block_pair_comparison(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_block_pairs")
    rng = random.Random(4)
    short_text = generate_prose(rng, 200)
    long_text = generate_prose(rng, 60_000)
    texts = [replace_random_words(rng, short_text, 1) for _ in range(400)] + [
        long_text,
        f"{long_text} more",
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), NearDuplicateConfig(block_texts=16)
    )
    assert rows(clusters_df.select("class_id", "class_size").distinct()) == [
        (0, 400),
        (400, 2),
    ]


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(odd_docs):
    blank_docs = {
        (doc_id, text)
        for doc_id, text, *_ in make_edge_case_rows()
        if not (text or "").strip()
    }
    expected = [
        row
        for row in rows(odd_docs.distinct())
        if row[:2] not in blank_docs - {(0, None)}
    ]
    assert rows(drop_near_duplicates(odd_docs)) == expected


def test_empty_input_returns_no_clusters(no_docs):
    assert cluster_near_duplicates(no_docs).collect() == []
