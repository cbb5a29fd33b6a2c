import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import queries
from martwright.llm.draws import SamplingSchedule, permute, allocate_by_weight
from martwright.llm.mixing import mix_sources
from martwright.sources.local_rows import create_local_df
from tests.llm.made_up import DOCUMENTS_SCHEMA, make_edge_case_rows
from tests.support import rows

WEIGHTS = {"big": 1, "small": 3, None: 1}


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents whose words are all unique and encode their document ID and position."""
    rng = random.Random(1)
    sources = ["big"] * 60 + ["small"] * 8 + [None] * 25 + ["unnamed"] * 3
    texts = (
        " ".join(f"{n}.{pos}" for pos in range(rng.randrange(60))) for n in range(96)
    )
    return create_local_df(
        spark,
        [(n, t, "", s) for n, (t, s) in enumerate(zip(texts, sources))],
        DOCUMENTS_SCHEMA,
    )


def build_small_mix(docs, seed=0):
    return mix_sources(docs, WEIGHTS, block_words=16, shard_blocks=20, seed=seed)


def test_allocation_redistributes_excess_until_within_caps():
    assert allocate_by_weight(100, [3, 1, 2, 2, 0], [6, 500, 30, 500, 9]) == [
        6,
        64 / 3,
        30,
        128 / 3,
        0,
    ]
    assert allocate_by_weight(100, [1, 1], [0, 40]) == [0, 40]


@pytest.mark.parametrize("length", [1, 2, 3, 16, 17, 1000])
def test_each_key_produces_valid_permutation(length):
    indices = np.arange(length)
    lengths = np.full(length, length)
    perm_a, perm_b = (
        permute(indices, lengths, np.full(length, key, np.uint64)) for key in (1, 2)
    )
    assert sorted(perm_a) == sorted(perm_b) == list(indices)
    assert length < 16 or np.mean(perm_a == perm_b) < 0.3 > np.mean(perm_a == indices)


def test_shards_have_multinomial_variance_and_meet_quotas_exactly():
    schedule = SamplingSchedule(
        np.array([400_007, 50_003, 0]), np.array([300_001, 100_006, 0]), 10, 200, 0
    )
    slots = pa.Table.from_batches(
        map(schedule.slots, range(schedule.shards()))
    ).to_pandas()
    assert slots.groupby("source_no")["block_size"].sum().tolist() == [300_001, 100_006]
    assert not slots.duplicated(["source_no", "epoch", "block"]).any()
    assert sorted(slots["shard"] * 200 + slots["slot"]) == list(range(len(slots)))
    counts = slots.query("shard < 200").groupby("shard")["source_no"].sum()
    assert counts.var() == pytest.approx(200 * 0.25 * 0.75, rel=0.3)


@pytest.mark.usefixtures("many_partitions")
def test_word_counts_match_across_usage_documents_and_blocks(docs):
    mix = build_small_mix(docs)
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()
    word_counts = Counter(
        word for row in mix.documents().collect() for word in row.text.split()
    )
    assert word_counts == Counter(
        word for row in blocks for word in " ".join(row.texts).split()
    )
    assert Counter(
        int(word.split(".")[0]) for word in word_counts.elements()
    ) == Counter({row.doc_id: row.taken for row in usage})
    assert max(word_counts.values()) == 2
    assert all(len(" ".join(row.texts).split()) == row.n_words for row in blocks)
    assert sum(row.n_words != 16 for row in blocks) <= 5
    targets = {row.source: row.target for row in usage}
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == round(target)
    assert targets["small"] == 2 * sum(
        row.size for row in usage if row.source == "small"
    )
    assert targets["big"] == targets[None] and targets["unnamed"] == 0
    assert sum(targets.values()) == sum(row.size for row in usage)


def test_mix_depends_on_seed_but_not_partitioning(docs):
    usage = rows(build_small_mix(docs).usage())
    assert (
        rows(build_small_mix(docs.repartition(3)).usage())
        == usage
        != rows(build_small_mix(docs, 1).usage())
    )


def test_edge_case_rows_are_sampled_twice_when_total_factor_is_two(odd_docs, no_docs):
    mix = mix_sources(odd_docs, lambda sources: [1] * len(sources), total_factor=2)
    sizes = sorted(
        len((text or "").encode().split()) for _, text, *_ in make_edge_case_rows()
    )
    assert rows(mix.usage().select("size", "taken")) == [
        (size, 2 * size) for size in sizes
    ]
    duplicated_rows = rows(odd_docs.union(odd_docs))
    assert rows(mix.documents()) == [
        row for row in duplicated_rows if (row[1] or "").strip()
    ]
    assert queries.build_default_mix(no_docs).usage().collect() == []


def test_default_mix_weights_sources_by_sort_order(spark):
    names = ["b", None, "é", "B"]
    docs = create_local_df(
        spark,
        [(n, "word " * 90, "", name) for n, name in enumerate(names)],
        DOCUMENTS_SCHEMA,
    )
    actual = {
        row.source: row.taken
        for row in queries.build_default_mix(docs).usage().collect()
    }
    assert actual == {"B": 180, "b": 60, "é": 120, None: 180}
