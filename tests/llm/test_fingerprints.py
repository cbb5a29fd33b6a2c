import random
from statistics import mean

from hypothesis import given
from hypothesis import strategies as st

from martwright.llm.fingerprints import (
    edit_distance,
    fingerprint_documents,
    compute_fingerprint,
    fingerprint_similarity,
    compare_fingerprints,
)
from martwright.sources.local_rows import create_local_df
from tests.llm.made_up import make_edge_case_rows, generate_prose
from tests.support import rows


def near(left, right):
    return compare_fingerprints(
        compute_fingerprint(left.encode()), compute_fingerprint(right.encode())
    )


@given(st.text("abc", max_size=70), st.text("abc", max_size=70))
def test_edit_distance_matches_reference_implementation(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j]
                if left_char == right_char
                else 1 + min(row[-1], prev_row[j + 1])
            )
    assert edit_distance(left, right) == row[-1]


def test_similarity_tracks_text_overlap_at_any_length():
    rng = random.Random(1)
    for num_words in (100, 1000, 20_000):
        pairs = [
            (generate_prose(rng, num_words), generate_prose(rng, num_words))
            for _ in range(10)
        ]
        assert min(near(a, "A new start. " + a) for a, _ in pairs) > 0.85
        assert (
            0.4
            < mean(near(a, a[: len(a) // 2] + b[: len(a) // 2]) for a, b in pairs)
            < 0.7
        )
        assert max(near(a, b) for a, b in pairs) == 0


def test_compares_adjacent_but_not_distant_block_sizes():
    text = generate_prose(random.Random(2), 4000)
    short_fp, long_fp = (
        compute_fingerprint(text[:size].encode()) for size in (3000, 3200)
    )
    assert (short_fp.split(":")[0], long_fp.split(":")[0]) == ("48", "96")
    assert (
        compare_fingerprints(short_fp, long_fp)
        == compare_fingerprints(long_fp, short_fp)
        > 0.85
    )
    assert near(text[:3000], text) == 0


def test_suffix_changes_fingerprint_of_long_text():
    text = generate_prose(random.Random(3), 50_000)
    assert (
        len({compute_fingerprint(f"{text}{suffix}".encode()) for suffix in range(20)})
        > 15
    )


def test_repetitive_prefix_does_not_dominate_similarity():
    rng = random.Random(4)
    for _ in range(20):
        prefix, other_prefix = ((generate_prose(rng, 6) * 200)[:3000] for _ in range(2))
        text = generate_prose(rng, 500)
        other_text = generate_prose(rng, 500)
        assert near(prefix + text, other_prefix + text) > 0.7
        assert near(prefix + text, prefix + other_text) < 0.3


def test_edge_case_fingerprints_match_local_computation(odd_docs, no_docs):
    actual = fingerprint_documents(odd_docs).collect()
    assert (
        len(actual) == len(make_edge_case_rows()) and compute_fingerprint(b"") == "3::"
    )
    assert all(
        row.fingerprint == compute_fingerprint((row.text or "").encode())
        for row in actual
    )
    assert max(len(row.fingerprint) for row in actual) < 300
    assert fingerprint_documents(no_docs).collect() == []


def test_similarity_is_one_for_equal_fingerprints_and_null_for_null_input(spark):
    pairs_df = create_local_df(
        spark, [("3::", "3::"), ("3::", "3:a:a"), (None, "3::")], "a string, b string"
    )
    assert rows(pairs_df.select(fingerprint_similarity("a", "b"))) == [
        (None,),
        (0.0,),
        (1.0,),
    ]
