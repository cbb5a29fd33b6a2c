import random
from unittest.mock import patch

from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import token_counts
from martwright.llm.token_counts import CountedText, apply_edits, count_tokens
from martwright.sources.local_rows import create_local_df
from martwright.workspace import materialize
from tests.llm.made_up import documents, make_edge_case_rows, generate_prose
from tests.support import rows

EDITS_SCHEMA = "doc_id bigint, edit_no int, start int, n_deleted int, inserted string"
EDGE_CASE_TEXT = st.text("'lres \n1!é", max_size=40)


@settings(deadline=None, max_examples=1000)
@given(
    EDGE_CASE_TEXT,
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(0, 20), EDGE_CASE_TEXT), max_size=6
    ),
)
def test_incremental_token_count_matches_full_recount(
    vocabulary, plain_encode, text, edits
):
    with patch.object(token_counts, "LEAF_PIECES", 1):
        counted_text = CountedText.of(text, vocabulary.piece_ids())
        for start, n_deleted, inserted in edits:
            counted_text.edit(start, n_deleted, inserted)
            text = text[:start] + inserted + text[start + n_deleted :]
            assert (counted_text.text, counted_text.chars[1]) == (text, len(text))
            assert counted_text.tokens[1] == len(plain_encode(text))


def test_edit_reencodes_only_small_span_even_after_large_insert(
    vocabulary, plain_encode
):
    rng = random.Random(1)
    counted_text = CountedText.of(generate_prose(rng, 20_000), vocabulary.piece_ids())
    counted_text.edit(5000, 0, generate_prose(rng, 5000))
    for offset in (0, 9000, 70_000, 10**9):
        encoded_chars_before = counted_text.encoded_chars
        counted_text.edit(offset, 3, "changed")
        assert counted_text.encoded_chars - encoded_chars_before < 600
    assert counted_text.tokens[1] == len(plain_encode(counted_text.text))


def test_applies_successive_edit_batches_to_materialized_trees(
    spark, vocabulary, plain_encode
):
    counts_df = count_tokens(
        documents(spark, ["we will go", None, "untouched"]), vocabulary
    )
    first_batch = [
        (0, 2, 2, 0, "'"),
        (0, 1, 2, 3, None),
        (1, None, None, None, "new"),
        (9, 1, 0, 0, "x"),
    ]
    second_batch = [
        (0, 1, -5, 1, "W"),
        (1, 1, 99, 99, "!"),
        (1, 1, 99, 99, "!"),
        (None, 1, 0, 9, "x"),
    ]
    for edits in (first_batch, second_batch):
        counts_df = apply_edits(
            materialize(counts_df, "counts"),
            create_local_df(spark, edits, EDITS_SCHEMA),
            vocabulary,
        )
    expected = [
        (n, text, len(plain_encode(text)))
        for n, text in enumerate(["We'll go", "new!!"])
    ]
    assert rows(counts_df.select("doc_id", "text", "n_tokens")) == expected


def test_counts_tokens_and_applies_edits_for_edge_case_rows(
    spark, odd_docs, no_docs, vocabulary, plain_encode
):
    doc_ids = {doc_id for doc_id, *_ in make_edge_case_rows()}
    edits_df = create_local_df(
        spark, [(doc_id, 0, 1, 2, " and ") for doc_id in doc_ids], EDITS_SCHEMA
    )
    counts_df = count_tokens(odd_docs, vocabulary)
    expected_counts = sorted(
        (len(plain_encode(text)),) for _, text, *_ in make_edge_case_rows()
    )
    assert rows(counts_df.select("n_tokens")) == expected_counts
    expected = []
    for old_text in (
        text or "" for doc_id, text, *_ in make_edge_case_rows() if doc_id is not None
    ):
        new_text = f"{old_text[:1]} and {old_text[3:]}"
        expected.append(
            (new_text, len(plain_encode(new_text)), len(plain_encode(old_text)))
        )
    edited_df = apply_edits(counts_df, edits_df, vocabulary)
    actual_df = edited_df.selectExpr("text", "n_tokens", "n_tokens - added_tokens")
    assert rows(actual_df) == sorted(expected)
    assert (
        apply_edits(count_tokens(no_docs, vocabulary), edits_df, vocabulary).collect()
        == []
    )
