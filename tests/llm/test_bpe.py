import hashlib
import struct
from itertools import pairwise

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import queries
from martwright.llm.bpe import (
    decode,
    encode_documents,
    merge_chunk_boundaries,
    sure_boundaries,
)
from martwright.llm.pre_tokens import SPLIT_PATTERN, pre_token
from martwright.sources.datasets import load
from martwright.sources.local_rows import create_local_df
from tests.llm.made_up import make_edge_case_rows
from tests.support import rows


@settings(deadline=None, max_examples=1500)
@given(st.text("'lrevs \n1!é😀", max_size=60), st.integers(1, 12), st.integers(0, 6))
def test_chunked_pre_tokenization_matches_full_text(text, stride, overlap):
    starts = range(0, len(text), stride)
    chunks = [
        start + sure_boundaries(text[start : start + stride + overlap])
        for start in starts
    ]
    assert [
        text[a:b] for a, b in pairwise(merge_chunk_boundaries(text, chunks))
    ] == pre_token().findall(text)


@settings(deadline=None, max_examples=1500)
@given(st.text("'lrevstmd \n\xa0\x1c1²!é字😀𝐀𝟗\U0010ffff", max_size=40))
def test_expanded_split_pattern_matches_reference_pattern(text):
    assert pre_token().findall(text) == regex.findall(SPLIT_PATTERN, text)


def test_encoding_matches_tiktoken_for_all_unicode_letters_and_numbers(
    vocabulary, plain_encode
):
    characters = regex.findall(r"[\p{L}\p{N}\s]", "".join(map(chr, range(0x110000))))
    # The apostrophe groups with the "s" after a letter or number, else with the previous character.
    text = "".join(f"{character}'s" for character in characters)
    packed_ids = vocabulary.piece_ids().of_all(pre_token().findall(text))
    np.testing.assert_array_equal(np.frombuffer(packed_ids, "<u4"), plain_encode(text))


@pytest.mark.parametrize("chunking", [{}, {"chunk_chars": 50, "overlap_chars": 8}])
def test_edge_case_encoding_matches_tiktoken_and_round_trips(
    odd_docs, vocabulary, plain_encode, chunking
):
    encoded_df = encode_documents(odd_docs, vocabulary, **chunking)
    actual = encoded_df.withColumn("decoded", decode("token_ids", vocabulary)).collect()
    assert len(actual) == len(make_edge_case_rows()) and encoded_df.columns == [
        *odd_docs.columns,
        "token_ids",
    ]
    for row in actual:
        assert row.token_ids == plain_encode(row.text)
        assert (row.decoded, row.chunks) == ((row.text or "").encode(), "mine")


def test_decode_preserves_partial_utf8_sequences(spark, vocabulary, plain_encode):
    first, *rest = plain_encode("😀")
    ids_df = create_local_df(
        spark, enumerate([[first], rest, None]), "n int, ids array<int>"
    )
    parts = [data for _, data in rows(ids_df.select("n", decode("ids", vocabulary)))]
    assert rest and b"".join(parts) == "😀".encode()


def test_encoding_empty_input_returns_no_rows(no_docs, vocabulary):
    assert encode_documents(no_docs, vocabulary).collect() == []


def test_sample_checksums_match_reference(spark, sample_dir, plain_encode):
    def compute_checksums(text):
        ids = plain_encode(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads)

    docs = load(spark, sample_dir, "documents").collect()
    expected = sorted((row.doc_id, *compute_checksums(row.text)) for row in docs)
    assert rows(queries.encoding_checksums(spark, sample_dir)) == expected
