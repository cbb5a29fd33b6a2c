import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from martwright.llm.hashing import char_ngrams, split_words, string_hashes
from martwright.llm.texts import map_texts, iter_slices, unpack_rows
from tests.support import rows

TEXTS = st.lists(
    st.text(" \t\n\v\f\r\x00\x1c\x85abé😀", max_size=12), min_size=1, max_size=8
)


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
@settings(deadline=None)
@given(TEXTS)
def test_words_and_hashes_are_independent_of_other_texts_in_batch(kind, texts):
    text_indices, words = split_words(pa.array(["skipped", *texts], kind)[1:])
    expected = [
        (n, word.decode())
        for n, text in enumerate(texts)
        for word in text.encode().split()
    ]
    assert list(zip(text_indices, words.to_pylist())) == expected
    pairs = set(zip(words.to_pylist(), string_hashes(words)))
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


@settings(deadline=None)
@given(TEXTS)
def test_ngrams_hash_consistently_and_do_not_cross_text_boundaries(texts):
    for size, (text_indices, hashes) in zip(
        (1, 3), char_ngrams(pa.array(texts), (1, 3), 30)
    ):
        ngrams = [
            (n, t[i : i + size])
            for n, t in enumerate(texts)
            for i in range(len(t) - size + 1)
        ]
        assert list(text_indices) == [n for n, _ in ngrams]
        assert len({(ngram, h) for (_, ngram), h in zip(ngrams, hashes)}) == len(
            {g for _, g in ngrams}
        )


def test_slices_cover_all_texts_and_split_on_byte_and_row_limits():
    texts = ["aaa", "bb", "c" * 20, "", "", "", "d"]
    batches = [
        batch.to_pylist()
        for batch in iter_slices(pa.array(texts), max_bytes=5, max_rows=3)
    ]
    assert batches == [["aaa", "bb"], ["c" * 20], ["", "", ""], ["d"]]


def test_udf_receives_no_nulls_or_invalid_utf8(spark):
    def identity(texts):
        return pa.array(texts.to_pylist())

    # The first value is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT * FROM VALUES (string(X'61FF')), (NULL) AS t(text)")
    assert rows(invalid_df.select(map_texts("text", identity, "string"))) == [
        ("",),
        ("a�",),
    ]


def test_result_fields_overwrite_matching_columns_case_insensitively(spark):
    row = struct(lit(1).alias("SCORE"), lit(2).alias("a.b")).alias("row")
    result = struct(lit(3).alias("new"), lit(4).alias("score")).alias("result")
    assert unpack_rows(spark.range(1).select(row, result)).first().asDict() == {
        "score": 4,
        "a.b": 2,
        "new": 3,
    }
