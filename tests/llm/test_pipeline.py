from collections import Counter

import pytest

import corpus_pipeline
from martwright.sources.datasets import load
from martwright.sources.local_rows import create_local_df
from martwright.workspace import materialize
from tests.llm.made_up import DOCUMENTS_SCHEMA
from tests.made_up import write_rows


def collect_stage_outputs(spark, docs, data_dir):
    """Run the pipeline stages in order and return the output rows of each."""
    input_dtypes, outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        outputs.append(docs.collect())
    return outputs


@pytest.fixture
def empty_dir(tmp_path):
    write_rows(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    write_rows(tmp_path / "labels.parquet", "doc_id bigint, quality int", [])
    return str(tmp_path)


def test_each_stage_processes_injected_documents(spark, sample_dir, plain_encode):
    docs = load(spark, sample_dir, "documents")
    high_quality_df = docs.join(
        load(spark, sample_dir, "labels").filter("quality = 1"), "doc_id", "left_semi"
    )
    # Synthetic documents: clean texts in reverse word order, a near duplicate, a repeated line, and spam.
    long_docs = high_quality_df.filter("n_chars > 3000").orderBy("doc_id").take(4)
    base, *other_texts = (" ".join(reversed(row.text.split())) for row in long_docs)
    texts = [
        base,
        f"{base} the end",
        *(f"{text}\n{base[:60]}" for text in other_texts),
        "A!! " * 200,
    ]
    injected_rows = [
        (10**6 + n, text, "en", "src0", len(text)) for n, text in enumerate(texts)
    ]
    outputs = collect_stage_outputs(
        spark,
        docs.union(create_local_df(spark, injected_rows, docs.schema)),
        sample_dir,
    )
    filtered, cleaned, deduplicated = (
        {row.doc_id - 10**6: row.text for row in output if row.doc_id >= 10**6}
        for output in outputs[:3]
    )
    assert filtered == dict(enumerate(texts[:5]))
    assert cleaned == filtered | {2: other_texts[0], 3: other_texts[1]}
    assert deduplicated.keys() == {0, 2, 3, 4}
    before_mixing, mixed, encoded = outputs[2:]
    input_word_count, mixed_word_count = (
        sum(len(r.text.split()) for r in output) for output in (before_mixing, mixed)
    )
    assert mixed_word_count == pytest.approx(1.5 * input_word_count, abs=10)
    assert max(Counter(row.doc_id for row in mixed).values()) == 2
    assert all(row.n_chars == len(row.text) for output in outputs[:4] for row in output)
    expected = sorted((row.doc_id, plain_encode(row.text)) for row in mixed)
    assert sorted((row.doc_id, row.token_ids) for row in encoded) == expected


def test_edge_case_rows_pass_through_all_stages(spark, odd_docs, empty_dir):
    *_, mixed, encoded = collect_stage_outputs(spark, odd_docs, empty_dir)
    assert len(mixed) == len(encoded) > 0 and {row["a.b"] for row in mixed} == {"mine"}


def test_empty_corpus_produces_no_tokens(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []


def test_restart_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    calls = []

    def flaky_stage(spark, docs, data_dir):
        calls.append(len(calls))
        if len(calls) == 2:
            raise RuntimeError("made-up failure")
        return docs.filter("doc_id % 2 = 0").selectExpr("doc_id DIV 2 AS doc_id")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", flaky_stage), ("second", flaky_stage)]
    )
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    row_count = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).count()
    assert (
        row_count
        == load(spark, sample_dir, "documents").filter("doc_id % 4 = 0").count()
    )
    assert len(calls) == 3
