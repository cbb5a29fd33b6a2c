import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from martwright.llm import queries
from martwright.llm.line_dedup import (
    dedup_batch,
    dedup_lines,
    drop_repeated_lines,
    hash_lines,
)
from martwright.llm.line_index import LineIndex
from martwright.sources.local_rows import create_local_df
from tests.llm.made_up import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents
from tests.made_up import write_rows
from tests.support import assert_same_table, run_reference_sql, get_final_plan, rows

FOOTER = "A footer that many pages share"


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql("deduplicated_lines", sample_dir)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_table(queries.deduplicated_lines(spark, sample_dir), expected)


@pytest.mark.usefixtures("many_partitions")
def test_edge_case_lines_match_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    lines = [
        FOOTER,
        FOOTER.upper(),
        f"\t {FOOTER}\v\f\r",
        f"\xa0{FOOTER}",
        "",
        " " * 30,
    ]
    lines += [
        "x" * 19,
        "y" * 20,
        "😀" * 19,
        "😀" * 20,
        "É" * 19 + "A",
        "É" * 19 + "a",
        "é" * 19 + "a",
    ]
    lines += [f"a line that few documents have, {n}" for n in range(80)]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randrange(8))) for _ in range(70)
    ] + EDGE_CASE_TEXTS
    ids = rng.sample(range(-(10**15), 10**15), len(texts))
    write_rows(
        tmp_path / "documents.parquet",
        "doc_id bigint, text string",
        list(zip(ids, texts)),
    )
    actual = queries.deduplicated_lines(spark, str(tmp_path))
    assert_same_table(actual, run_reference_sql("deduplicated_lines", str(tmp_path)))


def test_counts_duplicate_rows_once_and_preserves_other_columns(odd_docs, no_docs):
    deduped_df = dedup_lines(odd_docs, batches=1)
    assert rows(deduped_df.drop("n_lines", "n_dropped")) == rows(odd_docs)
    assert dedup_lines(no_docs).collect() == []


def test_null_id_rows_are_deduplicated_but_not_counted(spark):
    other_line = "Another line of enough length"
    texts = [
        (1, FOOTER),
        (2, f"{FOOTER}\n{other_line}"),
        (3, f"{FOOTER}\n{FOOTER}\n{other_line}"),
    ]
    texts += [(None, f"{other_line}\n{FOOTER}"), (None, f"{FOOTER}\nown")]
    deduped_df = dedup_lines(
        create_local_df(spark, [(*row, "", "") for row in texts], DOCUMENTS_SCHEMA),
        batches=1,
    )
    expected = [(None, other_line), (None, "own"), (1, ""), (2, other_line), texts[2]]
    assert rows(deduped_df.select("doc_id", "text")) == expected


def test_index_compacts_into_levels_and_persists_across_jobs(spark, tmp_path):
    docs = documents(
        spark, [f"{FOOTER}\nthe very own line of document {n}" for n in range(10)]
    )
    levels = []
    for ids in ([2, 3], [4, 5], [0, 1], [8, 9], [6, 7]):
        index = LineIndex(spark, str(tmp_path), fanout=2)
        index.add(hash_lines(docs.filter(col("doc_id").isin(ids))))
        levels.append([run.level for run in index.runs()])
        # Simulate an incomplete index run left by a job that crashed mid-write.
        Path(tmp_path, f"level9_batches0to9_buckets8_{len(levels)}").mkdir()
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    assert spark.read.parquet(str(tmp_path / index.runs()[-1].name)).count() == 2
    assert "Exchange" not in get_final_plan(index.repeated_lines())
    deduped_df = drop_repeated_lines(docs, hash_lines(docs), index)
    assert rows(deduped_df.select("doc_id", "n_dropped")) == [
        (n, int(n < 9)) for n in range(10)
    ]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    assert "Python" not in get_final_plan(deduped_df) + get_final_plan(hash_lines(docs))


def test_counts_are_summed_across_index_runs(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), fanout=2)
    for doc_id in range(3):
        index.add(
            spark.range(50).selectExpr(
                f"{doc_id} AS doc_id", "binary(string(id)) AS line_hash"
            )
        )
    assert [
        spark.read.parquet(str(tmp_path / run.name)).count() for run in index.runs()
    ] == [50, 50]
    assert rows(index.repeated_lines().groupBy("keeper").count()) == [(2, 50)]


def test_rerunning_a_batch_is_idempotent(spark, tmp_path):
    docs = documents(spark, [FOOTER] * 4)
    index = LineIndex(spark, str(tmp_path))
    batches = [(0, "doc_id >= 2"), (0, "doc_id >= 2"), (5, "doc_id < 2")]
    dropped = [
        rows(dedup_batch(docs.filter(cond), n, index)[["n_dropped"]])
        for n, cond in batches
    ]
    assert dropped == [[(0,), (0,)], [(0,), (0,)], [(1,), (1,)]]
    assert [run.last_batch for run in index.runs()] == [0, 5]
    with pytest.raises(ValueError, match="min_docs=3"):
        LineIndex(spark, str(tmp_path), min_docs=5)
