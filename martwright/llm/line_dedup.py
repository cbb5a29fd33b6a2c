"""Deduplicate lines across documents, such as menus and licences, using only built-in functions.

A line's dedup key is the line with ASCII whitespace trimmed and A to Z lowercased. If a key has at
least ``min_chars`` characters and occurs in at least ``min_docs`` documents, its lines are kept
only in the one with the largest id. To deduplicate a corpus incrementally, batch by batch::

    index = LineIndex(spark, folder)
    cleaned = dedup_batch(batch, batch_no, index)
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from martwright.llm.line_index import LineIndex
from martwright.llm.texts import (
    WHITE_SPACE,
    digest,
    pack_keyed_rows,
    document_join_key,
    unpack_rows,
    sanitize_text,
)
from martwright.operators.columns import with_columns_computed_once
from martwright.operators.joins import prepare_for_skew_join
from martwright.sources.filesystem import FileSystem
from martwright.workspace import materialize, get_shared_folder, temporary_table

MIN_CHARS = 20
MIN_DOCS = 3


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    batches: int = 4,
) -> DataFrame:
    """Deduplicate lines across a whole corpus. See :func:`drop_repeated_lines` for the output.

    The corpus is loaded into a new index in about ``batches`` id ranges, which does not affect the
    result. The largest ids are loaded first, so later batches need not reindex a repeated line.
    """
    spark = docs.sparkSession
    shared_folder = get_shared_folder(spark)
    with (
        FileSystem(spark, shared_folder).temporary_folder(
            shared_folder
        ) as index_folder,
        temporary_table(hash_lines(docs, min_chars)) as lines,
    ):
        index = LineIndex(spark, index_folder, min_docs)
        for batch_filter in _build_id_range_filters(lines, batches):
            index.add(lines.filter(batch_filter))
        return drop_repeated_lines(docs, lines, index)


def dedup_batch(
    docs: DataFrame, batch_no: int, index: LineIndex, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Add a batch to the index and drop its lines that are known to be repeated so far.

    Earlier batches are not reprocessed. Rerunning the latest batch is idempotent: it returns the
    same rows and leaves the index unchanged, so the job is safe to retry.
    """
    with temporary_table(hash_lines(docs, min_chars)) as lines:
        index.add(lines, batch_no)
        return drop_repeated_lines(docs, lines, index)


def hash_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Hash each line whose dedup key has at least ``min_chars`` characters.

    The output columns are ``doc_id``, ``digest``, ``line_no`` and ``line_hash``.
    """
    split_docs = docs.select(
        document_join_key().alias("key"), _split_lines("text").alias("lines")
    )
    lines = split_docs.select("key.*", posexplode("lines").alias("line_no", "line"))
    stripped = btrim("line", lit(WHITE_SPACE))
    return lines.filter(length(stripped) >= min_chars).select(
        "doc_id", "digest", "line_no", digest(_ascii_lower(stripped)).alias("line_hash")
    )


def drop_repeated_lines(
    docs: DataFrame, lines: DataFrame, index: LineIndex
) -> DataFrame:
    """Remove the index's repeated lines from ``text``, and add ``n_lines`` and ``n_dropped``.

    ``lines`` is the output of :func:`hash_lines` for ``docs``. An empty or null text counts as one
    empty line and is unchanged; a text with all its lines dropped becomes empty. Rows that share an
    id count as one document. Rows with a null id do not count toward document frequency, but still
    have repeated lines removed.
    """
    repeated = lines.join(prepare_for_skew_join(index.repeated_lines()), "line_hash")
    duplicates = repeated.filter(~col("doc_id").eqNullSafe(col("keeper")))
    by_doc = duplicates.groupBy(struct("doc_id", "digest").alias("key"))
    lines_to_drop = materialize(
        by_doc.agg(collect_set("line_no").alias("dropped")), "dropped-lines"
    )
    joined = with_columns_computed_once(
        pack_keyed_rows(docs).join(lines_to_drop, "key", "left"),
        lines=_split_lines("row.text"),
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduped_text = array_join(
        transform(retained_indices, lambda i: get("lines", i)), "\n"
    )
    result = struct(
        coalesce(deduped_text, "row.text").alias("text"),
        size("lines").cast("bigint").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("bigint").alias("n_dropped"),
    )
    return unpack_rows(joined.select("row", result.alias("result")))


def _split_lines(text_col: str) -> Column:
    return split(sanitize_text(text_col), "\n")


def _ascii_lower(line: Column) -> Column:
    """Lowercase only A to Z.

    ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so it is used
    only for pure ASCII lines.
    """
    translated = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(line) == length(line), lower(line)).otherwise(translated)


def _build_id_range_filters(lines: DataFrame, n_ranges: int) -> list[Column]:
    """Build filters that split the ids into about ``n_ranges`` even ranges, largest ids first."""
    probabilities = [i / n_ranges for i in range(n_ranges)]
    quantiles = lines.agg(percentile_approx("doc_id", probabilities)).first()[0] or []
    is_remaining, filters = lit(True), []
    for boundary in sorted(set(quantiles[1:]), reverse=True):
        filters.append(is_remaining & (col("doc_id") > boundary))
        is_remaining = col("doc_id") <= boundary
    return [*filters, is_remaining]
