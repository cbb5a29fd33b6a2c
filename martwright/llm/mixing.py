"""Mix sources according to target weights, in fixed-length blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each slot of
an output shard samples a block (see :mod:`martwright.llm.draws`) and is joined to it by index.
Planning uses only counts and offsets; text is shuffled only when it is requested.

Tokens are words delimited by ASCII whitespace, so a mix does not depend on a tokenizer.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from martwright.functions.frames import preceding_rows
from martwright.llm.draws import SLOT_SCHEMA, SamplingSchedule, allocate_by_weight
from martwright.llm.texts import (
    WORD_PATTERN,
    document_join_key,
    unpack_rows,
    sanitize_text,
)
from martwright.operators.columns import with_columns_computed_once
from martwright.sources.local_rows import create_local_df
from martwright.workspace import materialize, temporary_table

# Weights by source, or a function mapping the sources (sorted by code point, null last) to weights.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# The sources table is broadcast, so mixes with more sources than this are rejected.
MAX_SOURCES = 1_000_000

_WORD_WITH_SPACE_PATTERN = rf"[\x20\x09-\x0D]*+{WORD_PATTERN}[\x20\x09-\x0D]*+"


@dataclass(frozen=True)
class MixPlan:
    """A computed mix that can be read as a usage report, documents or training blocks.

    ``layout`` has one row per document, and ``pieces`` has one per document segment in a slot.
    """

    docs: DataFrame
    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Report how many words are sampled from each input row.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        """
        join_keys = ["source_no", "start", "size"]
        sampled_counts = self.pieces.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        report = self.layout.join(sampled_counts, join_keys, "left").fillna(
            {"taken": 0}
        )
        return report.select(
            "key.doc_id", "size", "source_size", "target", "taken", "key.source"
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, keeping only the sampled words."""
        doc_epochs = self.pieces.groupBy("key", "start", "size", "epoch").agg(
            sort_array(collect_list(struct("first_word", "n_words"))).alias("pieces"),
            (F.sum("n_words") < col("size")).alias("is_cut"),
        )
        joined = with_columns_computed_once(
            self._with_rows(doc_epochs), words=when(col("is_cut"), _split_words())
        )
        partial_text = array_join(transform("pieces", _extract_piece_text), "")
        text = (
            when(col("is_cut"), partial_text).otherwise(col("row.text")).alias("text")
        )
        return unpack_rows(joined.select("row", struct(text).alias("result")))

    def blocks(self) -> DataFrame:
        """Return one row per training block.

        Columns: ``shard``, ``slot``, ``source``, ``n_words``, ``doc_ids`` and ``texts``.
        All blocks are full, except those that end an epoch of their source or reach its target.
        """
        piece = struct("shard", "slot", "first_word", "n_words")
        pieces_by_doc = self.pieces.groupBy("key", "start").agg(
            collect_list(piece).alias("pieces")
        )
        joined = with_columns_computed_once(
            self._with_rows(pieces_by_doc), words=_split_words()
        )
        pieces_with_text = transform(
            "pieces", lambda piece: piece.withField("text", _extract_piece_text(piece))
        )
        exploded = joined.select(
            "key.source", "key.doc_id", "start", inline(pieces_with_text)
        )
        sorted_pieces = sort_array(collect_list(struct("start", "doc_id", "text")))
        return exploded.groupBy("shard", "slot", "source").agg(
            F.sum("n_words").alias("n_words"),
            sorted_pieces["doc_id"].alias("doc_ids"),
            sorted_pieces["text"].alias("texts"),
        )

    def _with_rows(self, sampled: DataFrame) -> DataFrame:
        keyed_docs = self.docs.select(
            _join_key(), struct("*").alias("row")
        ).dropDuplicates(["key"])
        return keyed_docs.join(sampled, "key")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_factor: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    shard_blocks: int = 8192,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_factor`` times the corpus word count, weighted by ``source``.

    Each target is capped at ``max_epochs`` times the source size, so no word is sampled more often
    than that; the excess is redistributed to the other sources by weight. Targets are met to the
    nearest word. The plan depends on the rows and the seed, not on row order or partitioning.

    Null is treated as a regular source, and sources missing from ``weights`` get zero weight. Texts
    with no words are never sampled. Duplicate rows count as separate documents.
    """
    if total_factor < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError(
            "total_factor must not be negative, and the other sizes must be positive"
        )
    spark = docs.sparkSession
    word_count = (
        regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    )
    with temporary_table(docs.select(_join_key(), word_count)) as doc_sizes:
        sources = _plan_sources(doc_sizes, weights, total_factor, max_epochs)
        schema = "source_no bigint, name string, n_docs bigint, source_size bigint, target double"
        layout = materialize(
            _assign_word_offsets(
                doc_sizes, create_local_df(spark, sources, schema), seed
            ),
            "layout",
        )
    source_sizes = np.array([source_size for *_, source_size, _ in sources], np.int64)
    quotas = np.array([round(target) for *_, target in sources], np.int64)
    schedule = SamplingSchedule(source_sizes, quotas, block_words, shard_blocks, seed)

    def generate_slots(batches):
        return (
            schedule.slots(shard)
            for batch in batches
            for shard in batch["id"].to_pylist()
        )

    slots = spark.range(schedule.shards()).mapInArrow(generate_slots, SLOT_SCHEMA)
    return MixPlan(docs, layout, _pieces(layout, slots, block_words))


def _join_key() -> Column:
    return (
        document_join_key()
        .withField("source", col("source").cast("string"))
        .alias("key")
    )


def _split_words() -> Column:
    return regexp_extract_all(
        sanitize_text("row.text"), lit(_WORD_WITH_SPACE_PATTERN), 0
    )


def _extract_piece_text(piece: Column) -> Column:
    first_word = piece["first_word"].cast("int")
    n_words = piece["n_words"].cast("int")
    return array_join(F.slice("words", first_word + 1, n_words), "")


def _plan_sources(
    doc_sizes: DataFrame, weights: Weights, total_factor: float, max_epochs: int
) -> list[tuple]:
    """Return each source's index, name, document count, word count and target word count."""
    totals = doc_sizes.groupBy("key.source").agg(count("*"), F.sum("size"))
    source_stats = totals.limit(MAX_SOURCES + 1).collect()
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(
            f"A mix may have at most {MAX_SOURCES} sources; group them more coarsely"
        )
    source_stats.sort(key=lambda row: (row.source is None, row.source))
    names = [name for name, _, _ in source_stats]
    sizes = [size for _, _, size in source_stats]
    source_weights = (
        list(weights(names))
        if callable(weights)
        else [weights.get(n, 0) for n in names]
    )
    if len(source_weights) != len(names) or not all(
        0 <= weight < math.inf for weight in source_weights
    ):
        raise ValueError("Each source needs one finite weight that is not negative")
    caps = [max_epochs * size for size in sizes]
    targets = allocate_by_weight(total_factor * sum(sizes), source_weights, caps)
    return [
        (source_no, *row, target)
        for source_no, (row, target) in enumerate(zip(source_stats, targets))
    ]


def _assign_word_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add ``start``, the word offset of each document in its source's shuffled order.

    A source of n documents is hashed into sqrt(n) buckets. Prefix sums are computed within each
    bucket and across bucket totals, so no window partition has more than about sqrt(n) rows.
    """
    with_sources = doc_sizes.join(
        broadcast(sources), col("key.source").eqNullSafe(col("name"))
    )
    doc_hash = xxhash64(lit(seed), "key")
    bucketed = with_sources.withColumn("pile", pmod(doc_hash, ceil(sqrt("n_docs"))))

    def sum_preceding_words(
        partition_cols: list[str], order_cols: list[Column | str]
    ) -> Column:
        window = preceding_rows(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return coalesce(F.sum("size").over(window), lit(0))

    bucket_keys = ["source_no", "pile"]
    bucket_sizes = bucketed.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
    bucket_offsets = bucket_sizes.select(
        *bucket_keys, sum_preceding_words(["source_no"], ["pile"]).alias("pile_start")
    )
    doc_start = (
        col("pile_start") + sum_preceding_words(bucket_keys, [doc_hash, "key"])
    ).alias("start")
    joined = bucketed.join(bucket_offsets, bucket_keys)
    return joined.select("key", "size", "source_no", "source_size", "target", doc_start)


def _pieces(layout: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """Join slots to the documents overlapping their blocks and compute each overlap's word span."""
    doc_start = col("start")
    doc_end = col("start") + col("size")

    def get_block_index(word_offset: Column) -> Column:
        return call_function("div", word_offset, lit(block_words))

    blocks = explode(
        sequence(get_block_index(doc_start), get_block_index(doc_end - 1))
    ).alias("block")
    spans = layout.filter(col("size") > 0).select(
        "key", "source_no", "start", "size", blocks
    )
    block_start = col("block") * block_words
    overlap_start = greatest(doc_start, block_start)
    overlap_end = least(doc_end, block_start + col("block_size"))
    # Force a sort-merge join: Spark estimates one slot per shard and would broadcast the slots.
    joined = spans.join(slots.hint("merge"), ["source_no", "block"]).filter(
        overlap_start < overlap_end
    )
    return joined.withColumns(
        {
            "first_word": overlap_start - doc_start,
            "n_words": overlap_end - overlap_start,
        }
    )
