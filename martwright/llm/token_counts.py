"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document has two segment trees, one for character counts and one for token counts. A leaf
covers a few consecutive pre-tokens, an internal node holds the sum of its children, and the root,
at index 1, holds the document total. An edit locates the affected leaves by character offset,
re-encodes only those leaves, and updates their ancestors. The trees are plain array columns, to be
stored alongside the text.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from martwright.llm.pre_tokens import LOOKAHEAD, pre_token
from martwright.llm.texts import (
    SLICE_BYTES,
    SLICE_ROWS,
    map_texts,
    to_struct_array,
    sanitize_text,
    with_struct_fields,
)
from martwright.llm.vocabulary import ID_BYTES, PieceIds, Vocabulary
from martwright.operators.joins import split_by_candidate_keys

LEAF_PIECES = 32

_COUNTS_SCHEMA = (
    "n_tokens bigint, added_tokens bigint, encoded_chars bigint, "
    "char_tree array<int>, token_tree array<int>"
)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens`` and the segment trees ``char_tree`` and ``token_tree``.

    ``added_tokens`` is the change in token count and ``encoded_chars`` is the number of characters
    encoded by the call; here both cover the whole document. Empty or null text has zero tokens.
    """
    piece_ids = vocabulary.piece_ids()

    def count_batch(texts: pa.Array) -> pa.Array:
        return to_struct_array(
            **_build_count_arrays(
                [CountedText.of(text, piece_ids) for text in texts.to_pylist()]
            )
        )

    return with_struct_fields(docs, map_texts("text", count_batch, _COUNTS_SCHEMA))


def apply_edits(
    counted_docs: DataFrame, edits: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return ``doc_id`` and the updated ``text``, counts and trees of each edited document.

    ``edits`` has ``doc_id``, ``edit_no``, ``start``, ``n_deleted`` and ``inserted``. A document's
    edits are applied in ``edit_no`` order (nulls first, ties broken by the other columns), each to
    the result of the previous one. Offsets are zero-based code point indices, clamped to the text;
    nulls are treated as 0 or an empty string. An edit applies to every row with a matching id, and
    is ignored if its id is null or unmatched.

    Unedited documents keep their stored counts, and most are filtered out before the shuffle. Edits
    are streamed in sorted order, so there is no limit on the number per document.
    """
    piece_ids = vocabulary.piece_ids()

    def edit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for doc_id, document in _iter_edited_documents(_rows(batches), piece_ids):
            buffer.append((doc_id, document))
            buffered_chars += len(document.text)
            if buffered_chars >= 8 * SLICE_BYTES or len(buffer) >= SLICE_ROWS:
                yield _to_record_batch(buffer)
                buffer, buffered_chars = [], 0
        if buffer:
            yield _to_record_batch(buffer)

    doc_id = col("doc_id").cast("bigint")
    documents = counted_docs.select(
        doc_id, sanitize_text().alias("text"), "char_tree", "token_tree"
    )
    normalized_edits = edits.filter(doc_id.isNotNull()).select(
        doc_id,
        sanitize_text("inserted").alias("text"),
        coalesce(col("start").cast("bigint"), lit(0)).alias("start"),
        coalesce(col("n_deleted").cast("bigint"), lit(0)).alias("n_deleted"),
        "edit_no",
    )
    candidates, _ = split_by_candidate_keys(
        documents.filter(doc_id.isNotNull()), normalized_edits, "doc_id"
    )
    # Document rows have a null edit_no and start, so they sort before all of their edits.
    combined = candidates.unionByName(
        normalized_edits, allowMissingColumns=True
    ).repartition("doc_id")
    ordered = combined.sortWithinPartitions(
        "doc_id", "edit_no", "start", "n_deleted", "text"
    )
    schema = f"doc_id bigint, text string, {_COUNTS_SCHEMA}"
    return ordered.drop("edit_no").mapInArrow(edit_partition, schema)


class CountedText:
    """A text and its segment trees. Leaves fill the second half of each array, zero-padded."""

    def __init__(
        self, text: str, chars: list[int], tokens: list[int], piece_ids: PieceIds
    ) -> None:
        self.text = text
        self.chars = chars
        self.tokens = tokens
        self.earlier_tokens = tokens[1]
        self.encoded_chars = 0
        self._piece_ids = piece_ids

    @classmethod
    def of(cls, text: str, piece_ids: PieceIds) -> "CountedText":
        """Encode the full text and build its segment trees."""
        document = cls(text, [0, 0], [0, 0], piece_ids)
        document._rebuild(range(1, 2), pre_token().findall(text))
        return document

    def edit(self, start: int, n_deleted: int, inserted: str) -> None:
        """Replace ``n_deleted`` characters at offset ``start`` with ``inserted``."""
        start = min(max(start, 0), len(self.text))
        stop = min(start + max(n_deleted, 0), len(self.text))
        first_leaf, region_start = self._leaf_at(max(start - LOOKAHEAD, 0))
        last_leaf, last_leaf_start = self._leaf_at(stop)
        self.text = self.text[:start] + inserted + self.text[stop:]
        region_end = (
            last_leaf_start + self.chars[last_leaf] + len(inserted) - (stop - start)
        )
        # Extend the region until a pre-token ends on an old leaf boundary. Later leaves stay valid.
        pieces = []
        for match in pre_token().finditer(self.text, region_start):
            if match.start() == region_end:
                break
            pieces.append(match.group())
            while region_end < match.end():
                last_leaf += 1
                region_end += self.chars[last_leaf]
        leaves = range(first_leaf, last_leaf + 1)
        if len(pieces) <= 4 * LEAF_PIECES * len(leaves):
            self._refill(leaves, pieces)
        else:
            self._rebuild(leaves, pieces)

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the index and start of the leaf containing ``offset``, or the last used leaf."""
        node, start = 1, 0
        while (left := 2 * node) < len(self.chars):
            if offset < start + self.chars[left] or not self.chars[left + 1]:
                node = left
            else:
                node, start = left + 1, start + self.chars[left]
        return node, start

    def _refill(self, leaves: range, pieces: list[str]) -> None:
        """Distribute the pre-tokens across existing leaves and update their ancestors' sums."""
        for tree, values in zip(
            (self.chars, self.tokens), self._measure(pieces, len(leaves))
        ):
            low, high = leaves[0], leaves[-1]
            tree[low : high + 1] = values
            while low > 1:
                low, high = low // 2, high // 2
                for node in range(low, high + 1):
                    tree[node] = tree[2 * node] + tree[2 * node + 1]

    def _rebuild(self, leaves: range, pieces: list[str]) -> None:
        """Rebuild the trees with enough leaves for ``pieces``, reusing the other leaves' counts."""
        leaf_counts = self._measure(pieces, max(-(-len(pieces) // LEAF_PIECES), 1))
        for tree, values in zip((self.chars, self.tokens), leaf_counts):
            leaf_values = (
                tree[len(tree) // 2 : leaves.start] + values + tree[leaves.stop :]
            )
            tree[:] = _build_segment_tree([value for value in leaf_values if value])

    def _measure(
        self, pieces: list[str], num_leaves: int
    ) -> tuple[list[int], list[int]]:
        """Split the pre-tokens evenly and return the character and token counts per leaf."""
        boundaries = [
            len(pieces) * leaf // num_leaves for leaf in range(num_leaves + 1)
        ]
        chunks = [pieces[a:b] for a, b in pairwise(boundaries)]
        chars = [sum(map(len, chunk)) for chunk in chunks]
        self.encoded_chars += sum(chars)
        return chars, [
            len(self._piece_ids.of_all(chunk)) // ID_BYTES for chunk in chunks
        ]


def _build_segment_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    def convert_column(column: pa.Array) -> list:
        is_tree = pa.types.is_list(column.type)
        return column.to_numpy(zero_copy_only=False) if is_tree else column.to_pylist()

    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield from zip(*map(convert_column, batch.slice(start, SLICE_ROWS).columns))


def _iter_edited_documents(
    rows: Iterator[tuple], piece_ids: PieceIds
) -> Iterator[tuple[int, CountedText]]:
    """Yield edited documents from a sorted stream in which each document precedes its edits."""
    for doc_id, doc_rows in groupby(rows, key=itemgetter(0)):
        documents, has_edits = [], False
        for _, text, chars, tokens, start, n_deleted in doc_rows:
            if start is None:
                documents.append(
                    CountedText(text, chars.tolist(), tokens.tolist(), piece_ids)
                )
            else:
                has_edits = True
                for document in documents:
                    document.edit(start, n_deleted, text)
        if has_edits:
            yield from ((doc_id, document) for document in documents)


def _build_count_arrays(documents: list[CountedText]) -> dict[str, pa.Array]:
    return {
        "n_tokens": pa.array([d.tokens[1] for d in documents], pa.int64()),
        "added_tokens": pa.array(
            [d.tokens[1] - d.earlier_tokens for d in documents], pa.int64()
        ),
        "encoded_chars": pa.array([d.encoded_chars for d in documents], pa.int64()),
        "char_tree": pa.array([d.chars for d in documents], pa.list_(pa.int32())),
        "token_tree": pa.array([d.tokens for d in documents], pa.list_(pa.int32())),
    }


def _to_record_batch(edited_docs: list[tuple[int, CountedText]]) -> pa.RecordBatch:
    ids, documents = zip(*edited_docs)
    texts = pa.array([document.text for document in documents], pa.string())
    columns = {"doc_id": pa.array(ids, pa.int64()), "text": texts}
    return pa.record_batch(columns | _build_count_arrays(documents))
