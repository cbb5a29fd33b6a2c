"""Byte-level BPE vocabularies for encoding pre-tokens to ids and decoding ids to bytes."""

import base64
import os
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession

from martwright.llm.texts import to_list_array

ID_BYTES = 4

_REMEMBERED_PIECES = 1 << 18
_REMEMBERED_LENGTH = 64


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """BPE ranks from a ``.tiktoken`` file, read once and broadcast so executors need no copy."""

    def __init__(self, spark: SparkSession, path: str | Path) -> None:
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        # The pattern matches the entire pre-token, so tiktoken only applies the BPE merges.
        encoding = tiktoken.Encoding(
            Path(path).stem,
            pat_str=r"[\s\S]+",
            mergeable_ranks=ranks,
            special_tokens={},
        )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._merger = spark.sparkContext.broadcast(encoding)
        self._tokens = spark.sparkContext.broadcast(
            pa.array(
                [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
                pa.binary(),
            )
        )

    def piece_ids(self) -> "PieceIds":
        """Create a cache of pre-token encodings for use in executor tasks."""
        return PieceIds(self)

    def encode_piece(self, piece: str) -> list[int]:
        """Encode one pre-token by applying BPE merges in rank order."""
        return self._merger.value.encode_ordinary(piece)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to raw bytes, treating a null list as empty."""
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        return pc.binary_join(
            to_list_array(self._tokens.value.take(ids.flatten()), lengths), b""
        )


class PieceIds(dict):
    """Bounded cache mapping pre-tokens to token ids packed as little-endian 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self._vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        ids = self._vocabulary.encode_piece(piece)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= _REMEMBERED_PIECES:
            self.clear()
        if len(piece) <= _REMEMBERED_LENGTH:
            self[piece] = packed
        return packed

    def of_all(self, pieces: list[str]) -> bytes:
        """Return the concatenated, packed token ids of a sequence of pre-tokens."""
        return b"".join(map(self.__getitem__, pieces))
