"""Read and write CSV files with a header line."""

import re
from collections import defaultdict
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from types import MappingProxyType
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.types import StructType

from martwright.session import create_isolated_session
from martwright.sources.filesystem import FileSystem

# Spark escapes quotes inside a field with a backslash; most other tools double the quote.
RFC_4180 = MappingProxyType({"escape": '"'})
# Also allows multiline records. Each file is then read by a single task, so use only if needed.
RFC_4180_MULTILINE = MappingProxyType({**RFC_4180, "multiLine": "true"})

_LOSSLESS_WRITE_OPTIONS = {
    **RFC_4180,
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Matches the header and captures the first unquoted line break, the file's record separator.
_HEADER_PATTERN = re.compile(r'(?:[^"\r\n]|"[^"]*")*(\r\n|\n|\r)')
_HEADER_BYTES, _HEADERS_AT_ONCE = 1 << 16, 32


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    wall_clock: bool = False,
    **options: str,
) -> DataFrame:
    """Read the CSV files at a path, which may be a file, a directory or a glob pattern.

    Without ``schema``, column names come from the header and types are inferred from all values,
    which costs an extra pass over the files. With ``wall_clock``, timestamps without a time zone
    are inferred as ``timestamp_ntz``, so that daylight saving transitions cannot shift them.
    ``options`` are passed to Spark's CSV reader. With ``multiLine``, line breaks inside fields are
    preserved, whether a file's records end in LF or CRLF.
    """
    options = {"header": "true", "inferschema": "true"} | {
        k.lower(): v for k, v in options.items()
    }
    if schema is None and wall_clock:
        ntz_session = create_isolated_session(
            spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}
        )
        schema = ntz_session.read.options(**options).csv(path).schema

    def read_files(paths: str | list[str], **extra_options: str | None) -> DataFrame:
        nonempty_options = {
            name: value for name, value in extra_options.items() if value
        }
        return (
            spark.read.options(**nonempty_options).options(**options).csv(paths, schema)
        )

    if str(options.get("multiline")).lower() != "true" or "linesep" in options:
        return read_files(path)
    # If Spark auto-detects the line separator, it also normalizes it to LF inside fields.
    paths_by_sep = _group_files_by_line_ending(spark, path, options)
    if len(paths_by_sep) < 2:
        return read_files(path, linesep=next(iter(paths_by_sep), None))
    schema = read_files(path).schema
    base_dir = path if FileSystem(spark, path).exists(path) else None
    dfs = (
        read_files(paths, linesep=sep, basepath=base_dir)
        for sep, paths in paths_by_sep.items()
    )
    return reduce(lambda left, right: left.union(right), dfs)


class InferredTypes:
    """Cache of inferred CSV schemas, so that a retry can skip schema inference.

    Every read lists the files again. A cached schema is invalidated if a file is added or removed,
    if a file's size or modification time changes, or if the session config changes.
    """

    def __init__(self) -> None:
        self._known: dict[tuple, tuple[tuple, StructType]] = {}

    def read_csv(
        self,
        spark: SparkSession,
        path: str,
        *,
        wall_clock: bool = False,
        **options: str,
    ) -> DataFrame:
        """Call :func:`read_csv` with the cached schema, inferring it if missing or stale."""
        cache_key = (path, wall_clock, frozenset(options.items()))
        if cache_key in self._known:
            cached_fingerprint, schema = self._known[cache_key]
            df = read_csv(spark, path, schema, wall_clock=wall_clock, **options)
            # Compare after the read has listed the files, so a file added in between is detected.
            if _fingerprint_source(spark, path, options) == cached_fingerprint:
                return df
        fingerprint = _fingerprint_source(spark, path, options)
        df = read_csv(spark, path, wall_clock=wall_clock, **options)
        self._known[cache_key] = fingerprint, df.schema
        return df

    def last_seen(
        self, path: str, *, wall_clock: bool = False, **options: str
    ) -> tuple:
        """Return the file and config fingerprint from the latest matching :meth:`read_csv` call."""
        return self._known[path, wall_clock, frozenset(options.items())][0]


def write_csv(df: DataFrame, output_dir: str, **options: str) -> None:
    """Write RFC 4180 files to a new directory, preserving whitespace and microseconds."""
    df.write.options(**_LOSSLESS_WRITE_OPTIONS).options(**options).csv(output_dir)


def _fingerprint_source(
    spark: SparkSession, path: str, options: Mapping[str, str]
) -> tuple:
    """Return the file count, a digest of file paths, sizes and mtimes, and the session config."""
    files = spark.read.options(**options).format("binaryFile").load(path)
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    digests = files.select(xxhash64(*metadata_cols).alias("digest"))
    return *digests.agg(count("*"), bit_xor("digest")).first(), spark.conf.getAll


def _group_files_by_line_ending(
    spark: SparkSession, path: str, options: Mapping[str, str]
) -> dict[str | None, list[str]]:
    """Return the files at ``path`` as glob-escaped paths, grouped by their header's line ending."""
    uris = spark.read.options(**options).format("binaryFile").load(path).inputFiles()
    file_paths = [unquote(uri) for uri in uris]
    fs = FileSystem(spark, path)
    encoding = options.get("encoding") or options.get("charset") or "utf-8"

    def detect_line_ending(file_path: str) -> str | None:
        header = _HEADER_PATTERN.match(
            fs.first_bytes(file_path, _HEADER_BYTES).decode(encoding, "replace")
        )
        return header and header.group(1)

    paths_by_sep = defaultdict(list)
    with ThreadPoolExecutor(_HEADERS_AT_ONCE) as pool:
        for file_path, sep in zip(file_paths, pool.map(detect_line_ending, file_paths)):
            paths_by_sep[sep].append(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file_path))
    return paths_by_sep
