"""File content comparison: duplicate detection and diffs between consecutive versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    explode,
    least,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from martwright.operators.joins import join_group_aggregates
from martwright.operators.running import RunningAggregate, with_running_aggregates
from martwright.sources.csv_lines import get_data_lines
from martwright.uploads.succession import ARRIVAL_ORDER, with_previous_file
from martwright.workspace import checkpoint

# Digests are XORed in words of 15 hexadecimal digits, the most that always fit in a ``bigint``.
_HEX_DIGITS_PER_WORD = 15
_DIGEST_WORDS = 4


def find_duplicate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Find files with the same lines, in the same order, as an earlier file in their folder.

    Each result includes ``original_file_id``, the earliest matching file, and ``line_count``.
    A cheap order-independent checksum rules out most files without shuffling any lines. The rest
    are compared by 240 bits of SHA-256 over each line and its position. No file is ever collected
    in one place, and duplicates are matched only to their original, not to each other.
    """
    checksums = lines.groupBy("file_id").agg(
        count("*").alias("line_count"), bit_xor(xxhash64("line_text")).alias("checksum")
    )
    with_checksums = checkpoint(
        files.select("src_folder", *ARRIVAL_ORDER).join(checksums, "file_id")
    )
    match_keys = ["src_folder", "line_count", "checksum"]
    candidates = join_group_aggregates(
        with_checksums, match_keys, files_alike=count("*")
    ).filter("files_alike > 1")
    digests = _compute_file_digests(lines.join(candidates, "file_id", "left_semi"))
    with_digests = checkpoint(with_checksums.join(digests, "file_id"))
    earliest_file_id = F.min(struct(*ARRIVAL_ORDER))["file_id"]
    return (
        join_group_aggregates(
            with_digests, [*match_keys, "digest"], original_file_id=earliest_file_id
        )
        .filter(col("file_id") != col("original_file_id"))
        .select("file_id", "src_folder", "original_file_id", "line_count")
    )


def _compute_file_digests(lines: DataFrame) -> DataFrame:
    """Compute an order-sensitive ``digest`` of each file's lines.

    Uses consecutive positions rather than line numbers, which may have gaps.
    """
    position = RunningAggregate("sum", lit(1), "before")
    line_hashes = lines.select(
        "file_id", "line_no", unhex(sha2("line_text", 256)).alias("line")
    )
    with_positions = with_running_aggregates(
        line_hashes, ["file_id"], ["line_no"], position=position
    )
    sha = sha2(concat_ws(":", "position", F.hex("line")), 256)
    words = (bit_xor(_word(col("sha"), index)) for index in range(_DIGEST_WORDS))
    hashed = with_positions.select("file_id", sha.alias("sha"))
    return hashed.groupBy("file_id").agg(array(*words).alias("digest"))


def _word(digest: Column, index: int) -> Column:
    digits = substring(digest, index * _HEX_DIGITS_PER_WORD + 1, _HEX_DIGITS_PER_WORD)
    return conv(digits, 16, 10).cast("bigint")


def diff_versions(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each file's kept, added and removed data lines against its folder's previous file.

    Lines are compared by their full text, counting duplicates. Each line is joined to the two
    version pairs it belongs to, and a single aggregation counts its occurrences on both sides.
    """
    version_pairs = checkpoint(
        with_previous_file(files.select("src_folder", *ARRIVAL_ORDER)).select(
            "file_id", col("previous.file_id").alias("previous_file_id")
        )
    )
    pair_members = version_pairs.select(
        col("file_id").alias("newer_id"),
        explode(array("file_id", "previous_file_id")).alias("file_id"),
    )
    is_newer_file = col("file_id") == col("newer_id")
    line_counts = (
        get_data_lines(lines)
        .join(pair_members, "file_id")
        .groupBy("newer_id", "line_text")
        .agg(
            count_if(is_newer_file).alias("now"),
            count_if(~is_newer_file).alias("before"),
        )
    )
    unchanged_count = least("now", "before")
    totals = line_counts.groupBy(col("newer_id").alias("file_id")).agg(
        F.sum(unchanged_count).alias("kept_rows"),
        F.sum(col("now") - unchanged_count).alias("added_rows"),
        F.sum(col("before") - unchanged_count).alias("removed_rows"),
    )
    return version_pairs.join(totals, "file_id", "left").fillna(0)
