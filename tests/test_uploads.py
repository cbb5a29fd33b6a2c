"""Test upload validation on real files, using Spark's CSV reader as the reference."""

import gzip

from martwright import RFC_4180, read_csv
from martwright.session import session_settings
from martwright.uploads.headers import column_names
from martwright.uploads.index import index_files
from martwright.uploads.inference import infer_types
from tests.support import rows


def test_line_numbers_are_consecutive_across_file_splits(
    spark, tmp_path, many_partitions
):
    long_file_lines = [
        f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 3000)
    ]
    (tmp_path / "a b+c").mkdir()
    (tmp_path / "a b+c" / "long.csv").write_bytes("\r\n".join(long_file_lines).encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"x\ny\n"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        files_df, lines_df = index_files(spark, str(tmp_path))
    assert rows(files_df.select("file_id", "src_folder", "file_name")) == [
        (1, f"file:{tmp_path}/a b+c", "long.csv"),
        (2, f"file:{tmp_path}", "packed.csv.gz"),
    ]
    expected = [
        (1, line_no, text) for line_no, text in enumerate(long_file_lines, start=1)
    ]
    assert rows(lines_df) == [*expected, (2, 1, "x"), (2, 2, "y")]


def test_inferred_schema_matches_read_csv(spark, tmp_path):
    (tmp_path / "upload.csv").write_text(
        'a,A,,"b, c",wide,huge,flag,day,moment,nothing\n'
        f'007,1.5,x,"1,5",{2**31},{2**63},true,2020-02-29,2020-02-29,\n'
        '-2147483648,NaN,1,2,1,1,FALSE,2021-01-01,2020-01-02 03:04:05,""\n'
    )
    _, lines_df = index_files(spark, str(tmp_path))
    columns_df = column_names(lines_df).join(
        infer_types(lines_df), ["file_id", "col_no"]
    )
    expected_dtypes = read_csv(spark, str(tmp_path), **RFC_4180).dtypes
    assert rows(columns_df.select("col_no", "col_name", "data_type")) == [
        (col_no, name, data_type.partition("(")[0])
        for col_no, (name, data_type) in enumerate(expected_dtypes, start=1)
    ]
