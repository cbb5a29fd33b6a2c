import gzip
from datetime import datetime

import pytest

from martwright import RFC_4180, RFC_4180_MULTILINE, read_csv, replace_table, write_csv
from martwright.sources.csv_lines import parse_lines
from martwright.sources.local_rows import create_local_df
from tests.made_up import EDGE_CASE_STRINGS, DST_GAP_TIMESTAMP
from tests.support import rows


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read_csv(*contents, **options):
        for index, text in enumerate(contents):
            (tmp_path / f"{index}.csv").write_bytes(text.encode())
        return read_csv(spark, str(tmp_path), **options)

    return write_and_read_csv


def test_infers_narrowest_type_per_column(read):
    df = read(
        "a,b,c,d,e,f,g,h,i\n"
        f"007,3000000000,{'9' * 20},1.5,true,2020-01-02,2020-01-02 03:04:05,1,\n"
        '1,1,1,NaN,FALSE,2020-01-03,2020-01-02 03:04:06,x,""\n'
    )
    assert [data_type for _, data_type in df.dtypes] == (
        "int bigint decimal(20,0) double boolean date timestamp string string".split()
    )
    assert rows(df.select("a", "i")) == [(1, None), (7, None)]


def test_large_value_in_any_file_widens_column_type(read):
    assert read("id\n1\n", "id\n3000000000\n", "id\n").dtypes == [("id", "bigint")]


def test_renames_blank_and_duplicate_headers(read):
    assert read("a,a,,B c\n").columns == ["a0", "a1", "_c2", "B c"]


def test_ragged_rows_are_padded_or_truncated(read):
    assert rows(read("a,b\n1\n1,2,3\n")) == [(1, None), (1, 2)]


def test_explicit_schema_preserves_leading_zeros(read):
    assert rows(read("code\n007\n", schema="code string")) == [("007",)]


def test_forwards_reader_options(read):
    assert rows(read('a;b\n1;"x ""y""; z"\n', sep=";", **RFC_4180)) == [(1, 'x "y"; z')]


def test_wall_clock_preserves_timestamps_in_dst_gap(spark, read):
    assert rows(read(f"at\n{DST_GAP_TIMESTAMP}\n", wall_clock=True)) == [
        (DST_GAP_TIMESTAMP,)
    ]
    assert spark.conf.get("spark.sql.timestampType") == "TIMESTAMP_LTZ"


def test_round_trip_is_lossless_except_empty_strings_become_null(spark, tmp_path):
    records = [
        (n, text, DST_GAP_TIMESTAMP, text) for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = create_local_df(
        spark, records, "n int, inner string, at timestamp_ntz, last string"
    )
    write_csv(df, str(tmp_path / "out"))
    actual = read_csv(spark, str(tmp_path / "out"), df.schema, **RFC_4180_MULTILINE)
    assert rows(actual) == [
        (n, text or None, ts, text or None) for n, text, ts, _ in records
    ]


@pytest.mark.parametrize("endings", [["\n"], ["\r\n"], ["\r\n", "\n", "\r"]], ids=repr)
def test_preserves_embedded_newlines_for_any_line_ending(read, table, endings):
    texts = ["a\r\nb", "a\nb", "a\rb", "\r\n\r\n", "end\r"]
    records = [
        "id,text",
        *(f'{n},"{text}"' for n, text in enumerate(texts)),
        "5,plain",
        "",
    ]
    published = replace_table(
        read(*(e.join(records) for e in endings), **RFC_4180_MULTILINE), table
    )
    assert rows(published) == sorted(list(enumerate([*texts, "plain"])) * len(endings))


def test_detects_line_endings_in_gzip_file_with_special_characters_in_name(
    spark, tmp_path
):
    (tmp_path / "100% [new].csv.gz").write_bytes(gzip.compress(b'text\r\n"a\r\nb"\r\n'))
    (tmp_path / "old.csv").write_bytes(b'text\n"c\r\nd"\n')
    actual = read_csv(spark, str(tmp_path), "text string", **RFC_4180_MULTILINE)
    assert rows(actual) == [("a\r\nb",), ("c\r\nd",)]


def test_parse_lines_casts_scalar_types_and_rejects_arrays(spark):
    texts = [
        "header",
        "TRUE,2024-02-29,2024-01-01T10:00:00.5,1.25,127",
        "yes,2024,10:00,1e9,128",
    ]
    lines = create_local_df(
        spark, enumerate(texts, start=1), "line_no bigint, line_text string"
    )
    parsed = parse_lines(
        lines, "a boolean, b date, c timestamp_ntz, d decimal(4,2), e tinyint"
    )
    timestamp = datetime(2024, 1, 1, 10, 0, 0, 500_000)
    assert rows(parsed) == [
        (None,) * 5,
        (True, datetime(2024, 2, 29).date(), timestamp, 1.25, 127),
    ]
    with pytest.raises(ValueError, match="array<int>"):
        parse_lines(lines, "a array<int>")
