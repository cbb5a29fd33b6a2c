"""Generate a small test data directory covering edge cases. All data is synthetic."""

import math
import random
import unicodedata
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.sources.datasets import (
    CITY_TEMPS_SCHEMA,
    TEMP_FEED_SCHEMA,
    TEMP_LINES_SCHEMA,
)

NAN, INF = math.nan, math.inf
LARGE_ID = 2**62
# This local time does not exist in the test time zone because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 123456)
HEADER = "CityId,Region,Country,State,City,Month,Day,Year,AvgTemperature"
EDGE_CASE_STRINGS = [
    *["", " ", " padded ", "a,b", '"', 'say "hi", then', "back\\slash\\", '\\"'],
    *["two\nlines", "cr\r\nlf\r", "\n\n", "#hash", "\ttab", "nul\x00"],
    *["Zhe\u0301", "東京", "null", "x" * 40_000, None],
]
_JSON_TEXT = ['{"k":\n-7}', '{"k": 1, "k": "2"}', '{"k": 1.0}']

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SCHEMAS = {
    "city_temps": CITY_TEMPS_SCHEMA,
    "temp_feed": TEMP_FEED_SCHEMA,
    "temp_lines": TEMP_LINES_SCHEMA,
    "cities": "city_id bigint, city string, state_name string, country string, latitude double, "
    "longitude double, elevation_m int, population bigint, site_notes string",
    "countries": "country string, country_code string, world_region string",
    "upload_files": "file_id bigint, src_folder string, file_name string, "
    "arrived_at timestamp_ntz, declared_rows bigint",
    "upload_lines": "file_id bigint, line_no bigint, line_text string",
    "publish_runs": "run_id bigint, submitted_at timestamp_ntz, launcher string, src string, "
    "bucket_name string, datamart_folder string, db_name string, tbl_name string, "
    "select_text string, exit_code int",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
    "o_orderdate timestamp_ntz, o_orderpriority string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
    "value double, props string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def write_rows(path: Path, schema: str, rows: list[tuple]) -> None:
    """Write row tuples to a single Parquet file."""
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    records = [
        dict(zip((name for name, _ in fields), row, strict=True)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(fields)), path)


def write_data(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all datasets to ``data_dir``, using empty tables for those not provided."""
    for name, schema in SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def write_edge_case_data(data_dir: Path, seed: int = 7) -> None:
    """Write the edge-case datasets to ``data_dir``."""
    rng = random.Random(seed)
    cities = _generate_cities(rng)
    files, lines = _generate_uploads(rng)
    write_data(
        data_dir,
        cities=cities,
        countries=[
            ("Nordé", "XN", "North"),
            ("Isles, The", None, None),
            ("Sud", "XS", "unknown"),
        ],
        city_temps=_generate_city_temps(cities, rng),
        temp_feed=generate_feed_messages(rng),
        temp_lines=generate_export_lines(),
        upload_files=files,
        upload_lines=lines,
        publish_runs=_generate_runs(rng),
        orders=[
            (
                LARGE_ID + n,
                n or None,
                text,
                [0.1 + 0.2, 1e-7, 1e22, None][n % 4],
                order_date,
                text,
            )
            for n, text in enumerate(EDGE_CASE_STRINGS)
            for order_date in [[DST_GAP_TIMESTAMP, datetime(1899, 12, 31), None][n % 3]]
        ],
        events=[
            (n // 2, DST_GAP_TIMESTAMP if n % 3 else None, None, "", NAN, text)
            for n, text in enumerate(EDGE_CASE_STRINGS + _JSON_TEXT)
        ],
        documents=[(n, text, "", text, -1) for n, text in enumerate(EDGE_CASE_STRINGS)],
    )


def _generate_cities(rng: random.Random) -> list[tuple]:
    coordinates = [
        *[(48.0, 11.0)] * 5,
        *[(48.2, 11.1), (48.4, 11.3), (48.8, 11.3), (49.2, 11.3)],
        *[(-17.0, 179.9), (-17.1, -179.9), (-17.2, 180.0), (-17.2, -180.0)],
        *[(90.0, 0.0), (90.0, 135.0), (89.9, -60.0), (-90.0, 20.0)],
        *[(0.0, -0.0), (-0.0, 0.0), (-0.1, -0.1), (35.0, 139.0)],
        *[
            (999.0, 11.0),
            (48.0, 181.0),
            (None, 11.0),
            (NAN, NAN),
            (10.0, 10.0),
            (10.0, 10.0),
        ],
    ]
    city_ids = [LARGE_ID, -5, *range(len(coordinates) - 2)]
    countries = ["Nordé", "Nordé", "Isles, The", "Sud", "Unlisted", None]
    return [
        (
            city_id,
            None if n == 4 else f"Zhé {n}",
            None,
            countries[n % len(countries)],
            *lat_lon,
            None,
            rng.choice([0, None, -3, 10, 5_000, 9_000_000, 9_000_000]),
            EDGE_CASE_STRINGS[n % len(EDGE_CASE_STRINGS)],
        )
        for n, (city_id, lat_lon) in enumerate(zip(city_ids, coordinates))
    ]


def _generate_city_temps(cities: list[tuple], rng: random.Random) -> list[tuple]:
    anomalies = [0.0]
    while len(anomalies) < 1400:
        anomalies.append(0.7 * anomalies[-1] + rng.gauss(0, 5))
    rows = []
    for n, (city_id, name, _, country, *_) in enumerate(cities[:-2]):
        day = rng.choice([0, 0, 100, 500])
        end_day = min(day + rng.choice([3, 45, 400, 1400, 1400, 1400]), len(anomalies))
        while day < end_day:
            base_temp = (
                45 - 18 * math.cos(day / 58.1) + anomalies[day] + rng.gauss(n % 3, 1)
            )
            value = (
                50.1
                if n == 3
                else round(base_temp + rng.choice([0] * 60 + [45, -45]), n % 2)
            )
            for _ in range(rng.choice([1] * 150 + [4, 5, 7])):
                obs_date = date(2019, 12, 1) + timedelta(day)
                rows.append(
                    (city_id, "R", country, None, name, *_split_date(obs_date), value)
                )
                day += 1
            day += rng.choice([0] * 90 + [1, 7, 8, 35])
    corrupted_rows = []
    for row in rng.sample(rows, 900):
        column_index, values = rng.choice(
            [
                (0, [None, 777]),
                (1, [None, "R "]),
                (
                    2,
                    [
                        None,
                        "",
                        " NORDÉ ",
                        unicodedata.normalize("NFD", "Nordé"),
                        "Nordé\t",
                    ],
                ),
                (3, EDGE_CASE_STRINGS[:-2]),
                (4, [None, str(row[4]).upper(), "Elsewhere"]),
                (5, [None, 0, 2, 13, 2**31 - 1]),
                (6, [None, 0, 29, 31, -(2**31)]),
                (7, [None, 202, 1899, 1900, 2100, 2101]),
                (
                    8,
                    [
                        None,
                        NAN,
                        INF,
                        -INF,
                        -99.0,
                        -99.5,
                        0.0,
                        -0.0,
                        1e9,
                        0.25,
                        -0.35,
                        31.99,
                    ],
                ),
            ]
        )
        corrupted_rows.append(
            (*row[:column_index], rng.choice(values), *row[column_index + 1 :])
        )
    leap_days = [
        (0, "R", "Sud", None, "Zhé 2", 2, 29, year, 5.0) for year in (1900, 2000, 2100)
    ]
    boundary_rows = [
        (777, None, None, None, None, 7, 1 + n, 1999, value)
        for n, value in enumerate(
            [15.2, 45.2, 15.2, 45.3, 15.2, 0.0, -0.0, 0.0, -0.0, 0.0]
        )
    ]
    rows += [
        *corrupted_rows,
        *leap_days,
        *boundary_rows,
        *[(None,) * 9] * 2,
        *[rows[0]] * (len(rows) // 2),
    ]
    rng.shuffle(rows)
    return rows


def _split_date(obs_date: date) -> tuple[int, int, int]:
    return obs_date.month, obs_date.day, obs_date.year


def generate_feed_messages(rng: random.Random) -> list[tuple]:
    """Generate messages with ties, retractions, duplicates and gaps at the 48-hour boundary."""
    obs_dates = [
        None,
        date(1500, 2, 3),
        date(2020, 1, 5),
        date(2020, 1, 6),
        date(2024, 3, 9),
    ]
    microsecond = timedelta(microseconds=1)
    hour = timedelta(hours=1)
    messages = []
    for message_id in range(260):
        sent_at = (
            DST_GAP_TIMESTAMP
            + rng.randrange(-20, 20) * 48 * hour
            + rng.randrange(2) * microsecond
        )
        messages.append(
            (
                message_id,
                rng.choice([None, LARGE_ID, LARGE_ID, LARGE_ID, 888, *range(9)]),
                rng.choice(obs_dates),
                rng.choice([None, NAN, INF, -99.0, *[rng.randrange(-20, 20) / 2] * 16]),
                rng.choice([None, False, False, False, False, True]),
                sent_at,
                sent_at
                + rng.choice(
                    [-hour, microsecond, hour, hour + microsecond, 300 * hour]
                ),
            )
        )
    month_emptying_retraction = (
        999,
        0,
        date(2000, 2, 29),
        5.0,
        True,
        DST_GAP_TIMESTAMP,
        DST_GAP_TIMESTAMP,
    )
    messages += [
        month_emptying_retraction,
        *rng.sample(messages, 40),
        *[messages[1]] * 100,
    ]
    rng.shuffle(messages)
    return messages


def generate_export_lines() -> list[tuple]:
    """Generate raw CSV lines, most of them deliberately malformed."""
    values = [
        "1.5",
        "-99",
        "-99.0",
        "-9.9e1",
        "",
        '""',
        "NaN",
        "nan",
        "5.25E1",
        "+7",
        "007",
    ]
    values += [
        ".5",
        "5.",
        "1e",
        " 1",
        "1 ",
        "1d",
        '"41,5"',
        "Infinity",
        "1e999",
        "0x10",
        "٣",
    ]
    values += ["1\n", '"2"', '"2', '2"']
    city_ids = ["", "+1", "-0", "1.0", " 1", str(2**63 - 1), str(2**63), "0" * 30 + "4"]
    city_ids += ["CityId", '"CityId"']
    dates = ["2,29,2024", "2,29,2100", "13,1,2024", "+01,002,02024", "1,1,1899"]
    dates += [f"1,{2**32 + 1},2024", ",,"]
    names = [
        '"a ""b"", c"',
        '"a"b',
        'a"b',
        '""""',
        '"' + 'x"",' * 30_000 + '"',
        " padded ",
        "\\",
    ]
    lines = [
        *(f"1,R,C,,Town,1,2,2024,{value}" for value in values),
        *(f"{city_id},R,C,,Town,1,2,2024,3" for city_id in city_ids),
        *(f"1,R,C,,Town,{date_fields},3" for date_fields in dates),
        *(f"1,R,C,,{name},1,2,2024,3" for name in names),
        *[
            "",
            "   ",
            "\t",
            HEADER,
            "1",
            ",,,,,,,,",
            "1,R,C,,Town,1,2,2024,3,",
            '1,R,"cut, off',
        ],
    ]
    rows_with_header = [
        (1, line_no, text) for line_no, text in enumerate([HEADER, *lines], start=1)
    ]
    return rows_with_header + [
        (2, line_no, lines[0]) for line_no in (0, 2, 3, LARGE_ID)
    ]


_FOLDERS = [
    "s3a://b/hot",
    "s3a://b/hot",
    "s3a://b/hot/",
    "s3a://b/Hot",
    "s3a://b/other//",
]
_COLUMN_SAMPLES = [
    ["1", "-007", "+3", ""],
    ["1", str(2**31 - 1), str(-(2**31))],
    ["1", str(2**31), str(-(2**63))],
    ["1", str(2**63), "9" * 38],
    ["1", "9" * 39],
    ["2", "1.5", "-1e5", "NaN", "-99", "1e999"],
    ["true", "FALSE", '"True"'],
    ["2024-02-29", "1899-12-31", "2100-12-31"],
    ["2024-02-29", "2024-03-10 02:30:00", "2024-01-01T23:59:59"],
    ["2023-02-29", "2024-01-01"],
    ["2024-01-01 24:00:00", "2024-1-1"],
    ["1", "true"],
    ["1", " 1", "1.", "n/a"],
    ["", '""'],
    ['"a, ""b"""', " Zhé "],
]


def _generate_uploads(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    headers = ["", " ", "a,a,,B c", "A,b,a0,a", "a,b", "a,b,c", "A,B,C", "b,a"]
    headers += ['"a",É,é,"x,""y""",\uffff,😀', "City,Date,AvgTemperature"]
    headers += ["humidity,AVGTEMPERATURE,city,date,City", "city, date,avgtemperature"]
    file_contents = []
    for _ in range(90):
        if file_contents and rng.random() < 0.35:
            file_lines = list(rng.choice(file_contents[:8]))
            if rng.random() < 0.3:
                file_lines[1:] = reversed(file_lines[1:])
        else:
            header = rng.choice(headers)
            columns = rng.choices(
                _COLUMN_SAMPLES, k=header.count(",") + rng.choice([0, 1, 1, 1, 2])
            )
            row_count = rng.choice([0, 3, 12])
            records = [",".join(map(rng.choice, columns)) for _ in range(row_count)]
            file_lines = [header, *records, *rng.choice([[], [""], ["  ", "1"]])]
        file_contents.append(file_lines)
    files, lines = [], []
    for file_id, file_lines in enumerate([*file_contents, [], []]):
        first_line_no, stride = rng.choice([(1, 1)] * 6 + [(1, 1000), (2, 1)])
        lines += [
            (file_id, first_line_no + n * stride, text)
            for n, text in enumerate(file_lines)
        ]
        arrived_at = DST_GAP_TIMESTAMP + timedelta(hours=rng.randrange(30))
        if file_id % 20 != 19:
            declared_rows = rng.choice([None, 0, 3, 12])
            files.append(
                (file_id, rng.choice(_FOLDERS), "f.csv", arrived_at, declared_rows)
            )
    return files, lines


def _generate_runs(rng: random.Random) -> list[tuple]:
    def sample_value(typical_values: list, edge_cases: list):
        return rng.choice(
            [None, "", "  ", *edge_cases] if rng.random() < 0.15 else typical_values
        )

    return [
        (
            run_id,
            DST_GAP_TIMESTAMP + timedelta(hours=rng.randrange(-5, 33)),
            "test",
            sample_value(
                _FOLDERS,
                ["s3a://b//m/t/", "b/m/t/x.csv", "s3a://b/m/tt", "S3A://b/m/t"] * 3,
            ),
            sample_value(["b", "b/", "B"], ["/"]),
            sample_value(["m", "/m//", "m/t", "m/t/u"], ["/", "m "]),
            sample_value(["d", "D", "e"], ["d.t", "é"]),
            sample_value(["t", "T", "u", "tt"], ["t\n", "t/u", "/"]),
            sample_value(["SELECT 1"], ["\t"]),
            rng.choice([0, 0, 1, 137, None]),
        )
        for run_id in range(400)
    ]
