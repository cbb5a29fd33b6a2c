"""Line-level validation of raw CSV temperature exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, when

from martwright.functions.csv_fields import field_at, is_well_quoted
from martwright.functions.dates import try_make_date
from martwright.functions.literals import to_integer, to_number
from martwright.functions.readings import MISSING_SENTINEL, is_finite
from martwright.operators.columns import with_columns_computed_once
from martwright.sources.csv_lines import get_data_lines, with_fields
from martwright.warehouse.datamart import Table
from martwright.warehouse.write import replace_with_quarantine
from martwright.workspace import temporary_table

# Field names as they appear in the export's header.
EXPORT_HEADER = "CityId,Region,Country,State,City,Month,Day,Year,AvgTemperature".split(
    ","
)

_LINE_KEY = ["export_id", "line_no"]
_READING_COLUMNS = ["city_id", "obs_date", "avgtemperature"]


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return a ``verdict`` per data line, with the parsed reading if ``ok`` or the raw text if not.

    Each line is validated independently, without a shuffle, so this also works on a stream.
    """
    fields = {
        name: field_at(col("fields"), index) for index, name in enumerate(EXPORT_HEADER)
    }
    raw_value = fields["AvgTemperature"]
    parsed_df = with_columns_computed_once(
        with_fields(get_data_lines(lines)),
        city_id=to_integer(fields["CityId"]),
        year=to_integer(fields["Year"], "int"),
        month=to_integer(fields["Month"], "int"),
        day=to_integer(fields["Day"], "int"),
        avgtemperature=to_number(raw_value),
    ).withColumn("obs_date", try_make_date(col("year"), col("month"), col("day")))
    value = col("avgtemperature")
    verdict = (
        when(~is_well_quoted(col("line_text")), "bad_quotes")
        .when(size("fields") != len(EXPORT_HEADER), "field_count")
        .when(fields["CityId"] == "CityId", "header")
        .when(col("city_id").isNull(), "bad_id")
        .when(col("obs_date").isNull(), "bad_date")
        .when(
            raw_value.isNull() | (raw_value == "NaN") | (value == MISSING_SENTINEL),
            "missing",
        )
        .when(is_finite(value), "ok")
        .otherwise("bad_value")
    )
    is_ok = col("verdict") == "ok"
    return with_columns_computed_once(parsed_df, verdict=verdict).select(
        *_LINE_KEY,
        "verdict",
        when(~is_ok, col("line_text")).alias("line_text"),
        *(when(is_ok, col(name)).alias(name) for name in _READING_COLUMNS),
    )


def get_accepted_lines(validated_df: DataFrame) -> DataFrame:
    """Return the readings from valid lines, each with the key of its source line."""
    return validated_df.filter(col("verdict") == "ok").select(
        *_LINE_KEY, *_READING_COLUMNS
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and verdict."""
    return validated_df.filter(col("verdict") != "ok").select(
        *_LINE_KEY, "line_text", "verdict"
    )


def publish_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Publish the readings from valid lines and quarantine all other data lines."""
    with temporary_table(validate_lines(lines)) as validated_df:
        return replace_with_quarantine(
            get_accepted_lines(validated_df),
            get_rejected_lines(validated_df),
            table,
            get_data_lines(lines).count(),
        )


def build_line_audit(published_df: DataFrame, quarantined_df: DataFrame) -> DataFrame:
    """Union published and quarantined rows into an audit of each data line's verdict."""
    combined_df = published_df.withColumn("verdict", lit("ok")).unionByName(
        quarantined_df, allowMissingColumns=True
    )
    return combined_df.select(*_LINE_KEY, "verdict", *_READING_COLUMNS)
