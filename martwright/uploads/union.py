"""Union files by column name when their columns differ in order, case and number."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, array_position, col, when, year

from martwright.functions.csv_fields import field_at
from martwright.functions.dates import is_plausible_year
from martwright.functions.literals import to_date, to_integer, to_number
from martwright.functions.readings import is_finite
from martwright.operators.columns import with_columns_computed_once
from martwright.sources.csv_lines import get_data_lines, get_header_lines, with_fields
from martwright.uploads.headers import lower_case_names


def fields_by_name(
    lines_df: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Return ``file_id``, ``line_no`` and one string column per requested name.

    Files missing a required column are skipped. Names must be lowercase and match headers
    case-insensitively; for duplicate headers, the leftmost is used. Only the positions of the
    requested columns are joined to the data lines, rather than the full header.
    """
    requested_columns = [*required, *optional]
    headers_df = with_columns_computed_once(
        get_header_lines(lines_df), names=lower_case_names(col("line_text"))
    )
    for name in required:
        headers_df = headers_df.filter(array_contains("names", name))
    positions = array(
        *((array_position("names", name) - 1).cast("int") for name in requested_columns)
    )
    positions_df = headers_df.select("file_id", positions.alias("places"))
    columns = (
        field_at(col("fields"), col("places")[index]).alias(name)
        for index, name in enumerate(requested_columns)
    )
    parsed_df = with_fields(get_data_lines(lines_df).join(positions_df, "file_id"))
    return parsed_df.select("file_id", "line_no", *columns)


def uploaded_temperatures(lines_df: DataFrame) -> DataFrame:
    """Parse typed rows from all files with city, date and temperature columns.

    Invalid values become null.
    """
    raw_df = fields_by_name(
        lines_df, ["city", "date", "avgtemperature"], optional=["humidity"]
    )
    date = to_date(col("date"))
    temperature = to_number(col("avgtemperature"))
    return raw_df.select(
        "file_id",
        "line_no",
        "city",
        when(is_plausible_year(year(date)), date).alias("obs_date"),
        when(is_finite(temperature), temperature).alias("avgtemperature"),
        to_integer(col("humidity"), "int").alias("humidity"),
    )
