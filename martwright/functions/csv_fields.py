"""Parse the fields of a CSV line using RFC 4180 quoting.

``from_csv`` needs the field count in advance and hides malformed quoting, so lines from files
with unknown schemas are split with regular expressions. All quantifiers are possessive, so
matching takes linear time and constant stack space regardless of line length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from martwright.functions.text import matches

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_WELL_FORMED_FIELD = f'(?:"{_QUOTED_TEXT}"|[^",]*+)'
# Matches a comma and the next field. Group 1 captures the field without its enclosing quotes.
_NEXT_FIELD = f',"?+((?<="){_QUOTED_TEXT}|[^,]*+)[^,]*+'


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. An unclosed quote extends to the line's end."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_NEXT_FIELD), 1)
    unescaped = transform(raw_fields, lambda field: replace(field, lit('""'), lit('"')))
    return when(line.contains('"'), unescaped).otherwise(split(line, ","))


def field_at(fields: Column, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or out of bounds."""
    return nullif(get(fields, index), lit(""))


def is_well_quoted(line: Column) -> Column:
    """Return true if quotes only enclose whole fields and embedded quotes are doubled."""
    return ~line.contains('"') | matches(
        line, f"{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+"
    )
