"""Strict parsing of strings into typed values.

Spark's casts trim spaces, truncate fractions and accept ``1d`` as a number or ``2024`` as a date.
These functions return null unless the string exactly matches the target type's format.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from martwright.functions.text import matches

INTEGER_PATTERN = "[+-]?[0-9]++"
_EXPONENT_PATTERN = "(?:[eE][+-]?[0-9]++)?"
NUMBER_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]++)?{_EXPONENT_PATTERN}"
BOOLEAN = "(?i:true|false)"
DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP = f"{DATE}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"

# Formats accepted for each declared type. Because the schema is explicit, these are more lenient
# than the type inference patterns: ``.5`` is a valid number, and fractional seconds are allowed.
_TYPE_PATTERNS = (
    (IntegralType, INTEGER_PATTERN),
    (FractionalType, rf"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++){_EXPONENT_PATTERN}|NaN"),
    (BooleanType, BOOLEAN),
    (DateType, DATE),
    ((TimestampType, TimestampNTZType), rf"{TIMESTAMP}(?:\.[0-9]++)?"),
)


def _cast_if_matches(text: Column, pattern: str, data_type: DataType | str) -> Column:
    return when(matches(text, pattern), text.try_cast(data_type))


def to_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign, returning null on overflow."""
    return _cast_if_matches(text, INTEGER_PATTERN, data_type)


def to_number(text: Column) -> Column:
    """Parse a double written as an integer with an optional fractional part and exponent."""
    return _cast_if_matches(text, NUMBER_PATTERN, "double")


def to_date(text: Column) -> Column:
    """Parse a date in ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, DATE, "date")


def to_declared_type(text: Column, data_type: DataType) -> Column:
    """Cast a string to its declared schema type, or return null if it is invalid for that type."""
    if isinstance(data_type, StringType):
        return text
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            return _cast_if_matches(text, pattern, data_type)
    raise ValueError(
        f"A CSV field cannot hold a value of type {data_type.simpleString()}"
    )
