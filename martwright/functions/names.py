"""Validation and SQL quoting for database, table and column names."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col

_VALID_NAME_PATTERN = "[A-Za-z0-9_]+"


def is_valid_name(name: str) -> bool:
    """Return whether a database or table name is safe to use in catalogs and paths."""
    return isinstance(name, str) and bool(re.fullmatch(_VALID_NAME_PATTERN, name))


def validate_name(name: str, kind: str) -> str:
    """Return a database or table name unchanged, or raise ``ValueError`` if it is invalid."""
    if not is_valid_name(name):
        raise ValueError(
            f"Invalid {kind} name {name!r}: use ASCII letters, digits and underscores"
        )
    return name


def is_safe_name(name: Column) -> Column:
    """Return a boolean column that applies the same check as :func:`validate_name`."""
    return name.rlike(rf"\A{_VALID_NAME_PATTERN}\z")


def quote_name(name: str) -> str:
    """Quote an identifier so that Spark treats dots, spaces and keywords in it literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def named(name: str) -> Column:
    """Reference a column by its exact name; CSV headers may contain dots and backticks."""
    return col(quote_name(name))
