"""Evaluation of user-supplied SQL queries against a source DataFrame."""

import re
import threading
from contextlib import suppress

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

SOURCE_VIEW = "_src_"
SELECT_ALL = f"SELECT * FROM {SOURCE_VIEW}"

_COMMENT = r"--[^\n]*(?:\n|\Z)|/\*(?:(?!\*/).)*\*/"
# Matches a semicolon followed only by whitespace, comments and other semicolons.
_TRAILING_SEMICOLON = re.compile(rf";(?=(?:[\s;]|{_COMMENT})*\Z)", re.DOTALL)
_source_view_lock = threading.Lock()


class NotAQueryError(ValueError):
    """Raised when the input is a command, multiple statements, or invalid SQL."""


def register_source(df: DataFrame, name: str = SOURCE_VIEW) -> None:
    """Register ``df`` as a temporary view, replacing any existing view with the same name."""
    df.createOrReplaceTempView(name)


def transform(spark: SparkSession, query: str = SELECT_ALL) -> DataFrame:
    """Resolve a query against the session's views, tables and functions, without running it.

    ``spark.sql`` eagerly executes commands such as ``DROP TABLE``, so the SQL is wrapped in a
    subquery, where commands fail to parse. Names are resolved immediately: the result keeps
    its source even if the view is replaced before the result is read.
    """
    try:
        # Parse without executing, to reject unbalanced parentheses that would escape the subquery.
        spark._jsparkSession.sessionState().sqlParser().parsePlan(query)
    except ParseException as error:
        raise NotAQueryError(
            f"Expected a single query: {error.getMessage()}"
        ) from error
    # An apparent trailing semicolon may be inside a string literal, so try each end position.
    for end in [
        len(query),
        *(match.start() for match in _TRAILING_SEMICOLON.finditer(query)),
    ]:
        with suppress(ParseException):
            return spark.sql(f"SELECT * FROM (\n{query[:end]}\n)")
    raise NotAQueryError("Expected a query, not a command")


def select_from(
    source_df: DataFrame, query: str, copy_df: DataFrame | None = None
) -> DataFrame:
    """Register ``source_df`` as the source view and resolve a query on it in one thread-safe step.

    If ``copy_df``, a copy of the source data, is given, the query reads it instead. The view is
    then reset to ``source_df``, since it may outlive the copy's files.
    """
    with _source_view_lock:
        register_source(source_df if copy_df is None else copy_df)
        try:
            return transform(source_df.sparkSession, query)
        finally:
            if copy_df is not None:
                register_source(source_df)
