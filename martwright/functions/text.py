"""Column functions for matching and normalizing user-entered text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lower, ltrim, pandas_udf, trim
from pyspark.sql.types import StringType


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or contains only spaces."""
    return text.isNull() | (ltrim(text) == "")


def matches(text: Column, pattern: str) -> Column:
    """Return true on a full regex match; unlike with ``$``, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


@pandas_udf(StringType())
def _normalize_nfc(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFC")


def normalize_text(text: Column) -> Column:
    """Trim spaces, normalize to Unicode NFC and convert to lowercase.

    Spark has no Unicode normalization, so this runs a Python UDF: apply it to distinct values.
    """
    return lower(_normalize_nfc(trim(text)))
