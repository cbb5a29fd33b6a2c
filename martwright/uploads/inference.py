"""Schema inference for many files at once. Each file is inferred separately, without sampling.

Each value is mapped to a bitmask of compatible types. A column's compatible types are the bitwise
AND of its values' masks, so each task shuffles only one row per column.
"""

from enum import IntFlag, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_and,
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    ltrim,
    octet_length,
    posexplode,
    substring,
    when,
)

from martwright.functions import literals
from martwright.functions.csv_fields import split_fields
from martwright.functions.text import is_blank, matches
from martwright.sources.csv_lines import HEADER_LINE

_MAX_DECIMAL_PRECISION = 38


class _CandidateType(IntFlag):
    """Candidate column types, from most to least preferred."""

    INT = auto()
    BIGINT = auto()
    DECIMAL = auto()
    DOUBLE = auto()
    BOOLEAN = auto()
    DATE = auto()
    TIMESTAMP = auto()


def infer_types(lines: DataFrame) -> DataFrame:
    """Return the inferred ``data_type`` and the ``value_count`` for each header field.

    The type is the first that is compatible with every non-empty value, or ``string`` if there is
    none or the column has no values. Fields beyond the last header field are ignored.
    """
    is_header = col("line_no") == HEADER_LINE
    text = col("text")
    fields = lines.filter(is_header | ~is_blank(col("line_text"))).select(
        "file_id",
        "line_no",
        posexplode(split_fields(col("line_text"))).alias("place", "text"),
    )
    is_value = ~is_header & (text != "")
    column_stats = fields.groupBy("file_id", (col("place") + 1).alias("col_no")).agg(
        bool_or(is_header).alias("is_named"),
        bit_and(when(is_value, _compatible_types(text))).alias("fits"),
        count_if(is_value).alias("value_count"),
    )
    candidates = (
        when(col("fits").bitwiseAND(dtype.value) != 0, dtype.name.lower())
        for dtype in _CandidateType
    )
    data_type = coalesce(*candidates, lit("string")).alias("data_type")
    return column_stats.filter("is_named").select(
        "file_id", "col_no", data_type, "value_count"
    )


def _compatible_types(text: Column) -> Column:
    decimal_mask = _CandidateType.DECIMAL | _CandidateType.DOUBLE
    digits = ltrim(text, lit("+-0"))

    def fits_signed_int(bits: int) -> Column:
        """Check the range by string comparison, since cast overflows incur a costly exception."""
        limit = str(2 ** (bits - 1))
        is_in_range = when(text.startswith("-"), digits <= limit).otherwise(
            digits < limit
        )
        digit_count = octet_length(digits)
        return (
            when(octet_length(text) < len(limit), True)
            .when(digit_count == len(limit), is_in_range)
            .otherwise(digit_count < len(limit))
        )

    integer_mask = (
        when(
            fits_signed_int(32),
            (_CandidateType.INT | _CandidateType.BIGINT | decimal_mask).value,
        )
        .when(fits_signed_int(64), (_CandidateType.BIGINT | decimal_mask).value)
        .when(octet_length(digits) <= _MAX_DECIMAL_PRECISION, decimal_mask.value)
        .otherwise(_CandidateType.DOUBLE.value)
    )
    date_part = substring(text, 1, len("yyyy-MM-dd"))
    datetime_mask = (
        when(date_part.try_cast("date").isNull(), 0)
        .when(text == date_part, (_CandidateType.DATE | _CandidateType.TIMESTAMP).value)
        .otherwise(_CandidateType.TIMESTAMP.value)
    )
    return (
        when(matches(text, literals.INTEGER_PATTERN), integer_mask)
        .when(
            matches(text, f"{literals.NUMBER_PATTERN}|NaN"), _CandidateType.DOUBLE.value
        )
        .when(matches(text, literals.TIMESTAMP), datetime_mask)
        .when(matches(text, literals.BOOLEAN), _CandidateType.BOOLEAN.value)
        .otherwise(0)
    )
