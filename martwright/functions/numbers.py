"""Numeric column helpers with no built-in Spark equivalent."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, coalesce, greatest, least, lit


def array_sum(values: Column) -> Column:
    """Sum a numeric array, returning zero if the array is empty or null."""
    return coalesce(aggregate(values, lit(0.0), lambda acc, x: acc + x), lit(0.0))


def clamp(value: Column, bound: float) -> Column:
    """Clamp a value to ``[-bound, bound]``, treating null as zero."""
    return greatest(least(coalesce(value, lit(0.0)), lit(bound)), lit(-bound))
