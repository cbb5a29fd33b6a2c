"""Date arithmetic that handles invalid dates without raising errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, lit, make_date, trunc, when

# Years outside this range are treated as typos. The range also bounds every time series: a city has
# at most 73,414 days and 2,412 months, regardless of its row count in the export.
MIN_YEAR = 1900
MAX_YEAR = 2100


def is_plausible_year(year: Column) -> Column:
    """Return true if the year is between ``MIN_YEAR`` and ``MAX_YEAR``, inclusive."""
    return year.between(MIN_YEAR, MAX_YEAR)


def _leap_days(year: Column) -> Column:
    return ((year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))).cast("int")


def days_in_year(year: Column) -> Column:
    """Return 365, or 366 for a leap year."""
    return 365 + _leap_days(year)


def is_valid_date(year: Column, month: Column, day: Column) -> Column:
    """Return true if the parts form a valid date in a plausible year, otherwise false or null."""
    last_day = (
        when(month == 2, 28 + _leap_days(year))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    return is_plausible_year(year) & month.between(1, 12) & day.between(1, last_day)


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, or return null if it is invalid or the year is implausible."""
    return when(is_valid_date(year, month, day), make_date(year, month, day))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def to_epoch_month(date: Column | str) -> Column:
    """Return the number of months since January 1970, so consecutive months differ by one."""
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def from_epoch_month(epoch_month: Column | str) -> Column:
    """Convert a :func:`to_epoch_month` value to the first day of that month."""
    return add_months(lit("1970-01-01").cast("date"), epoch_month)


def to_microseconds(duration: Column) -> Column:
    """Convert the interval between two timestamps to an exact number of microseconds."""
    return (duration.cast("decimal(20,6)") * 1_000_000).cast("bigint")
