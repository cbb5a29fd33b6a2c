"""Completeness metrics, gap detection and gap filling for each city's time series."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    shiftright,
    when,
)

from martwright.functions.dates import days_in_year, is_plausible_year, is_valid_date
from martwright.functions.readings import is_valid_reading
from martwright.quality.daily import city_date_window

MAX_FILL_GAP_DAYS = 7

# Number of 64-bit words needed for one bit per day in 12 months of 31 days.
_BITMAP_WORDS_PER_YEAR = 6


def compute_yearly_coverage(export: DataFrame) -> DataFrame:
    """Compute coverage, valid days and bad-date, missing and duplicate row counts per city-year."""
    year = col("obs_year")
    month = col("obs_month")
    day = col("obs_day")
    has_valid_date = is_valid_date(year, month, day).eqNullSafe(True)
    is_valid = has_valid_date & is_valid_reading(col("avgtemperature"))
    flagged_df = export.filter(
        col("city_id").isNotNull() & is_plausible_year(year)
    ).select(
        "city_id",
        year,
        has_valid_date.alias("dated"),
        when(is_valid, (month - 1) * 31 + day - 1).alias("valid_slot"),
    )
    valid_date_rows = count_if("dated")
    valid_rows = count("valid_slot")
    valid_days = _count_distinct_days(col("valid_slot"))
    return flagged_df.groupBy("city_id", "obs_year").agg(
        (count("*") - valid_date_rows).alias("bad_date_rows"),
        (valid_date_rows - valid_rows).alias("missing_rows"),
        valid_days.alias("valid_days"),
        (valid_rows - valid_days).alias("surplus_rows"),
        (valid_days / days_in_year(year)).alias("coverage"),
    )


def _count_distinct_days(day_index: Column) -> Column:
    """Count distinct days with a bitmap, shuffling one row per year instead of one per day."""
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), day_index % 64)
    words = (
        bit_or(when(shiftright(day_index, 6) == word_index, bit_mask).otherwise(0))
        for word_index in range(_BITMAP_WORDS_PER_YEAR)
    )
    return reduce(add, map(bit_count, words)).cast("bigint")


def find_gaps(daily: DataFrame) -> DataFrame:
    """Return each range of missing dates between two readings of the same city."""
    next_date = lead("obs_date").over(city_date_window())
    return daily.select(
        "city_id",
        date_add("obs_date", 1).alias("gap_start"),
        date_sub(next_date, 1).alias("gap_end"),
        (datediff(next_date, "obs_date") - 1).alias("day_count"),
    ).filter(col("day_count") > 0)


def fill_gaps(daily: DataFrame, max_gap_days: int = MAX_FILL_GAP_DAYS) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_gap_days``, flagging the new rows as ``filled``."""
    value = col("avgtemperature")
    days_to_next = col("span")
    step = col("step")
    intervals = daily.select(
        "*",
        datediff(lead("obs_date").over(city_date_window()), "obs_date").alias("span"),
        (lead(value).over(city_date_window()) - value).alias("rise"),
    )
    last_step = when(days_to_next - 1 <= max_gap_days, days_to_next - 1).otherwise(0)
    return intervals.withColumn("step", explode(sequence(lit(0), last_step))).select(
        "city_id",
        date_add("obs_date", step).alias("obs_date"),
        when(step == 0, value)
        .otherwise(value + col("rise") * (step / days_to_next))
        .alias("avgtemperature"),
        (step > 0).alias("filled"),
    )
