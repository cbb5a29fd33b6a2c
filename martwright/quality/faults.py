"""Detect readings that are not marked as missing but indicate a sensor fault."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    datediff,
    greatest,
    lead,
    least,
    lit,
    when,
)

from martwright.functions.readings import exceeds_threshold
from martwright.quality.daily import city_date_window

STUCK_DAYS = 5
SPIKE_DEGREES = 30


def flag_sensor_faults(
    daily: DataFrame, stuck_days: int = STUCK_DAYS, spike_degrees: float = SPIKE_DEGREES
) -> DataFrame:
    """Add a ``fault`` column, which is null when no fault is detected.

    ``stuck`` marks every row in a run of at least ``stuck_days`` consecutive dates with the same
    value. ``spike`` marks a value more than ``spike_degrees`` above, or below, both adjacent days.
    """
    window = city_date_window()
    value = col("avgtemperature")

    def value_at_offset(day_offset: int) -> Column:
        days_apart = datediff(lead("obs_date", day_offset).over(window), "obs_date")
        return when(days_apart == day_offset, lead(value, day_offset).over(window))

    starts_stuck_run = lit(True)
    for day_offset in range(1, stuck_days):
        starts_stuck_run &= value_at_offset(day_offset) == value
    windowed_df = daily.withColumns(
        {
            "starts_run": starts_stuck_run,
            "before": value_at_offset(-1),
            "after": value_at_offset(1),
        }
    )
    is_stuck = bool_or("starts_run").over(window.rowsBetween(1 - stuck_days, 0))
    rise = value - greatest("before", "after")
    drop = least("before", "after") - value
    has_adjacent_days = col("before").isNotNull() & col("after").isNotNull()
    is_spike = has_adjacent_days & exceeds_threshold(
        greatest(rise, drop), spike_degrees
    )
    fault = when(is_stuck, "stuck").when(is_spike, "spike")
    return windowed_df.select(*daily.columns, fault.alias("fault"))
