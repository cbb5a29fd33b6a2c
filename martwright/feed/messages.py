"""Convert feed messages to change records. All functions support batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from martwright.functions.dates import month_start
from martwright.functions.readings import is_valid_reading
from martwright.quality.daily import DAY_KEY
from martwright.warehouse.merge import DELETED

# Tables updated by the feed are partitioned by month on this column.
MONTH_COLUMN = "month_start"


def reported_temperature() -> Column:
    """Return a message's temperature, or null if the reading is withdrawn or invalid."""
    temperature = col("avgtemperature")
    return when(
        ~col("withdrawn").eqNullSafe(True) & is_valid_reading(temperature), temperature
    )


def extract_revisions(feed: DataFrame) -> DataFrame:
    """Return the messages that have a city and date, with their reported ``avgtemperature``."""
    return feed.dropna(subset=DAY_KEY).select(
        *DAY_KEY,
        "sent_at",
        "message_id",
        reported_temperature().alias("avgtemperature")
    )


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest message for each city and date as a change record for ``merge_rows``.

    Messages are ordered by ``sent_at``, then ``message_id``. If the latest has no valid reading, it
    is marked ``deleted``. Taking the maximum makes this insensitive to input order and duplicates.
    """
    latest_message = F.max(struct("sent_at", "message_id", "avgtemperature")).alias(
        "newest"
    )
    return (
        extract_revisions(feed)
        .groupBy(DAY_KEY)
        .agg(latest_message)
        .select(
            *DAY_KEY, "newest.avgtemperature", "newest.message_id", "newest.sent_at"
        )
        .withColumns(
            {
                DELETED: col("avgtemperature").isNull(),
                MONTH_COLUMN: month_start("obs_date"),
            }
        )
    )
