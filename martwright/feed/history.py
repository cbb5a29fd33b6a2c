"""Point-in-time version history of each reading."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from martwright.feed.messages import extract_revisions
from martwright.operators.running import RunningAggregate, with_running_aggregates
from martwright.quality.daily import DAY_KEY


def build_version_history(feed: DataFrame) -> DataFrame:
    """Return one row per message with its ``version_no`` and validity interval (SCD Type 2).

    The interval includes ``valid_from`` and excludes ``valid_to``, which is null for the current
    version. ``avgtemperature`` is null while the reading is withdrawn or invalid.
    """
    versions = with_running_aggregates(
        extract_revisions(feed).distinct(),
        DAY_KEY,
        ["sent_at", "message_id"],
        earlier=RunningAggregate("sum", lit(1), "before"),
        valid_to=RunningAggregate("min", col("sent_at"), "after"),
    )
    return versions.select(
        *DAY_KEY,
        (col("earlier") + 1).cast("int").alias("version_no"),
        "message_id",
        "avgtemperature",
        col("sent_at").alias("valid_from"),
        "valid_to",
    )
