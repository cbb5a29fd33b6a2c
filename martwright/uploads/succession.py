"""Link each uploaded file to the previous file in its folder, in arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from martwright.operators.running import RunningAggregate, with_running_aggregates

ARRIVAL_ORDER = ("arrived_at", "file_id")


def with_previous_file(files_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Add a ``previous`` struct describing the preceding file, and drop each folder's first file.

    The struct holds the preceding file's ``arrived_at``, ``file_id`` and the columns in ``carry``.
    """
    previous_agg = RunningAggregate("max", struct(*ARRIVAL_ORDER, *carry), "before")
    linked_df = with_running_aggregates(
        files_df, ["src_folder"], ARRIVAL_ORDER, previous=previous_agg
    )
    return linked_df.filter(col("previous").isNotNull())
