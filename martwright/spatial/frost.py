"""Cluster frost days into spatiotemporal events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    monotonically_increasing_id,
    sequence,
    struct,
)

from martwright.operators.components import connected_components
from martwright.operators.joins import force_sort_merge_join, prepare_for_skew_join
from martwright.quality.daily import consecutive_run_id
from martwright.spatial.neighbourhoods import Neighbourhoods
from martwright.workspace import checkpoint

FREEZING = 32


def find_frost_events(
    daily: DataFrame, neighbourhoods: Neighbourhoods, threshold: float = FREEZING
) -> DataFrame:
    """Return one row per frost event, defined as a connected component of frost days.

    Frost days are linked if they are consecutive days in one city, or the same day in two
    neighbouring cities. Consecutive days are grouped first with a window function, so the graph
    has one node per cold spell instead of one per day.
    """
    # The generated IDs depend on partitioning, so checkpoint to keep them stable.
    spells_with_ids = _find_cold_spells(daily, threshold).withColumn(
        "node", monotonically_increasing_id()
    )
    spells = checkpoint(spells_with_ids)
    components = connected_components(_build_overlap_edges(spells, neighbourhoods))
    first_spell = F.min(struct("start_date", "city_id"))
    return (
        spells.join(components, "node", "left")
        .groupBy(coalesce("component", "node").alias("event"))
        .agg(
            first_spell["start_date"].alias("start_date"),
            first_spell["city_id"].alias("first_city_id"),
            F.max("end_date").alias("end_date"),
            count_distinct("city_id").alias("city_count"),
            F.sum("frost_days").alias("frost_days"),
            F.min("lowest").alias("lowest"),
        )
        .drop("event")
    )


def _find_cold_spells(daily: DataFrame, threshold: float) -> DataFrame:
    return (
        daily.filter(col("avgtemperature") < threshold)
        .withColumn("run", consecutive_run_id())
        .groupBy("city_id", "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            count("*").alias("frost_days"),
            F.min("avgtemperature").alias("lowest"),
        )
        .drop("run")
    )


def _build_overlap_edges(
    spells: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Build edges connecting neighbouring cities' cold spells that overlap in time.

    On each date, one spell represents its site. Linking to it yields the same components as linking
    all pairs, since all of that site's spells on that date also link to the representative.
    """
    spell_days = force_sort_merge_join(spells).select(
        "city_id", "node", explode(sequence("start_date", "end_date")).alias("obs_date")
    )
    representatives = (
        spell_days.join(neighbourhoods.members, "city_id")
        .groupBy(col("site_id").alias("near_site_id"), "obs_date")
        .agg(F.min("node").alias("b"))
    )
    one_way_links = neighbourhoods.neighbouring_sites().filter(
        col("near_site_id") <= col("site_id")
    )
    return (
        spell_days.join(one_way_links, "city_id")
        .join(
            force_sort_merge_join(prepare_for_skew_join(representatives)),
            ["near_site_id", "obs_date"],
        )
        .select(col("node").alias("a"), "b")
    )
