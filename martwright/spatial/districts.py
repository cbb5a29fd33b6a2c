"""Compare each city with its neighbours without replicating its values to every one of them.

A task receives the time series of all cities linked to a district's sites. Each series is thus
shuffled only to a few nearby districts, regardless of how many neighbours it has there. A district
with too much linked data for one task is *crowded*, and falls back to a join-based implementation.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from martwright.operators.joins import force_sort_merge_join
from martwright.quality.daily import DAY_KEY
from martwright.spatial.blocks import BLOCK_DAYS, highest_in_blocks
from martwright.spatial.neighbourhoods import Neighbourhoods
from martwright.workspace import materialize

# A district is crowded if its linked cities or their potential blocks (64 MB) exceed these limits.
_MOST_CITIES, _MOST_BLOCKS = 4096, 500_000
# It is also crowded if a linked site exceeds this size: joins process a site as a whole, whereas a
# per-district task would compare its cities pairwise.
_MAX_SITE_SIZE = 64

# Takes a city's series from its first to its last reading, a matrix with one row per neighbour for
# the same days, and those neighbours' site IDs; NaN marks a missing value. Returns a per-day mask
# of the rows to emit, followed by one per-day array for each output column.
AnalysisFn = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


def analyze_cities(
    daily: DataFrame,
    neighbourhoods: Neighbourhoods,
    output_ddl: str,
    analysis_fn: AnalysisFn,
    fallback_fn: Callable[[DataFrame, Neighbourhoods], DataFrame],
) -> DataFrame:
    """Return ``city_id``, ``obs_date`` and the ``output_ddl`` columns for cities with neighbours.

    ``fallback_fn`` handles crowded districts and must produce the same rows as ``analysis_fn``. It
    receives their sites' outgoing links, and the blocks and members of those links' target sites.
    """
    blocks = materialize(highest_in_blocks(daily), "blocks")
    links = _build_district_links(
        neighbourhoods, periods=blocks.select("block_start").distinct().count()
    )
    crowded_links = links.filter("is_crowded")
    regular_links = links.filter("NOT is_crowded")
    schema = StructType(
        [*daily.select(DAY_KEY).schema, *StructType.fromDDL(output_ddl)]
    ).toNullable()
    result_df = _apply_per_district(
        blocks, regular_links, neighbourhoods.members, schema, analysis_fn
    )
    if crowded_links.isEmpty():
        return result_df
    sites = crowded_links.select(col("near_site_id").alias("site_id"))
    members = materialize(
        neighbourhoods.members.join(sites, "site_id", "left_semi"), "crowds"
    )
    crowded_neighbourhoods = replace(
        neighbourhoods,
        members=members,
        links=crowded_links.select(*neighbourhoods.links.columns),
    )
    crowded_blocks = materialize(blocks.join(members, "city_id", "left_semi"), "blocks")
    return fallback_fn(crowded_blocks, crowded_neighbourhoods).unionByName(result_df)


def _build_district_links(neighbourhoods: Neighbourhoods, periods: int) -> DataFrame:
    """Return the links with the ``district`` of their ``site_id`` and its ``is_crowded`` flag."""
    links = neighbourhoods.links.join(neighbourhoods.districts, "site_id")
    max_cities = min(_MOST_CITIES, _MOST_BLOCKS // max(periods, 1))
    is_crowded = (count("*") > max_cities) | (F.max("site_size") > _MAX_SITE_SIZE)
    districts = (
        _get_linked_site_members(links, neighbourhoods.members)
        .groupBy("district")
        .agg(is_crowded.alias("is_crowded"))
    )
    return materialize(links.join(districts, "district"), "districts")


def _get_linked_site_members(links: DataFrame, members: DataFrame) -> DataFrame:
    """Return each ``district`` with the members of every site it links to."""
    sites = links.select("district", col("near_site_id").alias("site_id")).distinct()
    return sites.join(members, "site_id")


def _apply_per_district(
    blocks: DataFrame,
    links: DataFrame,
    members: DataFrame,
    schema: StructType,
    analysis_fn: AnalysisFn,
) -> DataFrame:
    def process_district(block_table: pa.Table, link_table: pa.Table) -> pa.Table:
        results = (
            list(_analyze_district(block_table, link_table, analysis_fn))
            if len(block_table)
            else []
        )
        return pa.table(dict(zip(schema.names, map(np.concatenate, zip(*results)))))

    district_blocks = force_sort_merge_join(blocks).join(
        _get_linked_site_members(links, members).drop("site_size"), "city_id"
    )
    edges = links.select("district", "site_id", "near_site_id").toDF(
        "within", "home", "near"
    )
    cogrouped = district_blocks.groupBy("district").cogroup(edges.groupBy("within"))
    return cogrouped.applyInArrow(process_district, schema)


def _analyze_district(
    blocks: pa.Table, links: pa.Table, analysis_fn: AnalysisFn
) -> Iterator[list]:
    """Yield the output columns for each city that belongs to the district."""
    city_ids = blocks["city_id"].to_numpy()
    cities, first_idx, city_idx = np.unique(
        city_ids, return_index=True, return_inverse=True
    )
    block_starts, block_idx = np.unique(
        blocks["block_start"].to_numpy(), return_inverse=True
    )
    dates = (block_starts[:, None] + np.arange(BLOCK_DAYS)).ravel()
    packed = np.full((len(cities), len(block_starts), BLOCK_DAYS), np.nan)
    packed[city_idx, block_idx] = (
        pc.list_flatten(blocks["temps"]).to_numpy().reshape(-1, BLOCK_DAYS)
    )
    temps = packed.reshape(len(cities), -1)
    sites = blocks["site_id"].to_numpy()[first_idx]
    src_sites = links["home"].to_numpy()
    dst_sites = links["near"].to_numpy()
    for i in np.flatnonzero(np.isin(sites, src_sites)):
        is_neighbour = np.isin(sites, dst_sites[src_sites == sites[i]]) & (
            cities != cities[i]
        )
        valid_idx = np.flatnonzero(~np.isnan(temps[i]))
        if is_neighbour.any() and len(valid_idx):
            date_slice = slice(valid_idx[0], valid_idx[-1] + 1)
            city_temps = temps[i, date_slice]
            neighbour_temps = temps[is_neighbour, date_slice]
            with np.errstate(all="ignore"):
                row_mask, *values = analysis_fn(
                    city_temps, neighbour_temps, sites[is_neighbour]
                )
            city_id_col = np.full(len(city_temps), cities[i])
            yield [
                column[row_mask] for column in (city_id_col, dates[date_slice], *values)
            ]
