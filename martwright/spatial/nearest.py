"""Exact k-nearest-neighbour search at any distance, using a multi-resolution grid.

Candidates are aggregated into a count and bounding box per grid cell. A cell that contains a query
point and enough candidates gives that point's search radius (``reach``), an upper bound on the
distance to its nearest neighbours. Only the few cells of about that size within the radius are
searched, so each query point is compared with a few dozen candidates regardless of local density.
Cells over capacity are first replaced by the sub-cells that could still hold a nearest neighbour.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    shiftright,
    struct,
    when,
)

from martwright.functions.readings import is_valid_reading
from martwright.functions.sphere import (
    AXES,
    EARTH_RADIUS_KM,
    distance_km,
    length,
    position,
)
from martwright.operators.joins import force_sort_merge_join
from martwright.operators.top import top_k_per_group
from martwright.spatial.neighbourhoods import locate
from martwright.workspace import checkpoint

DEFAULT_NEIGHBOUR_COUNT = 3

# Level 0 has the eight cells around the Earth's centre. Each level halves the cell size, down to
# half a metre.
_ROOT_CELL_SIZE_KM = 8192.0
_MAX_LEVEL = 24
# A cell with more than _CELL_CAPACITY candidates is split into sub-cells _LEVEL_STEP levels down.
_CELL_CAPACITY = 256
_LEVEL_STEP = 3
# Distances are ranked in whole metres, so a candidate that is a metre farther may still tie.
_TIE_TOLERANCE_KM = 0.002


def get_reporting_cities(cities: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the rows of ``cities`` that have at least one valid temperature reading."""
    reporting_ids = (
        readings.filter(is_valid_reading(col("avgtemperature")))
        .select("city_id")
        .distinct()
    )
    return cities.join(reporting_ids, "city_id", "left_semi")


def find_nearest_cities(
    query_cities: DataFrame, candidates: DataFrame, k: int = DEFAULT_NEIGHBOUR_COUNT
) -> DataFrame:
    """Find up to ``k`` nearest candidates for each query city with coordinates, excluding itself.

    Returns ``city_id``, ``row_no``, ``neighbour_id`` and ``distance_km``. Neighbours are ranked by
    distance in whole metres, then by id.
    """
    point = position(col("latitude"), col("longitude"))
    # Search for k + 1, since a query city may match itself. Ties are broken by id, so among
    # candidates with identical coordinates only the lowest ids are needed.
    required_count = k + 1
    eligible = top_k_per_group(
        locate(candidates), ["latitude", "longitude"], ["city_id"], required_count
    )
    candidate_points = eligible.select(
        col("city_id").alias("neighbour_id"), point.alias("there")
    )
    indexed_points = _explode_grid_levels(checkpoint(candidate_points), "there")
    boxes = checkpoint(_compute_bounding_boxes(indexed_points))
    query_points = _with_search_radius(
        locate(query_cities).select("city_id", point.alias("here")),
        boxes,
        required_count,
    )
    query_point = col("here")
    candidate_point = col("there")
    candidate_pairs = (
        force_sort_merge_join(
            _find_candidate_cells(query_points, boxes, required_count)
        )
        .join(indexed_points, "cell")
        .filter(
            length(query_point[axis] - candidate_point[axis] for axis in AXES)
            <= col("reach")
        )
        .filter(col("city_id") != col("neighbour_id"))
        .withColumn("distance_km", distance_km(query_point, candidate_point))
    )
    distance_m = floor(col("distance_km") * 1000 + 0.5)
    nearest = top_k_per_group(
        candidate_pairs, ["city_id"], [distance_m, "neighbour_id"], k
    )
    return nearest.select("city_id", "row_no", "neighbour_id", "distance_km")


def _cell_size_km(level: Column) -> Column:
    return _ROOT_CELL_SIZE_KM / F.pow(lit(2), level)


def _grid_index(coordinate: Column) -> Column:
    return floor(coordinate / _cell_size_km(col("level"))).cast("int")


def _explode_grid_levels(df: DataFrame, point_col: str) -> DataFrame:
    """Explode each row into one row per grid level, with the ``cell`` that contains its point."""
    levels = df.withColumn("level", explode(sequence(lit(0), lit(_MAX_LEVEL))))
    indices = (_grid_index(col(point_col)[axis]).alias(axis) for axis in AXES)
    return levels.select(*df.columns, struct("level", *indices).alias("cell"))


def _compute_bounding_boxes(indexed_points: DataFrame) -> DataFrame:
    candidate_point = col("there")
    return indexed_points.groupBy("cell").agg(
        count("*").alias("size"),
        struct(*(F.min(candidate_point[axis]).alias(axis) for axis in AXES)).alias(
            "low"
        ),
        struct(*(F.max(candidate_point[axis]).alias(axis) for axis in AXES)).alias(
            "high"
        ),
    )


def _box_distances() -> tuple[Column, Column]:
    """Return a query point's minimum distance to a box, and the radius that covers the box."""
    below = [col("low")[axis] - col("here")[axis] for axis in AXES]
    above = [col("here")[axis] - col("high")[axis] for axis in AXES]
    min_distance = length(greatest(b, a, lit(0.0)) for b, a in zip(below, above))
    return (
        min_distance,
        length(least(b, a) for b, a in zip(below, above)) + _TIE_TOLERANCE_KM,
    )


def _with_search_radius(
    query_points: DataFrame, boxes: DataFrame, required_count: int
) -> DataFrame:
    _, covering_radius = _box_distances()
    max_radius = lit(2 * EARTH_RADIUS_KM + _TIE_TOLERANCE_KM)
    return (
        _explode_grid_levels(query_points, "here")
        .join(boxes.filter(col("size") >= required_count), "cell", "left")
        .groupBy("city_id", "here")
        .agg(least(F.min(covering_radius), max_radius).alias("reach"))
    )


def _find_cells_in_radius(query_points: DataFrame) -> DataFrame:
    """Find the cells around each point, at the finest level with cell size >= its search radius."""
    query_point = col("here")
    radius = col("reach")
    level = greatest(floor(log2(_ROOT_CELL_SIZE_KM / radius)).cast("int"), lit(0))
    cells = query_points.withColumn("level", level)
    for axis in AXES:
        index_range = sequence(
            _grid_index(query_point[axis] - radius),
            _grid_index(query_point[axis] + radius),
        )
        cells = cells.withColumn(axis, explode(index_range))
    return cells.select(*query_points.columns, struct("level", *AXES).alias("cell"))


def _find_candidate_cells(
    query_points: DataFrame, boxes: DataFrame, required_count: int
) -> DataFrame:
    """Find cells that cover each point's nearest candidates, splitting those over capacity."""
    cell, (min_distance, _) = col("cell"), _box_distances()
    needs_split = (col("size") > _CELL_CAPACITY) & (
        cell["level"] + _LEVEL_STEP <= _MAX_LEVEL
    )
    parent_cell = struct(
        (cell["level"] - _LEVEL_STEP).alias("level"),
        *(shiftright(cell[axis], _LEVEL_STEP).alias(axis) for axis in AXES),
    )
    frontier = force_sort_merge_join(_find_cells_in_radius(query_points)).join(
        boxes, "cell"
    )
    leaf_cells = []
    while True:
        frontier = checkpoint(frontier.filter(min_distance <= col("reach")))
        leaf_cells.append(
            frontier.filter(~needs_split).select(*query_points.columns, cell)
        )
        cells_to_split = frontier.filter(needs_split).select(
            *query_points.columns, cell.alias("enclosing")
        )
        if cells_to_split.isEmpty():
            return reduce(lambda a, b: a.union(b), leaf_cells)
        sub_cells = boxes.withColumn("enclosing", parent_cell)
        frontier = _shrink_search_radius(
            force_sort_merge_join(cells_to_split).join(sub_cells, "enclosing"),
            required_count,
        )


def _shrink_search_radius(frontier: DataFrame, required_count: int) -> DataFrame:
    """Shrink each search radius to cover just the nearest boxes that hold enough candidates."""
    city_window = Window.partitionBy("city_id")
    running_counts = frontier.withColumn("whole_box", _box_distances()[1]).withColumn(
        "covered", F.sum("size").over(city_window.orderBy("whole_box"))
    )
    required_radius = F.min(
        when(col("covered") >= required_count, col("whole_box"))
    ).over(city_window)
    return running_counts.withColumn("reach", least("reach", required_radius)).select(
        *frontier.columns
    )
