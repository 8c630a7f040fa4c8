"""Exact neighbour searches on the sphere that avoid all-pairs comparisons.

Points are indexed in a hierarchical grid. Every cell stores the bounding box of its points and an
*anchor*, the point with the smallest `id`. The distance between anchors is an upper bound on the
closest pair's distance, and the distance between boxes is a lower bound. Searches descend the grid
and expand only the cells that these bounds leave unresolved, so a dense area costs more levels
rather than more pairs.

Inputs have an `id` and a `point` with at most seven decimals, and span less than 180 degrees of
longitude.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedpulse.functions.geo import (
    EARTH_RADIUS_M,
    point_bounding_box,
    min_box_distance_metres,
    distance_metres,
)
from bedpulse.operators.graph import connected_components
from bedpulse.operators.joins import lookup_join
from bedpulse.scratch import Counted, materialize, measure_size, total_bytes

# A cell of level n is 2**n units wide. Level 0 is a single coordinate and level 32 the whole globe.
_UNITS_PER_DEGREE = 10**7
_ROOT_LEVEL = 32
_LEVEL_STEP = 2

# A search may scan this many cells, or points of one cell, without pruning them first.
_SMALL_LAYER_SIZE = 48


def _cell_id(point: str, level: int | str) -> Column:
    """Return the id of the cell containing `point`: row in the high bits, column in the low."""
    row = f"shiftright(CAST(rint(({point}.lat + 90) * {_UNITS_PER_DEGREE}) AS bigint), {level})"
    column = f"shiftright(CAST(rint(({point}.lon + 180) * {_UNITS_PER_DEGREE}) AS bigint), {level})"
    return F.expr(f"shiftleft({row}, {_ROOT_LEVEL}) + {column}")


@dataclass(frozen=True)
class _GridLayer:
    level: int
    cells: Counted
    fullest: int

    def under(self, level: int) -> Counted:
        """Return the cells, each with its `parent` cell id at the coarser `level`."""
        parent = _cell_id("anchor.point", level).alias("parent")
        return self.cells.reshaped(
            self.cells.rows.select(parent, "cell", "anchor", "box")
        )


def _build_grid_layers(points: DataFrame, levels: Sequence[int]) -> list[_GridLayer]:
    anchor = F.min(F.struct("id", "point"))
    bounding_box = F.struct(
        F.min("point.lat").alias("south"),
        F.max("point.lat").alias("north"),
        F.min("point.lon").alias("west"),
        F.max("point.lon").alias("east"),
    )
    cell_stats = (
        points.withColumn("level", F.explode(F.lit(list(levels))))
        .groupBy("level", _cell_id("point", "level").alias("cell"))
        .agg(anchor.alias("anchor"), bounding_box.alias("box"), F.count("*").alias("n"))
    )
    cells = materialize(cell_stats, "pyramid")
    level_stats = cells.rows.groupBy("level").agg(
        F.count("*"), total_bytes(cells.rows), F.max("n")
    )
    # Safe to collect: one row for each of at most 33 levels.
    stats_by_level = {level: stats for level, *stats in level_stats.take(len(levels))}
    layers = []
    for level in levels:
        num_cells, size_bytes, max_points_per_cell = stats_by_level.get(
            level, (0, 0, 0)
        )
        level_cells = Counted(
            cells.rows.where(f"level = {level}"), num_cells, size_bytes
        )
        layers.append(_GridLayer(level, level_cells, max_points_per_cell))
    return layers


def find_k_nearest(query_points: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Return the `k` nearest targets for each query point's `id`, with no distance limit.

    `target` holds the target's row; `place` is its 1-based rank by `metres`, then by target id.
    `query_points` is scanned more than once, so it should be materialized.
    """
    # Among targets with identical coordinates, only the k smallest ids can ever be selected.
    # Spark applies this window limit in each task before the shuffle, so it causes no skew.
    by_id = Window.partitionBy("point").orderBy("id")
    ranked = targets.withColumn("place", F.row_number().over(by_id))
    eligible = materialize(ranked.where(f"place <= {k}").drop("place"), "targets")
    layers = _build_grid_layers(eligible.rows, range(_ROOT_LEVEL, -1, -_LEVEL_STEP))
    finest = max(
        (layer.level for layer in layers if layer.fullest <= _SMALL_LAYER_SIZE),
        default=0,
    )
    coarsest = max(
        finest,
        min(layer.level for layer in layers if layer.cells.size <= _SMALL_LAYER_SIZE),
    )

    level = _ROOT_LEVEL
    frontier = (
        query_points.select("point")
        .distinct()
        .withColumn("parent", _cell_id("point", level))
    )
    for layer in layers:
        if finest <= layer.level <= coarsest and layer.level < level:
            frontier = _prune_candidate_cells(
                lookup_join(frontier, layer.under(level), ["parent"]), k
            )
            level = layer.level

    parent = _cell_id("point", level).alias("parent")
    targets_by_cell = eligible.reshaped(
        eligible.rows.select(parent, F.struct("*").alias("target"))
    )
    by_distance = Window.partitionBy("point").orderBy("metres", "target.id")
    nearest = (
        lookup_join(frontier, targets_by_cell, ["parent"])
        .withColumn("metres", distance_metres(F.col("point"), F.col("target.point")))
        .withColumn("place", F.row_number().over(by_distance))
        .where(f"place <= {k}")
    )
    nearest_by_point = materialize(nearest.drop("parent"), "nearest")
    matches = lookup_join(query_points, nearest_by_point, ["point"], rescan=True)
    return matches.select("id", "place", "metres", "target")


def _prune_candidate_cells(candidates: DataFrame, k: int) -> DataFrame:
    """Drop cells whose distance lower bound ranks after the query point's `k`-th nearest anchor."""

    def sort_key(metres: Column) -> Column:
        return F.struct(metres.alias("metres"), "anchor.id")

    point = F.col("point")
    point_window = (
        Window.partitionBy("point")
        .orderBy("actual")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        candidates.select(
            "point",
            "cell",
            sort_key(distance_metres(point, F.col("anchor.point"))).alias("actual"),
            sort_key(
                min_box_distance_metres(point_bounding_box(point), F.col("box"))
            ).alias("conceivable"),
        )
        .withColumn("bar", F.nth_value("actual", k).over(point_window))
        .where("bar IS NULL OR conceivable <= bar")
        .selectExpr("point", "cell AS parent")
    )


def cluster_by_distance(
    points: Counted, radius_m: int, max_latitude: float
) -> DataFrame:
    """Add a single-linkage cluster id as `group`, linking points at most `radius_m` metres apart.

    No point may lie further from the equator than `max_latitude`.
    """
    metres_per_unit = math.radians(1 / _UNITS_PER_DEGREE) * EARTH_RADIUS_M
    # A tile is a cell so small that all its points are neighbours; only tiles have to be linked.
    tile_level = int(math.log2(radius_m / math.sqrt(2) / metres_per_unit))
    radius_tiles = 1.01 * (radius_m + 1) / (metres_per_unit * 2**tile_level)
    max_row_offset = math.ceil(radius_tiles)
    max_column_offset = math.ceil(radius_tiles / math.cos(math.radians(max_latitude)))
    offsets = [
        (row << _ROOT_LEVEL) + column
        for row in range(max_row_offset + 1)
        for column in range(-max_column_offset, max_column_offset + 1)
        if (row, column) > (0, 0)
    ]

    layers = _build_grid_layers(points.rows, [*range(tile_level, 0, -_LEVEL_STEP), 0])
    components = connected_components(
        measure_size(_find_tile_edges(layers, offsets, radius_m))
    )
    tiled_points = points.reshaped(
        points.rows.withColumn("node", _cell_id("point", tile_level))
    )
    labelled = lookup_join(tiled_points, components, ["node"], "left")
    return labelled.select(
        *points.rows.columns, F.coalesce("component", "node").alias("group")
    )


def _find_tile_edges(
    layers: Sequence[_GridLayer], offsets: Sequence[int], radius_m: int
) -> DataFrame:
    """Return the tile pairs (`a`, `b`) whose closest points are at most `radius_m` metres apart."""
    tiles = layers[0].cells.rows
    neighbour_id = F.expr(
        f"explode(array({', '.join(f'cell + {offset}' for offset in offsets)}))"
    )
    tiles_b = tiles.selectExpr(
        "cell AS b", "cell AS cell_b", "anchor AS anchor_b", "box AS box_b"
    )
    pairs = (
        tiles.withColumn("b", neighbour_id)
        .selectExpr(
            "cell AS a", "b", "cell AS cell_a", "anchor AS anchor_a", "box AS box_a"
        )
        .join(tiles_b, "b")
    )
    boxes_in_range = min_box_distance_metres(F.col("box_a"), F.col("box_b")) <= radius_m
    anchors_in_range = (
        distance_metres(F.col("anchor_a.point"), F.col("anchor_b.point")) <= radius_m
    )
    undecided = F.when(~anchors_in_range, F.struct("cell_a", "cell_b")).alias(
        "undecided"
    )

    edges = []
    for layer, finer_layer in pairwise([*layers, None]):
        candidates = pairs.where(boxes_in_range).select("a", "b", undecided).distinct()
        stored_candidates = materialize(candidates, "pairs").rows
        edges.append(stored_candidates.where("undecided IS NULL").select("a", "b"))
        pairs = stored_candidates.join(edges[-1], ["a", "b"], "left_anti").selectExpr(
            "a", "b", "undecided.cell_a AS parent_a", "undecided.cell_b AS parent_b"
        )
        if finer_layer is None or pairs.isEmpty():
            break
        children = finer_layer.under(layer.level)
        for side in "ab":
            columns = [f"{name}_{side}" for name in children.rows.columns]
            pairs = lookup_join(pairs, children.renamed(*columns), [f"parent_{side}"])
    return reduce(DataFrame.union, edges)
