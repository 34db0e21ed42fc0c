"""Find the nearest polygon boundary for each point, at any distance.

Grid cells are grouped into a hierarchical index of square nodes whose root covers the whole map. The search descends
level by level using branch and bound (Roussopoulos, Kelley and Vincent, SIGMOD 1995). Each node stores the bounding
box of its boundaries and one sample edge. The nearest sample gives an upper bound on the distance, which prunes all
nodes whose box is farther away. A point far outside the map is thus compared with a strip of coast, not every polygon.

In dense areas, nearby points would repeat the same traversal. They share one instead, as a *tile*, and are then
compared with the few edges that can be nearest to any point in the tile's bounding box. Neighbouring tiles in turn
traverse the upper levels together, as a *district*, so the traversal depth per tile does not grow with the map extent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.functions.geometry import (
    Box,
    bbox_fields,
    squared_bbox_distance,
    squared_distance,
)
from zonetally.geography import InputError
from zonetally.operators.joins import HOT_KEY_ROWS, has_hot_key, hot_keys, salted_join
from zonetally.operators.tagging import Atlas
from zonetally.runtime import (
    ScratchSpace,
    materialize,
    run_concurrently,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

# Number of children along each axis of an index node.
_FAN_OUT = 8
_ROUNDING_TOLERANCE = 1e-12
_TIE_TOLERANCE = 1e-6

# Tiles are just wide enough to hold this many distinct points on average.
_POINTS_PER_TILE = 64
# Above this many candidate edges, it is cheaper to search a tile's points individually.
_TILE_EDGES = 2_048
_TILE_BBOX_COLUMNS = ("west", "south", "east", "north")
_PAIRS_PER_BATCH = 16_384

# A district has the width of the smallest index nodes that span at least this many tiles per side.
_DISTRICT_TILES = 4
_CHILDREN_AGG = "collect_list(struct(node, xmin, ymin, xmax, ymax, sample)) AS children"


def with_nearest(
    points: DataFrame,
    atlas: Atlas,
    column: str = "geoid10",
    tie: float = _TIE_TOLERANCE,
) -> DataFrame:
    """Add the label of the nearest ring in one atlas ``column``, and its ``distance``, to points (``x``, ``y``).

    Labels within ``tie`` of the minimum distance are tied, and the smallest is chosen. Both values are null if
    coordinates are missing or there are no polygons. Duplicate points are searched once. ``points`` is read several times.
    """
    nearest = _find_nearest_rings(_distinct_points(points), atlas, column, tie)
    return salted_join(points.drop(column, "distance"), nearest, ["x", "y"], "left")


def with_nearest_polygon(
    points: DataFrame, atlas: Atlas, column: str, tie: float = _TIE_TOLERANCE
) -> DataFrame:
    """Like ``with_nearest``, but a point inside a polygon gets distance 0 and the label assigned by ``Atlas.tag``."""
    atlas = replace(atlas, patches=materialize(atlas.patches))
    tagged = materialize(
        atlas.tag(_distinct_points(points), ("x", "y"), crowds_like=points).select(
            "x", "y", column
        )
    )
    inside = tagged.filter(F.col(column).isNotNull()).withColumn("distance", F.lit(0.0))
    outside = _find_nearest_rings(
        tagged.filter(F.col(column).isNull()).drop(column), atlas, column, tie
    )
    return salted_join(
        points.drop(column, "distance"), inside.unionByName(outside), ["x", "y"], "left"
    )


def snap_to_nearest(
    tagged: DataFrame, atlas: Atlas, reach: float, columns: Sequence[str] = ("geoid10",)
) -> DataFrame:
    """Fill null labels in ``columns`` with the nearest label within a maximum distance of ``reach``.

    This recovers parcels drawn just offshore, and only suits layers that are meant to cover all land.
    ``snapped_by`` is a point's largest snap distance, or null if its labels are unchanged. ``tagged`` should be materialized.
    """
    if not reach >= 0:
        raise InputError(f"the reach must be a distance, not {reach}")
    atlas = replace(
        atlas,
        patches=materialize(atlas.patches.filter(F.col("target").isin(list(columns)))),
    )
    has_null_label = reduce(or_, (F.col(column).isNull() for column in columns))

    def find_nearest(column: str) -> DataFrame:
        matches = _find_nearest_rings(
            _distinct_points(tagged.filter(F.col(column).isNull())),
            atlas,
            column,
            _TIE_TOLERANCE,
            reach,
        )
        return matches.filter(F.col("distance") <= reach).withColumnsRenamed(
            {column: "_nearest", "distance": "_gap"}
        )

    unsnapped = tagged.withColumn("snapped_by", F.lit(None).cast("double"))
    snapped = unsnapped.filter(has_null_label)
    for column, matches in zip(
        columns,
        run_concurrently(
            tagged.sparkSession, [partial(find_nearest, name) for name in columns]
        ),
    ):
        fill_exprs = {
            column: F.coalesce(column, "_nearest"),
            "snapped_by": F.greatest("snapped_by", "_gap"),
        }
        snapped = (
            salted_join(snapped, matches, ["x", "y"], "left")
            .withColumns(fill_exprs)
            .select(unsnapped.columns)
        )
    return unsnapped.filter(~has_null_label).union(materialize(snapped))


def _distinct_points(points: DataFrame) -> DataFrame:
    return points.select("x", "y").dropna().distinct()


def _find_nearest_rings(
    points: DataFrame, atlas: Atlas, column: str, tie: float, reach: float = math.inf
) -> DataFrame:
    """Find the nearest ring for distinct points. Points with no ring within ``reach`` may be pruned early."""
    with ScratchSpace(points.sparkSession) as scratch:
        outlines = scratch.materialize(
            _boundary_patches(atlas.patches.filter(F.col("target") == column))
        )
        search = _NearestSearch(
            outlines,
            _build_index_levels(outlines, scratch),
            scratch,
            float(tie),
            float(reach),
        )
        points = scratch.materialize(points)
        side = _estimate_tile_size(points, atlas.grid.cell_size)
        matches = search.by_tile(points, side) if side else search.by_spot(points)
        return materialize(matches.withColumnRenamed("label", column))


@dataclass(frozen=True)
class _NearestSearch:
    """Per-point and per-tile searches over materialized points. Both return the same ``label`` and ``distance``."""

    outlines: DataFrame
    levels: dict[float, DataFrame]
    scratch: ScratchSpace
    tie: float
    reach: float

    def by_spot(self, points: DataFrame) -> DataFrame:
        sample_distance = f"sqrt({squared_distance('sample', 'x', 'y')})"
        candidates = self._candidates(
            _with_root_node(points),
            ("x", "y", "x", "y"),
            list(self.levels.values()),
            sample_distance,
        )
        edge_distance = f"sqrt(array_min(transform(edges, e -> {squared_distance('e', 'x', 'y')}))) AS gap"
        distances = salted_join(candidates, self.outlines, ["node"]).selectExpr(
            "x", "y", "label", edge_distance
        )
        tied = distances.selectExpr(
            "*", "min(gap) OVER (PARTITION BY x, y) AS distance"
        ).filter(f"gap <= distance + {self.tie!r}D")
        return tied.groupBy("x", "y").agg(
            F.min("label").alias("label"), F.min("gap").alias("distance")
        )

    def by_tile(self, points: DataFrame, side: float) -> DataFrame:
        tiles = self.scratch.materialize(_group_into_tiles(points, side))
        bboxes = tiles.drop("spots").filter(
            "east - west + north - south < double('inf')"
        )
        candidates = salted_join(
            self._tile_candidates(bboxes, side).select("tile", "node"),
            self.outlines,
            ["node"],
        )
        edges = self.scratch.materialize(
            candidates.selectExpr(
                "tile",
                "label",
                "edges",
                "sum(size(edges)) OVER (PARTITION BY tile) AS n_edges",
            )
            .filter(f"n_edges <= {_TILE_EDGES}")
            .selectExpr("tile", "label IS NULL AS unlabelled", "label", "inline(edges)")
            .groupBy("tile")
            .agg(
                F.expr(
                    "sort_array(collect_set(struct(unlabelled, label, x1, y1, x2, y2))) AS edges"
                )
            )
        )
        # Force a sort-merge join: edges shared by tiles compress well, so Spark's file-based size estimate is too low.
        joined = tiles.join(edges.hint("merge"), "tile").select("spots", "edges")
        output_template = joined.selectExpr(
            "spots[0].x AS x",
            "spots[0].y AS y",
            "edges[0].label AS label",
            "0D AS distance",
        )
        matches = joined.mapInArrow(
            partial(_find_nearest_in_tiles, self.tie),
            output_template.schema.toNullable(),
        )
        unmatched = self.scratch.materialize(
            tiles.join(edges, "tile", "left_anti").selectExpr("inline(spots)")
        )
        return (
            matches if unmatched.isEmpty() else matches.union(self.by_spot(unmatched))
        )

    def _tile_candidates(self, tiles: DataFrame, side: float) -> DataFrame:
        """Find each tile's candidate cells, starting from its district's candidate nodes."""
        levels = list(self.levels.values())
        coarse_widths = [
            width for width in self.levels if width >= side * _DISTRICT_TILES
        ]
        # Filtering a district's candidates adds a step, so it only pays off if it replaces at least two upper levels.
        if len(coarse_widths) < 3:
            return self._candidates(_with_root_node(tiles), _TILE_BBOX_COLUMNS, levels)
        width, *upper_widths = coarse_widths
        lower = levels[: -len(upper_widths)]
        upper = levels[-len(upper_widths) :]
        keyed_tiles = tiles.withColumn(
            "node", F.expr(_grid_key(width, "west", "south"))
        )
        bbox_aggs = (
            agg_fn(name).alias(name)
            for agg_fn, name in zip((F.min, F.min, F.max, F.max), _TILE_BBOX_COLUMNS)
        )
        districts = keyed_tiles.groupBy(F.col("node").alias("district")).agg(*bbox_aggs)
        candidates = self._candidates(
            _with_root_node(districts), _TILE_BBOX_COLUMNS, upper
        ).select("district", "node")
        children = (
            salted_join(candidates, lower[-1].drop("children"), ["node"])
            .groupBy("district")
            .agg(F.expr(_CHILDREN_AGG))
        )
        district_level = self.scratch.materialize(
            children.withColumnRenamed("district", "node")
        )
        return self._candidates(
            keyed_tiles, _TILE_BBOX_COLUMNS, [*lower, district_level]
        )

    def _candidates(
        self,
        places: DataFrame,
        bbox: Box,
        levels: list[DataFrame],
        sample_distance: str = "bound",
    ) -> DataFrame:
        """Pair each row with every ``node`` below ``levels`` that may hold the nearest edge to a point in its ``bbox``.

        The traversal starts from each row's own ``node``, which must belong to the last of ``levels``.
        """
        keys, (west, south, east, north) = places.drop("node").columns, bbox
        within_bound = f"gap <= bound * (1 + {_ROUNDING_TOLERANCE!r}D) + {self.tie!r}D"
        # Array lambdas are interpreted, so they use only one endpoint per sample. Unpruned nodes get ``sample_distance``.
        dx, dy = (
            (
                f"({coord} - {low})"
                if low == high
                else f"greatest({coord} - {low}, {high} - {coord})"
            )
            for coord, low, high in (("a", west, east), ("b", south, north))
        )
        endpoint_sq_distances = f"zip_with(children.sample.x1, children.sample.y1, (a, b) -> {dx} * {dx} + {dy} * {dy})"
        shared_bound = f"min(least(bound, {sample_distance})) OVER (PARTITION BY {', '.join(keys)}) AS bound"
        candidates = self.scratch.materialize(
            places.withColumn("bound", F.lit(self.reach))
        )
        for level in reversed(levels):
            children = (
                salted_join(candidates, level.select("node", "children"), ["node"])
                .selectExpr(
                    *keys,
                    f"least(bound, sqrt(array_min({endpoint_sq_distances}))) AS bound",
                    "children",
                )
                .selectExpr(*keys, "bound", "inline(children)")
                .selectExpr(
                    "*", f"sqrt({squared_bbox_distance(bbox_fields(''), bbox)}) AS gap"
                )
            )
            remaining = children.filter(within_bound).selectExpr(
                *keys, "node", "gap", shared_bound
            )
            candidates = self.scratch.materialize(
                remaining.filter(within_bound).drop("gap")
            )
        return candidates


def _with_root_node(places: DataFrame) -> DataFrame:
    return places.selectExpr("*", "0L AS node")


def _grid_key(side: float, x: str = "x", y: str = "y") -> str:
    return f"xxhash64(floor({x} / {side!r}D), floor({y} / {side!r}D))"


def _estimate_tile_size(points: DataFrame, cell_size: float) -> float | None:
    """Estimate the tile width, or return None if the points are too sparse to tile. Only affects performance."""
    sides = [cell_size * 2.0**power for power in range(-3, 9)]
    counts = (f"approx_count_distinct({_grid_key(side)}, 0.1)" for side in sides)
    n_points, *n_tiles = points.selectExpr("count(*)", *counts).first()
    return next(
        (
            side
            for side, n in zip(sides, n_tiles)
            if 0 < n * _POINTS_PER_TILE <= n_points
        ),
        None,
    )


def _group_into_tiles(points: DataFrame, side: float) -> DataFrame:
    """Return each ``tile`` with its points (``spots``) and bounding box. Hot grid squares are salted into several tiles."""
    keyed_points = points.withColumn("square", F.expr(_grid_key(side)))
    hot = hot_keys(keyed_points, ["square"])
    n_salts = math.ceil(max(hot.values(), default=1) / HOT_KEY_ROWS)
    salt = F.when(
        has_hot_key(["square"], hot), F.expr(f"pmod(xxhash64(x, y), {n_salts})")
    )
    bbox_aggs = (
        F.expr(f"{expr} AS {name}")
        for name, expr in zip(
            _TILE_BBOX_COLUMNS, ("min(x)", "min(y)", "max(x)", "max(y)")
        )
    )
    partitioned = keyed_points.select(
        F.xxhash64("square", salt).alias("tile"), "x", "y"
    ).repartition("tile")
    return partitioned.groupBy("tile").agg(
        *bbox_aggs, F.expr("collect_list(struct(x, y)) AS spots")
    )


def _find_nearest_in_tiles(
    tie: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the nearest of a tile's ``edges`` for each of its points. Edges are sorted by label, so ties go to the first."""
    for tiles in batches:
        points, edges = (column.flatten() for column in tiles.columns)
        point_offsets, edge_offsets = (
            np.append(0, column.value_lengths().to_numpy().cumsum())
            for column in tiles.columns
        )
        coords = np.array([points.field(name).to_numpy() for name in ("x", "y")], float)
        endpoints = np.array(
            [edges.field(name).to_numpy() for name in ("x1", "y1", "x2", "y2")], float
        )
        min_distance = np.empty(len(points))
        nearest_edge = np.empty(len(points), np.int64)
        for start, stop, edge_start, edge_stop in zip(
            point_offsets, point_offsets[1:], edge_offsets, edge_offsets[1:]
        ):
            chunk_size = _PAIRS_PER_BATCH // (edge_stop - edge_start) + 1
            for chunk in (
                slice(offset, min(offset + chunk_size, stop))
                for offset in range(start, stop, chunk_size)
            ):
                distances = _segment_distances(
                    *coords[:, chunk, None], *endpoints[:, edge_start:edge_stop]
                )
                min_distance[chunk] = np.fmin.reduce(distances, axis=1)
                nearest_edge[chunk] = edge_start + (
                    distances <= min_distance[chunk, None] + tie
                ).argmax(axis=1)
        columns = [
            *points.flatten(),
            edges.field("label").take(nearest_edge),
            pa.array(min_distance),
        ]
        yield pa.record_batch(columns, ["x", "y", "label", "distance"])


def _segment_distances(
    x: np.ndarray,
    y: np.ndarray,
    x1: np.ndarray,
    y1: np.ndarray,
    x2: np.ndarray,
    y2: np.ndarray,
) -> np.ndarray:
    """Compute point-to-segment distances: the square root of ``squared_distance``, using identical arithmetic."""
    run = x2 - x1
    rise = y2 - y1
    dx = x - x1
    dy = y - y1
    sq_length = run**2 + rise**2
    dot = dx * run + dy * rise
    sq_distance_past_start = np.where(
        dot >= sq_length,
        (x - x2) ** 2 + (y - y2) ** 2,
        (run * dy - dx * rise) ** 2 / sq_length,
    )
    return np.sqrt(np.where(dot <= 0, dx**2 + dy**2, sq_distance_past_start))


def _boundary_patches(patches: DataFrame) -> DataFrame:
    """Select the patches that have edges, with their cell as ``node`` and the edges' bounding box clipped to it."""
    xs, ys = (f"concat(patch_edges.{axis}1, patch_edges.{axis}2)" for axis in "xy")
    return patches.filter("size(patch_edges) > 0").selectExpr(
        "cell AS node",
        "label",
        "patch_edges AS edges",
        "patch_cell_left AS corner_x",
        "patch_cell_bottom AS corner_y",
        "patch_cell_size AS side",
        f"greatest(array_min({xs}), patch_cell_left) AS xmin",
        f"greatest(array_min({ys}), patch_cell_bottom) AS ymin",
        f"least(array_max({xs}), patch_cell_left + patch_cell_size) AS xmax",
        f"least(array_max({ys}), patch_cell_bottom + patch_cell_size) AS ymax",
    )


def _build_index_levels(
    outlines: DataFrame, scratch: ScratchSpace
) -> dict[float, DataFrame]:
    """Build the index bottom-up, with one ``node``/``children`` table per node width. The last holds only the root, 0."""
    span = "greatest(max(corner_x) - min(corner_x), max(corner_y) - min(corner_y))"
    extent = outlines.selectExpr(
        "min(corner_x)", "min(corner_y)", span, "min(side)"
    ).first()
    west, south, span, side = (0.0, 0.0, 0.0, 1.0) if extent[0] is None else extent
    node_aggs = [
        *(
            F.min(name).alias(name)
            for name in ("corner_x", "corner_y", "xmin", "ymin", "sample")
        ),
        *(F.max(name).alias(name) for name in ("xmax", "ymax")),
    ]
    nodes = (
        outlines.withColumn("sample", F.expr("array_min(edges)"))
        .groupBy("node")
        .agg(*node_aggs)
    )
    levels = {}
    while side <= span or not levels:
        side *= _FAN_OUT
        parent_key = f"xxhash64(floor((corner_x - {west!r}D) / {side!r}D), floor((corner_y - {south!r}D) / {side!r}D))"
        by_parent = nodes.withColumn(
            "parent", F.expr(parent_key if side <= span else "0L")
        ).groupBy("parent")
        nodes = scratch.materialize(
            by_parent.agg(F.expr(_CHILDREN_AGG), *node_aggs).withColumnRenamed(
                "parent", "node"
            )
        )
        levels[side] = nodes
    return levels
