"""Polygon overlay: compute the share of each block's area that falls in each zone.

Within a grid cell, the intersection area is the integral over y of the scanline length inside both
the block and the zone. That length is linear between the y-coordinates of vertices and edge
intersections, so one scanline per slab gives an exact result. Cells with too many edges fall back
to evenly spaced scanlines, using enough of them to keep the share within the tolerance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.functions.geometry import holds, contains_first_vertex, x_on_edge
from zonetally.functions.text import let
from zonetally.operators.grid import Grid
from zonetally.operators.polygons import polygon_moments

# Floating-point error from coincident zone and block boundaries stays well below this share.
_EPSILON = 1e-9


def area_shares(
    block_shapes: DataFrame, zones: DataFrame, tolerance: float = 0.015
) -> DataFrame:
    """Compute ``area_share`` for each overlapping block and ``zone_label``, accurate to within ``tolerance``.

    A zone is the union of its polygons, so any area where they overlap is counted once.
    """
    blocks = block_shapes.select("geoid10", "rings")
    zones = zones.select("zone_label", "rings")
    grid = Grid.fitted_to(blocks.select("rings").union(zones.select("rings")))
    polygon_areas = polygon_moments(blocks).select("geoid10", "polygon", "area")
    pair_keys = ("geoid10", "polygon", "zone_label")

    windows = _build_overlay_windows(grid, blocks, zones).join(
        polygon_areas, ["geoid10", "polygon"]
    )
    # A block polygon with no nearby zone edge is fully inside or outside, so testing its first vertex is enough.
    flagged_windows = windows.selectExpr(
        "*",
        f"bool_or(size(zone_edges) > 0) OVER (PARTITION BY {', '.join(pair_keys)}) AS on_border",
    )
    contained_area = (
        f"if(exists(zone_patches, z -> {contains_first_vertex('z.', 'a_')}), area, 0)"
    )
    overlaps = (
        _with_slabs(flagged_windows, tolerance)
        .groupBy("geoid10", "zone_label")
        .agg(
            F.expr(
                f"sum(if(on_border, {_intersection_area()}, {contained_area})) AS common_area"
            )
        )
    )
    block_areas = polygon_areas.groupBy("geoid10").agg(
        F.expr("sum(area) AS block_area")
    )
    shares = overlaps.join(block_areas, "geoid10").filter(
        f"common_area > {_EPSILON} * block_area AND block_area > 0"
    )
    return shares.selectExpr(
        "geoid10", "zone_label", "least(common_area / block_area, 1D) AS area_share"
    )


def _build_overlay_windows(
    grid: Grid, blocks: DataFrame, zones: DataFrame
) -> DataFrame:
    """Build a clipping window, with the edges in it, for each block patch (``a_`` columns) and zone.

    The window is the intersection of the grid cell and the block polygon's bounding box.
    """
    pairs = grid.nearby_patches(blocks, zones).withColumnRenamed("a_polygon", "polygon")
    zone_patch_fields = ", ".join(
        f"b_{field} AS {field}"
        for field in ("cell_left", "cell_bottom", "edges", "odd")
    )
    grouped = pairs.groupBy("cell", "geoid10", "polygon", "zone_label").agg(
        *(
            F.expr(f"first({column}) AS {column}")
            for column in pairs.columns
            if column.startswith("a_")
        ),
        F.expr(f"collect_list(struct({zone_patch_fields})) AS zone_patches"),
    )
    windows = grouped.selectExpr(
        "*",
        "greatest(a_xmin, a_cell_left) AS west",
        "least(a_xmax, a_cell_left + a_cell_size) AS east",
        "greatest(a_ymin, a_cell_bottom) AS south",
        "least(a_ymax, a_cell_bottom + a_cell_size) AS north",
    )
    in_window = "e -> e.y1 <= north AND south <= e.y2 AND least(e.x1, e.x2) <= east AND west <= greatest(e.x1, e.x2)"
    return windows.selectExpr(
        "*",
        f"filter(flatten(zone_patches.edges), {in_window}) AS zone_edges",
        f"filter(a_edges, {in_window}) AS block_edges",
    )


def _with_slabs(windows: DataFrame, tolerance: float) -> DataFrame:
    """Add ``edges`` and ``heights``, the y-coordinates that split a window on a zone boundary into slabs."""
    # The midpoint rule's error is bounded by half the slab height times the total width of all edges.
    # Each window's error budget is proportional to its share of the polygon's bounding box.
    total_width = "aggregate(edges, 0D, (total, e) -> total + least(abs(e.x2 - e.x1), east - west))"
    bbox_area = "(a_xmax - a_xmin) * (a_ymax - a_ymin)"
    n_uniform_slabs = f"ceil(try_divide({total_width} * {bbox_area}, 2 * {tolerance!r}D * (east - west) * area))"
    with_counts = windows.selectExpr(
        "*", "if(on_border, concat(block_edges, zone_edges), NULL) AS edges"
    ).selectExpr("*", f"greatest({n_uniform_slabs}, 1) AS n_even")
    uniform_heights = "transform(sequence(1, n_even), step -> south + (north - south) * step / n_even)"
    exact_heights = f"concat(edges.y1, edges.y2, {_crossing_heights()})"
    return with_counts.selectExpr(
        "*", f"if(size(edges) > n_even, {uniform_heights}, {exact_heights}) AS heights"
    )


def _crossing_heights() -> str:
    """Return SQL for the y-coordinates where edges cross each other or a window side; other pairs yield null."""
    sides = ", ".join(
        f"struct({x} AS x1, south AS y1, {x} AS x2, north AS y2)"
        for x in ("west", "east")
    )
    low = "greatest(e.y1, f.y1)"
    high = "least(e.y2, f.y2)"
    dx_low, dx_high = (
        f"({x_on_edge('e', y)} - {x_on_edge('f', y)})" for y in (low, high)
    )
    crossing_y = f"""CASE WHEN {low} >= {high} THEN NULL
        WHEN {dx_low} * {dx_high} < 0 THEN {low} + ({high} - {low}) * {dx_low} / ({dx_low} - {dx_high}) END"""
    remaining_edges = f"concat(slice(edges, place + 2, size(edges)), array({sides}))"
    return f"flatten(transform(edges, (e, place) -> transform({remaining_edges}, f -> {crossing_y})))"


def _intersection_area() -> str:
    def intersection_length(y: str) -> str:
        def in_intersection(x: str) -> str:
            return f"double({holds('a_', x, y)} AND exists(zone_patches, z -> {holds('z.', x, y)}))"

        x_crossings = f"transform(edges, e -> CASE WHEN e.y1 <= {y} AND {y} < e.y2 THEN {x_on_edge('e', y)} END)"
        return _midpoint_sum("x", "west", "east", x_crossings, in_intersection)

    return _midpoint_sum("y", "south", "north", "heights", intersection_length)


def _midpoint_sum(
    axis: str, start: str, stop: str, breakpoints: str, integrand: Callable[[str], str]
) -> str:
    """Return SQL for the midpoint-rule integral from ``start`` to ``stop``, subdivided at ``breakpoints``."""
    acc = f"done_{axis}"
    end = f"end_{axis}"
    midpoint = f"middle_{axis}"
    endpoints = f"array_append(sort_array(filter({breakpoints}, {end} -> {start} < {end} AND {end} < {stop})), {stop})"
    midpoint_value = let(midpoint, f"({acc}.at + {end}) / 2", integrand(midpoint))
    increment = f"if({end} > {acc}.at, ({end} - {acc}.at) * {midpoint_value}, 0)"
    return f"""aggregate({endpoints}, struct({start} AS at, 0D AS total),
        ({acc}, {end}) -> struct({end} AS at, {acc}.total + {increment} AS total)).total"""
