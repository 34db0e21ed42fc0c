"""Derive bounding boxes, edges, areas, centroids and interior points from polygon tables.

A *shapes* table has one row per polygon: ``rings`` (the exterior ring, then any holes) plus
columns that identify the feature the polygon belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.functions.geometry import (
    transform_ring_segments,
    ring_segments,
    upward_edge,
    x_on_edge,
)
from zonetally.functions.text import let

_N_SCAN_LINES = 5


def owner_columns(shapes: DataFrame) -> list[str]:
    """Return the columns that identify the feature a polygon belongs to."""
    return [column for column in shapes.columns if column not in ("rings", "reach")]


def with_bounding_boxes(shapes: DataFrame) -> DataFrame:
    """Drop null or empty polygons, then add a bounding box and a ``polygon`` hash shared by duplicate rows."""
    return shapes.filter("size(get(rings, 0)) > 0").selectExpr(
        "*",
        "xxhash64(*) AS polygon",
        "array_min(rings[0].x) AS xmin",
        "array_min(rings[0].y) AS ymin",
        "array_max(rings[0].x) AS xmax",
        "array_max(rings[0].y) AS ymax",
    )


def first_vertices(shapes: DataFrame) -> DataFrame:
    """Return each polygon's first vertex (``x``, ``y``), a cheap way to estimate spatial density."""
    return (
        shapes.selectExpr("get(get(rings, 0), 0) AS vertex")
        .filter("vertex IS NOT NULL")
        .select("vertex.*")
    )


def vertex_bytes(shapes: DataFrame) -> int:
    """Return the size of all coordinates in bytes. Counts vertices because the shapes may not be file-backed."""
    return 16 * (shapes.selectExpr("sum(array_size(flatten(rings)))").first()[0] or 0)


def directed_segments(shapes: DataFrame) -> DataFrame:
    """Explode ``rings`` into one row per pair of consecutive vertices (``tail``, ``head``), with ``ring_no``."""
    other_columns = [column for column in shapes.columns if column != "rings"]
    rings = shapes.selectExpr(*other_columns, "posexplode(rings) AS (ring_no, ring)")
    return rings.selectExpr(
        *other_columns, "ring_no", f"inline({ring_segments('ring')}) AS (tail, head)"
    )


def polygon_edges(shapes: DataFrame) -> DataFrame:
    """Explode ``rings`` into one row per ``edge``, normalized to be independent of ring orientation."""
    other_columns = [column for column in shapes.columns if column != "rings"]
    segments = directed_segments(shapes).filter("tail.x != head.x OR tail.y != head.y")
    return segments.selectExpr(*other_columns, f"{upward_edge('tail', 'head')} AS edge")


def polygon_moments(shapes: DataFrame) -> DataFrame:
    """Compute each distinct polygon's ``area``, excluding holes, and its first moments multiplied by six.

    The shoelace sums are relative to the bounding box corner to avoid precision loss with large coordinates.
    """
    polygon_keys = [*owner_columns(shapes), "polygon"]
    segments = directed_segments(
        with_bounding_boxes(shapes).dropDuplicates(polygon_keys)
    )
    cross_product = (
        "((tail.x - xmin) * (head.y - ymin) - (head.x - xmin) * (tail.y - ymin))"
    )
    ring_moments = segments.groupBy(*polygon_keys, "ring_no").agg(
        F.expr(f"sum({cross_product}) AS twice_area"),
        F.expr(f"sum((tail.x + head.x + xmin) * {cross_product}) AS moment_x"),
        F.expr(f"sum((tail.y + head.y + ymin) * {cross_product}) AS moment_y"),
    )
    sign = "if(ring_no = 0, 1, -1) * signum(twice_area)"
    return ring_moments.groupBy(*polygon_keys).agg(
        F.expr(f"sum({sign} * twice_area) / 2 AS area"),
        F.expr(f"sum({sign} * moment_x) AS moment_x"),
        F.expr(f"sum({sign} * moment_y) AS moment_y"),
    )


def with_interior_points(shapes: DataFrame) -> DataFrame:
    """Apply ``with_bounding_boxes`` and add ``area`` and a strictly interior point (``x``, ``y``), without a shuffle.

    Unlike a centroid, the point never falls in a concavity or a hole. The bounding box is split into horizontal
    bands, each scanned along the line farthest from any vertex y-coordinate. The point is the midpoint of the
    longest interior span, with spans near the top or bottom weighted lower. The result is deterministic and
    depends only on the rings.
    """
    band_borders = f"transform(sequence(1, {_N_SCAN_LINES - 1}), n -> ymin + (ymax - ymin) * n / {_N_SCAN_LINES})"
    slabs = let(
        "heights",
        f"sort_array(concat(flatten(rings).y, {band_borders}))",
        "zip_with(heights, slice(heights, 2, size(heights)), (low, high) -> struct(high - low, (low + high) / 2 AS y))",
    )
    in_band = f"floor(try_divide(slab.y - ymin, ymax - ymin) * {_N_SCAN_LINES}) = band"
    scanlines = f"transform(sequence(0, {_N_SCAN_LINES - 1}), band -> array_max(filter(slabs, slab -> {in_band})).y)"

    edges = f"flatten(transform(rings, ring -> {transform_ring_segments('ring', upward_edge('tail', 'head'))}))"
    x_crossings = f"transform(filter(edges, e -> e.y1 <= line AND line < e.y2), e -> {x_on_edge('e', 'line')})"
    scored_span = "struct((x - xs[at - 1]) * least(line - ymin, ymax - line), (x + xs[at - 1]) / 2 AS x, line AS y)"
    interior_spans = f"transform(xs, (x, at) -> if(at % 2 = 1, {scored_span}, NULL))"
    best_span = let("xs", f"sort_array({x_crossings})", f"array_max({interior_spans})")
    best_point = let(
        "edges",
        edges,
        f"array_max(transform({let('slabs', slabs, scanlines)}, line -> {best_span}))",
    )

    trapezoid_areas = transform_ring_segments(
        "ring", "(tail.x - xmin + (head.x - xmin)) * (head.y - tail.y) / 2"
    )
    ring_areas = f"transform(rings, (ring, at) -> if(at = 0, 1, -1) * abs({_total(trapezoid_areas)}))"
    with_points = with_bounding_boxes(shapes).selectExpr(
        "*", f"{_total(ring_areas)} AS area", f"{best_point} AS point"
    )
    return with_points.selectExpr("* EXCEPT (point)", "point.x", "point.y")


def block_centroids(block_shapes: DataFrame) -> DataFrame:
    """Compute each block's ``area`` and centroid (``x``, ``y``). Duplicate polygons are counted once."""
    return (
        polygon_moments(block_shapes.select("geoid10", "rings"))
        .groupBy("geoid10")
        .agg(
            F.expr("sum(area) AS area"),
            F.expr("try_divide(sum(moment_x), 6 * sum(area)) AS x"),
            F.expr("try_divide(sum(moment_y), 6 * sum(area)) AS y"),
        )
    )


def _total(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, number) -> total + number)"
