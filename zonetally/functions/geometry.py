"""Planar geometry as SQL strings, so predicates can be nested in array lambdas and join conditions.

An *edge* is ``struct<x1, y1, x2, y2>`` with ``y1 <= y2``. Two polygons that share an edge therefore
evaluate identical arithmetic on it, so a point on that edge is assigned to exactly one of them.

A *patch* is the grid index entry for one polygon in one cell (see ``operators.grid``). It is referenced by
its field prefix: ``"a_"`` for columns such as ``a_edges``, ``"z."`` for a struct ``z``.
"""

from __future__ import annotations

# Bounding box as (xmin, ymin, xmax, ymax) SQL expressions.
Box = tuple[str, str, str, str]


def ring_segments(ring: str) -> str:
    """Pair each vertex of a ring with the next, as an array of two-field structs."""
    return f"arrays_zip({ring}, {_rotate_ring(ring)})"


def transform_ring_segments(ring: str, value: str) -> str:
    """Map each ring segment to ``value``, a SQL expression over its endpoints ``tail`` and ``head``."""
    return f"zip_with({ring}, {_rotate_ring(ring)}, (tail, head) -> {value})"


def upward_edge(start: str, end: str) -> str:
    """Build the edge between two vertices, normalized to be independent of the ring's winding order."""
    is_upward = (
        f"({start}.y < {end}.y OR ({start}.y = {end}.y AND {start}.x < {end}.x))"
    )
    return f"""struct(if({is_upward}, {start}.x, {end}.x) AS x1, if({is_upward}, {start}.y, {end}.y) AS y1,
        if({is_upward}, {end}.x, {start}.x) AS x2, if({is_upward}, {end}.y, {start}.y) AS y2)"""


def x_on_edge(edge: str, y: str) -> str:
    """Interpolate the x coordinate of a non-horizontal edge at ``y``."""
    return f"({edge}.x1 + ({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) / ({edge}.y2 - {edge}.y1))"


def holds(patch: str, x: str, y: str) -> str:
    """Test whether the polygon contains a point in the patch's cell, by leftward ray casting (even-odd rule).

    Left and bottom edges are inclusive. The patch stores only the edges near its cell; ``odd`` is the
    precomputed crossing parity of the edges further left, taken along the bottom of the cell.
    As y increases, that parity flips only where a stored edge ends left of the cell and connects to them.
    """
    lower_end_flips, upper_end_flips = (
        f"(e.x{end} < {patch}cell_left AND {patch}cell_bottom <= e.y{end})"
        for end in (1, 2)
    )
    flips_parity = f"(e.y1 <= {y} AND {lower_end_flips} != if({y} < e.y2, {_orientation('e', x, y)} <= 0, {upper_end_flips}))"
    return (
        f"aggregate({patch}edges, {patch}odd, (inside, e) -> inside != {flips_parity})"
    )


def contains_first_vertex(patch: str, other: str) -> str:
    """Test whether the first vertex of ``other``'s polygon is in the shared cell and inside ``patch``'s polygon."""
    x, y = f"{other}x0", f"{other}y0"
    in_cell = (
        f"{other}{side} <= {coord} AND {coord} < {other}{side} + {other}cell_size"
        for side, coord in (("cell_left", x), ("cell_bottom", y))
    )
    return f"({' AND '.join(in_cell)} AND {holds(patch, x, y)})"


def edge_intersects_square(edge: str, x: str, y: str, radius: str) -> str:
    """Test whether an edge intersects the axis-aligned square with centre ``(x, y)`` and half-width ``radius``."""
    return f"""({edge}.y1 <= {y} + {radius} AND {y} - {radius} <= {edge}.y2
        AND least({edge}.x1, {edge}.x2) <= {x} + {radius} AND {x} - {radius} <= greatest({edge}.x1, {edge}.x2)
        AND abs({_orientation(edge, x, y)}) <= {radius} * (abs({edge}.x2 - {edge}.x1) + {edge}.y2 - {edge}.y1))"""


def within_boundary_distance(patch: str, x: str, y: str, distance: str) -> str:
    """Test whether a point is at most ``distance`` from an edge of the patch. Avoids square roots to stay exact."""
    max_dist_sq = _square(distance)
    length_sq, dot_product, lower_dist_sq, upper_dist_sq = _projection("e", x, y)
    return f"""exists({patch}edges, e -> CASE
        WHEN {dot_product} <= 0 THEN {lower_dist_sq} <= {max_dist_sq}
        WHEN {dot_product} >= {length_sq} THEN {upper_dist_sq} <= {max_dist_sq}
        ELSE {_square(_orientation("e", x, y))} <= {max_dist_sq} * {length_sq} END)"""


def squared_distance(edge: str, x: str, y: str) -> str:
    """Return the squared distance from a point to the nearest point on an edge."""
    length_sq, dot_product, lower_dist_sq, upper_dist_sq = _projection(edge, x, y)
    return f"""CASE WHEN {dot_product} <= 0 THEN {lower_dist_sq} WHEN {dot_product} >= {length_sq} THEN {upper_dist_sq}
        ELSE {_square(_orientation(edge, x, y))} / {length_sq} END"""


def squared_bbox_distance(first: Box, second: Box) -> str:
    """Return the squared distance between two bounding boxes, a lower bound for the geometries they contain."""
    gaps = (
        f"greatest({first[axis]} - {second[axis + 2]}, {second[axis]} - {first[axis + 2]}, 0D)"
        for axis in (0, 1)
    )
    return f"({' + '.join(map(_square, gaps))})"


def squared_boundary_distance(first: str, second: str, max_distance: str) -> str:
    """Return the squared distance between two disjoint patch boundaries. May overestimate beyond ``max_distance``.

    The minimum distance between non-crossing edges occurs at an endpoint. Bounding box checks prune most pairs.
    """
    edge_pairs = (("e", "f"), ("f", "e"))
    endpoint_dists_sq = (
        squared_distance(edge, f"{other}.x{end}", f"{other}.y{end}")
        for edge, other in edge_pairs
        for end in "12"
    )
    prune_threshold = f"least(best, {_square(max_distance)})"
    min_dist_sq = f"""aggregate({first}edges, best, (best, e) ->
        if({squared_bbox_distance(_edge_bbox("e"), _edge_bbox("f"))} > {prune_threshold}, best, least(best, {", ".join(endpoint_dists_sq)})))"""
    return f"""aggregate({second}edges, double('inf'), (best, f) ->
        if({squared_bbox_distance(bbox_fields(first), _edge_bbox("f"))} > {prune_threshold}, best, {min_dist_sq}))"""


def bbox_fields(prefix: str) -> Box:
    """Return the prefixed bounding box fields ``xmin``, ``ymin``, ``xmax`` and ``ymax``."""
    return f"{prefix}xmin", f"{prefix}ymin", f"{prefix}xmax", f"{prefix}ymax"


def in_bbox(patch: str, x: str, y: str) -> str:
    """Test whether a point lies in the polygon's bounding box."""
    return f"({patch}xmin <= {x} AND {x} <= {patch}xmax AND {patch}ymin <= {y} AND {y} <= {patch}ymax)"


def bboxes_intersect(first: str, second: str) -> str:
    """Test whether the bounding boxes of two polygons overlap or touch."""
    return (
        f"({first}xmin <= {second}xmax AND {second}xmin <= {first}xmax"
        f" AND {first}ymin <= {second}ymax AND {second}ymin <= {first}ymax)"
    )


def boundaries_intersect(first: str, second: str) -> str:
    """Test whether an edge of one patch crosses or touches an edge of the other."""
    extents_overlap = (
        "e.y1 <= f.y2 AND f.y1 <= e.y2"
        " AND least(e.x1, e.x2) <= greatest(f.x1, f.x2) AND least(f.x1, f.x2) <= greatest(e.x1, e.x2)"
    )
    edges_intersect = (
        f"{extents_overlap} AND {_straddles('e', 'f')} AND {_straddles('f', 'e')}"
    )
    return f"exists({second}edges, f -> exists({first}edges, e -> {edges_intersect}))"


def polygons_intersect(first: str, second: str) -> str:
    """Test whether two patches show that their polygons intersect, boundaries included.

    True if the boundaries intersect or one polygon contains the other's first vertex.
    """
    return f"({contains_first_vertex(second, first)} OR {contains_first_vertex(first, second)} OR {boundaries_intersect(first, second)})"


def _rotate_ring(ring: str) -> str:
    return f"concat(slice({ring}, 2, size({ring})), slice({ring}, 1, 1))"


def _edge_bbox(edge: str) -> Box:
    return (
        f"least({edge}.x1, {edge}.x2)",
        f"{edge}.y1",
        f"greatest({edge}.x1, {edge}.x2)",
        f"{edge}.y2",
    )


def _projection(edge: str, x: str, y: str) -> tuple[str, str, str, str]:
    """Return the squared edge length, the point's dot product along the edge, and its squared distance to each endpoint."""
    length_sq = (
        f"({_square(f'{edge}.x2 - {edge}.x1')} + {_square(f'{edge}.y2 - {edge}.y1')})"
    )
    dot_product = f"(({x} - {edge}.x1) * ({edge}.x2 - {edge}.x1) + ({y} - {edge}.y1) * ({edge}.y2 - {edge}.y1))"
    return (
        length_sq,
        dot_product,
        *(
            f"{_square(f'{x} - {edge}.x{end}')} + {_square(f'{y} - {edge}.y{end}')}"
            for end in "12"
        ),
    )


def _orientation(edge: str, x: str, y: str) -> str:
    """Return the cross product: positive if the point is left of the upward edge, negative if right, 0 if collinear."""
    return f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({x} - {edge}.x1) * ({edge}.y2 - {edge}.y1))"


def _straddles(edge: str, line: str) -> str:
    lower_orientation, upper_orientation = (
        _orientation(line, f"{edge}.x{end}", f"{edge}.y{end}") for end in (1, 2)
    )
    return f"signum({lower_orientation}) * signum({upper_orientation}) <= 0"


def _square(value: str) -> str:
    return f"(({value}) * ({value}))"
