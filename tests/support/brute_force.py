"""Brute-force reference implementations of the geometry, graph and fitting operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np

Ring = Sequence[tuple[float, float]]
Polygon = Sequence[Ring]


def as_polygon(rings: Sequence[Sequence[Mapping[str, float]]]) -> Polygon:
    return tuple(tuple((vertex["x"], vertex["y"]) for vertex in ring) for ring in rings)


def holds(polygon: Polygon, x: float, y: float) -> bool:
    """Test whether the polygon contains a point, using the even-odd rule in exact arithmetic.

    Boundary cases are resolved by shifting the point slightly right and, by a much smaller amount, up.
    """
    px = Fraction(x) + Fraction(1, 10**12)
    py = Fraction(y) + Fraction(1, 10**30)
    inside = False
    for a, b in _segments(polygon):
        if (a[1] <= y) != (b[1] <= y):
            x1, y1, x2, y2 = map(Fraction, (*a, *b))
            inside ^= px < x1 + (x2 - x1) * (py - y1) / (y2 - y1)
    return inside


def squared_distance(polygon: Polygon, x: float, y: float) -> Fraction:
    """Return the exact squared distance from a point to the polygon's nearest ring."""
    distances = []
    for a, b in _segments(polygon):
        x1, y1, x2, y2, px, py = map(Fraction, (*a, *b, x, y))
        t = ((px - x1) * (x2 - x1) + (py - y1) * (y2 - y1)) / (
            (x2 - x1) ** 2 + (y2 - y1) ** 2
        )
        t = min(max(t, 0), 1)
        distances.append(
            (px - x1 - t * (x2 - x1)) ** 2 + (py - y1 - t * (y2 - y1)) ** 2
        )
    return min(distances)


def intersects(first: Polygon, second: Polygon) -> bool:
    """Return whether a vertex of one polygon lies in or on the other, or two of their edges properly cross."""

    def orientation(a, b, point):
        return (b[0] - a[0]) * (point[1] - a[1]) - (b[1] - a[1]) * (point[0] - a[0])

    def covers(polygon, point):
        on_ring = any(
            orientation(a, b, point) == 0 and min(a, b) <= point <= max(a, b)
            for a, b in _segments(polygon)
        )
        return on_ring or holds(polygon, *point)

    return (
        any(covers(first, vertex) for ring in second for vertex in ring)
        or any(covers(second, vertex) for ring in first for vertex in ring)
        or any(
            orientation(a, b, c) * orientation(a, b, d) < 0
            and orientation(c, d, a) * orientation(c, d, b) < 0
            for a, b in _segments(first)
            for c, d in _segments(second)
        )
    )


def squared_polygon_distance(first: Polygon, second: Polygon) -> Fraction:
    """Return the exact squared distance between two polygons."""
    if intersects(first, second):
        return Fraction(0)
    pairs = ((first, second), (second, first))
    return min(
        squared_distance(polygon, *vertex)
        for polygon, other in pairs
        for ring in other
        for vertex in ring
    )


def area(polygon: Polygon) -> float:
    exact_rings = (
        [tuple(map(Fraction, vertex)) for vertex in ring] for ring in polygon
    )
    outer, *holes = (
        abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in pairwise(ring))) / 2
        for ring in exact_rings
    )
    return float(outer - sum(holes))


class Covers:
    """Named polygons for computing overlay areas against land polygons."""

    def __init__(self, named_polygons: Iterable[tuple[object, Polygon]]) -> None:
        self.covers = [
            (name, _upward_edges(polygon)) for name, polygon in named_polygons
        ]
        self.boxes = np.array(
            [_bounding_box(edges) for _, edges in self.covers]
        ).reshape(-1, 4)

    def areas(self, land_polygons: Iterable[Polygon]) -> Counter[frozenset]:
        """Return the area of the union of ``land_polygons``, grouped by the set of overlay names covering it.

        Areas are summed over horizontal strips bounded by every vertex and edge intersection.
        """
        land_edges = [_upward_edges(polygon) for polygon in land_polygons]
        west, south, east, north = _bounding_box(np.concatenate(land_edges))
        overlaps = (self.boxes[:, :2] <= (east, north)).all(axis=1) & (
            self.boxes[:, 2:] >= (west, south)
        ).all(axis=1)
        candidates = [self.covers[i] for i in np.flatnonzero(overlaps)]
        shapes = [
            s[(s[:, 1] <= north) & (s[:, 3] >= south)]
            for s in (*land_edges, *(e for _, e in candidates))
        ]
        shape_ids = np.repeat(np.arange(len(shapes)), list(map(len, shapes)))
        edges = np.concatenate(shapes)

        x1, y1, x2, y2 = edges[
            (edges[:, ::2].max(axis=1) >= west) & (edges[:, ::2].min(axis=1) <= east)
        ].T
        dx, dy = x2 - x1, y2 - y1
        with np.errstate(all="ignore"):
            t = (
                (x1[:, None] - x1) * dy[:, None] - (y1[:, None] - y1) * dx[:, None]
            ) / (dx * dy[:, None] - dy * dx[:, None])
            on_edge = (t >= 0) & (t <= 1)
            event_ys = np.concatenate([y1, y2, (y1 + t * dy)[on_edge & on_edge.T]])

        totals = Counter()
        for low, high in pairwise(np.unique(event_ys.clip(south, north))):
            y, inside = (low + high) / 2, set()
            active = (edges[:, 1] <= y) & (y < edges[:, 3])
            x1, y1, x2, y2 = edges[active].T
            for (x, shape), (next_x, _) in pairwise(
                sorted(zip(x1 + (x2 - x1) * (y - y1) / (y2 - y1), shape_ids[active]))
            ):
                inside ^= {shape - len(land_edges)}
                if min(inside, default=0) < 0:
                    totals[
                        frozenset(candidates[i][0] for i in inside if i >= 0)
                    ] += float((next_x - x) * (high - low))
        return totals


def lot_labels(lot: Sequence[Polygon], overlay: Covers, layers: Sequence[str]) -> tuple:
    """Return the lot's block and label in each layer by largest overlap, followed by the block's area share.

    Overlay polygons must be named ``(layer, label)``, with 'block' as the layer for blocks.
    """
    piece_areas = overlay.areas(lot) if lot else Counter()
    matches = []
    for layer in ("block", *layers):
        overlaps = Counter()
        for names, size in piece_areas.items():
            for label in {
                label for zone_layer, label in names if zone_layer == layer
            } or [None] * (layer != "block"):
                overlaps[label] += size
        tied = [
            label
            for label, size in overlaps.items()
            if size > 0.001 and size >= max(overlaps.values()) - 0.001
        ]
        label = min((label for label in tied if label is not None), default=None)
        matches.append(
            (label, None if label is None else overlaps[label] / piece_areas.total())
        )
    return *(label for label, _ in matches), matches[0][1]


def parse_valid_multipolygon(wkt: str) -> list[Polygon]:
    """Parse a WKT multipolygon, asserting that its rings are closed, simple and touch only at vertices."""
    ring_re = r"\([-+.e0-9 ,]+\)"
    polygon_re = rf"\({ring_re}(?:, {ring_re})*\)"
    assert re.fullmatch(rf"MULTIPOLYGON \({polygon_re}(?:, {polygon_re})*\)", wkt)
    polygons = [
        [
            [tuple(map(float, pair.split())) for pair in ring[1:-1].split(",")]
            for ring in re.findall(ring_re, part)
        ]
        for part in re.findall(polygon_re, wkt)
    ]
    assert all(
        ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 > 2
        for part in polygons
        for ring in part
    )
    assert all(
        len(set(ring) & set(other)) < 2
        for part in polygons
        for ring, other in combinations(part, 2)
    )
    edges = np.concatenate([_upward_edges(part) for part in polygons])
    x1, y1, x2, y2 = edges.T[:, :, None]
    start_side, end_side = (
        np.sign((x2 - x1) * (y.T - y1) - (y2 - y1) * (x.T - x1))
        for x, y in ((x1, y1), (x2, y2))
    )
    straddles = start_side * end_side < 0
    assert not (straddles & straddles.T).any() and len(np.unique(edges, axis=0)) == len(
        edges
    )
    return polygons


def estimate_area_share(
    block: Sequence[Polygon], zone: Sequence[Polygon], n_lines: int = 300
) -> float:
    """Estimate the share of a block's area inside a zone by sampling points on a fine grid."""
    overlap_weight = total_weight = 0.0
    for polygon in block:
        low = np.min(polygon[0], axis=0)
        high = np.max(polygon[0], axis=0)
        xs = low[0] + (high[0] - low[0]) * (np.arange(n_lines) + 0.4871) / n_lines
        ys = low[1] + (high[1] - low[1]) * (np.arange(n_lines) + 0.5137) / n_lines
        in_block = _lattice_inside(polygon, xs, ys)
        in_zone = np.any([_lattice_inside(part, xs, ys) for part in zone], axis=0)
        total_weight += in_block.sum() * np.prod(high - low)
        overlap_weight += (in_block & in_zone).sum() * np.prod(high - low)
    return overlap_weight / total_weight


def build_adjacency(shapes: Iterable[tuple[str, Polygon]]) -> dict[str, set[str]]:
    blocks_by_edge = defaultdict(set)
    for block, polygon in shapes:
        for segment in _segments(polygon):
            blocks_by_edge[frozenset(segment)].add(block)
    adjacency = defaultdict(set)
    for blocks in blocks_by_edge.values():
        for block in blocks:
            adjacency[block] |= blocks - {block}
    return adjacency


def components(
    nodes: Iterable[str], adjacency: Mapping[str, set[str]]
) -> list[set[str]]:
    unvisited, connected_components = set(nodes), []
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbor for node in frontier for neighbor in adjacency.get(node, ())
            }
            & unvisited
        ):
            unvisited -= frontier
            component = component | frontier
        connected_components.append(component)
    return connected_components


def find_nearest_labels(
    labels: Mapping[str, str], adjacency: Mapping[str, set[str]]
) -> dict[str, tuple[str, int]]:
    """Return the nearest label and hop count for each reachable node, breaking ties by the smallest label."""
    nearest = {node: (label, 0) for node, label in labels.items()}
    frontier, hops = dict(labels), 0
    while frontier:
        candidates_by_node, hops = defaultdict(list), hops + 1
        for node, label in frontier.items():
            for neighbor in adjacency.get(node, ()):
                if neighbor not in nearest:
                    candidates_by_node[neighbor].append(label)
        frontier = {
            node: min(candidates) for node, candidates in candidates_by_node.items()
        }
        nearest |= {node: (label, hops) for node, label in frontier.items()}
    return nearest


def fit_weights(
    blocks: Sequence[tuple[float, Mapping[str, int]]], iterations: int
) -> list[tuple]:
    """Return (building type, units, persons per unit), fitted to each block's population and units by type."""
    units = sum((Counter(block_units) for _, block_units in blocks), Counter())
    weights = dict.fromkeys(units, 1.0)
    for _ in range(iterations):
        population = Counter()
        for total, block_units in blocks:
            predicted = sum(
                count * weights[building_type]
                for building_type, count in block_units.items()
            )
            for building_type, count in block_units.items():
                population[building_type] += (
                    total * count * weights[building_type] / predicted
                    if predicted
                    else 0
                )
        weights = {
            building_type: population[building_type] / units[building_type]
            for building_type in units
        }
    return [
        (building_type, units[building_type], weights[building_type])
        for building_type in units
    ]


def raked(
    seeds: Mapping[tuple, float], blocks: Mapping, zones: Mapping, iterations: int
) -> dict[tuple, float]:
    """Apply iterative proportional fitting to (block, zone) values, scaling to zone totals and then block totals."""
    values = dict(seeds)
    for _ in range(iterations):
        for axis, totals in ((1, zones), (0, blocks)):
            sums = Counter()
            for piece, value in values.items():
                sums[piece[axis]] += value
            values = {
                piece: value * totals[piece[axis]] / sums[piece[axis]]
                for piece, value in values.items()
            }
    return values


def _segments(
    polygon: Polygon,
) -> list[tuple[tuple[float, float], tuple[float, float]]]:
    return [(a, b) for ring in polygon for a, b in pairwise(ring) if a != b]


def _upward_edges(polygon: Polygon) -> np.ndarray:
    return np.array(
        [sorted(edge, key=lambda vertex: vertex[::-1]) for edge in _segments(polygon)]
    ).reshape(-1, 4)


def _bounding_box(edges: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [edges.reshape(-1, 2).min(axis=0), edges.reshape(-1, 2).max(axis=0)]
    )


def _lattice_inside(polygon: Polygon, xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    inside = np.zeros((len(ys), len(xs)), bool)
    for (x1, y1), (x2, y2) in _segments(polygon):
        if y1 != y2 and min(y1, y2) <= ys[-1] and max(y1, y2) >= ys[0]:
            crossed_rows = (y1 <= ys) != (y2 <= ys)
            inside[crossed_rows] ^= (
                xs < (x1 + (x2 - x1) * (ys[crossed_rows] - y1) / (y2 - y1))[:, None]
            )
    return inside
