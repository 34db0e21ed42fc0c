"""Dissolve a set of trapezoids into polygon rings.

Corners are first snapped to a fixed-precision grid, so edges shared by two trapezoids cancel exactly.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np

from zonetally.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

Vertex = tuple[int, int]
Ring = list[Vertex]

# Rounding moves a collinear vertex less than this many grid units off its line.
_COLLINEARITY_TOLERANCE = 2


def build_multipolygon(corners: np.ndarray, decimals: int) -> tuple[str, float]:
    """Return the union of disjoint ``trapezoids.Faces.corners`` as a valid WKT MULTIPOLYGON, and its area."""
    scale, adjacency = 10**decimals, defaultdict(list)
    for start, end in sorted(
        _boundary_edges(np.rint(corners * scale).astype(np.int64).tolist())
    ):
        adjacency[start].append(end)
    rings = sorted(_trace_simple_rings(adjacency), key=_twice_area)
    polygons = [[ring] for ring in rings if _twice_area(ring) > 0]
    for hole in rings[: len(rings) - len(polygons)]:
        next(
            (
                candidate
                for candidate in polygons[:-1]
                if _contains_hole(candidate[0], hole)
            ),
            polygons[-1],
        ).append(hole)

    polygon_wkts = []
    twice_area = 0
    simplifier = _RingSimplifier(adjacency)
    for polygon in polygons:
        simplified_rings = [simplifier.straightened(ring) for ring in polygon]
        if valid_rings := [
            ring
            for ring in simplified_rings
            if min(len(ring), len(simplified_rings[0])) > 3
        ]:
            ring_wkts = (
                ", ".join(f"{x / scale!r} {y / scale!r}" for x, y in ring)
                for ring in valid_rings
            )
            polygon_wkts.append(f"(({'), ('.join(ring_wkts)}))")
            twice_area += sum(map(_twice_area, valid_rings))
    return (
        f"MULTIPOLYGON ({', '.join(polygon_wkts)})"
        if polygon_wkts
        else "MULTIPOLYGON EMPTY"
    ), twice_area / (2 * scale * scale)


def _boundary_edges(trapezoids: list[list[int]]) -> Iterator[tuple[Vertex, Vertex]]:
    """Yield directed edges with a trapezoid on their left only. Horizontal and vertical edges may partially cancel."""
    slanted_counts = Counter()
    deltas_by_line = defaultdict(Counter)
    for bottom, top, bottom_left, bottom_right, top_left, top_right in trapezoids:
        ring = [
            (bottom_left, bottom),
            (bottom_right, bottom),
            (top_right, top),
            (top_left, top),
            (bottom_left, bottom),
        ]
        for start, end in pairwise(ring):
            for axis in (0, 1):
                is_axis_aligned = start[axis] == end[axis]
                deltas_by_line[axis, start[axis]][start] += is_axis_aligned
                deltas_by_line[axis, end[axis]][end] -= is_axis_aligned
            if start[0] != end[0] and start[1] != end[1]:
                slanted_counts.update({(start, end): 1, (end, start): -1})
    yield from +slanted_counts
    for deltas in deltas_by_line.values():
        vertices = sorted(deltas)
        for edge, net_count in zip(
            pairwise(vertices), accumulate(map(deltas.get, vertices))
        ):
            if net_count:
                yield edge if net_count > 0 else edge[::-1]


def _trace_simple_rings(adjacency: dict[Vertex, list[Vertex]]) -> Iterator[Ring]:
    """Traverse the boundary, turning left at junctions, and yield a ring whenever the path revisits a vertex."""

    def bearing(origin: Vertex, target: Vertex) -> float:
        return math.atan2(target[1] - origin[1], target[0] - origin[0])

    visited = set()
    for start, end in [
        (start, end) for start, successors in adjacency.items() for end in successors
    ]:
        path = {start: None}
        while (start, end) not in visited:
            visited.add((start, end))
            if end in path:
                yield [end, *reversed(list(iter(lambda: path.popitem()[0], end))), end]
            path[end], back_bearing = None, bearing(end, start)
            start, end = end, min(
                adjacency[end],
                key=lambda successor: (back_bearing - bearing(end, successor))
                % math.tau,
            )


class _RingSimplifier:
    """Removes collinear vertices introduced by slab and cell boundaries while preserving topology."""

    def __init__(self, adjacency: dict[Vertex, list[Vertex]]):
        self._remaining = dict(adjacency)
        self._xs, self._ys = (
            np.array(sorted(adjacency), np.int64).reshape(-1, 2).T.copy()
        )

    def straightened(self, ring: Ring) -> Ring:
        start, simplified = ring.index(min(ring)), []
        for vertex in ring[start:] + ring[1 : start + 1]:
            while (
                len(simplified) > 1
                and len(self._remaining[simplified[-1]]) == 1
                and self._is_idle([vertex, *simplified[-2:], vertex])
            ):
                del self._remaining[simplified.pop()]
            simplified.append(vertex)
        return simplified

    def _is_idle(self, triangle: Ring) -> bool:
        """Test whether a vertex is redundant: collinear within tolerance, with no other vertex in its triangle."""
        if abs(_twice_area(triangle)) > _COLLINEARITY_TOLERANCE * max(
            math.dist(*edge) for edge in pairwise(triangle)
        ):
            return False
        triangle_xs, triangle_ys = zip(*triangle)
        candidates = slice(
            *self._xs.searchsorted([min(triangle_xs), max(triangle_xs) + 1])
        )
        xs = self._xs[candidates]
        ys = self._ys[candidates]
        orientations = np.array(
            [
                (x2 - x1) * (ys - y1) - (y2 - y1) * (xs - x1)
                for (x1, y1), (x2, y2) in pairwise(triangle)
            ]
        )
        in_triangle = (
            ((orientations >= 0).all(axis=0) | (orientations <= 0).all(axis=0))
            & (min(triangle_ys) <= ys)
            & (ys <= max(triangle_ys))
        )
        return self._remaining.keys().isdisjoint(
            {*zip(xs[in_triangle].tolist(), ys[in_triangle].tolist())} - {*triangle}
        )


def _twice_area(ring: Ring) -> int:
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in pairwise(ring))


def _contains_hole(shell: Ring, hole: Ring) -> bool:
    """Test whether the shell contains the midpoint of the hole's first edge, a point where rings cannot touch."""
    x, y = (start + end for start, end in zip(*hole[:2]))
    crossing_edges = (
        (*start, *end)
        for start, end in pairwise(shell)
        if (2 * start[1] <= y) != (2 * end[1] <= y)
    )
    left_crossings = (
        ((x2 - x1) * (y - 2 * y1) < (x - 2 * x1) * (y2 - y1)) == (y1 < y2)
        for x1, y1, x2, y2 in crossing_edges
    )
    return sum(left_crossings) % 2 == 1
