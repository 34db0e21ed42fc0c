"""Vectorized trapezoidal decomposition of many small windows with NumPy.

Horizontal cuts through every vertex and edge intersection divide a window into slabs. Edges span a slab without
crossing, so the trapezoid between two adjacent edges is either fully inside or fully outside each polygon.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from zonetally.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Tolerance, relative to coordinate magnitude, below which a gap between lines is treated as rounding error.
_EPSILON = 2.0**-46


class Edges(NamedTuple):
    """Upward-oriented edges, each belonging to a ``patch`` in a ``window``."""

    window: np.ndarray
    patch: np.ndarray
    x1: np.ndarray
    y1: np.ndarray
    x2: np.ndarray
    y2: np.ndarray

    def take(self, rows: np.ndarray) -> Edges:
        return Edges(*(column[rows] for column in self))

    def x_at(self, y: np.ndarray) -> np.ndarray:
        return np.where(
            y == self.y2,
            self.x2,
            self.x1 + (self.x2 - self.x1) * (y - self.y1) / (self.y2 - self.y1),
        )

    def y_at(self, x: np.ndarray) -> np.ndarray:
        """Interpolate each edge's y coordinate at ``x``, clamping to the nearest endpoint."""
        dx = self.x2 - self.x1
        fraction = np.divide(
            x - self.x1, dx, out=(self.x1 <= x).astype(float), where=dx != 0
        )
        return np.where(
            fraction >= 1, self.y2, self.y1 + fraction.clip(0) * (self.y2 - self.y1)
        )


class Faces(NamedTuple):
    """Regions of a window covered by the same set of patches, stored as two tables sorted by face.

    The first holds each trapezoid's ``face`` and ``corners``: bottom y, top y, then left and right x at each.
    The second maps each face (``held``) to the patches that contain it (``holder``).
    """

    face: np.ndarray
    corners: np.ndarray
    held: np.ndarray
    holder: np.ndarray

    def areas(self) -> np.ndarray:
        bottom, top, low_left, low_right, high_left, high_right = self.corners.T
        return np.bincount(
            self.face,
            (top - bottom) * ((low_right - low_left) + (high_right - high_left)) / 2,
        )


def compute_faces(boxes: np.ndarray, edges: Edges) -> Faces:
    """Return the faces inside any patch under the even-odd rule. Window boxes are (west, south, east, north)."""
    slab, patch, bottom, top, low_x, high_x = _sort_edges_by_slab(
        boxes, *_clip_edges(boxes, edges)
    )

    # Zobrist hashing: each patch XORs in a random value, so equal running hashes identify equal sets of patches.
    patch_hashes = np.append(
        np.random.default_rng(0).integers(1, 2**63, patch.max(initial=0) + 1), 0
    )[patch]
    prefix_xor = np.bitwise_xor.accumulate(patch_hashes)
    slab_start = np.searchsorted(slab, slab)
    face_hash = (prefix_xor ^ prefix_xor[slab_start] ^ patch_hashes[slab_start])[:-1]
    left = np.flatnonzero(
        (face_hash != 0) & (np.diff(slab) == 0) & (np.diff(low_x) + np.diff(high_x) > 0)
    )
    left = left[np.argsort(face_hash[left], kind="stable")]
    _, first_idx, face = np.unique(
        face_hash[left], return_index=True, return_inverse=True
    )
    corners = np.column_stack(
        [
            bottom[left],
            top[left],
            low_x[left],
            low_x[left + 1],
            high_x[left],
            high_x[left + 1],
        ]
    )

    face_ids, crossed_edges = _expand_ranges(
        slab_start[left[first_idx]], left[first_idx] + 1
    )
    inside_idx = _odd_count_indices(face_ids, patch[crossed_edges])
    return Faces(face, corners, face_ids[inside_idx], patch[crossed_edges[inside_idx]])


def _clip_edges(
    boxes: np.ndarray, edges: Edges
) -> tuple[Edges, np.ndarray, np.ndarray]:
    """Return the edges and their y ranges within each window, adding the window's east boundary as patch -1.

    Segments west of a window are projected onto its west boundary, where a chain of edges reduces to its endpoints.
    """
    edges = edges.take(edges.y1 < edges.y2)
    west, south, east, north = boxes[edges.window].T
    heights = edges.y1, edges.y2, edges.y_at(west), edges.y_at(east)
    y1, y2, y_west, y_east = (y.clip(south, north) for y in heights)
    west_end = np.where(edges.x1 <= edges.x2, y1, y2)

    window = np.tile(edges.window, 2)
    patch = np.tile(edges.patch, 2)
    height = np.append(west_end, y_west)
    starts, ends = _odd_count_indices(patch, height).reshape(-1, 2).T
    west_x = boxes[window[starts], 0]
    west_sides = Edges(
        window[starts], patch[starts], west_x, height[starts], west_x, height[ends]
    )
    east_sides = Edges(
        np.arange(len(boxes)), np.full(len(boxes), -1), *boxes.T[[2, 1, 2, 3]]
    )

    low = np.concatenate([np.minimum(y_west, y_east), west_sides.y1, east_sides.y1])
    high = np.concatenate([np.maximum(y_west, y_east), west_sides.y2, east_sides.y2])
    inside = low < high
    return (
        Edges(*map(np.concatenate, zip(edges, west_sides, east_sides))).take(inside),
        low[inside],
        high[inside],
    )


def _sort_edges_by_slab(
    boxes: np.ndarray, edges: Edges, low: np.ndarray, high: np.ndarray
) -> Iterator[np.ndarray]:
    """Return slab, patch, bottom y, top y, bottom x and top x per edge and slab, sorted by slab, then west to east.

    Slabs where adjacent edges cross are split at the intersections and re-sorted, avoiding an all-pairs comparison.
    """
    group, cut_group, cuts, n_slabs, results = (
        edges.window,
        np.empty(0, np.int64),
        np.empty(0),
        0,
        [],
    )
    while len(group):
        groups = np.concatenate([group, group, cut_group])
        heights = np.concatenate([low, high, cuts])
        order, starts = _sort_and_group_pairs(groups, heights)
        level = np.empty(len(order), np.int64)
        level[order] = np.searchsorted(starts, np.arange(len(order)), "right") - 1
        row, slab = _expand_ranges(
            level[: len(group)], level[len(group) : 2 * len(group)]
        )
        edges, low, high = (
            edges.take(row),
            heights[order[starts]][slab],
            heights[order[starts]][slab + 1],
        )

        order = np.lexsort([edges.x_at(low) + edges.x_at(high), slab])
        edges, slab, low, high = edges.take(order), slab[order], low[order], high[order]
        low_x, high_x = (
            edges.x_at(y).clip(boxes[edges.window, 0], boxes[edges.window, 2])
            for y in (low, high)
        )
        low_gap, high_gap, same_slab = (
            np.diff(low_x),
            np.diff(high_x),
            np.diff(slab) == 0,
        )
        tol = _EPSILON * np.abs(boxes).max(axis=1)[edges.window[1:]]
        inverse_slope = np.abs(edges.x2 - edges.x1) / (edges.y2 - edges.y1)
        x_tol = tol * (1 + np.minimum(inverse_slope[1:], inverse_slope[:-1]))

        crossings = np.flatnonzero(
            same_slab
            & (low_gap * high_gap < 0)
            & (np.minimum(low_gap, high_gap) < -x_tol)
        )
        cuts = (
            low[crossings]
            + (high - low)[crossings]
            * low_gap[crossings]
            / (low_gap - high_gap)[crossings]
        )
        is_interior = (
            np.minimum(cuts - low[crossings], high[crossings] - cuts) > tol[crossings]
        )
        cut_group = slab[crossings[is_interior]]
        cuts = cuts[is_interior]
        needs_split = np.isin(slab, cut_group)

        same_slab &= ~needs_split[1:]
        coincident = same_slab & (
            np.maximum(np.abs(low_gap), np.abs(high_gap)) <= x_tol
        )
        low_x, high_x = (
            _snap_positions(x, same_slab, coincident) for x in (low_x, high_x)
        )
        results.append(
            [
                column[~needs_split]
                for column in (n_slabs + slab, edges.patch, low, high, low_x, high_x)
            ]
        )
        n_slabs += len(starts)
        edges, group, low, high = (
            edges.take(needs_split),
            slab[needs_split],
            low[needs_split],
            high[needs_split],
        )
    return map(np.concatenate, zip(*results))


def _snap_positions(
    x: np.ndarray, same_slab: np.ndarray, coincident: np.ndarray
) -> np.ndarray:
    """Snap x coordinates within each slab so that rounding errors cause no overlaps or gaps between trapezoids."""
    x = x[
        np.maximum.accumulate(
            np.append(0, np.where(coincident, 0, np.arange(1, len(x))))
        )
    ]
    while len(inversions := np.flatnonzero(same_slab & (np.diff(x) < 0))):
        x[inversions + 1] = x[inversions]
    return x


def _sort_and_group_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the (major, minor) pairs and the offset of each distinct pair in that order."""
    order = np.lexsort([minor, major])
    return order, np.flatnonzero(
        (np.diff(major[order], prepend=-1) != 0)
        | (np.diff(minor[order], prepend=0) != 0)
    )


def _odd_count_indices(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Return one row index for each pair that occurs an odd number of times, in ascending pair order."""
    order, starts = _sort_and_group_pairs(major, minor)
    return order[starts[np.diff(starts, append=len(order)) % 2 == 1]]


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(starts)), stops - starts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (stops - np.cumsum(stops - starts))[range_idx],
    )
