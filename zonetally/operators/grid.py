"""Spatial joins as equi-joins on the cells of a grid of quadtrees.

This follows Patel and DeWitt, "Partition Based Spatial-Merge Join" (SIGMOD 1996), but a polygon is
not replicated to every cell of its bounding box. It is split into *patches*: boundary cells store only
the edges that cross them, interior cells store no edges, and exterior cells have no row. A point-in-polygon test
therefore costs no more for a million-vertex county or a long diagonal corridor than for a small block.

The grid is coarse enough for the largest polygons. Cells dense with small polygons or short edges are recursively
subdivided into quadrants, as in Samet's bucket quadtrees. A point still lies in exactly one cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.functions.geometry import (
    transform_ring_segments,
    bboxes_intersect,
    holds,
    in_bbox,
    within_boundary_distance,
    edge_intersects_square,
    polygons_intersect,
    squared_boundary_distance,
    upward_edge,
    x_on_edge,
)
from zonetally.operators.joins import has_hot_key, hot_keys, salt_count, salted_join
from zonetally.operators.polygons import (
    first_vertices,
    owner_columns,
    polygon_edges,
    vertex_bytes,
    with_bounding_boxes,
)
from zonetally.runtime import estimated_bytes, run_concurrently, estimate_task_count

# A cell is subdivided if more than this many small rings, or short runs of a longer ring's edges, start in it.
CELL_CAPACITY = 64
_EDGES_PER_RUN = 16
_MAX_DEPTH = 20
_MAX_SPLITS = 20_000

# Side length of a square tile, in root cells.
_CELLS_PER_TILE = 4
_MAX_LISTED_TILES = 2_000

# Pad cells by their size divided by this value to absorb rounding error. Assigning an edge to an extra cell is safe.
_SLACK_DIVISOR = 65_536

# Polygons spanning more than this many cell rows are split into bands and processed by multiple tasks.
_BAND_ROWS = 64

# Splitting a polygon is not worth the overhead if it is no larger than a cell and has at most this many vertices.
_MAX_UNSPLIT_VERTICES = 32

# Polygons count as duplicates only if they have the same 64-bit hash and start in the same cell.
_BAND_KEYS = ("polygon", "band", "first_col")
_POLYGON_COLUMNS = ("xmin", "ymin", "xmax", "ymax", "reach", "x0", "y0")
_CELL_COLUMNS = ("cell_left", "cell_bottom", "cell_size", "edges", "odd")


@dataclass(frozen=True)
class Grid:
    """A grid of square cells, ``cell_size`` coordinate units wide. ``splits`` lists the subdivided cells per depth.

    Both settings affect only performance, not results.
    """

    cell_size: float
    splits: tuple[tuple[int, ...], ...] = ()

    def __post_init__(self) -> None:
        # Dividing by a power of two is exact, so rounding cannot assign a coordinate to the wrong cell.
        if math.frexp(self.cell_size)[0] != 0.5:
            raise ValueError(
                f"the cell size must be a power of two, not {self.cell_size}"
            )

    @classmethod
    def fitted_to(cls, shapes: DataFrame, *other_shapes: DataFrame) -> Grid:
        """Build a grid with at most a few patches per vertex of ``shapes``, in any units, and subdivide dense cells.

        Cells about two edges wide keep point tests cheap, while sizing by area limits the number of interior patches.
        The cell size is the geometric mean of the two, with a lower bound that limits both kinds of patch.
        ``other_shapes`` are additional tables to be split on this grid. They may increase the cell size and, like
        points, may cause skew in its cells.
        """
        sizes = reduce(
            DataFrame.union, map(_estimate_cell_size, (shapes, *other_shapes))
        ).collect()
        return cls(
            2.0 ** round(math.log2(max(size or 0 for (size,) in sizes) or 1))
        ).refined_for(shapes)

    def refined_for(self, shapes: DataFrame, capacity: int = CELL_CAPACITY) -> Grid:
        """Return a grid that subdivides every cell in which more than ``capacity`` edge runs start.

        A run counts only in cells at least twice its size, since smaller cells would not separate overlapping polygons.
        Splits are inlined as query literals, so only the ``_MAX_SPLITS`` densest cells are subdivided.
        """
        rings = shapes.selectExpr("explode(rings) AS ring").filter("size(ring) > 2")
        runs = rings.selectExpr(
            "ring", f"explode(sequence(0, size(ring) - 3, {_EDGES_PER_RUN})) AS at"
        ).selectExpr(
            "ring[at].x AS x",
            "ring[at].y AS y",
            f"ring[least(at + {_EDGES_PER_RUN}, (at + size(ring)) >> 1)] AS far",
        )
        n_levels = f"floor(log2(try_divide({self._size}, greatest(abs(far.x - x), abs(far.y - y)))))"
        short_runs = runs.selectExpr(
            "x", "y", f"int(least({n_levels}, {_MAX_DEPTH})) AS n_depths"
        ).filter("n_depths > 0")
        size = f"({self._size} / shiftleft(1, depth))"
        cell = f"if(depth = 0, {self._root_at('x', 'y')}, {_subcell_key('x', 'y', size)}) AS cell"
        by_cell = short_runs.selectExpr(
            "*", "explode(sequence(0, n_depths - 1)) AS depth"
        ).groupBy("depth", F.expr(cell))
        dense_cells = (
            by_cell.count()
            .filter(f"count > {capacity:d}")
            .orderBy(F.desc("count"), "depth", "cell")
        )
        splits = [[] for _ in range(_MAX_DEPTH)]
        for depth, cell, _ in dense_cells.take(_MAX_SPLITS):
            splits[depth].append(cell)
        return Grid(self.cell_size, tuple(tuple(cells) for cells in splits if cells))

    def patches(self, shapes: DataFrame, prefix: str = "patch_") -> DataFrame:
        """Split shapes into patches, with one row per distinct polygon and cell that it intersects.

        Patch columns start with ``prefix``. They hold the cell's corner and size, its ``edges`` and ``odd`` (see
        ``functions.geometry.holds``), and the polygon's hash, bounding box, reach and first vertex (``x0``, ``y0``).

        An optional ``reach`` column buffers each polygon by that distance.
        All steps share a single shuffle, which also deduplicates the polygons.
        """
        owners = owner_columns(shapes)
        row_keys = [*_BAND_KEYS, "cell_y"]
        boundary_cells = (
            self._edges_by_cell(self._bands(shapes))
            .groupBy(*row_keys, "col", *_POLYGON_COLUMNS, *owners)
            .agg(
                F.expr("collect_list(edge) AS edges"),
                F.expr("sum(ends_crossing) AS crossings"),
            )
        )
        # Even-odd rule: scanning left to right along the bottom of a row, each edge crossing toggles inside/outside.
        scanline_window = f"(PARTITION BY {', '.join(row_keys)} ORDER BY col)"
        with_crossings = boundary_cells.selectExpr(
            "*",
            f"sum(crossings) OVER {scanline_window} AS crossed",
            f"lead(col) OVER {scanline_window} AS next_col",
        )
        filled_cells = with_crossings.selectExpr(
            "*",
            "explode(sequence(col, if(crossed % 2 = 1, next_col - 1, col))) AS cell_x",
        )
        root_patches = filled_cells.selectExpr(
            *owners,
            "polygon",
            *_POLYGON_COLUMNS,
            f"{_cell_key('cell_x', 'cell_y')} AS cell",
            f"cell_x * {self._size} AS cell_left",
            f"cell_y * {self._size} AS cell_bottom",
            f"{self._size} AS cell_size",
            "if(cell_x = col, edges, array()) AS edges",
            "cell_x > col OR (crossed - crossings) % 2 = 1 AS odd",
        )
        prefixed_columns = (
            f"{name} AS {prefix}{name}"
            for name in (*_CELL_COLUMNS, "polygon", *_POLYGON_COLUMNS)
        )
        return self._quartered(root_patches).selectExpr(
            *owners, "cell", *prefixed_columns
        )

    def rough_patches(
        self, shapes: DataFrame, hot_cells: Mapping[int, float]
    ) -> DataFrame:
        """Build unprefixed ``patches`` for unbuffered shapes, with only the owner, cell and bounding box columns.

        Small polygons are neither split nor shuffled: all their edges are replicated to each cell of their bounding
        box. This also skips deduplication, so polygons that start in ``hot_cells`` are always split.
        """
        # The NaN check also rejects missing coordinates, for which it evaluates to null.
        is_small = F.expr(
            f"""(array_size(flatten(rings)) <= {_MAX_UNSPLIT_VERTICES}
            AND greatest(xmax - xmin, ymax - ymin) <= {self._size}
            AND NOT array_contains(concat(flatten(rings).x, flatten(rings).y), double('nan'))) IS TRUE"""
        )
        start_cell = self._cell_at(*(f"get(get(rings, 0), 0).{axis}" for axis in "xy"))
        flagged_shapes = with_bounding_boxes(shapes).withColumn(
            "uncut", is_small & ~has_hot_key([start_cell], hot_cells)
        )
        edge = f"if(tail.x = head.x AND tail.y = head.y, NULL, {upward_edge('tail', 'head')})"
        edges = f"array_compact(flatten(transform(rings, ring -> {transform_ring_segments('ring', edge)}))) AS edges"
        cols, rows = (
            f"sequence({self._index(f'{axis}min')}, {self._index(f'{axis}max')})"
            for axis in "xy"
        )
        shape_columns = [*owner_columns(shapes), "xmin", "ymin", "xmax", "ymax"]
        unsplit_patches = (
            flagged_shapes.filter("uncut")
            .selectExpr(*shape_columns, edges)
            .selectExpr("*", f"explode({cols}) AS cell_x")
            .selectExpr("*", f"explode({rows}) AS cell_y")
            .selectExpr(
                *shape_columns,
                "0D AS reach",
                f"{_cell_key('cell_x', 'cell_y')} AS cell",
                f"cell_x * {self._size} AS cell_left",
                f"cell_y * {self._size} AS cell_bottom",
                f"{self._size} AS cell_size",
                "edges",
                "false AS odd",
            )
        )
        split_patches = self.patches(
            flagged_shapes.filter("NOT uncut").select(shapes.columns), ""
        )
        columns = [*shape_columns, "cell", *_CELL_COLUMNS]
        return (
            self._quartered(unsplit_patches)
            .select(columns)
            .union(split_patches.select(columns))
        )

    def with_cells(self, points: DataFrame) -> DataFrame:
        """Add the ``cell`` that contains each point (``x``, ``y``)."""
        return points.selectExpr("*", f"{self._cell_at('x', 'y')} AS cell")

    def crowded_cells(self, points: DataFrame) -> dict[int, float]:
        """Return the ``hot_keys`` among the cells that contain ``points``."""
        return hot_keys(self.with_cells(points), ["cell"])

    def locate(
        self,
        points: DataFrame,
        patches: DataFrame,
        how: str = "inner",
        *,
        crowds_like: DataFrame | None = None,
    ) -> DataFrame:
        """Join points (``x``, ``y``) to the owners of the polygons that contain them, with one row per match.

        Hot cells are salted. If ``points`` is expensive to compute, pass cheaper points with the same skew
        as ``crowds_like``.
        """
        keyed_points = self.with_cells(points)
        hot_cells = self.crowded_cells(points if crowds_like is None else crowds_like)
        joined = salted_join(
            keyed_points,
            _prevent_broadcast(patches),
            ["cell"],
            how,
            where=_covers_point("patch_"),
            hot=hot_cells,
        )
        return joined.drop(
            "cell",
            *(column for column in patches.columns if column.startswith("patch_")),
        )

    def with_holders(self, points: DataFrame, shapes: DataFrame) -> DataFrame:
        """Add ``holders``, the owners of all polygons that contain each point (``x``, ``y``).

        ``points`` should be materialized and distinct. Unlike ``locate``, this keeps one row per point, so
        collecting the owners needs no additional shuffle.
        """
        n_tasks = estimate_task_count(
            points.sparkSession, estimated_bytes(points) + vertex_bytes(shapes)
        )
        n_salts = salt_count(["cell"], self.crowded_cells(points), n_tasks)
        salt = F.pmod(F.xxhash64(*points.columns), F.expr(n_salts)).cast("int")
        salted_points = (
            self.with_cells(points)
            .withColumn("salt", salt)
            .repartition(n_tasks, "cell", "salt")
        )
        fields = (
            "xmin",
            "ymin",
            "xmax",
            "ymax",
            "reach",
            "cell_left",
            "cell_bottom",
            "edges",
            "odd",
        )
        # The collected list is bounded by the quadtree's cell capacity times the overlap depth of the shapes.
        patches_by_cell = (
            self.patches(shapes, "")
            .selectExpr("*", f"explode(sequence(0, {n_salts} - 1)) AS salt")
            .repartition(n_tasks, "cell", "salt")
            .groupBy("cell", "salt")
            .agg(
                F.collect_list(
                    F.struct(F.struct(*owner_columns(shapes)).alias("owner"), *fields)
                ).alias("patches")
            )
        )
        owners_expr = f"coalesce(filter(patches, p -> {_covers_point('p.')}).owner, array()) AS holders"
        return salted_points.join(
            _prevent_broadcast(patches_by_cell), ["cell", "salt"], "left"
        ).selectExpr(*points.columns, owners_expr)

    def nearby_patches(
        self, left: DataFrame, right: DataFrame, where: str = "true"
    ) -> DataFrame:
        """Return candidate patch pairs (``a_``, ``b_``) that share a cell and have intersecting bounding boxes.

        ``left`` should be the larger table. Its polygons are pruned before splitting if they are far from all of
        ``right``, and its hot cells are salted.
        """
        candidates, hot_cells = run_concurrently(
            left.sparkSession,
            [
                partial(self._near, left, right),
                partial(self.crowded_cells, first_vertices(left)),
            ],
        )
        patches = self.patches(candidates, "a_"), _prevent_broadcast(
            self.patches(right, "b_")
        )
        return salted_join(
            *patches,
            ["cell"],
            where=f"{bboxes_intersect('a_', 'b_')} AND ({where})",
            hot=hot_cells,
        )

    def intersecting(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return the owner pairs of polygons that intersect or touch. The result may contain duplicates."""
        pairs = self.nearby_patches(left, right, polygons_intersect("a_", "b_"))
        return pairs.select(*owner_columns(left), *owner_columns(right))

    def within_reach(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return the distinct owner pairs of polygons within the ``reach`` of ``right``, with their ``distance``.

        The distance is 0 for intersecting polygons. Otherwise the shortest segment starts on an edge of ``left``, in
        a cell that lists every edge of ``right`` within reach, so no buffer geometry has to be constructed.
        """
        boundary_dist_sq = squared_boundary_distance("a_", "b_", "b_reach")
        dist_sq = f"CASE WHEN {polygons_intersect('a_', 'b_')} THEN 0D WHEN size(a_edges) > 0 THEN {boundary_dist_sq} END AS squared"
        owners = [*owner_columns(left), *owner_columns(right)]
        pair_distances = self.nearby_patches(left, right).selectExpr(
            *owners, "b_reach", dist_sq
        )
        min_distance = F.expr(
            "sqrt(min(if(squared <= b_reach * b_reach, squared, NULL))) AS distance"
        )
        return (
            pair_distances.groupBy(*owners)
            .agg(min_distance)
            .filter("distance IS NOT NULL")
        )

    @property
    def _size(self) -> str:
        return f"{float(self.cell_size)!r}D"

    def _index(self, coordinate: str) -> str:
        return f"floor(({coordinate}) / {self._size})"

    def _root_at(self, x: str, y: str) -> str:
        return _cell_key(self._index(x), self._index(y))

    def _cell_at(self, x: str, y: str) -> str:
        sizes = (f"({self._size} / {2 << depth})" for depth in range(len(self.splits)))
        cells = [self._root_at(x, y), *(_subcell_key(x, y, size) for size in sizes)]
        leaf_cases = (
            f"WHEN NOT {_is_in_cells(cell, split)} THEN {cell}"
            for cell, split in zip(cells, self.splits)
        )
        return (
            f"CASE {' '.join(leaf_cases)} ELSE {cells[-1]} END"
            if self.splits
            else cells[0]
        )

    def _quartered(self, patches: DataFrame) -> DataFrame:
        """Subdivide patches down to the leaf cells of their quadtree, without a shuffle.

        Each quadrant keeps only nearby edges. Its ``odd`` flag is set if the omitted edges put its centre inside.
        """
        if not self.splits:
            return patches
        half = "(p.cell_size / 2)"
        left = f"(p.cell_left + n % 2 * {half})"
        bottom = f"(p.cell_bottom + n DIV 2 * {half})"
        radius = f"({half} / 2 + reach + {half} / {_SLACK_DIVISOR})"
        is_near = edge_intersects_square(
            "e", f"({left} + {half} / 2)", f"({bottom} + {half} / 2)", radius
        )
        quadrants = f"""transform(array(0, 1, 2, 3), n -> struct(
            {left} AS cell_left, {bottom} AS cell_bottom, filter(p.edges, e -> {is_near}) AS edges, false AS odd))"""
        centre = f"(q.cell_left + {half} / 2)", f"(q.cell_bottom + {half} / 2)"
        child_patches = f"""transform({quadrants}, q -> struct({_subcell_key(*centre, half)} AS cell,
            q.cell_left AS cell_left, q.cell_bottom AS cell_bottom, {half} AS cell_size, q.edges AS edges,
            {holds("p.", *centre)} != {holds("q.", *centre)} AS odd))"""
        non_empty = f"filter({child_patches}, q -> q.odd OR size(q.edges) > 0)"
        next_level = f"flatten(transform(found, p -> if({_is_in_cells('p.cell', chain(*self.splits))}, {non_empty}, array(p))))"
        fields = ", ".join(("cell", *_CELL_COLUMNS))
        root_patch = f"array(struct({fields}))"
        leaves = f"aggregate(sequence(1, {len(self.splits)}), {root_patch}, (found, depth) -> {next_level})"
        is_split = _is_in_cells("cell", self.splits[0])
        return patches.selectExpr(
            f"* EXCEPT ({fields})", f"inline(if({is_split}, {leaves}, {root_patch}))"
        )

    def _near(self, shapes: DataFrame, other_shapes: DataFrame) -> DataFrame:
        """Prefilter ``shapes`` to those that may be near ``other_shapes``.

        Keeps shapes that are at least a tile in size, or start in or just before a tile that intersects a bounding
        box from ``other_shapes``. Tile keys are inlined as query literals, so the tile size is increased until there
        are at most ``_MAX_LISTED_TILES``.
        """

        def collect_tile_keys(tile_size: float) -> list[str]:
            cols, rows = (
                f"sequence(floor({axis}min / {tile_size!r}D) - 1, floor({axis}max / {tile_size!r}D))"
                for axis in "xy"
            )
            tile_columns = _with_buffered_boxes(other_shapes).selectExpr(
                f"explode({cols}) AS col", f"{rows} AS rows"
            )
            tiles = tile_columns.selectExpr("col", "explode(rows) AS row").selectExpr(
                _cell_key("col", "row")
            )
            return [
                f"{tile}L" for (tile,) in tiles.distinct().take(_MAX_LISTED_TILES + 1)
            ]

        tile_size = float(self.cell_size * _CELLS_PER_TILE)
        while len(tiles := collect_tile_keys(tile_size)) > _MAX_LISTED_TILES:
            tile_size *= _CELLS_PER_TILE
        start_tile = _cell_key(
            f"floor(xmin / {tile_size!r}D)", f"floor(ymin / {tile_size!r}D)"
        )
        is_candidate = f"{start_tile} IN ({', '.join(tiles) or 'NULL'}) OR greatest(xmax - xmin, ymax - ymin) >= {tile_size!r}D"
        return _with_buffered_boxes(shapes).filter(is_candidate).select(*shapes.columns)

    def _bands(self, shapes: DataFrame) -> DataFrame:
        """Return one row per distinct polygon and ``band`` of cell rows that it spans."""
        bands = f"sequence({self._index('ymin')}, {self._index('ymax')}, {_BAND_ROWS})"
        return (
            _with_buffered_boxes(shapes)
            .selectExpr(
                "*", f"explode({bands}) AS band", f"{self._index('xmin')} AS first_col"
            )
            .dropDuplicates(list(_BAND_KEYS))
            .selectExpr("*", "rings[0][0].x AS x0", "rings[0][0].y AS y0")
        )

    def _edges_by_cell(self, bands: DataFrame) -> DataFrame:
        """Return one row per edge and cell (``col``, ``cell_y``) that it crosses or comes within ``reach`` of.

        ``ends_crossing`` is 1 in the last cell of a row whose bottom side the edge crosses.
        """
        first_row = f"greatest(band, {self._index('edge.y1 - reach')})"
        last_row = f"least(band + {_BAND_ROWS - 1}, {self._index('edge.y2 + reach')})"
        edges_by_row = (
            polygon_edges(bands)
            .filter(f"{first_row} <= {last_row}")
            .selectExpr("*", f"explode(sequence({first_row}, {last_row})) AS cell_y")
        )
        bottom = f"(cell_y * {self._size})"
        y_in = f"greatest(edge.y1, {bottom} - reach)"
        y_out = f"least(edge.y2, {bottom} + {self._size} + reach)"
        spans = edges_by_row.selectExpr(
            "*",
            f"if(edge.y1 = edge.y2, edge.x1, {x_on_edge('edge', y_in)}) AS x_in",
            f"if(edge.y1 = edge.y2, edge.x2, {x_on_edge('edge', y_out)}) AS x_out",
        )
        padding = f"(reach + {self._size} / {_SLACK_DIVISOR})"
        first_col = self._index(f"least(x_in, x_out) - {padding}")
        last_col = self._index(f"greatest(x_in, x_out) + {padding}")
        return spans.selectExpr(
            "*", f"explode(sequence({first_col}, {last_col})) AS col"
        ).selectExpr(
            "*",
            f"int(col = {last_col} AND edge.y1 < {bottom} AND {bottom} <= edge.y2) AS ends_crossing",
        )


def _covers_point(prefix: str) -> str:
    in_buffer = f"{prefix}reach > 0 AND {within_boundary_distance(prefix, 'x', 'y', f'{prefix}reach')}"
    return f"{in_bbox(prefix, 'x', 'y')} AND ({holds(prefix, 'x', 'y')} OR {in_buffer})"


def _estimate_cell_size(shapes: DataFrame) -> DataFrame:
    shape_stats = with_bounding_boxes(shapes).selectExpr(
        "xmax - xmin AS width",
        "ymax - ymin AS height",
        "size(flatten(rings)) AS vertices",
        "reach" if "reach" in shapes.columns else "0 AS reach",
    )
    return shape_stats.selectExpr(
        "sum(4 * (width + height) + vertices * reach) / sum(vertices) AS by_length",
        "2 * sqrt(sum(width * height + vertices * reach * reach) / sum(vertices)) AS by_area",
    ).selectExpr("greatest(sqrt(by_length * by_area), by_length, by_area / 4)")


def _with_buffered_boxes(shapes: DataFrame) -> DataFrame:
    """Apply ``with_bounding_boxes`` and expand each box by its polygon's ``reach``."""
    with_bboxes = with_bounding_boxes(shapes)
    if "reach" not in shapes.columns:
        with_bboxes = with_bboxes.selectExpr("*", "0D AS reach")
    buffered_bbox = (
        "xmin - reach AS xmin",
        "ymin - reach AS ymin",
        "xmax + reach AS xmax",
        "ymax + reach AS ymax",
    )
    return with_bboxes.selectExpr(
        *owner_columns(shapes), "polygon", "rings", "reach", *buffered_bbox
    )


def _cell_key(col: str, row: str) -> str:
    """Pack column and row into one key for faster sorting. Colliding cells are too far apart to pass a bbox test."""
    return f"(shiftleft({col}, 32) | ({row} & {2**32 - 1}))"


def _subcell_key(x: str, y: str, size: str) -> str:
    """Build the key expression for the quadtree subcell of the given ``size`` that contains a point."""
    return f"xxhash64({size}, floor({x} / {size}), floor({y} / {size}))"


def _is_in_cells(cell: str, cells: Iterable[int]) -> str:
    return f"({cell} IN ({', '.join(f'{key}L' for key in cells)}))"


def _prevent_broadcast(patches: DataFrame) -> DataFrame:
    """Prevent a broadcast join, since Spark would estimate the patches' size from their much smaller source file."""
    return patches.hint("merge")
