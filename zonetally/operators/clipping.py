"""Exact polygon overlay: intersect lots or blocks with zones and return the resulting areas or outlines.

Both inputs are split into patches and joined on grid cell. A clip *window* is the intersection of a cell with a
subject's bounding box, together with the patches that overlap it. Windows are independent, so even a county-sized
polygon is clipped in parallel across many tasks, and the resulting faces are aggregated afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.functions.geometry import bboxes_intersect
from zonetally.functions.rings import build_multipolygon
from zonetally.functions.trapezoids import Edges, compute_faces
from zonetally.operators.grid import Grid
from zonetally.operators.joins import salt_count
from zonetally.operators.polygons import first_vertices, owner_columns, vertex_bytes
from zonetally.runtime import (
    run_concurrently,
    register_pickle_by_value,
    estimate_task_count,
)

register_pickle_by_value(__name__)

_BBOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")
_EDGES_PER_BATCH = 50_000


def compute_overlay_faces(
    subjects: DataFrame,
    overlays: DataFrame,
    grid: Grid | None = None,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Split ``subjects`` into overlay faces, each with its owner columns, ``holders``, ``area`` and ``shape``.

    An owner's geometry is the union of its polygons. ``holders`` lists, as structs, the distinct owners of ``overlays``
    that cover the face. Multiple faces may have the same holders; use ``outline`` to dissolve their shapes.

    Overlays are grouped by the ``apart`` columns, and each group is applied separately in the cells it shares with
    the subject. The output includes these columns; faces where they are null add up to the original subject geometry.
    """
    grid = grid or Grid.fitted_to(overlays, subjects)
    keys = [*owner_columns(subjects), *apart]
    windows = _build_clip_windows(grid, subjects, overlays, apart)
    output_template = windows.selectExpr(
        *keys, "patches.holder AS holders", "xmin AS area", "binary('') AS shape"
    )
    clipped = windows.mapInArrow(
        partial(_clip_batches, keys), output_template.schema.toNullable()
    )
    return clipped.withColumn("holders", F.array_distinct("holders"))


def outline(shapes: Column | str, decimals: int = 6) -> Column:
    """Dissolve an array of one owner's ``compute_overlay_faces`` shapes into MULTIPOLYGON WKT ``text`` and ``area``."""

    @F.arrow_udf("text string, area double")
    def dissolve_faces(shape_lists: pa.Array) -> pa.Array:
        corner_arrays = (
            np.frombuffer(b"".join(shape_list.as_py())).reshape(-1, 6)
            for shape_list in shape_lists
        )
        fields = {"text": pa.string(), "area": pa.float64()}
        return pa.array(
            [build_multipolygon(corners, decimals) for corners in corner_arrays],
            pa.struct(fields),
        )

    return dissolve_faces(shapes)


def _build_clip_windows(
    grid: Grid, subjects: DataFrame, overlays: DataFrame, apart: Sequence[str]
) -> DataFrame:
    """Build clip windows with their cell origin, bounding box and ``patches``. Subject patches have a null ``holder``.

    Each side is grouped and joined in one shuffle. Skewed cells are salted to distribute their owners across tasks.
    """
    spark = subjects.sparkSession
    owner_cols = owner_columns(subjects)
    size_jobs = [partial(vertex_bytes, shapes) for shapes in (subjects, overlays)]
    skewed_cells, *sizes = run_concurrently(
        spark, [partial(grid.crowded_cells, first_vertices(subjects)), *size_jobs]
    )
    n_tasks = estimate_task_count(spark, sum(sizes))
    n_salts = salt_count(["cell"], skewed_cells, n_tasks)
    subject_windows = (
        grid.rough_patches(subjects, skewed_cells)
        .withColumn(
            "salt", F.pmod(F.xxhash64("cell", *owner_cols), F.expr(n_salts)).cast("int")
        )
        .repartition(n_tasks, "cell", "salt")
        .groupBy("cell", "salt", *owner_cols, "cell_left", "cell_bottom")
        .agg(
            F.expr("collect_list(struct(edges, odd)) AS own"),
            F.expr("greatest(min(xmin), cell_left) AS xmin"),
            F.expr("greatest(min(ymin), cell_bottom) AS ymin"),
            F.expr("least(max(xmax), cell_left + max(cell_size)) AS xmax"),
            F.expr("least(max(ymax), cell_bottom + max(cell_size)) AS ymax"),
        )
        .filter("xmin < xmax AND ymin < ymax")
    )
    overlay = F.struct(
        F.struct(
            "edges", "odd", F.struct(*owner_columns(overlays)).alias("holder")
        ).alias("patch"),
        *_BBOX_COLUMNS,
    )
    # The collected list is bounded by the quadtree's cell capacity times the overlap depth of the overlays.
    overlays_by_cell = (
        grid.patches(overlays, "")
        .selectExpr("*", f"explode(sequence(0, {n_salts} - 1)) AS salt")
        .repartition(n_tasks, "cell", "salt")
        .groupBy("cell", "salt", *apart)
        .agg(F.collect_list(overlay).alias("covers"))
    )
    joined = subject_windows.join(
        overlays_by_cell.hint("merge"), ["cell", "salt"], "inner" if apart else "left"
    )
    if apart:
        joined = joined.unionByName(subject_windows, allowMissingColumns=True)
    subject_patches = (
        "transform(own, p -> struct(p.edges AS edges, p.odd AS odd, NULL AS holder))"
    )
    overlay_patches = (
        f"coalesce(filter(covers, c -> {bboxes_intersect('c.', '')}).patch, array())"
    )
    return joined.selectExpr(
        *owner_cols,
        *apart,
        "cell_left",
        "cell_bottom",
        *_BBOX_COLUMNS,
        f"concat({subject_patches}, {overlay_patches}) AS patches",
    )


def _clip_batches(
    keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        patch_sizes = (
            pc.list_value_length(batch["patches"].flatten().field("edges")).to_numpy()
            + 1
        )
        chunk_ids = (
            np.bincount(_list_parent_indices(batch["patches"]), patch_sizes).cumsum()
            // _EDGES_PER_BATCH
        )
        for start, length in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
        ):
            yield _clip_windows(batch.slice(start, length), keys)


def _clip_windows(windows: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    window_idx = _list_parent_indices(windows["patches"])
    holders = windows["patches"].flatten().field("holder")
    faces = compute_faces(
        np.column_stack([windows[side].to_numpy() for side in _BBOX_COLUMNS]),
        _build_window_edges(windows),
    )
    areas = faces.areas()
    is_subject = holders.is_null().to_numpy(zero_copy_only=False)[faces.holder]
    face_ids = np.arange(len(areas) + 1)
    byte_offsets = np.searchsorted(faces.face, face_ids) * faces.corners[:1].nbytes
    holder_offsets = np.searchsorted(faces.held[~is_subject], face_ids)
    columns = {
        "holders": pa.ListArray.from_arrays(
            holder_offsets, holders.take(faces.holder[~is_subject])
        ),
        "area": pa.array(areas, pa.float64()),
        "shape": pa.Array.from_buffers(
            pa.binary(),
            len(areas),
            [
                None,
                pa.py_buffer(byte_offsets.astype(np.int32)),
                pa.py_buffer(faces.corners),
            ],
        ),
    }
    subject_faces, first_idx = np.unique(faces.held[is_subject], return_index=True)
    key_columns = {
        key: windows[key].take(window_idx[faces.holder[is_subject][first_idx]])
        for key in keys
    }
    return pa.record_batch(
        key_columns
        | {name: column.take(subject_faces) for name, column in columns.items()}
    )


def _build_window_edges(windows: pa.RecordBatch) -> Edges:
    """Return all patch edges, plus vertical edges on the cell's left boundary that represent edges further left.

    The vertical edges start where the point-in-polygon test in ``functions.geometry`` flips along that boundary.
    """
    window_idx = _list_parent_indices(windows["patches"])
    patches = windows["patches"].flatten()
    patch_idx = _list_parent_indices(patches.field("edges"))
    patch_edges = Edges(
        window_idx[patch_idx],
        patch_idx,
        *(coord.to_numpy() for coord in patches.field("edges").flatten().flatten()),
    )
    left, bottom, top = (
        windows[name].to_numpy()[window_idx]
        for name in ("cell_left", "cell_bottom", "ymax")
    )

    endpoint_patch_idx = np.tile(patch_idx, 2)
    x = np.append(patch_edges.x1, patch_edges.x2)
    y = np.append(patch_edges.y1, patch_edges.y2)
    flips_parity = (x < left[endpoint_patch_idx]) & (bottom[endpoint_patch_idx] <= y)
    odd_idx = np.flatnonzero(patches.field("odd").to_numpy(zero_copy_only=False))
    patch_idx = np.append(endpoint_patch_idx[flips_parity], odd_idx)
    start_y = np.append(y[flips_parity], bottom[odd_idx])
    vertical_edges = Edges(
        window_idx[patch_idx],
        patch_idx,
        left[patch_idx],
        start_y,
        left[patch_idx],
        top[patch_idx],
    )
    return Edges(*map(np.concatenate, zip(patch_edges, vertical_edges)))


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each flattened list element."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
