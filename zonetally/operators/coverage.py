"""Exact overlay operations: tag lots by area, split blocks by zone and measure layer coverage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.geography import NOT_AVAILABLE, InputError
from zonetally.operators.clipping import compute_overlay_faces, outline
from zonetally.operators.grid import Grid
from zonetally.operators.polygons import block_centroids
from zonetally.operators.tagging import Layer, labelled_shapes, zone_polygons

# Pieces, gaps and overlaps under one square foot are slivers. The epsilon allows for rounding error at exactly 1.
SLIVER_THRESHOLD = 1 - 1e-7

_EXACT_DECIMAL_TYPE = "decimal(36, 9)"


def tag_lots(
    lots: DataFrame,
    block_shapes: DataFrame,
    zone_shapes: DataFrame,
    layers: Mapping[str, Layer],
    tolerance: float = 0.001,
) -> DataFrame:
    """Tag each parcel with the block and zones that overlap its ``rings`` the most.

    Returns one row per ``parcel_id``, including ``block_share`` and ``lot_area``. A parcel may have any number of
    polygons, or null rings. Area outside all zones of a layer is ranked as a null label and loses ties; area outside
    all blocks is not ranked. Areas up to ``tolerance`` are ignored. Areas within ``tolerance`` of the largest are
    treated as tied, and the smallest label is chosen.
    """
    tag_columns = ["geoid10", *layers]
    faces = compute_overlay_faces(
        lots.select("parcel_id", "rings"),
        _cover_shapes(block_shapes, zone_shapes, layers),
    )
    # The sentinel target '*' matches no polygon, so its unmatched area is the total lot area.
    unmatched_targets = F.array_except(F.lit(["*", *layers]), F.col("holders.target"))
    null_labels = F.transform(
        unmatched_targets,
        lambda name: F.struct(name.alias("target"), F.lit(None).alias("label")),
    )
    candidates = faces.select(
        "parcel_id", "area", F.inline(F.concat("holders", null_labels))
    )
    all_parcels = lots.selectExpr(
        "parcel_id", "double(NULL) AS area", "'*' AS target", "string(NULL) AS label"
    )
    totals = (
        candidates.union(all_parcels)
        .groupBy("parcel_id", "target", "label")
        .agg(F.sum("area").alias("area"))
    )

    ranked = totals.repartition("parcel_id").selectExpr(
        "*", "max(area) OVER (PARTITION BY parcel_id, target) AS most"
    )
    is_best = (
        f"label IS NOT NULL AND area > {tolerance!r}D AND area >= most - {tolerance!r}D"
    )
    lot_area = "max(if(target = '*', area, NULL))"
    area_in_block = f"min_by(area, if(target = 'geoid10' AND {is_best}, label, NULL))"
    return ranked.groupBy("parcel_id").agg(
        *(
            F.expr(
                f"min(if(target = '{column}' AND {is_best}, label, NULL)) AS {column}"
            )
            for column in tag_columns
        ),
        F.expr(
            f"try_divide({area_in_block}, greatest({area_in_block}, {lot_area})) AS block_share"
        ),
        F.expr(f"{lot_area} AS lot_area"),
    )


def find_unmatched_lots(tagged_lots: DataFrame) -> DataFrame:
    """Return the parcels that ``tag_lots`` did not match to a block, with the ``reason``."""
    reason = "if(lot_area IS NULL, 'no_lot', 'outside_every_block') AS reason"
    return tagged_lots.filter("geoid10 IS NULL").selectExpr("parcel_id", reason)


def build_piece_outlines(
    block_shapes: DataFrame,
    zone_shapes: DataFrame,
    layers: Mapping[str, Layer],
    grid: Grid | None = None,
) -> DataFrame:
    """Split blocks along zone boundaries into one piece per block and label combination.

    Labels are consistent with point tagging, and are 'Not Available' outside a layer's zones. ``outline`` is the
    piece as a WKT MULTIPOLYGON, ``area`` is its exact area and ``outline_area`` is the area of the rounded WKT.
    Slivers are included.
    """
    faces = compute_overlay_faces(
        block_shapes.select("geoid10", "rings"),
        _cover_shapes(None, zone_shapes, layers),
        grid,
    )
    labels = (
        f"array_min(filter(holders, h -> h.target = '{column}').label) AS {column}"
        for column in layers
    )
    labelled = faces.selectExpr("geoid10", *labels, "area", "shape").fillna(
        NOT_AVAILABLE, list(layers)
    )
    pieces = labelled.groupBy("geoid10", *layers).agg(
        F.sum("area").alias("area"), F.collect_list("shape").alias("all")
    )
    outlined = pieces.withColumn("traced", outline("all"))
    return outlined.selectExpr(
        "geoid10",
        *layers,
        "area",
        "traced.text AS outline",
        "traced.area AS outline_area",
    )


def reconcile_areas(pieces: DataFrame, block_shapes: DataFrame) -> DataFrame:
    """Compare each block's shoelace ``land_area`` with its outline plus sliver area; ``adds_up`` flags a match."""
    piece_areas = pieces.groupBy("geoid10").agg(
        F.expr(f"sum(if(area >= {SLIVER_THRESHOLD}, outline_area, 0)) AS outline_area"),
        F.expr(f"sum(if(area < {SLIVER_THRESHOLD}, area, 0)) AS sliver_area"),
    )
    block_areas = block_centroids(block_shapes).selectExpr(
        "geoid10", "area AS land_area"
    )
    joined = block_areas.join(piece_areas, "geoid10", "left").fillna(0.0)
    return joined.withColumn(
        "adds_up",
        F.expr(f"abs(outline_area + sliver_area - land_area) < {SLIVER_THRESHOLD}"),
    )


def block_coverage(block_shapes: DataFrame, zone_shapes: DataFrame) -> DataFrame:
    """Compute the ``land``, ``gap`` (no zone) and ``overlap`` (multiple zones) areas per block and nearby ``layer``.

    Gap and overlap totals below ``SLIVER_THRESHOLD`` are reported as 0. Each block also has a null-layer row in
    which all its land is a gap. That row is the default for layers with no row for the block.
    """
    faces = compute_overlay_faces(
        block_shapes.select("geoid10", "rings"),
        zone_polygons(zone_shapes),
        apart=["layer"],
    )
    totals = faces.groupBy("geoid10", "layer").agg(
        F.expr("sum(if(layer IS NULL, area, 0)) AS bare"),
        F.expr("sum(if(size(holders) > 0, area, 0)) AS covered"),
        F.expr("sum(if(size(holders) > 1, area, 0)) AS contested"),
    )
    return totals.selectExpr(
        "*", "max(bare) OVER (PARTITION BY geoid10) AS land"
    ).selectExpr(
        "geoid10",
        "layer",
        "land",
        f"if(land - covered < {SLIVER_THRESHOLD}, 0, land - covered) AS gap",
        f"if(contested < {SLIVER_THRESHOLD}, 0, contested) AS overlap",
    )


def layer_coverage(blocks: DataFrame, zone_shapes: DataFrame) -> DataFrame:
    """Aggregate materialized ``block_coverage`` output by layer, marking layers without gaps as ``regional``.

    A layer's gap is the baseline gap (with no zones) minus the area it covers in nearby blocks, so a small layer
    only requires processing its own blocks. Decimal sums ensure that a layer without gaps totals exactly 0.
    """
    baseline_gap = (
        f"CAST(if(land < {SLIVER_THRESHOLD}, 0, land) AS {_EXACT_DECIMAL_TYPE})"
    )
    region_totals = blocks.filter("layer IS NULL").selectExpr(
        f"""struct(coalesce(sum(land), 0) AS land, coalesce(sum({baseline_gap}), 0) AS gap,
            count_if(gap > 0) AS n_gaps)"""
    )
    all_layers = zone_shapes.selectExpr(
        "layer", "0D AS land", "0D AS gap", "0D AS overlap"
    )
    layer_totals = (
        all_layers.unionByName(blocks.filter("layer IS NOT NULL").drop("geoid10"))
        .groupBy("layer")
        .agg(
            F.expr(f"sum({baseline_gap} - CAST(gap AS {_EXACT_DECIMAL_TYPE})) AS gap"),
            F.expr(f"count_if({baseline_gap} > 0 AND gap = 0) AS n_gaps"),
            F.expr("sum(overlap) AS overlap_area"),
            F.expr("count_if(overlap > 0) AS n_overlap_blocks"),
        )
    )
    return layer_totals.withColumn("region", region_totals.scalar()).selectExpr(
        "layer",
        "region.land AS land_area",
        "double(region.gap - gap) AS gap_area",
        "overlap_area",
        "region.n_gaps - n_gaps AS n_gap_blocks",
        "n_overlap_blocks",
        "region.n_gaps = n_gaps AS regional",
    )


def _cover_shapes(
    block_shapes: DataFrame | None, zone_shapes: DataFrame, layers: Mapping[str, Layer]
) -> DataFrame:
    if buffered_layers := [layer.name for layer in layers.values() if layer.buffer]:
        raise InputError(
            f"a buffer has no outline to cut along: {', '.join(buffered_layers)}"
        )
    return labelled_shapes(block_shapes, zone_shapes, layers)
