"""Resolve the two centroid worklists from geometry, using the same labels as the parcels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.geography import NOT_AVAILABLE, Geography, InputError
from zonetally.operators.joins import join_on, salted_join
from zonetally.operators.labels import cast_label_columns
from zonetally.operators.tagging import Atlas, Layer
from zonetally.operators.weights import distinct_frame_blocks
from zonetally.operators.worklists import pieces_needing_lookup
from zonetally.runtime import materialize

ANSWERED_LABELS = ("cntyname", "juris", "code", "cityid")

_LAYERS = {"cntyname": Layer("county"), "city": Layer("city"), "code": Layer("transit")}


def centroid_answers(
    frame: DataFrame,
    geography: Geography,
    parcels: DataFrame,
    block_shapes: DataFrame,
    zone_shapes: DataFrame,
) -> DataFrame:
    """Build a centroid lookup with ``ANSWERED_LABELS`` for each block in an unreviewed frame that needs one.

    The shapes have no city ids or labels for unincorporated areas, so both are inferred from the parcels.
    Outside all cities, ``juris`` is the county's most frequent non-city value; ``cityid`` is the most frequent id for
    the ``juris``. Outside all buffers, ``code`` is 'Not Available'. Blocks without a shape keep null labels.
    """
    if unsupported := [
        name
        for name in geography.label_sources.values()
        if name.lower() not in ANSWERED_LABELS
    ]:
        raise InputError(f"the zone shapes cannot tell {', '.join(unsupported)}")
    pending_blocks = materialize(
        pieces_needing_lookup(distinct_frame_blocks(frame)).select(
            "worklist", "geoid10"
        )
    )
    shapes = salted_join(
        block_shapes, pending_blocks.select("geoid10"), ["geoid10"], "left_semi"
    )
    centroids = materialize(
        Atlas.build(zone_shapes=zone_shapes, layers=_LAYERS).tag_centroids(shapes)
    )

    labels = cast_label_columns(
        parcels, {name: name for name in ("cntyname", "juris", "cityid")}, "the parcels"
    )
    counts = materialize(parcels.groupBy(labels).count())
    cities = zone_shapes.filter(F.col("layer") == _LAYERS["city"].name).selectExpr(
        "zone_label AS juris"
    )
    unincorporated = _most_frequent_label(
        counts.join(cities, "juris", "left_anti"), "juris", per="cntyname"
    )
    with_juris = salted_join(
        centroids, unincorporated, ["cntyname"], "left"
    ).withColumns(
        {
            "juris": F.coalesce("city", "juris"),
            "code": F.coalesce("code", F.lit(NOT_AVAILABLE)),
        }
    )
    with_city_id = salted_join(
        with_juris,
        _most_frequent_label(counts, "cityid", per="juris"),
        ["juris"],
        "left",
    )
    return join_on(
        pending_blocks,
        with_city_id.select("geoid10", *ANSWERED_LABELS),
        ["geoid10"],
        "left",
    )


def _most_frequent_label(counts: DataFrame, label: str, per: str) -> DataFrame:
    """Return the most frequent non-null ``label`` in each ``per`` group. Ties go to the smallest label."""
    totals = (
        counts.filter(F.col(label).isNotNull())
        .groupBy(per, label)
        .agg(F.sum("count").alias("count"))
    )
    return totals.groupBy(per).agg(
        F.expr(f"min(struct(-count, {label})).{label} AS {label}")
    )
