"""Aggregate housing units from buildings to parcels to block pieces, for use as allocation weights.

A *piece* is the part of a block whose parcels share the same labels. A block with multiple pieces is *split*.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.functions.numbers import rounded_share
from zonetally.geography import Geography
from zonetally.operators.joins import salted_join
from zonetally.operators.labels import N_DUPLICATES, with_display_keys
from zonetally.sources.tables import require_columns

NO_PARCELS = "no_parcels"
UNDEVELOPED_WHOLE = "undeveloped_whole"
UNDEVELOPED_SPLIT = "undeveloped_split"
DEVELOPED_WHOLE = "developed_whole"
DEVELOPED_SPLIT = "developed_split"

# If any building has a null unit count, its parcel's total is unknown and the parcel gets zero weight.
USABLE_UNITS = "if(n_unknown = 0, known_units, 0)"


def parcel_units(buildings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate buildings by parcel into ``n_buildings``, ``n_unknown``, ``known_units`` and the weight ``units``.

    Partial aggregation runs before the shuffle, so a catch-all parcel with many buildings causes no skew.
    """
    require_columns(buildings, ["parcel_id", "residential_units"], "the buildings")
    totals = (
        buildings.filter("parcel_id IS NOT NULL")
        .groupBy("parcel_id")
        .agg(
            F.expr("count(*) AS n_buildings"),
            F.expr("count_if(residential_units IS NULL) AS n_unknown"),
            F.expr("coalesce(sum(residential_units), 0) AS known_units"),
            *extra_aggs,
        )
    )
    return totals.selectExpr("*", f"{USABLE_UNITS} AS units")


def with_units(
    parcels: DataFrame,
    units: DataFrame,
    *,
    unique: bool = False,
    n_tasks: int | None = None,
) -> DataFrame:
    """Left-join the ``parcel_units`` totals to every parcel row, filling 0 for parcels without buildings.

    Set ``unique`` if parcel IDs are unique, to skip hot key detection.
    """
    joined = salted_join(
        parcels,
        units,
        ["parcel_id"],
        "left",
        hot={} if unique else None,
        n_tasks=n_tasks,
    )
    return joined.fillna(
        0, [column for column in units.columns if column != "parcel_id"]
    )


def block_units(parcels: DataFrame) -> DataFrame:
    """Aggregate weighted parcels by block into ``n_parcels`` and ``block_units``."""
    in_blocks = parcels.filter("geoid10 IS NOT NULL")
    return in_blocks.groupBy("geoid10").agg(
        F.expr("count(*) AS n_parcels"), F.expr("sum(units) AS block_units")
    )


def aggregate_block_pieces(
    parcels: DataFrame, label_columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate weighted parcels to one row per piece, with piece-level and block-level totals.

    Parcels are aggregated first, so each block's window partition holds only its few label
    combinations, regardless of parcel count. ``piece_no = 1`` selects one row per block.
    """
    count_expr = (
        f"sum({N_DUPLICATES})" if N_DUPLICATES in parcels.columns else "count(*)"
    )
    pieces = parcels.groupBy("geoid10", *label_columns).agg(
        F.expr(f"{count_expr} AS piece_parcels"),
        F.expr("sum(units) AS piece_units"),
        *extra_aggs,
    )
    ordered_window = f"PARTITION BY geoid10 ORDER BY {', '.join(label_columns)}"
    unbounded_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return pieces.selectExpr(
        "*",
        f"row_number() OVER ({ordered_window}) AS piece_no",
        f"count(*) OVER ({unbounded_window}) AS n_pieces",
        f"sum(piece_parcels) OVER ({unbounded_window}) AS n_parcels",
        f"sum(piece_units) OVER ({unbounded_window}) AS block_units",
    )


def find_split_blocks(parcels: DataFrame, label_columns: Sequence[str]) -> DataFrame:
    """Return the blocks with more than one piece, with ``n_pieces``. Null counts as a distinct label."""
    pieces = parcels.select("geoid10", *label_columns).distinct()
    return (
        pieces.groupBy("geoid10")
        .agg(F.expr("count(*) AS n_pieces"))
        .filter("n_pieces > 1")
    )


def unit_shares(parcels: DataFrame, geography: Geography) -> DataFrame:
    """Compute each block's housing units and their ``share`` by display key, excluding blocks without units."""
    pieces = aggregate_block_pieces(
        with_display_keys(parcels, geography), geography.keys
    ).filter("block_units > 0")
    share = rounded_share("piece_units", "block_units").alias("share")
    return pieces.select(
        "geoid10", *geography.keys, "piece_units", "block_units", share
    )


def build_allocation_frame(
    blocks: DataFrame, pieces: DataFrame, how: str = "left"
) -> DataFrame:
    """Join blocks to their pieces and add the ``status`` that determines which allocation rule applies.

    A block without parcels gets one row with null labels and zero totals.
    """
    total_columns = (
        "piece_parcels",
        "piece_units",
        "n_pieces",
        "n_parcels",
        "block_units",
    )
    frame = blocks.join(pieces, "geoid10", how).fillna(
        {"piece_no": 1, **dict.fromkeys(total_columns, 0)}
    )
    return frame.selectExpr(
        "*",
        f"""CASE WHEN n_pieces = 0 THEN '{NO_PARCELS}'
            WHEN block_units = 0 THEN if(n_pieces = 1, '{UNDEVELOPED_WHOLE}', '{UNDEVELOPED_SPLIT}')
            ELSE if(n_pieces = 1, '{DEVELOPED_WHOLE}', '{DEVELOPED_SPLIT}') END AS status""",
    )


def distinct_frame_blocks(frame: DataFrame) -> DataFrame:
    """Return one row per block of an allocation frame, for reading block-level columns."""
    return frame.filter("piece_no = 1")
