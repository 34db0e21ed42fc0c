"""Suggest which piece of a split block contains its group quarters, based on earlier analyst picks.

Pieces are grouped into classes by building inventory and parcel features. A piece's score is the pick
rate of its class in other blocks, smoothed toward its share of the block's parcels when examples are
few. Blocks are hashed into cross-validation folds and scored out of fold to avoid target leakage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.geography import Geography
from zonetally.operators.allocation import (
    AllocationInputs,
    apply_reviews,
    filter_blocks_in_scope,
    with_unit_ratio,
)
from zonetally.operators.estimates import select_year
from zonetally.operators.labels import select_labelled_parcels
from zonetally.operators.weights import (
    build_allocation_frame,
    aggregate_block_pieces,
    parcel_units,
    with_units,
)
from zonetally.operators.worklists import NEEDS_PICK

N_FOLDS = 5

# Weight of the parcel-share prior, as an equivalent number of training examples.
_PRIOR_WEIGHT = 10

_CLASS_COLUMNS = ["gq_sign", "most_parcels", "two_pieces"]


def candidate_pieces(
    inputs: AllocationInputs, geography: Geography, year: int
) -> DataFrame:
    """Return the distinct pieces on the GQ worklist with their class features.

    ``picked`` is null unless exactly one piece of the block was picked.
    """
    # Count at least 1 sq ft so that buildings with a missing floor area still contribute.
    gq_floor = F.expr(
        "sum(if(building_type = 'group_quarters', greatest(floor_sqft, 1), 0)) AS gq_floor"
    )
    parcels = with_units(
        select_labelled_parcels(inputs.parcels, geography),
        parcel_units(inputs.buildings, gq_floor),
    )
    pieces = aggregate_block_pieces(
        parcels, geography.labels, F.expr("sum(gq_floor) AS gq_floor")
    )
    blocks = filter_blocks_in_scope(
        select_year(inputs.estimates, year), inputs, geography
    )
    allocation_frame = build_allocation_frame(
        blocks, with_unit_ratio(pieces, geography)
    )
    worklist = apply_reviews(allocation_frame, inputs.reviews, geography).filter(
        NEEDS_PICK
    )

    distinct_pieces = worklist.groupBy("geoid10", *geography.keys).agg(
        F.expr("sum(piece_parcels) AS parcels"),
        F.expr("sum(gq_floor) AS gq_floor"),
        F.expr("max(picked) AS picked"),
    )
    block_window = "OVER (PARTITION BY geoid10)"
    return distinct_pieces.selectExpr(
        "geoid10",
        *geography.keys,
        f"if(count_if(picked) {block_window} = 1, picked, NULL) AS picked",
        f"parcels / sum(parcels) {block_window} AS parcel_share",
        f"""CASE WHEN max(gq_floor) {block_window} = 0 THEN 'none_in_block' WHEN gq_floor = 0 THEN 'elsewhere'
            WHEN gq_floor = max(gq_floor) {block_window} THEN 'largest' ELSE 'smaller' END AS gq_sign""",
        f"{_is_top_ranked('parcels', geography.keys)} AS most_parcels",
        f"count(*) {block_window} = 2 AS two_pieces",
        f"pmod(hash(geoid10), {N_FOLDS}) AS fold",
    )


def score_candidates(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the out-of-fold ``score`` and flag each block's highest-scoring piece as ``suggested``."""
    other_folds = f"explode(array_remove(sequence(0, {N_FOLDS - 1}), fold)) AS fold"
    counts = (
        candidates.filter("picked IS NOT NULL")
        .selectExpr(*_CLASS_COLUMNS, "picked", other_folds)
        .groupBy("fold", *_CLASS_COLUMNS)
        .agg(F.expr("count(*) AS n_seen"), F.expr("count_if(picked) AS n_picked"))
    )
    # Safe to broadcast: each fold has at most 16 classes.
    joined = candidates.join(
        F.broadcast(counts), ["fold", *_CLASS_COLUMNS], "left"
    ).fillna(0, ["n_seen", "n_picked"])
    scored = joined.selectExpr(
        "*",
        f"(n_picked + {_PRIOR_WEIGHT} * parcel_share) / (n_seen + {_PRIOR_WEIGHT}) AS score",
    )
    return scored.selectExpr("*", f"{_is_top_ranked('score', keys)} AS suggested")


def hit_rates(scored: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the model and of the most-parcels baseline against analyst picks."""
    return scored.filter("picked").selectExpr(
        "count(*) AS n_blocks",
        "avg(int(suggested)) AS model_hit_rate",
        "avg(int(most_parcels)) AS baseline_hit_rate",
    )


def _is_top_ranked(sort_column: str, keys: Sequence[str]) -> str:
    return f"row_number() OVER (PARTITION BY geoid10 ORDER BY {sort_column} DESC, {', '.join(keys)}) = 1"
