"""Core allocation logic: compute each piece's share of its block's population and the allocated amounts.

Household population is allocated in proportion to housing units. If a block has none, it all goes to
the piece containing the block's centroid. Group-quarters (GQ) population is never split: it goes to
the block's only piece, or to the piece an analyst picked.

This module does not correct bad inputs. A missing lookup drops population and picking two pieces
double-counts it; ``operators.reconciliation`` reports these discrepancies.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.functions.numbers import binary_ratio, rounded_share
from zonetally.geography import NOT_AVAILABLE, CentroidRule, Geography, InputError
from zonetally.operators.estimates import (
    filter_listed_blocks,
    filter_populated_blocks,
    select_year,
    unpivot_years,
)
from zonetally.operators.joins import join_on
from zonetally.operators.labels import (
    accepted_picks,
    centroid_labels,
    select_labelled_parcels,
    with_display_keys,
)
from zonetally.operators.weights import (
    build_allocation_frame,
    aggregate_block_pieces,
    parcel_units,
    with_units,
)
from zonetally.sources.tables import MEASURES

_HAS_NO_PARCELS = "n_pieces = 0"
_SPLIT_WITHOUT_UNITS = "block_units = 0 AND n_pieces > 1"


@dataclass(frozen=True)
class Reviews:
    """Analyst review results for the three worklists. A missing table is treated as empty."""

    no_parcel_lookup: DataFrame | None = None
    undeveloped_lookup: DataFrame | None = None
    gq_picks: DataFrame | None = None


@dataclass(frozen=True)
class AllocationInputs:
    """Input tables for an allocation. ``aoi_blocks`` is required only for a scoped geography.

    If ``buildings`` is None, ``parcels`` must already have a ``units`` column.
    """

    estimates: DataFrame
    parcels: DataFrame
    buildings: DataFrame | None
    aoi_blocks: DataFrame | None = None
    reviews: Reviews = Reviews()

    def weighted_parcels(self, n_tasks: int | None = None) -> DataFrame:
        """Return all parcel rows with ``units``. ``n_tasks`` sets the join parallelism; by default Spark chooses."""
        if self.buildings is None:
            return self.parcels
        return with_units(
            self.parcels,
            parcel_units(self.buildings).select("parcel_id", "units"),
            n_tasks=n_tasks,
        )

    def without_picks(self) -> AllocationInputs:
        """Return a copy of the inputs without the GQ picks."""
        return replace(self, reviews=replace(self.reviews, gq_picks=None))


def allocate(inputs: AllocationInputs, geography: Geography, year: int) -> DataFrame:
    """Allocate one year. The result includes intermediate columns; select ``published_columns`` to drop them."""
    blocks = filter_populated_blocks(select_year(inputs.estimates, year))
    return apportion(compute_block_weights(blocks, inputs, geography))


def build_unreviewed_frame(
    inputs: AllocationInputs, geography: Geography, year: int
) -> DataFrame:
    """Join one year's blocks to their weighted pieces, without applying lookups or picks."""
    blocks = filter_blocks_in_scope(
        filter_populated_blocks(select_year(inputs.estimates, year)), inputs, geography
    )
    return build_allocation_frame(blocks, compute_piece_weights(inputs, geography))


def allocate_years(
    inputs: AllocationInputs, geography: Geography, years: Sequence[int] | None = None
) -> DataFrame:
    """Allocate multiple years (all by default), computing parcel weights only once. Adds ``est_year``."""
    blocks = filter_populated_blocks(unpivot_years(inputs.estimates, years))
    return apportion(compute_block_weights(blocks, inputs, geography))


def compute_block_weights(
    blocks: DataFrame, inputs: AllocationInputs, geography: Geography
) -> DataFrame:
    """Join ``blocks`` to their pieces and add the year-independent columns: keys, ``hh_ratio`` and ``picked``."""
    frame = build_allocation_frame(
        filter_blocks_in_scope(blocks, inputs, geography),
        compute_piece_weights(inputs, geography),
    )
    return apply_reviews(frame, inputs.reviews, geography)


def compute_block_shares(inputs: AllocationInputs, geography: Geography) -> DataFrame:
    """Like ``compute_block_weights``, but for every block with parcels or a lookup, even if it has no estimates yet."""
    pieces = compute_piece_weights(inputs, geography)
    lookup = inputs.reviews.no_parcel_lookup
    lookup_blocks = (
        (pieces.limit(0) if lookup is None else lookup).select("geoid10").distinct()
    )
    frame = apply_reviews(
        build_allocation_frame(lookup_blocks, pieces, "full"), inputs.reviews, geography
    )
    return frame.select("geoid10", *geography.labels, "n_pieces", "hh_ratio", "picked")


def allocate_by_shares(
    blocks: DataFrame, shares: DataFrame, geography: Geography
) -> DataFrame:
    """Allocate block measures using stored ``compute_block_shares`` output. Unmatched blocks get no zone."""
    frame = (
        filter_populated_blocks(blocks)
        .join(shares, "geoid10", "left")
        .withColumn("hh_ratio", F.expr("if(n_pieces IS NULL, 0D, hh_ratio)"))
        .fillna({"n_pieces": 0, "picked": False})
    )
    return apportion(with_display_keys(frame, geography))


def filter_blocks_in_scope(
    blocks: DataFrame, inputs: AllocationInputs, geography: Geography
) -> DataFrame:
    """Filter blocks to the area of interest if the geography is scoped; otherwise return all blocks."""
    if not geography.scoped:
        return blocks
    if inputs.aoi_blocks is None:
        raise InputError(
            f"mode {geography.mode} ({geography.name}) needs a list of AOI blocks"
        )
    return filter_listed_blocks(blocks, inputs.aoi_blocks)


def compute_piece_weights(inputs: AllocationInputs, geography: Geography) -> DataFrame:
    """Aggregate parcels into block pieces and compute an initial ``hh_ratio`` from housing units."""
    if inputs.buildings is None:
        parcels = select_labelled_parcels(inputs.parcels, geography, keep="units")
    else:
        parcels = with_units(
            select_labelled_parcels(inputs.parcels, geography),
            parcel_units(inputs.buildings),
        )
    return with_unit_ratio(aggregate_block_pieces(parcels, geography.labels), geography)


def apply_reviews(
    frame: DataFrame, reviews: Reviews, geography: Geography
) -> DataFrame:
    """Apply centroid lookups and GQ picks to resolve allocations that housing units cannot determine."""
    frame = assign_no_parcel(frame, reviews.no_parcel_lookup, geography)
    frame = assign_undeveloped(frame, reviews.undeveloped_lookup, geography)
    return mark_picks(frame, reviews.gq_picks, geography)


def with_unit_ratio(pieces: DataFrame, geography: Geography) -> DataFrame:
    """Set ``hh_ratio`` to the share of the block's units. With no units, use 1 for single-piece blocks and 0 otherwise.

    Units are summed by display key, so an unlabelled piece and one labelled 'Not Available' remain
    separate rows that each carry their combined share.
    """
    with_totals = with_display_keys(pieces, geography).selectExpr(
        "*",
        f"sum(piece_units) OVER (PARTITION BY geoid10, {', '.join(geography.keys)}) AS pooled_units",
    )
    ratio = F.coalesce(
        rounded_share("pooled_units", "block_units"), binary_ratio("n_pieces = 1")
    )
    return with_totals.withColumn("hh_ratio", ratio).drop(
        "pooled_units", *geography.keys
    )


def assign_no_parcel(
    frame: DataFrame, lookup: DataFrame | None, geography: Geography
) -> DataFrame:
    """Assign each block without parcels to its centroid's zone. The ratio is 0 if that zone is missing.

    ``county`` is copied from the lookup only when the zone is non-null; ``zone2`` is always copied.
    """
    fallbacks = {
        "county": "if(c_zone IS NOT NULL, c_county, NULL)",
        "zone": "c_zone",
        "zone2": "c_zone2",
    }
    return _resolve_by_centroid(
        frame, lookup, geography, _HAS_NO_PARCELS, fallbacks, "c_zone IS NOT NULL"
    )


def assign_undeveloped(
    pieces: DataFrame, lookup: DataFrame | None, geography: Geography
) -> DataFrame:
    """Assign each split block without housing units to the piece matching its centroid's labels.

    The ratio is null where a missing label makes the match condition evaluate to null.
    """
    labels = geography.labels
    match geography.centroid_rule:
        case CentroidRule.ZONE:
            fallbacks = {}
            match_condition = "c_zone IS NOT NULL AND zone = c_zone"
        case CentroidRule.COUNTY_AND_ZONE:
            fallbacks = {
                label: f"if(c_{label} = '{NOT_AVAILABLE}', c_{label}, NULL)"
                for label in labels
            }
            match_condition = (
                "c_zone IS NOT NULL AND county <=> c_county AND zone = c_zone"
            )
        case CentroidRule.ALL_LABELS:
            fallbacks = {label: f"c_{label}" for label in labels}
            match_condition = " AND ".join(
                ["c_county IS NOT NULL", *(f"{label} = c_{label}" for label in labels)]
            )
    if geography.null_ratio_to_zero:
        match_condition = f"({match_condition}) IS TRUE"
    return _resolve_by_centroid(
        pieces, lookup, geography, _SPLIT_WITHOUT_UNITS, fallbacks, match_condition
    )


def mark_picks(
    pieces: DataFrame, picks: DataFrame | None, geography: Geography
) -> DataFrame:
    """Add the display keys and a ``picked`` flag for pieces that match an analyst's pick on those keys."""
    keyed = with_display_keys(pieces.drop("picked"), geography)
    if picks is None:
        return keyed.selectExpr("*", "false AS picked")
    accepted = accepted_picks(picks, geography).selectExpr("*", "true AS picked")
    marked = join_on(
        keyed,
        accepted,
        ["geoid10", *geography.keys],
        "left",
        null_safe=not geography.fills_missing,
    )
    return marked.fillna({"picked": False})


def apportion(frame: DataFrame) -> DataFrame:
    """Add ``gq_ratio``, ``hh_alloc`` and ``gq_alloc`` to weighted blocks with one year's measures per row."""
    return frame.selectExpr(
        "*", "if(gq > 0 AND (n_pieces <= 1 OR picked), 1D, 0D) AS gq_ratio"
    ).selectExpr("*", "hhp * hh_ratio AS hh_alloc", "gq * gq_ratio AS gq_alloc")


def with_basis(allocation: DataFrame) -> DataFrame:
    """Add ``hh_basis`` and ``gq_basis``, which identify the rule that produced each ratio."""
    return allocation.selectExpr(
        "*",
        f"""CASE WHEN {_HAS_NO_PARCELS} THEN 'centroid_no_parcels' WHEN {_SPLIT_WITHOUT_UNITS} THEN 'centroid_no_units'
            WHEN block_units = 0 THEN 'only_piece_no_units' ELSE 'unit_share' END AS hh_basis""",
        """CASE WHEN (gq > 0) IS NOT TRUE THEN 'no_gq' WHEN n_pieces = 0 THEN 'no_parcels'
            WHEN n_pieces = 1 THEN 'only_piece' WHEN picked THEN 'picked' ELSE 'not_picked' END AS gq_basis""",
    )


def published_columns(geography: Geography) -> list[str]:
    """Return the published allocation's columns. Only ``hh_alloc`` and ``gq_alloc`` are additive across rows."""
    second_zone = ["zone2"] if geography.zone2 else []
    return [
        "geoid10",
        *geography.keys,
        *second_zone,
        *MEASURES,
        "hh_ratio",
        "gq_ratio",
        "hh_alloc",
        "gq_alloc",
    ]


def allocate_by_location(
    blocks: DataFrame, parcels: DataFrame, centroids: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Allocate blocks whose parcels (with units) and centroids were labelled from geometry.

    The area outside all zones is treated as its own zone, so every ratio is resolved without a lookup.
    Only the GQ population of split blocks remains unallocated, flagged by ``needs_pick``.
    """
    located_parcels = parcels.filter("geoid10 IS NOT NULL").fillna(
        NOT_AVAILABLE, list(labels)
    )
    centroid_cols = {label: f"c_{label}" for label in labels}
    frame = (
        build_allocation_frame(blocks, aggregate_block_pieces(located_parcels, labels))
        .join(
            centroids.select("geoid10", *labels).withColumnsRenamed(centroid_cols),
            "geoid10",
            "left",
        )
        .fillna(NOT_AVAILABLE, list(centroid_cols.values()))
        .withColumns(
            {label: F.coalesce(label, centroid_cols[label]) for label in labels}
        )
    )
    contains_centroid = " AND ".join(
        f"{label} = {centroid_cols[label]}" for label in labels
    )
    hh_ratio = F.coalesce(
        rounded_share("piece_units", "block_units"),
        binary_ratio(f"n_pieces <= 1 OR ({contains_centroid})"),
    )
    return frame.withColumns(
        {"hh_ratio": hh_ratio, "gq_ratio": binary_ratio("n_pieces <= 1")}
    ).selectExpr(
        "*",
        "hhp * hh_ratio AS hh_alloc",
        "gq * gq_ratio AS gq_alloc",
        "coalesce(gq > 0 AND n_pieces > 1, false) AS needs_pick",
    )


def apply_location_picks(
    allocation: DataFrame, picks: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Apply deduplicated ``picks`` to a location-based allocation and add each block's ``gq_status``.

    The status is 'none' for blocks without GQ and 'whole' for unsplit blocks. Otherwise it is 'open', 'settled'
    or 'conflict' for zero, one or multiple picked pieces, respectively.
    """
    marked = allocation.join(
        picks.withColumn("picked", F.lit(True)), ["geoid10", *labels], "left"
    )
    n_picked = "count(picked) OVER (PARTITION BY geoid10)"
    return apportion(marked.drop("gq_ratio", "hh_alloc", "gq_alloc")).selectExpr(
        "*",
        f"""CASE WHEN (gq > 0) IS NOT TRUE THEN 'none' WHEN n_pieces <= 1 THEN 'whole'
            ELSE CASE {n_picked} WHEN 0 THEN 'open' WHEN 1 THEN 'settled' ELSE 'conflict' END END AS gq_status""",
    )


def encode_project_key(df: DataFrame, project_col: str = "project") -> DataFrame:
    """Pack the project into a composite block key. Blocks are independent, so one plan can process many projects."""
    return df.withColumn(
        "geoid10", F.struct(F.col(project_col).alias("project"), "geoid10")
    ).drop(project_col)


def decode_project_key(df: DataFrame) -> DataFrame:
    """Unpack the composite key from ``encode_project_key`` into ``project`` and ``geoid10`` columns."""
    return df.selectExpr("geoid10.*", "* EXCEPT (geoid10)")


def _resolve_by_centroid(
    df: DataFrame,
    lookup: DataFrame | None,
    geography: Geography,
    needs_lookup: str,
    fallbacks: dict[str, str],
    match_condition: str,
) -> DataFrame:
    """Where ``needs_lookup`` holds, fill null labels from ``fallbacks``, then set the ratio by ``match_condition``."""
    centroid_cols = [f"c_{label}" for label in geography.labels]
    if lookup is None:
        joined = df.selectExpr(
            "*", *(f"string(NULL) AS {column}" for column in centroid_cols)
        )
    else:
        joined = join_on(
            df,
            centroid_labels(lookup, geography),
            ["geoid10"],
            "left",
            where=needs_lookup,
        )
    filled = joined.withColumns(
        {
            label: F.expr(f"coalesce({label}, {fallbacks.get(label, 'NULL')})")
            for label in geography.labels
        }
    )
    ratio = F.when(F.expr(needs_lookup), binary_ratio(match_condition)).otherwise(
        F.col("hh_ratio")
    )
    return filled.withColumn("hh_ratio", ratio).drop(*centroid_cols)
