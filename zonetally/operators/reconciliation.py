"""Reconcile allocations against block and county totals, and normalize ratios to sum to exactly 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.functions.numbers import null_safe_sum, ratio_sum, null_propagating_sum
from zonetally.operators.weights import NO_PARCELS, UNDEVELOPED_SPLIT

# Shares are rounded to three decimals, so a block's ratio sum may deviate from 1 by this much.
CLOSURE_TOLERANCE = 0.01


def household_mismatches(allocation: DataFrame) -> DataFrame:
    """Return blocks whose ``allocated`` household population, rounded to three decimals, differs from the estimate."""
    block_totals = allocation.groupBy("geoid10", "hhp").agg(
        null_propagating_sum("hh_alloc").alias("allocated")
    )
    return block_totals.filter("bround(allocated, 3) != hhp").select(
        "geoid10", "allocated", "hhp"
    )


def gq_mismatches(allocation: DataFrame) -> DataFrame:
    """Return blocks whose ``allocated`` GQ population, rounded to three decimals, differs from the estimate."""
    block_totals = (
        allocation.filter("gq != 0")
        .groupBy("geoid10", "gq")
        .agg(
            F.expr("sum(gq_alloc) AS allocated"),
            F.expr("count_if(gq_ratio = 1) AS n_assigned"),
        )
    )
    return block_totals.filter("bround(allocated, 3) != gq").select(
        "geoid10", "allocated", "gq", "n_assigned"
    )


def mismatch_reports(allocation: DataFrame) -> dict[str, DataFrame]:
    """Return the household and GQ mismatch reports, keyed by report name."""
    return {
        "household_mismatches": household_mismatches(allocation),
        "gq_mismatches": gq_mismatches(allocation),
    }


def ratio_sums(allocation: DataFrame) -> DataFrame:
    """Sum each block's household ratios as ``ratio_sum``, which is null if any ratio is null."""
    return allocation.groupBy("geoid10").agg(ratio_sum("hh_ratio").alias("ratio_sum"))


def find_unresolved_pieces(allocation: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all pieces of undeveloped split blocks with a null household ratio. ``filled_ratio`` defaults to 0."""
    undeveloped = allocation.filter(f"status = '{UNDEVELOPED_SPLIT}'")
    flagged = undeveloped.selectExpr(
        "*", "bool_or(hh_ratio IS NULL) OVER (PARTITION BY geoid10) AS undecided"
    )
    return flagged.filter("undecided").selectExpr(
        "geoid10",
        *keys,
        "hhp",
        "hh_ratio",
        "hh_alloc",
        "coalesce(hh_ratio, 0) AS filled_ratio",
    )


def check_ratio_closure(
    allocation: DataFrame, tolerance: float = CLOSURE_TOLERANCE
) -> DataFrame:
    """Check per block that the household ratios and the GQ ratios each sum to 1 within ``tolerance``."""
    low = round(1 - tolerance, 9)
    high = round(1 + tolerance, 9)

    def build_status_expr(total: str) -> str:
        return f"CASE WHEN {total} < {low}D THEN 'short' WHEN {total} > {high}D THEN 'over' ELSE 'ok' END"

    block_totals = allocation.groupBy("geoid10").agg(
        ratio_sum("hh_ratio").alias("hh_sum"),
        ratio_sum("gq_ratio").alias("gq_sum"),
        F.expr("max(gq) AS gq"),
    )
    return block_totals.selectExpr(
        "geoid10",
        "hh_sum",
        "gq_sum",
        f"if(hh_sum IS NULL, 'unknown', {build_status_expr('hh_sum')}) AS hh_status",
        f"if(gq > 0, {build_status_expr('gq_sum')}, 'none') AS gq_status",
    )


def control_totals(blocks: DataFrame, by: Sequence[str] = ("countyfp10",)) -> DataFrame:
    """Count input blocks and compute null-propagating and null-safe population totals, by county by default."""
    return blocks.groupBy(*by).agg(
        F.expr("count(*) AS n_blocks"), *_population_aggregates("hhp", "gq")
    )


def reconcile_county_totals(
    allocation: DataFrame, blocks: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Full outer join allocated totals by county key to control totals by county name; a missing side is null.

    Falls back to the county code if the estimates have no county name column.
    """
    allocated = allocation.groupBy(*by, F.col("county_key").alias("county")).agg(
        *_population_aggregates("hh_alloc", "gq_alloc")
    )
    county_expr = (
        "countyname" if "countyname" in blocks.columns else "substring(geoid10, 3, 3)"
    )
    control = blocks.groupBy(*by, F.expr(county_expr).alias("county")).agg(
        null_safe_sum("hhp").alias("hh_control"),
        null_safe_sum("gq").alias("gq_control"),
    )
    return allocated.join(control, [*by, "county"], "full")


def gap_by_cause(
    allocation: DataFrame, all_blocks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare control and allocated totals by county and discrepancy cause, for blocks with household population."""
    pieces = allocation.selectExpr(
        "*",
        f"count_if(hh_ratio > 0) OVER (PARTITION BY geoid10, {', '.join(keys)}) AS n_alike",
    )
    block_stats = pieces.groupBy("geoid10").agg(
        ratio_sum("hh_ratio").alias("ratio_sum"),
        F.expr(f"bool_or(status = '{NO_PARCELS}') AS parcel_less"),
        F.expr("max(n_alike) > 1 AS doubled"),
        null_safe_sum("hh_alloc").alias("allocated"),
    )
    cause_expr = """CASE WHEN allocated IS NULL THEN 'dropped'
        WHEN ratio_sum IS NULL THEN 'null_ratio'
        WHEN ratio_sum = 1 THEN 'closed'
        WHEN parcel_less THEN 'no_centroid_zone'
        WHEN ratio_sum = 0 THEN 'centroid_unmatched'
        WHEN doubled THEN 'doubled'
        ELSE 'rounding' END"""
    return (
        all_blocks.filter("hhp > 0")
        .join(block_stats, "geoid10", "left")
        .groupBy("countyfp10", F.expr(cause_expr).alias("cause"))
        .agg(
            F.expr("count(*) AS n_blocks"),
            F.expr("sum(hhp) AS hh_control"),
            null_safe_sum("allocated").alias("hh_allocated"),
        )
    )


def normalize_ratios(allocation: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Normalize household ratios to integer ``thousandths`` that sum to exactly 1000 per block.

    Blocks with housing units use the largest remainder method. Other blocks are assigned entirely to one
    piece, preferring a ratio of 1, then a null ratio, with ties broken by key order.
    """
    pieces = allocation.groupBy("geoid10", *keys, "hhp", "block_units").agg(
        F.expr("1000 * sum(piece_units) AS claim"),
        F.expr(
            "max(CASE WHEN hh_ratio = 1 THEN 2 WHEN hh_ratio IS NULL THEN 1 ELSE 0 END) AS standing"
        ),
    )
    floored = pieces.selectExpr(
        "*",
        "if(block_units > 0, claim div block_units, 0) AS sure",
        "if(block_units > 0, claim % block_units, standing) AS precedence",
    )
    ranked = floored.selectExpr(
        "*",
        "1000 - sum(sure) OVER (PARTITION BY geoid10) AS spare",
        f"row_number() OVER (PARTITION BY geoid10 ORDER BY precedence DESC, {', '.join(keys)}) AS place",
    )
    thousandths = (
        "int(if(block_units > 0, sure + int(place <= spare), 1000 * int(place = 1)))"
    )
    return ranked.selectExpr(
        "geoid10",
        *keys,
        f"{thousandths} AS thousandths",
        f"hhp * {thousandths} / 1000 AS hh_alloc",
    )


def _population_aggregates(hh_column: str, gq_column: str) -> tuple[Column, ...]:
    return (
        null_propagating_sum(hh_column).alias("hh_total"),
        null_propagating_sum(gq_column).alias("gq_total"),
        null_safe_sum(hh_column).alias("hh_known"),
        null_safe_sum(gq_column).alias("gq_known"),
    )
