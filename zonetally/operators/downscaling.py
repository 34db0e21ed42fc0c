"""Downscale estimates to smaller areas by weight, and backtest the weighting methods."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.functions.numbers import null_propagating_sum
from zonetally.operators.joins import hot_keys, salted_join

# Maps each block measure to its parcel-level column name.
PARCEL_MEASURES = {"hhp": "hh_pop", "ohu": "households", "hu": "housing_units"}

# State, county, tract and the first digit of the block number.
_BLOCK_GROUP_DIGITS = 12
_RELATIVE_TOLERANCE = 1e-9
_HAS_UNITS_AND_BLOCK = "units > 0 AND geoid10 IS NOT NULL"


def block_totals(blocks: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return each block's ``PARCEL_MEASURES`` and ``block_units``, its tagged parcels' total units (null if none)."""
    block_units = (
        parcels.filter(_HAS_UNITS_AND_BLOCK)
        .groupBy("geoid10")
        .agg(F.sum("units").alias("block_units"))
    )
    return blocks.select("geoid10", *PARCEL_MEASURES).join(
        block_units, "geoid10", "left"
    )


def downscale_to_parcels(
    blocks: DataFrame,
    parcels: DataFrame,
    centroids: DataFrame,
    *,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Allocate each block's ``PARCEL_MEASURES`` to its tagged parcels by their ``share`` of its ``units``.

    Parcels without units are excluded. A block with no eligible parcel gets one row at its centroid with its full
    totals. ``parcels`` should be materialized. Pass ``totals`` (from ``block_totals``) if already materialized.
    """
    residential = parcels.filter(_HAS_UNITS_AND_BLOCK).select(
        "geoid10", "parcel_id", "x", "y", "units"
    )
    totals = block_totals(blocks, parcels) if totals is None else totals
    # Use a shuffle hash join: block ids share a common prefix, which makes sorting parcels by them slow.
    joined = salted_join(
        residential,
        totals.hint("shuffle_hash"),
        ["geoid10"],
        hot=hot_keys(residential, ["geoid10"]),
    )
    parcel_rows = joined.withColumn("share", F.expr("units / block_units"))
    centroid_rows = totals.filter("block_units IS NULL").join(
        centroids.select("geoid10", "x", "y"), "geoid10", "left"
    )
    return parcel_rows.unionByName(
        centroid_rows.selectExpr("*", "0L AS units", "1D AS share"), True
    ).selectExpr(
        *residential.columns,
        "share",
        *(f"{measure} * share AS {name}" for measure, name in PARCEL_MEASURES.items()),
    )


def unbalanced_blocks(downscaled: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the blocks whose ``downscale_to_parcels`` rows do not sum to the block estimates."""
    sums = downscaled.groupBy("geoid10").agg(
        *(null_propagating_sum(name).alias(name) for name in PARCEL_MEASURES.values())
    )
    is_balanced = " AND ".join(
        f"({name} <=> {measure} OR abs({name} - {measure}) <= {_RELATIVE_TOLERANCE}D * {measure})"
        for measure, name in PARCEL_MEASURES.items()
    )
    return (
        blocks.select("geoid10", *PARCEL_MEASURES)
        .join(sums, "geoid10", "full")
        .filter(f"({is_balanced}) IS NOT TRUE")
    )


def backtest(blocks: DataFrame, weights: Mapping[str, str]) -> DataFrame:
    """Compute error metrics per county and ``method`` for downscaling block group ``hhp`` to blocks.

    ``weights`` maps method names to weight columns. A group whose weights are all 0 is split equally. Each window
    partition has at most 1,000 blocks, since only three digits of the id follow the block group prefix.
    """
    window = f"OVER (PARTITION BY left(geoid10, {_BLOCK_GROUP_DIGITS}))"

    def build_error_expr(weight: str) -> str:
        return f"sum(hhp) {window} * coalesce(try_divide({weight}, sum({weight}) {window}), 1 / count(*) {window}) - hhp"

    errors = (
        f"{build_error_expr(weight)} AS `{method}`"
        for method, weight in weights.items()
    )
    per_method = blocks.selectExpr("countyfp10", "hhp", *errors).unpivot(
        ["countyfp10", "hhp"], None, "method", "error"
    )
    return per_method.groupBy("countyfp10", "method").agg(
        F.expr("count(*) AS n_blocks"),
        F.expr("sum(hhp) AS hh_total"),
        F.expr("avg(abs(error)) AS mean_abs_error"),
        F.expr("sqrt(avg(error * error)) AS rms_error"),
        F.expr("try_divide(sum(abs(error)) / 2, sum(hhp)) AS misplaced_share"),
    )
