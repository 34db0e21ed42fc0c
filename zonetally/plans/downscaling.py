"""Downscale block population to parcels and backtest housing units as allocation weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonetally.geography import CENSUS_YEAR
from zonetally.operators import downscaling
from zonetally.operators.estimates import filter_populated_blocks, select_year
from zonetally.operators.polygons import block_centroids
from zonetally.operators.weights import block_units
from zonetally.plans.inputs import load_parcel_population_tables, load_inputs
from zonetally.runtime import new_temp_path
from zonetally.sources.outputs import write_all
from zonetally.sources.projects import Publication
from zonetally.sources.tables import load_table

BACKTESTED_WEIGHTS = {"units": "block_units", "parcels": "n_parcels", "area": "area"}


def parcel_population_estimates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
) -> DataFrame:
    """Downscale each block's household population and housing to its parcels, so they can be summed for any zone."""
    blocks, tagged_parcels, parcel_estimates = load_parcel_population_tables(
        spark, data_dir, year
    )
    publication = Publication(
        spark, out_dir or new_temp_path(spark, "projects"), "parcel_population", year
    )
    published = publication.allocation.stage(
        publication.stamped(parcel_estimates)
    ).select(parcel_estimates.columns)
    write_all(
        {
            publication.report("unplaced_parcels"): tagged_parcels.filter(
                "geoid10 IS NULL"
            ).drop("geoid10"),
            publication.report("unbalanced_blocks"): downscaling.unbalanced_blocks(
                published, blocks
            ),
        }
    )
    return published


def backtest_allocation_weights(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Allocate block-group totals to blocks by units, parcel count and area, and compare each with actual values."""
    inputs = load_inputs(spark, data_dir, lookups=False, picks=False)
    areas = block_centroids(load_table(spark, data_dir, "block_shapes")).select(
        "geoid10", "area"
    )
    blocks = (
        filter_populated_blocks(select_year(inputs.estimates, year))
        .filter("hhp IS NOT NULL")
        .join(block_units(inputs.weighted_parcels()), "geoid10", "left")
        .join(areas, "geoid10", "left")
    )
    return downscaling.backtest(
        blocks.fillna(0, list(BACKTESTED_WEIGHTS.values())), BACKTESTED_WEIGHTS
    )
