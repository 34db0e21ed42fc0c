"""Reconciliation checks of the crossed-zone allocation against its source estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.geography import CENSUS_YEAR, CROSSED_ZONES
from zonetally.operators import reconciliation
from zonetally.operators.allocation import allocate, published_columns
from zonetally.operators.estimates import filter_populated_blocks, select_year
from zonetally.operators.ranking import with_report_order
from zonetally.plans.inputs import load_inputs
from zonetally.runtime import new_temp_path
from zonetally.sources.projects import Publication
from zonetally.sources.tables import load_table


def reconcile_household(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Return blocks whose allocated household population does not sum to the estimate."""
    return reconciliation.household_mismatches(
        _allocate_households(spark, data_dir, year)
    )


def reconcile_gq(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Return blocks whose allocated GQ population differs from the estimate due to missing or multiple picks."""
    return reconciliation.gq_mismatches(
        allocate(load_inputs(spark, data_dir), CROSSED_ZONES, year)
    )


def household_ratio_sums(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Sum household ratios per block, ranked in descending order so double-counted blocks come first."""
    ratio_sums = reconciliation.ratio_sums(_allocate_households(spark, data_dir, year))
    return with_report_order(
        ratio_sums, F.desc_nulls_last("ratio_sum"), F.asc("geoid10")
    )


def null_ratio_pieces(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Return all pieces of blocks with an unresolved centroid match, adding a ratio with nulls filled as zero."""
    return reconciliation.find_unresolved_pieces(
        _allocate_households(spark, data_dir, year), CROSSED_ZONES.keys
    )


def ratio_closure_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
) -> DataFrame:
    """Export the allocation as CSV and check, using only the export, that each block's ratios sum to 1."""
    allocation = allocate(load_inputs(spark, data_dir), CROSSED_ZONES, year)
    publication = Publication(
        spark, out_dir or new_temp_path(spark, "projects"), CROSSED_ZONES.name, year
    )
    exported = publication.export.stage(
        publication.stamped(allocation.select(published_columns(CROSSED_ZONES)))
    )
    return reconciliation.check_ratio_closure(exported)


def county_control_totals(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Compute control totals of estimated household and GQ population per county."""
    blocks = filter_populated_blocks(
        select_year(load_table(spark, data_dir, "block_estimates"), year)
    )
    return reconciliation.control_totals(blocks)


def county_allocated_totals(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Sum the allocated population per county label and join it to the county control totals."""
    inputs = load_inputs(spark, data_dir)
    blocks = filter_populated_blocks(select_year(inputs.estimates, year))
    return reconciliation.reconcile_county_totals(
        allocate(inputs, CROSSED_ZONES, year), blocks
    )


def household_gap_by_cause(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Break down the difference between allocated and estimated household population by county and cause."""
    inputs = load_inputs(spark, data_dir, picks=False)
    allocation = allocate(inputs, CROSSED_ZONES, year)
    return reconciliation.gap_by_cause(
        allocation, select_year(inputs.estimates, year), CROSSED_ZONES.keys
    )


def close_household_ratios(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Normalize household ratios so they sum to exactly 1 for every block."""
    return reconciliation.normalize_ratios(
        _allocate_households(spark, data_dir, year), CROSSED_ZONES.keys
    )


def _allocate_households(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Compute the allocation without GQ picks, which do not affect household measures."""
    return allocate(load_inputs(spark, data_dir, picks=False), CROSSED_ZONES, year)
