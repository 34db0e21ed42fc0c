"""Summaries of allocated population for planners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonetally.geography import (
    CENSUS_YEAR,
    CROSSED_ZONES,
    JURISDICTIONS,
    LATEST_YEAR,
    NEXT_CENSUS_YEAR,
)
from zonetally.operators import summaries
from zonetally.operators.allocation import allocate, allocate_years
from zonetally.plans.inputs import load_inputs

ZONE_GRAINS = {
    "county_zone_city": ("county_key", "zone_key", "zone2_key"),
    "county_zone": ("county_key", "zone_key"),
    "county": ("county_key",),
    "zone": ("zone_key",),
    "region": (),
}


def zone_population_totals(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Sum population, housing units and households by transit buffer and city, with county and regional subtotals."""
    return summaries.zone_totals(
        allocate(load_inputs(spark, data_dir), CROSSED_ZONES, year), ZONE_GRAINS
    )


def jurisdiction_population_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each jurisdiction's population and year-over-year growth, holding boundaries constant."""
    return summaries.with_growth(
        _jurisdiction_years(spark, data_dir)
    ).withColumnRenamed("zone_key", "juris")


def forecast_jurisdiction_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each jurisdiction's population and extrapolate it to the next census."""
    years = {
        f"fitted_{LATEST_YEAR}": LATEST_YEAR,
        f"forecast_{NEXT_CENSUS_YEAR}": NEXT_CENSUS_YEAR,
    }
    return summaries.linear_trend(
        _jurisdiction_years(spark, data_dir), years
    ).withColumnRenamed("zone_key", "juris")


def transit_share_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each city's population within transit buffers for the first and last estimate years."""
    years = (CENSUS_YEAR, LATEST_YEAR)
    allocation = allocate_years(load_inputs(spark, data_dir), CROSSED_ZONES, years)
    return summaries.served_shares(allocation, years).withColumnRenamed(
        "zone2_key", "city"
    )


def tract_zone_crosswalk(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Build a population-weighted crosswalk for converting statistics between tracts and jurisdictions."""
    allocation = allocate(
        load_inputs(spark, data_dir, picks=False), JURISDICTIONS, year
    )
    crosswalk = summaries.tract_crosswalk(allocation)
    return crosswalk.withColumnsRenamed(
        {"zone_key": "juris", "zone_weight": "juris_weight"}
    )


def _jurisdiction_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.yearly_population(
        allocate_years(load_inputs(spark, data_dir), JURISDICTIONS)
    )
