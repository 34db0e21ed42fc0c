"""Approximate queries with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonetally.geography import CENSUS_YEAR, PARTIAL_AOI
from zonetally.operators import previews
from zonetally.operators.estimates import select_year
from zonetally.operators.labels import cast_label_columns, with_display_keys
from zonetally.operators.overlay import area_shares
from zonetally.operators.tagging import zone_polygons
from zonetally.operators.weights import block_units, parcel_units, with_units
from zonetally.sources.tables import load_table, load_tables

FOOTPRINT_GRAINS = {
    "county_zone": ("county_key", "zone_key"),
    "county": ("county_key",),
    "zone": ("zone_key",),
    "region": (),
}


def approx_zone_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct block and parcel counts per county and transit buffer, to help size a run."""
    parcels = load_table(spark, data_dir, "parcels")
    labelled = parcels.select(
        "parcel_id",
        "geoid10",
        *cast_label_columns(parcels, PARTIAL_AOI.label_sources, "the parcels"),
    )
    return previews.approx_parcel_counts(
        with_display_keys(labelled, PARTIAL_AOI), FOOTPRINT_GRAINS
    )


def approx_density_quantiles(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Estimate quantiles of household population per inventoried unit in each county, to detect inventory gaps."""
    estimates, parcels, buildings = load_tables(
        spark, data_dir, "block_estimates", "parcels", "buildings"
    )
    units = block_units(with_units(parcels, parcel_units(buildings)))
    return previews.density_quantiles(
        select_year(estimates, year), units, (5, 50, 95, 99)
    )


def approx_zone_units(
    spark: SparkSession, data_dir: str, slack: float = 50.0
) -> DataFrame:
    """Estimate the housing units in every zone of every layer, with a boundary tolerance of ``slack`` feet."""
    points, buildings, zone_shapes = load_tables(
        spark, data_dir, "parcel_points", "buildings", "zone_shapes"
    )
    return previews.approx_units_by_zone(
        with_units(points, parcel_units(buildings), unique=True), zone_shapes, slack
    )


def approx_area_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each block's area share per city, as an alternative to centroid assignment for blocks without units."""
    block_shapes, zone_shapes = load_tables(
        spark, data_dir, "block_shapes", "zone_shapes"
    )
    return area_shares(
        block_shapes, zone_polygons(zone_shapes, ["city"])
    ).withColumnRenamed("zone_label", "city")
