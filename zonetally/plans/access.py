"""Jobs that compute distances to parks or any other layer, for analyses that need more than a fixed-width buffer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zonetally.geography import CENSUS_YEAR
from zonetally.operators.access import (
    access_curve,
    summarize_catchments,
    with_nearest_zone,
)
from zonetally.operators.tagging import Layer
from zonetally.plans.inputs import load_parcel_population_tables
from zonetally.plans.tagging import QUARTER_MILE_FEET
from zonetally.runtime import materialize
from zonetally.sources.tables import load_table, load_tables

# 1/8, 1/4, 1/2 and 1 mile.
WALK_DISTANCES_FEET = (660.0, 1320.0, 2640.0, 5280.0)


def parcel_park_distances(
    spark: SparkSession, data_dir: str, layer: str = "park"
) -> DataFrame:
    """Find each parcel point's nearest park and the distance to it, so any buffer can be applied as a filter."""
    points, zone_shapes = load_tables(spark, data_dir, "parcel_points", "zone_shapes")
    return with_nearest_zone(points, zone_shapes, layer).select(
        "parcel_id", "zone_label", "distance"
    )


def park_access_curve(
    spark: SparkSession,
    data_dir: str,
    year: int = CENSUS_YEAR,
    layer: str = "park",
    distances: Sequence[float] = WALK_DISTANCES_FEET,
) -> DataFrame:
    """Compute each county's household population within each distance threshold of a park."""
    blocks, _, parcel_population = load_parcel_population_tables(spark, data_dir, year)
    parcel_distances = _with_zone_distances(
        parcel_population, load_table(spark, data_dir, "zone_shapes"), layer
    )
    return access_curve(
        parcel_distances, blocks.select("geoid10", "countyfp10"), distances
    )


def park_catchments(
    spark: SparkSession,
    data_dir: str,
    year: int = CENSUS_YEAR,
    layer: str = "park",
    distance: float = QUARTER_MILE_FEET,
) -> DataFrame:
    """Assign household residents to their nearest park and summarize population served and distance per park."""
    buffered_layer = Layer(layer, distance)
    zone_shapes = load_table(spark, data_dir, "zone_shapes")
    *_, parcel_population = load_parcel_population_tables(spark, data_dir, year)
    return summarize_catchments(
        _with_zone_distances(parcel_population, zone_shapes, layer),
        zone_shapes,
        buffered_layer,
    )


def _with_zone_distances(
    parcel_population: DataFrame, zone_shapes: DataFrame, layer: str
) -> DataFrame:
    return with_nearest_zone(
        materialize(parcel_population.select("geoid10", "x", "y", "hh_pop")),
        zone_shapes,
        layer,
    )
