"""Load job inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonetally.operators.allocation import AllocationInputs, Reviews
from zonetally.operators.downscaling import block_totals, downscale_to_parcels
from zonetally.operators.estimates import filter_populated_blocks, select_year
from zonetally.operators.labels import filter_lookups
from zonetally.operators.polygons import block_centroids
from zonetally.operators.tagging import Atlas
from zonetally.operators.weights import parcel_units
from zonetally.runtime import materialize
from zonetally.sources.files import delivered_files
from zonetally.sources.inventory import Inventory
from zonetally.sources.tables import load_table, load_tables


def load_inputs(
    spark: SparkSession,
    data_dir: str,
    *,
    aoi: bool = False,
    lookups: bool = True,
    picks: bool = True,
    inventory: Inventory | None = None,
) -> AllocationInputs:
    """Load estimates, parcels, buildings and the requested optional tables.

    If a staged ``inventory`` is given, it is used instead of the parcels and buildings in ``data_dir``.
    """
    should_load = {"aoi_blocks": aoi, "centroid_lookups": lookups, "gq_picks": picks}
    should_load |= dict.fromkeys(("parcels", "buildings"), inventory is None)
    table_names = ["block_estimates", *filter(should_load.get, should_load)]
    tables = dict(zip(table_names, load_tables(spark, data_dir, *table_names)))
    if inventory is not None:
        tables |= {"parcels": inventory.weighted_parcels(), "buildings": None}
    reviews = Reviews(
        no_parcel_lookup=(
            filter_lookups(tables["centroid_lookups"], "no_parcel") if lookups else None
        ),
        undeveloped_lookup=(
            filter_lookups(tables["centroid_lookups"], "undeveloped")
            if lookups
            else None
        ),
        gq_picks=tables.get("gq_picks"),
    )
    return AllocationInputs(
        tables["block_estimates"],
        tables["parcels"],
        tables["buildings"],
        tables.get("aoi_blocks"),
        reviews,
    )


def load_delivered_files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Load the delivered files of the given ``kind`` from a data directory."""
    return delivered_files(load_table(spark, data_dir, "deliveries"), kind)


def load_parcel_population_tables(
    spark: SparkSession, data_dir: str, year: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the year's populated blocks, the tagged parcels with housing units, and the parcel-level estimates."""
    table_names = ("block_estimates", "parcel_points", "buildings", "block_shapes")
    estimates, points, buildings, block_shapes = load_tables(
        spark, data_dir, *table_names
    )
    blocks = filter_populated_blocks(select_year(estimates, year))
    residential = points.join(parcel_units(buildings).filter("units > 0"), "parcel_id")
    tagged = materialize(
        Atlas.build(block_shapes).tag(
            residential, ("parcel_id", "x", "y", "units"), crowds_like=points
        )
    )
    totals = materialize(block_totals(blocks, tagged))
    # Only blocks without units need a centroid. Materialize their IDs so Spark knows this side of the join is small.
    blocks_without_units = materialize(
        totals.filter("block_units IS NULL").select("geoid10")
    )
    centroids = block_centroids(
        block_shapes.join(blocks_without_units, "geoid10", "left_semi")
    )
    return (
        blocks,
        tagged,
        downscale_to_parcels(blocks, tagged, centroids, totals=totals),
    )
