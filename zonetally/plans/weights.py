"""Build intermediate allocation tables for inspection and reuse across years."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.geography import CENSUS_YEAR, CROSSED_ZONES, RURAL_CITY_ANNEXATIONS
from zonetally.operators.allocation import build_unreviewed_frame
from zonetally.operators.estimates import (
    IS_POPULATED,
    filter_listed_blocks,
    filter_populated_blocks,
    select_year,
    unpivot_years,
)
from zonetally.operators.labels import (
    accepted_picks,
    centroid_labels,
    select_labelled_parcels,
    filter_lookups,
    with_display_keys,
)
from zonetally.operators.ranking import with_report_order
from zonetally.operators.weights import (
    distinct_frame_blocks,
    parcel_units,
    find_split_blocks,
    unit_shares,
    with_units,
)
from zonetally.plans.inputs import load_inputs
from zonetally.runtime import new_temp_path
from zonetally.sources.outputs import Output
from zonetally.sources.tables import MEASURES, load_table, load_tables


def estimates_by_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot the estimates and stage them partitioned by year, flagging the populated blocks to allocate."""
    yearly_estimates = unpivot_years(
        load_table(spark, data_dir, "block_estimates")
    ).selectExpr(
        "geoid10",
        "est_year",
        "countyfp10",
        *MEASURES,
        f"{IS_POPULATED} IS TRUE AS populated",
    )
    output_path = f"{out_dir or new_temp_path(spark, 'staged')}/estimates_by_year"
    return Output(spark, output_path, partition_by="est_year").stage(yearly_estimates)


def aoi_block_estimates(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Return one year's estimates for populated AOI blocks, which are the totals a scoped allocation distributes."""
    estimates, aoi_blocks = load_tables(
        spark, data_dir, "block_estimates", "aoi_blocks"
    )
    blocks = filter_listed_blocks(
        filter_populated_blocks(select_year(estimates, year)), aoi_blocks
    )
    return blocks.select("geoid10", "countyfp10", *MEASURES)


def scoped_parcel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcel rows used by a scoped three-label allocation, with their raw labels and display keys."""
    geography = RURAL_CITY_ANNEXATIONS
    return with_display_keys(
        select_labelled_parcels(load_table(spark, data_dir, "parcels"), geography),
        geography,
    )


def standard_centroid_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the centroid lookups for the crossed-zone allocation, with one row per worklist and block."""
    lookups = load_table(spark, data_dir, "centroid_lookups")
    normalized_lookups = (
        centroid_labels(filter_lookups(lookups, worklist), CROSSED_ZONES).selectExpr(
            f"'{worklist}' AS worklist", "*"
        )
        for worklist in ("no_parcel", "undeveloped")
    )
    return reduce(DataFrame.union, normalized_lookups)


def accepted_gq_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct crossed-zone pieces that analysts selected as the site of a block's group quarters."""
    return accepted_picks(load_table(spark, data_dir, "gq_picks"), CROSSED_ZONES)


def parcel_housing_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the housing units on each tagged parcel. Every allocation uses these totals as weights."""
    parcels, buildings = load_tables(spark, data_dir, "parcels", "buildings")
    totals = with_units(
        parcels.select("parcel_id").distinct(), parcel_units(buildings), unique=True
    )
    return totals.select("parcel_id", "n_buildings", "n_unknown", "units")


def piece_unit_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each crossed-zone piece's share of its block's housing units. The weights apply to any year."""
    parcels, buildings = load_tables(spark, data_dir, "parcels", "buildings")
    return unit_shares(
        with_units(
            select_labelled_parcels(parcels, CROSSED_ZONES), parcel_units(buildings)
        ),
        CROSSED_ZONES,
    )


def block_development_status(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Return each populated block's parcel, unit and piece counts, and the status that selects its allocation rule."""
    frame = build_unreviewed_frame(
        load_inputs(spark, data_dir, lookups=False, picks=False), CROSSED_ZONES, year
    )
    return distinct_frame_blocks(frame).select(
        "geoid10", "hu", "gq", "n_parcels", "block_units", "n_pieces", "status"
    )


def split_blocks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the blocks split by crossed-zone boundaries, ranked by descending piece count."""
    parcels = select_labelled_parcels(
        load_table(spark, data_dir, "parcels"), CROSSED_ZONES
    )
    return with_report_order(
        find_split_blocks(parcels, CROSSED_ZONES.labels),
        F.desc("n_pieces"),
        F.asc("geoid10"),
    )
