"""Build standalone crossed-zone worklists and export them as CSV for analyst review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonetally.geography import CENSUS_YEAR, CROSSED_ZONES, Geography
from zonetally.operators import worklists
from zonetally.operators.allocation import allocate, build_unreviewed_frame
from zonetally.operators.answers import centroid_answers
from zonetally.operators.estimates import filter_populated_blocks, select_year
from zonetally.plans.inputs import load_inputs
from zonetally.runtime import new_temp_path
from zonetally.sources.projects import Publication
from zonetally.sources.tables import load_tables


def no_parcel_worklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
) -> DataFrame:
    """Export the populated blocks with no parcels, which need a centroid lookup (review step 1)."""
    estimates, parcels = load_tables(spark, data_dir, "block_estimates", "parcels")
    blocks = filter_populated_blocks(select_year(estimates, year))
    return _export_worklist(
        worklists.blocks_without_parcels(blocks, parcels), "no_parcel", out_dir, year
    )


def undeveloped_split_worklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
) -> DataFrame:
    """Export the populated split blocks with no housing units, which need a centroid lookup (review step 2)."""
    frame = build_unreviewed_frame(
        load_inputs(spark, data_dir, lookups=False, picks=False), CROSSED_ZONES, year
    )
    return _export_worklist(
        worklists.undeveloped_split_blocks(frame), "undeveloped_split", out_dir, year
    )


def gq_split_worklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
) -> DataFrame:
    """Export every piece of the split blocks with group quarters, so an analyst can select one (review step 3)."""
    allocation = allocate(
        load_inputs(spark, data_dir, picks=False), CROSSED_ZONES, year
    )
    return _export_worklist(
        worklists.gq_split_pieces(allocation, CROSSED_ZONES.keys),
        "gq_split",
        out_dir,
        year,
    )


def gq_split_counties(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
) -> DataFrame:
    """Export a summary of the group-quarters worklist, listing the split blocks each county must review."""
    allocation = allocate(
        load_inputs(spark, data_dir, picks=False), CROSSED_ZONES, year
    )
    return _export_worklist(
        worklists.gq_split_block_counties(allocation),
        "gq_split_counties",
        out_dir,
        year,
    )


def answer_centroid_worklists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
    geography: Geography = CROSSED_ZONES,
) -> DataFrame:
    """Resolve a geography's no-parcel and undeveloped worklists from geometry, as centroid lookups for allocation."""
    inputs = load_inputs(
        spark, data_dir, aoi=geography.scoped, lookups=False, picks=False
    )
    shapes = load_tables(spark, data_dir, "block_shapes", "zone_shapes")
    lookups = centroid_answers(
        build_unreviewed_frame(inputs, geography, year),
        geography,
        inputs.parcels,
        *shapes,
    )
    return _export_worklist(lookups, "centroid_answers", out_dir, year, geography)


def review_priority_blocks(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR, per_county: int = 10
) -> DataFrame:
    """Return each county's top unresolved worklist blocks, ranked by affected population."""
    inputs = load_inputs(spark, data_dir)
    tasks = worklists.open_tasks(
        build_unreviewed_frame(inputs, CROSSED_ZONES, year),
        inputs.reviews,
        CROSSED_ZONES,
    )
    return worklists.top_priority_tasks(tasks, per_county)


def _export_worklist(
    worklist: DataFrame,
    kind: str,
    out_dir: str | None,
    year: int,
    geography: Geography = CROSSED_ZONES,
) -> DataFrame:
    spark = worklist.sparkSession
    publication = Publication(
        spark, out_dir or new_temp_path(spark, "projects"), geography.name, year
    )
    return publication.worklist(geography.name, kind).stage(worklist)
