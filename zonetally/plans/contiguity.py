"""Jobs based on block adjacency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonetally.geography import CENSUS_YEAR
from zonetally.operators.contiguity import find_contiguous_areas, label_from_neighbours
from zonetally.operators.estimates import filter_populated_blocks, select_year
from zonetally.sources.tables import load_tables


def aoi_block_clusters(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Group the AOI blocks into contiguous areas, so each can be reviewed and reported as one unit."""
    aoi_blocks, block_shapes, estimates = load_tables(
        spark, data_dir, "aoi_blocks", "block_shapes", "block_estimates"
    )
    return find_contiguous_areas(aoi_blocks, block_shapes, select_year(estimates, year))


def fill_zone_from_neighbours(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Propose a jurisdiction for each block without parcels, based on the nearest blocks that have one."""
    estimates, parcels, block_shapes = load_tables(
        spark, data_dir, "block_estimates", "parcels", "block_shapes"
    )
    return label_from_neighbours(
        filter_populated_blocks(select_year(estimates, year)),
        parcels,
        block_shapes,
        "juris",
    )
