"""Polygon overlay jobs: lot tagging, GQ block piece outlines and layer coverage audits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.geography import CENSUS_YEAR, NOT_AVAILABLE
from zonetally.operators import coverage
from zonetally.operators.estimates import select_year
from zonetally.operators.joins import salted_join
from zonetally.operators.tagging import Atlas, Layer, ignored_polygons
from zonetally.plans.tagging import GEOMETRY_TABLES, REGIONAL_LAYERS
from zonetally.runtime import materialize, new_temp_path
from zonetally.sources.outputs import Output, write_all
from zonetally.sources.projects import Publication, get_report_output
from zonetally.sources.tables import load_tables, require_columns


def stage_lots(
    lots: DataFrame,
    block_shapes: DataFrame,
    zone_shapes: DataFrame,
    out_dir: str,
    layers: Mapping[str, Layer] = REGIONAL_LAYERS,
) -> DataFrame:
    """Assign polygon parcels to the block and zones with the largest overlap, and stage them as ``parcels``.

    ``lots`` has a ``parcel_id`` and ``rings`` per polygon. An allocation can use the staged table if its geography
    lists the layers as label columns. Parcels that match no block are reported. Returns the staged table.
    """
    require_columns(lots, ["parcel_id", "rings"], "the lots")
    spark = lots.sparkSession
    tagged = Output(spark, f"{out_dir}/parcels").stage(
        coverage.tag_lots(lots, block_shapes, zone_shapes, layers)
    )
    ignored = ignored_polygons(
        block_shapes, zone_shapes, [layer.name for layer in layers.values()]
    )
    write_all(
        {
            get_report_output(
                spark, out_dir, "unplaced_parcels"
            ): coverage.find_unmatched_lots(tagged),
            get_report_output(spark, out_dir, "ignored_polygons"): ignored,
        }
    )
    return tagged


def gq_piece_outlines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
) -> DataFrame:
    """Clip each split block with group quarters to the zone boundaries, and export its pieces for the review map.

    The map is a CSV file with WKT geometry, written next to the GQ worklist of ``allocate_region_from_geometry``. It
    has the same keys, so it can be submitted instead of the worklist. A report reconciles piece and block areas.
    """
    estimates, points, block_shapes, zone_shapes = load_tables(
        spark, data_dir, "block_estimates", *GEOMETRY_TABLES
    )
    keys = ["geoid10", *REGIONAL_LAYERS]
    atlas = Atlas.build(block_shapes, zone_shapes, REGIONAL_LAYERS)
    tagged = atlas.tag(points).fillna(NOT_AVAILABLE, list(REGIONAL_LAYERS))
    gq_blocks = select_year(estimates, year).filter("gq > 0").select("geoid10")
    parcel_counts = (
        tagged.groupBy(*keys)
        .agg(F.expr("count(*) AS n_parcels"))
        .join(gq_blocks, "geoid10", "left_semi")
    )
    split_pieces = materialize(
        parcel_counts.withColumn(
            "n", F.expr("count(*) OVER (PARTITION BY geoid10)")
        ).filter("n > 1")
    )

    split_block_shapes = materialize(
        salted_join(
            block_shapes, split_pieces.select("geoid10"), ["geoid10"], "left_semi"
        )
    )
    outlines = materialize(
        coverage.build_piece_outlines(
            split_block_shapes, zone_shapes, REGIONAL_LAYERS, atlas.grid
        )
    )
    non_sliver_outlines = outlines.filter(
        F.col("area") >= coverage.SLIVER_THRESHOLD
    ).join(split_pieces, keys, "left")
    output_df = non_sliver_outlines.selectExpr(
        *keys, "area", "coalesce(n_parcels, 0) AS n_parcels", "outline"
    )
    publication = Publication(
        spark, out_dir or new_temp_path(spark, "projects"), "region", year
    )
    write_all(
        {
            publication.worklist("located", "gq_outlines"): output_df.withColumn(
                "gqyes", F.lit(0)
            ),
            publication.report("outline_areas"): coverage.reconcile_areas(
                outlines, split_block_shapes
            ),
        }
    )
    return output_df


def audit_layer_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure the area of gaps and overlaps in each layer, to check whether it covers the whole region.

    Also writes a per-block report for locating them.
    """
    block_shapes, zone_shapes = load_tables(
        spark, data_dir, "block_shapes", "zone_shapes"
    )
    report = get_report_output(
        spark, out_dir or new_temp_path(spark, "audits"), "block_coverage"
    )
    return coverage.layer_coverage(
        report.stage(coverage.block_coverage(block_shapes, zone_shapes)), zone_shapes
    )
