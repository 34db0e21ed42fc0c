"""Prepare parcels and blocks from raw geometry."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zonetally.operators import tagging
from zonetally.operators.nearest import snap_to_nearest, with_nearest
from zonetally.operators.polygons import with_interior_points
from zonetally.operators.tagging import Atlas, Layer
from zonetally.runtime import materialize, new_temp_path, run_concurrently
from zonetally.sources.outputs import Output, write_all
from zonetally.sources.projects import get_report_output
from zonetally.sources.tables import load_table, load_tables

REGIONAL_LAYERS = {
    "county": Layer("county"),
    "transit": Layer("transit"),
    "city": Layer("city"),
}
CENTER_LAYERS = {"county": Layer("county"), "center": Layer("center")}
AOI_LAYERS = ("center", "transit", "park")
QUARTER_MILE_FEET = 1320.0
SNAP_FEET = 300.0

GEOMETRY_TABLES = ("parcel_points", "block_shapes", "zone_shapes")


class ParcelPreprocessor:
    """Tags parcel points with their block and zone labels, and stages them in a directory.

    If ``aoi_layer`` is set, also lists the blocks that intersect that layer or its buffer and flags all their parcels.
    An AOI layer passed by name uses its largest buffer in ``layers``, so no tagged parcel is excluded.
    If ``snap`` is set, a parcel with no matching block or county is assigned the nearest one within that distance.
    """

    def __init__(
        self,
        block_shapes: DataFrame,
        zone_shapes: DataFrame,
        layers: Mapping[str, Layer],
        aoi_layer: Layer | str | None = None,
        snap: float | None = None,
    ) -> None:
        if isinstance(aoi_layer, str):
            buffers = (
                layer.buffer for layer in layers.values() if layer.name == aoi_layer
            )
            aoi_layer = Layer(aoi_layer, max(buffers, default=0.0))
        self.spark = block_shapes.sparkSession
        self.block_shapes = block_shapes
        self.zone_shapes = zone_shapes
        self.layers = layers
        self.aoi_layer = aoi_layer
        self.snap = snap
        self.atlas = Atlas.build(block_shapes, zone_shapes, layers)

    def stage(self, points: DataFrame, folder: str) -> DataFrame:
        """Write the tagged parcels, optional AOI block list and reports, then read back and return the parcels."""
        tagged = self.recovered(self.atlas.tag(points, ("parcel_id", "x", "y")))
        if self.aoi_layer is not None:
            tagged = tagging.flag_scope(*self.with_aoi(tagged, folder))
        tagged = self.tagged_parcels(folder).stage(tagged)
        write_all(self.reports(tagged, folder))
        return tagged

    def recovered(self, tagged: DataFrame) -> DataFrame:
        """Snap unmatched parcels to the nearest block and county, if enabled. Other zone labels are unchanged."""
        if self.snap is None:
            return tagged
        county_columns = (
            column for column, layer in self.layers.items() if layer.name == "county"
        )
        return snap_to_nearest(
            materialize(tagged), self.atlas, self.snap, ["geoid10", *county_columns]
        )

    def with_aoi(self, tagged: DataFrame, folder: str) -> list[DataFrame | None]:
        """Concurrently materialize the tagged points and stage the optional AOI block list; return both."""
        return run_concurrently(
            self.spark, [partial(materialize, tagged), partial(self._stage_aoi, folder)]
        )

    def tagged_parcels(self, folder: str) -> Output:
        return Output(self.spark, f"{folder}/tagged_parcels")

    def reports(self, tagged: DataFrame, folder: str) -> dict[Output, DataFrame]:
        """Return the reports of parcels with no matching block and of unusable polygons, keyed by output."""
        layer_names = [layer.name for layer in self.layers.values()]
        ignored_polygons = tagging.ignored_polygons(
            self.block_shapes, self.zone_shapes, layer_names
        )
        return {
            get_report_output(
                self.spark, folder, "unplaced_parcels"
            ): tagging.unplaced_parcels(tagged),
            get_report_output(self.spark, folder, "ignored_polygons"): ignored_polygons,
        }

    def _stage_aoi(self, folder: str) -> DataFrame | None:
        if self.aoi_layer is None:
            return None
        aoi_blocks = tagging.aoi_block_list(
            self.block_shapes, self.zone_shapes, self.aoi_layer, self.atlas.grid
        )
        return Output(self.spark, f"{folder}/aoi_blocks").stage(aoi_blocks)


def tag_parcels_with_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each parcel point with its census block. The result is reusable across geographies."""
    points, block_shapes = load_tables(spark, data_dir, "parcel_points", "block_shapes")
    return Atlas.build(block_shapes).tag(points)


def tag_parcels_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each parcel point against all zone layers at once, keeping unmatched parcels."""
    points, zone_shapes = load_tables(spark, data_dir, "parcel_points", "zone_shapes")
    return tagging.zones_by_layer(points, zone_shapes)


def blocks_intersecting_aoi(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the blocks that intersect growth centers, transit buffers and parks, partitioned by layer."""
    block_shapes, zone_shapes = load_tables(
        spark, data_dir, "block_shapes", "zone_shapes"
    )
    output = Output(
        spark,
        f"{out_dir or new_temp_path(spark, 'staged')}/aoi_blocks_by_layer",
        partition_by="layer",
    )
    return output.stage(tagging.blocks_touching(block_shapes, zone_shapes, AOI_LAYERS))


def blocks_near_parks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layer: str = "park",
    distance: float = QUARTER_MILE_FEET,
) -> DataFrame:
    """Return the blocks within ``distance`` of each park, with their distances, and stage them as an AOI block list."""
    block_shapes, zone_shapes = load_tables(
        spark, data_dir, "block_shapes", "zone_shapes"
    )
    nearby = materialize(
        tagging.blocks_near(block_shapes, zone_shapes, Layer(layer, distance))
    )
    Output(spark, f"{out_dir or new_temp_path(spark, 'staged')}/aoi_blocks").write(
        nearby.select("geoid10").distinct()
    )
    return nearby.withColumnRenamed("zone_label", layer)


def polygon_interior_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute a guaranteed interior point for each block polygon and stage the points for tagging.

    The ``interior_points`` table follows the parcel points schema, with a hash of the polygon as ``parcel_id``.
    """
    polygons = with_interior_points(
        load_table(spark, data_dir, "block_shapes").select("geoid10", "rings")
    )
    polygons = materialize(
        polygons.selectExpr(
            "polygon", "geoid10", "xmin AS min_x", "ymin AS min_y", "area", "x", "y"
        )
    )
    points = polygons.selectExpr(
        "polygon AS parcel_id", "x", "y", "geoid10 AS polygon_of"
    ).distinct()
    Output(spark, f"{out_dir or new_temp_path(spark, 'staged')}/interior_points").write(
        points
    )
    return polygons.drop("polygon")


def nearest_block_for_unplaced_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest block, with no distance limit, for each parcel point outside all blocks."""
    points, block_shapes = load_tables(spark, data_dir, "parcel_points", "block_shapes")
    atlas = Atlas.build(block_shapes)
    atlas = replace(atlas, patches=materialize(atlas.patches))
    unmatched_parcels = materialize(
        tagging.unplaced_parcels(atlas.tag(points, ("parcel_id", "x", "y")))
    )
    return with_nearest(unmatched_parcels, atlas).select(
        "parcel_id", "geoid10", "distance"
    )


def block_centroid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each block's centroid and tag it with the county, transit buffer and city that contain it."""
    block_shapes, zone_shapes = load_tables(
        spark, data_dir, "block_shapes", "zone_shapes"
    )
    return Atlas.build(zone_shapes=zone_shapes, layers=REGIONAL_LAYERS).tag_centroids(
        block_shapes
    )


def prepare_regional_parcels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tag each parcel point with its block, county, transit buffer and city, and stage the result."""
    return _prepare_parcels(spark, data_dir, out_dir, REGIONAL_LAYERS)


def prepare_aoi_parcels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tag parcel points, list the blocks that intersect growth centers and flag every parcel in those blocks."""
    return _prepare_parcels(spark, data_dir, out_dir, CENTER_LAYERS, "center")


def prepare_snapped_parcels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    distance: float = SNAP_FEET,
) -> DataFrame:
    """Tag and stage parcels, snapping unmatched ones to the nearest block within ``distance`` so their units count."""
    points, block_shapes, zone_shapes = load_tables(spark, data_dir, *GEOMETRY_TABLES)
    preprocessor = ParcelPreprocessor(
        block_shapes, zone_shapes, REGIONAL_LAYERS, snap=distance
    )
    return preprocessor.stage(points, out_dir or new_temp_path(spark, "staged")).drop(
        "x", "y"
    )


def _prepare_parcels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    layers: Mapping[str, Layer],
    aoi_layer: str | None = None,
) -> DataFrame:
    out_dir = out_dir or new_temp_path(spark, "staged")
    points, block_shapes, zone_shapes = load_tables(spark, data_dir, *GEOMETRY_TABLES)
    return (
        ParcelPreprocessor(block_shapes, zone_shapes, layers, aoi_layer)
        .stage(points, out_dir)
        .drop("x", "y")
    )
