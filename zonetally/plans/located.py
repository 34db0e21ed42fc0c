"""Geometry-based allocations. Centroids are computed, so only group quarters (GQ) locations need manual review."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.geography import CENSUS_YEAR, LATEST_YEAR, PARTIAL_AOI, InputError
from zonetally.operators import reconciliation, summaries
from zonetally.operators.allocation import (
    allocate_by_location,
    encode_project_key,
    apply_location_picks,
    decode_project_key,
)
from zonetally.operators.estimates import (
    filter_listed_blocks,
    filter_populated_blocks,
    select_year,
)
from zonetally.operators.tagging import (
    Atlas,
    Layer,
    alias_layers,
    explode_layers,
    flag_scope,
    split_sites,
    units_by_layer,
    build_weighted_sites,
)
from zonetally.operators.weights import (
    NO_PARCELS,
    UNDEVELOPED_SPLIT,
    distinct_frame_blocks,
    parcel_units,
    with_units,
)
from zonetally.operators.worklists import gq_split_pieces
from zonetally.plans.sittings import AppliedPicks
from zonetally.plans.tagging import (
    CENTER_LAYERS,
    GEOMETRY_TABLES,
    QUARTER_MILE_FEET,
    REGIONAL_LAYERS,
    ParcelPreprocessor,
)
from zonetally.runtime import materialize, new_temp_path
from zonetally.sources.outputs import Output, write_all
from zonetally.sources.projects import Publication, ProjectGroup, read_all_projects
from zonetally.sources.tables import load_table, load_tables

TRANSIT_LAYERS = {"county": Layer("county"), "transit": Layer("transit")}

_ALLOCATION_COLUMNS = ("hh_ratio", "hh_alloc", "gq_alloc", "needs_pick")
_PICKED_ALLOCATION_COLUMNS = (
    "hh_ratio",
    "gq_ratio",
    "hh_alloc",
    "gq_alloc",
    "gq_status",
)


class Region:
    """One year's populated blocks, with the geometry and buildings used to allocate their population."""

    def __init__(
        self,
        estimates: DataFrame,
        buildings: DataFrame,
        points: DataFrame,
        block_shapes: DataFrame,
        zone_shapes: DataFrame,
        year: int,
    ) -> None:
        self.spark = estimates.sparkSession
        self.year = year
        self.blocks = filter_populated_blocks(select_year(estimates, year))
        self.units = parcel_units(buildings).select("parcel_id", "units")
        self.points = points
        self.block_shapes = block_shapes
        self.zone_shapes = zone_shapes

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, year: int) -> Region:
        return cls(
            *load_tables(
                spark, data_dir, "block_estimates", "buildings", *GEOMETRY_TABLES
            ),
            year,
        )

    @cached_property
    def sites(self) -> DataFrame:
        """The result of ``build_weighted_sites``, materialized once for all runs as no zone boundary affects it."""
        return materialize(
            build_weighted_sites(self.points, self.units, self.block_shapes)
        )

    def locate(self, layers: Mapping[str, Layer]) -> tuple[DataFrame, DataFrame]:
        """Return the parcels with their unit counts and the block centroids, both labelled from ``layers``."""
        atlas = Atlas.build(self.block_shapes, self.zone_shapes, layers)
        parcels, centroids = split_sites(
            materialize(atlas.tag_sites(self.points, self.block_shapes).drop("x", "y"))
        )
        return with_units(parcels, self.units, unique=True), centroids

    def allocate(self, layers: Mapping[str, Layer]) -> DataFrame:
        """Allocate population to the intersections of the zones in ``layers``, without writing output."""
        return allocate_by_location(self.blocks, *self.locate(layers), list(layers))

    def publish(
        self,
        project: str,
        layers: Mapping[str, Layer],
        out_dir: str,
        aoi_layer: Layer | str | None = None,
        snap: float | None = None,
    ) -> DataFrame:
        """Run the full job: stage the tagged parcels, allocate, write lookups, worklist and reports, and publish.

        If ``aoi_layer`` is set, only blocks that intersect it or its buffer are allocated, with the same per-block
        results as a full run. If ``snap`` is set, parcels outside every block are snapped to the nearest block within
        that distance. Call ``take_located_picks`` to finalize the run.
        """
        publication = Publication(self.spark, out_dir, project, self.year)
        preprocessor = ParcelPreprocessor(
            self.block_shapes, self.zone_shapes, layers, aoi_layer, snap
        )
        sites = preprocessor.atlas.tag_sites(self.points, self.block_shapes)
        sites, aoi_blocks = preprocessor.with_aoi(sites, publication.folder)
        tagged_parcels, centroids = split_sites(sites)
        tagged_parcels = preprocessor.recovered(tagged_parcels)
        blocks, parcels = self.blocks, tagged_parcels
        if aoi_blocks is not None:
            tagged_parcels = flag_scope(tagged_parcels, aoi_blocks)
            blocks = filter_listed_blocks(blocks, aoi_blocks)
            parcels = tagged_parcels.filter("in_scope = 1")
        label_columns = list(layers)
        parcels = with_units(parcels, self.units, unique=True)
        allocation = _get_weighted_output(publication).stage(
            allocate_by_location(blocks, parcels, centroids, label_columns)
        )

        output_df = allocation.select("geoid10", *label_columns, *_ALLOCATION_COLUMNS)
        worklist = partial(publication.worklist, "located")
        write_all(
            {
                publication.allocation: publication.stamped(output_df),
                worklist("no_parcel_lookup"): _build_centroid_lookup(
                    allocation, NO_PARCELS, label_columns
                ),
                worklist("undeveloped_lookup"): _build_centroid_lookup(
                    allocation, UNDEVELOPED_SPLIT, label_columns
                ),
                worklist("gq_split"): gq_split_pieces(allocation, label_columns),
                preprocessor.tagged_parcels(publication.folder): tagged_parcels,
                **_build_mismatch_reports(allocation, publication),
                **preprocessor.reports(tagged_parcels, publication.folder),
            }
        )
        return publication.allocation.read(output_df.schema)

    def publish_each_layer(
        self, out_dir: str, projects: Mapping[str, str] | None = None, run_no: int = 1
    ) -> DataFrame:
        """Allocate to each zone layer independently and publish it as a project, leaving other projects unchanged.

        ``projects`` maps project names to zone layers; by default every layer is published under its own name. All
        rows include ``run_no``. A single query plan, keyed by project and block, handles any number of projects.
        """
        zones = (
            self.zone_shapes
            if projects is None
            else alias_layers(self.zone_shapes, projects)
        )
        layer_units = materialize(units_by_layer(self.sites, self.block_shapes, zones))
        blocks = self.blocks.withColumn("layer", explode_layers(zones))
        tables = (
            blocks,
            layer_units.filter("NOT is_centroid"),
            layer_units.filter("is_centroid"),
        )
        allocation = allocate_by_location(
            *(encode_project_key(df, "layer") for df in tables), ["zone_label"]
        )
        output_df = decode_project_key(
            allocation.select(
                "geoid10",
                "zone_label",
                F.lit(run_no).alias("run_no"),
                "gq",
                *_ALLOCATION_COLUMNS,
            )
        )
        project_names = projects or [
            layer for (layer,) in zones.select("layer").distinct().collect()
        ]
        return ProjectGroup(self.spark, out_dir, "layers", self.year).publish(
            project_names, output_df, worklists={}, reports={}
        )


def take_located_picks(
    publication: Publication, label_columns: Sequence[str], picks: DataFrame
) -> DataFrame:
    """Finalize or correct a ``Region.publish`` run: allocate the GQ of split blocks, reconcile and republish.

    ``picks`` is the completed worklist or a pick sheet, and replaces earlier picks for the blocks it contains.
    Tags and weights are not recomputed. Picks that match no worklist row are written to a report.
    """
    if (version := _get_weighted_output(publication).current_version()) is None:
        raise InputError(
            f"{publication.project} has no allocation from geometry for {publication.year}"
        )
    weighted_pieces = _get_weighted_output(publication).read()
    columns = ["geoid10", *label_columns, *_PICKED_ALLOCATION_COLUMNS]

    def publish_with_picks(merged_picks: DataFrame) -> None:
        allocation = materialize(
            apply_location_picks(weighted_pieces, merged_picks, label_columns)
        )
        unmatched = merged_picks.join(
            weighted_pieces.filter("needs_pick"),
            ["geoid10", *label_columns],
            "left_anti",
        )
        write_all(
            {
                publication.allocation: publication.stamped(allocation.select(columns)),
                publication.report("unmatched_picks"): unmatched,
                **_build_mismatch_reports(allocation, publication),
            }
        )

    picks_output = Output(
        publication.spark,
        f"{publication.folder}/located/picks_for_{version.rpartition('/')[2]}",
    )
    AppliedPicks(picks_output, label_columns).take(picks, publish_with_picks)
    return publication.allocation.read().select(columns)


def sanitize_column_name(layer: str, taken: Sequence[str] = ()) -> str:
    """Convert a layer name to a column name of letters, digits and underscores, avoiding the names in ``taken``."""
    name = re.sub(r"\W|^(?=\d)", "_", layer, flags=re.ASCII)
    return (
        sanitize_column_name(f"{name}_zone", taken) if name.lower() in taken else name
    )


def allocate_region_from_geometry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
) -> DataFrame:
    """From raw geometry, allocate the region by county, transit buffer and city, and publish it."""
    out_dir = out_dir or new_temp_path(spark, "projects")
    return Region.load(spark, data_dir, year).publish(
        "region", REGIONAL_LAYERS, out_dir
    )


def allocate_aoi_from_geometry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
) -> DataFrame:
    """From raw geometry, split the blocks that intersect growth centers between the centers and the remainder."""
    out_dir = out_dir or new_temp_path(spark, "projects")
    return Region.load(spark, data_dir, year).publish(
        "growth_centers", CENTER_LAYERS, out_dir, aoi_layer="center"
    )


def allocate_buffered_aoi(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
    layer: str = "park",
    distance: float = QUARTER_MILE_FEET,
) -> DataFrame:
    """From raw geometry, split the blocks within a quarter mile of a park between park buffers and the remainder."""
    aoi = Layer(layer, distance)
    column = sanitize_column_name(layer, taken=["county"])
    out_dir = out_dir or new_temp_path(spark, "projects")
    region = Region.load(spark, data_dir, year)
    return region.publish(
        f"{layer}_within_{distance:g}",
        {"county": Layer("county"), column: aoi},
        out_dir,
        aoi,
    )


def allocate_geometry_with_picks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
) -> DataFrame:
    """From raw geometry, allocate by county and transit buffer, then apply the analysts' GQ picks to split blocks."""
    publication = Publication(
        spark, out_dir or new_temp_path(spark, "projects"), "transit_buffers", year
    )
    Region.load(spark, data_dir, year).publish(
        publication.project, TRANSIT_LAYERS, publication.out_dir, "transit"
    )
    picks = load_table(spark, data_dir, "gq_picks").filter(
        F.col("geog") == PARTIAL_AOI.mode
    )
    return take_located_picks(publication, list(TRANSIT_LAYERS), picks)


def zone_populations_all_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = LATEST_YEAR,
) -> DataFrame:
    """Estimate the population of every zone in every boundary layer in one run."""
    published = Region.load(spark, data_dir, year).publish_each_layer(
        out_dir or new_temp_path(spark, "projects")
    )
    return summaries.location_allocation_totals(
        published.withColumnRenamed("project", "layer"), ["layer", "zone_label"]
    )


def republish_changed_layer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = LATEST_YEAR,
    project: str = "city",
    layer: str = "city_proposed",
) -> DataFrame:
    """Publish every layer as a project, then republish only the city project with the proposed boundaries."""
    out_dir = out_dir or new_temp_path(spark, "projects")
    region = Region.load(spark, data_dir, year)
    region.publish_each_layer(out_dir, run_no=1)
    republished = region.publish_each_layer(out_dir, {project: layer}, run_no=2)
    return read_all_projects(spark, out_dir, year, republished.drop("gq").schema)


def boundary_change_transfers(
    spark: SparkSession, data_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Estimate the household population that the proposed city boundaries would transfer between jurisdictions."""
    layers = {"from_city": Layer("city"), "to_city": Layer("city_proposed")}
    return summaries.summarize_transfers(
        Region.load(spark, data_dir, year).allocate(layers), *layers
    )


def compare_centroid_method(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Measure the per-zone bias of assigning whole blocks by centroid instead of splitting them by housing units."""
    allocation = Region.load(spark, data_dir, year).allocate(REGIONAL_LAYERS)
    return summaries.centroid_method_bias(allocation, ["city", "transit"])


def park_buffer_population(
    spark: SparkSession,
    data_dir: str,
    year: int = LATEST_YEAR,
    distance: float = QUARTER_MILE_FEET,
) -> DataFrame:
    """Estimate the household population within a quarter mile of a park, per census tract."""
    region = Region.load(spark, data_dir, year)
    return summaries.population_within(
        region.blocks, *region.locate({"park": Layer("park", distance)}), "park"
    )


def _get_weighted_output(publication: Publication) -> Output:
    """Return the output that stores a run's block pieces with all intermediate columns, for applying picks later."""
    return Output(publication.spark, f"{publication.folder}/located/weighed")


def _build_mismatch_reports(
    allocation: DataFrame, publication: Publication
) -> dict[Output, DataFrame]:
    return {
        publication.report(name): df
        for name, df in reconciliation.mismatch_reports(allocation).items()
    }


def _build_centroid_lookup(
    allocation: DataFrame, status: str, label_columns: Sequence[str]
) -> DataFrame:
    blocks = distinct_frame_blocks(allocation).filter(f"status = '{status}'")
    return blocks.selectExpr(
        "geoid10", *(f"c_{column} AS {column}" for column in label_columns)
    )
