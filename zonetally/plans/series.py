"""Allocate multiple projects in one query plan: one project per parcel field or exported block list."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.functions.numbers import null_safe_sum
from zonetally.geography import (
    CENSUS_YEAR,
    CROSSED_ZONES,
    GEOGRAPHIES,
    JURISDICTIONS,
    Geography,
    InputError,
)
from zonetally.operators.allocation import (
    AllocationInputs,
    allocate,
    encode_project_key,
    published_columns,
)
from zonetally.operators.estimates import filter_years
from zonetally.operators.joins import salted_join
from zonetally.operators.labels import N_DUPLICATES
from zonetally.operators.merges import get_latest_rows
from zonetally.operators.tagging import flag_scope
from zonetally.plans.allocation import publish_series
from zonetally.plans.inputs import load_delivered_files, load_inputs
from zonetally.plans.maintained import ParcelTable
from zonetally.plans.staging import stage_block_list_files
from zonetally.runtime import (
    estimated_bytes,
    materialize,
    new_temp_path,
    run_concurrently,
    estimate_task_count,
)
from zonetally.sources import records
from zonetally.sources.files import delivered_files
from zonetally.sources.outputs import Output
from zonetally.sources.projects import ProjectGroup
from zonetally.sources.tables import load_table

_SCOPED_GEOGRAPHIES = [
    geography for geography in GEOGRAPHIES.values() if geography.scoped
]


class WideParcelTable:
    """Staging table of current parcels with all source fields, any of which can be used as a label."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.updates = ParcelTable(spark, f"{folder}/updates")
        self.parcels = Output(spark, f"{folder}/parcels")
        self.other_fields = Output(spark, f"{folder}/other_fields")

    def stage(self, parcels: DataFrame, files: DataFrame) -> None:
        """Merge all delivered dBase files into the parcels."""
        steps = [
            partial(self.updates.stage, parcels),
            partial(self.updates.merge, files),
            partial(self.other_fields.write, records.other_parcel_fields(files)),
        ]
        run_concurrently(parcels.sparkSession, steps)
        self.parcels.write(self.updates.read())

    def label_fields(self) -> list[str]:
        """Return the names of the standard label fields, followed by any additional source fields."""
        return [
            *records.PARCEL_LABELS,
            *sorted(name for (name,) in self.other_fields.read().collect()),
        ]

    def allocate(
        self,
        inputs: AllocationInputs,
        county_field: str,
        zone_fields: Sequence[str],
        project_group: ProjectGroup,
    ) -> DataFrame:
        """Publish an unreviewed mode 1 allocation for each zone field, using the field name as the project name.

        Parcels are pre-aggregated by block, county and zone fields before being exploded to one row per zone field.
        """
        county_field, *zone_fields = requested_fields = [
            name.lower() for name in (county_field, *zone_fields)
        ]
        if missing := sorted(set(requested_fields) - set(self.label_fields())):
            raise InputError(f"missing in the staged parcels: {', '.join(missing)}")
        projects = sorted(set(zone_fields))
        project_names = F.lit(projects).cast("array<string>")

        def get_field(name: str) -> Column:
            return (
                F.col(name)
                if name in records.PARCEL_LABELS
                else F.col("other_fields")[name]
            )

        staged = self.parcels.read()
        n_tasks = estimate_task_count(
            staged.sparkSession, estimated_bytes(staged) * len(projects)
        )
        weighted = replace(
            inputs, parcels=staged.filter("geoid10 IS NOT NULL")
        ).weighted_parcels(n_tasks)
        zones = F.array(*map(get_field, projects)).cast("array<string>")
        aggregated = weighted.groupBy(
            "geoid10", get_field(county_field).alias("county"), zones.alias("zones")
        ).agg(F.count("*").alias(N_DUPLICATES), F.sum("units").alias("units"))
        parcels = aggregated.select("*", F.posexplode("zones").alias("place", "zone"))
        parcels = parcels.select(
            "geoid10",
            "county",
            "zone",
            N_DUPLICATES,
            "units",
            project_names[F.col("place")].alias("project"),
        )
        estimates = filter_years(inputs.estimates, [project_group.year]).select(
            "*", F.explode(project_names).alias("project")
        )
        # All downstream steps are keyed by block, so this is the only shuffle they need.
        repartitioned = (
            encode_project_key(df).repartition(n_tasks, "geoid10")
            for df in (estimates, parcels)
        )
        geography = JURISDICTIONS.with_columns("county", "zone")
        allocation = allocate(
            AllocationInputs(*repartitioned, None), geography, project_group.year
        )
        columns = published_columns(geography)
        return publish_series(
            zone_fields, materialize(allocation), geography.keys, columns, project_group
        )


def allocate_study_areas(
    inputs: AllocationInputs, block_lists: DataFrame, project_group: ProjectGroup
) -> DataFrame:
    """Publish each project in ``block_lists`` using its latest valid list and that list's ``geog`` mode.

    All parcels in a listed block are in scope. A block's allocation therefore depends only on the geography, so
    it is computed once per geography and joined to every project that lists the block.
    """
    spark = block_lists.sparkSession
    files = delivered_files(block_lists, "aoi_blocks")
    valid_ids = records.usable(records.block_list_files(files)).select("delivery_id")
    valid_lists = block_lists.select(
        "project", "delivery_id", "received_at", "geog"
    ).join(valid_ids, "delivery_id", "left_semi")
    staged, latest_lists, parcels = run_concurrently(
        spark,
        [
            partial(stage_block_list_files, files, project_group.folder, block_lists),
            partial(
                materialize,
                get_latest_rows(
                    valid_lists, ["project"], ["received_at", "delivery_id"]
                ),
            ),
            partial(materialize, inputs.weighted_parcels().drop("parcel_id")),
        ],
    )
    project_blocks = materialize(
        salted_join(
            staged.drop("n_records"),
            latest_lists.select("delivery_id", "geog"),
            ["delivery_id"],
        )
    )

    def allocate_geography(geography: Geography) -> DataFrame:
        blocks = project_blocks.filter(F.col("geog") == geography.mode)
        scoped_inputs = replace(
            inputs,
            parcels=flag_scope(parcels, blocks),
            buildings=None,
            aoi_blocks=blocks,
        )
        return materialize(
            encode_project_key(
                allocate(scoped_inputs, geography, project_group.year).join(
                    blocks, "geoid10"
                )
            )
        )

    unmatched_projects = (
        block_lists.select("project")
        .distinct()
        .join(latest_lists, "project", "left_anti")
    )
    write_report = partial(
        project_group.report("projects_without_list").write, unmatched_projects
    )
    _, *allocations = run_concurrently(
        spark,
        [
            write_report,
            *(
                partial(allocate_geography, geography)
                for geography in _SCOPED_GEOGRAPHIES
            ),
        ],
    )
    allocation = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), allocations
    )
    allocated_projects = latest_lists.filter(
        F.col("geog").isin([geography.mode for geography in _SCOPED_GEOGRAPHIES])
    ).select("project")
    columns = [*published_columns(CROSSED_ZONES), "delivery_id", "geog"]
    return publish_series(
        allocated_projects, allocation, CROSSED_ZONES.keys, columns, project_group
    )


def allocate_by_named_fields(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
    county_field: str = "cntyname",
    zone_fields: Sequence[str] | None = None,
) -> DataFrame:
    """Stage the parcel files with all their fields, then allocate by each requested zone field.

    ``zone_fields`` defaults to all label fields except ``county_field``.
    """
    project_group = ProjectGroup(
        spark, out_dir or new_temp_path(spark, "projects"), "named_fields", year
    )
    inputs = load_inputs(spark, data_dir, lookups=False, picks=False)
    parcels = WideParcelTable(spark, project_group.folder)
    parcels.stage(inputs.parcels, load_delivered_files(spark, data_dir, "parcels"))
    zone_fields = zone_fields or [
        name for name in parcels.label_fields() if name != county_field.lower()
    ]
    return parcels.allocate(
        inputs, county_field, zone_fields, project_group
    ).selectExpr(
        "project AS zone_field",
        "geoid10",
        *JURISDICTIONS.keys,
        "hh_ratio",
        "gq_ratio",
        "hh_alloc",
        "gq_alloc",
    )


def study_area_populations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
) -> DataFrame:
    """Allocate each study area using its latest valid block list and return the population per zone."""
    project_group = ProjectGroup(
        spark, out_dir or new_temp_path(spark, "projects"), "study_areas", year
    )
    published = allocate_study_areas(
        load_inputs(spark, data_dir),
        load_table(spark, data_dir, "aoi_deliveries"),
        project_group,
    )
    return published.groupBy("project", "delivery_id", "geog", *CROSSED_ZONES.keys).agg(
        F.expr("count(DISTINCT geoid10) AS n_blocks"),
        null_safe_sum("hh_alloc").alias("hh_pop"),
        null_safe_sum("gq_alloc").alias("gq_pop"),
    )
