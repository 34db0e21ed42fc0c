"""End-to-end allocation job for one geography and year: allocate, build review worklists, reconcile and publish."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zonetally import geography as geographies
from zonetally.geography import CENSUS_YEAR, Geography, Run
from zonetally.operators import reconciliation, worklists
from zonetally.operators.allocation import (
    AllocationInputs,
    allocate,
    published_columns,
    with_basis,
    decode_project_key,
)
from zonetally.operators.weights import distinct_frame_blocks
from zonetally.plans.inputs import load_inputs
from zonetally.runtime import materialize, new_temp_path
from zonetally.sources.outputs import Output, write_all
from zonetally.sources.projects import Publication, ProjectGroup


def run_allocation(inputs: AllocationInputs, run: Run, out_dir: str) -> DataFrame:
    """Compute and publish a run's allocation, write its worklists and reports, and return the published rows.

    Missing columns or a missing AOI list raise before anything is written. Issues in the reports
    never block publication, because analysts start their review from the initial, unreviewed result.
    """
    return publish_run(
        materialize(allocate(inputs, run.geography, run.year)), run, out_dir
    )


def publish_run(allocation: DataFrame, run: Run, out_dir: str) -> DataFrame:
    """Publish a materialized allocation with its worklists and reports, then read back the published rows."""
    publication = Publication(allocation.sparkSession, out_dir, run.project, run.year)
    worklist_dfs = worklists.all_worklists(allocation, run.geography.keys)
    outputs = {
        publication.worklist(run.geography.name, kind): df
        for kind, df in worklist_dfs.items()
    }
    return check_and_publish(allocation, publication, run.geography, outputs)


def publish_series(
    projects: Sequence[str] | DataFrame,
    allocation: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    project_group: ProjectGroup,
) -> DataFrame:
    """Publish like ``publish_run``, for a materialized multi-project allocation keyed by ``encode_project_key``.

    A DataFrame of ``projects`` may be large, so in that case they are published as a single pooled output.
    """
    worklist_dfs, reports = (
        {name: decode_project_key(df) for name, df in tables.items()}
        for tables in (
            worklists.all_worklists(allocation, keys),
            reconciliation.mismatch_reports(allocation),
        )
    )
    publish = (
        project_group.publish_pooled
        if isinstance(projects, DataFrame)
        else project_group.publish
    )
    return publish(
        projects, decode_project_key(allocation.select(*columns)), worklist_dfs, reports
    )


def check_and_publish(
    allocation: DataFrame,
    publication: Publication,
    geography: Geography,
    extra_outputs: dict[Output, DataFrame] | None = None,
) -> DataFrame:
    """Publish a materialized allocation with its reconciliation reports, then read back the published rows."""
    reports = {
        **reconciliation.mismatch_reports(allocation),
        "null_ratios": reconciliation.find_unresolved_pieces(
            allocation, geography.keys
        ),
        "county_totals": reconciliation.reconcile_county_totals(
            allocation, distinct_frame_blocks(allocation)
        ),
    }
    output_df = allocation.select(published_columns(geography))
    write_all(
        {
            publication.allocation: publication.stamped(output_df),
            **{publication.report(name): report for name, report in reports.items()},
            **(extra_outputs or {}),
        }
    )
    return publication.allocation.read(output_df.schema)


def allocate_jurisdictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
) -> DataFrame:
    """Mode 1: allocate each block's population to counties and jurisdictions."""
    return _run_preset(spark, data_dir, out_dir, geographies.JURISDICTIONS, year)


def allocate_annexations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
) -> DataFrame:
    """Mode 2: allocate AOI block population to annexing cities and the remainder."""
    return _run_preset(spark, data_dir, out_dir, geographies.ANNEXATIONS, year)


def allocate_growth_area_change(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
) -> DataFrame:
    """Mode 3: allocate AOI block population to urban growth area additions, removals and the remainder."""
    return _run_preset(spark, data_dir, out_dir, geographies.GROWTH_AREA_CHANGE, year)


def allocate_rural_city_annexations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
) -> DataFrame:
    """Mode 4: allocate AOI block population by county, zone and city."""
    return _run_preset(
        spark, data_dir, out_dir, geographies.RURAL_CITY_ANNEXATIONS, year
    )


def allocate_partial_aoi(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
) -> DataFrame:
    """Mode 5: allocate AOI block population to zones that cover only part of the region, and the remainder."""
    return _run_preset(spark, data_dir, out_dir, geographies.PARTIAL_AOI, year)


def allocate_crossed_zones(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
) -> DataFrame:
    """Mode 6: allocate each block's population by county, transit buffer and city."""
    return _run_preset(spark, data_dir, out_dir, geographies.CROSSED_ZONES, year)


def explain_allocation(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Report the rules behind each crossed-zone piece's household and GQ ratios, for answering a city's objection."""
    geography = geographies.CROSSED_ZONES
    explained = with_basis(allocate(load_inputs(spark, data_dir), geography, year))
    total_columns = ("piece_parcels", "piece_units", "block_units")
    return explained.select(
        "geoid10",
        *geography.keys,
        *total_columns,
        "hh_basis",
        "hh_ratio",
        "gq_basis",
        "gq_ratio",
    )


def _run_preset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    geography: Geography,
    year: int,
) -> DataFrame:
    inputs = load_inputs(spark, data_dir, aoi=geography.scoped)
    return run_allocation(
        inputs,
        Run(geography.name, geography, year),
        out_dir or new_temp_path(spark, "projects"),
    )
