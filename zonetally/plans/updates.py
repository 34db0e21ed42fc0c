"""Apply incremental updates to inputs and published allocations."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zonetally.geography import CENSUS_YEAR, JURISDICTIONS, Run
from zonetally.operators import merges
from zonetally.operators.allocation import AllocationInputs, allocate, published_columns
from zonetally.operators.estimates import (
    estimate_years,
    latest_complete_year,
    filter_listed_blocks,
)
from zonetally.operators.joins import salted_join
from zonetally.plans.allocation import run_allocation
from zonetally.plans.inputs import load_delivered_files, load_inputs
from zonetally.plans.maintained import BuildingInventory, EstimateTable, ParcelTable
from zonetally.runtime import materialize, new_temp_path, run_concurrently
from zonetally.sources.projects import Publication
from zonetally.sources.tables import load_table

# Fraction of blocks that must be delivered for a year to be complete; a few records are always quarantined.
COMPLETE_YEAR_COVERAGE = 0.99


def reallocate(
    inputs: AllocationInputs, changes: DataFrame, run: Run, out_dir: str
) -> DataFrame:
    """Reallocate a published run's blocks affected by building changes; return the pieces whose share changed.

    ``changes`` is the full change feed since the ``inputs.buildings`` snapshot. Weights are recomputed only
    for the parcels and buildings in affected blocks; all other published rows are carried over.
    """
    publication = Publication(changes.sparkSession, out_dir, run.project, run.year)
    columns = published_columns(run.geography)
    old_rows = publication.allocation.read().select(columns)

    latest_changes = materialize(merges.last_changes(changes))
    affected_parcels = salted_join(
        inputs.parcels,
        merges.find_affected_parcels(inputs.buildings, latest_changes),
        ["parcel_id"],
        "left_semi",
    )
    blocks = materialize(affected_parcels.select("geoid10").distinct())
    parcels = materialize(salted_join(inputs.parcels, blocks, ["geoid10"], "left_semi"))
    buildings = merges.apply_inventory_changes(
        inputs.buildings,
        latest_changes,
        on_parcels=parcels.select("parcel_id").distinct(),
    )
    affected_inputs = replace(
        inputs,
        estimates=filter_listed_blocks(inputs.estimates, blocks),
        parcels=parcels,
        buildings=buildings,
    )
    new_rows = materialize(
        allocate(affected_inputs, run.geography, run.year).select(columns)
    )

    publication.allocation.write(
        publication.stamped(
            old_rows.join(blocks, "geoid10", "left_anti").union(new_rows)
        )
    )
    return merges.find_changed_pieces(old_rows, new_rows, run.geography.keys)


def merge_building_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Merge the assessors' change feed into the building inventory, in batches ordered by arrival time."""
    inventory = BuildingInventory(
        spark, f"{out_dir or new_temp_path(spark, 'current')}/buildings"
    )
    change_feed = load_table(spark, data_dir, "building_changes")
    return _apply_pending_batches(
        inventory, load_table(spark, data_dir, "buildings"), change_feed, n_batches
    )


def upsert_parcel_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Upsert the delivered parcel files into the staged parcels, keeping the latest tags for each parcel."""
    table = ParcelTable(spark, f"{out_dir or new_temp_path(spark, 'current')}/parcels")
    parcels = load_table(spark, data_dir, "parcels")
    files = load_delivered_files(spark, data_dir, "parcels")
    return _apply_pending_batches(table, parcels, files, n_batches).drop("other_fields")


def merge_estimate_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Merge revisions and new years into the staged block estimates, updating each measure independently."""
    table = EstimateTable(
        spark, f"{out_dir or new_temp_path(spark, 'current')}/estimates"
    )
    estimates = load_table(spark, data_dir, "block_estimates")
    return _apply_pending_batches(
        table, estimates, load_delivered_files(spark, data_dir, "estimates"), n_batches
    )


def reallocate_changed_blocks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
) -> DataFrame:
    """Publish the jurisdiction allocation, reallocate blocks with building changes, and return the changed pieces."""
    out_dir = out_dir or new_temp_path(spark, "projects")
    inputs = load_inputs(spark, data_dir)
    run = Run(JURISDICTIONS.name, JURISDICTIONS, year)
    publication = Publication(spark, out_dir, run.project, year)
    allocation = allocate(inputs, JURISDICTIONS, year).select(
        published_columns(JURISDICTIONS)
    )
    publication.allocation.write(publication.stamped(allocation))
    return reallocate(
        inputs, load_table(spark, data_dir, "building_changes"), run, out_dir
    )


def allocate_current_inputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Update parcels, buildings and estimates from raw deliveries, then allocate to jurisdictions.

    ``year`` defaults to the latest year that covers ``COMPLETE_YEAR_COVERAGE`` of the published blocks,
    so a year delivered for only some counties is skipped until the rest arrive.
    """
    out_dir = out_dir or new_temp_path(spark, "current")
    merge_jobs = (
        merge_estimate_revisions,
        upsert_parcel_deliveries,
        merge_building_changes,
    )
    estimates, parcels, buildings = run_concurrently(
        spark,
        [partial(job, spark, data_dir, out_dir, n_batches=1) for job in merge_jobs],
    )
    inputs = load_inputs(spark, data_dir)
    current_inputs = replace(inputs, parcels=materialize(parcels), buildings=buildings)
    enriched_estimates = materialize(
        estimates.join(
            inputs.estimates.select("geoid10", "countyname"), "geoid10", "left"
        )
    )
    if year := year or latest_complete_year(
        enriched_estimates, inputs.estimates, COMPLETE_YEAR_COVERAGE
    ):
        current_inputs = replace(current_inputs, estimates=enriched_estimates)
    else:
        year = estimate_years(inputs.estimates)[-1]
    return run_allocation(
        current_inputs, Run(JURISDICTIONS.name, JURISDICTIONS, year), out_dir
    )


def _apply_pending_batches(
    table: BuildingInventory | ParcelTable | EstimateTable,
    snapshot: DataFrame,
    updates: DataFrame,
    n_batches: int,
) -> DataFrame:
    def merge_batches() -> None:
        for batch in merges.split_by_arrival_time(updates, n_batches):
            table.merge(batch)

    run_concurrently(
        snapshot.sparkSession, [partial(table.stage, snapshot), merge_batches]
    )
    return table.read()
