"""Jobs that publish multiple allocations: configured runs, backfills and single-year corrections."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.functions.numbers import null_safe_sum
from zonetally.geography import (
    CROSSED_ZONES,
    GEOGRAPHIES,
    JURISDICTIONS,
    LATEST_YEAR,
    Geography,
    Run,
)
from zonetally.operators.allocation import (
    AllocationInputs,
    apportion,
    filter_blocks_in_scope,
    mark_picks,
    published_columns,
    compute_block_weights,
)
from zonetally.operators.estimates import (
    estimate_years,
    filter_years,
    filter_populated_blocks,
    unpivot_years,
    select_year_measures,
)
from zonetally.operators.reconciliation import reconcile_county_totals
from zonetally.plans.allocation import run_allocation
from zonetally.plans.inputs import load_inputs
from zonetally.runtime import materialize, new_temp_path, run_concurrently
from zonetally.sources.outputs import write_all
from zonetally.sources.projects import (
    Publication,
    get_project_dir,
    read_published,
    get_report_output,
)
from zonetally.sources.tables import load_table


def validate_run_requests(run_settings: DataFrame, years: Sequence[int]) -> DataFrame:
    """Assign each run request a ``status``, and a ``reason`` if it is invalid.

    Only the latest valid request per project and year is marked for publication.
    """
    reason_expr = f"""CASE WHEN project IS NULL THEN 'no project'
        WHEN (geog IN ({", ".join(map(str, GEOGRAPHIES))})) IS NOT TRUE THEN 'unknown geography mode'
        WHEN (data_year IN ({", ".join(f"'{year:d}'" for year in years)})) IS NOT TRUE THEN 'no estimates for this year'
        END"""
    validated = run_settings.selectExpr(
        "run_id", "project", "geog", "data_year", f"{reason_expr} AS reason"
    )
    latest = (
        validated.filter("reason IS NULL")
        .groupBy("project", "data_year")
        .agg(F.expr("max(run_id) AS run_id"))
    )
    status_expr = "CASE WHEN reason IS NOT NULL THEN 'invalid' WHEN is_latest THEN 'published' ELSE 'superseded' END"
    flagged = validated.join(
        latest.selectExpr("run_id", "true AS is_latest"), "run_id", "left"
    )
    return flagged.selectExpr(*validated.columns, f"{status_expr} AS status")


def process_run_requests(
    inputs: AllocationInputs, run_settings: DataFrame, out_dir: str
) -> DataFrame:
    """Publish the latest valid runs and return all requests, with totals read from the published output."""
    spark = run_settings.sparkSession
    validated = validate_run_requests(run_settings, estimate_years(inputs.estimates))
    # The largest join is the same for every geography, so materialize it once for all runs.
    requests, parcels = run_concurrently(
        spark,
        [
            partial(
                get_report_output(spark, out_dir, "requested_runs").stage, validated
            ),
            partial(materialize, inputs.weighted_parcels().drop("parcel_id")),
        ],
    )
    shared_inputs = replace(inputs, parcels=parcels, buildings=None)
    to_publish = requests.filter("status = 'published'").toLocalIterator()
    runs = [
        Run(request.project, GEOGRAPHIES[request.geog], int(request.data_year))
        for request in to_publish
    ]
    run_concurrently(
        spark, [partial(run_allocation, shared_inputs, run, out_dir) for run in runs]
    )

    publications = [Publication(spark, out_dir, run.project, run.year) for run in runs]
    published = read_published(
        spark,
        publications,
        "project string, est_year int, geoid10 string, hh_alloc double, gq_alloc double",
    )
    totals = published.groupBy("project", F.expr("string(est_year) AS data_year")).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT geoid10) AS n_blocks"),
        null_safe_sum("hh_alloc").alias("hh_total"),
        null_safe_sum("gq_alloc").alias("gq_total"),
    )
    return requests.join(totals, ["project", "data_year"], "left").selectExpr(
        *("run_id", "project", "geog", "data_year", "status"),
        *(
            f"if(status = 'published', coalesce({column}, 0), NULL) AS {column}"
            for column in totals.columns[2:]
        ),
    )


def backfill(
    inputs: AllocationInputs, project: str, geography: Geography, out_dir: str
) -> DataFrame:
    """Publish the project's missing estimate years and return the allocations for all years."""
    spark = inputs.estimates.sparkSession
    years = estimate_years(inputs.estimates)
    publications = [Publication(spark, out_dir, project, year) for year in years]
    if missing := [
        publication
        for publication in publications
        if not publication.allocation.exists()
    ]:
        _publish_years(
            _materialize_weighted_blocks(inputs, geography, missing), geography, missing
        )

    published = read_published(spark, publications)
    blocks = filter_blocks_in_scope(
        filter_populated_blocks(unpivot_years(inputs.estimates)), inputs, geography
    )
    totals = reconcile_county_totals(published, blocks, by=["est_year"])
    get_report_output(spark, get_project_dir(out_dir, project), "county_totals").write(
        totals
    )
    return published


def allocate_configured_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the run requests, allocate each for its mode and year, and publish it under its project."""
    inputs = load_inputs(spark, data_dir, aoi=True)
    return process_run_requests(
        inputs,
        load_table(spark, data_dir, "run_settings"),
        out_dir or new_temp_path(spark, "projects"),
    )


def allocate_all_years(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the crossed-zone allocation for every estimate year, skipping years already published."""
    out_dir = out_dir or new_temp_path(spark, "projects")
    return backfill(
        load_inputs(spark, data_dir), CROSSED_ZONES.name, CROSSED_ZONES, out_dir
    ).drop("project")


def republish_one_year(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = LATEST_YEAR,
) -> DataFrame:
    """Publish two years of city-limit allocations without GQ picks, then republish the later year with them."""
    out_dir = out_dir or new_temp_path(spark, "projects")
    inputs = load_inputs(spark, data_dir)
    earlier, later = (
        Publication(spark, out_dir, "city_limits", est_year)
        for est_year in (year - 1, year)
    )

    weighted_blocks = _materialize_weighted_blocks(
        inputs.without_picks(), JURISDICTIONS, [earlier, later]
    )
    _publish_years(weighted_blocks, JURISDICTIONS, [earlier, later])
    _publish_years(
        mark_picks(weighted_blocks, inputs.reviews.gq_picks, JURISDICTIONS),
        JURISDICTIONS,
        [later],
    )

    run_concurrently(spark, [earlier.export_csv, later.export_csv])
    return read_published(spark, [earlier, later])


def _materialize_weighted_blocks(
    inputs: AllocationInputs, geography: Geography, publications: Sequence[Publication]
) -> DataFrame:
    """Materialize weighted blocks with the measures for multiple years, so each year only needs a scan."""
    blocks = filter_years(
        inputs.estimates, [publication.year for publication in publications]
    )
    return materialize(compute_block_weights(blocks, inputs, geography))


def _publish_years(
    weighted_blocks: DataFrame,
    geography: Geography,
    publications: Sequence[Publication],
) -> None:
    shared_columns = [
        "geoid10",
        *geography.keys,
        *geography.labels,
        "n_pieces",
        "hh_ratio",
        "picked",
    ]

    def build_allocation(publication: Publication) -> DataFrame:
        allocation = apportion(
            filter_populated_blocks(
                select_year_measures(weighted_blocks, publication.year, shared_columns)
            )
        )
        return publication.stamped(allocation.select(published_columns(geography)))

    write_all(
        {
            publication.allocation: build_allocation(publication)
            for publication in publications
        }
    )
