"""Ingest the dBase review files returned by analysts and publish the resulting allocations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.geography import (
    CENSUS_YEAR,
    CROSSED_ZONES,
    JURISDICTIONS,
    PARTIAL_AOI,
    Run,
)
from zonetally.operators.allocation import AllocationInputs, Reviews, allocate
from zonetally.operators.labels import (
    accepted_picks,
    build_delivered_lookup,
    incomplete_lookups,
    filter_lookups,
    upsert_lookup,
)
from zonetally.plans.allocation import publish_run
from zonetally.plans.inputs import load_delivered_files, load_inputs
from zonetally.plans.staging import stage_answer_files
from zonetally.runtime import materialize, new_temp_path, run_concurrently
from zonetally.sources.outputs import Output
from zonetally.sources.projects import Publication


def allocate_with_review_results(
    inputs: AllocationInputs,
    centroid_files: DataFrame,
    pick_files: DataFrame,
    runs: Sequence[Run],
    out_dir: str,
) -> DataFrame:
    """Stage the centroid and pick files, merge their records into ``inputs.reviews``, and publish each run.

    Returns the pieces of all runs, with their geography mode (``geog``) and ``picked`` flag.
    """
    spark = centroid_files.sparkSession
    (centroids, picks), parcels = run_concurrently(
        spark,
        [
            partial(
                stage_answer_files, centroid_files, pick_files, f"{out_dir}/answers"
            ),
            partial(materialize, inputs.weighted_parcels().drop("parcel_id")),
        ],
    )

    def allocate_and_publish(run: Run) -> DataFrame:
        reviews = merge_review_results(inputs.reviews, centroids, picks, run, out_dir)
        reviewed_inputs = replace(
            inputs, parcels=parcels, buildings=None, reviews=reviews
        )
        allocation = materialize(allocate(reviewed_inputs, run.geography, run.year))
        publish_run(allocation, run, out_dir)
        key_exprs = (
            key if key in run.geography.keys else f"string(NULL) AS {key}"
            for key in CROSSED_ZONES.keys
        )
        value_columns = ("hh_ratio", "gq_ratio", "hh_alloc", "gq_alloc")
        return allocation.selectExpr(
            f"{run.geography.mode} AS geog",
            "geoid10",
            *key_exprs,
            *value_columns,
            "picked",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(allocate_and_publish, run) for run in runs]),
    )


def merge_review_results(
    reviews: Reviews, centroids: DataFrame, picks: DataFrame, run: Run, out_dir: str
) -> Reviews:
    """Merge staged reviews into a run's lookups and picks, write and return both, and report incomplete lookups.

    A delivered centroid overwrites its block in both lookups. Delivered picks are unioned with the existing ones.
    """
    spark = centroids.sparkSession
    geography = run.geography
    publication = Publication(spark, out_dir, run.project, run.year)
    updates = build_delivered_lookup(centroids, geography)
    existing = {
        "no_parcel": reviews.no_parcel_lookup,
        "undeveloped": reviews.undeveloped_lookup,
    }
    accepted_dfs = (
        accepted_picks(df, geography)
        for df in (reviews.gq_picks, picks)
        if df is not None
    )
    merged = {
        "centroid_lookups": _union_worklists(
            {name: upsert_lookup(lookup, updates) for name, lookup in existing.items()}
        ),
        "gq_picks": reduce(DataFrame.union, accepted_dfs)
        .distinct()
        .withColumn("gqyes", F.lit(1)),
    }
    lookups, all_picks = run_concurrently(
        spark,
        [
            partial(Output(spark, f"{publication.folder}/{name}").stage, df)
            for name, df in merged.items()
        ],
    )
    incomplete = {
        name: incomplete_lookups(filter_lookups(lookups, name), geography)
        for name in existing
    }
    publication.report("lookup_null_labels").write(_union_worklists(incomplete))
    return Reviews(*(filter_lookups(lookups, name) for name in existing), all_picks)


def allocate_from_review_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
) -> DataFrame:
    """Publish allocations for three geographies from the dBase review files, each using its own label fields."""
    files = (
        load_delivered_files(spark, data_dir, kind) for kind in ("centroids", "picks")
    )
    runs = [
        Run(geography.name, geography, year)
        for geography in (JURISDICTIONS, PARTIAL_AOI, CROSSED_ZONES)
    ]
    inputs = load_inputs(spark, data_dir, aoi=True)
    return allocate_with_review_results(
        inputs, *files, runs, out_dir or new_temp_path(spark, "projects")
    )


def _union_worklists(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.withColumn("worklist", F.lit(name)) for name, df in tables.items()),
    )
