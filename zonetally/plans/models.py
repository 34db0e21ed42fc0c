"""Jobs that fit models to improve allocation weights or reduce manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonetally.geography import CENSUS_YEAR, CROSSED_ZONES
from zonetally.operators import fitting, imputation, suggestions
from zonetally.operators.allocation import AllocationInputs
from zonetally.operators.estimates import select_year
from zonetally.plans.inputs import load_inputs
from zonetally.runtime import materialize, new_temp_path
from zonetally.sources.outputs import Output, write_all
from zonetally.sources.projects import Publication, get_report_output
from zonetally.sources.tables import load_table, load_tables


def fit_persons_per_unit(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR, iterations: int = 20
) -> DataFrame:
    """Estimate persons per housing unit for each building type, to improve on weighting all units equally."""
    estimates, parcels, buildings = load_tables(
        spark, data_dir, "block_estimates", "parcels", "buildings"
    )
    return fitting.persons_per_unit(
        select_year(estimates, year), parcels, buildings, iterations
    )


def rake_jurisdictions(
    inputs: AllocationInputs, totals: DataFrame, year: int, iterations: int = 10
) -> DataFrame:
    """Rake block piece populations toward the published control ``totals``, preserving each block's estimate.

    ``totals`` contains the household population ``juris_total`` for each ``juris``.
    """
    blocks = select_year(inputs.estimates, year)
    return fitting.raked_population(
        blocks, inputs.weighted_parcels(), totals, "juris", iterations
    )


def impute_building_units(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute housing units from building attributes, so that one missing count does not zero out its parcel's total."""
    out_dir = out_dir or new_temp_path(spark, "imputation")
    buildings = materialize(
        load_table(spark, data_dir, "buildings")
        .select(*imputation.BUILDING_COLUMNS)
        .distinct()
    )
    model = Output(spark, f"{out_dir}/unit_model").stage(
        imputation.train_unit_model(buildings)
    )
    predictions = Output(spark, f"{out_dir}/imputed_buildings").stage(
        imputation.predict_units(buildings, model)
    )
    get_report_output(spark, out_dir, "held_out_error").write(
        imputation.prediction_errors(predictions)
    )
    return predictions.select(
        "building_id", "residential_units", "predicted_units", "final_units"
    )


def suggest_gq_piece(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
) -> DataFrame:
    """Suggest which piece of each split block contains its group quarters, using a model trained on earlier picks."""
    keys = CROSSED_ZONES.keys
    candidates = materialize(
        suggestions.candidate_pieces(load_inputs(spark, data_dir), CROSSED_ZONES, year)
    )
    scored = materialize(suggestions.score_candidates(candidates, keys))
    publication = Publication(
        spark, out_dir or new_temp_path(spark, "projects"), CROSSED_ZONES.name, year
    )
    unresolved = scored.filter("picked IS NULL").selectExpr(
        "geoid10", *keys, "score", "int(suggested) AS gqyes"
    )
    write_all(
        {
            publication.report("gq_suggestion_hit_rate"): suggestions.hit_rates(scored),
            publication.worklist(CROSSED_ZONES.name, "gq_suggestions"): unresolved,
        }
    )
    return scored.select("geoid10", *keys, "picked", "score", "suggested")
