import random

import pytest

from tests.support import brute_force
from tests.support.rows import assert_same_rows, table
from zonetally.operators.fitting import fit_factors, rake
from zonetally.operators.imputation import (
    predict_units,
    prediction_errors,
    train_unit_model,
)
from zonetally.operators.suggestions import N_FOLDS, hit_rates, score_candidates

CELLS_SCHEMA = "geoid10 string, category string, seed bigint, people double"
BUILDINGS_SCHEMA = "building_id bigint, residential_units int, building_type string, floor_sqft int, stories int"


@pytest.mark.parametrize("max_inline", [1, 100])
def test_inline_and_table_factors_match_brute_force(spark, max_inline):
    unit_mixes = [
        {"house": 10},
        {"house": 3},
        {"house": 5, None: 8},
        {"shed": 2},
        {None: 4},
    ]
    blocks = list(zip([30.0, 9.0, 25.0, 0.0, 6.0], unit_mixes))
    rows = [
        (str(n), *cell, population)
        for n, (population, mix) in enumerate(blocks)
        for cell in mix.items()
    ]
    cells = table(spark, CELLS_SCHEMA, rows)
    initial_factors = table(
        spark,
        "category string, target bigint, factor double",
        brute_force.fit_weights(blocks, 0),
    )
    fitted = fit_factors(
        cells,
        initial_factors,
        3,
        lambda factor, population, units: population / units,
        max_inline,
    )
    assert_same_rows(fitted, brute_force.fit_weights(blocks, 3))


def test_raking_preserves_block_totals_and_converges_to_zone_targets(spark):
    seeds = {
        ("1", "A"): 1,
        ("1", None): 9,
        ("2", "A"): 5,
        ("2", None): 5,
        ("3", "A"): 2,
    }
    block_totals = {"1": 100.0, "2": 50.0, "3": 10.0}
    zone_totals = {"A": 100.0, None: 60.0}
    cells = table(
        spark,
        CELLS_SCHEMA,
        [(*key, seed, block_totals[key[0]]) for key, seed in seeds.items()],
    )
    targets = table(spark, "category string, target double", zone_totals.items())
    raked = rake(cells, targets, 12).select("geoid10", "category", "share")
    expected = brute_force.raked(seeds, block_totals, zone_totals, 12)
    assert_same_rows(raked, [(*key, value) for key, value in expected.items()])
    assert sum(
        value for (_, zone), value in expected.items() if zone == "A"
    ) == pytest.approx(100, abs=0.01)


def test_imputation_beats_median_baseline_without_target_leakage(spark):
    rng = random.Random(3)
    sizes = [rng.randint(2_000, 40_000) for _ in range(1_500)]
    flats = [
        (n, round(size / 900 * rng.uniform(0.9, 1.1)), "flats", size, 3)
        for n, size in enumerate(sizes)
    ]
    edge_cases = [
        (-1, None, None, None, None),
        (-2, None, "castle", 0, -4),
        (-3, None, "flats", None, 3),
    ]

    def train_and_predict(target_units):
        buildings = table(
            spark,
            BUILDINGS_SCHEMA,
            [*flats, *edge_cases, (-4, target_units, "lighthouse", 70, 9)],
        )
        return predict_units(buildings, train_unit_model(buildings)).checkpoint()

    original = train_and_predict(1)
    perturbed = train_and_predict(900)
    errors = prediction_errors(original).first()
    assert errors.model_error < 0.3 * errors.baseline_error
    assert (
        original.filter("predicted_units >= 0 AND final_units >= 0").count()
        == len(flats) + 4
    )
    assert_same_rows(
        *(
            df.filter("building_id = -4").select("predicted_units")
            for df in (original, perturbed)
        )
    )


def test_suggestions_are_scored_out_of_fold(spark):
    schema = (
        "geoid10 string, zone_key string, picked boolean, parcel_share double,"
        " gq_sign string, most_parcels boolean, two_pieces boolean, fold int"
    )

    def get_scores(flipped_block):
        rows = []
        for block in range(100):
            campus_picked = block != flipped_block
            rows.append(
                (
                    str(block),
                    "campus",
                    campus_picked,
                    0.2,
                    "largest",
                    False,
                    True,
                    block % N_FOLDS,
                )
            )
            rows.append(
                (
                    str(block),
                    "town",
                    not campus_picked,
                    0.8,
                    "elsewhere",
                    True,
                    True,
                    block % N_FOLDS,
                )
            )
        return score_candidates(table(spark, schema, rows), ["zone_key"])

    assert_same_rows(hit_rates(get_scores(None)), [(100, 1.0, 0.0)])
    assert_same_rows(
        *(
            get_scores(block).filter("geoid10 = '8'").select("zone_key", "score")
            for block in (None, 8)
        )
    )
