"""Impute a building's housing units from its type, floor area and height.

The model is a table of medians, which minimize absolute error, for increasingly coarse groups of
similar buildings. Each building uses the finest group with enough examples. Buildings are assigned to
folds by id, and each fold's medians come from the other folds, so every prediction is out-of-fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.operators.joins import join_on, salted_join

BUILDING_COLUMNS = (
    "building_id",
    "residential_units",
    "building_type",
    "floor_sqft",
    "stories",
)

N_FOLDS = 5
MIN_EXAMPLES = 5

# Size bands per doubling of floor area.
_BANDS_PER_DOUBLING = 8

# Grouping levels from finest to coarsest, as (filter condition, grouping expressions).
_GROUPINGS = (
    ("size_band IS NOT NULL", "building_type, size_band"),
    ("size_band IS NOT NULL", "building_type, size_band div 3 AS wide_band"),
    ("size_band IS NOT NULL", "building_type, size_band div 9 AS widest_band"),
    ("stories IS NOT NULL", "building_type, stories"),
    ("true", "building_type"),
    ("size_band IS NOT NULL", "size_band div 3 AS wide_band"),
    ("true", "'all' AS buildings"),
)
_TYPE_ONLY_LEVEL = _GROUPINGS.index(("true", "building_type"))

_PROFILE_COLUMNS = ["fold", "building_type", "size_band", "stories"]


def train_unit_model(buildings: DataFrame) -> DataFrame:
    """Compute ``median_units`` and ``n_examples`` per fold and group from distinct buildings with known units."""
    labelled = _with_profile(buildings).filter("residential_units IS NOT NULL")
    histogram = _explode_groups(
        labelled.groupBy(*_PROFILE_COLUMNS, "residential_units").count()
    )
    other_folds = f"explode(array_remove(sequence(0, {N_FOLDS - 1}), fold)) AS fold"
    examples = histogram.selectExpr(
        "level", "peers", "residential_units", "count", other_folds
    )
    return examples.groupBy("fold", "level", "peers").agg(
        F.expr("percentile(residential_units, 0.5, count) AS median_units"),
        F.expr("sum(count) AS n_examples"),
    )


def predict_units(buildings: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_units``, ``final_units`` and, for comparison, the type's median as ``baseline_units``.

    Predictions are computed once per distinct profile and joined back to the buildings.
    """
    profiled = _with_profile(buildings)
    candidates = join_on(
        _explode_groups(profiled.select(*_PROFILE_COLUMNS).distinct()),
        model,
        ["fold", "level", "peers"],
    )
    profile_predictions = candidates.groupBy(*_PROFILE_COLUMNS).agg(
        F.expr(
            f"min_by(median_units, struct(n_examples < {MIN_EXAMPLES}, level)) AS predicted_units"
        ),
        F.expr(
            f"min_by(median_units, struct(level != {_TYPE_ONLY_LEVEL}, -level)) AS baseline_units"
        ),
    )
    predictions = salted_join(
        profiled, profile_predictions, _PROFILE_COLUMNS, "left", null_safe=True
    )
    return predictions.fillna(0.0, ["predicted_units", "baseline_units"]).selectExpr(
        *buildings.columns,
        "predicted_units",
        "baseline_units",
        "coalesce(residential_units, int(floor(predicted_units + 0.5D))) AS final_units",
    )


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the out-of-fold mean absolute error of the model and the baseline."""
    return predictions.selectExpr(
        "count(residential_units) AS n_known",
        "avg(abs(predicted_units - residential_units)) AS model_error",
        "avg(abs(baseline_units - residential_units)) AS baseline_error",
    )


def _with_profile(buildings: DataFrame) -> DataFrame:
    return buildings.selectExpr(
        "*",
        f"pmod(hash(building_id), {N_FOLDS}) AS fold",
        f"floor({_BANDS_PER_DOUBLING} * log2(floor_sqft)) AS size_band",
    )


def _explode_groups(profiles: DataFrame) -> DataFrame:
    """Explode each profile into one row per matching group, identified by ``level`` and ``peers``."""
    groups = ", ".join(
        f"struct({level} AS level, if({condition}, to_json(struct({group_exprs})), NULL) AS peers)"
        for level, (condition, group_exprs) in enumerate(_GROUPINGS)
    )
    return profiles.selectExpr("*", f"inline(array({groups}))").filter(
        "peers IS NOT NULL"
    )
