"""Iterative proportional fitting of one factor per category against block totals.

*Cells* are rows (``geoid10``, ``category``, ``seed``, ``people``), where ``people`` is the block's
total. Each iteration allocates block population in proportion to seed times factor, sums it by
category, and applies an update rule to adjust each factor for the category's ``target``. Only the factors
change between iterations; the cells are never rewritten.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.functions.numbers import null_safe_sum
from zonetally.operators.joins import hot_keys, join_on, salted_join
from zonetally.runtime import ScratchSpace, materialize

Values = TypeVar("Values", Column, np.ndarray)
FactorUpdate = Callable[[Values, Values, Values], Values]

MAX_INLINE_CATEGORIES = 10_000


def persons_per_unit(
    blocks: DataFrame, parcels: DataFrame, buildings: DataFrame, iterations: int
) -> DataFrame:
    """Estimate persons per housing unit for each building type by expectation-maximisation over block totals.

    Blocks whose inventory is under half or over twice their estimated units are excluded to avoid biasing the fit.
    """
    units_by_parcel = (
        buildings.filter(
            "parcel_id IS NOT NULL AND building_type IS NOT NULL AND residential_units > 0"
        )
        .groupBy("parcel_id", "building_type")
        .agg(F.expr("sum(residential_units) AS units"))
    )
    parcel_blocks = (
        parcels.filter("geoid10 IS NOT NULL").select("parcel_id", "geoid10").distinct()
    )
    units_by_block = (
        salted_join(
            parcel_blocks,
            units_by_parcel,
            ["parcel_id"],
            hot=hot_keys(parcels, ["parcel_id"]),
        )
        .groupBy("geoid10", "building_type")
        .agg(F.expr("sum(units) AS seed"))
    )
    cells = materialize(
        units_by_block.selectExpr(
            "*", "sum(seed) OVER (PARTITION BY geoid10) AS block_units"
        )
        .join(blocks.filter("hhp IS NOT NULL"), "geoid10")
        .filter("block_units BETWEEN hu / 2 AND hu * 2")
        .selectExpr("geoid10", "building_type AS category", "seed", "hhp AS people")
    )
    initial_factors = (
        cells.groupBy("category")
        .agg(F.expr("sum(seed) AS target"))
        .selectExpr("*", "1D AS factor")
    )
    fitted = fit_factors(
        cells,
        initial_factors,
        iterations,
        lambda factor, population, units: population / units,
    )
    return fitted.selectExpr(
        "category AS building_type", "target AS units", "factor AS persons_per_unit"
    )


def raked_population(
    blocks: DataFrame,
    parcels: DataFrame,
    totals: DataFrame,
    label: str,
    iterations: int,
) -> DataFrame:
    """Return household population per block and ``label``, raked toward each label's ``<label>_total``.

    ``parcels`` must have a ``units`` column. Pieces are seeded with units plus one, so that a piece with no units
    can still receive population.
    """
    pieces = parcels.groupBy("geoid10", F.col(label).alias("category")).agg(
        F.expr("1 + sum(units) AS seed")
    )
    block_population = blocks.filter("hhp > 0").selectExpr("geoid10", "hhp AS people")
    targets = totals.selectExpr(
        f"{label} AS category", f"double({label}_total) AS target"
    )
    raked = rake(
        materialize(pieces.join(block_population, "geoid10")), targets, iterations
    )
    return raked.selectExpr(
        "geoid10",
        f"category AS {label}",
        f"target AS {label}_total",
        "share AS hh_alloc",
    )


def rake(cells: DataFrame, targets: DataFrame, iterations: int) -> DataFrame:
    """Alternately scale categories to their ``target`` and blocks to their population, ``iterations`` times.

    Returns the cells with their allocated population in ``share``. ``seed`` and ``people`` must be positive,
    and a category without a positive target fails the job.
    """
    seed_totals = cells.groupBy("category").agg(F.expr("sum(seed) AS seeds"))
    target_expr = "if(target > 0, target, raise_error(concat_ws(' ', 'No positive total to rake to for', category)))"
    initial_factors = join_on(
        seed_totals, targets, ["category"], "left", null_safe=True
    ).selectExpr("category", "target", f"{target_expr} / seeds AS factor")
    factors = fit_factors(
        cells,
        initial_factors,
        iterations - 1,
        lambda factor, total, target: factor * target / total,
    )
    return distribute_population(cells, factors)


def distribute_population(cells: DataFrame, factors: DataFrame) -> DataFrame:
    """Join cells to their category's factors and compute each cell's ``share`` of the block population."""
    weighted = salted_join(cells, factors, ["category"], null_safe=True)
    return weighted.selectExpr(
        "*",
        "people * try_divide(seed * factor, sum(seed * factor) OVER (PARTITION BY geoid10)) AS share",
    )


def fit_factors(
    cells: DataFrame,
    initial_factors: DataFrame,
    iterations: int,
    update: FactorUpdate,
    max_inline: int = MAX_INLINE_CATEGORIES,
) -> DataFrame:
    """Fit category factors by repeatedly applying ``update(factor, population, target)``.

    ``initial_factors`` has columns ``category``, ``target`` and ``factor``. Up to ``max_inline`` factors are
    inlined as query literals, so each iteration is one scan that shuffles only category totals. Larger sets are
    materialized as a table and joined.
    """
    head = initial_factors.limit(max_inline + 1).toArrow()
    if 0 < head.num_rows <= max_inline:
        return _fit_inline(cells, head, iterations, update)
    with ScratchSpace(cells.sparkSession) as scratch:
        factors = initial_factors
        for _ in range(iterations if head.num_rows else 0):
            by_category = distribute_population(cells, factors).groupBy(
                "category", "target", F.col("factor").alias("previous")
            )
            updated_factor = update(
                F.col("factor"), null_safe_sum("share"), F.col("target")
            ).alias("factor")
            factors = scratch.materialize(
                by_category.agg(updated_factor).drop("previous")
            )
        return materialize(factors)


def _fit_inline(
    cells: DataFrame, initial_factors: pa.Table, iterations: int, update: FactorUpdate
) -> DataFrame:
    spark = cells.sparkSession
    category_index = initial_factors.select(["category"]).append_column(
        "slot", pa.array(range(initial_factors.num_rows), pa.int32())
    )
    indexed_cells = join_on(
        cells,
        F.broadcast(spark.createDataFrame(category_index)),
        ["category"],
        null_safe=True,
    )
    # Group blocks with identical seed vectors, since they split in the same proportions. In a single-category
    # block the seed has no effect, so normalize it to 1.
    seed_vector = "if(count(*) = 1, array(struct(min(slot) AS slot, 1D AS seed)), sort_array(collect_list(cell)))"
    seed_groups = materialize(
        indexed_cells.selectExpr("*", "struct(slot, double(seed) AS seed) AS cell")
        .groupBy("geoid10")
        .agg(F.expr(f"{seed_vector} AS mix"), F.expr("max(people) AS people"))
        .groupBy("mix")
        .agg(F.expr("sum(people) AS people"))
    )
    factors, targets = (
        initial_factors["factor"].to_numpy(),
        initial_factors["target"].to_numpy(),
    )
    for _ in range(iterations):
        factor_expr = (
            f"from_json('{json.dumps(factors.tolist())}', 'array<double>')[cell.slot]"
        )
        rate_expr = f"try_divide(people, aggregate(mix, 0D, (total, cell) -> total + cell.seed * {factor_expr}))"
        exploded = seed_groups.selectExpr(f"{rate_expr} AS rate", "mix").selectExpr(
            "rate", "inline(mix)"
        )
        weighted_seed_totals = dict(
            exploded.groupBy("slot").agg(null_safe_sum("rate * seed")).collect()
        )
        population = factors * np.array(
            [weighted_seed_totals.get(index, 0.0) for index in range(len(factors))]
        )
        factors = update(factors, population, targets)
    return spark.createDataFrame(
        initial_factors.select(["category", "target"]).append_column(
            "factor", pa.array(factors)
        )
    )
