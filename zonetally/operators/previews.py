"""Fast approximations with known error, for sizing a run or evaluating draft boundaries."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.operators.grid import Grid
from zonetally.operators.summaries import aggregate_at_grains
from zonetally.operators.tagging import zone_polygons

# 2**14 HyperLogLog registers give a standard error of 0.8%; low cardinalities are nearly exact.
_SKETCH_BITS = 14

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2_000


def approx_parcel_counts(
    parcels: DataFrame, grains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute row counts and approximate distinct block and parcel counts at several grains.

    HyperLogLog sketches are built once at the finest grain and merged for the subtotals.
    """
    keys = dict.fromkeys(key for grain_keys in grains.values() for key in grain_keys)
    sketches = parcels.groupBy(*keys).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"hll_sketch_agg(geoid10, {_SKETCH_BITS}) AS blocks"),
        F.expr(f"hll_sketch_agg(parcel_id, {_SKETCH_BITS}) AS parcels"),
    )
    return aggregate_at_grains(
        sketches,
        grains,
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("hll_sketch_estimate(hll_union_agg(blocks)) AS approx_blocks"),
        F.expr("hll_sketch_estimate(hll_union_agg(parcels)) AS approx_parcels"),
    )


def density_quantiles(
    blocks: DataFrame, units: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of household population per inventoried housing unit (``block_units``) by county."""
    densities = blocks.filter("hhp IS NOT NULL").join(
        units.filter("block_units > 0"), "geoid10"
    )
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    county_quantiles = densities.groupBy("countyfp10").agg(
        F.expr("count(*) AS n_blocks"),
        F.expr(
            f"percentile_approx(hhp / block_units, array({fractions}), {_QUANTILE_ACCURACY}) AS quantiles"
        ),
    )
    columns = (
        f"quantiles[{index}] AS p{percentile:02d}"
        for index, percentile in enumerate(percentiles)
    )
    return county_quantiles.selectExpr("countyfp10", "n_blocks", *columns)


def approx_units_by_zone(
    points: DataFrame, zone_shapes: DataFrame, tolerance: float
) -> DataFrame:
    """Estimate ``approx_units`` per zone. Points within ``tolerance`` of a boundary may count on either side.

    ``points`` must have a ``units`` column. Points are snapped to a grid, moving less than ``tolerance``, and
    pre-aggregated, so the cost of the spatial join scales with the populated area rather than the parcel count.
    """
    spacing = f"{0.99 * math.sqrt(2) * tolerance!r}D"
    snapped_points = (
        points.filter("units > 0 AND x IS NOT NULL AND y IS NOT NULL")
        .groupBy(
            *(
                F.expr(f"rint({axis} / {spacing}) * {spacing} AS {axis}")
                for axis in "xy"
            )
        )
        .agg(F.expr("double(sum(units)) AS units"))
    )
    zones = zone_polygons(zone_shapes)
    grid = Grid.fitted_to(zones)
    matches = grid.locate(
        snapped_points, grid.patches(zones), crowds_like=points
    ).distinct()
    all_zone_units = matches.select("layer", "zone_label", "units").union(
        zones.selectExpr("layer", "zone_label", "0D")
    )
    return all_zone_units.groupBy("layer", "zone_label").agg(
        F.expr("sum(units) AS approx_units")
    )
