"""Aggregate allocated pieces into summary tables for planners."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.functions.numbers import null_safe_sum, rounded_share
from zonetally.geography import NOT_AVAILABLE
from zonetally.operators.joins import salted_join
from zonetally.runtime import materialize

_POPULATION_EXPR = "(coalesce(hh_alloc, 0) + coalesce(gq_alloc, 0))"

# Length of the state, county and tract prefix of a block GEOID.
_TRACT_DIGITS = 11


def aggregate_at_grains(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate at several named grains in one pass. Keys outside a row's ``grain`` are null.

    Unlike grouping sets, this preserves the input partitioning, so counting distinct blocks needs no extra shuffle.
    """
    keys = list(
        dict.fromkeys(key for grain_keys in grains.values() for key in grain_keys)
    )

    def build_struct(grain: str) -> str:
        key_fields = ", ".join(
            f"{key if key in grains[grain] else 'NULL'} AS {key}" for key in keys
        )
        return f"struct('{grain}' AS grain, {key_fields})"

    exploded = df.selectExpr(
        f"* EXCEPT ({', '.join(keys)})",
        f"inline(array({', '.join(map(build_struct, grains))}))",
    )
    return exploded.groupBy("grain", *keys).agg(*aggregates)


def zone_totals(
    allocation: DataFrame, grains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Sum population, housing units and households at each grain. Housing is allocated by the household ratio."""
    return aggregate_at_grains(
        allocation,
        grains,
        F.expr("count(DISTINCT geoid10) AS n_blocks"),
        null_safe_sum("hh_alloc").alias("hh_pop"),
        null_safe_sum("gq_alloc").alias("gq_pop"),
        (null_safe_sum("hh_alloc") + null_safe_sum("gq_alloc")).alias("total_pop"),
        null_safe_sum("hu * hh_ratio").alias("housing_units"),
        null_safe_sum("ohu * hh_ratio").alias("households"),
    )


def yearly_population(allocation: DataFrame) -> DataFrame:
    """Sum ``population`` by ``zone_key`` and year for a multi-year allocation."""
    return allocation.groupBy("zone_key", "est_year").agg(
        F.expr(f"sum({_POPULATION_EXPR}) AS population")
    )


def with_growth(yearly_totals: DataFrame) -> DataFrame:
    """Add each zone's year-over-year ``growth_factor`` and its ``region_share``."""
    yearly_totals = materialize(yearly_totals)
    # Safe to broadcast: there is one row per year, and the years come from the estimates' column names.
    region_totals = F.broadcast(
        yearly_totals.groupBy("est_year").agg(
            F.expr("sum(population) AS region_population")
        )
    )
    prior_year_window = "PARTITION BY zone_key ORDER BY est_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return yearly_totals.join(region_totals, "est_year").selectExpr(
        *yearly_totals.columns,
        f"try_divide(population, max(population) OVER ({prior_year_window})) AS growth_factor",
        "try_divide(population, region_population) AS region_share",
    )


def linear_trend(
    yearly_totals: DataFrame, years: Mapping[str, int], min_years: int = 3
) -> DataFrame:
    """Fit a least-squares trend per zone and evaluate it at the named ``years``, clamping negative values to 0."""
    slope = "regr_slope(population, est_year)"
    predictions = (
        F.expr(
            f"greatest(avg(population) + {slope} * ({year:d} - avg(est_year)), 0D) AS {name}"
        )
        for name, year in years.items()
    )
    trends = yearly_totals.groupBy("zone_key").agg(
        F.expr("int(count(*)) AS n_years"), *predictions
    )
    return trends.filter(f"n_years >= {min_years:d}")


def served_shares(allocation: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute each secondary zone's population per year and the share that lives in any primary zone."""
    population = {
        year: f"sum(if(est_year = {year:d}, {_POPULATION_EXPR}, 0))" for year in years
    }
    served_population = {
        year: f"sum(if(est_year = {year:d} AND zone_key != '{NOT_AVAILABLE}', {_POPULATION_EXPR}, 0))"
        for year in years
    }
    return allocation.groupBy("zone2_key").agg(
        *(F.expr(f"{population[year]} AS pop_{year}") for year in years),
        *(
            F.expr(
                f"try_divide({served_population[year]}, {population[year]}) AS share_{year}"
            )
            for year in years
        ),
    )


def tract_crosswalk(allocation: DataFrame) -> DataFrame:
    """Compute household population per tract and ``zone_key``, with its share of the tract and of the zone."""
    overlaps = materialize(
        allocation.filter("hh_alloc > 0")
        .groupBy(F.expr(f"left(geoid10, {_TRACT_DIGITS}) AS tract"), "zone_key")
        .agg(F.expr("sum(hh_alloc) AS hh_pop"))
    )
    # A tract overlaps few zones, but one city can contain a large share of all tracts.
    # A window partitioned by zone would be skewed, so use a salted join for the zone totals.
    zone_populations = overlaps.groupBy("zone_key").agg(
        F.expr("sum(hh_pop) AS zone_pop")
    )
    return salted_join(
        overlaps, zone_populations, ["zone_key"], null_safe=True
    ).selectExpr(
        "tract",
        "zone_key",
        "hh_pop",
        "hh_pop / sum(hh_pop) OVER (PARTITION BY tract) AS tract_weight",
        "hh_pop / zone_pop AS zone_weight",
    )


def summarize_transfers(
    allocation: DataFrame, before_column: str, after_column: str
) -> DataFrame:
    """Count the pieces and sum the household population whose label differs between two sets of boundaries."""
    transfers = allocation.filter(f"{before_column} != {after_column}").groupBy(
        before_column, after_column
    )
    return transfers.agg(
        F.expr("count(*) AS n_blocks"), null_safe_sum("hh_alloc").alias("hh_moved")
    )


def location_allocation_totals(allocation: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum a location-based allocation's population per zone, along with the GQ population awaiting a pick."""
    return allocation.groupBy(*by).agg(
        F.expr("count(*) AS n_blocks"),
        null_safe_sum("hh_alloc").alias("hh_pop"),
        null_safe_sum("gq_alloc").alias("gq_pop"),
        null_safe_sum("if(needs_pick, gq, 0)").alias("gq_pending"),
    )


def centroid_method_bias(allocation: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compare household population per zone between location-based allocation and whole-block centroid assignment."""
    keys = ", ".join(labels)
    c_keys = ", ".join(f"c_{label}" for label in labels)
    stacked = allocation.selectExpr(
        f"stack(2, {keys}, hh_alloc, 0D, {c_keys}, 0D, if(piece_no = 1, hhp, 0)) AS ({keys}, by_units, by_centroid)"
    )
    totals = stacked.groupBy(*labels).agg(
        null_safe_sum("by_units").alias("hh_by_units"),
        null_safe_sum("by_centroid").alias("hh_by_centroid"),
    )
    return totals.selectExpr(
        "*", "try_divide(hh_by_centroid, hh_by_units) AS centroid_factor"
    )


def population_within(
    blocks: DataFrame, parcels: DataFrame, centroids: DataFrame, zone_column: str
) -> DataFrame:
    """Sum household population per tract, overall and on parcels with a non-null ``zone_column`` (``hh_near``).

    A block without housing units is fully included or excluded based on its centroid.
    """
    by_block = parcels.filter("geoid10 IS NOT NULL").groupBy("geoid10")
    shares = by_block.agg(
        rounded_share(f"sum(if({zone_column} IS NULL, 0, units))", "sum(units)").alias(
            "share"
        )
    )
    centroid_shares = centroids.filter(f"{zone_column} IS NOT NULL").selectExpr(
        "geoid10", "1D AS centroid_share"
    )
    return (
        blocks.join(shares, "geoid10", "left")
        .join(centroid_shares, "geoid10", "left")
        .groupBy("countyfp10", "tractce10")
        .agg(
            null_safe_sum("hhp").alias("hh_total"),
            null_safe_sum("hhp * coalesce(share, centroid_share)").alias("hh_near"),
        )
    )
