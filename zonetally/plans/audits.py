"""Input data quality checks, to run before an allocation or after receiving review files."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.geography import CENSUS_YEAR, CROSSED_ZONES
from zonetally.operators import audits, validation
from zonetally.operators.allocation import allocate, build_unreviewed_frame
from zonetally.operators.estimates import measure_columns, select_year, unpivot_years
from zonetally.operators.tagging import summarize_zone_overlaps
from zonetally.operators.weights import block_units, parcel_units, with_units
from zonetally.operators.worklists import gq_split_pieces
from zonetally.plans.inputs import load_inputs
from zonetally.runtime import new_temp_path, run_concurrently
from zonetally.sources.projects import get_report_output
from zonetally.sources.tables import SCHEMAS, load_table, load_tables, require_schema

TEXT_LABELS = ("cntyname", "juris", "anxcity", "add_remove", "code")

VALIDATED_TABLES = (
    "buildings",
    "parcels",
    "parcel_points",
    "block_estimates",
    "block_shapes",
    "aoi_blocks",
    "centroid_lookups",
)


def validate_tables(
    tables: Mapping[str, DataFrame], year: int, out_dir: str
) -> DataFrame:
    """Validate the ``VALIDATED_TABLES``, write the failing rows and return failure counts per check.

    A missing column or wrong data type raises ``InputError``; invalid rows are only reported.
    """
    for name in VALIDATED_TABLES:
        require_schema(tables[name], SCHEMAS[name], name)
    measure_schema = ", ".join(f"{column} double" for column in measure_columns(year))
    require_schema(tables["block_estimates"], measure_schema, "block_estimates")

    spark = tables["buildings"].sparkSession
    checks_by_table = _build_checks(tables, year)
    checks = {
        name: check
        for table_checks in checks_by_table.values()
        for name, check in table_checks.items()
    }
    failures_by_check = dict(zip(checks, run_concurrently(spark, checks.values())))
    failures = get_report_output(spark, out_dir, "failing_rows").stage(
        validation.union_failures(failures_by_check)
    )

    def count_rows_per_check(table_name: str) -> DataFrame:
        check_name_expr = f"explode(array({', '.join(map(repr, checks_by_table[table_name]))})) AS check_name"
        return (
            tables[table_name]
            .groupBy()
            .count()
            .selectExpr(check_name_expr, "count AS n_rows")
        )

    row_counts = reduce(DataFrame.union, map(count_rows_per_check, checks_by_table))
    failure_counts = failures.groupBy("check_name").agg(F.expr("sum(n_rows) AS n_bad"))
    return row_counts.join(failure_counts, "check_name", "left").fillna({"n_bad": 0})


def validate_inputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
) -> DataFrame:
    """Check key uniqueness, referential integrity and missing values across the input tables before a run."""
    tables = dict(
        zip(VALIDATED_TABLES, load_tables(spark, data_dir, *VALIDATED_TABLES))
    )
    return validate_tables(tables, year, out_dir or new_temp_path(spark, "validation"))


def audit_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent estimates across all years, including population that an allocation would silently drop."""
    return audits.find_estimate_issues(
        unpivot_years(load_table(spark, data_dir, "block_estimates"))
    )


def audit_centroid_lookups(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Check the centroid lookups for missing blocks, stale rows, null labels and labels that match no piece."""
    frame = build_unreviewed_frame(
        load_inputs(spark, data_dir, lookups=False, picks=False), CROSSED_ZONES, year
    )
    return audits.audit_lookups(
        frame, load_table(spark, data_dir, "centroid_lookups"), CROSSED_ZONES
    )


def audit_gq_picks(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Check that exactly one existing piece was picked in each split block with group quarters."""
    inputs = load_inputs(spark, data_dir)
    worklist = gq_split_pieces(
        allocate(inputs.without_picks(), CROSSED_ZONES, year), CROSSED_ZONES.keys
    )
    return audits.audit_picks(worklist, inputs.reviews.gq_picks, CROSSED_ZONES)


def audit_scope_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks whose parcel flags disagree with the AOI list, which would distort a scoped run's shares."""
    parcels, aoi_blocks, buildings = load_tables(
        spark, data_dir, "parcels", "aoi_blocks", "buildings"
    )
    return audits.audit_scope(with_units(parcels, parcel_units(buildings)), aoi_blocks)


def audit_label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of parcel labels, which create spurious pieces and zones."""
    return audits.find_spelling_variants(
        load_table(spark, data_dir, "parcels"), TEXT_LABELS
    )


def audit_zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones within a layer that contain the same parcels, and sum the housing units affected by each overlap."""
    points, zone_shapes, buildings = load_tables(
        spark, data_dir, "parcel_points", "zone_shapes", "buildings"
    )
    return summarize_zone_overlaps(points, zone_shapes, parcel_units(buildings))


def housing_unit_coverage(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Compare inventoried and estimated housing units per tract, to show where the weights are unreliable."""
    estimates, parcels, buildings = load_tables(
        spark, data_dir, "block_estimates", "parcels", "buildings"
    )
    units = block_units(with_units(parcels, parcel_units(buildings)))
    return audits.inventory_coverage(select_year(estimates, year), units)


def _build_checks(
    tables: Mapping[str, DataFrame], year: int
) -> dict[str, dict[str, Callable[[], DataFrame]]]:
    """Build the checks, keyed by table and check name. Each check is a callable that returns the failing rows."""
    buildings = tables["buildings"]
    parcels = tables["parcels"]
    estimates = tables["block_estimates"]
    any_null_measure = " OR ".join(
        f"{column} IS NULL" for column in measure_columns(year)
    )
    blocks_with_geometry = tables["block_shapes"].filter("rings IS NOT NULL")
    return {
        "buildings": {
            "building_repeated": lambda: validation.find_duplicates(
                buildings, ["building_id"]
            ),
            "building_null_units": lambda: validation.filter_rows(
                buildings, "residential_units IS NULL"
            ),
            "building_no_parcel": lambda: validation.find_orphans(
                buildings, "parcel_id", parcels, tables["parcel_points"]
            ),
        },
        "parcels": {
            "parcel_repeated": lambda: validation.find_duplicates(
                parcels, ["parcel_id"]
            ),
            "parcel_conflict": lambda: validation.find_conflicts(
                parcels, ["parcel_id"]
            ),
            "parcel_no_block": lambda: validation.find_orphans(
                parcels, "geoid10", estimates
            ),
            "parcel_null_county": lambda: validation.filter_rows(
                parcels, "cntyname IS NULL"
            ),
        },
        "aoi_blocks": {
            "aoi_unknown_block": lambda: validation.find_orphans(
                tables["aoi_blocks"], "geoid10", estimates
            )
        },
        "centroid_lookups": {
            "lookup_repeated": lambda: validation.find_duplicates(
                tables["centroid_lookups"], ["geoid10", "worklist"]
            )
        },
        "block_estimates": {
            "estimate_null_measure": lambda: validation.filter_rows(
                estimates, any_null_measure
            ),
            "estimate_no_shape": lambda: validation.find_orphans(
                estimates, "geoid10", blocks_with_geometry
            ),
        },
    }
