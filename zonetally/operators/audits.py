"""Data quality checks on individual inputs and analyst reviews, covering defects that would distort the results."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.geography import Geography
from zonetally.operators.estimates import IS_POPULATED
from zonetally.operators.joins import join_on
from zonetally.operators.labels import accepted_picks, cast_label_columns
from zonetally.operators.worklists import pieces_needing_lookup
from zonetally.sources.tables import MEASURES

# Maximum combined rounding error of three measures, each rounded to three decimals.
_SUM_TOLERANCE = 0.0015

_ESTIMATE_ISSUES = {
    "null_measure": " OR ".join(f"{measure} IS NULL" for measure in MEASURES),
    "sum_mismatch": f"abs(pop - (hhp + gq)) > {_SUM_TOLERANCE}D",
    "over_occupied": "ohu > hu",
    "dropped_people": f"hhp > 0 AND {IS_POPULATED} IS NOT TRUE",
}


def find_estimate_issues(estimates: DataFrame) -> DataFrame:
    """Validate long-format estimates, returning one row per block, year and ``issue``."""
    issue_exprs = ", ".join(
        f"if({condition}, '{issue}', NULL)"
        for issue, condition in _ESTIMATE_ISSUES.items()
    )
    issues = estimates.selectExpr(
        "geoid10", "est_year", f"explode(array({issue_exprs})) AS issue", "countyfp10"
    )
    return issues.where("issue IS NOT NULL")


def audit_lookups(
    frame: DataFrame, centroid_lookups: DataFrame, geography: Geography
) -> DataFrame:
    """Return the ``status`` of every block that needs or has a centroid lookup.

    ``frame`` must have the original parcel labels, with no lookups applied.
    """
    labels = geography.labels
    pending_pieces = pieces_needing_lookup(frame).selectExpr(
        "worklist", "geoid10", *labels, "true AS due"
    )
    centroid = F.struct(
        *cast_label_columns(
            centroid_lookups, geography.label_sources, "the centroid lookups"
        )
    )
    lookups = centroid_lookups.groupBy("worklist", "geoid10").agg(
        F.expr("count(*) AS n_rows"), F.max(centroid).alias("centroid")
    )
    has_null_label = " OR ".join(f"centroid.{label} IS NULL" for label in labels)
    matches_centroid = " AND ".join(
        f"({label} IS NULL OR {label} = centroid.{label})" for label in labels
    )
    status = f"""CASE WHEN max(n_rows) IS NULL THEN 'missing'
        WHEN max(due) IS NULL THEN 'not_needed'
        WHEN bool_or({has_null_label}) THEN 'null_label'
        WHEN NOT bool_or({matches_centroid}) THEN 'no_piece'
        ELSE 'ok' END"""
    return (
        pending_pieces.join(lookups, ["worklist", "geoid10"], "full")
        .groupBy("worklist", "geoid10")
        .agg(
            F.expr("coalesce(max(n_rows), 0) AS n_rows"), F.expr(f"{status} AS status")
        )
    )


def audit_picks(
    worklist: DataFrame, picks: DataFrame, geography: Geography
) -> DataFrame:
    """Return the ``status`` of every block that is on the GQ worklist or has a pick."""
    keys = ["geoid10", *geography.keys]
    combined = worklist.selectExpr(*keys, "true AS listed", "false AS picked").union(
        accepted_picks(picks, geography).selectExpr(*keys, "false", "true")
    )
    pieces = combined.groupBy(*keys).agg(
        F.expr("bool_or(listed) AS listed"), F.expr("bool_or(picked) AS picked")
    )
    blocks = pieces.groupBy("geoid10").agg(
        F.expr("bool_or(listed) AS listed"),
        F.expr("count_if(picked) AS n_picks"),
        F.expr("count_if(picked AND listed) AS n_matched"),
    )
    status = """CASE WHEN NOT listed THEN 'not_needed' WHEN n_picks = 0 THEN 'missing'
        WHEN n_matched = 0 THEN 'unmatched' WHEN n_matched > 1 THEN 'several' ELSE 'ok' END"""
    return blocks.selectExpr("geoid10", "n_picks", "n_matched", f"{status} AS status")


def audit_scope(parcels: DataFrame, aoi_blocks: DataFrame) -> DataFrame:
    """Find blocks whose parcel ``in_scope`` flags disagree with the AOI list. ``parcels`` must include ``units``."""
    blocks = (
        parcels.where("geoid10 IS NOT NULL")
        .groupBy("geoid10")
        .agg(
            F.expr("count(*) AS n_parcels"),
            F.expr("sum(units) AS units"),
            F.expr("count_if(in_scope = 1) AS n_flagged"),
            F.expr("sum(if(in_scope = 1, units, 0)) AS flagged_units"),
        )
    )
    listed_blocks = (
        aoi_blocks.select("geoid10").distinct().selectExpr("*", "true AS listed")
    )
    findings = join_on(blocks, listed_blocks, ["geoid10"], "left").selectExpr(
        "geoid10",
        "if(listed, if(n_flagged = 0, 'unflagged', 'partly_flagged'), 'not_listed') AS issue",
        "n_parcels",
        "if(listed, n_parcels - n_flagged, n_flagged) AS n_wrong",
        "if(listed, units - flagged_units, flagged_units) AS wrong_units",
    )
    return findings.where("n_wrong > 0")


def find_spelling_variants(
    parcels: DataFrame, label_columns: Sequence[str]
) -> DataFrame:
    """Find labels that differ from the most frequent spelling (``usual``) only in case, space padding or Unicode form.

    Spark has no built-in Unicode normalisation, so a pandas UDF applies it once per distinct spelling.
    """

    @F.pandas_udf("string")
    def normalize_nfc(spellings: pd.Series) -> pd.Series:
        return spellings.str.normalize("NFC")

    block_counts = parcels.groupBy("geoid10", *label_columns).count()
    spellings = (
        block_counts.unpivot(
            ["geoid10", "count"], list(label_columns), "label_column", "spelling"
        )
        .where("spelling IS NOT NULL")
        .groupBy("label_column", "spelling")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("count(DISTINCT geoid10) AS n_blocks"),
        )
        .withColumn("plain", F.lower(F.trim(normalize_nfc("spelling"))))
    )
    mode_expr = "first(spelling) OVER (PARTITION BY label_column, plain ORDER BY n_rows DESC, spelling) AS usual"
    return spellings.selectExpr(
        "label_column", "spelling", mode_expr, "n_rows", "n_blocks"
    ).where("spelling != usual")


def inventory_coverage(blocks: DataFrame, units: DataFrame) -> DataFrame:
    """Compare inventoried and estimated housing units per tract, counting blocks that differ by over a factor of 2."""
    blocks_with_housing = (
        blocks.where("hu > 0").join(units, "geoid10", "left").fillna({"block_units": 0})
    )
    return blocks_with_housing.groupBy("countyfp10", "tractce10").agg(
        F.expr("count(*) AS n_blocks"),
        F.expr("sum(hu) AS hu_estimate"),
        F.expr("sum(block_units) AS parcel_units"),
        F.expr("sum(block_units) / sum(hu) AS coverage"),
        F.expr("count_if(block_units < hu / 2) AS n_low"),
        F.expr("count_if(block_units > hu * 2) AS n_high"),
    )
