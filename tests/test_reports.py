"""Tests for audit and summary reports against hand-calculated results."""

import pytest
from tests.support.hamlet import OUTSIDE, START, write_tables
from tests.support.rows import assert_same_rows, table
from zonetally.catalog import discover_jobs
from zonetally.operators import audits, downscaling

EAST = "070010000011001"
WEST = "070010000011002"
LAKE = "070010000021001"


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    """Write a three-block dataset whose population grows by 10% of its 2010 value each year.

    EAST has 100 household residents and 20 in GQ. Three quarters of its units and the GQ are in Ayr, on a bus line,
    and the rest is in Bree. WEST has 60 residents, all in Bree. LAKE has 40 residents, no parcels and lies in Ayr.
    """
    ayr = ("K", "Ayr", None, None, "bus", 1.0)
    bree = ("K", "Bree", None, None, None, 2.0)
    measures = {
        EAST: (120, 100, 20, 40, 36),
        WEST: (60, 60, 0, 20, 20),
        LAKE: (40, 40, 0, 10, 8),
    }
    tables = {
        "block_estimates": [
            (
                block,
                "07",
                "001",
                block[5:11],
                block[11:],
                "K",
                *(value * (1 + n / 10) for n in range(8) for value in values),
            )
            for block, values in measures.items()
        ],
        "parcels": [(1, EAST, *ayr, 1), (2, EAST, *bree, 0), (3, WEST, *bree, 1)],
        "buildings": [(1, 1, 30), (2, 2, 10), (3, 3, 60)],
        "aoi_blocks": [(EAST,)],
        "centroid_lookups": [
            (LAKE, "no_parcel", *ayr),
            *[(WEST, "undeveloped", *bree)] * 2,
        ],
        "gq_picks": [
            (EAST, 1, "K", "Ayr", None, 1, START),
            (EAST, 6, "K", "bus", "1", 1, START),
            (WEST, 6, "K", "bus", "1", 1, START),
        ],
    }
    return write_tables(tables, tmp_path_factory.mktemp("town"))


AYR_TOTALS = (2, 115.0, 20.0, 135.0, 40.0, 35.0)
BREE_TOTALS = (2, 85.0, 0.0, 85.0, 30.0, 29.0)
OVERALL_TOTALS = (3, 200.0, 20.0, 220.0, 70.0, 64.0)
EXPECTED_REPORTS = {
    "zone_population_totals": [
        ("county_zone_city", "K", "bus", "1", *AYR_TOTALS),
        ("county_zone_city", "K", OUTSIDE, "2", *BREE_TOTALS),
        ("county_zone", "K", "bus", None, *AYR_TOTALS),
        ("county_zone", "K", OUTSIDE, None, *BREE_TOTALS),
        ("zone", None, "bus", None, *AYR_TOTALS),
        ("zone", None, OUTSIDE, None, *BREE_TOTALS),
        ("county", "K", None, None, *OVERALL_TOTALS),
        ("region", None, None, None, *OVERALL_TOTALS),
    ],
    "jurisdiction_population_trend": [
        (
            city,
            2010 + n,
            population * (1 + n / 10),
            (10 + n) / (9 + n) if n else None,
            population / 220,
        )
        for city, population in (("Ayr", 135), ("Bree", 85))
        for n in range(8)
    ],
    "forecast_jurisdiction_population": [
        ("Ayr", 8, 229.5, 270.0),
        ("Bree", 8, 144.5, 170.0),
    ],
    "transit_share_by_city": [
        ("1", 135.0, 229.5, 1.0, 1.0),
        ("2", 85.0, 144.5, 0.0, 0.0),
    ],
    "tract_zone_crosswalk": [
        (EAST[:11], "Ayr", 75.0, 75 / 160, 75 / 115),
        (EAST[:11], "Bree", 85.0, 85 / 160, 1.0),
        (LAKE[:11], "Ayr", 40.0, 1.0, 40 / 115),
    ],
    "housing_unit_coverage": [
        ("001", "000001", 2, 60.0, 100, 100 / 60, 0, 1),
        ("001", "000002", 1, 10.0, 0, 0.0, 1, 0),
    ],
    "audit_scope_flags": [
        (EAST, "partly_flagged", 2, 1, 10),
        (WEST, "not_listed", 1, 1, 60),
    ],
    "audit_centroid_lookups": [
        ("no_parcel", LAKE, 1, "ok"),
        ("undeveloped", WEST, 2, "not_needed"),
    ],
    "audit_gq_picks": [(EAST, 1, 1, "ok"), (WEST, 1, 0, "not_needed")],
    # EAST and WEST form a group of 160 people. EAST gets 64 by units, 106.67 by parcels, and half if areas are missing.
    "backtest_allocation_weights": [
        ("001", method, 3, 200.0, 2 * error / 3, (2 / 3) ** 0.5 * error, error / 200)
        for method, error in (("units", 36), ("parcels", 20 / 3), ("area", 20))
    ],
}


@pytest.mark.parametrize("job", EXPECTED_REPORTS)
def test_report_matches_hand_calculated_result(spark, town, job):
    assert_same_rows(discover_jobs()[job](spark, town), EXPECTED_REPORTS[job])


def test_audits_flag_invalid_gq_picks_and_centroid_lookups(spark, hamlet_data):
    expected_picks = [
        ("B02", 1, 1, "ok"),
        ("B12", 1, 0, "unmatched"),
        ("B16", 2, 2, "several"),
    ]
    assert_same_rows(
        discover_jobs()["audit_gq_picks"](spark, hamlet_data), expected_picks
    )
    blocks_by_status = {
        "ok": "B05 B08 B09",
        "null_label": "B06 B10",
        "missing": "B18",
        "no_piece": "B15",
        "not_needed": "B01 B02",
    }
    assert_same_rows(
        discover_jobs()["audit_centroid_lookups"](spark, hamlet_data).select(
            "status", "geoid10"
        ),
        [
            (status, block)
            for status, blocks in blocks_by_status.items()
            for block in blocks.split()
        ],
    )


def test_inconsistent_estimates_are_flagged_by_issue_type(spark):
    schema = "geoid10 string, pop double, hhp double, gq double, hu double, ohu double, est_year int, countyfp10 string"
    rows = [
        ("rounded", 3.001, 2.0, 1.0, 1.0, 1.0),
        ("sum_mismatch", 3.002, 2.0, 1.0, 1.0, 1.0),
        ("null_measure", None, 2.0, 1.0, 1.0, 1.0),
        ("over_occupied", 3.0, 2.0, 1.0, 1.0, 1.5),
        ("dropped_people", 2.0, 2.0, 0.0, 0.0, 0.0),
    ]
    issues = audits.find_estimate_issues(table(spark, schema, rows)).select(
        "geoid10", "issue"
    )
    assert_same_rows(issues, [(row[0], row[0]) for row in rows[1:]])


def test_spelling_variants_map_to_most_frequent_form(spark):
    rows = [
        *[("B1", "Éze")] * 3,
        ("B1", "éze "),
        ("B2", "éze "),
        ("B2", "Éze"),
        ("B2", "Eze"),
        ("B3", None),
    ]
    variants = audits.find_spelling_variants(
        table(spark, "geoid10 string, juris string", rows), ["juris"]
    )
    assert_same_rows(
        variants, [("juris", "éze ", "Éze", 2, 2), ("juris", "Éze", "Éze", 1, 1)]
    )


def test_downscaling_weights_by_units_and_falls_back_to_centroid(spark):
    blocks = table(
        spark,
        "geoid10 string, hhp double, ohu double, hu double",
        [("A", 9.0, None, 6.0), ("B", 4.0, 1.0, 2.0)],
    )
    rows = [
        ("A", 1, 5.0, 5.0, 2),
        ("A", 2, 5.0, 5.0, 1),
        ("A", 3, 7.0, 7.0, 0),
        ("B", 4, 8.0, 8.0, 0),
        ("C", 5, 9.0, 9.0, 1),
    ]
    parcels = table(
        spark,
        "geoid10 string, parcel_id bigint, x double, y double, units bigint",
        rows,
    )
    centroids = table(
        spark, "geoid10 string, x double, y double", [("A", 1.0, 1.0), ("B", 2.0, 3.0)]
    )

    downscaled = downscaling.downscale_to_parcels(blocks, parcels, centroids)

    expected_parcels = [
        ("A", 1, 5.0, 5.0, 2, 2 / 3, 6.0, None, 4.0),
        ("A", 2, 5.0, 5.0, 1, 1 / 3, 3.0, None, 2.0),
    ]
    assert_same_rows(
        downscaled, [*expected_parcels, ("B", None, 2.0, 3.0, 0, 1.0, 4.0, 1.0, 2.0)]
    )
    assert downscaling.unbalanced_blocks(downscaled, blocks).isEmpty()
    assert_same_rows(
        downscaling.unbalanced_blocks(downscaled.filter("units != 1"), blocks).select(
            "geoid10"
        ),
        [("A",)],
    )
