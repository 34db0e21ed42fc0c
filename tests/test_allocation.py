"""Tests for the allocation rules against hand-calculated results for the hamlet dataset."""

from dataclasses import replace

import pytest

from tests.support.hamlet import SPECIAL_CHARS_LABEL, OUTSIDE, labels
from tests.support.rows import assert_same_rows, table
from zonetally import (
    GEOGRAPHIES,
    InputError,
    Reviews,
    allocate,
    load_inputs,
    published_columns,
)
from zonetally.geography import CROSSED_ZONES, JURISDICTIONS, PARTIAL_AOI
from zonetally.operators import reconciliation
from zonetally.operators.allocation import allocate_by_shares, compute_block_shares
from zonetally.operators.estimates import estimate_years, select_year, unpivot_years
from zonetally.operators.worklists import gq_split_pieces
from zonetally.sources.tables import SCHEMAS

# Block, zone key, household ratio and GQ ratio.
COMMON_RATIOS = [
    ("B01", "A", 1.0, 0.0),
    *[("B02", "A", 0.75, 0.0), ("B02", "B", 0.25, 1.0)],
    *[("B03", zone, 0.333, 0.0) for zone in "ABC"],
    *[("B04", "A", 0.062, 0.0), ("B04", "B", 0.938, 0.0)],
    ("B05", "A", 1.0, 1.0),
    ("B07", "A", 1.0, 1.0),
    *[("B08", "A", 0.0, 0.0), ("B08", "B", 1.0, 0.0)],
    ("B09", "A", 1.0, 0.0),
    *[("B11", "A", 0.0, 0.0), ("B11", "B", 1.0, 0.0)],
    *[("B12", "A", 0.5, 0.0), ("B12", "B", 0.5, 0.0)],
    ("B14", "A", 0.75, 0.0),
    *[("B15", "A", 0.0, 0.0), ("B15", "B", 0.0, 0.0)],
    *[("B16", SPECIAL_CHARS_LABEL, 0.488, 1.0), ("B16", "", 0.012, 1.0)],
    *[("B17", "A", 0.25, 0.0), ("B17", "a", 0.75, 0.0)],
]


def expected_ratios(mode):
    outside = None if mode == 1 else OUTSIDE
    rows = [
        *COMMON_RATIOS,
        ("B06", outside, 0.0, 1.0),
        ("B14", outside, 0.25, 0.0),
        ("B18", outside, 0.0, 0.0),
    ]
    if mode in (4, 6):
        rows += [
            ("B09", "A", 1.0, 0.0),
            ("B10", "A", None, 0.0),
            ("B10", outside, None, 0.0),
        ]
    else:
        rows += [
            ("B09", outside, None, 0.0),
            ("B10", "A", 0.0, 0.0),
            ("B10", outside, 0.0, 0.0),
        ]
    if mode == 1:
        return [*rows, ("B16", None, 0.012, 0.0), ("B16", OUTSIDE, 0.488, 0.0)]
    return [*rows, ("B16", OUTSIDE, 0.5, 0.0), ("B16", OUTSIDE, 0.5, 0.0)]


@pytest.fixture(scope="module")
def inputs(spark, hamlet_data):
    return load_inputs(spark, hamlet_data, aoi=True)


@pytest.fixture(scope="module")
def crossed(inputs):
    return allocate(inputs, CROSSED_ZONES, 2010).checkpoint()


def ratios(allocation, *blocks):
    filtered = (
        allocation.filter(allocation.geoid10.isin(*blocks)) if blocks else allocation
    )
    return filtered.select("geoid10", "zone_key", "hh_ratio", "gq_ratio")


@pytest.mark.parametrize("mode", GEOGRAPHIES)
def test_each_mode_returns_expected_ratios(inputs, mode):
    assert_same_rows(
        ratios(allocate(inputs, GEOGRAPHIES[mode], 2010)), expected_ratios(mode)
    )


@pytest.mark.parametrize(
    ("mode", "in_other_county", "outside"), [(2, 1.0, None), (5, 0.0, 1.0)]
)
def test_only_partial_zones_match_on_county_and_outside_label(
    spark, inputs, mode, in_other_county, outside
):
    rows = [
        ("B08", "undeveloped", *labels("B", county="P")),
        ("B10", "undeveloped", *labels(OUTSIDE)),
    ]
    reviews = Reviews(
        undeveloped_lookup=table(spark, SCHEMAS["centroid_lookups"], rows)
    )
    assert_same_rows(
        ratios(
            allocate(replace(inputs, reviews=reviews), GEOGRAPHIES[mode], 2010),
            "B08",
            "B10",
        ),
        [
            *[("B08", "A", 0.0, 0.0), ("B08", "B", in_other_county, 0.0)],
            *[("B10", "A", 0.0, 0.0), ("B10", OUTSIDE, outside, 0.0)],
        ],
    )


def test_centroid_with_null_zone_supplies_city_but_not_county(crossed):
    assert_same_rows(
        crossed.filter("geoid10 = 'B06'").select(CROSSED_ZONES.keys),
        [(OUTSIDE, OUTSIDE, "1")],
    )


def test_null_ratios_are_filled_with_zero_when_enabled(inputs):
    allocation = allocate(inputs, replace(CROSSED_ZONES, null_ratio_to_zero=True), 2010)
    assert_same_rows(
        ratios(allocation, "B10"), [("B10", "A", 0.0, 0.0), ("B10", OUTSIDE, 0.0, 0.0)]
    )


def test_conflicting_lookups_do_not_duplicate_population(spark, inputs):
    rows = [("B05", "no_parcel", *labels(zone)) for zone in ("A", "B", None)]
    lookup = table(spark, SCHEMAS["centroid_lookups"], rows)
    allocation = allocate(
        replace(inputs, reviews=Reviews(no_parcel_lookup=lookup)), JURISDICTIONS, 2010
    )
    assert_same_rows(ratios(allocation, "B05"), [("B05", "B", 1.0, 1.0)])


def test_completed_worklist_can_be_used_as_gq_picks(inputs, crossed):
    picks = gq_split_pieces(crossed, CROSSED_ZONES.keys).selectExpr(
        "* EXCEPT (gqyes)", "int(zone_key = 'A') AS gqyes"
    )
    allocation = allocate(
        replace(inputs, reviews=Reviews(gq_picks=picks)), CROSSED_ZONES, 2010
    )
    assert_same_rows(
        ratios(allocation, "B12"), [("B12", "A", 0.5, 1.0), ("B12", "B", 0.5, 0.0)]
    )


def test_aoi_block_without_in_scope_parcels_uses_no_parcel_lookup(spark, inputs):
    scoped = replace(
        inputs,
        parcels=inputs.parcels.selectExpr(
            "* EXCEPT (in_scope)", "if(geoid10 = 'B01', NULL, 1) AS in_scope"
        ),
        aoi_blocks=table(spark, "geoid10 string", [("B01",), ("B01",), ("B07",)]),
    )
    assert_same_rows(
        ratios(allocate(scoped, PARTIAL_AOI, 2010)),
        [("B01", "C", 1.0, 0.0), ("B07", "A", 1.0, 1.0)],
    )


def test_label_columns_support_custom_names_and_numeric_types(inputs):
    parcels = inputs.parcels.selectExpr(
        "*", "if(juris = 'A', 7D, 530330001001000D) AS `ward no.`"
    )
    geography = JURISDICTIONS.with_columns(zone="ward no.")
    allocation = allocate(
        replace(inputs, parcels=parcels, reviews=Reviews()), geography, 2010
    )
    assert_same_rows(
        ratios(allocation, "B02"),
        [("B02", "7", 0.75, 0.0), ("B02", "530330001001000", 0.25, 0.0)],
    )


def test_long_format_estimates_and_precomputed_shares_give_same_allocation(
    inputs, crossed
):
    columns = published_columns(CROSSED_ZONES)
    from_long = allocate(
        replace(inputs, estimates=unpivot_years(inputs.estimates)), CROSSED_ZONES, 2010
    )
    shares = compute_block_shares(inputs, CROSSED_ZONES)
    from_shares = allocate_by_shares(
        select_year(inputs.estimates, 2010), shares, CROSSED_ZONES
    )
    assert_same_rows(from_long.select(columns), crossed.select(columns))
    assert_same_rows(from_shares.select(columns), crossed.select(columns))


def test_reconciliation_reports_all_mismatches_and_unresolved_pieces(crossed):
    assert_same_rows(
        reconciliation.household_mismatches(crossed).select("geoid10", "allocated"),
        [
            ("B03", 99.9),
            ("B06", 0.0),
            ("B09", 20.0),
            ("B15", 0.0),
            ("B16", 120.00006),
            ("B18", 0.0),
        ],
    )
    assert_same_rows(
        reconciliation.gq_mismatches(crossed),
        [("B12", 0.0, 25.0, 0), ("B16", 6.0, 3.0, 2)],
    )
    unresolved = reconciliation.find_unresolved_pieces(crossed, ["zone_key"]).select(
        "geoid10", "zone_key", "filled_ratio"
    )
    assert_same_rows(unresolved, [("B10", "A", 0.0), ("B10", OUTSIDE, 0.0)])


def test_normalized_ratios_sum_to_one_per_block(crossed):
    normalized = reconciliation.normalize_ratios(
        crossed, CROSSED_ZONES.keys
    ).checkpoint()
    assert {
        total for _, total in normalized.groupBy("geoid10").sum("thousandths").collect()
    } == {1000}
    thirds = normalized.filter("geoid10 = 'B03'").select("zone_key", "thousandths")
    assert_same_rows(thirds, [("A", 334), ("B", 333), ("C", 333)])


def test_ratio_closure_bounds_are_inclusive(spark):
    pieces = {
        "low": [0.33] * 3,
        "high": [0.101] * 10,
        "short": [0.989],
        "over": [0.511, 0.5],
        "open": [1.0, None],
    }
    rows = [
        (block, ratio, 0.0, 0.0)
        for block, block_ratios in pieces.items()
        for ratio in block_ratios
    ]
    allocation = table(
        spark, "geoid10 string, hh_ratio double, gq_ratio double, gq double", rows
    )
    assert dict(
        reconciliation.check_ratio_closure(allocation)
        .select("geoid10", "hh_status")
        .collect()
    ) == {
        "low": "ok",
        "high": "ok",
        "short": "short",
        "over": "over",
        "open": "unknown",
    }


def test_unpivot_rejects_year_with_missing_measure(inputs):
    assert estimate_years(inputs.estimates) == list(range(2010, 2018))
    with pytest.raises(InputError, match="ohu2013"):
        unpivot_years(inputs.estimates.drop("ohu2013"))
