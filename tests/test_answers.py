"""Test allocations driven by analyst review answers or by answers derived from geometry."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support.hamlet import BLOCKS, OUTSIDE, box, hamlet, rings, write_tables
from tests.support.plain_files import build_estimates_file
from tests.support.rows import assert_same_rows, table
from zonetally import (
    GEOGRAPHIES,
    InputError,
    Layer,
    Publication,
    Region,
    ReviewedRun,
    Reviews,
    Run,
)
from zonetally.geography import ANNEXATIONS, CROSSED_ZONES
from zonetally.operators.allocation import allocate
from zonetally.operators.labels import filter_lookups
from zonetally.plans.inputs import load_inputs
from zonetally.plans.located import take_located_picks
from zonetally.plans.updates import allocate_current_inputs
from zonetally.plans.worklists import answer_centroid_worklists
from zonetally.sources.tables import SCHEMAS

SHEET_SCHEMA = (
    "geoid10 string, bcounty string, bsecfield string, bsecfield2 string, gqyes int"
)


def get_reported_block_ids(publication, report_name):
    return sorted(
        row.geoid10 for row in publication.report(report_name).read().collect()
    )


@pytest.mark.parametrize(
    ("mode", "town", "country"),
    [(1, ("Ayr",), ("Rural K",)), (6, ("bus", "7"), (OUTSIDE, "9001"))],
)
def test_resolves_both_centroid_worklists_from_geometry(
    spark, tmp_path, mode, town, country
):
    # Four blocks in a row. The Ayr and bus zones extend past the centroid of B2. No parcel has housing units.
    blocks = ["B1", "B2", "B3", "B4"]
    urban = ("K", "Ayr", None, None, "bus", 7.0)
    rural = ("K", "Rural K", None, None, None, 9001.0)
    zones = [("county", "K", 400), ("city", "Ayr", 170), ("transit", "bus", 170)]
    tables = {
        "block_estimates": [
            (block, "07", "001", "01", block, "K", 10.0, 10.0, 0.0, 4.0, 4.0)
            for block in blocks
        ],
        "block_shapes": [
            (block, rings(box(100 * n, 0, 100 * n + 100, 100)))
            for n, block in enumerate(blocks)
        ],
        "zone_shapes": [
            (n, *names, rings(box(0, 0, east, 100)))
            for n, (*names, east) in enumerate(zones)
        ],
        "parcels": [
            (1, "B2", *urban),
            (2, "B2", *rural),
            (3, "B3", *urban),
            (4, "B3", *rural),
        ],
    }
    data_dir = write_tables(tables, tmp_path)
    geography = GEOGRAPHIES[mode]

    answers = answer_centroid_worklists(spark, data_dir, geography=geography)
    reviews = Reviews(
        filter_lookups(answers, "no_parcel"), filter_lookups(answers, "undeveloped")
    )
    allocation = allocate(
        replace(load_inputs(spark, data_dir), reviews=reviews), geography, 2010
    )

    selected = [
        ("B1", *town, 1.0),
        ("B2", *town, 1.0),
        ("B3", *country, 1.0),
        ("B4", *country, 1.0),
    ]
    # In mode 6 the rural piece of B2 inherits its missing buffer label, but its city number still does not match.
    unselected = [("B2", *town[:-1], country[-1], 0.0), ("B3", *town, 0.0)]
    assert_same_rows(
        allocation.select("geoid10", *geography.keys[1:], "hh_ratio"),
        selected + unselected,
    )
    with pytest.raises(InputError, match="anxcity"):
        answer_centroid_worklists(spark, data_dir, geography=ANNEXATIONS)


def test_resubmitted_correction_creates_only_one_new_version(
    spark, hamlet_data, out_dir
):
    def open_run():
        return ReviewedRun(spark, Run("stations", CROSSED_ZONES, 2010), out_dir)

    open_run().sit_through(load_inputs(spark, hamlet_data))
    assert get_reported_block_ids(open_run().publication, "gq_mismatches") == [
        "B12",
        "B16",
    ]

    corrections = table(
        spark, SHEET_SCHEMA, [("B12", "K", "B", "1", 1), ("B16", "K", "", "1", 1)]
    )
    for _ in range(2):
        open_run().take_answer(corrections)
    assert get_reported_block_ids(open_run().publication, "gq_mismatches") == []
    history = (
        open_run()
        .history()
        .filter("geoid10 IN ('B02', 'B12', 'B16')")
        .groupBy("version_no", "geoid10")
    )
    v1_gq = {"B02": 30.0, "B12": 0.0, "B16": 6.0}
    v2_gq = {"B02": 30.0, "B12": 25.0, "B16": 3.0}
    assert_same_rows(
        history.sum("gq_alloc"),
        [*((1, *gq) for gq in v1_gq.items()), *((2, *gq) for gq in v2_gq.items())],
    )


def test_completed_worklist_resolves_gq_mismatches_in_geometry_run(
    spark, hamlet_data, out_dir
):
    layers = {"county": Layer("county"), "city": Layer("city")}
    publication = Publication(spark, out_dir, "cities", 2010)
    with pytest.raises(InputError):
        take_located_picks(publication, list(layers), table(spark, SHEET_SCHEMA, []))
    region = Region.load(spark, hamlet_data, 2010)
    region.zone_shapes = table(
        spark,
        SCHEMAS["zone_shapes"],
        [(1, "city", "Ayr", rings(box(110, 0, 510, 200)))],
    )
    before = region.publish("cities", layers, out_dir)
    assert get_reported_block_ids(publication, "gq_mismatches") == ["B02", "B12"]

    picks = (
        publication.worklist("located", "gq_split")
        .read()
        .withColumn("gqyes", F.expr("int(city = 'Ayr')"))
    )
    unmatched_pick = picks.filter("geoid10 = 'B02' AND gqyes = 1").withColumn(
        "city", F.lit("Air")
    )
    after = take_located_picks(publication, list(layers), picks.union(unmatched_pick))

    assert get_reported_block_ids(publication, "gq_mismatches") == []
    assert get_reported_block_ids(publication, "unmatched_picks") == ["B02"]
    settled = after.filter("gq_status = 'settled' AND gq_ratio = 1").select(
        "geoid10", "city", "gq_alloc"
    )
    assert_same_rows(settled, [("B02", "Ayr", 30.0), ("B12", "Ayr", 25.0)])
    assert_same_rows(
        *(df.select("geoid10", "city", "hh_alloc") for df in (after, before))
    )


def test_allocate_current_inputs_uses_latest_complete_year(spark, tmp_path, out_dir):
    tables = hamlet()
    complete = build_estimates_file(
        [2019], [[block, 3, 3, 0, 1, 1] for block in BLOCKS]
    )
    partial = build_estimates_file([2020], [["B01", 9, 9, 0, 1, 1]])
    tables["deliveries"] += [
        (n, "estimates", "e.csv", "utf-8", datetime(2021, 1, 1), f)
        for n, f in enumerate([complete, partial], 50)
    ]
    published = allocate_current_inputs(
        spark, write_tables(tables, tmp_path / "data"), out_dir
    )
    assert_same_rows(
        published.select("geoid10", "hhp").distinct(),
        [(block, 3.0) for block in BLOCKS],
    )
    assert Publication(spark, out_dir, "jurisdictions", 2019).allocation.exists()
