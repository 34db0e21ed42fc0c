"""Tests for job outputs and for job behaviour on failure, rerun and resume."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.support.rows import assert_same_rows
from zonetally import (
    InputError,
    ReviewedRun,
    Run,
    Stop,
    allocate,
    load_inputs,
    published_columns,
    run_allocation,
)
from zonetally.geography import ANNEXATIONS, CROSSED_ZONES, JURISDICTIONS
from zonetally.operators.estimates import unpivot_years
from zonetally.operators.merges import apply_inventory_changes, last_changes
from zonetally.plans import audits, located, runs, updates
from zonetally.plans.inputs import load_delivered_files
from zonetally.plans.maintained import BuildingInventory, EstimateTable, ParcelTable
from zonetally.sources.outputs import Output
from zonetally.sources.projects import Publication, get_project_dir, get_report_output
from zonetally.sources.tables import load_table, load_tables

RUN = Run("station areas", CROSSED_ZONES, 2010)


@pytest.fixture(scope="module")
def inputs(spark, hamlet_data):
    return load_inputs(spark, hamlet_data)


def values(output, column="geoid10"):
    return sorted({row[column] for row in output.read().collect()})


def test_run_writes_worklists_and_reports(spark, inputs, out_dir):
    run_allocation(inputs, RUN, out_dir)
    publication = Publication(spark, out_dir, RUN.project, RUN.year)
    assert values(publication.worklist("crossed_zones", "no_parcel")) == [
        "B05",
        "B06",
        "B18",
    ]
    assert values(publication.worklist("crossed_zones", "undeveloped_split")) == [
        "B08",
        "B09",
        "B10",
        "B15",
    ]
    assert values(publication.worklist("crossed_zones", "gq_split")) == [
        "B02",
        "B12",
        "B16",
    ]
    assert values(publication.report("household_mismatches")) == [
        "B03",
        "B06",
        "B09",
        "B15",
        "B16",
        "B18",
    ]
    assert values(publication.report("gq_mismatches")) == ["B12", "B16"]
    assert values(publication.report("null_ratios")) == ["B10"]
    totals_df = (
        publication.report("county_totals")
        .read()
        .select("county", "gq_known", "gq_control")
    )
    assert_same_rows(totals_df, [("K", 47.0, 74.0), ("Not Available", 5.0, None)])
    assert values(publication.allocation, "project") == ["station areas"]


def test_run_with_missing_input_fails_before_writing(inputs, out_dir):
    with pytest.raises(InputError, match="hhp2050"):
        run_allocation(inputs, replace(RUN, year=2050), out_dir)
    with pytest.raises(InputError, match="cityid"):
        run_allocation(
            replace(inputs, parcels=inputs.parcels.drop("cityid")), RUN, out_dir
        )
    with pytest.raises(InputError, match="AOI blocks"):
        run_allocation(inputs, replace(RUN, geography=ANNEXATIONS), out_dir)
    assert not Path(out_dir).exists()


def test_rejects_long_format_estimates_with_invalid_year_or_undated_duplicates(inputs):
    yearly_df = unpivot_years(inputs.estimates)
    with pytest.raises(InputError, match="201, which is not a four-digit year"):
        unpivot_years(yearly_df.replace(2011, 201, "est_year"))
    with pytest.raises(InputError, match="several rows for one block in 2010"):
        allocate(
            replace(
                inputs, estimates=yearly_df.union(yearly_df.filter("geoid10 = 'B01'"))
            ),
            JURISDICTIONS,
            2010,
        )


def test_reviewed_run_resumes_and_publishes_only_after_final_review(
    spark, inputs, out_dir
):
    def open_run():
        return ReviewedRun(spark, RUN, out_dir)

    def simulate_failure(*args):
        raise OSError("power cut")

    reviews = inputs.reviews
    assert open_run().take_gq_picks(reviews.gq_picks) is Stop.NOT_STARTED
    assert open_run().start(inputs) is Stop.NO_PARCEL
    assert open_run().start(None) is Stop.NO_PARCEL
    assert open_run().take_no_parcel_lookup(None) is Stop.NO_PARCEL

    stale_df = spark.range(1)
    open_run().handout(Stop.UNDEVELOPED_SPLIT).write(stale_df)
    interrupted_run = open_run()
    interrupted_run.handout = simulate_failure
    with pytest.raises(OSError, match="power cut"):
        interrupted_run.take_no_parcel_lookup(reviews.no_parcel_lookup)
    assert open_run().stop() is Stop.NO_PARCEL
    for _ in range(2):
        assert (
            open_run().take_no_parcel_lookup(reviews.no_parcel_lookup)
            is Stop.UNDEVELOPED_SPLIT
        )
    assert values(open_run().publication.report("no_parcel_lookup_null_labels")) == [
        "B06"
    ]

    assert (
        open_run().take_undeveloped_lookup(reviews.undeveloped_lookup) is Stop.GQ_SPLIT
    )
    assert not open_run().publication.allocation.exists()
    assert open_run().take_gq_picks(reviews.gq_picks) is Stop.PUBLISHED
    assert_same_rows(
        open_run().result(),
        allocate(inputs, CROSSED_ZONES, 2010).select(published_columns(CROSSED_ZONES)),
    )


def test_backfill_skips_published_years_and_reruns_incomplete_years(
    spark, inputs, out_dir
):
    run_allocation(inputs, RUN, out_dir)
    complete, incomplete = (
        Publication(spark, out_dir, RUN.project, year) for year in (2010, 2011)
    )
    version = complete.allocation.current_version()
    Path(incomplete.allocation.folder, "v000001-broken").mkdir(parents=True)

    published_df = runs.backfill(inputs, RUN.project, CROSSED_ZONES, out_dir)
    assert complete.allocation.current_version() == version
    assert dict(published_df.groupBy("est_year").count().collect()) == dict.fromkeys(
        range(2010, 2018), 32
    )
    report = get_report_output(
        spark, get_project_dir(out_dir, RUN.project), "county_totals"
    )
    assert values(report, "est_year") == list(range(2010, 2018))


def test_republish_replaces_one_year_and_exports_both_years(
    spark, hamlet_data, out_dir
):
    published_df = runs.republish_one_year(spark, hamlet_data, out_dir)
    earlier, later = (
        Publication(spark, out_dir, "city_limits", year) for year in (2016, 2017)
    )
    assert [
        len(list(Path(publication.allocation.folder).iterdir()))
        for publication in (earlier, later)
    ] == [1, 2]
    assert_same_rows(
        earlier.export.read(published_df.schema).union(
            later.export.read(published_df.schema)
        ),
        published_df,
    )


def test_incremental_reallocation_matches_full_recompute(
    spark, hamlet_data, inputs, out_dir
):
    assert updates.reallocate_changed_blocks(spark, hamlet_data, out_dir).count() > 0
    buildings_df = apply_inventory_changes(
        inputs.buildings,
        last_changes(load_table(spark, hamlet_data, "building_changes")),
    )
    expected_df = allocate(replace(inputs, buildings=buildings_df), JURISDICTIONS, 2010)
    published_df = Publication(
        spark, out_dir, JURISDICTIONS.name, 2010
    ).allocation.read()
    assert_same_rows(
        *(
            df.select(published_columns(JURISDICTIONS))
            for df in (published_df, expected_df)
        )
    )


@pytest.mark.parametrize(
    ("kept", "base", "kind", "in_order"),
    [
        (BuildingInventory, "buildings", None, updates.merge_building_changes),
        (ParcelTable, "parcels", "parcels", updates.upsert_parcel_deliveries),
        (
            EstimateTable,
            "block_estimates",
            "estimates",
            updates.merge_estimate_revisions,
        ),
    ],
)
def test_merge_is_idempotent_and_order_independent(
    spark, small_data, out_dir, kept, base, kind, in_order
):
    updates_df = (
        load_delivered_files(spark, small_data, kind)
        if kind
        else load_table(spark, small_data, "building_changes")
    )
    kept(spark, out_dir).stage(load_table(spark, small_data, base))
    for batch_df in (updates_df.filter("received_at >= '2016-06-01'"), updates_df):
        kept(spark, out_dir).merge(batch_df)
    assert_same_rows(
        kept(spark, out_dir).read().drop("other_fields"), in_order(spark, small_data)
    )


def test_applied_parcel_files_are_recorded_and_skipped(spark, hamlet_data, out_dir):
    parcel_table = ParcelTable(spark, out_dir)
    files_df = load_delivered_files(spark, hamlet_data, "parcels")
    parcel_table.merge(files_df)
    parcel_table.merge(
        files_df.selectExpr("* EXCEPT (file_name)", "'sent again' AS file_name")
    )
    assert values(parcel_table.applied, "delivery_id") == [1, 2, 3, 10]
    quarantine_df = parcel_table.quarantine.read().select("delivery_id", "problem")
    assert_same_rows(
        quarantine_df, [(1, "no_parcel_id"), (2, "cut_short"), (3, "cut_short")]
    )


def test_allocation_from_geometry_writes_intermediate_tables(
    spark, hamlet_data, out_dir
):
    located.allocate_aoi_from_geometry(spark, hamlet_data, out_dir)
    publication = Publication(spark, out_dir, "growth_centers", 2010)
    expected_aoi_blocks = ["B01", "B02", "B03", "B07", "B08", "B09"]
    assert (
        values(Output(spark, f"{publication.folder}/aoi_blocks")) == expected_aoi_blocks
    )
    in_scope_df = (
        Output(spark, f"{publication.folder}/tagged_parcels")
        .read()
        .filter("in_scope = 1")
    )
    assert sorted({row.geoid10 for row in in_scope_df.collect()}) == expected_aoi_blocks
    assert_same_rows(
        publication.report("unplaced_parcels").read().select("parcel_id", "reason"),
        [
            (2000, "no_coordinates"),
            (2002, "outside_every_block"),
            (2003, "outside_every_block"),
        ],
    )
    for kind in ("no_parcel_lookup", "undeveloped_lookup", "gq_split"):
        assert publication.worklist("located", kind).exists()


def test_validation_writes_failing_rows_and_rejects_type_mismatches(
    spark, hamlet_data, out_dir
):
    tables = dict(
        zip(
            audits.VALIDATED_TABLES,
            load_tables(spark, hamlet_data, *audits.VALIDATED_TABLES),
        )
    )
    audits.validate_tables(tables, 2010, out_dir)
    failing_df = (
        get_report_output(spark, out_dir, "failing_rows")
        .read()
        .filter("check_name = 'aoi_unknown_block'")
    )
    assert_same_rows(failing_df, [("aoi_unknown_block", '{"geoid10":"B88"}', 1)])
    with pytest.raises(InputError, match="geoid10 is bigint"):
        audits.validate_tables(
            tables | {"aoi_blocks": spark.range(1).toDF("geoid10")}, 2010, out_dir
        )
