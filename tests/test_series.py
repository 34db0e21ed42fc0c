"""Tests for jobs that publish multiple projects from a single query plan."""

import itertools
import shutil
from pathlib import Path

import pytest

from tests.support.hamlet import (
    SPECIAL_CHARS_LABEL,
    OUTSIDE,
    box,
    hamlet,
    rings,
    write_tables,
)
from tests.support.rows import assert_same_rows, table
from zonetally import InputError, Publication, Region
from zonetally.operators.allocation import allocate
from zonetally.plans.located import zone_populations_all_layers
from zonetally.plans.series import allocate_by_named_fields, study_area_populations
from zonetally.plans.tagging import tag_parcels_with_zones
from zonetally.sources import outputs
from zonetally.sources.outputs import Output
from zonetally.sources.projects import ProjectGroup, read_all_projects, read_published


def test_each_study_area_uses_latest_valid_block_list(spark, hamlet_data, out_dir):
    zones = study_area_populations(spark, hamlet_data, out_dir)
    docks = zones.filter("project = 'Docks'").select(
        "delivery_id", "geog", "zone_key", "n_blocks", "hh_pop", "gq_pop"
    )
    assert_same_rows(
        docks,
        [
            (23, 5, "A", 2, 160.0, 0.0),
            (23, 5, "B", 1, 50.0, 30.0),
            (23, 5, OUTSIDE, 1, 0.0, 0.0),
        ],
    )
    assert_same_rows(
        zones.select("project").distinct(), [("Docks",), (SPECIAL_CHARS_LABEL,), ("",)]
    )

    group = ProjectGroup(spark, out_dir, "study_areas", 2010)
    assert_same_rows(group.report("projects_without_list").read(), [("Lost",)])
    for project in ("Docks", SPECIAL_CHARS_LABEL, "", "Emptied"):
        publication = Publication(spark, out_dir, project, 2010)
        output_by_block = {
            "B16": publication.report("gq_mismatches"),
            "B05": publication.worklist("study_areas", "no_parcel"),
        }
        for block, output in output_by_block.items():
            assert_same_rows(
                output.read().select("project", "geoid10"),
                [(SPECIAL_CHARS_LABEL, block)] * (project == SPECIAL_CHARS_LABEL),
            )
        assert publication.allocation.read().isEmpty() == (project == "Emptied")
    quarantine = (
        Output(spark, f"{group.folder}/quarantine/aoi_blocks")
        .read()
        .select("delivery_id", "problem")
    )
    assert_same_rows(
        quarantine, [(23, "no_block"), (24, "cut_short"), (29, "no_block_field")]
    )


def test_any_staged_field_can_be_used_as_zone_or_county(spark, hamlet_data, out_dir):
    with pytest.raises(InputError, match="precinct"):
        allocate_by_named_fields(
            spark, hamlet_data, out_dir, zone_fields=["Ward", "Precinct"]
        )
    assert not Publication(spark, out_dir, "ward", 2010).allocation.exists()

    wards = allocate_by_named_fields(
        spark, hamlet_data, out_dir, county_field="juris", zone_fields=["Ward"]
    )
    assert_same_rows(
        wards.filter("zone_key IS NOT NULL"),
        [("ward", "B18", "Öst", "2.5", 1.0, 0.0, 7.0, 0.0)],
    )

    codes = allocate_by_named_fields(spark, hamlet_data, out_dir, zone_fields=["code"])
    published = read_published(
        spark, [Publication(spark, out_dir, field, 2010) for field in ("ward", "code")]
    )
    assert_same_rows(
        published.groupBy("project").count(),
        [("ward", wards.count()), ("code", codes.count())],
    )


def test_republishing_one_layer_does_not_rewrite_other_layers(
    spark, hamlet_data, out_dir
):
    region = Region.load(spark, hamlet_data, 2017)
    first = region.publish_each_layer(out_dir)
    county, city = (
        Publication(spark, out_dir, name, 2017).allocation
        for name in ("county", "city")
    )
    county_versions = county.versions()

    region.publish_each_layer(
        out_dir,
        {"city": "city_proposed", "draft": "city_proposed", "new": "absent"},
        run_no=2,
    )

    assert county.versions() == county_versions and len(city.versions()) == 2
    proposed = first.filter("project = 'city_proposed'").drop("project", "run_no")
    assert_same_rows(city.read().select(proposed.columns), proposed)
    current = read_all_projects(spark, out_dir, 2017, first.schema)
    assert_same_rows(current.filter("run_no = 1"), first.filter("project != 'city'"))
    assert_same_rows(
        current.filter("run_no = 2").select("project", "zone_label").distinct(),
        [
            ("city", "A"),
            ("city", OUTSIDE),
            ("draft", "A"),
            ("draft", OUTSIDE),
            ("new", OUTSIDE),
        ],
    )


def test_failed_publish_changes_nothing_and_later_publish_can_empty_projects(
    spark, out_dir
):
    group = ProjectGroup(spark, out_dir, "trial", 2010)
    schema = "project string, n bigint"
    long_name = "é" * 300
    df = table(spark, schema, [("a", 1), ("b/*", 2), (long_name, 3)])
    group.publish(["a", "b/*", long_name], df, {"open": df}, {})

    updated_df = df.selectExpr("project", "n + 10 AS n")
    with pytest.raises(Exception, match="disk full"):
        group.publish(
            ["a", "b/*", long_name],
            updated_df,
            {"open": df.filter("raise_error('disk full') IS NULL")},
            {},
        )
    with pytest.raises(ValueError, match="without an output"):
        group.publish(["a"], updated_df, {}, {})
    assert_same_rows(read_all_projects(spark, out_dir, 2010, schema), df)

    group.publish(["a", "b/*"], updated_df.filter("project = 'a'"), {}, {})
    assert_same_rows(
        read_all_projects(spark, out_dir, 2010, schema), [("a", 11), (long_name, 3)]
    )
    assert group.publication("b/*").allocation.read().columns == [
        "project",
        "est_year",
        "n",
    ]
    assert read_all_projects(spark, out_dir, 2011, schema).isEmpty()


def test_many_layers_run_in_single_plan(spark, tmp_path):
    # Even layers cover the block's western parcel, which has three of its four units; odd layers are outside the block.
    layers = range(1_001)
    tables = {
        "block_estimates": [
            ("B1", "07", "001", "01", "B1", "K", *[8.0, 8.0, 0.0, 4.0, 4.0] * 8)
        ],
        "block_shapes": [("B1", rings(box(0, 0, 100, 100)))],
        "parcel_points": [(1, 10.0, 10.0), (2, 90.0, 10.0)],
        "buildings": [(1, 1, 3), (2, 2, 1)],
        "zone_shapes": [
            (n, f"{n:04d}", "Z", rings(box(n % 2 * 200, 0, n % 2 * 200 + 40, 40)))
            for n in layers
        ],
    }
    data_dir = write_tables(tables, tmp_path)

    tag_counts = (
        tag_parcels_with_zones(spark, data_dir)
        .groupBy("parcel_id", "zone_label")
        .count()
    )
    assert_same_rows(tag_counts, [(1, "Z", 501), (1, None, 500), (2, None, 1_001)])
    populations = zone_populations_all_layers(spark, data_dir).select(
        "layer", "zone_label", "hh_pop"
    )
    expected_inside = [(f"{n:04d}", "Z", 6.0) for n in layers[::2]]
    assert_same_rows(
        populations,
        expected_inside
        + [(f"{n:04d}", OUTSIDE, 8.0 if n % 2 else 2.0) for n in layers],
    )


@pytest.mark.parametrize(
    "n_markers_written, committed",
    [(0, False), (3, False), (4, False), (5, True), (7, True)],
)
def test_interrupted_commit_is_atomic_across_projects(
    spark, tmp_path, out_dir, monkeypatch, n_markers_written, committed
):
    schema = "project string, n bigint"
    projects = ["a", "b/*"]
    first, second, third = (
        table(spark, schema, [(project, n) for project in projects]) for n in (1, 2, 3)
    )
    ProjectGroup(spark, out_dir, "two words", 2010).publish(
        projects, first, {}, {"check": first}
    )
    write_counter = itertools.count()
    make_file = outputs.make_file

    def make_file_or_fail(*args):
        if next(write_counter) >= n_markers_written:
            raise OSError("power cut")
        make_file(*args)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="power cut"):
        patched.setattr(outputs, "make_file", make_file_or_fail)
        ProjectGroup(spark, out_dir, "two words", 2010).publish(
            projects, second, {}, {"check": second}
        )

    copied = ProjectGroup(
        spark, shutil.copytree(out_dir, tmp_path / "copy").as_uri(), "two words", 2010
    )
    expected = second if committed else first
    assert_same_rows(read_all_projects(spark, copied.out_dir, 2010, schema), expected)
    assert_same_rows(
        [
            copied.publication(project).report("check").read().first()
            for project in projects
        ],
        expected,
    )
    copied.publish(projects, third, {}, {})
    assert_same_rows(read_all_projects(spark, copied.out_dir, 2010, schema), third)
    assert len(copied.publication("a").allocation.versions()) == 2 + committed


def test_many_study_areas_share_output_files(spark, tmp_path, out_dir):
    tables = hamlet()
    docks = next(row for row in tables["aoi_deliveries"] if row[0] == 23)
    tables["aoi_deliveries"] = [
        (n, *docks[1:6], f"Area {n}", docks[7]) for n in range(200)
    ]
    zones = study_area_populations(
        spark, write_tables(tables, tmp_path / "data"), out_dir
    )

    assert_same_rows(
        zones.groupBy("project").sum("hh_pop"),
        [(f"Area {n}", 210.0) for n in range(200)],
    )
    allocation = Publication(spark, out_dir, "Area 7", 2010).allocation.read()
    assert_same_rows(
        allocation.groupBy("project", "est_year").sum("hh_alloc"),
        [("Area 7", 2010, 210.0)],
    )
    assert len(list(Path(out_dir).rglob("*"))) < 200


def test_reads_return_latest_write_across_pooled_and_per_project_outputs(
    spark, out_dir
):
    group = ProjectGroup(spark, out_dir, "trial", 2010)
    schema = "project string, n bigint"
    long_name = "é" * 300

    def make_df(n, *projects):
        return table(spark, schema, [(project, n) for project in projects])

    group.publish(["a", "b/*", "kept"], make_df(1, "a", "b/*", "kept"), {}, {})
    pooled = make_df(2, "a", "b/*", "c", "emptied", long_name)
    group.publish_pooled(pooled, pooled, {"open": pooled}, {})
    group.publish(["b/*", long_name], make_df(3, "b/*"), {}, {})
    group.publish_pooled(make_df(4, "c", "emptied"), make_df(4, "c"), {}, {})
    with pytest.raises(Exception, match="disk full"):
        group.publish_pooled(
            pooled,
            pooled,
            {"open": pooled.filter("raise_error('disk full') IS NULL")},
            {},
        )

    expected = [("kept", 1), ("a", 2), ("b/*", 3), ("c", 4)]
    assert_same_rows(read_all_projects(spark, out_dir, 2010, schema), expected)
    publications = map(
        group.publication, ["kept", "a", "b/*", "c", "emptied", long_name, "unknown"]
    )
    assert_same_rows(read_published(spark, publications, schema), expected)
    assert_same_rows(
        group.publication("b/*").history("n bigint"), [(1, 1), (2, 2), (3, 3)]
    )
    assert_same_rows(
        group.publication("a").worklist("trial", "open").read(schema), [("a", 2)]
    )


def test_parcels_are_preaggregated_before_exploding_by_field(
    spark, tmp_path, out_dir, monkeypatch
):
    tables = {
        "block_estimates": [
            ("B1", "07", "001", "01", "B1", "K", *[8.0, 8.0, 0.0, 4.0, 4.0] * 8)
        ],
        "parcels": [
            (n, "B1", "K", "AB"[n % 2], None, None, "rail") for n in range(300)
        ],
    }
    captured_parcels = []
    monkeypatch.setattr(
        "zonetally.plans.series.allocate",
        lambda inputs, *args: captured_parcels.append(inputs.parcels)
        or allocate(inputs, *args),
    )
    allocation = allocate_by_named_fields(
        spark, write_tables(tables, tmp_path), out_dir, zone_fields=["juris", "code"]
    )

    expected = [("juris", "A", 0.0), ("juris", "B", 0.0), ("code", "rail", 8.0)]
    assert_same_rows(allocation.select("zone_field", "zone_key", "hh_alloc"), expected)
    worklist = (
        Publication(spark, out_dir, "juris", 2010)
        .worklist("named_fields", "undeveloped_split")
        .read()
    )
    assert_same_rows(worklist.select("geoid10", "n_parcels"), [("B1", "300")])
    assert captured_parcels[0].count() == 4


def test_republishing_changed_layer_reuses_parcel_weights(spark, tmp_path, out_dir):
    # Parcel 1 is duplicated, and parcel 2 has a point on each side of the planned boundary.
    tables = {
        "block_estimates": [
            ("B1", "07", "001", "01", "B1", "K", *[8.0, 8.0, 0.0, 4.0, 4.0] * 8)
        ],
        "block_shapes": [("B1", rings(box(0, 0, 100, 100)))],
        "parcel_points": [
            (1, 10.0, 10.0),
            (1, 10.0, 10.0),
            (2, 50.0, 10.0),
            (2, 70.0, 10.0),
            (3, 90.0, 10.0),
        ],
        "buildings": [(1, 1, 1), (2, 2, 2), (3, 3, 5)],
        "zone_shapes": [
            (1, "city", "Z", rings(box(0, 0, 40, 40))),
            (2, "planned", "Z", rings(box(0, 0, 60, 40))),
        ],
    }
    data_dir = write_tables(tables, tmp_path / "data")
    region = Region.load(spark, data_dir, 2017)
    columns = ["zone_label", "hh_alloc"]
    first = region.publish_each_layer(out_dir, {"city": "city"})
    assert_same_rows(first.select(columns), [("Z", 1.0), (OUTSIDE, 7.0)])

    # Corrupt these inputs so that the second run fails if it rereads them.
    for name in ("buildings", "parcel_points"):
        Path(data_dir, f"{name}.parquet").write_bytes(b"unreadable")
    second = region.publish_each_layer(out_dir, {"city": "planned"}, run_no=2)
    assert_same_rows(second.select(columns), [("Z", 3.0), (OUTSIDE, 5.0)])
