import os
from pathlib import Path

import pytest

from tests.support.hamlet import OUTSIDE, box, hamlet, rings, write_tables
from tests.support.plain_files import build_dbase_file, build_estimates_file
from tests.support.rows import assert_same_rows, table
from tests.test_geometry import RINGS_SCHEMA
from zonetally import cli
from zonetally.catalog import discover_jobs
from zonetally.sources.outputs import Output
from zonetally.sources.projects import Publication


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_list_prints_every_job_with_documented_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_jobs())
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text()
    assert [
        name
        for name, description in lines
        if f"`{name}`: {description}" not in jobs_doc
    ] == []


def test_run_accepts_year_override(spark, hamlet_data, out_dir):
    cli.main(
        [
            "run",
            "county_control_totals",
            "--data",
            hamlet_data,
            "--out",
            out_dir,
            "--year",
            "2014",
        ]
    )
    totals = Output(spark, f"{out_dir}/results/county_control_totals").read()
    assert_same_rows(totals.selectExpr("sum(gq_known)"), [(74 * 1.5,)])


def test_allocate_accepts_project_mode_year_and_zone_column(
    spark, hamlet_data, out_dir
):
    args = [
        "--project",
        "by city",
        "--mode",
        "1",
        "--year",
        "2012",
        "--zone-column",
        "cityid",
        "--unreviewed",
    ]
    cli.main(["allocate", "--data", hamlet_data, "--out", out_dir, *args])
    published = Publication(spark, out_dir, "by city", 2012).allocation.read()
    assert_same_rows(published.select("zone_key").distinct(), [("1",), (None,)])


def test_invalid_arguments_exit_with_error_message(hamlet_data, out_dir, capsys):
    args = ["--project", "p", "--mode", "1", "--year", "1999"]
    with pytest.raises(SystemExit):
        cli.main(["allocate", "--data", hamlet_data, "--out", out_dir, *args])
    assert "pop1999" in capsys.readouterr().err


def test_stage_loads_directory_and_quarantines_invalid_rows(spark, tmp_path, out_dir):
    (tmp_path / "BLOCKS.DBF").write_bytes(
        build_dbase_file([("GEOID10", "C", 4)], [("0071",), ("",)])
    )
    (tmp_path / "BLOCKS.SHP").write_bytes(b"not a table")
    cli.main(["stage", "aoi_blocks", str(tmp_path), "--out", out_dir])
    assert_same_rows(
        Output(spark, f"{out_dir}/aoi_blocks").read().select("geoid10"), [("0071",)]
    )
    assert_same_rows(
        Output(spark, f"{out_dir}/quarantine/aoi_blocks").read().select("problem"),
        [("no_block",)],
    )


def test_raw_files_are_staged_reviewed_and_published_end_to_end(
    spark, tmp_path, out_dir, capsys
):
    label_fields = [
        ("GEOID10", "C", 3),
        ("CNTYNAME", "C", 1),
        ("Ward", "C", 1),
        ("code", "C", 3),
    ]
    parcels = [
        ("1", "001", "K", "A"),
        ("2", "001", "K", "B"),
        ("3", "002", "K", "A"),
        ("4", "002", "K", "B"),
    ]
    estimates = [
        ["001", 48, 40, 8, 4, 4],
        ["002", 5, 5, 0, 2, 2],
        ["003", 7, 7, 0, 3, 3],
    ]
    pick_fields = [
        label_fields[0],
        ("bCOUNTY", "C", 1),
        ("bSecField", "C", 1),
        ("gqyes", "N", 1),
    ]
    files = {
        "parcels.dbf": build_dbase_file([("PIN", "N", 4), *label_fields[:3]], parcels),
        "buildings.csv": b"building_id,parcel_id,residential_units\n1,1,3\n2,2,1\n",
        "estimates.csv": build_estimates_file([2016], estimates),
        "first.dbf": build_dbase_file(label_fields, [("003", "K", "A", "bus")]),
        "unfit.dbf": build_dbase_file(label_fields[:2], [("003", "K")]),
        "second.dbf": build_dbase_file(label_fields, [("002", "K", "B", "")]),
        "third.csv": "geoid10,county_key,zone_key,gqyes\r\n001,K,A,0\r\n001,K,B,1\r\n".encode(
            "utf-8-sig"
        ),
        "correction.dbf": build_dbase_file(pick_fields, [("001", "K", "A", "1")]),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    data_dir = str(tmp_path / "data")
    for name in ("parcels.dbf", "buildings.csv", "estimates.csv"):
        cli.main(
            [
                "stage",
                name[:-4],
                str(tmp_path / name),
                "--out",
                data_dir,
                "--id-field",
                "PIN",
            ]
        )

    args = [
        "sit",
        "--data",
        data_dir,
        "--out",
        out_dir,
        "--project",
        "cities",
        "--mode",
        "1",
        "--year",
        "2016",
    ]
    args += ["--zone-column", "WARD"]
    cli.main(args)
    assert "waiting for the answer to the no_parcel worklist" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main([*args, "--answer", str(tmp_path / "unfit.dbf")])
    assert "has the fields WARD" in capsys.readouterr().err
    cli.main([*args, "--answer", str(tmp_path / "first.dbf")])
    cli.main([*args, "--answer", str(tmp_path / "second.dbf")])
    cli.main([*args, "--answer", str(tmp_path / "third.csv"), "--answer-format", "csv"])
    published = Publication(spark, out_dir, "cities", 2016).allocation.read()
    assert_same_rows(
        published.groupBy("zone_key").sum("hh_alloc", "gq_alloc"),
        [("A", 37.0, 0.0), ("B", 15.0, 8.0)],
    )

    cli.main([*args, "--answer", str(tmp_path / "correction.dbf")])
    corrected = Publication(spark, out_dir, "cities", 2016).allocation.read()
    assert_same_rows(
        corrected.groupBy("zone_key").sum("hh_alloc", "gq_alloc"),
        [("A", 37.0, 8.0), ("B", 15.0, 0.0)],
    )


def test_staged_estimates_are_deduplicated_and_must_include_requested_year(
    spark, tmp_path, out_dir, capsys
):
    data_dir = write_tables(hamlet(), tmp_path / "data")
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "first.csv").write_bytes(
        build_estimates_file([2016], [["B01", 99, 90, 9, 4, 4]])
    )
    (raw_dir / "revised.csv").write_bytes(
        build_estimates_file(
            [2016], [["B01", 59, 50, "NA", 4, 4], ["B01", 49, 40, "NA", 4, 4]]
        )
    )
    os.utime(raw_dir / "first.csv", (1e9, 1e9))
    cli.main(["stage", "estimates", str(raw_dir), "--out", data_dir])

    args = [
        "allocate",
        "--data",
        data_dir,
        "--out",
        out_dir,
        "--project",
        "cities",
        "--mode",
        "1",
        "--year",
    ]
    with pytest.raises(SystemExit):
        cli.main([*args, "2050"])
    assert "hhp2050" in capsys.readouterr().err and not Path(out_dir).exists()
    cli.main([*args, "2016"])
    published = Publication(spark, out_dir, "cities", 2016).allocation.read()
    assert_same_rows(
        published.select("geoid10", "hh_alloc", "gq_alloc"), [("B01", 50.0, 9.0)]
    )


def test_locate_accepts_its_own_worklist_as_answer(spark, hamlet_data, out_dir):
    args = [
        "locate",
        "county",
        "city",
        "--data",
        hamlet_data,
        "--out",
        out_dir,
        "--project",
        "p",
        "--year",
        "2010",
    ]
    cli.main(args)
    publication = Publication(spark, out_dir, "p", 2010)
    worklist_path = publication.worklist("located", "gq_split").current_version()
    cli.main([*args, "--answer", worklist_path, "--answer-format", "csv"])
    assert (
        len(publication.allocation.versions()) == 2
        and "gq_status" in publication.allocation.read().columns
    )


def test_locate_filters_blocks_to_buffered_aoi_layer(spark, hamlet_data, out_dir):
    args = ["--data", hamlet_data, "--out", out_dir, "--project", "p", "--year", "2010"]
    cli.main(["locate", "county", "center+100.5", "--aoi-layer", "center", *args])
    blocks = (
        Publication(spark, out_dir, "p", 2010)
        .allocation.read()
        .select("geoid10")
        .distinct()
    )
    assert_same_rows(
        blocks, [(f"B{number:02d}",) for number in (1, 2, 3, 4, 7, 8, 9, 10, 14, 15)]
    )


def test_layers_publishes_only_selected_project_from_alternate_layer(
    spark, hamlet_data, out_dir
):
    args = ["--data", hamlet_data, "--out", out_dir, "--year", "2010"]
    cli.main(["layers", "--only", "city", "city_proposed", "--run-no", "7", *args])
    published = Publication(spark, out_dir, "city", 2010).allocation.read()
    assert_same_rows(
        published.select("zone_label", "run_no").distinct(), [("A", 7), (OUTSIDE, 7)]
    )
    assert not Publication(spark, out_dir, "county", 2010).allocation.exists()


def test_lots_are_staged_as_area_shares_or_interior_points(
    spark, hamlet_data, tmp_path, out_dir
):
    lots_path = str(tmp_path / "lots")
    table(
        spark, f"parcel_id bigint, {RINGS_SCHEMA}", [(1, rings(box(90, 10, 130, 20)))]
    ).write.parquet(lots_path)
    for layers in (["county"], []):
        cli.main(["lots", lots_path, *layers, "--data", hamlet_data, "--out", out_dir])
    assert_same_rows(
        Output(spark, f"{out_dir}/parcels").read(), [(1, "B02", "K", 0.75, 400.0)]
    )
    assert_same_rows(
        Output(spark, f"{out_dir}/parcel_points").read(), [(1, 110.0, 15.0)]
    )
