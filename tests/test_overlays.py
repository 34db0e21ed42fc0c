"""Tests for exact clipping. Integer coordinates produce boundaries that touch, coincide and follow grid cell edges."""

import math
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import brute_force
from tests.support.expectations import assert_overlay_pieces
from tests.support.hamlet import OUTSIDE, box, rings
from tests.support.rows import assert_same_rows, table
from tests.test_geometry import (
    RINGS_SCHEMA,
    generate_polygons,
    make_grid,
    make_shapes_df,
)
from zonetally import (
    InputError,
    Layer,
    Publication,
    allocate,
    load_inputs,
    stage_lots,
    take_located_picks,
)
from zonetally.geography import CROSSED_ZONES
from zonetally.operators import coverage
from zonetally.operators.clipping import compute_overlay_faces
from zonetally.operators.grid import Grid
from zonetally.plans.located import allocate_region_from_geometry
from zonetally.plans.overlays import gq_piece_outlines
from zonetally.sources.outputs import read_csv
from zonetally.sources.projects import get_report_output
from zonetally.sources.tables import SCHEMAS, load_tables

LOTS_SCHEMA = f"parcel_id bigint, {RINGS_SCHEMA}"
LAYERS = {"city": Layer("city"), "transit": Layer("transit")}


def rotate_and_translate(polygon, angle, offset):
    cos, sin = math.cos(angle), math.sin(angle)
    return [
        [
            {
                "x": offset + v["x"] * cos - v["y"] * sin,
                "y": v["x"] * sin + v["y"] * cos,
            }
            for v in r
        ]
        for r in polygon
    ]


def generate_blocks_and_zones(seed, angle=0.0, offset=0.0):
    """Generate blocks (including multipolygons and a reversed duplicate) and zones that share some block boundaries."""
    block_polygons, zone_polygons = (
        list(generate_polygons(s, n_stars=6).values()) for s in (seed, seed + 1)
    )
    blocks = [(f"b{i % 6}", polygon) for i, polygon in enumerate(block_polygons)] + [
        ("b3", [block_polygons[3][0][::-1]])
    ]
    zones = [
        (list(LAYERS)[i % 2], f"z{i % 3}", polygon)
        for i, polygon in enumerate(zone_polygons + block_polygons[4:7])
    ]
    return [
        [
            (*keys, rotate_and_translate(polygon, angle, offset))
            for *keys, polygon in rows
        ]
        for rows in (blocks, zones)
    ]


def make_zones_df(spark, zones):
    return table(
        spark,
        SCHEMAS["zone_shapes"],
        [(shape_id, *zone) for shape_id, zone in enumerate(zones)],
    )


def named(zones):
    return [
        ((layer, label), brute_force.as_polygon(polygon))
        for layer, label, polygon in zones
    ]


def group_polygons_by_block(blocks):
    polygons_by_block = defaultdict(set)
    for block, polygon in blocks:
        polygons_by_block[block].add(brute_force.as_polygon(polygon))
    return polygons_by_block


@pytest.mark.parametrize("seed, cell_size", [(1, 2), (2, 64), (3, "quartered")])
def test_face_areas_match_brute_force_on_any_grid(spark, seed, cell_size):
    blocks, zones = generate_blocks_and_zones(seed)
    face_areas = defaultdict(Counter)
    reference = brute_force.Covers(named(zones))
    tables = make_shapes_df(spark, blocks), make_zones_df(spark, zones).drop("shape_id")
    for block, covering_zones, area, _ in compute_overlay_faces(
        *tables, make_grid(spark, cell_size)
    ).collect():
        face_areas[block][frozenset(map(tuple, covering_zones))] += area
    for block, polygons in group_polygons_by_block(blocks).items():
        face_areas[block].subtract(reference.areas(polygons))
        assert max(map(abs, face_areas[block].values())) < 1e-9


@pytest.mark.parametrize(
    "seed, angle, offset, cell_size",
    [
        (1, 0, 0, 4),
        (2, 0, 0, 64),
        (3, 0, 0, "quartered"),
        (4, 0.3, 1.2e6, 8),
        (5, 1e-5, -7e5, 16),
        (6, math.pi, 0, 4),
    ],
)
def test_outlines_are_valid_and_enclose_their_pieces(
    spark, seed, angle, offset, cell_size
):
    blocks, zones = generate_blocks_and_zones(seed, angle, offset)
    tables = make_shapes_df(spark, blocks, "geoid10"), make_zones_df(spark, zones)
    pieces = coverage.build_piece_outlines(*tables, LAYERS, make_grid(spark, cell_size))
    pieces = pieces.filter(F.col("area") >= coverage.SLIVER_THRESHOLD).collect()
    for block, polygons in group_polygons_by_block(blocks).items():
        block_pieces = {
            (row.city, row.transit): (row.area, row.outline)
            for row in pieces
            if row.geoid10 == block
        }
        assert_overlay_pieces(block_pieces, polygons, named(zones), list(LAYERS))


def test_outlines_preserve_holes_and_islands_and_split_at_touching_vertices(spark):
    zones = [
        ("city", "moat", rings(box(2, 2, 12, 12), box(4, 4, 10, 10))),
        ("city", "well", rings(box(6, 6, 8, 8))),
        ("city", "tooth", rings([(16, 0), (18, 3), (14, 3)])),
        *(
            ("city", "chess", rings(box(start, start, start + 3, start + 3)))
            for start in (13, 16)
        ),
    ]
    blocks = make_shapes_df(spark, {"b": rings(box(0, 0, 20, 20))}, "geoid10")
    pieces = coverage.build_piece_outlines(
        blocks, make_zones_df(spark, zones), {"city": Layer("city")}, Grid(4)
    )
    wkt_by_city = dict(pieces.select("city", "outline").collect())
    assert (
        wkt_by_city["tooth"]
        == "MULTIPOLYGON (((14.0 3.0, 16.0 0.0, 18.0 3.0, 14.0 3.0)))"
    )
    n_rings = {
        city: sorted(map(len, brute_force.parse_valid_multipolygon(wkt)))
        for city, wkt in wkt_by_city.items()
    }
    assert n_rings == {
        "moat": [2],
        "well": [1],
        "tooth": [1],
        "chess": [1, 1],
        OUTSIDE: [2, 5],
    }
    with pytest.raises(InputError, match="no outline"):
        coverage.build_piece_outlines(
            blocks, make_zones_df(spark, zones), {"city": Layer("city", 5)}
        )


def test_gq_outline_areas_reconcile_and_worklist_round_trips_as_picks(
    spark, small_data, out_dir
):
    allocate_region_from_geometry(spark, small_data, out_dir)
    pieces = gq_piece_outlines(spark, small_data, out_dir)
    publication = Publication(spark, out_dir, "region", 2010)
    area_report = publication.report("outline_areas").read()
    assert_same_rows(
        area_report.select("geoid10", "adds_up"),
        pieces.selectExpr("geoid10", "true").distinct(),
    )

    worklist = read_csv(
        spark, publication.worklist("located", "gq_outlines").current_version()
    )
    is_largest = "row_number() OVER (PARTITION BY geoid10 ORDER BY int(n_parcels) DESC, double(area) DESC) = 1"
    reviewed = worklist.withColumn("gqyes", F.expr(f"string(int({is_largest}))"))
    result = take_located_picks(publication, ["county", "transit", "city"], reviewed)
    assert_same_rows(
        result.join(area_report, "geoid10").select("gq_status").distinct(),
        [("settled",)],
    )


def test_arbitrary_lots_are_tagged_by_largest_overlap(spark):
    blocks, zones = generate_blocks_and_zones(7)
    lots = [
        *enumerate(generate_polygons(2, n_stars=80).values()),
        (0, rings(box(30, 30, 50, 50))),
    ]
    reference = brute_force.Covers(
        named([*(("block", *block) for block in blocks), *zones])
    )
    tables = (
        table(spark, LOTS_SCHEMA, [*lots, (1, None)]),
        make_shapes_df(spark, blocks, "geoid10"),
        make_zones_df(spark, zones),
    )
    assert_same_rows(
        coverage.tag_lots(*tables, LAYERS).drop("lot_area"),
        [
            (parcel, *brute_force.lot_labels(polygons, reference, list(LAYERS)))
            for parcel, polygons in group_polygons_by_block(lots).items()
        ],
    )


def test_stage_lots_breaks_ties_reports_unmatched_and_feeds_allocation(
    spark, hamlet_data, out_dir
):
    lots = {
        1001: box(90, 10, 110, 20),
        1002: box(590, 10, 610, 20),
        1003: box(599, 110, 609, 120),
        1004: box(600 - 1e-5, 10, 610, 20),
    }
    lots = table(
        spark,
        LOTS_SCHEMA,
        [*((parcel, rings(outline)) for parcel, outline in lots.items()), (1005, None)],
    )
    staged = stage_lots(
        lots, *load_tables(spark, hamlet_data, "block_shapes", "zone_shapes"), out_dir
    )
    assert_same_rows(
        staged.select("parcel_id", "geoid10", "county", "block_share"),
        [(1001, "B01", "K", 0.5), (1002, "B06", "K", 0.5), (1003, "B12", None, 0.1)]
        + [(parcel, None, None, None) for parcel in (1004, 1005)],
    )
    unmatched = get_report_output(spark, out_dir, "unplaced_parcels").read()
    assert_same_rows(unmatched, [(1004, "outside_every_block"), (1005, "no_lot")])
    inputs = replace(
        load_inputs(spark, hamlet_data, lookups=False, picks=False), parcels=staged
    )
    allocation = allocate(
        inputs, CROSSED_ZONES.with_columns("county", "transit", "city"), 2010
    )
    assert_same_rows(
        allocation.filter("geoid10 = 'B01'").select("zone2_key", "hh_alloc"),
        [("A", 100.0)],
    )


def test_coverage_ignores_gaps_and_overlaps_under_one_square_foot_per_block(spark):
    blocks = {
        "west": rings(box(0, 0, 10, 10)),
        "east": rings(box(10, 0, 20, 10)),
        "speck": rings(box(90, 0, 90.5, 1)),
    }
    zones = [
        ("snug", "A", rings(box(0.05, 0, 10.05, 10))),
        ("snug", "B", rings(box(9.95, 0, 20, 10))),
        *(
            ("loose", label, rings(box(min_x, 0, 8, 10)))
            for label, min_x in [("A", 0), ("A", 1), ("B", 5), ("C", 6)]
        ),
        ("blank", None, rings(box(0, 0, 20, 10))),
    ]
    per_block = coverage.block_coverage(
        make_shapes_df(spark, blocks, "geoid10"), make_zones_df(spark, zones)
    ).checkpoint()
    assert_same_rows(
        coverage.layer_coverage(per_block, make_zones_df(spark, zones)),
        [
            ("snug", 200.5, 0.0, 0.0, 0, 0, True),
            ("loose", 200.5, 120.0, 30.0, 2, 1, False),
            ("blank", 200.5, 200.0, 0.0, 2, 0, False),
        ],
    )


def test_overlay_does_not_split_small_lots_by_grid_cell(spark, monkeypatch):
    # Lot 1 has a hole, is duplicated and overlaps the corner shared by four cells. Lot 2 spans many cells.
    lot_with_hole = rings(box(14, 14, 20, 20), box(15, 15, 17, 17))
    lots = table(
        spark,
        LOTS_SCHEMA,
        [
            (1, lot_with_hole),
            (1, lot_with_hole),
            (2, rings(box(0, 0, 60, 10))),
            (3, None),
        ],
    )
    blocks = make_shapes_df(
        spark,
        {"W": rings(box(0, 0, 18, 40)), "E": rings(box(18, 0, 60, 40))},
        "geoid10",
    )
    split_inputs, original = [], Grid.patches
    monkeypatch.setattr(
        Grid,
        "patches",
        lambda grid, df, prefix: split_inputs.append(df) or original(grid, df, prefix),
    )

    areas = (
        compute_overlay_faces(lots, blocks, Grid(16))
        .groupBy("parcel_id", F.expr("holders[0].geoid10"))
        .sum("area")
    )

    assert_same_rows(
        areas, [(1, "W", 20.0), (1, "E", 12.0), (2, "W", 180.0), (2, "E", 420.0)]
    )
    assert_same_rows(split_inputs[0].select("parcel_id"), [(2,)])


def test_lots_in_hot_cell_are_clipped_across_partitions(spark, monkeypatch):
    lots = table(
        spark,
        LOTS_SCHEMA,
        [(n, rings(box(14, 1, 18, 2))) for n in range(200)]
        + [(200, rings(box(17, 1, 18, 2)))],
    )
    first_cell_hash = spark.range(1).select(F.xxhash64("id")).first()[0]
    monkeypatch.setattr(Grid, "crowded_cells", lambda *_: {first_cell_hash: 1e6})

    faces = compute_overlay_faces(
        lots,
        make_shapes_df(spark, {"B": rings(box(0, 0, 40, 40))}, "geoid10"),
        Grid(16),
    )
    partition_areas = (
        faces.filter("size(holders) = 1")
        .groupBy(F.spark_partition_id())
        .sum("area")
        .collect()
    )

    assert sum(area for _, area in partition_areas) == 801
    assert len(partition_areas) > 2 or spark.sparkContext.defaultParallelism <= 2
