"""Tests for nearest zones, catchments and snapping against brute-force and hand-calculated results."""

import math
import random

import pytest

from tests.support import brute_force
from tests.support.hamlet import OUTSIDE, box, rings, write_tables
from tests.support.rows import assert_same_rows, table, to_tuples
from tests.test_distances import PARKS, make_park_layer
from tests.test_geometry import make_shapes_df
from zonetally import Atlas, InputError, Layer, Publication, cli
from zonetally.catalog import discover_jobs
from zonetally.operators import nearest
from zonetally.operators.access import (
    access_curve,
    summarize_catchments,
    with_nearest_zone,
)
from zonetally.operators.nearest import snap_to_nearest
from zonetally.plans import inputs
from zonetally.runtime import overridden
from zonetally.sources.tables import SCHEMAS

HOMES_SCHEMA = "geoid10 string, hh_pop double, zone_label string, distance double"
HOME_DISTANCE_ROWS = [
    ("B1", 2.0, "P", 0.0),
    ("B1", 6.0, "P", 10.0),
    ("B2", 4.0, "Q", 11.0),
    ("B2", 8.0),
    ("B3", None, "Q", 1.0),
]


def test_nearest_zone_distance_matches_buffer_tags_and_brute_force(spark):
    rng = random.Random(5)
    coords = [(rng.uniform(-60, 100), rng.uniform(-60, 100)) for _ in range(300)] + [
        (3e7, -4e7)
    ]
    points = table(
        spark,
        SCHEMAS["parcel_points"],
        [(-1, None, 1.0), *((n, *xy) for n, xy in enumerate(coords))],
    )
    zones = make_park_layer(spark, [*PARKS.items(), ("unmapped", None)])
    nearest_by_parcel = {
        row.parcel_id: row for row in with_nearest_zone(points, zones, "park").collect()
    }
    assert nearest_by_parcel.pop(-1)[-2:] == (None, None)

    widths = {"inside": 0, "near": 3, "far": 20}
    atlas = Atlas.build(
        zone_shapes=zones,
        layers={name: Layer("park", width) for name, width in widths.items()},
    )
    for tagged in atlas.tag(points.dropna()).collect():
        row = nearest_by_parcel[tagged.parcel_id]
        assert [row.distance <= width for width in widths.values()] == [
            bool(tagged[name]) for name in widths
        ]
        distance_sq, label = min(
            (
                brute_force.squared_distance(
                    brute_force.as_polygon(polygon), row.x, row.y
                ),
                label,
            )
            for label, polygon in PARKS.items()
        )
        assert_same_rows(
            [row[-2:]],
            [
                (
                    (tagged.inside, 0.0)
                    if tagged.inside
                    else (label, math.sqrt(distance_sq))
                )
            ],
        )


def test_nearest_zone_preserves_rows_with_duplicate_or_null_coordinates(spark):
    x_expr = "CASE id % 3 WHEN 0 THEN 15D WHEN 1 THEN double(id % 10) END AS x"
    points = spark.range(90_000).selectExpr(
        "id AS parcel_id", x_expr, "5D AS y", "'stale' AS zone_label"
    )
    zones = make_park_layer(
        spark, [("Q", rings(box(0, 0, 10, 10))), ("P", rings(box(20, 0, 30, 10)))]
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        counts = (
            with_nearest_zone(points, zones, "park")
            .groupBy("zone_label", "distance")
            .count()
        )
        assert_same_rows(
            counts, [("P", 5.0, 30_000), ("Q", 0.0, 30_000), (None, None, 30_000)]
        )


def test_access_curve_uses_inclusive_thresholds_and_full_population_total(spark):
    homes = table(spark, HOMES_SCHEMA, HOME_DISTANCE_ROWS)
    areas = table(
        spark, "geoid10 string, county string", [("B1", "K"), ("B2", "K"), ("B3", "L")]
    )
    expected_k = [
        ("K", 0.0, 2.0, 20.0, 0.1),
        ("K", 10.0, 8.0, 20.0, 0.4),
        ("K", math.inf, 12.0, 20.0, 0.6),
    ]
    expected_l = [("L", threshold, 0.0, 0.0, None) for _, threshold, *_ in expected_k]
    assert_same_rows(
        access_curve(homes, areas, [10, 0, 10, math.inf]), expected_k + expected_l
    )
    for distances in ([], [-1], [math.nan]):
        with pytest.raises(InputError, match="distances"):
            access_curve(homes, areas, distances)


def test_catchments_count_population_once_and_include_empty_zones(spark):
    zones = make_park_layer(
        spark, [(label, rings(box(0, 0, 1, 1))) for label in "PPQR"]
    )
    assert_same_rows(
        summarize_catchments(
            table(spark, HOMES_SCHEMA, HOME_DISTANCE_ROWS), zones, Layer("park", 10)
        ),
        [
            ("P", 8.0, 8.0, 7.5),
            ("Q", 4.0, 0.0, 11.0),
            ("R", 0.0, 0.0, None),
            (OUTSIDE, 8.0, 0.0, None),
        ],
    )


def test_snapping_respects_max_distance(spark):
    atlas = Atlas.build(
        make_shapes_df(
            spark,
            {"B2": rings(box(0, 0, 10, 10)), "B1": rings(box(20, 0, 30, 10))},
            "geoid10",
        )
    )
    coords = [
        (5.0, 5.0),
        (15.0, 5.0),
        (-3.0, -4.0),
        (-3.0, -4.01),
        (9e9, 0.0),
        (None, 0.0),
    ]
    points = table(
        spark, SCHEMAS["parcel_points"], [(n, *xy) for n, xy in enumerate(coords)]
    )
    tagged = atlas.tag(points, ("parcel_id", "x", "y"))
    assert_same_rows(
        snap_to_nearest(tagged, atlas, 5).drop("x", "y"),
        [
            (0, "B2", None),
            (1, "B1", 5.0),
            (2, "B2", 5.0),
            *((n, None, None) for n in (3, 4, 5)),
        ],
    )
    with pytest.raises(InputError, match="must be a distance"):
        snap_to_nearest(tagged, atlas, -1)


def test_population_of_snapped_units_is_allocated_to_their_own_zone(
    spark, tmp_path, out_dir
):
    # Three of the block's four units are offshore houseboats, inside the city but outside the county polygon.
    land = rings(box(0, 0, 100, 100))
    tables = {
        "block_estimates": [
            ("B1", "07", "001", "01", "B1", "K", *[8.0, 8.0, 0.0, 4.0, 4.0] * 8)
        ],
        "block_shapes": [("B1", land)],
        "parcel_points": [(1, -5.0, 10.0), (2, 90.0, 10.0)],
        "buildings": [(1, 1, 3), (2, 2, 1)],
        "zone_shapes": [
            (1, "county", "K", land),
            (2, "city", "A", rings(box(-50, 0, 40, 40))),
        ],
    }
    path_args = ["--data", write_tables(tables, tmp_path / "data"), "--out", out_dir]
    cli.main(
        [
            *"locate county city --aoi-layer city --snap 10 --project boats --year 2010".split(),
            *path_args,
        ]
    )
    published = Publication(spark, out_dir, "boats", 2010).allocation.read()
    assert_same_rows(
        published.select("county", "city", "hh_alloc"),
        [("K", "A", 6.0), ("K", OUTSIDE, 2.0)],
    )


def test_access_curve_computes_centroids_only_for_populated_blocks_without_homes(
    spark, tmp_path, monkeypatch
):
    # B0 has a home, B1 has a parcel without units, B2 has no population and B3 has no geometry.
    block_pop = {"B0": 8.0, "B1": 4.0, "B2": 0.0, "B3": 4.0}
    tables = {
        "block_estimates": [
            (name, "07", "001", "01", name, "K", *[n, n, 0.0, n, n] * 8)
            for name, n in block_pop.items()
        ],
        "block_shapes": [
            (f"B{n}", rings(box(100 * n, 0, 100 * n + 100, 100))) for n in range(3)
        ],
        "parcel_points": [(1, 10.0, 50.0), (2, 110.0, 50.0)],
        "buildings": [(1, 1, 3), (2, 2, 0)],
        "zone_shapes": [(1, "park", "P", rings(box(-50, 0, 0, 100)))],
    }
    calls, original_fn = [], inputs.block_centroids
    monkeypatch.setattr(
        inputs,
        "block_centroids",
        lambda polygons: calls.append(polygons) or original_fn(polygons),
    )
    curve = discover_jobs()["park_access_curve"](
        spark, write_tables(tables, tmp_path / "data"), distances=[10, 149, 150]
    )

    expected_steps = [(10.0, 8.0), (149.0, 8.0), (150.0, 12.0)]
    assert_same_rows(
        curve,
        [("001", threshold, pop, 16.0, pop / 16) for threshold, pop in expected_steps],
    )
    assert [row.geoid10 for polygons in calls for row in polygons.collect()] == ["B1"]
