"""Test spatial grid joins against exact brute force. Integer coordinates put many points on edges and cell borders."""

import math
import random
from collections import defaultdict

import pytest

from tests.support import brute_force
from tests.support.hamlet import box, rings
from tests.support.rows import assert_same_rows, table
from zonetally import Atlas, Layer
from zonetally.operators.grid import Grid
from zonetally.operators.overlay import area_shares
from zonetally.operators.polygons import block_centroids, with_interior_points
from zonetally.operators.tagging import blocks_touching, lot_points
from zonetally.sources.tables import SCHEMAS

RINGS_SCHEMA = "rings array<array<struct<x: double, y: double>>>"
LATTICE = [
    (number, float(number % 45 - 2), float(number // 45 - 2))
    for number in range(45 * 45)
]


def random_star_polygon(rng, radius):
    """Return a random concave ring with integer vertices sorted by angle around a centre."""
    x, y = (rng.randint(radius, 40 - radius) for _ in "xy")
    offsets = [(radius, 0), (0, radius), (-radius, 0), (0, -radius)]
    offsets += [
        (rng.randint(-radius, radius), rng.randint(1, radius) * sign)
        for sign in (1, -1) * 4
    ]
    by_angle = {math.atan2(dy, dx): (x + dx, y + dy) for dx, dy in offsets}
    return [by_angle[angle] for angle in sorted(by_angle, reverse=rng.random() < 0.5)]


def generate_polygons(seed, n_stars=12):
    rng = random.Random(seed)
    polygons = [
        rings(random_star_polygon(rng, rng.choice([3, 6, 18]))) for _ in range(n_stars)
    ]
    polygons.append(
        rings(
            box(seed, 0, 40, 32), box(8, 8, 16, 24)[::-1], [(20, 4), (36, 16), (20, 28)]
        )
    )
    polygons.append(rings([(0, seed), (40, 39), (40, 40), (0, seed + 1)]))
    return {f"p{number}": polygon for number, polygon in enumerate(polygons)}


def quartered(spark, cell_size=32):
    """Return a grid subdivided unevenly, up to six levels deep, over the extent of the generated polygons."""
    rng = random.Random(cell_size)
    squares = [
        (rng.uniform(-4, 44), rng.uniform(-4, 44), rng.choice([0.4, 3]))
        for _ in range(30)
    ]
    small_polygons = [
        ("speck", rings(box(x, y, x + side, y + side))) for x, y, side in squares
    ]
    return Grid(cell_size).refined_for(
        make_shapes_df(spark, small_polygons), capacity=0
    )


def make_grid(spark, cell_size):
    return quartered(spark) if cell_size == "quartered" else Grid(cell_size)


def make_shapes_df(spark, polygons, id_col="label"):
    return table(
        spark,
        f"{id_col} string, {RINGS_SCHEMA}",
        polygons.items() if isinstance(polygons, dict) else polygons,
    )


@pytest.mark.parametrize("cell_size", [0.5, 4, 64, "quartered"])
def test_point_in_polygon_matches_brute_force_on_any_grid(spark, cell_size):
    polygons = generate_polygons(1)
    grid = make_grid(spark, cell_size)
    duplicated_shapes = make_shapes_df(spark, [*polygons.items()] * 2)
    matches = grid.locate(
        table(spark, SCHEMAS["parcel_points"], LATTICE), grid.patches(duplicated_shapes)
    )
    outlines = {
        label: brute_force.as_polygon(polygon) for label, polygon in polygons.items()
    }
    expected = [
        (n, label)
        for label in outlines
        for n, x, y in LATTICE
        if brute_force.holds(outlines[label], x, y)
    ]
    assert_same_rows(matches.select("parcel_id", "label"), expected)


@pytest.mark.parametrize("cell_size", [0.5, 8, "quartered"])
def test_buffer_tags_exactly_the_points_within_distance(spark, cell_size):
    polygons = dict(list(generate_polygons(2, n_stars=2).items())[:3])
    zones = table(
        spark,
        SCHEMAS["zone_shapes"],
        [(0, label, label, polygon) for label, polygon in polygons.items()],
    )
    atlas = Atlas.build(
        None,
        zones,
        {label: Layer(label, buffer=5) for label in polygons},
        make_grid(spark, cell_size),
    )

    def get_expected_label(label, x, y):
        outline = brute_force.as_polygon(polygons[label])
        return (
            label
            if brute_force.holds(outline, x, y)
            or brute_force.squared_distance(outline, x, y) <= 25
            else None
        )

    expected = [
        (parcel_id, *(get_expected_label(label, x, y) for label in polygons))
        for parcel_id, x, y in LATTICE
    ]
    assert_same_rows(
        atlas.tag(table(spark, SCHEMAS["parcel_points"], LATTICE)), expected
    )


def test_shared_edge_points_match_exactly_one_polygon_despite_rounding(spark):
    a, b = (0.1, 0.2), (97.3, 61.7)
    triangles = make_shapes_df(
        spark,
        {"above": rings([a, b, (-50.3, 90.1)]), "below": rings([b, (150.9, -40.7), a])},
    )
    edge_points = [
        (n, a[0] + (b[0] - a[0]) * n / 1000, a[1] + (b[1] - a[1]) * n / 1000)
        for n in range(1, 1000)
    ]
    grid = Grid(4)
    matches = grid.locate(
        table(spark, SCHEMAS["parcel_points"], edge_points), grid.patches(triangles)
    )
    assert_same_rows(matches.select("parcel_id"), [point[:1] for point in edge_points])


@pytest.mark.parametrize("cell_size", [0.5, 4, 64, "quartered"])
def test_polygon_intersection_matches_brute_force_on_any_grid(spark, cell_size):
    zones = generate_polygons(3)
    blocks = {
        f"b{x}_{y}": rings(box(x, y, x + 2, y + 3))
        for x in range(0, 42, 3)
        for y in range(0, 42, 4)
    }
    blocks["around_all"] = rings(box(-9, -9, 60, 60))
    pairs = make_grid(spark, cell_size).intersecting(
        make_shapes_df(spark, blocks, "block"), make_shapes_df(spark, zones, "zone")
    )
    expected = [
        (block, zone)
        for block in blocks
        for zone in zones
        if brute_force.intersects(
            brute_force.as_polygon(blocks[block]), brute_force.as_polygon(zones[zone])
        )
    ]
    assert_same_rows(pairs.distinct(), expected)


def test_intersection_includes_touching_blocks_and_excludes_blocks_inside_holes(spark):
    zones = table(
        spark,
        SCHEMAS["zone_shapes"],
        [(1, "park", "P", rings(box(0, 0, 30, 30), box(10, 10, 20, 20)))],
    )
    intersecting = {
        "corner": box(30, 30, 40, 40),
        "across": box(-5, 2, 35, 4),
        "hole_side": box(10, 12, 15, 15),
    }
    disjoint = {"in_hole": box(12, 12, 18, 18), "in_line": box(31, 0, 40, 30)}
    blocks = make_shapes_df(
        spark,
        {name: rings(ring) for name, ring in (intersecting | disjoint).items()},
        "geoid10",
    )
    assert_same_rows(
        blocks_touching(blocks, zones, ["park"]),
        [("park", name, 1) for name in intersecting],
    )


def test_diagonal_corridor_generates_patches_only_along_its_length(spark):
    corridor = make_shapes_df(
        spark, {"rail": rings([(0, 0), (1000, 999), (1000, 1000), (0, 1)])}
    )
    assert Grid(1).patches(corridor).count() < 5_000


def test_fitted_cell_size_scales_with_coordinate_units(spark):
    small, large = (
        Grid.fitted_to(make_shapes_df(spark, {"a": rings(box(0, 0, side, side))}))
        for side in (2.0**-10, 2.0**30)
    )
    assert large.cell_size / small.cell_size == 2**40


def test_grid_refinement_bounds_patches_and_edges_per_cell_on_skewed_data(spark):
    dense_blocks = [
        (f"{x}_{y}", rings(box(x, y, x + 1, y + 1)))
        for x in range(-50, 50)
        for y in range(100)
    ]
    zigzag = [(1000 + step / 100, step % 2 / 100) for step in range(50_000)]
    blocks = make_shapes_df(
        spark,
        [
            *dense_blocks,
            ("desert", rings([*zigzag, (1e6, 0), (1e6, 1e6), (1000, 1e6)])),
        ],
        "geoid10",
    )
    atlas = Atlas.build(blocks)

    def get_cell_stats(patches):
        cells = (
            patches.selectExpr("cell", "1 AS n", "size(patch_edges) AS edges")
            .groupBy("cell")
            .sum("n", "edges")
        )
        return cells.selectExpr(
            "max(`sum(n)`)", "max(`sum(edges)`)", "sum(`sum(n)`)"
        ).first()

    max_patches, max_edges, n_patches = get_cell_stats(atlas.patches)
    assert max_patches <= 2 * 64 and max_edges <= 2 * 64 * 16 and n_patches < 500_000
    max_patches, max_edges, _ = get_cell_stats(
        Grid(atlas.grid.cell_size).patches(blocks)
    )
    assert max_patches >= 5_000 and max_edges >= 40_000

    coords = [(x / 2, y / 2) for x in range(-101, 101, 3) for y in range(-1, 201, 7)]
    points = table(
        spark,
        SCHEMAS["parcel_points"],
        [(-1, 5e5, 5e5), *((n, *xy) for n, xy in enumerate(coords))],
    )
    expected = [
        f"{math.floor(x)}_{math.floor(y)}" if -50 <= x < 50 and 0 <= y < 100 else None
        for x, y in coords
    ]
    assert_same_rows(atlas.tag(points), [(-1, "desert"), *enumerate(expected)])


def test_interior_point_is_strictly_inside_each_polygon(spark):
    polygons = generate_polygons(6, n_stars=60) | {
        "horseshoe": rings(
            [(0, 0), (9, 0), (9, 9), (8, 9), (8, 1), (1, 1), (1, 9), (0, 9)]
        ),
        "frame": rings(box(0, 0, 10, 10), box(0.001, 0.001, 9.999, 9.999)),
        "needle": rings(
            [(1e7, 1e7), (1e7 + 5e3, 1e7 + 5e3), (1e7 + 5e3, 1e7 + 5e3 + 1e-4)]
        ),
        "stairs": rings(
            [
                (0, 0),
                (5, 0),
                (5, 5),
                (9, 5),
                (9, 10),
                (4, 10),
                (4, 5 + 1e-15),
                (0, 5 + 1e-15),
            ]
        ),
    }
    reversed_shapes = [
        (label, [ring[::-1] for ring in polygon]) for label, polygon in polygons.items()
    ]
    rows = with_interior_points(
        make_shapes_df(spark, [*polygons.items(), *reversed_shapes, ("none", None)])
    ).collect()
    assert (
        len(rows)
        == 2 * len({(row.label, row.x, row.y) for row in rows})
        == 2 * len(polygons)
    )
    for row in rows:
        polygon = brute_force.as_polygon(polygons[row.label])
        assert (
            brute_force.holds(polygon, row.x, row.y)
            and brute_force.squared_distance(polygon, row.x, row.y) > 0
        )
        assert row.area == pytest.approx(brute_force.area(polygon))


def test_lots_are_tagged_by_interior_point_of_largest_polygon(spark):
    lot_with_hole = rings(box(0, 0, 30, 30), box(5, 5, 25, 25))
    blocks = make_shapes_df(
        spark,
        {
            "street": rings(box(-9, -9, 40, 40), box(5, 5, 25, 25)),
            "yard": rings(box(5, 5, 25, 25)),
        },
    )
    lots = [
        (1, lot_with_hole),
        (1, rings(box(9, 9, 11, 11))),
        (2, rings(box(9, 9, 11, 11))),
        (3, None),
    ]
    points = lot_points(table(spark, f"parcel_id bigint, {RINGS_SCHEMA}", lots))
    assert_same_rows(
        Atlas.build(blocks.toDF("geoid10", "rings")).tag(points),
        [(1, "street"), (2, "yard"), (3, None)],
    )


def test_centroids_account_for_holes_and_parts_regardless_of_vertex_order(spark):
    offset = 5e8
    blocks = [
        ("holed", rings(box(0, 0, 10, 10), box(1, 1, 5, 9))),
        (
            "holed_backwards",
            rings([(10, 10), (10, 4), (10, 0), (0, 0), (0, 10)], box(1, 1, 5, 9)),
        ),
        ("two_parts", rings(box(0, 0, 2, 2))),
        ("two_parts", rings(box(0, 0, 2, 2))),
        ("two_parts", rings(box(10, 0, 16, 2))),
        ("far_away", rings(box(offset, offset, offset + 1, offset + 0.5))),
        ("no_shape", None),
    ]
    expected_with_hole = (68.0, (100 * 5 - 32 * 3) / 68, 5.0)
    assert_same_rows(
        block_centroids(make_shapes_df(spark, blocks, "geoid10")),
        [
            ("holed", *expected_with_hole),
            ("holed_backwards", *expected_with_hole),
            ("two_parts", 16.0, 10.0, 1.0),
            ("far_away", 0.5, offset + 0.5, offset + 0.25),
        ],
    )


def test_area_shares_match_high_resolution_estimate(spark):
    blocks = generate_polygons(4, n_stars=6)
    zones = [
        (f"z{number % 3}", polygon)
        for number, polygon in enumerate(generate_polygons(5, n_stars=6).values())
    ]
    shares = area_shares(
        make_shapes_df(spark, blocks, "geoid10"),
        make_shapes_df(spark, zones, "zone_label"),
    ).collect()
    actual = defaultdict(float, {(block, zone): share for block, zone, share in shares})
    for block, polygon in blocks.items():
        for zone in ("z0", "z1", "z2"):
            parts = [
                brute_force.as_polygon(part) for label, part in zones if label == zone
            ]
            expected = brute_force.estimate_area_share(
                [brute_force.as_polygon(polygon)], parts, n_lines=1500
            )
            assert actual[block, zone] == pytest.approx(expected, abs=0.003)


def test_area_shares_exclude_boundary_contact_and_handle_high_vertex_counts(spark):
    zigzag = [(50 + 10 * (step % 2), step / 20) for step in range(2001)]
    blocks = {
        "square": rings(box(0, 0, 100, 100)),
        "wedge": rings([(200, 0), (290, 70), (200, 70)]),
    }
    zones = {
        "sawn": rings([(0, 0), *zigzag, (0, 100)]),
        "beside": rings([(191, -7), (380, 140), (380, -7)]),
    }
    (row,) = area_shares(
        make_shapes_df(spark, blocks, "geoid10"),
        make_shapes_df(spark, zones, "zone_label"),
        0.015,
    ).collect()
    assert tuple(row) == ("square", "sawn", pytest.approx(0.55, abs=0.015))
