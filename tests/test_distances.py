"""Test buffered areas of interest and nearest-block search against exact brute-force results."""

import math
import random
from functools import cache

import pytest

from tests.support import brute_force
from tests.support.hamlet import OUTSIDE, box, rings
from tests.support.rows import assert_same_rows, table
from tests.test_geometry import generate_polygons, make_grid, make_shapes_df
from zonetally import Atlas, InputError, Layer, Publication, Region
from zonetally.operators import nearest
from zonetally.operators.grid import Grid
from zonetally.operators.nearest import with_nearest
from zonetally.operators.tagging import blocks_near
from zonetally.plans.tagging import blocks_near_parks
from zonetally.sources.outputs import Output
from zonetally.sources.tables import SCHEMAS, load_table

PARKS = {
    **dict(list(generate_polygons(7, n_stars=3).items())[:3]),
    "corridor": rings([(0, 7), (40, 39), (40, 40), (0, 8)]),
    "belt": rings(box(-30, -30, 70, 70), box(-8, -8, 48, 48)),
}
BLOCKS = {
    **{
        f"{x}_{y}": rings([(x, y), (x + 3, y + 1), (x, y + 2)])
        for x in range(-14, 55, 7)
        for y in range(-14, 55, 8)
    },
    "around_all": rings(box(-99, -99, 99, 99), box(-34, -40, 80, 80)),
    "under_all": rings(box(-99, -99, 99, 99)),
}


@cache
def squared_gaps():
    return {
        (block, park): brute_force.squared_polygon_distance(
            *map(brute_force.as_polygon, (BLOCKS[block], PARKS[park]))
        )
        for block in BLOCKS
        for park in PARKS
    }


def make_park_layer(spark, parks):
    return table(
        spark,
        SCHEMAS["zone_shapes"],
        [(0, "park", label, polygon) for label, polygon in parks],
    )


@pytest.mark.parametrize(
    "cell_size, distance", [(1, 5), (64, 5), ("quartered", 5), (8, 0), (8, 37.5)]
)
def test_distances_match_brute_force_on_any_grid(spark, cell_size, distance):
    reversed_parks = [
        (label, [ring[::-1] for ring in polygon]) for label, polygon in PARKS.items()
    ]
    zones = make_park_layer(
        spark,
        [
            *PARKS.items(),
            *reversed_parks,
            (None, BLOCKS["under_all"]),
            ("unmapped", None),
        ],
    )
    actual = blocks_near(
        make_shapes_df(spark, BLOCKS, "geoid10"),
        zones,
        Layer("park", distance),
        make_grid(spark, cell_size),
    )
    assert_same_rows(
        actual,
        [
            (*pair, math.sqrt(d_sq))
            for pair, d_sq in squared_gaps().items()
            if d_sq <= distance**2
        ],
    )


def test_buffer_has_round_corners_and_includes_boundary(spark):
    blocks = {
        "side": box(15, -50, 20, 50),
        "corner": box(13, 14, 20, 20),
        "past_corner": box(14, 14, 20, 20),
    }
    blocks = make_shapes_df(
        spark, {name: rings(outline) for name, outline in blocks.items()}, "geoid10"
    )
    actual = blocks_near(
        blocks,
        make_park_layer(spark, [("P", rings(box(0, 0, 10, 10)))]),
        Layer("park", 5),
    )
    assert_same_rows(actual, [("side", "P", 5.0), ("corner", "P", 5.0)])
    with pytest.raises(InputError, match="must be a distance"):
        Layer("park", -1)


def test_buffer_scoped_run_matches_full_run_within_aoi(spark, data_root, out_dir):
    data_dir = str(data_root / "sf0.01")
    layers = {"county": Layer("county"), "park": Layer("park", 1320)}
    region = Region.load(spark, data_dir, 2010)
    scoped = region.publish("parks", layers, out_dir, "park")
    unscoped = region.allocate(layers)
    aoi_blocks = Output(
        spark, f"{Publication(spark, out_dir, 'parks', 2010).folder}/aoi_blocks"
    ).read()

    assert_same_rows(
        scoped, unscoped.join(aoi_blocks, "geoid10", "left_semi").select(scoped.columns)
    )
    assert_same_rows(
        unscoped.join(aoi_blocks, "geoid10", "left_anti").select("park").distinct(),
        [(OUTSIDE,)],
    )
    blocks_near_parks(spark, data_dir, out_dir)
    assert_same_rows(load_table(spark, out_dir, "aoi_blocks"), aoi_blocks)


@pytest.mark.parametrize("cell_size", [0.25, 256, "quartered"])
def test_finds_nearest_block_at_any_distance(spark, cell_size):
    rng = random.Random(3)
    coords = [
        (float(rng.randint(-20, 60)), float(rng.randint(-20, 60))) for _ in range(120)
    ]
    coords += [
        (rng.gauss(0, 10.0**power), rng.gauss(0, 10.0**power)) for power in range(2, 9)
    ] * 2
    polygons = {
        label: brute_force.as_polygon(polygon)
        for label, polygon in generate_polygons(8, n_stars=5).items()
    }

    def find_nearest(x, y):
        dists = {
            label: math.sqrt(brute_force.squared_distance(polygon, x, y))
            for label, polygon in polygons.items()
        }
        return min(
            label for label in dists if dists[label] <= min(dists.values()) + 1e-6
        ), min(dists.values())

    points = table(
        spark,
        SCHEMAS["parcel_points"],
        [(-1, None, 1.0), *((n, *xy) for n, xy in enumerate(coords))],
    )
    atlas = Atlas.build(
        make_shapes_df(spark, generate_polygons(8, n_stars=5), "geoid10"),
        grid=make_grid(spark, cell_size),
    )
    actual = with_nearest(points, atlas).select("parcel_id", "geoid10", "distance")
    assert_same_rows(
        actual,
        [(-1, None, None), *((n, *find_nearest(*xy)) for n, xy in enumerate(coords))],
    )


def test_distant_point_searches_few_cells(spark, monkeypatch):
    blocks = [
        (f"{x:02d}_{y:02d}", rings(box(x, y, x + 1, y + 1)))
        for x in range(80)
        for y in range(80)
    ]
    atlas = Atlas.build(make_shapes_df(spark, blocks, "geoid10"), grid=Grid(1))
    row_counts = []
    join = nearest.salted_join
    monkeypatch.setattr(
        nearest,
        "salted_join",
        lambda df, *args: row_counts.append(df.count()) or join(df, *args),
    )
    actual = with_nearest(
        table(spark, SCHEMAS["parcel_points"], [(1, -3e6, -4e6), (2, 40.0, 81.0)]),
        atlas,
    )
    assert_same_rows(
        actual.select("parcel_id", "geoid10", "distance"),
        [(1, "00_00", 5e6), (2, "39_79", 1.0)],
    )
    assert max(row_counts) < 30


@pytest.mark.parametrize("too_many_edges", [False, True])
def test_tiled_search_of_dense_points_matches_brute_force(
    spark, monkeypatch, too_many_edges
):
    # Integer coordinates put many points on a boundary or equidistant from two blocks.
    blocks = {
        f"{x}_{y}": rings([(x, y), (x + 4, y), (x, y + 6)])
        for x in (0, 20, 40)
        for y in (0, 20)
    }
    coords = [(float(x), float(y)) for x in range(-16, 48) for y in range(32)] + [
        (-3e6, 4e6)
    ]
    polygons = {
        label: brute_force.as_polygon(polygon) for label, polygon in blocks.items()
    }

    def find_nearest(x, y):
        dist_sq, label = min(
            (brute_force.squared_distance(poly, x, y), label)
            for label, poly in polygons.items()
        )
        return label, math.sqrt(dist_sq)

    row_counts, join = [], nearest.salted_join
    monkeypatch.setattr(
        nearest,
        "salted_join",
        lambda df, *args: row_counts.append(df.count()) or join(df, *args),
    )
    if too_many_edges:
        monkeypatch.setattr(nearest, "_TILE_EDGES", 6)
    points = table(
        spark, SCHEMAS["parcel_points"], [(n, *xy) for n, xy in enumerate(coords)]
    )
    actual = with_nearest(
        points, Atlas.build(make_shapes_df(spark, blocks, "geoid10"), grid=Grid(8))
    )

    expected = [(n, *find_nearest(*xy)) for n, xy in enumerate(coords)]
    assert_same_rows(actual.select("parcel_id", "geoid10", "distance"), expected)
    assert (max(row_counts[:-1]) > len(coords) / 4) == too_many_edges


def test_tile_join_count_is_independent_of_map_extent(spark, monkeypatch):
    # The points span four districts. For many, the nearest block is in another district or outside all four.
    nearby_blocks = {
        f"{x}_{y}": rings([(x, y), (x + 4, y), (x, y + 6)])
        for x in (-70, 10, 40)
        for y in (-20, 66)
    }
    coords = [(float(x), float(y)) for x in range(-40, 40) for y in range(-32, 32)]
    polygons = {
        label: brute_force.as_polygon(polygon)
        for label, polygon in nearby_blocks.items()
    }

    def find_nearest(x, y):
        dist_sq, label = min(
            (brute_force.squared_distance(poly, x, y), label)
            for label, poly in polygons.items()
        )
        return label, math.sqrt(dist_sq)

    points = table(
        spark, SCHEMAS["parcel_points"], [(n, *xy) for n, xy in enumerate(coords)]
    )
    expected = [(n, *find_nearest(*xy)) for n, xy in enumerate(coords)]
    join = nearest.salted_join

    def count_tile_joins(width):
        columns = []
        monkeypatch.setattr(
            nearest,
            "salted_join",
            lambda df, *args: columns.extend(df.columns) or join(df, *args),
        )
        blocks = make_shapes_df(
            spark,
            {**nearby_blocks, "far": rings(box(width, 0, width + 4, 4))},
            "geoid10",
        )
        actual = with_nearest(points, Atlas.build(blocks, grid=Grid(8)))
        assert_same_rows(actual.select("parcel_id", "geoid10", "distance"), expected)
        return columns.count("tile")

    assert 0 < count_tile_joins(20_000) == count_tile_joins(300)
