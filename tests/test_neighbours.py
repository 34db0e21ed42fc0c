import random
from collections import defaultdict

import pytest

from tests.support import brute_force
from tests.support.hamlet import box, rings
from tests.support.rows import assert_same_rows, table
from zonetally.operators import neighbours
from zonetally.operators.neighbours import (
    build_adjacency_links,
    connected_components,
    nearest_labels,
)
from zonetally.sources.tables import SCHEMAS


def make_graph(spark, edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return (
        table(
            spark, "a string, b string, length double", [(*edge, 1.0) for edge in edges]
        ),
        adjacency,
    )


def groups(components):
    members = defaultdict(set)
    for node, root in components.collect():
        members[root].add(node)
    return sorted(map(sorted, members.values()))


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_connected_components_of_shuffled_path_star_and_isolated_pairs(
    spark, links_per_task
):
    nodes = [f"n{number:03d}" for number in range(600)]
    random.Random(1).shuffle(nodes)
    path = nodes[:400]
    spokes = nodes[400:560]
    paired = nodes[560:]
    edges = [
        *zip(path, path[1:]),
        *(("hub", spoke) for spoke in spokes),
        *zip(paired[::2], paired[1::2]),
    ]
    links, adjacency = make_graph(spark, edges)
    expected = sorted(map(sorted, brute_force.components(adjacency, adjacency)))
    assert groups(connected_components(links, links_per_task)) == expected


@pytest.mark.parametrize("links_per_task", [400, 10_000])
def test_nearest_labels_propagate_any_distance_and_break_ties_by_code_point(
    spark, links_per_task
):
    path = [f"n{number:03d}" for number in range(500)]
    links, adjacency = make_graph(
        spark, [*zip(path, path[1:]), ("n120", "n480"), ("island", "islet")]
    )
    labels = {"n000": "a", "n100": "Z", "unlinked": "A"}
    actual = nearest_labels(
        links, table(spark, "node string, label string", labels.items()), links_per_task
    )
    expected = brute_force.find_nearest_labels(labels, adjacency)
    assert expected["n050"] == ("Z", 50)
    assert_same_rows(
        actual,
        [
            (node, float(hops), label)
            for node, (label, hops) in expected.items()
            if hops
        ],
    )


def test_long_shuffled_path_does_not_need_one_iteration_per_node(spark):
    path = [f"n{number:04d}" for number in range(6_000)]
    random.Random(2).shuffle(path)
    links, _ = make_graph(spark, list(zip(path, path[1:])))
    actual = nearest_labels(
        links, table(spark, "node string, label string", [(path[0], "A")])
    )
    assert_same_rows(
        actual, [(node, float(hops), "A") for hops, node in enumerate(path) if hops]
    )


def test_each_iteration_searches_only_frontier_ranges(spark, monkeypatch):
    searched = []
    original = neighbours._ranges_to_search
    monkeypatch.setattr(
        neighbours,
        "_ranges_to_search",
        lambda *args: searched.append(original(*args)) or searched[-1],
    )
    path = [f"n{number:03d}" for number in range(600)]
    links, _ = make_graph(spark, list(zip(path, path[1:])))
    actual = nearest_labels(
        links,
        table(spark, "node string, label string", [(path[0], "A")]),
        links_per_task=200,
    )
    assert actual.count() == 599
    assert (
        len({range_id for ranges in searched for range_id in ranges}) == 6
        and max(map(len, searched)) <= 2
    )


def test_adjacency_includes_shared_edges_and_holes_but_not_corners(spark):
    shapes = [
        ("ring", rings(box(0, 0, 30, 30), box(10, 10, 20, 20))),
        ("in_hole", rings(box(10, 10, 20, 20)[::-1])),
        ("corner", rings(box(-5, -5, 0, 0))),
        *[(name, rings(box(30, 0, 40, 30))) for name in ("east", "east", "east_again")],
        ("beyond", rings(box(40, 0, 50, 30))),
    ]
    links = build_adjacency_links(table(spark, SCHEMAS["block_shapes"], shapes))
    actual = nearest_labels(
        links, table(spark, "node string, label string", [("in_hole", "x")])
    )
    assert_same_rows(
        actual.filter("node NOT LIKE 'segment%'").select("node", "distance"),
        [("ring", 1.0), ("east", 2.0), ("east_again", 2.0), ("beyond", 3.0)],
    )
