"""Build the block adjacency graph and compute its connected components and nearest labels.

Both algorithms range-partition the links by block id, which follows counties and tracts. Each task
resolves all paths within its partition, and Spark then merges the results. The number of iterations
therefore depends on how many partitions a path crosses, not on its length in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.operators.joins import hot_keys, salted_join
from zonetally.operators.polygons import polygon_edges
from zonetally.runtime import ScratchSpace, materialize, register_pickle_by_value

register_pickle_by_value(__name__)

LINKS_PER_TASK = 500_000
_MIN_LINKS_PER_TASK = 50_000

_ENDPOINT_COLUMNS = ["x1", "y1", "x2", "y2"]


def build_adjacency_links(block_shapes: DataFrame) -> DataFrame:
    """Build links (``a``, ``b``, ``length``) between blocks whose rings share a segment.

    A segment has two sides unless polygons are duplicated or overlap. In that case it becomes a virtual
    node at distance 0.5 from each of its blocks, which preserves distances without linking every pair.
    """
    block_edges = polygon_edges(block_shapes.select("geoid10", "rings")).select(
        "geoid10", "edge.*"
    )
    segments = block_edges.groupBy(*_ENDPOINT_COLUMNS).agg(
        F.expr("min(geoid10) AS a"),
        F.expr("max(geoid10) AS b"),
        F.expr("count(*) AS n_sides"),
    )
    shared_segments = materialize(
        segments.where("a != b")
        .selectExpr(
            "a",
            "b",
            f"if(n_sides > 2, struct({', '.join(_ENDPOINT_COLUMNS)}), NULL) AS crowded",
        )
        .distinct()
    )
    direct_links = shared_segments.where("crowded IS NULL").selectExpr(
        "a", "b", "1D AS length"
    )
    overlap_segments = shared_segments.where("crowded IS NOT NULL").select("crowded.*")
    if overlap_segments.isEmpty():
        return direct_links
    # Adding zero normalizes -0.0 to 0.0, so each segment gets a single node id.
    node_id = f"concat_ws(' ', 'segment', {', '.join(f'{column} + 0D' for column in _ENDPOINT_COLUMNS)})"
    overlap_edges = block_edges.distinct().join(
        overlap_segments, _ENDPOINT_COLUMNS, "left_semi"
    )
    return direct_links.union(
        materialize(
            overlap_edges.selectExpr(
                "geoid10 AS a", f"{node_id} AS b", "0.5D AS length"
            )
        )
    )


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each linked ``node`` with the ``root`` that identifies its connected component.

    Each iteration contracts nodes into the lowest-ranked node reachable within a partition. Ranks are
    hashes, reseeded every iteration, so the graph shrinks by a steady factor regardless of id order.
    """
    with ScratchSpace(links.sparkSession) as scratch:
        links, root_mappings = links.select("a", "b"), []
        while n_partitions := _choose_partition_count(links, links_per_task):
            seed = len(root_mappings)
            ranked = links.selectExpr(
                "*", f"xxhash64({seed}, a) AS a_rank", f"xxhash64({seed}, b) AS b_rank"
            )
            local_components = _partition_by_range(
                ranked, n_partitions, "a", "b"
            ).mapInPandas(
                _components_in_partition, "node string, root string, root_rank bigint"
            )
            if n_partitions == 1:
                root_mappings.append(local_components.drop("root_rank"))
                break
            roots = scratch.materialize(
                local_components.groupBy("node").agg(
                    F.expr("min_by(root, root_rank) AS root")
                )
            )
            root_mappings.append(roots)
            links = scratch.materialize(_contract_links(links, roots))

        components = (
            root_mappings.pop()
            if root_mappings
            else links.selectExpr("a AS node", "b AS root")
        )
        for earlier_roots in reversed(root_mappings):
            later_roots = components.selectExpr("node AS root", "root AS later_root")
            components = salted_join(
                earlier_roots, later_roots, ["root"], "left"
            ).selectExpr("node", "coalesce(later_root, root) AS root")
        return materialize(components)


def nearest_labels(
    links: DataFrame, labelled: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return the ``distance`` and ``label`` of the nearest ``labelled`` node for each reachable unlabelled ``node``.

    Ties go to the smallest label. Links are range-partitioned once. Each iteration searches only the
    partitions containing a link from a node that improved in the previous iteration.
    """
    directed_links = links.selectExpr(
        "stack(2, a, b, b, a) AS (origin, node)", "length"
    )
    hot = hot_keys(directed_links, ["origin"])
    links_to_unlabelled = salted_join(
        directed_links, labelled.select("node"), ["node"], "left_anti", hot=hot
    )
    origins = labelled.selectExpr("node AS origin", "label")
    with ScratchSpace(links.sparkSession) as scratch:
        search_links = scratch.materialize(
            salted_join(links_to_unlabelled, origins, ["origin"], "left", hot=hot)
        )
        onward = search_links.where("label IS NULL").drop("label")
        n_partitions = _choose_partition_count(onward, links_per_task)
        partitioned = _partition_by_range(
            onward, n_partitions, "origin", "node"
        ).withColumn("range_no", F.spark_partition_id())
        onward = scratch.materialize(partitioned)

        first_hops = search_links.where("label IS NOT NULL").selectExpr(
            "node", "length AS distance", "label"
        )
        reached = _nearest(first_hops.selectExpr("*", "true AS improved"))
        while active_ranges := _ranges_to_search(onward, reached, hot):
            frontier = reached.where("improved").selectExpr(
                "node AS origin", "distance", "label"
            )
            seeded = salted_join(
                onward.where(F.col("range_no").isin(active_ranges)),
                frontier,
                ["origin"],
                "left",
                hot=hot,
            )
            local_nearest = seeded.groupBy("range_no").applyInPandas(
                _nearest_labels_in_partition,
                "node string, distance double, label string",
            )
            candidates = reached.withColumn("improved", F.lit(False)).union(
                local_nearest.selectExpr("*", "true")
            )
            reached = scratch.materialize(_nearest(candidates))
            if n_partitions == 1:
                break
        return materialize(reached.drop("improved"))


def _ranges_to_search(
    onward: DataFrame, reached: DataFrame, hot: dict[int, float]
) -> list[int]:
    frontier = reached.where("improved").selectExpr("node AS origin")
    active_links = salted_join(
        onward.select("origin", "range_no"), frontier, ["origin"], "left_semi", hot=hot
    )
    return [
        range_no for (range_no,) in active_links.select("range_no").distinct().collect()
    ]


def _choose_partition_count(links: DataFrame, links_per_task: int) -> int:
    """Choose enough partitions to respect ``links_per_task`` and, if worthwhile, use all cores; 0 if there are no links."""
    n_links = links.count()
    n_cores = links.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        max(n_links / links_per_task, min(n_links / _MIN_LINKS_PER_TASK, n_cores))
    )


def _partition_by_range(
    links: DataFrame, n_partitions: int, *columns: str
) -> DataFrame:
    """Range-partition the links, skipping boundary sampling for a single partition."""
    return (
        links.repartitionByRange(n_partitions, *columns)
        if n_partitions > 1
        else links.repartition(1)
    )


def _contract_links(links: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace link endpoints with their roots, dropping self-loops and duplicates."""
    with_roots = links
    for endpoint in ("a", "b"):
        root_lookup = roots.selectExpr(
            f"node AS {endpoint}", f"root AS {endpoint}_root"
        )
        with_roots = salted_join(
            with_roots, root_lookup, [endpoint], hot=hot_keys(links, [endpoint])
        )
    cross_links = with_roots.where("a_root != b_root")
    return cross_links.selectExpr(
        "least(a_root, b_root) AS a", "greatest(a_root, b_root) AS b"
    ).distinct()


def _nearest(candidates: DataFrame) -> DataFrame:
    best = candidates.groupBy("node").agg(
        F.expr("min(struct(distance, label, improved)) AS best")
    )
    return best.select("node", "best.*")


def _components_in_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Find local components by hooking trees to lower-ranked roots and compressing paths until convergence."""
    if not (frames := list(batches)):
        return
    links = pd.concat(frames)
    endpoints = pd.DataFrame(
        {"node": np.r_[links.a, links.b], "rank": np.r_[links.a_rank, links.b_rank]}
    )
    nodes = endpoints.drop_duplicates("node").sort_values(["rank", "node"])
    node_ids = pd.Index(nodes["node"])
    ranks = nodes["rank"].to_numpy()
    a = node_ids.get_indexer(links.a)
    b = node_ids.get_indexer(links.b)
    root = np.arange(len(node_ids))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pd.DataFrame(
        {"node": node_ids, "root": node_ids[root], "root_rank": ranks[root]}
    )


def _nearest_labels_in_partition(steps: pd.DataFrame) -> pd.DataFrame:
    """Find shortest paths from all labelled origins, relaxing the whole frontier's links at once until convergence."""
    endpoints, node_ids = pd.factorize(np.r_[steps.origin, steps.node])
    origins, targets = np.split(endpoints, 2)
    label_ranks, labels = pd.factorize(steps.label, sort=True)
    # Distances are multiples of 0.5, so (distance, label) can be packed into one integer sort key.
    distance_scale = 2 * len(labels)
    unreached = np.iinfo(np.int64).max
    best = np.full(len(node_ids), unreached)
    is_seed = label_ranks >= 0
    best[origins[is_seed]] = (
        steps.distance.to_numpy()[is_seed] * distance_scale + label_ranks[is_seed]
    )

    by_origin = np.argsort(origins)
    targets = targets[by_origin]
    lengths = (steps.length.to_numpy()[by_origin] * distance_scale).astype(np.int64)
    link_offsets = np.searchsorted(origins[by_origin], np.arange(len(node_ids) + 1))
    frontier = np.flatnonzero(best < unreached)
    while len(frontier):
        out_degrees = link_offsets[frontier + 1] - link_offsets[frontier]
        links = np.arange(out_degrees.sum()) + np.repeat(
            link_offsets[frontier + 1] - out_degrees.cumsum(), out_degrees
        )
        candidates = np.repeat(best[frontier], out_degrees) + lengths[links]
        frontier = np.unique(targets[links][candidates < best[targets[links]]])
        np.minimum.at(best, targets[links], candidates)

    reached = np.flatnonzero(best < unreached)
    half_steps, label_ranks = np.divmod(best[reached], len(labels))
    return pd.DataFrame(
        {
            "node": node_ids[reached],
            "distance": half_steps / 2,
            "label": labels[label_ranks],
        }
    )
