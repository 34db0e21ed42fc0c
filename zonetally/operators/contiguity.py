"""Block adjacency analysis: contiguous areas and label propagation from neighbouring blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.functions.numbers import null_safe_sum
from zonetally.operators.joins import salted_join
from zonetally.operators.neighbours import (
    build_adjacency_links,
    connected_components,
    nearest_labels,
)
from zonetally.runtime import materialize, run_concurrently


def find_contiguous_areas(
    block_list: DataFrame, block_shapes: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return each listed block with its connected component's id, block count and household population."""
    listed_blocks = block_list.select("geoid10").distinct()
    edges = build_adjacency_links(
        salted_join(block_shapes, listed_blocks, ["geoid10"], "left_semi")
    )
    roots = connected_components(edges).withColumnRenamed("node", "geoid10")
    members = materialize(
        listed_blocks.join(roots, "geoid10", "left")
        .join(blocks, "geoid10", "left")
        .selectExpr("geoid10", "coalesce(root, geoid10) AS root", "hhp")
    )
    cluster_stats = members.groupBy("root").agg(
        F.expr("min(geoid10) AS cluster_id"),
        F.expr("count(*) AS n_blocks"),
        null_safe_sum("hhp").alias("cluster_hhp"),
    )
    return salted_join(members, cluster_stats, ["root"]).select(
        "geoid10", "cluster_id", "n_blocks", "cluster_hhp"
    )


def most_frequent_label(parcels: DataFrame, label: str) -> DataFrame:
    """Return the most frequent parcel ``label`` per block, or null if all of the block's parcels are unlabelled."""
    counts = (
        parcels.filter("geoid10 IS NOT NULL")
        .groupBy("geoid10", F.col(label).alias("label"))
        .count()
    )
    return counts.groupBy("geoid10").agg(
        F.expr("min(struct(label IS NULL, -count, label)).label AS label")
    )


def label_from_neighbours(
    blocks: DataFrame, parcels: DataFrame, block_shapes: DataFrame, label: str
) -> DataFrame:
    """For each block without parcels, return the nearest labelled block's ``label`` and its distance in ``hops``."""
    block_labels, edges = run_concurrently(
        blocks.sparkSession,
        [
            lambda: materialize(most_frequent_label(parcels, label)),
            lambda: build_adjacency_links(block_shapes),
        ],
    )
    nearest = nearest_labels(
        edges,
        block_labels.filter("label IS NOT NULL").withColumnRenamed("geoid10", "node"),
    )
    inferred_labels = nearest.selectExpr(
        "node AS geoid10", f"label AS `{label}`", "int(distance) AS hops"
    )
    return (
        blocks.select("geoid10")
        .join(block_labels, "geoid10", "left_anti")
        .join(inferred_labels, "geoid10", "left")
    )
