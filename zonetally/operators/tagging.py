"""Label parcel points and blocks using spatial joins, replacing manual work in a desktop GIS."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.geography import InputError
from zonetally.operators.grid import Grid
from zonetally.operators.joins import salted_join
from zonetally.operators.polygons import (
    block_centroids,
    first_vertices,
    with_interior_points,
)
from zonetally.operators.weights import with_units
from zonetally.runtime import materialize

_IS_VALID_ZONE = "rings IS NOT NULL AND zone_label IS NOT NULL"


@dataclass(frozen=True)
class Layer:
    """A layer of the zone shapes, with an optional ``buffer`` distance around its zones."""

    name: str
    buffer: float = 0.0

    def __post_init__(self) -> None:
        if not 0 <= self.buffer < math.inf:
            raise InputError(
                f"the buffer of {self.name} must be a distance, not {self.buffer}"
            )


@dataclass(frozen=True)
class Atlas:
    """A spatial index of blocks and zone layers on a shared grid, so one join assigns all of a point's labels."""

    grid: Grid
    patches: DataFrame
    columns: tuple[str, ...]

    @classmethod
    def build(
        cls,
        block_shapes: DataFrame | None = None,
        zone_shapes: DataFrame | None = None,
        layers: Mapping[str, Layer] | None = None,
        grid: Grid | None = None,
    ) -> Atlas:
        """Build the index. Blocks provide ``geoid10``; ``layers`` maps additional column names to zone layers."""
        shapes = labelled_shapes(block_shapes, zone_shapes, layers)
        grid = grid or Grid.fitted_to(shapes)
        return cls(
            grid,
            grid.patches(shapes),
            (*(() if block_shapes is None else ["geoid10"]), *(layers or ())),
        )

    def tag(
        self,
        points: DataFrame,
        keys: Sequence[str] = ("parcel_id",),
        *,
        crowds_like: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per point, identified by ``keys``, with a label for each atlas column.

        Overlapping polygons resolve to the minimum label. Points with no match or no coordinates get null.
        """
        columns = dict.fromkeys([*keys, "x", "y"])
        matches = self.grid.locate(
            points.select(*columns), self.patches, "left", crowds_like=crowds_like
        )
        labels = (
            F.expr(f"min(if(target = '{column}', label, NULL)) AS {column}")
            for column in self.columns
        )
        return matches.groupBy(*keys).agg(*labels)

    def tag_centroids(self, block_shapes: DataFrame) -> DataFrame:
        """Return each block's area, centroid and the zones containing the centroid. Requires a zone-only atlas."""
        keys = ("geoid10", "area", "x", "y")
        return self.tag(
            block_centroids(block_shapes),
            keys,
            crowds_like=first_vertices(block_shapes),
        )

    def tag_sites(self, points: DataFrame, block_shapes: DataFrame) -> DataFrame:
        """Tag parcels and centroids in one join so shapes are tiled only once. Separate them with ``split_sites``."""
        skew_proxy = points.select("x", "y").union(first_vertices(block_shapes))
        return self.tag(
            sites(points, block_shapes),
            ("parcel_id", "centroid_of", "x", "y"),
            crowds_like=skew_proxy,
        )


def labelled_shapes(
    block_shapes: DataFrame | None,
    zone_shapes: DataFrame | None,
    layers: Mapping[str, Layer] | None,
) -> DataFrame:
    """Union blocks and zone layers into one shapes table, giving each polygon a ``label`` and ``target`` column."""
    shape_dfs = [_layer_shapes(zone_shapes, layers)] if layers else []
    if block_shapes is not None:
        shape_dfs.insert(
            0,
            block_shapes.selectExpr(
                "'geoid10' AS target", "geoid10 AS label", "rings", "0D AS reach"
            ),
        )
    return reduce(DataFrame.union, shape_dfs)


def lot_points(lots: DataFrame) -> DataFrame:
    """Return an interior point of the largest polygon per ``parcel_id``, or null coordinates if it has none."""
    points = with_interior_points(lots.select("parcel_id", "rings")).selectExpr(
        "parcel_id", "struct(area, x, y) AS at"
    )
    all_parcels = points.unionByName(lots.select("parcel_id"), allowMissingColumns=True)
    return all_parcels.groupBy("parcel_id").agg(
        F.expr("max(at).x AS x"), F.expr("max(at).y AS y")
    )


def sites(points: DataFrame, block_shapes: DataFrame) -> DataFrame:
    """Union parcel points with block centroids, which carry their block ID in ``centroid_of``."""
    centroids = block_centroids(block_shapes).selectExpr(
        "geoid10 AS centroid_of", "x", "y"
    )
    return points.select("parcel_id", "x", "y").unionByName(
        centroids, allowMissingColumns=True
    )


def split_sites(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split tagged ``sites`` into parcels and centroids. A centroid keeps its block ID even if outside that block."""
    centroids = tagged.filter("centroid_of IS NOT NULL").drop("parcel_id", "geoid10")
    parcels = tagged.filter("centroid_of IS NULL").drop("centroid_of")
    return parcels, centroids.withColumnRenamed("centroid_of", "geoid10")


def explode_layers(zone_shapes: DataFrame) -> Column:
    """Return a generator column that emits one row per distinct layer in ``zone_shapes``."""
    return F.explode(zone_shapes.agg(F.collect_set("layer")).scalar())


def alias_layers(zone_shapes: DataFrame, sources: Mapping[str, str]) -> DataFrame:
    """Copy source layers under alias names. An alias with a missing source becomes a layer with no zones."""
    aliases, layers = (
        F.lit(list(names)).cast("array<string>")
        for names in (sources, sources.values())
    )
    alias_column = F.explode(
        F.filter(aliases, lambda _, index: layers[index] == F.col("layer"))
    ).alias("layer")
    aliased_zones = zone_polygons(zone_shapes, list(sources.values())).select(
        alias_column, "zone_label", "rings"
    )
    placeholders = zone_shapes.sparkSession.range(1, numPartitions=1).select(
        F.explode(aliases).alias("layer")
    )
    return aliased_zones.unionByName(placeholders, allowMissingColumns=True)


def zone_polygons(
    zone_shapes: DataFrame, layers: Sequence[str] | None = None
) -> DataFrame:
    """Return the polygons with a non-null geometry and label, optionally filtered to ``layers``."""
    valid_zones = zone_shapes.filter(_IS_VALID_ZONE).select(
        "layer", "zone_label", "rings"
    )
    return (
        valid_zones
        if layers is None
        else valid_zones.filter(F.col("layer").isin(list(layers)))
    )


def ignored_polygons(
    block_shapes: DataFrame, zone_shapes: DataFrame, layers: Sequence[str]
) -> DataFrame:
    """Return the invalid polygon rows that tagging skips, with the ``reason``."""
    invalid_blocks = block_shapes.filter("rings IS NULL").selectExpr(
        "geoid10", "'no_rings' AS reason"
    )
    invalid_zones = zone_shapes.filter(F.col("layer").isin(list(layers))).filter(
        f"NOT ({_IS_VALID_ZONE})"
    )
    zone_reasons = invalid_zones.selectExpr(
        "layer", "shape_id", "if(rings IS NULL, 'no_rings', 'no_label') AS reason"
    )
    return zone_reasons.unionByName(invalid_blocks, allowMissingColumns=True)


def unplaced_parcels(tagged: DataFrame) -> DataFrame:
    """Return the tagged parcel points that matched no block, with the ``reason``."""
    reason = (
        "if(x IS NULL OR y IS NULL, 'no_coordinates', 'outside_every_block') AS reason"
    )
    return tagged.filter("geoid10 IS NULL").selectExpr("parcel_id", "x", "y", reason)


def zones_by_layer(points: DataFrame, zone_shapes: DataFrame) -> DataFrame:
    """Return the minimum ``zone_label`` and the count (``n_zones``) of containing zones per parcel point and layer."""
    zones = zone_polygons(zone_shapes)
    grid = Grid.fitted_to(zones)
    # The collected set is bounded by the number of zones overlapping at a point, regardless of dataset size.
    matches = (
        grid.locate(points, grid.patches(zones))
        .groupBy("parcel_id", "layer")
        .agg(F.expr("collect_set(zone_label) AS labels"))
    )
    parcel_layers = points.select(
        "parcel_id", explode_layers(zone_shapes).alias("layer")
    )
    return parcel_layers.join(matches, ["parcel_id", "layer"], "left").selectExpr(
        "parcel_id",
        "layer",
        "array_min(labels) AS zone_label",
        "coalesce(array_size(labels), 0) AS n_zones",
    )


def build_weighted_sites(
    points: DataFrame, units: DataFrame, block_shapes: DataFrame
) -> DataFrame:
    """Return deduplicated ``sites`` with parcel ``units``, flagging parcels with multiple points as ``scattered``."""
    distinct_points = (
        points.select("parcel_id", "x", "y").repartition("parcel_id").distinct()
    )
    parcels = distinct_points.selectExpr(
        "*", "count(*) OVER (PARTITION BY parcel_id) > 1 AS scattered"
    )
    centroids = block_centroids(block_shapes).selectExpr(
        "geoid10 AS centroid_of", "x", "y"
    )
    return with_units(parcels, units, unique=True).unionByName(
        centroids, allowMissingColumns=True
    )


def units_by_layer(
    weighted_sites: DataFrame, block_shapes: DataFrame, zone_shapes: DataFrame
) -> DataFrame:
    """Assign parcel ``units`` and block centroids (``is_centroid``) to a block and a ``zone_label`` per ``layer``.

    The materialized output of ``build_weighted_sites`` is spatially joined to all layers at once. The same task
    pre-aggregates parcels by block and zone combination before they are shuffled again or exploded by layer. A
    parcel with multiple points is counted once, under the minimum block ID and zone labels across its points.
    """
    blocks = block_shapes.selectExpr(
        "string(NULL) AS layer", "geoid10 AS zone_label", "rings"
    )
    shapes = blocks.union(zone_polygons(zone_shapes))
    located = (
        Grid.fitted_to(shapes)
        .with_holders(weighted_sites, shapes)
        .selectExpr(
            "coalesce(centroid_of, array_min(filter(holders, h -> h.layer IS NULL).zone_label)) AS geoid10",
            "sort_array(filter(holders, h -> h.layer IS NOT NULL)) AS zones",
            "centroid_of IS NOT NULL AS is_centroid",
            "if(scattered, struct(parcel_id), NULL) AS parcel",
            "units",
        )
    )
    units_agg = F.expr("if(parcel IS NULL, sum(units), max(units)) AS units")
    aggregated = materialize(
        located.groupBy("geoid10", "zones", "is_centroid", "parcel").agg(units_agg)
    )
    multipoint_parcels = (
        aggregated.filter("parcel IS NOT NULL")
        .groupBy("parcel", "is_centroid")
        .agg(
            F.expr("min(geoid10) AS geoid10"),
            F.expr("sort_array(flatten(collect_set(zones))) AS zones"),
            F.expr("max(units) AS units"),
        )
    )
    combined = (
        aggregated.filter("parcel IS NULL")
        .unionByName(multipoint_parcels)
        .filter("geoid10 IS NOT NULL")
    )
    per_layer = combined.select(
        "*",
        F.col("zones.layer").alias("layers"),
        explode_layers(zone_shapes).alias("layer"),
    )
    first_zone = "get(zones, int(array_position(layers, layer)) - 1)"
    return per_layer.selectExpr(
        "geoid10",
        "layer",
        f"{first_zone}.zone_label AS zone_label",
        "is_centroid",
        "units",
    )


def summarize_zone_overlaps(
    points: DataFrame, zone_shapes: DataFrame, units: DataFrame
) -> DataFrame:
    """Count the parcels and housing units shared by each pair of zones within a layer.

    Parcels are pre-aggregated by zone combination, so pairs are generated once per combination.
    """
    zones = zone_polygons(zone_shapes)
    grid = Grid.fitted_to(zones)
    multi_zone_parcels = (
        grid.locate(points, grid.patches(zones))
        .groupBy("parcel_id", "layer")
        .agg(F.expr("sort_array(collect_set(zone_label)) AS labels"))
        .filter("size(labels) > 1")
    )
    combinations = (
        with_units(multi_zone_parcels, units, unique=True)
        .groupBy("layer", "labels")
        .agg(F.expr("count(*) AS n_parcels"), F.expr("sum(units) AS units"))
    )
    pairs = combinations.selectExpr(
        "*", "posexplode(labels) AS (place, label_a)"
    ).selectExpr("*", "explode(slice(labels, place + 2, size(labels))) AS label_b")
    return pairs.groupBy("layer", "label_a", "label_b").agg(
        F.expr("sum(n_parcels) AS n_parcels"), F.expr("sum(units) AS units")
    )


def blocks_touching(
    block_shapes: DataFrame,
    zone_shapes: DataFrame,
    layers: Sequence[str],
    grid: Grid | None = None,
) -> DataFrame:
    """Return the blocks that intersect or touch a zone in each layer, with the number of such zones (``n_zones``)."""
    blocks = block_shapes.select("geoid10", "rings")
    zones = zone_polygons(zone_shapes, layers)
    grid = grid or Grid.fitted_to(blocks.select("rings").union(zones.select("rings")))
    pairs = grid.intersecting(blocks, zones)
    return pairs.groupBy("layer", "geoid10").agg(
        F.expr("int(count(DISTINCT zone_label)) AS n_zones")
    )


def blocks_near(
    block_shapes: DataFrame,
    zone_shapes: DataFrame,
    layer: Layer,
    grid: Grid | None = None,
) -> DataFrame:
    """Return the block and ``zone_label`` pairs within the layer's buffer distance, with their ``distance``.

    Any point that an ``Atlas`` tags with the label lies either in one of these blocks or outside all blocks.
    """
    blocks = block_shapes.selectExpr("geoid10", "rings", "0D AS reach")
    zones = (
        zone_polygons(zone_shapes, [layer.name])
        .drop("layer")
        .withColumn("reach", F.lit(float(layer.buffer)))
    )
    return (grid or Grid.fitted_to(blocks.union(zones))).within_reach(blocks, zones)


def aoi_block_list(
    block_shapes: DataFrame,
    zone_shapes: DataFrame,
    aoi: Layer,
    grid: Grid | None = None,
) -> DataFrame:
    """Return the distinct blocks that intersect or touch an area of interest, including its buffer."""
    if aoi.buffer:
        return (
            blocks_near(block_shapes, zone_shapes, aoi, grid)
            .select("geoid10")
            .distinct()
        )
    return blocks_touching(block_shapes, zone_shapes, [aoi.name], grid).select(
        "geoid10"
    )


def flag_scope(parcels: DataFrame, aoi_blocks: DataFrame) -> DataFrame:
    """Set ``in_scope`` on every parcel in ``aoi_blocks``, even those outside the AOI, to avoid partial blocks."""
    flags = aoi_blocks.select("geoid10").distinct().selectExpr("*", "1 AS in_scope")
    return salted_join(parcels.drop("in_scope"), flags, ["geoid10"], "left").fillna(
        {"in_scope": 0}
    )


def _layer_shapes(zone_shapes: DataFrame, layers: Mapping[str, Layer]) -> DataFrame:
    """Explode each polygon into one row per target column mapped to its layer."""
    targets = defaultdict(list)
    for column, layer in layers.items():
        targets[layer.name].append(
            F.struct(
                F.lit(column).alias("target"), F.lit(float(layer.buffer)).alias("reach")
            )
        )
    target_map = F.create_map(
        *chain.from_iterable(
            (F.lit(name), F.array(*specs)) for name, specs in targets.items()
        )
    )
    exploded = zone_polygons(zone_shapes, list(targets)).select(
        "*", F.inline(target_map[F.col("layer")])
    )
    return exploded.selectExpr("target", "zone_label AS label", "rings", "reach")
