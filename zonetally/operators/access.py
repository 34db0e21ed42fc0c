"""Population accessibility metrics for a zone layer: coverage at multiple buffer distances, and zone catchments.

*Homes* are points with household population ``hh_pop``, as returned by ``downscaling.downscale_to_parcels``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.geography import NOT_AVAILABLE, InputError
from zonetally.operators.nearest import with_nearest_polygon
from zonetally.operators.tagging import Atlas, Layer, zone_polygons


def with_nearest_zone(
    points: DataFrame, zone_shapes: DataFrame, layer: str
) -> DataFrame:
    """Add the layer's nearest ``zone_label`` and its ``distance`` (0 inside) to stored points, with no distance limit.

    Ties go to the smallest label. Both columns are null if the point has no coordinates or the layer has no zones.
    """
    atlas = Atlas.build(zone_shapes=zone_shapes, layers={"zone_label": Layer(layer)})
    return with_nearest_polygon(points, atlas, "zone_label")


def access_curve(
    homes: DataFrame, areas: DataFrame, distances: Sequence[float]
) -> DataFrame:
    """Compute residents near a zone (``hh_near``) and their ``share`` of ``hh_total`` per area and ``within`` distance.

    Homes with a null ``distance`` count only towards the total. ``areas`` has one row per ``geoid10``, and its other
    columns are the grouping keys. Homes are pre-aggregated by block, so an area's cost scales with its block count.
    """
    limits = sorted(set(map(float, distances)))
    if not (limits and all(limit >= 0 for limit in limits)):
        raise InputError(f"not a list of distances: {distances}")
    is_near = {
        f"near_{i}": F.col("distance") <= limit for i, limit in enumerate(limits)
    }
    filters = is_near | {"hh_total": F.lit(True)}
    blocks = homes.groupBy("geoid10").agg(
        *(F.sum(F.when(filters[name], homes.hh_pop)).alias(name) for name in filters)
    )
    keys = areas.drop("geoid10").columns
    sums = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in filters)
    steps = (
        F.struct(F.lit(limit).alias("within"), F.col(name).alias("hh_near"))
        for limit, name in zip(limits, is_near)
    )
    curve = (
        blocks.join(areas, "geoid10")
        .groupBy(keys)
        .agg(*sums)
        .select(*keys, F.inline(F.array(*steps)), "hh_total")
    )
    return curve.withColumn("share", F.try_divide("hh_near", "hh_total"))


def summarize_catchments(
    homes: DataFrame, zone_shapes: DataFrame, layer: Layer
) -> DataFrame:
    """Compute catchment population, population within the buffer and weighted ``mean_distance`` per ``zone_label``.

    ``homes`` is the output of ``with_nearest_zone``. Unlike buffers, catchments count each resident exactly once.
    Zones with an empty catchment get zero totals, and residents without a location are grouped under 'Not Available'.
    """
    all_zones = zone_polygons(zone_shapes, [layer.name]).select("zone_label")
    assigned_homes = homes.select("zone_label", "hh_pop", "distance").fillna(
        {"zone_label": NOT_AVAILABLE}
    )
    return (
        assigned_homes.unionByName(all_zones, allowMissingColumns=True)
        .groupBy("zone_label")
        .agg(
            F.expr("coalesce(sum(hh_pop), 0) AS hh_total"),
            F.expr(
                f"coalesce(sum(hh_pop) FILTER (WHERE distance <= {float(layer.buffer)!r}D), 0) AS hh_near"
            ),
            F.expr(
                "try_divide(sum(hh_pop * distance), sum(hh_pop) FILTER (WHERE distance >= 0)) AS mean_distance"
            ),
        )
    )
