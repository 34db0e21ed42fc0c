"""DuckDB SQL for the results of ``plans.located``."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from zonetally.plans.tagging_sql import (
    BLOCKS_INTERSECTING_AOI_SQL,
    BLOCKS_NEAR_PARKS_SQL,
    CENTER_BLOCKS,
    CENTROIDS,
    PARKS,
    POINTS,
    REGIONAL_LAYER_NAMES,
    TAG_PARCELS_WITH_BLOCKS_SQL,
    TAG_PARCELS_WITH_ZONES_SQL,
    DISTANCE_TO_SEGMENT,
    ZONES,
    band_index_sql,
    banded_segments_sql,
    point_in_polygon_sql,
    labelled,
)
from zonetally.plans.weights_sql import (
    divide_half_even_sql,
    units_per_parcel_sql,
    yearly_estimates_sql,
)

_TAGGED_PARCEL_UNITS = f"""(SELECT parcel_id, geoid10, coalesce(units, 0) AS units
    FROM ({TAG_PARCELS_WITH_BLOCKS_SQL}) LEFT JOIN {units_per_parcel_sql()} USING (parcel_id))"""


def _populated_blocks_sql(year: int) -> str:
    return f"(SELECT * FROM {yearly_estimates_sql([year])} WHERE hu > 0 OR gq > 0)"


def _allocation_sql(
    blocks: str, parcels: str, centroids: str, default_zone: str
) -> str:
    """Build the allocation subquery. All tables need ``geoid10`` and ``layer``; parcels and centroids also ``zone``."""
    return f"""(
WITH pieces AS (SELECT layer, geoid10, zone, sum(units)::BIGINT AS units FROM {parcels} GROUP BY ALL),
framed AS (
    SELECT layer, geoid10, hhp, gq, units, coalesce(c.zone, {default_zone}) AS centroid_zone,
        coalesce(p.zone, c.zone, {default_zone}) AS zone,
        count(*) OVER block AS n_rows, (sum(units) OVER block)::BIGINT AS block_units
    FROM {blocks} LEFT JOIN pieces p USING (layer, geoid10) LEFT JOIN {centroids} c USING (layer, geoid10)
    WINDOW block AS (PARTITION BY layer, geoid10))
SELECT *,
    CASE WHEN n_rows = 1 THEN 1 WHEN block_units > 0 THEN {divide_half_even_sql("units", "block_units")}
        WHEN zone = centroid_zone THEN 1 ELSE 0 END AS hh_ratio,
    hhp * hh_ratio AS hh_alloc, gq * (n_rows = 1)::INT AS gq_alloc, coalesce(gq, 0) > 0 AND n_rows > 1 AS needs_pick
FROM framed)"""


def _overlay_allocation_sql(
    layers: Mapping[str, str], year: int, label_fn: Callable[..., str] = labelled
) -> str:
    zone_expr = (
        "["
        + ", ".join(f"coalesce({column}, 'Not Available')" for column in layers)
        + "]"
    )
    return _allocation_sql(
        f"(SELECT *, '' AS layer FROM {_populated_blocks_sql(year)})",
        f"""(SELECT *, '' AS layer, {zone_expr} AS zone
            FROM {_TAGGED_PARCEL_UNITS} JOIN {label_fn(POINTS, layers)} ON id = parcel_id)""",
        f"(SELECT id AS geoid10, '' AS layer, {zone_expr} AS zone FROM {label_fn(CENTROIDS, layers)})",
        str(["Not Available"] * len(layers)),
    )


def points_near_boundaries_sql(points: str, shapes: str, distance: float) -> str:
    """Build a subquery of ``id``, ``layer`` and ``label`` for points within ``distance`` of a polygon ring."""
    return f"""(
SELECT DISTINCT id, layer, label
FROM {points} JOIN {banded_segments_sql(shapes, distance)} ON band = {band_index_sql("y")}
    AND x BETWEEN least(x1, x2) - {distance} AND greatest(x1, x2) + {distance}
WHERE {DISTANCE_TO_SEGMENT} <= {distance})"""


_ALLOCATION_COLUMNS = "hh_ratio, hh_alloc, gq_alloc, needs_pick"

ALLOCATE_REGION_FROM_GEOMETRY_SQL = f"""
SELECT geoid10, zone[1] AS county, zone[2] AS transit, zone[3] AS city, {_ALLOCATION_COLUMNS} FROM {_overlay_allocation_sql(REGIONAL_LAYER_NAMES, 2010)}"""

ALLOCATE_AOI_FROM_GEOMETRY_SQL = f"""
SELECT geoid10, zone[1] AS county, zone[2] AS center, {_ALLOCATION_COLUMNS}
FROM {_overlay_allocation_sql({"county": "county", "center": "center"}, 2010)} WHERE geoid10 IN {CENTER_BLOCKS}"""

ALLOCATE_GEOMETRY_WITH_PICKS_SQL = f"""
WITH marked AS (
    SELECT *, EXISTS (SELECT 1 FROM gq_picks p WHERE geog = 5 AND gqyes = 1 AND p.geoid10 = a.geoid10
        AND bcounty = zone[1] AND bsecfield = zone[2]) AS picked
    FROM {_overlay_allocation_sql({"county": "county", "transit": "transit"}, 2010)} a
    WHERE geoid10 IN (SELECT geoid10 FROM ({BLOCKS_INTERSECTING_AOI_SQL}) WHERE layer = 'transit'))
SELECT geoid10, zone[1] AS county, zone[2] AS transit, hh_ratio,
    if(gq > 0 AND (n_rows = 1 OR picked), 1, 0)::DOUBLE AS gq_ratio, hh_alloc, gq * gq_ratio AS gq_alloc,
    CASE WHEN NOT needs_pick THEN if(gq > 0, 'whole', 'none')
        ELSE ['open', 'settled', 'conflict'][1 + least(n_picked, 2)] END AS gq_status
FROM marked JOIN (SELECT geoid10, count(*) FILTER (picked) AS n_picked FROM marked GROUP BY ALL) USING (geoid10)"""

BOUNDARY_CHANGE_TRANSFERS_SQL = f"""
SELECT zone[1] AS from_city, zone[2] AS to_city, count(*) AS n_blocks, coalesce(sum(hh_alloc), 0) AS hh_moved
FROM {_overlay_allocation_sql({"from_city": "city", "to_city": "city_proposed"}, 2017)} WHERE zone[1] <> zone[2] GROUP BY ALL"""

COMPARE_CENTROID_METHOD_SQL = f"""
WITH crossed AS {_overlay_allocation_sql(REGIONAL_LAYER_NAMES, 2010)},
by_units AS (SELECT zone[3] AS city, zone[2] AS transit, sum(hh_alloc) AS split FROM crossed GROUP BY ALL),
by_centroid AS (
    SELECT centroid_zone[3] AS city, centroid_zone[2] AS transit, sum(hhp) AS whole
    FROM (SELECT DISTINCT geoid10, centroid_zone, hhp FROM crossed) GROUP BY ALL)
SELECT city, transit, coalesce(split, 0) AS hh_by_units, coalesce(whole, 0) AS hh_by_centroid,
    hh_by_centroid / nullif(hh_by_units, 0) AS centroid_factor
FROM by_units FULL JOIN by_centroid USING (city, transit)"""

_ALL_LAYERS_ALLOCATION = _allocation_sql(
    f"(SELECT *, unnest((SELECT list(DISTINCT layer) FROM zone_shapes)) AS layer FROM {_populated_blocks_sql(2017)})",
    f"""(SELECT *, coalesce(zone_label, 'Not Available') AS zone
        FROM {_TAGGED_PARCEL_UNITS} JOIN ({TAG_PARCELS_WITH_ZONES_SQL}) USING (parcel_id))""",
    f"(SELECT id AS geoid10, layer, min(label) AS zone FROM {point_in_polygon_sql(CENTROIDS, ZONES)} GROUP BY ALL)",
    "'Not Available'",
)

ZONE_POPULATIONS_ALL_LAYERS_SQL = f"""
SELECT layer, zone AS zone_label, count(*) AS n_blocks, coalesce(sum(hh_alloc), 0) AS hh_pop,
    coalesce(sum(gq_alloc), 0) AS gq_pop, coalesce(sum(gq) FILTER (needs_pick), 0) AS gq_pending
FROM {_ALL_LAYERS_ALLOCATION} GROUP BY ALL"""

REPUBLISH_CHANGED_LAYER_SQL = f"""
SELECT layer AS project, geoid10, zone AS zone_label, 1 AS run_no, {_ALLOCATION_COLUMNS} FROM {_ALL_LAYERS_ALLOCATION} WHERE layer <> 'city'
UNION ALL SELECT 'city', geoid10, zone[1], 2, {_ALLOCATION_COLUMNS} FROM {_overlay_allocation_sql({"city": "city_proposed"}, 2017)}"""


def _park_buffer_matches_sql(points: str) -> str:
    return f"(FROM {point_in_polygon_sql(points, PARKS)} UNION FROM {points_near_boundaries_sql(points, PARKS, 1320)})"


def _point_ids_near_parks_sql(points: str) -> str:
    return f"(SELECT id FROM {_park_buffer_matches_sql(points)})"


def _county_and_park_labels_sql(points: str, _: Mapping[str, str]) -> str:
    parks = f"(SELECT id, min(label) AS park FROM {_park_buffer_matches_sql(points)} GROUP BY id)"
    return f"(SELECT * FROM {labelled(points, {'county': 'county'})} LEFT JOIN {parks} USING (id))"


ALLOCATE_BUFFERED_AOI_SQL = f"""
SELECT geoid10, zone[1] AS county, zone[2] AS park, {_ALLOCATION_COLUMNS}
FROM {_overlay_allocation_sql({"county": "county", "park": "park"}, 2010, _county_and_park_labels_sql)}
WHERE geoid10 IN (SELECT geoid10 FROM ({BLOCKS_NEAR_PARKS_SQL}))"""

PARK_BUFFER_POPULATION_SQL = f"""
WITH units AS (
    SELECT geoid10, sum(units)::BIGINT AS total, sum(if(parcel_id IN {_point_ids_near_parks_sql(POINTS)}, units, 0))::BIGINT AS near
    FROM {_TAGGED_PARCEL_UNITS} GROUP BY geoid10)
SELECT countyfp10, tractce10, sum(coalesce(hhp, 0)) AS hh_total,
    sum(coalesce(hhp, 0) * CASE WHEN total > 0 THEN {divide_half_even_sql("near", "total")}
        WHEN geoid10 IN {_point_ids_near_parks_sql(CENTROIDS)} THEN 1 ELSE 0 END) AS hh_near
FROM {_populated_blocks_sql(2017)} LEFT JOIN units USING (geoid10) GROUP BY countyfp10, tractce10"""
