"""DuckDB SQL equivalents of ``plans.tagging``. Point-in-polygon tests use ray casting against whole polygons."""

from __future__ import annotations

from collections.abc import Mapping

BLOCKS = "(SELECT DISTINCT 'block' AS layer, geoid10 AS label, rings FROM block_shapes WHERE rings IS NOT NULL)"
ZONES = """(SELECT DISTINCT layer, zone_label AS label, rings FROM zone_shapes
    WHERE rings IS NOT NULL AND zone_label IS NOT NULL)"""
POINTS = "(SELECT parcel_id AS id, x, y FROM parcel_points)"


def ring_segments_sql(shapes: str) -> str:
    """Return a subquery of every ring segment (x1, y1) to (x2, y2) in ``shapes``, with its polygon's x range."""
    return f"""(
SELECT layer, label, polygon, ring_no, west, east, tail.x AS x1, tail.y AS y1, head.x AS x2, head.y AS y2
FROM (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS tail, unnest(ring[2:]) AS head
    FROM (SELECT layer, label, hash(rings) AS polygon, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring,
            list_min([v.x FOR v IN rings[1]]) AS west, list_max([v.x FOR v IN rings[1]]) AS east
        FROM {shapes})))"""


def banded_segments_sql(shapes: str, margin: float = 0) -> str:
    """Return ``ring_segments_sql`` exploded to one row per horizontal ``band`` within ``margin`` of each segment."""
    min_band = band_index_sql(f"least(y1, y2) - {margin}")
    max_band = band_index_sql(f"greatest(y1, y2) + {margin}")
    return f"(SELECT *, unnest(generate_series({min_band}, {max_band})) AS band FROM {ring_segments_sql(shapes)})"


def band_index_sql(y: str) -> str:
    """Return the band index expression for a y coordinate. As a join key, it lets DuckDB skip most comparisons."""
    return f"floor(({y}) / 256)::BIGINT"


def point_in_polygon_sql(points: str, shapes: str) -> str:
    """Return a subquery of the distinct ``id``, ``layer`` and ``label`` rows where a shape contains a point."""
    return f"""(
SELECT DISTINCT id, layer, label
FROM {points} JOIN {banded_segments_sql(shapes)} ON band = {band_index_sql("y")} AND least(y1, y2) <= y AND y < greatest(y1, y2)
WHERE x BETWEEN west AND east AND ((x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)) * sign(y2 - y1) > 0
GROUP BY id, layer, label, polygon HAVING count(*) % 2 = 1)"""


def labelled(points: str, layers: Mapping[str, str]) -> str:
    """Return a subquery that adds a column per entry in ``layers`` with each point's minimum matching label."""
    label_exprs = ", ".join(
        f"min(label) FILTER (layer = '{layer}') AS {column}"
        for column, layer in layers.items()
    )
    return f"(SELECT * FROM {points} LEFT JOIN (SELECT id, {label_exprs} FROM {point_in_polygon_sql(points, ZONES)} GROUP BY id) USING (id))"


REGIONAL_LAYER_NAMES = {"county": "county", "transit": "transit", "city": "city"}

CENTROIDS = f"""(
WITH rings AS (
    SELECT label, ring_no, abs(sum((x1 + x2) * (y2 - y1))) / 2 AS area,
        sum((x1 * x1 + x1 * x2 + x2 * x2) * (y2 - y1)) / (3 * sum((x1 + x2) * (y2 - y1))) AS x,
        sum((y1 * y1 + y1 * y2 + y2 * y2) * (x2 - x1)) / (3 * sum((y1 + y2) * (x2 - x1))) AS y
    FROM {ring_segments_sql(BLOCKS)} GROUP BY label, polygon, ring_no),
signed AS (SELECT label, x, y, if(ring_no = 1, area, -area) AS weight FROM rings)
SELECT label AS id, sum(weight) AS area, sum(weight * x) / sum(weight) AS x, sum(weight * y) / sum(weight) AS y
FROM signed GROUP BY label)"""

TAG_PARCELS_WITH_BLOCKS_SQL = f"""
SELECT id AS parcel_id, min(label) AS geoid10 FROM {POINTS} LEFT JOIN {point_in_polygon_sql(POINTS, BLOCKS)} USING (id) GROUP BY id"""

TAG_PARCELS_WITH_ZONES_SQL = f"""
SELECT id AS parcel_id, layer, min(label) AS zone_label, count(label)::INT AS n_zones
FROM (SELECT id, unnest((SELECT list(DISTINCT layer) FROM zone_shapes)) AS layer FROM {POINTS})
    LEFT JOIN {point_in_polygon_sql(POINTS, ZONES)} USING (id, layer)
GROUP BY id, layer"""

BLOCK_CENTROID_LABELS_SQL = f"SELECT id AS geoid10, * EXCLUDE (id) FROM {labelled(CENTROIDS, REGIONAL_LAYER_NAMES)}"

_AOI_ZONES = f"(SELECT * FROM {ZONES} WHERE layer IN ('center', 'transit', 'park'))"


def _vertex_in_polygon_sql(inner_shapes: str, outer_shapes: str) -> str:
    vertices = f"""(SELECT DISTINCT rings[1][2].x AS x, rings[1][2].y AS y,
        struct_pack(layer := layer, label := label, x := x, y := y) AS id FROM {inner_shapes})"""
    return point_in_polygon_sql(vertices, outer_shapes)


_BLOCK_ZONE_INTERSECTIONS = f"""(
    SELECT z.layer, b.label AS geoid10, z.label
    FROM {banded_segments_sql(BLOCKS)} b JOIN {banded_segments_sql(_AOI_ZONES)} z ON b.band = z.band
        AND least(b.y1, b.y2) <= greatest(z.y1, z.y2) AND least(z.y1, z.y2) <= greatest(b.y1, b.y2)
        AND least(b.x1, b.x2) <= greatest(z.x1, z.x2) AND least(z.x1, z.x2) <= greatest(b.x1, b.x2)
    WHERE ((b.x2 - b.x1) * (z.y1 - b.y1) - (b.y2 - b.y1) * (z.x1 - b.x1))
            * ((b.x2 - b.x1) * (z.y2 - b.y1) - (b.y2 - b.y1) * (z.x2 - b.x1)) <= 0
        AND ((z.x2 - z.x1) * (b.y1 - z.y1) - (z.y2 - z.y1) * (b.x1 - z.x1))
            * ((z.x2 - z.x1) * (b.y2 - z.y1) - (z.y2 - z.y1) * (b.x2 - z.x1)) <= 0
    UNION SELECT layer, id.label, label FROM {_vertex_in_polygon_sql(BLOCKS, _AOI_ZONES)}
    UNION SELECT id.layer, label, id.label FROM {_vertex_in_polygon_sql(_AOI_ZONES, BLOCKS)})"""

BLOCKS_INTERSECTING_AOI_SQL = f"SELECT layer, geoid10, count(*)::INT AS n_zones FROM {_BLOCK_ZONE_INTERSECTIONS} GROUP BY ALL"

PARKS = f"(SELECT * FROM {ZONES} WHERE layer = 'park')"

_PROJECTION_FRACTION = """greatest(0, least(1,
    ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / nullif((x2 - x1) ** 2 + (y2 - y1) ** 2, 0)))"""
DISTANCE_TO_SEGMENT = f"sqrt((x - x1 - {_PROJECTION_FRACTION} * (x2 - x1)) ** 2 + (y - y1 - {_PROJECTION_FRACTION} * (y2 - y1)) ** 2)"


def _vertex_distances_sql(source_shapes: str, target_shapes: str, margin: float) -> str:
    """Return a subquery of the ``distance`` from each source (``owner``) vertex to nearby target (``label``) segments."""
    return f"""(
SELECT owner, label, {DISTANCE_TO_SEGMENT} AS distance
FROM (SELECT label AS owner, x1 AS x, y1 AS y FROM {ring_segments_sql(source_shapes)}) JOIN {banded_segments_sql(target_shapes, margin)}
    ON band = {band_index_sql("y")} AND x BETWEEN least(x1, x2) - {margin} AND greatest(x1, x2) + {margin})"""


BLOCKS_NEAR_PARKS_SQL = f"""
SELECT geoid10, park, min(distance) AS distance FROM (
    SELECT geoid10, label AS park, 0::DOUBLE AS distance FROM {_BLOCK_ZONE_INTERSECTIONS} WHERE layer = 'park'
    UNION ALL SELECT owner, label, distance FROM {_vertex_distances_sql(BLOCKS, PARKS, 1320)}
    UNION ALL SELECT label, owner, distance FROM {_vertex_distances_sql(PARKS, BLOCKS, 1320)})
WHERE distance <= 1320 GROUP BY geoid10, park"""

NEAREST_BLOCK_FOR_UNPLACED_PARCELS_SQL = f"""
WITH unplaced AS (
    SELECT parcel_id, x, y FROM parcel_points JOIN ({TAG_PARCELS_WITH_BLOCKS_SQL}) USING (parcel_id)
    WHERE geoid10 IS NULL),
measured AS (
    SELECT x, y, label, min({DISTANCE_TO_SEGMENT}) AS gap
    FROM (SELECT DISTINCT x, y FROM unplaced), {ring_segments_sql(BLOCKS)} GROUP BY x, y, label
    QUALIFY gap <= min(gap) OVER (PARTITION BY x, y) + 0.000001)
SELECT parcel_id, min(label) AS geoid10, min(gap) AS distance
FROM unplaced LEFT JOIN measured USING (x, y) GROUP BY ALL"""

PREPARE_REGIONAL_PARCELS_SQL = f"""
SELECT parcel_id, geoid10, county, transit, city
FROM ({TAG_PARCELS_WITH_BLOCKS_SQL}) JOIN {labelled(POINTS, REGIONAL_LAYER_NAMES)} ON id = parcel_id"""


def nearest_polygons_sql(points: str, shapes: str) -> str:
    """Return a subquery of the ``id``, nearest ``label`` and ``distance`` for each point with non-null coordinates."""
    return f"""(
WITH inside AS (SELECT id, min(label) AS label, 0::DOUBLE AS distance FROM {point_in_polygon_sql(points, shapes)} GROUP BY id),
measured AS (
    SELECT id, label, min({DISTANCE_TO_SEGMENT}) AS gap
    FROM (FROM {points} ANTI JOIN inside USING (id) WHERE x + y IS NOT NULL), {ring_segments_sql(shapes)} GROUP BY id, label
    QUALIFY gap <= min(gap) OVER (PARTITION BY id) + 0.000001)
FROM inside UNION ALL SELECT id, min(label), min(gap) FROM measured GROUP BY id)"""


_COUNTIES = f"(SELECT * FROM {ZONES} WHERE layer = 'county')"

PREPARE_SNAPPED_PARCELS_SQL = f"""
SELECT parcel_id, b.label AS geoid10, c.label AS county, transit, city,
    greatest(if(p.geoid10 IS NULL, b.distance, NULL), if(p.county IS NULL, c.distance, NULL)) AS snapped_by
FROM ({PREPARE_REGIONAL_PARCELS_SQL}) p
    LEFT JOIN (FROM {nearest_polygons_sql(POINTS, BLOCKS)} WHERE distance <= 300) b ON b.id = parcel_id
    LEFT JOIN (FROM {nearest_polygons_sql(POINTS, _COUNTIES)} WHERE distance <= 300) c ON c.id = parcel_id"""

CENTER_BLOCKS = (
    f"(SELECT geoid10 FROM ({BLOCKS_INTERSECTING_AOI_SQL}) WHERE layer = 'center')"
)

PREPARE_AOI_PARCELS_SQL = f"""
SELECT parcel_id, geoid10, county, center, if(geoid10 IN {CENTER_BLOCKS}, 1, 0) AS in_scope
FROM ({TAG_PARCELS_WITH_BLOCKS_SQL})
    JOIN {labelled(POINTS, {"county": "county", "center": "center"})} ON id = parcel_id"""
