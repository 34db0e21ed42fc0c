"""DuckDB reference SQL for ``plans.access``. Computes the distance from every point to every edge by brute force."""

from zonetally.plans.downscaling_sql import PARCEL_POPULATION_ESTIMATES_SQL
from zonetally.plans.tagging_sql import PARKS, POINTS, nearest_polygons_sql

PARCEL_PARK_DISTANCES_SQL = f"""
SELECT id AS parcel_id, label AS zone_label, distance
FROM {POINTS} LEFT JOIN {nearest_polygons_sql(POINTS, PARKS)} USING (id)"""

_HOME_DISTANCES_SQL = f"""(
WITH homes AS MATERIALIZED (
    SELECT concat(geoid10, '/', parcel_id) AS id, geoid10, x, y, hh_pop FROM ({PARCEL_POPULATION_ESTIMATES_SQL}))
FROM homes LEFT JOIN {nearest_polygons_sql("(SELECT id, x, y FROM homes)", PARKS)} USING (id))"""

PARK_ACCESS_CURVE_SQL = f"""
SELECT countyfp10, walk AS "within", coalesce(sum(hh_pop) FILTER (distance <= walk), 0) AS hh_near,
    coalesce(sum(hh_pop), 0) AS hh_total, hh_near / nullif(hh_total, 0) AS share
FROM (SELECT *, unnest([660, 1320, 2640, 5280])::DOUBLE AS walk FROM {_HOME_DISTANCES_SQL})
    JOIN block_estimates USING (geoid10)
GROUP BY countyfp10, walk"""

PARK_CATCHMENTS_SQL = f"""
SELECT coalesce(label, 'Not Available') AS zone_label, coalesce(sum(hh_pop), 0) AS hh_total,
    coalesce(sum(hh_pop) FILTER (distance <= 1320), 0) AS hh_near,
    sum(hh_pop * distance) / nullif(hh_total, 0) AS mean_distance
FROM {_HOME_DISTANCES_SQL} FULL JOIN (SELECT DISTINCT label FROM {PARKS}) USING (label) GROUP BY zone_label"""
