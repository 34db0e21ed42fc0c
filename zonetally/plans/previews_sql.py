"""DuckDB SQL for the exact values that the ``plans.previews`` jobs approximate."""

from zonetally.plans.located_sql import points_near_boundaries_sql
from zonetally.plans.tagging_sql import POINTS, ZONES, point_in_polygon_sql
from zonetally.plans.weights_sql import WEIGHTED_PARCELS, units_per_parcel_sql

EXACT_ZONE_FOOTPRINT_SQL = """
SELECT ['county_zone', 'county', 'zone', 'region'][grouping(county_key, zone_key) + 1] AS grain, county_key, zone_key,
    count(*) AS n_rows, count(DISTINCT geoid10) AS n_blocks, count(DISTINCT parcel_id) AS n_parcels
FROM (SELECT *, coalesce(cntyname, 'Not Available') AS county_key, coalesce(code, 'Not Available') AS zone_key
    FROM parcels)
GROUP BY CUBE (county_key, zone_key) HAVING count(*) > 0"""

SORTED_DENSITIES_SQL = f"""
SELECT countyfp10, list_sort(list(hhp2010 / total)) AS densities
FROM block_estimates JOIN (SELECT geoid10, sum(units) AS total FROM {WEIGHTED_PARCELS} GROUP BY ALL) USING (geoid10)
WHERE total > 0 AND hhp2010 IS NOT NULL GROUP BY ALL"""

_POLYGONS = f"(SELECT layer, struct_pack(zone := label, part := hash(rings)) AS label, rings FROM {ZONES})"


def _zone_units_sql(set_operation: str) -> str:
    points = f"{point_in_polygon_sql(POINTS, _POLYGONS)} {set_operation} {points_near_boundaries_sql(POINTS, _POLYGONS, 50)}"
    return f"""(SELECT layer, zone, sum(units) AS units FROM (SELECT DISTINCT id, layer, label.zone FROM ({points}))
        JOIN {units_per_parcel_sql()} ON id = parcel_id GROUP BY ALL)"""


ZONE_UNIT_BOUNDS_SQL = f"""
SELECT layer, zone, coalesce(sure.units, 0) AS at_least, coalesce(possible.units, 0) AS at_most
FROM (SELECT DISTINCT layer, label AS zone FROM {ZONES})
    LEFT JOIN {_zone_units_sql("EXCEPT")} sure USING (layer, zone) LEFT JOIN {_zone_units_sql("UNION")} possible USING (layer, zone)"""
