"""DuckDB SQL for the results of ``plans.series`` and the staged block lists used as their input.

SQL cannot parse the delivered files, so these queries expect ``delivered_headers`` with the ``field_names`` of
every complete dBase file, and ``delivered_records`` with a ``fields`` map per record.
"""

from __future__ import annotations

from zonetally.plans.allocation_sql import allocation
from zonetally.plans.weights_sql import yearly_estimates_sql

STAGE_AOI_BLOCKS_DBF_SQL = """
SELECT delivery_id, project, fields['geoid10'] AS geoid10, count(*) AS n_records
FROM delivered_records JOIN aoi_deliveries USING (delivery_id) WHERE fields['geoid10'] IS NOT NULL GROUP BY ALL"""

_LATEST_BLOCK_LISTS = f"""(
FROM ({STAGE_AOI_BLOCKS_DBF_SQL}) JOIN (
    SELECT delivery_id, geog FROM aoi_deliveries JOIN delivered_headers USING (delivery_id)
    WHERE list_contains(field_names, 'geoid10')
    QUALIFY row_number() OVER (PARTITION BY project ORDER BY received_at DESC, delivery_id DESC) = 1)
USING (delivery_id))"""

_ALL_PARCELS_IN_SCOPE = "(SELECT * REPLACE (1 AS in_scope) FROM parcels)"
_ALL_BLOCKS_ALLOCATION = " UNION ALL ".join(
    f"SELECT {mode} AS geog, * FROM {allocation(mode, parcels=_ALL_PARCELS_IN_SCOPE, aoi_blocks='block_estimates')}"
    for mode in (2, 3, 4, 5)
)

STUDY_AREA_POPULATIONS_SQL = f"""
SELECT project, delivery_id, geog, county_key, zone_key, if(geog = 4, zone2_key, NULL) AS zone2_key,
    count(DISTINCT geoid10) AS n_blocks, coalesce(sum(hh_alloc), 0) AS hh_pop, coalesce(sum(gq_alloc), 0) AS gq_pop
FROM {_LATEST_BLOCK_LISTS} JOIN ({_ALL_BLOCKS_ALLOCATION}) USING (geog, geoid10) GROUP BY ALL"""

_ZONE_FIELDS = """(
SELECT unnest(['juris', 'anxcity', 'add_remove', 'code', 'cityid']) AS name
UNION SELECT unnest(field_names) FROM delivered_headers JOIN deliveries USING (delivery_id) WHERE kind = 'parcels'
EXCEPT SELECT unnest(['parcel_id', 'geoid10', 'cntyname', 'filter']))"""

_PARCELS_WITH_ALL_FIELDS = """(
SELECT parcel_id, geoid10, cntyname, MAP {
    'juris': juris, 'anxcity': anxcity, 'add_remove': add_remove, 'code': code,
    'cityid': cityid::BIGINT::VARCHAR} AS fields
FROM parcels ANTI JOIN delivered_parcels USING (parcel_id)
UNION ALL
SELECT parcel_id, geoid10, cntyname, fields
FROM delivered_parcels JOIN delivered_records USING (delivery_id, record_no) JOIN deliveries USING (delivery_id)
WHERE parcel_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY received_at DESC, delivery_id DESC, record_no DESC) = 1)"""

_ALL_FIELDS_ALLOCATION = allocation(
    1,
    picks=False,
    lookups="(FROM centroid_lookups LIMIT 0)",
    estimates=f"(SELECT * REPLACE (name || '/' || geoid10 AS geoid10) FROM {yearly_estimates_sql([2010])}, {_ZONE_FIELDS})",
    parcels=f"""(SELECT parcel_id, name || '/' || geoid10 AS geoid10, cntyname, fields[name] AS juris
        FROM {_PARCELS_WITH_ALL_FIELDS}, {_ZONE_FIELDS})""",
)

ALLOCATE_BY_NAMED_FIELDS_SQL = f"""
SELECT name AS zone_field, geoid10[length(name) + 2:] AS geoid10, county_key, zone_key,
    hh_ratio, gq_ratio, hh_alloc, gq_alloc
FROM {_ALL_FIELDS_ALLOCATION}"""
