"""DuckDB SQL equivalents of ``plans.worklists``."""

from zonetally.plans.allocation_sql import allocation
from zonetally.plans.tagging_sql import CENTROIDS, REGIONAL_LAYER_NAMES, labelled
from zonetally.plans.weights_sql import BLOCK_DEVELOPMENT_STATUS_SQL

NO_PARCEL_WORKLIST_SQL = """
SELECT geoid10, NULL::BIGINT AS n_parcels, NULL::BIGINT AS block_units, hu2010 AS hu, gq2010 AS gq
FROM block_estimates ANTI JOIN parcels USING (geoid10) WHERE hu2010 > 0 OR gq2010 > 0"""

UNDEVELOPED_SPLIT_WORKLIST_SQL = f"""
SELECT geoid10, n_parcels, block_units, hu, gq, n_pieces
FROM ({BLOCK_DEVELOPMENT_STATUS_SQL}) WHERE status = 'undeveloped_split'"""

GQ_SPLIT_WORKLIST_SQL = f"""
SELECT geoid10, county_key, zone_key, zone2_key, pop, hhp, gq, hu, ohu, hh_ratio, 0::DOUBLE AS gq_ratio, hh_alloc,
    n_pieces, 0 AS gqyes
FROM {allocation(6)} WHERE gq > 0 AND n_pieces > 1"""

GQ_SPLIT_COUNTIES_SQL = f"SELECT DISTINCT geoid10, county FROM {allocation(6)} WHERE gq > 0 AND n_pieces > 1"

ANSWER_CENTROID_WORKLISTS_SQL = f"""
WITH placed AS (
    SELECT id, county AS cntyname, coalesce(transit, 'Not Available') AS code, coalesce(city, (
        SELECT juris FROM parcels p ANTI JOIN (FROM zone_shapes WHERE layer = 'city') ON zone_label = juris
        WHERE p.cntyname = county AND juris IS NOT NULL GROUP BY juris ORDER BY count(*) DESC, juris LIMIT 1)) AS juris
    FROM {labelled(CENTROIDS, REGIONAL_LAYER_NAMES)})
SELECT worklist, geoid10, cntyname, juris, code, (
    SELECT cityid::BIGINT::VARCHAR AS number FROM parcels p WHERE p.juris = placed.juris AND cityid IS NOT NULL
    GROUP BY number ORDER BY count(*) DESC, number LIMIT 1) AS cityid
FROM (SELECT 'no_parcel' AS worklist, geoid10 FROM ({NO_PARCEL_WORKLIST_SQL})
    UNION ALL SELECT 'undeveloped', geoid10 FROM ({UNDEVELOPED_SPLIT_WORKLIST_SQL}))
LEFT JOIN placed ON id = geoid10"""

REVIEW_PRIORITY_BLOCKS_SQL = f"""
WITH tasks (task, geoid10) AS (
    (SELECT 'no_parcel', geoid10 FROM ({NO_PARCEL_WORKLIST_SQL})
        EXCEPT SELECT worklist, geoid10 FROM centroid_lookups)
    UNION ALL
    (SELECT 'undeveloped', geoid10 FROM ({UNDEVELOPED_SPLIT_WORKLIST_SQL})
        EXCEPT SELECT worklist, geoid10 FROM centroid_lookups)
    UNION ALL
    (SELECT 'gq', geoid10 FROM ({GQ_SPLIT_WORKLIST_SQL})
        EXCEPT SELECT 'gq', geoid10 FROM gq_picks WHERE geog = 6 AND gqyes = 1))
SELECT task, geoid10, countyfp10, coalesce(if(task = 'gq', gq2010, hhp2010), 0) AS people,
    (row_number() OVER (PARTITION BY countyfp10, task ORDER BY people DESC, geoid10))::INT AS priority
FROM tasks JOIN block_estimates USING (geoid10) QUALIFY priority <= 10"""
