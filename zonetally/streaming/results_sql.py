"""DuckDB SQL for the expected result of each streaming job after all input is processed."""

from zonetally.plans.allocation_sql import allocation
from zonetally.plans.tagging_sql import PREPARE_REGIONAL_PARCELS_SQL
from zonetally.plans.updates_sql import (
    MERGE_BUILDING_CHANGES_SQL,
    MERGE_ESTIMATE_REVISIONS_SQL,
)

STREAM_PARCEL_TAGGING_SQL = f"""
SELECT geoid10, county, transit, city, count(*) AS n_parcels, count(*) OVER (PARTITION BY geoid10) AS n_pieces
FROM ({PREPARE_REGIONAL_PARCELS_SQL}) WHERE geoid10 IS NOT NULL GROUP BY geoid10, county, transit, city"""

STREAM_PARCEL_UNITS_SQL = f"""
WITH touched AS (
    SELECT parcel_id FROM building_changes WHERE change_type IN ('add', 'update')
    UNION SELECT parcel_id FROM buildings SEMI JOIN building_changes USING (building_id))
SELECT parcel_id, count(building_id) AS n_buildings,
    if(count(residential_units) = n_buildings, coalesce(sum(residential_units), 0), 0)::BIGINT AS units
FROM touched LEFT JOIN ({MERGE_BUILDING_CHANGES_SQL}) USING (parcel_id)
WHERE parcel_id IS NOT NULL GROUP BY parcel_id"""

STREAM_MONTHLY_NEW_UNITS_SQL = """
WITH additions AS (
    SELECT DISTINCT *, epoch_us(received_at) - epoch_us(changed_at) > 30 * 24 * 3600e6 AS late
    FROM building_changes WHERE change_type = 'add')
SELECT coalesce(first_juris, 'Not Available') AS juris, strftime(changed_at, '%Y-%m') AS change_month,
    count(*) FILTER (NOT late) AS n_added,
    coalesce(sum(residential_units) FILTER (NOT late), 0)::BIGINT AS units_added, count(*) FILTER (late) AS n_late
FROM additions LEFT JOIN (SELECT parcel_id, min(juris) AS first_juris FROM parcels GROUP BY ALL) USING (parcel_id)
GROUP BY ALL"""

STREAM_GQ_REVIEW_PROGRESS_SQL = f"""
WITH blocks AS (
    SELECT geoid10, countyfp10, gq, sum(gq_ratio) AS n_chosen FROM {allocation(6)}
    WHERE gq > 0 AND n_pieces > 1 GROUP BY ALL)
SELECT countyfp10, CASE n_chosen WHEN 0 THEN 'open' WHEN 1 THEN 'settled' ELSE 'conflict' END AS status,
    count(*) AS n_blocks, sum(gq) AS gq_pop
FROM blocks GROUP BY ALL"""

# Like MERGE_ESTIMATE_REVISIONS_SQL, this expects the parsed files as the table delivered_estimates.
STREAM_JURISDICTION_POPULATION_SQL = f"""
SELECT est_year, zone_key AS juris, count(DISTINCT geoid10) AS n_blocks,
    coalesce(sum(hh_alloc), 0) AS hh_pop, coalesce(sum(gq_alloc), 0) AS gq_pop
FROM {allocation(1, estimates=f"({MERGE_ESTIMATE_REVISIONS_SQL})")} GROUP BY ALL"""
