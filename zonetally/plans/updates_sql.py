"""DuckDB SQL equivalents of ``plans.updates``.

SQL cannot parse the delivered files, so queries that depend on them expect the valid records
in the ``delivered_parcels`` and ``delivered_estimates`` tables.
"""

from zonetally.plans.allocation_sql import TWO_LABEL_COLUMNS, allocation
from zonetally.plans.weights_sql import ALL_YEARS, yearly_estimates_sql

MERGE_BUILDING_CHANGES_SQL = """
SELECT building_id, parcel_id, residential_units, NULL::BIGINT AS last_change_id
FROM buildings ANTI JOIN building_changes USING (building_id)
UNION ALL
SELECT building_id, parcel_id, residential_units, change_id FROM building_changes
QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'remove'"""

REALLOCATE_CHANGED_BLOCKS_SQL = f"""
SELECT a.geoid10, a.county_key, a.zone_key, a.hh_ratio AS old_ratio, b.hh_ratio AS new_ratio,
    a.hh_alloc AS old_alloc, b.hh_alloc AS new_alloc
FROM {allocation(1)} a JOIN {allocation(1, buildings=f"({MERGE_BUILDING_CHANGES_SQL})")} b
    ON a.geoid10 = b.geoid10 AND a.county_key IS NOT DISTINCT FROM b.county_key
    AND a.zone_key IS NOT DISTINCT FROM b.zone_key
WHERE a.hh_ratio IS DISTINCT FROM b.hh_ratio"""

UPSERT_PARCEL_DELIVERIES_SQL = """
SELECT * REPLACE (cityid::BIGINT::VARCHAR AS cityid), NULL::BIGINT AS delivery_id
FROM parcels ANTI JOIN delivered_parcels USING (parcel_id)
UNION ALL
SELECT parcel_id, geoid10, cntyname, juris, anxcity, add_remove, code, cityid, in_scope, delivery_id
FROM delivered_parcels JOIN deliveries USING (delivery_id) WHERE parcel_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY received_at DESC, delivery_id DESC, record_no DESC) = 1"""

_LATEST_MEASURES = ", ".join(
    f"""first({measure} ORDER BY received_at DESC NULLS LAST, delivery_id DESC, {measure} DESC)
        FILTER ({measure} IS NOT NULL) AS {measure}"""
    for measure in ("pop", "hhp", "gq", "hu", "ohu")
)

MERGE_ESTIMATE_REVISIONS_SQL = f"""
SELECT geoid10, est_year, {_LATEST_MEASURES}, count(DISTINCT delivery_id) AS n_deliveries
FROM (FROM {yearly_estimates_sql(ALL_YEARS)} UNION ALL BY NAME
    SELECT e.*, received_at FROM delivered_estimates e JOIN deliveries USING (delivery_id))
GROUP BY geoid10, est_year"""

_LATEST_COMPLETE_YEAR = f"""(
SELECT max(est_year) FROM (
    SELECT est_year FROM ({MERGE_ESTIMATE_REVISIONS_SQL}) SEMI JOIN block_estimates USING (geoid10)
    GROUP BY est_year HAVING count(*) >= 0.99 * (SELECT count(*) FROM block_estimates)))"""

_CURRENT_INPUTS_ALLOCATION = allocation(
    1,
    estimates=f"(FROM ({MERGE_ESTIMATE_REVISIONS_SQL}) WHERE est_year = {_LATEST_COMPLETE_YEAR})",
    parcels=f"({UPSERT_PARCEL_DELIVERIES_SQL})",
    buildings=f"({MERGE_BUILDING_CHANGES_SQL})",
)

ALLOCATE_CURRENT_INPUTS_SQL = (
    f"SELECT {TWO_LABEL_COLUMNS} FROM {_CURRENT_INPUTS_ALLOCATION}"
)
