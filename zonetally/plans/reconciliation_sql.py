"""DuckDB SQL for the results of ``plans.reconciliation``."""

from zonetally.plans.allocation_sql import allocation
from zonetally.plans.weights_sql import PIECE_UNIT_SHARES_SQL

_CROSSED_ZONE_ALLOCATION = allocation(6)
_HH_RATIO_SUM = "if(bool_or(hh_ratio IS NULL), NULL, sum(hh_ratio::DECIMAL(9, 3)))"

RECONCILE_HOUSEHOLD_SQL = f"""
SELECT geoid10, sum(hh_alloc) AS allocated, hhp FROM {_CROSSED_ZONE_ALLOCATION} GROUP BY geoid10, hhp
HAVING bool_and(hh_alloc IS NOT NULL) AND round(allocated, 3) <> hhp"""

RECONCILE_GQ_SQL = f"""
SELECT geoid10, sum(gq_alloc) AS allocated, gq, sum(gq_ratio)::BIGINT AS n_assigned
FROM {_CROSSED_ZONE_ALLOCATION} GROUP BY geoid10, gq HAVING round(allocated, 3) <> gq"""

HOUSEHOLD_RATIO_SUMS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY ratio_sum DESC NULLS LAST, geoid10) AS report_order
FROM (SELECT geoid10, {_HH_RATIO_SUM}::DOUBLE AS ratio_sum FROM {_CROSSED_ZONE_ALLOCATION} GROUP BY geoid10)"""

NULL_RATIO_PIECES_SQL = f"""
WITH crossed AS {_CROSSED_ZONE_ALLOCATION}
SELECT geoid10, county_key, zone_key, zone2_key, hhp, hh_ratio, hh_alloc, coalesce(hh_ratio, 0) AS filled_ratio
FROM crossed WHERE geoid10 IN (SELECT geoid10 FROM crossed WHERE hh_ratio IS NULL)"""

RATIO_CLOSURE_CHECK_SQL = f"""
SELECT geoid10, hh::DOUBLE AS hh_sum, gq_sum,
    CASE WHEN hh IS NULL THEN 'unknown' WHEN hh < 0.99 THEN 'short' WHEN hh > 1.01 THEN 'over'
        ELSE 'ok' END AS hh_status,
    CASE WHEN coalesce(gq, 0) = 0 THEN 'none' WHEN gq_sum < 1 THEN 'short' WHEN gq_sum > 1 THEN 'over'
        ELSE 'ok' END AS gq_status
FROM (SELECT geoid10, gq, {_HH_RATIO_SUM} AS hh, sum(gq_ratio) AS gq_sum FROM {_CROSSED_ZONE_ALLOCATION} GROUP BY ALL)"""

COUNTY_CONTROL_TOTALS_SQL = """
SELECT countyfp10, count(*) AS n_blocks,
    if(bool_or(hhp2010 IS NULL), NULL, sum(hhp2010)) AS hh_total,
    if(bool_or(gq2010 IS NULL), NULL, sum(gq2010)) AS gq_total,
    sum(coalesce(hhp2010, 0)) AS hh_known, sum(coalesce(gq2010, 0)) AS gq_known
FROM block_estimates WHERE hu2010 > 0 OR gq2010 > 0 GROUP BY countyfp10"""

COUNTY_ALLOCATED_TOTALS_SQL = f"""
SELECT * FROM (
    SELECT county_key AS county,
        if(bool_or(hh_alloc IS NULL), NULL, sum(hh_alloc)) AS hh_total,
        if(bool_or(gq_alloc IS NULL), NULL, sum(gq_alloc)) AS gq_total,
        sum(coalesce(hh_alloc, 0)) AS hh_known, sum(coalesce(gq_alloc, 0)) AS gq_known
    FROM {_CROSSED_ZONE_ALLOCATION} GROUP BY county_key)
FULL JOIN (
    SELECT countyname AS county, sum(coalesce(hhp2010, 0)) AS hh_control, sum(coalesce(gq2010, 0)) AS gq_control
    FROM block_estimates WHERE hu2010 > 0 OR gq2010 > 0 GROUP BY countyname) USING (county)"""

HOUSEHOLD_GAP_BY_CAUSE_SQL = f"""
WITH crossed AS {_CROSSED_ZONE_ALLOCATION},
outcomes AS (
    SELECT geoid10, {_HH_RATIO_SUM} AS ratio_sum, max(n_pieces) AS n_pieces, sum(hh_alloc) AS allocated
    FROM crossed GROUP BY geoid10),
doubled AS (
    SELECT geoid10 FROM crossed WHERE hh_ratio > 0 GROUP BY geoid10, county_key, zone_key, zone2_key
    HAVING count(*) > 1),
caused AS (
    SELECT *, CASE WHEN n_pieces IS NULL THEN 'dropped' WHEN ratio_sum IS NULL THEN 'null_ratio'
        WHEN ratio_sum = 1 THEN 'closed' WHEN n_pieces = 0 THEN 'no_centroid_zone'
        WHEN ratio_sum = 0 THEN 'centroid_unmatched' WHEN geoid10 IN (FROM doubled) THEN 'doubled'
        ELSE 'rounding' END AS cause
    FROM block_estimates LEFT JOIN outcomes USING (geoid10) WHERE hhp2010 > 0)
SELECT countyfp10, cause, count(*) AS n_blocks, sum(hhp2010) AS hh_control,
    sum(coalesce(allocated, 0)) AS hh_allocated
FROM caused GROUP BY ALL"""

CLOSE_HOUSEHOLD_RATIOS_SQL = f"""
WITH pieces AS (
    SELECT geoid10, county_key, zone_key, zone2_key, hhp,
        count(*) FILTER (hh_ratio = 1) > 0 AS won, bool_or(hh_ratio IS NULL) AS undecided
    FROM {_CROSSED_ZONE_ALLOCATION} GROUP BY ALL),
floored AS (
    SELECT *, (1000 * piece_units) // block_units AS down, (1000 * piece_units) % block_units AS rest
    FROM pieces LEFT JOIN ({PIECE_UNIT_SHARES_SQL}) USING (geoid10, county_key, zone_key, zone2_key))
SELECT geoid10, county_key, zone_key, zone2_key,
    CASE WHEN block_units IS NULL
        THEN 1000 * (row_number() OVER (PARTITION BY geoid10
            ORDER BY won DESC, (won OR undecided) DESC, county_key, zone_key, zone2_key) = 1)::INT
        ELSE down + (row_number() OVER (PARTITION BY geoid10 ORDER BY rest DESC, county_key, zone_key, zone2_key)
            <= 1000 - sum(down) OVER (PARTITION BY geoid10))::INT END::INT AS thousandths,
    hhp * thousandths / 1000 AS hh_alloc
FROM floored"""
