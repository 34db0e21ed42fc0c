"""DuckDB reference SQL for ``plans.audits``."""

from zonetally.plans.tagging_sql import POINTS, ZONES, point_in_polygon_sql
from zonetally.plans.weights_sql import (
    ACCEPTED_GQ_PICKS_SQL,
    ALL_YEARS,
    WEIGHTED_PARCELS,
    units_per_parcel_sql,
    yearly_estimates_sql,
)
from zonetally.plans.worklists_sql import (
    GQ_SPLIT_WORKLIST_SQL,
    NO_PARCEL_WORKLIST_SQL,
    UNDEVELOPED_SPLIT_WORKLIST_SQL,
)

VALIDATE_INPUTS_SQL = """
SELECT 'building_repeated' AS check_name, count(*) AS n_rows, count(*) - count(DISTINCT building_id) AS n_bad
FROM buildings
UNION ALL SELECT 'building_null_units', count(*), count(*) - count(residential_units) FROM buildings
UNION ALL SELECT 'building_no_parcel', count(*), count(*) - count(*) FILTER (
    parcel_id IN (SELECT parcel_id FROM parcels UNION SELECT parcel_id FROM parcel_points)) FROM buildings
UNION ALL SELECT 'parcel_repeated', count(*), count(*) - count(DISTINCT parcel_id) FROM parcels
UNION ALL SELECT 'parcel_conflict', count(*), count(*) FILTER (parcel_id IN (
    SELECT parcel_id FROM (SELECT DISTINCT * FROM parcels) GROUP BY parcel_id HAVING count(*) > 1)) FROM parcels
UNION ALL SELECT 'parcel_no_block', count(*),
    count(*) - count(*) FILTER (geoid10 IN (SELECT geoid10 FROM block_estimates)) FROM parcels
UNION ALL SELECT 'parcel_null_county', count(*), count(*) - count(cntyname) FROM parcels
UNION ALL SELECT 'aoi_unknown_block', count(*),
    count(*) FILTER (geoid10 NOT IN (SELECT geoid10 FROM block_estimates)) FROM aoi_blocks
UNION ALL SELECT 'lookup_repeated', count(*), count(*) - count(DISTINCT [geoid10, worklist]) FROM centroid_lookups
UNION ALL SELECT 'estimate_null_measure', count(*),
    count(*) - count(pop2010 + hhp2010 + gq2010 + hu2010 + ohu2010) FROM block_estimates
UNION ALL SELECT 'estimate_no_shape', count(*),
    count(*) FILTER (geoid10 NOT IN (SELECT geoid10 FROM block_shapes WHERE rings IS NOT NULL)) FROM block_estimates"""

AUDIT_ESTIMATES_SQL = f"""
WITH yearly AS {yearly_estimates_sql(ALL_YEARS)}
SELECT geoid10, est_year, 'null_measure' AS issue, countyfp10 FROM yearly WHERE pop + hhp + gq + hu + ohu IS NULL
UNION ALL SELECT geoid10, est_year, 'sum_mismatch', countyfp10 FROM yearly WHERE abs(pop - (hhp + gq)) > 0.0015
UNION ALL SELECT geoid10, est_year, 'over_occupied', countyfp10 FROM yearly WHERE ohu > hu
UNION ALL SELECT geoid10, est_year, 'dropped_people', countyfp10 FROM yearly
    WHERE hhp > 0 AND coalesce(hu, 0) = 0 AND coalesce(gq, 0) = 0"""

AUDIT_CENTROID_LOOKUPS_SQL = f"""
WITH due AS (
    SELECT 'no_parcel' AS worklist, geoid10, true AS is_due FROM ({NO_PARCEL_WORKLIST_SQL})
    UNION ALL SELECT 'undeveloped', geoid10, true FROM ({UNDEVELOPED_SPLIT_WORKLIST_SQL})),
answers AS (SELECT *, count(*) AS n FROM centroid_lookups GROUP BY ALL),
fitting AS (
    SELECT geoid10 FROM answers a JOIN parcels p USING (geoid10)
    WHERE worklist = 'undeveloped'
        AND NOT coalesce(p.cntyname <> a.cntyname OR p.code <> a.code OR p.cityid <> a.cityid, false))
SELECT worklist, geoid10, coalesce(n, 0) AS n_rows,
    CASE WHEN n IS NULL THEN 'missing' WHEN is_due IS NULL THEN 'not_needed'
        WHEN cntyname IS NULL OR code IS NULL OR cityid IS NULL THEN 'null_label'
        WHEN worklist = 'undeveloped' AND geoid10 NOT IN (FROM fitting) THEN 'no_piece' ELSE 'ok' END AS status
FROM due FULL JOIN answers USING (worklist, geoid10)"""

AUDIT_GQ_PICKS_SQL = f"""
WITH worklist AS ({GQ_SPLIT_WORKLIST_SQL}), picks AS ({ACCEPTED_GQ_PICKS_SQL}),
matched AS (FROM picks SEMI JOIN worklist USING (geoid10, county_key, zone_key, zone2_key)),
counted AS (
    SELECT geoid10, (SELECT count(*) FROM picks p WHERE p.geoid10 = b.geoid10) AS n_picks,
        (SELECT count(*) FROM matched m WHERE m.geoid10 = b.geoid10) AS n_matched
    FROM (SELECT geoid10 FROM worklist UNION SELECT geoid10 FROM picks) b)
SELECT *, CASE WHEN geoid10 NOT IN (SELECT geoid10 FROM worklist) THEN 'not_needed' WHEN n_picks = 0 THEN 'missing'
    WHEN n_matched = 0 THEN 'unmatched' WHEN n_matched > 1 THEN 'several' ELSE 'ok' END AS status
FROM counted"""

AUDIT_SCOPE_FLAGS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(in_scope = 1, false) AS flagged, geoid10 IN (SELECT geoid10 FROM aoi_blocks) AS listed
    FROM {WEIGHTED_PARCELS})
SELECT geoid10,
    CASE WHEN NOT listed THEN 'not_listed' WHEN bool_or(flagged) THEN 'partly_flagged' ELSE 'unflagged' END AS issue,
    count(*) AS n_parcels, count(*) FILTER (flagged <> listed) AS n_wrong,
    (sum(units) FILTER (flagged <> listed))::BIGINT AS wrong_units
FROM marked GROUP BY geoid10, listed HAVING n_wrong > 0"""

AUDIT_LABEL_SPELLINGS_SQL = """
WITH spellings AS (
    SELECT label_column, spelling, count(*) AS n_rows, count(DISTINCT geoid10) AS n_blocks
    FROM (UNPIVOT parcels ON cntyname, juris, anxcity, add_remove, code INTO NAME label_column VALUE spelling)
    GROUP BY ALL)
SELECT label_column, spelling, first(spelling) OVER (
        PARTITION BY label_column, lower(trim(nfc_normalize(spelling), ' ')) ORDER BY n_rows DESC, spelling) AS usual,
    n_rows, n_blocks
FROM spellings QUALIFY usual <> spelling"""

AUDIT_ZONE_OVERLAPS_SQL = f"""
WITH held AS {point_in_polygon_sql(POINTS, ZONES)}
SELECT layer, a.label AS label_a, b.label AS label_b, count(*) AS n_parcels, coalesce(sum(units), 0)::BIGINT AS units
FROM held a JOIN held b USING (id, layer) LEFT JOIN {units_per_parcel_sql()} ON parcel_id = id
WHERE a.label < b.label GROUP BY ALL"""

HOUSING_UNIT_COVERAGE_SQL = f"""
WITH blocks AS (
    SELECT countyfp10, tractce10, geoid10, hu2010, coalesce(sum(units), 0) AS units
    FROM block_estimates LEFT JOIN {WEIGHTED_PARCELS} USING (geoid10) WHERE hu2010 > 0 GROUP BY ALL)
SELECT countyfp10, tractce10, count(*) AS n_blocks, sum(hu2010) AS hu_estimate, sum(units)::BIGINT AS parcel_units,
    parcel_units / hu_estimate AS coverage, count(*) FILTER (2 * units < hu2010) AS n_low,
    count(*) FILTER (units > 2 * hu2010) AS n_high
FROM blocks GROUP BY countyfp10, tractce10"""
