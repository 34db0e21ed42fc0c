"""DuckDB SQL for the inputs of the ``plans.models`` jobs and the baselines they must outperform."""

from zonetally.plans.allocation_sql import allocation
from zonetally.plans.weights_sql import WEIGHTED_PARCELS

UNITS_BY_BLOCK_AND_TYPE_SQL = """
SELECT hhp2010, list(building_type) AS types, list(units) AS type_units
FROM block_estimates JOIN (
    SELECT geoid10, building_type, sum(residential_units)::BIGINT AS units
    FROM buildings JOIN (SELECT DISTINCT geoid10, parcel_id FROM parcels) USING (parcel_id)
    WHERE building_type IS NOT NULL GROUP BY ALL HAVING units > 0) USING (geoid10)
WHERE hhp2010 IS NOT NULL GROUP BY geoid10, hhp2010, hu2010 HAVING sum(units) BETWEEN hu2010 / 2 AND hu2010 * 2"""

RAKING_SEEDS_SQL = f"""
SELECT geoid10, juris, hhp2010, 1 + sum(units)::BIGINT AS seed
FROM {WEIGHTED_PARCELS} JOIN block_estimates USING (geoid10) WHERE hhp2010 > 0 GROUP BY geoid10, juris, hhp2010"""

TYPE_MEDIAN_ERROR_SQL = """
SELECT avg(miss) AS mean_absolute_error FROM (
    SELECT abs(residential_units - median(residential_units) OVER (PARTITION BY building_type)) AS miss
    FROM (SELECT DISTINCT * FROM buildings))"""

GQ_CANDIDATES_SQL = f"""
SELECT geoid10, county_key, zone_key, zone2_key,
    if(sum(max(gq_ratio)) OVER (PARTITION BY geoid10) = 1, max(gq_ratio) = 1, NULL) AS picked,
    row_number() OVER (
        PARTITION BY geoid10 ORDER BY sum(piece_parcels) DESC, county_key, zone_key, zone2_key) = 1 AS most_parcels
FROM {allocation(6)} WHERE gq > 0 AND n_pieces > 1 GROUP BY geoid10, county_key, zone_key, zone2_key"""
