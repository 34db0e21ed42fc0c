"""DuckDB SQL for the results of ``plans.downscaling``."""

from zonetally.plans.tagging_sql import CENTROIDS, TAG_PARCELS_WITH_BLOCKS_SQL
from zonetally.plans.weights_sql import (
    BLOCK_DEVELOPMENT_STATUS_SQL,
    units_per_parcel_sql,
)

PARCEL_POPULATION_ESTIMATES_SQL = f"""
WITH housed AS (
    FROM ({TAG_PARCELS_WITH_BLOCKS_SQL}) JOIN parcel_points USING (parcel_id)
        JOIN {units_per_parcel_sql()} USING (parcel_id) WHERE units > 0)
SELECT geoid10, parcel_id, if(parcel_id IS NULL, c.x, h.x) AS x, if(parcel_id IS NULL, c.y, h.y) AS y,
    coalesce(h.units, 0) AS units, coalesce(h.units / sum(h.units) OVER (PARTITION BY geoid10), 1) AS share,
    hhp2010 * share AS hh_pop, ohu2010 * share AS households, hu2010 * share AS housing_units
FROM block_estimates LEFT JOIN housed h USING (geoid10) LEFT JOIN {CENTROIDS} c ON id = geoid10
WHERE hu2010 > 0 OR gq2010 > 0"""

BACKTEST_ALLOCATION_WEIGHTS_SQL = f"""
WITH blocks AS (
    SELECT countyfp10, geoid10[:12] AS block_group, hhp2010 AS truth, unnest(['units', 'parcels', 'area']) AS method,
        unnest([block_units, n_parcels, coalesce(area, 0)]) AS weight
    FROM ({BLOCK_DEVELOPMENT_STATUS_SQL}) JOIN block_estimates USING (geoid10) LEFT JOIN {CENTROIDS} ON id = geoid10
    WHERE hhp2010 IS NOT NULL),
totals AS (
    SELECT block_group, method, sum(truth) AS people, sum(weight) AS all_weight, count(*) AS n
    FROM blocks GROUP BY ALL),
errors AS (
    SELECT *, if(all_weight = 0, people / n, people * weight / all_weight) - truth AS miss
    FROM blocks JOIN totals USING (block_group, method))
SELECT countyfp10, method, count(*) AS n_blocks, sum(truth) AS hh_total, avg(abs(miss)) AS mean_abs_error,
    sqrt(avg(miss ** 2)) AS rms_error, sum(abs(miss)) / 2 / nullif(sum(truth), 0) AS misplaced_share
FROM errors GROUP BY countyfp10, method"""
