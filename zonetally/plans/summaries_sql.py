"""DuckDB SQL for the results of ``plans.summaries``."""

from zonetally.plans.allocation_sql import allocation
from zonetally.plans.weights_sql import ALL_YEARS

ZONE_POPULATION_TOTALS_SQL = f"""
SELECT CASE grouping(county_key, zone_key, zone2_key) WHEN 0 THEN 'county_zone_city' WHEN 1 THEN 'county_zone'
        WHEN 3 THEN 'county' WHEN 5 THEN 'zone' ELSE 'region' END AS grain,
    county_key, zone_key, zone2_key, count(DISTINCT geoid10) AS n_blocks,
    sum(coalesce(hh_alloc, 0)) AS hh_pop, sum(coalesce(gq_alloc, 0)) AS gq_pop, hh_pop + gq_pop AS total_pop,
    sum(coalesce(hu * hh_ratio, 0)) AS housing_units, sum(coalesce(ohu * hh_ratio, 0)) AS households
FROM {allocation(6)}
GROUP BY GROUPING SETS ((county_key, zone_key, zone2_key), (county_key, zone_key), (county_key), (zone_key), ())
HAVING count(*) > 0"""

JURISDICTION_POPULATION_TREND_SQL = f"""
WITH yearly AS (
    SELECT zone_key AS juris, est_year, sum(coalesce(hh_alloc, 0)) + sum(coalesce(gq_alloc, 0)) AS population
    FROM {allocation(1, ALL_YEARS)} GROUP BY ALL)
SELECT this.*, this.population / nullif(earlier.population, 0) AS growth_factor,
    this.population / nullif(sum(this.population) OVER (PARTITION BY this.est_year), 0) AS region_share
FROM yearly this LEFT JOIN yearly earlier
    ON earlier.juris IS NOT DISTINCT FROM this.juris AND earlier.est_year = this.est_year - 1"""

FORECAST_JURISDICTION_POPULATION_SQL = f"""
SELECT juris, count(*)::INT AS n_years,
    greatest(regr_intercept(population, est_year - 2017), 0) AS fitted_2017,
    greatest(regr_intercept(population, est_year - 2020), 0) AS forecast_2020
FROM ({JURISDICTION_POPULATION_TREND_SQL}) GROUP BY juris HAVING count(*) >= 3"""

TRANSIT_SHARE_BY_CITY_SQL = f"""
WITH people AS (
    SELECT zone2_key AS city, est_year, zone_key <> 'Not Available' AS served,
        coalesce(hh_alloc, 0) + coalesce(gq_alloc, 0) AS n
    FROM {allocation(6, [2010, 2017])})
SELECT city, sum(n * (est_year = 2010)::INT) AS pop_2010, sum(n * (est_year = 2017)::INT) AS pop_2017,
    sum(n * (est_year = 2010 AND served)::INT) / nullif(pop_2010, 0) AS share_2010,
    sum(n * (est_year = 2017 AND served)::INT) / nullif(pop_2017, 0) AS share_2017
FROM people GROUP BY city"""

TRACT_ZONE_CROSSWALK_SQL = f"""
SELECT *, hh_pop / sum(hh_pop) OVER (PARTITION BY tract) AS tract_weight,
    hh_pop / sum(hh_pop) OVER (PARTITION BY juris) AS juris_weight
FROM (SELECT geoid10[:11] AS tract, zone_key AS juris, sum(hh_alloc) AS hh_pop
    FROM {allocation(1)} WHERE hh_alloc > 0 GROUP BY ALL)"""
