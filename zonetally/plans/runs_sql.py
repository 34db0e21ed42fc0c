"""DuckDB SQL for the results of ``plans.runs`` and ``plans.sittings``."""

from zonetally.plans.allocation_sql import (
    THREE_LABEL_COLUMNS,
    TWO_LABEL_COLUMNS,
    allocation,
)
from zonetally.plans.weights_sql import ALL_YEARS

ALLOCATE_WITH_REVIEW_STOPS_SQL = (
    f"SELECT {THREE_LABEL_COLUMNS} FROM {allocation(6, [2017])}"
)

ALLOCATE_ALL_YEARS_SQL = (
    f"SELECT est_year, {THREE_LABEL_COLUMNS} FROM {allocation(6, ALL_YEARS)}"
)

REPUBLISH_ONE_YEAR_SQL = f"""
SELECT 'city_limits' AS project, est_year, {TWO_LABEL_COLUMNS} FROM {allocation(1, [2016], picks=False)}
UNION ALL
SELECT 'city_limits', est_year, {TWO_LABEL_COLUMNS} FROM {allocation(1, [2017])}"""

_ALL_RUN_TOTALS = " UNION ALL ".join(
    f"""SELECT {mode} AS geog, est_year::VARCHAR AS data_year, count(*) AS n_rows,
        count(DISTINCT geoid10) AS n_blocks, sum(hh_alloc) AS hh_total, sum(gq_alloc) AS gq_total
    FROM {allocation(mode, ALL_YEARS)} GROUP BY est_year""" for mode in range(1, 7)
)

ALLOCATE_CONFIGURED_RUNS_SQL = f"""
WITH checked AS (
    SELECT *, coalesce(project IS NOT NULL AND geog BETWEEN 1 AND 6 AND data_year SIMILAR TO '201[0-7]', false) AS valid
    FROM run_settings),
judged AS (
    SELECT *, valid AND run_id = max(run_id) OVER (PARTITION BY project, data_year, valid) AS published FROM checked)
SELECT run_id, project, geog, data_year,
    CASE WHEN published THEN 'published' WHEN valid THEN 'superseded' ELSE 'invalid' END AS status,
    if(published, coalesce(n_rows, 0), NULL) AS n_rows, if(published, coalesce(n_blocks, 0), NULL) AS n_blocks,
    if(published, coalesce(hh_total, 0), NULL) AS hh_total, if(published, coalesce(gq_total, 0), NULL) AS gq_total
FROM judged LEFT JOIN ({_ALL_RUN_TOTALS}) USING (geog, data_year)"""
