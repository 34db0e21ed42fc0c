"""DuckDB SQL equivalents of ``plans.weights``, plus subqueries shared with the other SQL modules."""

from __future__ import annotations

from collections.abc import Iterable

ALL_YEARS = range(2010, 2018)


def yearly_estimates_sql(years: Iterable[int]) -> str:
    """Return a subquery that unpivots the estimates to one row per block and year."""
    selects = (
        f"""SELECT geoid10, countyfp10, tractce10, countyname, {year} AS est_year, pop{year} AS pop,
            hhp{year} AS hhp, gq{year} AS gq, hu{year} AS hu, ohu{year} AS ohu FROM block_estimates"""
        for year in years
    )
    return f"({' UNION ALL '.join(selects)})"


def units_per_parcel_sql(buildings: str = "buildings") -> str:
    """Return a subquery of the total ``units`` for each parcel that has buildings."""
    return f"""(SELECT parcel_id,
            CASE WHEN bool_or(residential_units IS NULL) THEN 0 ELSE sum(residential_units) END::BIGINT AS units
        FROM {buildings} GROUP BY parcel_id)"""


def divide_half_even_sql(dividend: str, divisor: str) -> str:
    """Return an expression that divides two integers and rounds half to even at three decimal places."""
    quotient = f"((1000 * {dividend}) // {divisor})"
    remainder = f"((1000 * {dividend}) % {divisor})"
    return f"({quotient} + (2 * {remainder} > {divisor} OR (2 * {remainder} = {divisor} AND {quotient} % 2 = 1))::INT)::DOUBLE / 1000"


WEIGHTED_PARCELS = f"""(SELECT * REPLACE (cityid::BIGINT::VARCHAR AS cityid, coalesce(units, 0) AS units)
    FROM parcels LEFT JOIN {units_per_parcel_sql()} USING (parcel_id) WHERE geoid10 IS NOT NULL)"""

ESTIMATES_BY_YEAR_SQL = f"""
SELECT geoid10, est_year, countyfp10, pop, hhp, gq, hu, ohu, coalesce(hu > 0 OR gq > 0, false) AS populated
FROM {yearly_estimates_sql(ALL_YEARS)}"""

AOI_BLOCK_ESTIMATES_SQL = f"""
SELECT geoid10, countyfp10, pop, hhp, gq, hu, ohu FROM {yearly_estimates_sql([2010])}
WHERE (hu > 0 OR gq > 0) AND geoid10 IN (SELECT geoid10 FROM aoi_blocks)"""

SCOPED_PARCEL_LABELS_SQL = """
SELECT parcel_id, geoid10, cntyname AS county, code AS zone, cityid::BIGINT::VARCHAR AS zone2,
    coalesce(county, 'Not Available') AS county_key, coalesce(zone, 'Not Available') AS zone_key,
    coalesce(zone2, 'Not Available') AS zone2_key
FROM parcels WHERE in_scope = 1 AND geoid10 IS NOT NULL"""

STANDARD_CENTROID_LOOKUPS_SQL = """
SELECT DISTINCT worklist, geoid10, cntyname AS c_county, code AS c_zone, cityid::BIGINT::VARCHAR AS c_zone2
FROM centroid_lookups WHERE worklist IN ('no_parcel', 'undeveloped')"""

ACCEPTED_GQ_PICKS_SQL = """
SELECT DISTINCT geoid10, bcounty AS county_key, bsecfield AS zone_key, bsecfield2 AS zone2_key
FROM gq_picks WHERE geog = 6 AND gqyes = 1"""

PARCEL_HOUSING_UNITS_SQL = """
SELECT parcel_id, count(building_id) AS n_buildings, count(building_id) - count(residential_units) AS n_unknown,
    CASE WHEN n_unknown = 0 THEN coalesce(sum(residential_units), 0) ELSE 0 END::BIGINT AS units
FROM (SELECT DISTINCT parcel_id FROM parcels) LEFT JOIN buildings USING (parcel_id) GROUP BY parcel_id"""

PIECE_UNIT_SHARES_SQL = f"""
WITH pieces AS (
    SELECT geoid10, coalesce(cntyname, 'Not Available') AS county_key, coalesce(code, 'Not Available') AS zone_key,
        coalesce(cityid, 'Not Available') AS zone2_key, sum(units)::BIGINT AS piece_units
    FROM {WEIGHTED_PARCELS} GROUP BY ALL),
blocks AS (SELECT geoid10, sum(piece_units)::BIGINT AS block_units FROM pieces GROUP BY ALL)
SELECT *, {divide_half_even_sql("piece_units", "block_units")} AS share
FROM pieces JOIN blocks USING (geoid10) WHERE block_units > 0"""

BLOCK_DEVELOPMENT_STATUS_SQL = f"""
WITH blocks AS (
    SELECT geoid10, count(*) AS parcels, sum(units)::BIGINT AS units,
        count(DISTINCT [cntyname, code, cityid]) AS pieces
    FROM {WEIGHTED_PARCELS} GROUP BY ALL)
SELECT geoid10, hu2010 AS hu, gq2010 AS gq, coalesce(parcels, 0) AS n_parcels, coalesce(units, 0) AS block_units,
    coalesce(pieces, 0) AS n_pieces,
    CASE WHEN parcels IS NULL THEN 'no_parcels'
        ELSE if(units = 0, 'undeveloped', 'developed') || if(pieces > 1, '_split', '_whole') END AS status
FROM block_estimates LEFT JOIN blocks USING (geoid10) WHERE hu2010 > 0 OR gq2010 > 0"""

SPLIT_BLOCKS_REPORT_SQL = """
SELECT geoid10, count(*) AS n_pieces, row_number() OVER (ORDER BY count(*) DESC, geoid10) AS report_order
FROM (SELECT DISTINCT geoid10, cntyname, code, cityid FROM parcels WHERE geoid10 IS NOT NULL)
GROUP BY geoid10 HAVING count(*) > 1"""

STAGE_PARCEL_INVENTORY_SQL = """
SELECT p.*, (SELECT count(*) FROM buildings b WHERE b.parcel_id = p.parcel_id) AS n_buildings,
    coalesce((SELECT if(count(residential_units) = count(*), sum(residential_units), 0)
        FROM buildings b WHERE b.parcel_id = p.parcel_id), 0)::BIGINT AS units
FROM parcels p"""
