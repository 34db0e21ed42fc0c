"""DuckDB SQL for the results of ``plans.allocation``.

It states each kind of block as a query of its own, unlike the single plan that it is compared with.
"""

from __future__ import annotations

from collections.abc import Iterable

from zonetally.plans.weights_sql import (
    divide_half_even_sql,
    units_per_parcel_sql,
    yearly_estimates_sql,
)

_ZONE_COLUMNS = {
    1: "juris",
    2: "anxcity",
    3: "add_remove",
    4: "code",
    5: "code",
    6: "code",
}

_RESOLVE_BY_ZONE = """p.county, p.zone, p.zone2,
    CASE WHEN c.zone IS NULL THEN 0 WHEN p.zone IS NULL THEN NULL WHEN p.zone = c.zone THEN 1 ELSE 0 END"""

_RESOLVE_BY_COUNTY_AND_ZONE = """
    CASE WHEN p.county IS NULL AND c.county = 'Not Available' THEN c.county ELSE p.county END AS new_county,
    CASE WHEN p.zone IS NULL AND c.zone = 'Not Available' THEN c.zone ELSE p.zone END AS new_zone, p.zone2,
    CASE WHEN c.zone IS NULL OR new_county IS DISTINCT FROM c.county THEN 0
        WHEN new_zone IS NULL THEN NULL WHEN new_zone = c.zone THEN 1 ELSE 0 END"""

_RESOLVE_BY_ALL_LABELS = """coalesce(p.county, c.county), coalesce(p.zone, c.zone), coalesce(p.zone2, c.zone2),
    CASE WHEN c.county IS NULL OR p.county <> c.county OR p.zone <> c.zone OR p.zone2 <> c.zone2 THEN 0
        WHEN c.zone IS NULL OR c.zone2 IS NULL THEN NULL ELSE 1 END"""


def allocation(
    mode: int,
    years: Iterable[int] = (2010,),
    *,
    picks: bool = True,
    estimates: str | None = None,
    parcels: str = "parcels",
    buildings: str = "buildings",
    aoi_blocks: str = "aoi_blocks",
    lookups: str = "centroid_lookups",
    pick_sheet: str = "gq_picks",
) -> str:
    """A subquery with an allocation's rows and working columns. ``estimates`` names a table by year."""
    scoped = mode in (2, 3, 4, 5)
    three_labels = mode in (4, 6)
    zone2 = "cityid::BIGINT::VARCHAR" if three_labels else "NULL::VARCHAR"
    labels = f"cntyname AS county, {_ZONE_COLUMNS[mode]} AS zone, {zone2} AS zone2"
    missing = "NULL" if mode == 1 else "'Not Available'"
    centroid_rule = (
        _RESOLVE_BY_ALL_LABELS
        if three_labels
        else _RESOLVE_BY_COUNTY_AND_ZONE if mode == 5 else _RESOLVE_BY_ZONE
    )

    def keys(table: str) -> str:
        return f"[{', '.join(f'coalesce({table}.{label}, {missing})' for label in ('county', 'zone', 'zone2'))}]"

    return f"""(
WITH blocks AS (
    SELECT * FROM {estimates or yearly_estimates_sql(years)}
    WHERE (hu > 0 OR gq > 0) {f"AND geoid10 IN (SELECT geoid10 FROM {aoi_blocks})" if scoped else ""}),
pieces AS (
    SELECT geoid10, {labels}, count(*) AS piece_parcels, coalesce(sum(units), 0)::BIGINT AS piece_units
    FROM {parcels} LEFT JOIN {units_per_parcel_sql(buildings)} USING (parcel_id)
    WHERE geoid10 IS NOT NULL {"AND in_scope = 1" if scoped else ""} GROUP BY ALL),
totals AS (SELECT geoid10, count(*) AS n_pieces, sum(piece_units)::BIGINT AS block_units FROM pieces GROUP BY ALL),
keyed AS (SELECT geoid10, {keys("p")} AS shown, sum(piece_units)::BIGINT AS units FROM pieces p GROUP BY ALL),
centroids AS (SELECT DISTINCT worklist, geoid10, {labels} FROM {lookups}),
ratios (geoid10, piece_parcels, piece_units, n_pieces, block_units, county, zone, zone2, hh_ratio) AS (
    SELECT p.geoid10, piece_parcels, piece_units, n_pieces, block_units, county, zone, zone2,
        {divide_half_even_sql("k.units", "block_units")}
    FROM pieces p JOIN totals USING (geoid10) JOIN keyed k ON k.geoid10 = p.geoid10
        AND k.shown IS NOT DISTINCT FROM {keys("p")}
    WHERE block_units > 0
    UNION ALL
    SELECT geoid10, piece_parcels, 0, 1, 0, county, zone, zone2, 1
    FROM pieces JOIN totals USING (geoid10) WHERE block_units = 0 AND n_pieces = 1
    UNION ALL
    SELECT p.geoid10, piece_parcels, 0, n_pieces, 0, {centroid_rule}
    FROM pieces p JOIN totals USING (geoid10)
        LEFT JOIN centroids c ON c.geoid10 = p.geoid10 AND c.worklist = 'undeveloped'
    WHERE block_units = 0 AND n_pieces > 1
    UNION ALL
    SELECT b.geoid10, 0, 0, 0, 0, if(c.zone IS NULL, NULL, c.county), c.zone, c.zone2, if(c.zone IS NULL, 0, 1)
    FROM (SELECT geoid10 FROM blocks EXCEPT SELECT geoid10 FROM pieces) b
        LEFT JOIN centroids c ON c.geoid10 = b.geoid10 AND c.worklist = 'no_parcel'),
shown AS (
    SELECT *, coalesce(county, {missing}) AS county_key, coalesce(zone, {missing}) AS zone_key,
        coalesce(zone2, {missing}) AS zone2_key
    FROM blocks JOIN ratios USING (geoid10)),
assigned AS (
    SELECT *, EXISTS (
        SELECT 1 FROM {pick_sheet} g
        WHERE {picks} AND geog = {mode} AND gqyes = 1 AND g.geoid10 = s.geoid10
            AND bcounty IS NOT DISTINCT FROM county_key AND bsecfield IS NOT DISTINCT FROM zone_key
            {"AND bsecfield2 = zone2_key" if three_labels else ""}) AS picked
    FROM shown s)
SELECT *, CASE WHEN gq > 0 AND (n_pieces <= 1 OR picked) THEN 1 ELSE 0 END::DOUBLE AS gq_ratio,
    hhp * hh_ratio AS hh_alloc, gq * gq_ratio AS gq_alloc
FROM assigned)"""


_VALUE_COLUMNS = "pop, hhp, gq, hu, ohu, hh_ratio, gq_ratio, hh_alloc, gq_alloc"
TWO_LABEL_COLUMNS = f"geoid10, county_key, zone_key, {_VALUE_COLUMNS}"
THREE_LABEL_COLUMNS = (
    f"geoid10, county_key, zone_key, zone2_key, zone2, {_VALUE_COLUMNS}"
)

ALLOCATE_JURISDICTIONS_SQL = f"SELECT {TWO_LABEL_COLUMNS} FROM {allocation(1)}"
ALLOCATE_ANNEXATIONS_SQL = f"SELECT {TWO_LABEL_COLUMNS} FROM {allocation(2)}"
ALLOCATE_GROWTH_AREA_CHANGE_SQL = f"SELECT {TWO_LABEL_COLUMNS} FROM {allocation(3)}"
ALLOCATE_RURAL_CITY_ANNEXATIONS_SQL = (
    f"SELECT {THREE_LABEL_COLUMNS} FROM {allocation(4)}"
)
ALLOCATE_PARTIAL_AOI_SQL = f"SELECT {TWO_LABEL_COLUMNS} FROM {allocation(5)}"
ALLOCATE_CROSSED_ZONES_SQL = f"SELECT {THREE_LABEL_COLUMNS} FROM {allocation(6)}"

EXPLAIN_ALLOCATION_SQL = f"""
SELECT geoid10, county_key, zone_key, zone2_key, piece_parcels, piece_units, block_units,
    CASE WHEN block_units > 0 THEN 'unit_share' WHEN n_pieces = 1 THEN 'only_piece_no_units'
        WHEN n_pieces > 1 THEN 'centroid_no_units' ELSE 'centroid_no_parcels' END AS hh_basis,
    hh_ratio,
    CASE WHEN coalesce(gq, 0) = 0 THEN 'no_gq' WHEN n_pieces > 1 THEN if(gq_ratio = 1, 'picked', 'not_picked')
        WHEN n_pieces = 1 THEN 'only_piece' ELSE 'no_parcels' END AS gq_basis,
    gq_ratio
FROM {allocation(6)}"""
