"""DuckDB reference SQL for ``plans.answers``.

SQL cannot parse the delivered files, so their records must be provided as ``delivered_records`` with a ``fields`` map.
"""

from __future__ import annotations

from zonetally.plans.allocation_sql import allocation

_REVIEW_RECORDS = """(SELECT *, fields['geoid10'] AS geoid10 FROM delivered_records JOIN deliveries USING (delivery_id)
    WHERE fields['geoid10'] IS NOT NULL)"""


def _reviewed_allocation_sql(mode: int, zone_fields: list[str]) -> str:
    latest_centroids = f"""(FROM {_REVIEW_RECORDS} WHERE kind = 'centroids' AND list_has_all(map_keys(fields), {zone_fields})
        QUALIFY row_number() OVER (
            PARTITION BY geoid10 ORDER BY received_at DESC, delivery_id DESC, record_no DESC) = 1)"""
    lookups = f"""(
        SELECT worklist, geoid10, cntyname, juris, code, cityid FROM centroid_lookups ANTI JOIN {latest_centroids} USING (geoid10)
        UNION ALL
        SELECT unnest(['no_parcel', 'undeveloped']), geoid10, fields['cntyname'], fields['juris'], fields['code'],
            fields['cityid']::DOUBLE FROM {latest_centroids})"""
    picks = f"""(
        SELECT geoid10, geog, bcounty, bsecfield, bsecfield2, gqyes FROM gq_picks
        UNION ALL
        SELECT geoid10, unnest(if(map_contains(fields, 'bsecfield2'), [6], [1, 5])), fields['bcounty'],
            fields['bsecfield'], fields['bsecfield2'], fields['gqyes']::DOUBLE FROM {_REVIEW_RECORDS} WHERE kind = 'picks')"""
    return f"""SELECT {mode} AS geog, geoid10, county_key, zone_key, if({mode} = 6, zone2_key, NULL) AS zone2_key,
        hh_ratio, gq_ratio, hh_alloc, gq_alloc, picked FROM {allocation(mode, lookups=lookups, pick_sheet=picks)}"""


ALLOCATE_FROM_REVIEW_FILES_SQL = " UNION ALL ".join(
    [
        _reviewed_allocation_sql(1, ["juris"]),
        _reviewed_allocation_sql(5, ["code"]),
        _reviewed_allocation_sql(6, ["code", "cityid"]),
    ]
)
