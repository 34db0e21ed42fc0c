"""Normalize parcels, centroid lookups and picks to a geography's standard label columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.functions.text import format_number_label
from zonetally.geography import NOT_AVAILABLE, Geography, InputError
from zonetally.sources.tables import require_columns

# Column names for the county and the two zones in pick sheets and in staged pick files.
_PICK_SHEET_COLUMNS = ("bcounty", "bsecfield", "bsecfield2")
_STAGED_PICK_COLUMNS = ("county", "zone1", "zone2")

# Optional count column: the number of parcels with the same block and labels that each row represents.
N_DUPLICATES = "_n_alike"


def cast_label_columns(
    df: DataFrame, sources: Mapping[str, str], description: str
) -> list[Column]:
    """Return string or numeric source columns as strings, aliased to their keys in ``sources``."""
    require_columns(df, sources.values(), description)
    string_columns = {
        column.lower() for column, sql_type in df.dtypes if sql_type == "string"
    }
    return [
        F.expr(
            f"`{source}`"
            if source.lower() in string_columns
            else format_number_label(f"`{source}`")
        ).alias(label)
        for label, source in sources.items()
    ]


def with_named_fields(parcels: DataFrame, names: Iterable[str]) -> DataFrame:
    """Promote the named entries of the staged ``other_fields`` map to columns. Raises on an unknown field."""
    columns = {column.lower() for column in parcels.columns}
    for name in (name.lower() for name in names if name.lower() not in columns):
        if (
            "other_fields" not in columns
            or parcels.filter(F.map_contains_key("other_fields", name)).isEmpty()
        ):
            raise InputError(f"missing in the parcels: {name}")
        parcels = parcels.withColumn(name, F.col("other_fields")[name])
    return parcels


def select_labelled_parcels(
    parcels: DataFrame, geography: Geography, keep: str = "parcel_id"
) -> DataFrame:
    """Select and label the parcels that have a block and, for a scoped geography, are flagged ``in_scope``."""
    scope_columns = ["in_scope"] if geography.scoped else []
    require_columns(parcels, [keep, "geoid10", *scope_columns], "the parcels")
    parcels = with_named_fields(parcels, geography.label_sources.values())
    eligible = parcels.filter("geoid10 IS NOT NULL")
    if geography.scoped:
        eligible = eligible.filter("in_scope = 1")
    count_columns = [N_DUPLICATES] if N_DUPLICATES in parcels.columns else []
    return eligible.select(
        keep,
        "geoid10",
        *cast_label_columns(parcels, geography.label_sources, "the parcels"),
        *count_columns,
    )


def filter_lookups(centroid_lookups: DataFrame, worklist: str) -> DataFrame:
    """Filter the combined lookups to one worklist, 'no_parcel' or 'undeveloped'."""
    return centroid_lookups.filter(F.col("worklist") == worklist)


def build_delivered_lookup(centroids: DataFrame, geography: Geography) -> DataFrame:
    """Build a lookup with the geography's source label columns from staged centroid files.

    Only files that contain all of its zone fields are used. The latest record per block is kept.
    """
    county, *zones = (source.lower() for source in geography.label_sources.values())
    eligible = centroids.filter(
        F.size(F.array_except(F.lit(zones), F.map_keys("other_fields"))) == 0
    )
    labels = F.struct(
        *(
            F.col("other_fields")[name].alias(name)
            for name in dict.fromkeys([county, *zones])
        )
    )
    latest_labels = F.max_by(
        labels, F.struct("received_at", "delivery_id", "record_no")
    )
    return (
        eligible.groupBy("geoid10")
        .agg(latest_labels.alias("labels"))
        .select("geoid10", "labels.*")
    )


def upsert_lookup(lookup: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert rows from ``build_delivered_lookup`` into a lookup, keyed by block."""
    if lookup is None:
        return updates
    labels = cast_label_columns(
        lookup, {name: name for name in updates.columns[1:]}, "the centroid lookup"
    )
    return (
        lookup.select("geoid10", *labels)
        .distinct()
        .join(updates, "geoid10", "left_anti")
        .union(updates)
    )


def centroid_labels(lookup: DataFrame, geography: Geography) -> DataFrame:
    """Deduplicate a lookup to one row per block, with labels ``c_county``, ``c_zone`` and optionally ``c_zone2``.

    ``lookup`` either has the parcels' label columns or contains staged centroid files. Conflicting rows
    for a block resolve to the maximum, so joining the lookup cannot fan out and inflate the population.
    """
    require_columns(lookup, ["geoid10"], "the centroid lookup")
    if "other_fields" in lookup.columns:
        lookup = build_delivered_lookup(lookup, geography)
    sources = {
        f"c_{label}": source for label, source in geography.label_sources.items()
    }
    labels = F.struct(*cast_label_columns(lookup, sources, "the centroid lookup"))
    return (
        lookup.groupBy("geoid10")
        .agg(F.max(labels).alias("labels"))
        .select("geoid10", "labels.*")
    )


def incomplete_lookups(lookup: DataFrame, geography: Geography) -> DataFrame:
    """Return the ``centroid_labels`` rows with a null county or zone."""
    return centroid_labels(lookup, geography).filter(
        "c_county IS NULL OR c_zone IS NULL"
    )


def filter_pick_rows(
    picks: DataFrame, keys: Sequence[str], mode: int | None = None
) -> DataFrame:
    """Filter staged picks by number of keys, and other picks by ``mode`` if they have a ``geog`` column."""
    if "n_keys" in picks.columns:
        return picks.filter(F.col("n_keys") == len(keys))
    return (
        picks.filter(F.col("geog") == mode)
        if mode and "geog" in picks.columns
        else picks
    )


def chosen_pieces(
    picks: DataFrame, keys: Sequence[str], mode: int | None = None
) -> DataFrame:
    """Return the distinct pieces selected by analysts, identified by block and ``keys``.

    ``picks`` is either a completed worklist or pick sheet, where ``gqyes = 1`` marks a selection, or
    contains staged pick files, which hold only selected rows.
    """
    selected = filter_pick_rows(picks, keys, mode)
    columns = _STAGED_PICK_COLUMNS
    if "n_keys" not in picks.columns:
        require_columns(picks, ["geoid10", "gqyes"], "the group-quarters picks")
        selected = selected.filter("try_cast(gqyes AS double) = 1")
        columns = keys if keys[0] in picks.columns else _PICK_SHEET_COLUMNS
    sources = {key: key for key in keys} | dict(zip(keys, columns))
    return selected.select(
        "geoid10", *cast_label_columns(picks, sources, "the group-quarters picks")
    ).distinct()


def accepted_picks(picks: DataFrame, geography: Geography) -> DataFrame:
    """Return the ``chosen_pieces`` for a geography."""
    return chosen_pieces(picks, geography.keys, geography.mode)


def upsert_picks(
    accepted: DataFrame, sheet: DataFrame, keys: Sequence[str], mode: int | None = None
) -> DataFrame:
    """Upsert a sheet into existing ``chosen_pieces``, replacing all picks for the blocks it lists."""
    updated_blocks = filter_pick_rows(sheet, keys, mode).select("geoid10").distinct()
    return accepted.join(updated_blocks, "geoid10", "left_anti").unionByName(
        chosen_pieces(sheet, keys, mode)
    )


def with_display_keys(df: DataFrame, geography: Geography) -> DataFrame:
    """Derive the display key columns from the current raw labels."""
    fill_value = f"'{NOT_AVAILABLE}'" if geography.fills_missing else "NULL"
    display_keys = {
        key: F.expr(f"coalesce({label}, {fill_value})")
        for key, label in zip(geography.keys, geography.labels)
    }
    return df.withColumns(display_keys)
