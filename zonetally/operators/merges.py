"""Merge incremental deliveries into the building, parcel and estimate tables.

Every merge resolves conflicts using a total order on the records themselves, so it is idempotent
and its result does not depend on arrival order or batching.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.operators.joins import hot_keys, join_on, salted_join
from zonetally.sources.tables import MEASURES

INVENTORY_COLUMNS = ("building_id", "parcel_id", "residential_units")


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's last row by ``order_by``. Uses an aggregate, not a window, to reduce hot keys before the shuffle."""
    value_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*order_by, *value_columns), F.struct(*order_by)).alias(
            "latest"
        )
    )
    return latest.select(*keys, "latest.*").select(*df.columns)


def last_changes(changes: DataFrame) -> DataFrame:
    """Return each building's latest change. Removals remain as tombstones so late, older changes cannot undo them."""
    projected = changes.select(
        *INVENTORY_COLUMNS, "change_type", "changed_at", "change_id"
    )
    return get_latest_rows(projected, ["building_id"], ["changed_at", "change_id"])


def get_active_buildings(changes: DataFrame) -> DataFrame:
    """Convert ``last_changes`` to inventory rows, excluding removed buildings."""
    return changes.filter("change_type != 'remove'").selectExpr(
        *INVENTORY_COLUMNS, "change_id AS last_change_id"
    )


def apply_inventory_changes(
    buildings: DataFrame, changes: DataFrame, on_parcels: DataFrame | None = None
) -> DataFrame:
    """Apply ``last_changes`` to the inventory. Unchanged buildings keep their rows, including duplicates.

    ``on_parcels``, a table of distinct parcel ids, restricts the unchanged buildings to those parcels.
    """
    inventory = buildings.select(*INVENTORY_COLUMNS)
    hot = hot_keys(inventory, ["building_id"])
    if on_parcels is not None:
        inventory = salted_join(inventory, on_parcels, ["parcel_id"], "left_semi")
    unchanged = salted_join(
        inventory, changes.select("building_id"), ["building_id"], "left_anti", hot=hot
    )
    return unchanged.selectExpr("*", "bigint(NULL) AS last_change_id").union(
        get_active_buildings(changes)
    )


def find_affected_parcels(buildings: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the distinct old and new parcel ids of the buildings in ``last_changes``."""
    before = salted_join(
        buildings.select("building_id", "parcel_id"),
        changes.select("building_id"),
        ["building_id"],
        "left_semi",
    )
    parcel_ids = before.select("parcel_id").union(
        get_active_buildings(changes).select("parcel_id")
    )
    return parcel_ids.filter("parcel_id IS NOT NULL").distinct()


def latest_parcel_records(records: DataFrame) -> DataFrame:
    """Return the most recently delivered record for each parcel."""
    return get_latest_rows(
        records, ["parcel_id"], ["received_at", "delivery_id", "record_no"]
    )


def upsert_parcels(parcels: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert ``latest_parcel_records`` into the parcels. Each record replaces all existing rows for its parcel."""
    unchanged = salted_join(
        parcels, records.select("parcel_id"), ["parcel_id"], "left_anti"
    )
    updates = records.select(*parcels.columns, "delivery_id", "other_fields")
    return unchanged.unionByName(updates, allowMissingColumns=True)


def distinct_revisions(delivered: DataFrame) -> DataFrame:
    """Deduplicate delivered estimates to one row per block, year and file, keeping each measure's maximum."""
    per_file = delivered.groupBy("geoid10", "est_year", "delivery_id", "received_at")
    return per_file.agg(
        *(F.expr(f"max({measure}) AS {measure}") for measure in MEASURES)
    )


def latest_measures(prefix: str = "") -> list[Column]:
    """Build aggregates for each measure's latest non-null value, taking the largest within a file."""
    return [
        F.expr(
            f"max_by({name}, if({name} IS NULL, NULL, struct(received_at, delivery_id, {name}))) AS {prefix}{name}"
        )
        for name in MEASURES
    ]


def apply_estimate_revisions(estimates: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply ``distinct_revisions`` to long-format estimates. Each measure takes its latest non-null value."""
    latest = revisions.groupBy("geoid10", "est_year").agg(
        *latest_measures("new_"), F.expr("count(*) AS n_deliveries")
    )
    return estimates.join(latest, ["geoid10", "est_year"], "full").selectExpr(
        "geoid10",
        "est_year",
        *(f"coalesce(new_{name}, {name}) AS {name}" for name in MEASURES),
        "coalesce(n_deliveries, 0) AS n_deliveries",
    )


def split_by_arrival_time(df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split rows by ``received_at`` into about ``n_batches`` consecutive batches of similar size."""
    fractions = ", ".join(f"{i / n_batches}D" for i in range(1, n_batches))
    if not fractions:
        return [df]
    cutoffs = df.selectExpr(
        f"CAST(percentile_approx(received_at, array({fractions})) AS array<string>)"
    ).first()[0]
    batches, remaining = [], df
    for cutoff in dict.fromkeys(cutoffs or ()):
        batches.append(remaining.filter(f"received_at <= '{cutoff}'"))
        remaining = df.filter(f"received_at > '{cutoff}'")
    return [*batches, remaining]


def find_changed_pieces(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the pieces whose household ratio differs between two allocations of the same pieces."""
    join_keys = ["geoid10", *keys]
    before = old.selectExpr(
        *join_keys, "hh_ratio AS old_ratio", "hh_alloc AS old_alloc"
    )
    after = new.selectExpr(*join_keys, "hh_ratio AS new_ratio", "hh_alloc AS new_alloc")
    changed = join_on(
        before, after, join_keys, where="NOT old_ratio <=> new_ratio", null_safe=True
    )
    return changed.select(
        *join_keys, "old_ratio", "new_ratio", "old_alloc", "new_alloc"
    )
