"""Maintain housing units per parcel, handling late and duplicate records and buildings that change parcel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.operators import merges
from zonetally.operators.weights import USABLE_UNITS, parcel_units
from zonetally.runtime import new_temp_path
from zonetally.sources.outputs import BatchedOutput, Output
from zonetally.sources.tables import load_tables
from zonetally.streaming.job import StreamJob, replay
from zonetally.streaming.state import timestamp_micros_sql, track_state_changes

_SUM_COLUMNS = ("n_buildings", "n_unknown", "known_units")
_PARCELS_PER_PAGE = 256


class ParcelUnits(StreamJob):
    """Upserts ``totals`` for the parcels affected by the change feed.

    The state holds each building's latest change and each affected parcel's cumulative deltas. A batch retracts a
    changed building's previous contribution and adds the new one. Parcels are never fully recomputed, so a change
    to a catch-all parcel costs no more than any other. Most parcels never change, so their initial sums are stored
    per page rather than per parcel.
    """

    def __init__(self, buildings: DataFrame, folder: str) -> None:
        super().__init__(buildings.sparkSession, folder)
        schema = "parcel_id bigint, n_buildings bigint, units bigint, batch bigint"
        self.totals = BatchedOutput(
            self.spark, f"{folder}/totals", schema, _get_latest_totals
        )
        row_counts_df = buildings.groupBy(*merges.INVENTORY_COLUMNS).agg(
            F.expr("count(*) AS n")
        )
        original_col = F.expr(
            "struct(collect_list(struct(parcel_id, residential_units, n)) AS rows) AS original"
        )
        self.originals = self.seed(
            "buildings", lambda: row_counts_df.groupBy("building_id").agg(original_col)
        )
        self.page = self.pages("buildings", ["building_id"])
        sums_df = Output(self.spark, f"{folder}/seeds/sums").stage_once(
            lambda: parcel_units(buildings).drop("units")
        )
        self.parcel_page = F.expr(
            self.pages("sums", ["parcel_id"], _PARCELS_PER_PAGE)
        ).alias("page")
        by_page = (
            sums_df.select(self.parcel_page, F.struct("*").alias("sums"))
            .repartition("page")
            .groupBy("page")
        )
        self.initial = self.seed(
            "parcels", lambda: by_page.agg(F.collect_list("sums").alias("initial"))
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        rows_expr = "if(change_type = 'remove', array(), array(struct(parcel_id, residential_units, 1L AS n))) AS rows"
        changes_df = stream_df.selectExpr(
            "building_id",
            f"struct({timestamp_micros_sql('changed_at')}, change_id, {rows_expr}) AS change",
        )
        old_expr, new_expr = (
            f"coalesce({state}.change.rows, {state}.original.rows)"
            for state in ("old", "new")
        )
        transitions_df = track_state_changes(
            changes_df, ["building_id"], self.page, self.originals
        ).selectExpr(
            f"stack(3, -1, {old_expr}, 1, {new_expr}, 0, new.original.rows) AS (sign, rows)"
        )
        referenced_df = changes_df.selectExpr("0", "change.rows")
        signed_df = (
            transitions_df.union(referenced_df)
            .selectExpr("sign", "inline(rows)")
            .filter("parcel_id IS NOT NULL")
        )
        # Each delta also updates its page's null-parcel_id row, which holds the page's initial sums.
        deltas_df = signed_df.select("*", self.parcel_page).selectExpr(
            "page",
            "explode(array(parcel_id, NULL)) AS parcel_id",
            "sign * n AS n_buildings",
            "if(residential_units IS NULL, sign * n, 0) AS n_unknown",
            "sign * n * coalesce(residential_units, 0) AS known_units",
        )
        grouped = deltas_df.unionByName(self.initial, allowMissingColumns=True).groupBy(
            "page", "parcel_id"
        )
        sum_cols = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
        return grouped.agg(
            *sum_cols, F.expr("any_value(initial, true) AS initial")
        ).filter("n_buildings IS NOT NULL")

    def handle(self, batch_df: DataFrame, batch_number: int) -> None:
        initial_df = batch_df.selectExpr("explode(initial) AS initial").select(
            "initial.parcel_id", "initial"
        )
        joined_df = (
            batch_df.filter("parcel_id IS NOT NULL")
            .drop("initial")
            .join(initial_df.hint("merge"), "parcel_id", "left")
        )
        sums_df = joined_df.selectExpr(
            "parcel_id",
            *(
                f"{name} + coalesce(initial.{name}, 0) AS {name}"
                for name in _SUM_COLUMNS
            ),
        )
        totals_df = sums_df.selectExpr(
            "parcel_id",
            "n_buildings",
            f"{USABLE_UNITS} AS units",
            f"{batch_number}L AS batch",
        )
        self.totals.add(totals_df, batch_number)

    def result(self) -> DataFrame:
        return self.totals.read().drop("batch")


def stream_parcel_units(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update housing units per parcel from the building change feed."""
    folder = f"{out_dir or new_temp_path(spark, 'streams')}/parcel_units"
    changes_df, buildings_df = load_tables(
        spark, data_dir, "building_changes", "buildings"
    )
    return ParcelUnits(buildings_df, folder).catch_up(
        replay(changes_df, "building_changes", folder)
    )


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    return merges.get_latest_rows(totals, ["parcel_id"], ["batch"])
