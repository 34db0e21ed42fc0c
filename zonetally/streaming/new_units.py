"""Count new housing units per jurisdiction and month from the building change feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.geography import NOT_AVAILABLE
from zonetally.runtime import new_temp_path, run_concurrently
from zonetally.sources.outputs import BatchedOutput
from zonetally.sources.tables import SCHEMAS, load_tables
from zonetally.streaming.job import StreamJob, replay
from zonetally.streaming.state import lookup_state, part, multiplex_streams

LATE_AFTER_HOURS = 30 * 24

_IS_LATE_EXPR = f"(received_at > changed_at + INTERVAL {LATE_AFTER_HOURS} HOURS)"
_COUNT_COLUMNS = ("n_added", "units_added", "n_late")


class MonthlyNewUnits(StreamJob):
    """Aggregates building additions into ``monthly`` and appends late-arriving ones to ``late_changes``.

    Duplicates can arrive years after the original, so deduplication cannot use a watermark. The state store instead
    retains every seen change ID on disk, along with the parcel-to-jurisdiction lookup.
    """

    def __init__(self, parcels: DataFrame, folder: str) -> None:
        super().__init__(parcels.sparkSession, folder)
        monthly_schema = f"juris string, change_month string, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}"
        self.monthly = BatchedOutput(
            self.spark, f"{folder}/monthly", monthly_schema, _aggregate_by_month
        )
        self.late_changes = BatchedOutput(
            self.spark, f"{folder}/late_changes", SCHEMAS["building_changes"]
        )
        by_parcel = parcels.filter("juris IS NOT NULL").groupBy("parcel_id")
        self.jurisdictions = self.seed(
            "jurisdictions", lambda: by_parcel.agg(F.expr("min(juris) AS juris"))
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        added_df = stream_df.filter("change_type = 'add'")
        return multiplex_streams(
            new=added_df.dropDuplicates(["change_id"]),
            parcels=lookup_state(added_df, self.jurisdictions, "parcel_id"),
        )

    def handle(self, batch_df: DataFrame, batch_number: int) -> None:
        added_df = part(batch_df, "new")
        counts_df = added_df.groupBy(
            "parcel_id", F.expr("left(string(changed_at), 7) AS change_month")
        ).agg(
            F.expr(f"count_if(NOT {_IS_LATE_EXPR}) AS n_added"),
            F.expr(
                f"sum(if({_IS_LATE_EXPR}, 0, coalesce(residential_units, 0))) AS units_added"
            ),
            F.expr(f"count_if({_IS_LATE_EXPR}) AS n_late"),
        )
        enriched_df = counts_df.join(
            part(batch_df, "parcels"), "parcel_id", "left"
        ).fillna({"juris": NOT_AVAILABLE})
        outputs = {
            self.monthly: _aggregate_by_month(enriched_df),
            self.late_changes: added_df.filter(_IS_LATE_EXPR),
        }
        run_concurrently(
            self.spark,
            [partial(output.add, df, batch_number) for output, df in outputs.items()],
        )

    def result(self) -> DataFrame:
        return self.monthly.read()


def stream_monthly_new_units(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count new housing units per jurisdiction and month from the building feed, tracking late arrivals separately."""
    folder = f"{out_dir or new_temp_path(spark, 'streams')}/monthly_new_units"
    changes_df, parcels_df = load_tables(spark, data_dir, "building_changes", "parcels")
    return MonthlyNewUnits(parcels_df, folder).catch_up(
        replay(changes_df, "building_changes", folder)
    )


def _aggregate_by_month(counts: DataFrame) -> DataFrame:
    return counts.groupBy("juris", "change_month").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
