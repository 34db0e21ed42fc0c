"""Incrementally maintained, merge-on-read input tables.

Each table has a base snapshot, staged once, and deduplicated updates, stored per batch. Ingestion cost
depends only on the batch size: the base is never rewritten, and ``read`` applies the updates to it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.operators import merges
from zonetally.operators.estimates import unpivot_years
from zonetally.operators.labels import cast_label_columns
from zonetally.runtime import materialize, run_concurrently
from zonetally.sources import records
from zonetally.sources.outputs import BatchedOutput, Output
from zonetally.sources.tables import MEASURES

_MEASURES_SCHEMA = ", ".join(f"{measure} double" for measure in MEASURES)


def get_latest_change_log(spark: SparkSession, folder: str) -> BatchedOutput:
    """Return the output that stores the latest change for each changed building."""
    schema = (
        "building_id bigint, parcel_id bigint, residential_units int,"
        " change_type string, changed_at timestamp_ntz, change_id bigint"
    )
    return BatchedOutput(spark, f"{folder}/last_changes", schema, merges.last_changes)


def get_revision_log(spark: SparkSession, folder: str) -> BatchedOutput:
    """Return the output that stores the delivered measures per block, year and file."""
    schema = f"geoid10 string, est_year int, delivery_id bigint, received_at timestamp_ntz, {_MEASURES_SCHEMA}"
    return BatchedOutput(
        spark, f"{folder}/revisions", schema, merges.distinct_revisions
    )


def get_estimate_quarantine(spark: SparkSession, folder: str) -> BatchedOutput:
    """Return the output that stores the distinct invalid estimate records."""
    schema = "delivery_id bigint, file_name string, problem string, record_text string"
    return BatchedOutput(spark, f"{folder}/quarantine", schema, DataFrame.distinct)


class BuildingInventory:
    """The buildings table with the assessors' inserts, updates and deletes applied."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.base = Output(spark, f"{folder}/base")
        self.changes = get_latest_change_log(spark, folder)

    def stage(self, buildings: DataFrame) -> None:
        """Write the base inventory snapshot, unless it already exists."""
        if not self.base.exists():
            self.base.write(buildings.select(*merges.INVENTORY_COLUMNS))

    def merge(self, changes: DataFrame) -> None:
        """Ingest a batch from the change feed."""
        self.changes.add(merges.last_changes(changes))

    def read(self) -> DataFrame:
        return merges.apply_inventory_changes(self.base.read(), self.changes.read())


class ParcelTable:
    """The tagged parcels with later dBase deliveries upserted. Unknown fields are preserved in ``other_fields``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        label_schema = ", ".join(f"{label} string" for label in records.PARCEL_LABELS)
        record_schema = (
            f"parcel_id bigint, geoid10 string, {label_schema}, in_scope int,"
            " received_at timestamp_ntz, delivery_id bigint, record_no bigint"
        )
        self.base = Output(spark, f"{folder}/base")
        self.records = BatchedOutput(
            spark,
            f"{folder}/records",
            f"{record_schema}, other_fields map<string, string>",
            merges.latest_parcel_records,
        )
        self.quarantine = BatchedOutput(
            spark,
            f"{folder}/quarantine",
            f"file_name string, problem string, {record_schema}",
            DataFrame.distinct,
        )
        self.applied = BatchedOutput(
            spark,
            f"{folder}/applied_files",
            "delivery_id bigint, file_name string",
            DataFrame.distinct,
        )

    def stage(self, parcels: DataFrame) -> None:
        """Write the base parcel snapshot with labels cast to strings, unless it already exists."""
        if not self.base.exists():
            labels = cast_label_columns(
                parcels,
                {label: label for label in records.PARCEL_LABELS},
                "the parcels",
            )
            self.base.write(parcels.select("parcel_id", "geoid10", *labels, "in_scope"))

    def merge(self, files: DataFrame) -> None:
        """Ingest files that no earlier run has applied, marking them as applied only after all writes succeed."""
        pending_files = files.join(self.applied.read(), "delivery_id", "left_anti")
        problem = F.expr(
            "coalesce(problem, if(parcel_id IS NULL, 'no_parcel_id', NULL))"
        )
        parsed = materialize(
            records.parcel_records(pending_files).withColumn("problem", problem)
        )
        run_concurrently(
            files.sparkSession,
            [
                partial(
                    self.records.add,
                    merges.latest_parcel_records(records.usable(parsed)),
                ),
                partial(self.quarantine.add, records.quarantined(parsed)),
            ],
        )
        self.applied.add(pending_files)

    def read(self) -> DataFrame:
        return merges.upsert_parcels(self.base.read(), self.records.read())


class EstimateTable:
    """The yearly block estimates with revisions from later CSV deliveries applied."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.base = Output(spark, f"{folder}/base", partition_by="est_year")
        self.revisions = get_revision_log(spark, folder)
        self.quarantine = get_estimate_quarantine(spark, folder)

    def stage(self, estimates: DataFrame) -> None:
        """Write the base estimate snapshot partitioned by year, unless it already exists."""
        if not self.base.exists():
            self.base.write(
                unpivot_years(estimates).select("geoid10", "est_year", *MEASURES)
            )

    def merge(self, files: DataFrame) -> None:
        """Ingest a batch of files and quarantine their invalid records."""
        parsed = materialize(records.estimate_records(files))
        run_concurrently(
            files.sparkSession,
            [
                partial(
                    self.revisions.add,
                    merges.distinct_revisions(records.usable(parsed)),
                ),
                partial(self.quarantine.add, records.quarantined(parsed)),
            ],
        )

    def read(self) -> DataFrame:
        base = self.base.read(f"geoid10 string, est_year int, {_MEASURES_SCHEMA}")
        return merges.apply_estimate_revisions(base, self.revisions.read())
