"""Co-bucketed parcel and building tables that later runs can join without a shuffle.

These are the two largest tables, and repartitioning them by parcel accounts for most of an allocation's shuffle. Both
are bucketed and sorted by ``parcel_id``, so one task can aggregate a bucket's buildings and join them to its parcels.

A catch-all parcel is a hot key that would make its bucket a straggler in every run. Its rows are therefore stored in a
separate partition, written by many tasks, and pre-aggregated during staging.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.geography import InputError
from zonetally.operators.joins import has_hot_key, hot_keys
from zonetally.operators.weights import parcel_units
from zonetally.runtime import (
    get_max_bytes_per_task,
    estimated_bytes,
    qualify_path,
    run_concurrently,
)
from zonetally.sources.outputs import Output
from zonetally.sources.tables import require_schema

_KEY = "parcel_id"
_SKEW_FLAG_COLUMN = "in_crowded_parcel"
_TOTAL_COLUMNS = ("n_buildings", "units")


@dataclass(frozen=True)
class Inventory:
    """A staged version of both tables, registered in the catalog as ``<name>_parcels`` and ``<name>_buildings``."""

    spark: SparkSession
    name: str
    version: str

    @classmethod
    def stage(
        cls,
        parcels: DataFrame,
        buildings: DataFrame,
        folder: str,
        name: str | None = None,
        n_buckets: int | None = None,
    ) -> Inventory:
        """Write both tables in full to ``folder``. The previous version stays current until all writes complete."""
        spark = parcels.sparkSession
        tables = {"parcels": parcels, "buildings": buildings}
        for table, df in tables.items():
            # A key of a different type would hash to a different bucket.
            require_schema(df, f"{_KEY} bigint", f"the {table}")
        inventory = cls(
            spark, _resolve_inventory_name(name, folder), uuid.uuid4().hex[:12]
        )
        totals = parcel_units(buildings).select(_KEY, *_TOTAL_COLUMNS)
        n_buckets = n_buckets or _estimate_bucket_count(parcels, buildings)
        parcel_hot_keys, building_hot_keys = run_concurrently(
            spark, [partial(hot_keys, df, [_KEY]) for df in tables.values()]
        )
        hot_keys_by_table = {
            "parcels": parcel_hot_keys,
            "buildings": parcel_hot_keys | building_hot_keys,
            "crowded_totals": {},
        }
        tables["crowded_totals"] = totals.filter(
            has_hot_key([_KEY], hot_keys_by_table["buildings"])
        )

        def write_bucketed_table(table: str) -> None:
            df = tables[table]
            is_skewed = has_hot_key([_KEY], hot_keys_by_table[table])
            non_skewed = (
                df.filter(~is_skewed)
                .repartition(n_buckets, _KEY)
                .withColumn(_SKEW_FLAG_COLUMN, F.lit(False))
            )
            writer = non_skewed.union(
                df.filter(is_skewed).withColumn(_SKEW_FLAG_COLUMN, F.lit(True))
            ).write
            bucketed_writer = (
                writer.partitionBy(_SKEW_FLAG_COLUMN)
                .bucketBy(n_buckets, _KEY)
                .sortBy(_KEY)
            )
            bucketed_writer.saveAsTable(
                inventory._stored(table),
                "parquet",
                path=inventory._location(folder, table),
            )

        run_concurrently(
            spark, [partial(write_bucketed_table, table) for table in tables]
        )
        schemas = {
            table: df.schema.toNullable().toDDL() for table, df in tables.items()
        }
        Output(spark, f"{folder}/layout").write_value(
            [inventory.version, n_buckets, schemas]
        )
        return cls.open(spark, folder, inventory.name)

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, name: str | None = None
    ) -> Inventory:
        """Open the latest committed version in ``folder``, registering its tables in the catalog if needed."""
        layout = Output(spark, f"{folder}/layout")
        if not layout.exists():
            raise InputError(f"no staged inventory in {folder}")
        version, n_buckets, schemas = layout.read_value()
        inventory = cls(spark, _resolve_inventory_name(name, folder), version)
        for table, columns_ddl in schemas.items():
            catalog_table = inventory._stored(table)
            if not spark.catalog.tableExists(catalog_table):
                spark.sql(
                    f"""CREATE TABLE {catalog_table} ({columns_ddl}, {_SKEW_FLAG_COLUMN} boolean) USING parquet PARTITIONED BY ({_SKEW_FLAG_COLUMN})
                    CLUSTERED BY ({_KEY}) SORTED BY ({_KEY}) INTO {n_buckets} BUCKETS LOCATION :location""",
                    {"location": inventory._location(folder, table)},
                )
                spark.catalog.recoverPartitions(catalog_table)
            spark.sql(
                f"CREATE OR REPLACE VIEW {inventory.name}_{table} AS SELECT * EXCEPT ({_SKEW_FLAG_COLUMN}) FROM {catalog_table}"
            )
        return inventory

    @property
    def parcels(self) -> DataFrame:
        return self._read("parcels")

    @property
    def buildings(self) -> DataFrame:
        return self._read("buildings")

    def weighted_parcels(self) -> DataFrame:
        """Return every parcel row with its ``n_buildings`` and ``units``, without shuffling the staged tables.

        The hot-key totals (a few thousand rows) are broadcast only if the parcels table itself has a hot key.
        """
        totals = (
            parcel_units(self._read("buildings", f"NOT {_SKEW_FLAG_COLUMN}"))
            .select(_KEY, *_TOTAL_COLUMNS)
            .hint("merge")
        )
        skewed_totals = self._read("crowded_totals")
        non_skewed, skewed = (
            self._read("parcels", predicate).drop(*_TOTAL_COLUMNS)
            for predicate in (f"NOT {_SKEW_FLAG_COLUMN}", _SKEW_FLAG_COLUMN)
        )
        joined = non_skewed.join(totals, _KEY, "left").join(
            skewed_totals.hint("merge"), _KEY, "left"
        )
        weighted = joined.select(
            non_skewed["*"],
            *(
                F.coalesce(totals[name], skewed_totals[name]).alias(name)
                for name in _TOTAL_COLUMNS
            ),
        )
        if not skewed.isEmpty():
            weighted = weighted.unionByName(
                skewed.join(F.broadcast(skewed_totals), _KEY, "left")
            )
        return weighted.fillna(0, list(_TOTAL_COLUMNS))

    def _stored(self, table: str) -> str:
        return f"{self.name}_{table}_{self.version}"

    def _location(self, folder: str, table: str) -> str:
        return qualify_path(self.spark, f"{folder}/{self.version}/{table}")

    def _read(self, table: str, predicate: str = "true") -> DataFrame:
        return (
            self.spark.table(self._stored(table))
            .filter(predicate)
            .drop(_SKEW_FLAG_COLUMN)
        )


def _resolve_inventory_name(name: str | None, folder: str) -> str:
    """Validate ``name``, or derive one from ``folder`` so that multiple inventories can share a session."""
    if name is not None and not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise InputError(f"not a table name: {name}")
    return name or f"inventory_{hashlib.sha256(folder.encode()).hexdigest()[:8]}"


def _estimate_bucket_count(*tables: DataFrame) -> int:
    """Estimate the bucket count: one per core, or more if tasks would otherwise exceed the per-task read size."""
    spark = tables[0].sparkSession
    target_count = max(
        sum(map(estimated_bytes, tables)) // get_max_bytes_per_task(spark),
        spark.sparkContext.defaultParallelism,
    )
    return min(
        target_count, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
