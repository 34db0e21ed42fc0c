"""Shared streaming utilities: landing folder ingestion and exactly-once micro-batch processing."""

from __future__ import annotations

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from zonetally.runtime import (
    ScratchSpace,
    estimated_bytes,
    glob_paths,
    overridden,
    estimate_task_count,
)
from zonetally.sources.outputs import Output, read_versions
from zonetally.sources.tables import SCHEMAS

REPLAY_BATCHES = 3

_KEYS_PER_PAGE = 2_048
_MIN_PAGES = 512

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each partition has its own off-heap write buffer, and an executor may host many partitions.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
    # This check guards against a watermark dropping rows between stateful operators. These jobs use no watermarks.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}
# A query copies the session config on startup, so concurrent overrides must not overlap.
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Base class for streaming jobs whose micro-batches update output tables in a folder.

    Lookup data and cross-batch state live in Spark's state store, which is checkpointed with each batch. An incomplete
    batch is retried through ``handle`` with the same batch number, and ``BatchedOutput`` writes are idempotent per
    batch number. The job can therefore stop at any point without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._seeded_bytes = 0

    def seed(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Stage a static table and return a stream that emits all its rows once, in the job's first micro-batch."""
        output = Output(self.spark, f"{self.folder}/seeds/{name}")
        staged_df = output.stage_once(build_fn)
        self._seeded_bytes += estimated_bytes(staged_df)
        return self.spark.readStream.schema(staged_df.schema).parquet(
            output.current_version()
        )

    def pages(
        self, seed_name: str, keys: Sequence[str], keys_per_page: int = _KEYS_PER_PAGE
    ) -> str:
        """Return SQL that hashes keys, however sparse, evenly into state pages. The staged seed sets the page count."""
        n_keys = Output(self.spark, f"{self.folder}/seeds/{seed_name}").read().count()
        return f"pmod(xxhash64({', '.join(keys)}), {max(n_keys // keys_per_page, _MIN_PAGES)})"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_number: int) -> None:
        """Process a materialized micro-batch. Batch numbers start at 1; 0 is reserved for a table's initial load."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(
        self,
        stream_df: DataFrame,
        state_partitions: int | None = None,
        **trigger: object,
    ) -> StreamingQuery:
        """Start the streaming query, using the ``availableNow`` trigger by default.

        ``state_partitions`` is fixed on the first run. It defaults to one per core, or more for large seeds,
        because each task sorts its partition of the seed data several times.
        """
        default_partitions = estimate_task_count(self.spark, self._seeded_bytes)
        settings = _STATE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(state_partitions or default_partitions)
        }
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._store_and_handle)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with _QUERY_START_LOCK, overridden(self.spark, settings):
            return writer.trigger(**(trigger or {"availableNow": True})).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _store_and_handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize and process a micro-batch. Evaluating it updates the state, so it must run exactly once."""
        with ScratchSpace(self.spark) as scratch:
            self.handle(scratch.materialize(batch_df), batch_id + 1)


def read_landing_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a landing folder using the input table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(folder)


def replay(
    source_df: DataFrame, table_name: str, folder: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay an input table as a stream, to backfill a job or bring it up to date.

    Each call writes only new rows to the landing folder, in about ``n_batches`` batches. New rows are detected by
    value, so the table may be rewritten between calls. For a live feed, use ``read_landing_stream`` instead.
    """
    spark = source_df.sparkSession
    landing = Output(spark, f"{folder}/landing", partition_by="lot")
    existing_paths = [
        path
        for version in landing.versions()
        for path in glob_paths(spark, f"{version}/lot=*")
    ]
    new_df = source_df.to(StructType.fromDDL(SCHEMAS[table_name]))
    with ScratchSpace(spark) as scratch:
        if existing_paths:
            new_df = scratch.materialize(
                new_df.exceptAll(
                    read_versions(spark, existing_paths, SCHEMAS[table_name])
                )
            )
        if not (existing_paths and new_df.isEmpty()):
            landing.write(
                new_df.selectExpr(
                    "*", f"pmod(monotonically_increasing_id(), {n_batches:d}) AS lot"
                )
            )
    n_files = len(glob_paths(spark, f"{landing.current_version()}/*/*.parquet"))
    return read_landing_stream(
        spark, landing.folder, table_name, max(math.ceil(n_files / n_batches), 1)
    )
