"""Versioned output directories that are safe against job failures and reruns.

Existing data is never overwritten or deleted. Each write goes to a new numbered subdirectory, and readers
use the latest committed one. Retention of older versions is left to the data owner.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonetally.runtime import (
    ScratchSpace,
    copy,
    read_text_file,
    is_file,
    make_file,
    glob_paths,
    move,
    run_concurrently,
)

_SUCCESS_MARKER = "/_SUCCESS"
# Written to each version in a multi-output commit. Contains the relative path to the shared commit file.
_PENDING_MARKER = "/_AWAITS"

# RFC 4180 with a header. Whitespace is preserved because picks must match labels exactly.
_CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An unquoted empty field is always read as null. Overriding nullValue keeps a quoted "" as an empty string.
_CSV_READ_OPTIONS = {**_CSV_WRITE_OPTIONS, "multiLine": "true", "nullValue": "\0"}


@dataclass(frozen=True)
class Output:
    """A versioned table in a directory. Each write replaces its full contents."""

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    partition_by: str | None = None

    def versions(self) -> list[str]:
        """Return the paths of all committed versions, oldest first."""
        return list_committed_versions(self.spark, self.folder)

    def current_version(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        return next(reversed(self.versions()), None)

    def exists(self) -> bool:
        return self.current_version() is not None

    def next_version(self) -> str:
        """Return a unique path for the next version, which becomes current once committed."""
        current = self.current_version()
        version_number = parse_version_number(current) + 1 if current else 1
        return f"{self.folder}/v{version_number:06d}-{uuid.uuid4().hex[:8]}"

    def write(self, rows: DataFrame) -> str:
        """Write ``rows`` as a new version and return its path."""
        version = self.next_version()
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        options = _CSV_WRITE_OPTIONS if self.file_format == "csv" else {}
        writer.save(version, self.file_format, partitionBy=self.partition_by, **options)
        return version

    def stage(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and return a DataFrame backed by the written files."""
        return self.read_version(self.write(rows), rows.schema).select(rows.columns)

    def stage_once(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, building and writing it first if no committed version exists."""
        return self.read() if self.exists() else self.stage(build())

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current version. CSV requires a ``schema`` to restore column types."""
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"No complete table in {self.folder}")
        return self.read_version(version, schema)

    def write_value(self, value: object) -> None:
        """Write a small JSON-serializable value as a new single-row version."""
        self.write(
            self.spark.range(1, numPartitions=1).select(
                F.lit(json.dumps(value)).alias("value")
            )
        )

    def read_value(self) -> object:
        return json.loads(self.read("value string").first().value)

    def read_version(self, version: str, schema: StructType | str | None) -> DataFrame:
        options = _CSV_READ_OPTIONS if self.file_format == "csv" else {}
        return self.spark.read.load(version, self.file_format, schema, **options)


def parse_version_number(version: str) -> int:
    """Parse the 1-based version number from a version path."""
    return int(version.rpartition("/v")[2].partition("-")[0])


def list_committed_versions(spark: SparkSession, folders: str) -> list[str]:
    """List the committed versions of all outputs matching the ``folders`` glob, oldest first within each output."""

    def find_versions_with_marker(marker: str) -> set[str]:
        return {
            path.removesuffix(marker)
            for path in glob_paths(spark, f"{folders}/v*{marker}")
        }

    def is_committed(version: str) -> bool:
        return is_file(
            spark, f"{version}/{read_text_file(spark, version + _PENDING_MARKER)}"
        )

    successful = find_versions_with_marker(_SUCCESS_MARKER)
    return sorted(
        successful.union(
            filter(
                is_committed, find_versions_with_marker(_PENDING_MARKER) - successful
            )
        )
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a completed worklist as string columns, handling any line endings or BOM added by a spreadsheet."""
    options = {
        name: value for name, value in _CSV_READ_OPTIONS.items() if name != "lineSep"
    }
    df = spark.read.options(**options, enforceSchema="false").csv(path)
    return df.toDF(*(column.removeprefix("\ufeff") for column in df.columns))


def write_all(tables: Mapping[Output, DataFrame]) -> None:
    """Write independent outputs concurrently."""
    if tables:
        spark = next(iter(tables)).spark
        run_concurrently(
            spark, [partial(output.write, df) for output, df in tables.items()]
        )


def write_partitioned_outputs(
    tables: Sequence[tuple[DataFrame, Mapping[str, Output]]], key: str, within: str
) -> list[list[str]]:
    """Atomically replace multiple outputs with one Spark job per table, and return each table's new versions.

    Each table is paired with an output for every value of its string column ``key``. Outputs with no matching rows
    become empty. Rows are staged in ``within``, which must be under the same root as the outputs, and each partition
    is moved to its output. A single commit file in ``within`` then commits them all: a failure before it exists is
    invisible to readers, and afterwards they see every new version. The success markers written last only let readers
    skip the commit file lookup.
    """
    spark = tables[0][0].sparkSession
    commit_path = f"{within}/commits/{uuid.uuid4().hex}"
    with ScratchSpace(spark, within=within) as scratch:
        write_actions = (
            partial(_commit_partitions, *table, key, f"{scratch.folder}/{index}")
            for index, table in enumerate(tables)
        )
        versions = run_concurrently(spark, write_actions)
    commit_relpaths = {
        version: posixpath.relpath(commit_path, version)
        for table_versions in versions
        for version in table_versions
    }
    run_concurrently(
        spark,
        [
            partial(make_file, spark, version + _PENDING_MARKER, relpath)
            for version, relpath in commit_relpaths.items()
        ],
    )
    make_file(spark, commit_path)
    run_concurrently(
        spark,
        [
            partial(make_file, spark, version + _SUCCESS_MARKER)
            for version in commit_relpaths
        ],
    )
    return versions


def _commit_partitions(
    rows: DataFrame, outputs: Mapping[str, Output], key: str, folder: str
) -> list[str]:
    spark = rows.sparkSession
    file_format = next((output.file_format for output in outputs.values()), "parquet")
    # Hash the key to get a path-safe partition value. Rebalance so that several tasks can write a large partition.
    partitioned = rows.withColumn("part", F.sha2(key, 256)).hint("rebalance", "part")
    staging_dir = Output(spark, f"{folder}/parts", file_format, "part").write(
        partitioned
    )
    partition_paths = {
        path.rpartition("=")[2]: path
        for path in glob_paths(spark, f"{staging_dir}/part=*")
    }
    targets = {
        hashlib.sha256(value.encode()).hexdigest(): output
        for value, output in outputs.items()
    }
    if not partition_paths.keys() <= targets.keys():
        raise ValueError(f"some rows have a {key} without an output")
    if len(partition_paths) < len(targets):
        empty_version = Output(spark, f"{folder}/empty", file_format).write(
            rows.limit(0)
        )
        (schema_only_file,) = glob_paths(spark, f"{empty_version}/part-*")

    def move_partition(key_hash: str) -> str:
        version = targets[key_hash].next_version()
        if key_hash in partition_paths:
            move(spark, partition_paths[key_hash], version)
        else:
            copy(
                spark,
                schema_only_file,
                f"{version}/{schema_only_file.rpartition('/')[2]}",
            )
        return version

    return run_concurrently(
        spark, [partial(move_partition, key_hash) for key_hash in targets]
    )


@dataclass(frozen=True)
class BatchedOutput:
    """A table updated incrementally in numbered batches, each containing only the changed rows.

    ``merge`` reduces the rows of any number of batches to the table's contents, and must accept its
    own output as part of its input. Every ``fan_in`` batches are compacted into a snapshot, every ``fan_in``
    snapshots into a larger one, and so on. Write amplification and the number of directories per read
    therefore grow only logarithmically with the number of batches.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    fan_in: int = 8

    def add(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Write a batch, using the next batch ID by default, and return its stored rows.

        A committed batch is never rewritten, so replaying it after a restart is idempotent.
        """
        if batch_id is None:
            batch_id = next(self._batches_newest_first(), -1) + 1
        output = self._batch(batch_id)
        stored_batch = self._load(
            [output.current_version() or output.write(rows.to(self._struct))]
        )
        if self.merge and self._span(batch_id) > 1:
            rows_to_compact = self._load(
                self._paths(batch_id - self._span(batch_id), batch_id + 1)
            )
            self._snapshot(batch_id).stage_once(
                lambda: self.merge(rows_to_compact).to(self._struct)
            )
        return stored_batch

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally limited to batches with an ID lower than ``before``."""
        df = self._load(self._paths(-1, before))
        return self.merge(df) if self.merge else df

    @property
    def _struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _batch(self, batch_id: int) -> Output:
        return Output(self.spark, f"{self.folder}/batch-{batch_id:09d}")

    def _snapshot(self, batch_id: int) -> Output:
        return Output(self.spark, f"{self.folder}/snapshot-{batch_id:09d}")

    def _span(self, batch_id: int) -> int:
        """Return the number of batches covered by the snapshot ending at ``batch_id``."""
        return (
            self.fan_in * self._span(batch_id // self.fan_in)
            if batch_id and batch_id % self.fan_in == 0
            else 1
        )

    def _paths(self, after: int, before: int | None) -> list[str]:
        """Return the fewest snapshot and batch paths that cover the batches between two IDs (exclusive)."""
        paths = []
        batch_id = (
            next(self._batches_newest_first(), -1) if before is None else before - 1
        )
        while batch_id > after:
            if snapshot := self._snapshot(batch_id).versions()[-1:]:
                paths = paths + snapshot
                batch_id = batch_id - self._span(batch_id)
            else:
                paths = paths + self._batch(batch_id).versions()[-1:]
                batch_id = batch_id - 1
        return paths

    def _batches_newest_first(self) -> Iterator[int]:
        batch_ids = (
            int(folder.rpartition("-")[2])
            for folder in glob_paths(self.spark, f"{self.folder}/batch-*")[::-1]
        )
        return (batch_id for batch_id in batch_ids if self._batch(batch_id).exists())

    def _load(self, versions: list[str]) -> DataFrame:
        return read_versions(self.spark, versions, self.schema)


def read_versions(
    spark: SparkSession, versions: list[str], schema: StructType | str
) -> DataFrame:
    """Read multiple Parquet directories in one scan. Return an empty DataFrame if ``versions`` is empty."""
    if versions:
        return spark.read.schema(schema).parquet(*versions)
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(null_columns).limit(0)
