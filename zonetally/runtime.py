"""Shared Spark utilities: session setup, file system access, lineage truncation and concurrent actions."""

from __future__ import annotations

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from typing import TypeVar
from urllib.parse import quote, unquote

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

# Approximate ratio of in-memory size to on-disk size for rows that a task sorts and aggregates.
_MEMORY_EXPANSION_FACTOR = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Geometries and raw files are CPU-intensive per byte, so small shuffles should still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect their results."""
    builder = SparkSession.builder.appName("zonetally").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="zonetally-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob, on any file system configured for Spark."""
    fs, path = _get_fs_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def resolve_storage_uri(
    spark: SparkSession, location: str, *, escaped: bool = False
) -> str | None:
    """Resolve symlinks and mount tables to a URI that Arrow can open. Return None if the path does not exist."""
    fs, path = _get_fs_and_path(spark, unquote(location) if escaped else location)
    if not fs.exists(path):
        return None
    uri = fs.resolvePath(fs.makeQualified(path)).toUri()
    return f"{uri.getScheme().replace('s3a', 's3')}://{uri.getAuthority() or ''}{quote(uri.getPath())}"


def make_dirs(spark: SparkSession, folder: str) -> str:
    """Create a directory and any missing parents, and return its path."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    return folder


def make_file(spark: SparkSession, location: str, text: str = "") -> None:
    """Create a marker file with optional short text content. Fail if the file already exists."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.create(path, False)) as file:
        file.write(text.encode())


def read_text_file(spark: SparkSession, location: str) -> str:
    """Return the contents of a text file, such as one written by ``make_file``."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.open(path)) as file:
        return file.readAllBytes().decode()


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to a new path on the same file system."""
    fs, path = _get_fs_and_path(spark, target)
    if not (
        fs.mkdirs(path.getParent())
        and fs.rename(_get_fs_and_path(spark, source)[1], path)
    ):
        raise OSError(f"Could not move {source} to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and return a DataFrame backed by the written files.

    This survives executor loss, truncates the lineage and gives the optimizer accurate size statistics.
    The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    temp_dir = new_temp_path(spark, "step")
    rows.write.parquet(temp_dir)
    fs, path = _get_fs_and_path(spark, temp_dir)
    fs.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(temp_dir)


class ScratchSpace:
    """Context manager that stores a step's intermediate tables and deletes them on exit.

    Data needed after the ``with`` block must be written elsewhere, e.g. with the module-level ``materialize``.
    ``max_files`` caps the number of write tasks per table. ``folder`` is a new subdirectory of ``within``,
    which defaults to the shared directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        max_files: int | None = None,
        within: str | None = None,
    ):
        self._spark, self._max_files = spark, max_files
        self._folder = f"{within or get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"

    @property
    def folder(self) -> str:
        return self._folder

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        fs, path = _get_fs_and_path(self._spark, self._folder)
        fs.delete(path, True)

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to scratch space and read them back. Shuffle files are cleaned up once the write completes."""
        table_dir = f"{self._folder}/{uuid.uuid4().hex}"
        with overridden(
            self._spark,
            {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
        ):
            (rows.coalesce(self._max_files) if self._max_files else rows).write.parquet(
                table_dir, compression="zstd"
            )
        return self._spark.read.schema(rows.schema).parquet(table_dir)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. For a stored table, this is its total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_max_bytes_per_task(spark: SparkSession) -> int:
    """Return the session's limit on the bytes that one task reads from files."""
    return spark._jconf.filesMaxPartitionBytes()


def estimate_task_count(spark: SparkSession, stored_bytes: int) -> int:
    """Estimate the number of tasks needed to keep per-task memory bounded for a given on-disk size."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(
        math.ceil(
            stored_bytes
            * _MEMORY_EXPANSION_FACTOR
            / get_max_bytes_per_task(spark)
            / cores
        ),
        1,
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's auto-broadcast join threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {
        name: value
        for name in settings
        if (value := spark.conf.get(name, None)) != settings[name]
    }
    for name in original_settings:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
