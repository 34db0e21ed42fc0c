"""Helpers to load documents, preserve their columns through an operator and join results back to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.operators.joins import hot_keys, salted_join
from zonetally.runtime import ScratchSpace, estimated_bytes, materialize
from zonetally.sources.tables import load_table

# IDs may be null or duplicated, so the join key combines the ID with a hash of the text.
KEY = ("doc_id", "digest")

_MIN_BYTES_PER_TASK = 256 << 10
_BYTES_PER_ROW_GROUP = 128 << 20
_BYTES_PER_SCRATCH_FILE = 16 << 20


def load_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Load a table from ``data_dir``, repartitioning it if it has too few row groups to use all cores."""
    df = load_table(spark, data_dir, name)
    n_bytes = estimated_bytes(df)
    n_tasks = min(spark.sparkContext.defaultParallelism, n_bytes // _MIN_BYTES_PER_TASK)
    n_row_groups = max(len(df.inputFiles()), n_bytes // _BYTES_PER_ROW_GROUP)
    return df.repartition(n_tasks) if n_row_groups < n_tasks else df


def scratch_for(df: DataFrame) -> ScratchSpace:
    """Create scratch space for tables derived from ``df``, capping file counts by its size regardless of shuffles."""
    spark = df.sparkSession
    n_files = max(
        spark.sparkContext.defaultParallelism,
        estimated_bytes(df) // _BYTES_PER_SCRATCH_FILE,
    )
    return ScratchSpace(spark, max_files=min(n_files, 2**31 - 1))


def digest() -> Column:
    return F.xxhash64("text").alias("digest")


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``KEY`` columns followed by ``columns``."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), digest(), *columns
    )


def pack_row() -> Column:
    """Pack all input columns into a struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def unpack_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Expand the ``pack_row`` struct and append ``extra_columns``, which replace input columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in names), *extra_columns
    )


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``KEY``."""
    return unpack_rows(
        join_by_key(
            select_with_key(docs, pack_row()), rejected.select(*KEY), "left_anti"
        )
    )


def join_by_key(df: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``select_with_key`` output to per-document results, salting hot keys to avoid skew."""
    return salted_join(
        df, results, KEY, how, null_safe=True, hot=_find_hot_document_keys(df)
    )


def salt_sort_key(df: DataFrame) -> tuple[DataFrame, tuple[str, ...]]:
    """Return the ``select_with_key`` rows and a sort key whose groups of ties are small enough for one task.

    The sort key is ``KEY`` unless there are hot keys. In that case all rows are materialized with a ``copy_no``
    tiebreaker, which distinguishes even identical rows and is stable across task retries.
    """
    if not _find_hot_document_keys(df):
        return df, KEY
    return materialize(df.withColumn("copy_no", F.monotonically_increasing_id())), (
        *KEY,
        "copy_no",
    )


def _find_hot_document_keys(df: DataFrame) -> dict[int, float]:
    """Return the ``hot_keys`` for ``KEY``. The text column is scanned only if some ``doc_id`` is hot."""
    return hot_keys(df, KEY) if hot_keys(df, ["doc_id"]) else {}
