"""Split documents into contiguous shards balanced by byte size, using global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonetally.llm.documents import (
    salt_sort_key,
    select_with_key,
    unpack_rows,
    pack_row,
)
from zonetally.llm.prefix_sums import PrefixSums
from zonetally.runtime import materialize
from zonetally.sources.outputs import Output


def assign_shards(docs: DataFrame, n_shards: int, seed: int | None = None) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (a consecutive, zero-based index within the shard).

    Documents are ordered by ``doc_id``, and each occupies its UTF-8 length plus one separator byte. The total
    byte range is split into ``n_shards`` equal parts, and each document is assigned by its midpoint. A shard's size
    therefore differs from the mean by less than the largest document, and a document larger than the mean shard
    size may leave a shard empty. Passing a ``seed`` randomizes the order, positioning duplicates independently.
    Use this order for training; it costs one extra shuffle.

    Null or empty text has size 1. Null ids sort first, ties are broken by a hash of the text, and duplicate rows
    each get their own slot. Empty input gives empty output. Existing columns with the same names as the added
    ones are overwritten. The text is shuffled once, and even duplicates of a single row are spread across tasks.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    size = F.expr("coalesce(octet_length(text), 0) + 1L").alias("size")
    sized_df, sort_cols = salt_sort_key(select_with_key(docs, pack_row(), size))
    if seed is not None:
        duplicates_window = Window.partitionBy(*sort_cols).orderBy(
            F.col("row").dropFields("text").cast("string")
        )
        sized_df = sized_df.withColumn(
            "draw",
            F.xxhash64(F.lit(seed), *sort_cols, F.row_number().over(duplicates_window)),
        )
        sort_cols = ("draw", *sort_cols)
    narrow_df = materialize(sized_df.drop("row"))
    prefix_sums = PrefixSums(
        narrow_df, sort_cols, {"bytes_before": "size", "rows_before": "1L"}
    )
    total_bytes = narrow_df.agg(F.sum("size")).first()[0] or 1
    shard = F.expr(
        f"int(CAST(2 * bytes_before + size AS decimal(20)) * {n_shards} DIV {2 * total_bytes})"
    ).alias("shard")

    shard_offsets_df = (
        prefix_sums.attach().groupBy(shard).agg(F.min("rows_before").alias("first_row"))
    )
    assigned_df = (
        prefix_sums.attach(sized_df)
        .select("*", shard)
        .join(F.broadcast(shard_offsets_df), "shard", "left")
    )
    return unpack_rows(
        assigned_df.withColumn("slot", F.expr("rows_before - first_row")),
        "size",
        "shard",
        "slot",
    )


def write_shards(docs: DataFrame, n_shards: int, path: str) -> DataFrame:
    """Assign shards in ``doc_id`` order and write them with ``store_shards``."""
    return store_shards(assign_shards(docs, n_shards), path)


def store_shards(assigned_df: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet, partitioned by ``shard`` with each file sorted by ``slot``, and read them back."""
    return Output(assigned_df.sparkSession, path, partition_by="shard").stage(
        assigned_df.sortWithinPartitions("shard", "slot")
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest complete set of shards under ``path``."""
    return Output(spark, path).read()
