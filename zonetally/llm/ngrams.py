"""Build hash-partitioned word n-gram count tables and join them to document n-grams.

A corpus has about as many n-grams as words, and one Spark row per n-gram would be several times the size of the text.
The relations here therefore use packed columns, with many n-grams per row:

    blocks     (block, documents, words)          a few megabytes of documents, with hashed words
    exploded   (shard, block, ngrams[], counts[]) a block's distinct n-grams that fall in one hash range
    table      (shard, ngrams[], counts[])        GROUP BY n-gram over ``exploded``
    joined     (block, shard, counts[])           ``exploded`` LEFT JOIN ``table``, in the order of ``ngrams``

Counts are pre-aggregated within each block before any shuffle, so a frequent n-gram produces one entry per block.
The number of shards grows with the corpus, which bounds the group size. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.llm.arrays import (
    BYTES_PER_SLICE,
    split_batches,
    hash_strings,
    offsets,
    pack,
    release_memory,
    run_starts,
    split_words,
    unpack,
)
from zonetally.llm.documents import select_with_key
from zonetally.runtime import ScratchSpace

_BLOCKS_SCHEMA = "doc_ids array<bigint>, digests binary, lengths binary, vocabulary binary, places binary, n_words bigint"
_EXPLODED_SCHEMA = "shard int, block bigint, ngrams binary, counts binary"
_COUNT_TABLE_SCHEMA = "shard int, ngrams binary, counts binary"
_JOINED_SCHEMA = "block bigint, shard int, counts binary"

_MIN_WORDS_PER_TASK = 100_000
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PartitionSizing:
    """Limits on how much data a task holds in memory at once. These never affect results."""

    text_bytes_per_block: int = BYTES_PER_SLICE
    ngrams_per_shard: int = 1_500_000


class Block(NamedTuple):
    """A batch of documents with their word hashes concatenated into one array."""

    doc_ids: pa.Array
    digests: np.ndarray
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch | pa.Table) -> Block:
        byte_planes = np.frombuffer(
            zstandard.decompress(row["places"][0].as_buffer()), np.uint8
        )
        word_ids = (
            np.ascontiguousarray(byte_planes.reshape(4, -1).T).view(np.int32).ravel()
        )
        digests = unpack(row["digests"], np.int64)[0]
        lengths = unpack(row["lengths"], np.int32)[0]
        return cls(
            row["doc_ids"][0].values,
            digests,
            lengths,
            unpack(row["vocabulary"], np.uint64)[0][word_ids],
        )

    def first_words(self) -> np.ndarray:
        """Return the start offset of each document that has at least one word."""
        return offsets(self.lengths)[:-1][self.lengths > 0]

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the ``n`` words ending at each position, left-padding each document."""
        hashes = np.zeros(len(self.words), np.uint64)
        doc_starts = self.first_words()
        for _ in range(n):
            hashes = np.roll(hashes, 1)
            hashes[doc_starts] = 0
            hashes += self.words
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        return hashes


class Occurrences(NamedTuple):
    """The distinct (n-gram, document) pairs in a block, sorted by n-gram and then by document."""

    ngrams: np.ndarray
    documents: np.ndarray
    own_counts: np.ndarray
    table_counts: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(
        cls, ngrams: np.ndarray, doc_indices: np.ndarray, joined: pa.Table
    ) -> Occurrences:
        """Build from the n-gram and document index at each position and the block's ``join_counts`` rows."""
        positions = np.argsort(ngrams, kind="stable")
        ngrams = ngrams[positions]
        doc_indices = doc_indices[positions]
        starts = run_starts(ngrams, doc_indices)
        ngrams = ngrams[starts]
        doc_indices = doc_indices[starts]
        counts, _ = unpack(joined.sort_by("shard")["counts"], np.int64)
        table_counts = np.repeat(
            counts, np.diff(run_starts(ngrams), append=len(ngrams))
        )
        return cls(
            ngrams,
            doc_indices,
            np.diff(starts, append=len(positions)),
            table_counts,
            positions,
        )

    def by_position(self, values: np.ndarray) -> np.ndarray:
        """Scatter each pair's value to every position where the pair occurs."""
        scattered = np.empty(len(self.positions), values.dtype)
        scattered[self.positions] = np.repeat(values, self.own_counts)
        return scattered


@dataclass(frozen=True)
class Corpus:
    """Documents tokenized once and materialized as blocks, with counts of words and of documents containing words."""

    blocks: DataFrame
    n_words: int
    n_documents: int

    @classmethod
    def store(
        cls, docs: DataFrame, scratch: ScratchSpace, sizing: PartitionSizing
    ) -> Corpus:
        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from map(
                _encode_block, split_batches(batches, sizing.text_bytes_per_block)
            )

        encoded = select_with_key(docs, "text").mapInArrow(
            encode_blocks, f"{_BLOCKS_SCHEMA}, n_documents bigint"
        )
        blocks = scratch.materialize(
            encoded.withColumn("block", F.monotonically_increasing_id())
        )
        n_words, n_documents = blocks.agg(
            F.sum("n_words"), F.sum("n_documents")
        ).first()
        return cls(blocks, n_words or 0, n_documents or 0)

    def shards_needed(self, sizing: PartitionSizing) -> int:
        n_cores = self.blocks.sparkSession.sparkContext.defaultParallelism
        min_parallelism = min(n_cores, self.n_words // _MIN_WORDS_PER_TASK)
        return max(
            math.ceil(self.n_words / sizing.ngrams_per_shard), min_parallelism, 1
        )

    def explode(
        self, extract_ngrams: Callable[[Block], np.ndarray], n_shards: int
    ) -> DataFrame:
        """Return each block's distinct n-grams and their per-block counts, partitioned by shard."""

        def split_into_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                hashes = np.sort(extract_ngrams(Block.of(row)))
                starts = run_starts(hashes)
                ngrams = hashes[starts]
                counts = np.diff(starts, append=len(hashes)).astype(np.uint32)
                shards = (((ngrams >> 32) * n_shards) >> 32).astype(np.int32)
                bounds = np.append(run_starts(shards), len(shards))
                columns = {
                    "shard": shards[bounds[:-1]],
                    "block": np.full(len(bounds) - 1, row["block"][0].as_py()),
                }
                yield pa.record_batch(
                    columns
                    | {"ngrams": pack(ngrams, bounds), "counts": pack(counts, bounds)}
                )

        return _repartition_by_shard(
            self.blocks.mapInArrow(split_into_shards, _EXPLODED_SCHEMA), n_shards
        )

    def per_block(
        self,
        joined: DataFrame,
        transform: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its rows of ``joined`` and apply ``transform`` to them."""

        def transform_block(row: pa.Table, counts: pa.Table) -> pa.Table:
            result = transform(Block.of(row), counts)
            release_memory()
            return result

        return (
            self.blocks.groupBy("block")
            .cogroup(joined.groupBy("block"))
            .applyInArrow(transform_block, schema)
        )


def build_count_table(
    exploded: DataFrame, n_shards: int, min_count: int = 1
) -> DataFrame:
    """Return total counts for n-grams occurring at least ``min_count`` times, sorted by hash within each shard."""

    def sum_counts(rows: pa.Table) -> pa.Table:
        ngrams = unpack(rows["ngrams"], np.uint64)[0]
        counts = unpack(rows["counts"], np.uint32)[0]
        order = np.argsort(ngrams, kind="stable")
        ngrams = ngrams[order]
        starts = run_starts(ngrams)
        totals = np.add.reduceat(counts[order].astype(np.int64), starts)
        frequent_indices = np.flatnonzero(totals >= min_count)
        bounds = np.array([0, len(frequent_indices)])
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "ngrams": pack(ngrams[starts[frequent_indices]], bounds),
                "counts": pack(totals[frequent_indices], bounds),
            }
        )

    return _repartition_by_shard(
        exploded.groupBy("shard").applyInArrow(sum_counts, _COUNT_TABLE_SCHEMA),
        n_shards,
    )


def join_counts(exploded: DataFrame, count_table: DataFrame) -> DataFrame:
    """Replace each n-gram with its count in ``count_table``, or 0 if absent. Both inputs must use the same sharding."""

    def look_up_counts(rows: pa.Table, shard: pa.Table) -> pa.Table:
        lookup_ngrams, bounds = unpack(rows["ngrams"], np.uint64)
        table_ngrams = unpack(shard["ngrams"], np.uint64)[0]
        totals = unpack(shard["counts"], np.int64)[0]
        counts = np.zeros(len(lookup_ngrams), np.int64)
        if len(table_ngrams):
            indices = np.minimum(
                np.searchsorted(table_ngrams, lookup_ngrams), len(table_ngrams) - 1
            )
            counts = np.where(
                table_ngrams[indices] == lookup_ngrams, totals[indices], 0
            )
        return pa.table(
            {
                "block": rows["block"],
                "shard": rows["shard"],
                "counts": pack(counts, bounds),
            }
        )

    return (
        exploded.groupBy("shard")
        .cogroup(count_table.groupBy("shard"))
        .applyInArrow(look_up_counts, _JOINED_SCHEMA)
    )


def _repartition_by_shard(df: DataFrame, n_shards: int) -> DataFrame:
    """Assign shards to partitions round-robin. A task with several shards processes them one at a time."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(min(n_shards, n_partitions), "shard")


def _encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"])
    # Byte-shuffle the vocabulary indices: their high bytes are mostly small and compress well when contiguous.
    byte_planes = words.places.view(np.uint8).reshape(-1, 4).T.tobytes()
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "digests": [batch["digest"].to_numpy().tobytes()],
            "lengths": [words.lengths.astype(np.int32).tobytes()],
            "vocabulary": [hash_strings(words.vocabulary).tobytes()],
            "places": [zstandard.compress(byte_planes, 1)],
            "n_words": [len(words.places)],
            "n_documents": [int(np.count_nonzero(words.lengths))],
        }
    )
