"""Build each document's set of word shingles, ordered by ascending corpus frequency."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from zonetally.llm.arrays import offsets, run_indices
from zonetally.llm.documents import scratch_for
from zonetally.llm.ngrams import (
    Block,
    Corpus,
    Occurrences,
    PartitionSizing,
    build_count_table,
    join_counts,
)
from zonetally.runtime import ScratchSpace

_SETS_SCHEMA = "doc_id bigint, digest bigint, size bigint, fingerprint binary, prefix_group binary, shared array<bigint>"


@dataclass(frozen=True)
class SimilarityThreshold:
    """Two texts match if their sets of ``n_words``-word shingles have a Jaccard similarity of at least ``percent``."""

    n_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.n_words < 1 or self.percent not in range(1, 101):
            raise ValueError(
                "shingles need at least one word, and percent must be a whole number from 1 to 100"
            )

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles a set of this size must share with any matching set."""
        return (self.percent * size + 99) // 100


def shingle_sets(
    docs: DataFrame,
    threshold: SimilarityThreshold,
    scratch: ScratchSpace,
    sizing: PartitionSizing,
) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, shingle set ``size`` and 128-bit ``fingerprint`` (null if empty).

    Shingles unique to a row sort first and are omitted because they cannot match another row.
    ``shared`` lists the rest, rarest first. Sets have the same ``prefix_group`` if they are the same size and their
    prefixes have the same shared shingles at the same positions. Both columns are null if too few shingles are shared
    to reach the threshold, and may be null for all but one of the rows with the same fingerprint.
    """
    with scratch_for(docs) as count_scratch:
        corpus = Corpus.store(docs, count_scratch, sizing)
        n_shards = corpus.shards_needed(sizing)
        exploded_df = corpus.explode(
            lambda block: _hash_shingles(block, threshold.n_words)[0], n_shards
        )
        joined_df = count_scratch.materialize(
            join_counts(
                exploded_df, build_count_table(exploded_df, n_shards, min_count=2)
            )
        )
        return scratch.materialize(
            corpus.per_block(
                joined_df,
                lambda *args: _build_ordered_sets(*args, threshold),
                _SETS_SCHEMA,
            )
        )


def _hash_shingles(block: Block, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and document index. A document shorter than ``n_words`` forms a single shingle."""
    doc_indices = run_indices(block.lengths)
    first_shingle_ends = (
        offsets(block.lengths)[:-1] + np.minimum(block.lengths, n_words) - 1
    )
    is_complete = np.arange(len(doc_indices)) >= first_shingle_ends[doc_indices]
    return block.ngrams(n_words)[is_complete], doc_indices[is_complete]


def _build_ordered_sets(
    block: Block, joined_counts: pa.Table, threshold: SimilarityThreshold
) -> pa.Table:
    occurrences = Occurrences.of(
        *_hash_shingles(block, threshold.n_words), joined_counts
    )
    doc_order = np.argsort(
        occurrences.documents.astype(np.min_scalar_type(len(block.lengths))),
        kind="stable",
    )
    shingles = occurrences.ngrams[doc_order].view(np.int64)
    counts = np.where(
        occurrences.table_counts > occurrences.own_counts, occurrences.table_counts, 0
    )[doc_order]
    sizes = np.bincount(occurrences.documents, minlength=len(block.lengths))

    fingerprints = []
    prefix_groups = []
    shared_lists = []
    seen = set()
    for start, size in zip(offsets(sizes).tolist(), sizes.tolist()):
        doc_shingles = shingles[start : start + size]
        shingle_counts = counts[start : start + size]
        fingerprint = xxhash.xxh3_128_digest(doc_shingles) if size else None
        n_shared = np.count_nonzero(shingle_counts)
        n_in_prefix = n_shared - threshold.least_overlap(size) + 1
        prefix_group = shared = None
        if size and n_in_prefix > 0 and fingerprint not in seen:
            seen.add(fingerprint)
            shared = doc_shingles[np.argsort(shingle_counts, kind="stable")[-n_shared:]]
            prefix_group = xxhash.xxh3_128_digest(np.append(shared[:n_in_prefix], size))
        fingerprints.append(fingerprint)
        prefix_groups.append(prefix_group)
        shared_lists.append(shared)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "digest": block.digests,
            "size": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "prefix_group": pa.array(prefix_groups, pa.binary()),
            "shared": pa.array(shared_lists, pa.list_(pa.int64())),
        }
    )
