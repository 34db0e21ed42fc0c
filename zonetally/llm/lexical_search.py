"""Exact top-k BM25 search with integer scores, grouping documents by the query terms they contain.

The index is a table of *segments*, each holding the posting lists of a few thousand documents, so no posting list
grows with the corpus. Within a segment, the bitmaps of a query's terms are transposed into one presence mask per
document. Documents with the same mask share a score upper bound: the sum of each term's maximum contribution in the
segment. Masks are evaluated by descending upper bound until no remaining mask can reach the current k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from zonetally.llm.arrays import (
    split_batches,
    offsets,
    run_indices,
    pack,
    run_starts,
    split_words,
    unpack,
)
from zonetally.llm.documents import scratch_for
from zonetally.llm.expressions import ascii_lower
from zonetally.llm.prefix_sums import PrefixSums
from zonetally.operators.joins import salted_join
from zonetally.runtime import ScratchSpace, fits_broadcast, materialize
from zonetally.sources.outputs import read_versions

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATORS_AS_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)

_SEGMENT_SCHEMA = """doc_ids array<bigint>, lengths array<int>, terms array<string>, n_holders array<int>,
    holders binary, counts binary, n_docs bigint, n_terms bigint"""
_HITS_SCHEMA = "item_no bigint, doc_id bigint, score bigint"
_MAX_SEGMENT_DOCS = 4_096
_MASK_BITS = 64


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters, with ``k1`` in tenths and ``b`` in hundredths. Every division rounds down.

    Given N documents with L terms in total, a document with n terms has length norm ``m = 100 - b + b * n * N / L``.
    A term with term frequency tf and document frequency df contributes
    ``floor(1000 * ln((2N + 2) / (2df + 1))) * (10^9 tf / (1000 tf + k1 * m))`` to its score.
    """

    k1: int = 8
    b: int = 75

    def damping(self, doc_lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return ``k1 * m`` for each document. The intermediate product may exceed 64 bits."""
        return self.k1 * (
            100
            - self.b
            + (doc_lengths.astype(object) * (self.b * n_docs) // n_terms).astype(
                np.int64
            )
        )


def build_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index over all terms, with one row per segment.

    Requires no shuffle, and the union of two indexes is a valid index. Text is split on every non-alphanumeric
    ASCII character, and A to Z are lowercased.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _build_segments, _SEGMENT_SCHEMA
    )


def search(
    docs: DataFrame, queries: DataFrame, k: int = 10, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Build a temporary index of ``docs`` and run ``search_index`` on it."""
    with scratch_for(docs) as scratch:
        return search_index(scratch.materialize(build_index(docs)), queries, k, scoring)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    terms_per_block: int = 50_000,
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each query.

    ``queries`` needs ``item_id`` and ``text``. The result has ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are weighted by their frequency in the query. Ties are broken by ascending id, nulls last. A null or empty
    text has no terms: such a query returns no hits, and such a document is excluded from N. Long texts are never
    truncated. Duplicate documents are each counted and ranked. Queries are deduplicated, and different texts with the
    same id, including null, are ranked separately. If either input is empty, so is the result. Other columns are
    ignored.

    ``index`` should be materialized. It is never shuffled: queries are broadcast in blocks of ``terms_per_block``
    terms plus at most one extra query. Each block runs as a separate job, and a task emits at most ``k`` rows per
    query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = index.sparkSession
    n_docs, n_terms = index.selectExpr(
        "coalesce(sum(n_docs), 0)", "sum(n_terms)"
    ).first()
    damping = partial(scoring.damping, n_docs=n_docs, n_terms=n_terms)
    with ScratchSpace(spark) as scratch:
        distinct_queries = queries.select("item_id", "text").distinct()
        numbered_queries = scratch.materialize(
            distinct_queries.withColumn("item_no", F.monotonically_increasing_id())
        )
        weighted_queries = scratch.materialize(
            _weight_query_terms(numbered_queries, index, n_docs, scratch)
        )
        with_offsets = PrefixSums(
            weighted_queries, ["item_no"], {"terms_before": "size(terms)"}
        ).attach()
        blocks = scratch.materialize(
            with_offsets.selectExpr(
                "*", f"terms_before DIV {terms_per_block:d} AS block"
            )
        )

        hit_files = []
        for (block_id,) in blocks.select("block").distinct().collect():
            block = spark.sparkContext.broadcast(
                _pack_items(blocks.filter(F.col("block") == block_id).collect())
            )
            hits = index.mapInArrow(
                partial(_top_k_per_partition, block, k, damping), _HITS_SCHEMA
            )
            hit_files += scratch.materialize(hits).inputFiles()
            block.destroy()

        rank_expr = "row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id NULLS LAST) AS rank"
        top_hits = (
            read_versions(spark, hit_files, _HITS_SCHEMA)
            .selectExpr("*", rank_expr)
            .filter(F.col("rank") <= k)
        )
        return materialize(
            top_hits.join(numbered_queries, "item_no").select(
                "item_id", "rank", "doc_id", "score"
            )
        )


def _weight_query_terms(
    queries: DataFrame, index: DataFrame, n_docs: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the indexed ``terms`` with positive IDF per ``item_no``, weighted by IDF times query term frequency."""
    query_terms = queries.select(
        "item_no",
        F.explode(
            F.regexp_extract_all(ascii_lower("text"), F.lit(_TERM_PATTERN), 0)
        ).alias("term"),
    )
    index_terms = index.selectExpr(
        "inline(arrays_zip(terms, n_holders)) AS (term, n_holders)"
    )
    idf_expr = (
        f"floor(1000 * ln({2 * n_docs + 2}D / (2 * sum(n_holders) + 1))) AS weight"
    )
    query_vocabulary = scratch.materialize(
        query_terms.select("term").distinct().hint("rebalance")
    )
    if fits_broadcast(query_vocabulary):
        index_terms = index_terms.join(
            F.broadcast(query_vocabulary), "term", "left_semi"
        )
    idf_weights = index_terms.groupBy("term").agg(F.expr(idf_expr))
    weighted_terms = salted_join(
        query_terms.groupBy("item_no", "term").count(),
        idf_weights.filter("weight > 0"),
        ["term"],
    )
    return weighted_terms.groupBy("item_no").agg(
        F.expr("collect_list(struct(term, count * weight AS weight)) AS terms")
    )


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for start in range(0, len(batch), _MAX_SEGMENT_DOCS):
            yield _build_inverted_segment(
                batch[start : start + _MAX_SEGMENT_DOCS].sort_by("doc_id")
            )


def _build_inverted_segment(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build one segment, with document indices in ``holders`` and term frequencies in ``counts``, ordered by term."""
    text_bytes, bounds = unpack(docs["text"].fill_null(""), np.uint8)
    normalized_bytes = np.frombuffer(
        text_bytes.tobytes().translate(_SEPARATORS_AS_SPACES), np.uint8
    )
    words = split_words(pack(normalized_bytes, bounds).view(pa.string()))
    posting_keys, term_freqs = np.unique(
        words.places.astype(np.int64) << 16 | run_indices(words.lengths),
        return_counts=True,
    )
    list_columns = {
        "doc_ids": docs["doc_id"],
        "lengths": pa.array(words.lengths, pa.int32()),
        "terms": words.vocabulary,
        "n_holders": pa.array(np.bincount(posting_keys >> 16), pa.int32()),
    }
    return pa.record_batch(
        {
            **{
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_columns.items()
            },
            "holders": pack(posting_keys.astype("<u2"), [0, len(posting_keys)]),
            "counts": pack(term_freqs.astype("<u4"), [0, len(posting_keys)]),
            "n_docs": [int(np.count_nonzero(words.lengths))],
            "n_terms": [len(words.places)],
        }
    )


def _pack_items(
    rows: list[Row],
) -> tuple[list[str], dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Return a query block's vocabulary and a mapping from ``item_no`` to the query's term ids and weights."""
    term_ids, queries = {}, {}
    for row in rows:
        terms, weights = zip(*row.terms)
        queries[row.item_no] = np.array(
            [term_ids.setdefault(term, len(term_ids)) for term in terms]
        ), np.array(weights)
    return list(term_ids), queries


class _Segment:
    """A segment's posting lists for a query vocabulary, as a bitmap per term and an unweighted score per posting."""

    def __init__(
        self, segment_row: pa.RecordBatch, vocabulary: pa.Array, damping: np.ndarray
    ):
        query_term_ids = (
            pc.index_in(segment_row["terms"].flatten(), vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        doc_freqs = segment_row["n_holders"].flatten().to_numpy()
        matched = np.flatnonzero(query_term_ids >= 0)
        matched = matched[np.argsort(query_term_ids[matched])]
        list_indices = run_indices(doc_freqs[matched])
        starts = offsets(doc_freqs[matched])
        postings = (
            np.arange(starts[-1])
            + (offsets(doc_freqs)[matched] - starts[:-1])[list_indices]
        )
        term_ids = query_term_ids[matched][list_indices].astype(np.int64)
        doc_indices = unpack(segment_row["holders"], "<u2")[0][postings]
        term_freqs = unpack(segment_row["counts"], "<u4")[0][postings].astype(np.int64)

        self._keys = term_ids << 16 | doc_indices
        self._earnings = (
            10**9 * term_freqs // (1000 * term_freqs + damping[doc_indices])
        )
        self._highest = np.zeros(len(vocabulary), np.int64)
        np.maximum.at(self._highest, term_ids, self._earnings)
        self._bitmaps = np.zeros((len(vocabulary), -(-len(damping) // 8)), np.uint8)
        np.add.at(
            self._bitmaps.ravel(),
            term_ids * self._bitmaps.shape[1] + doc_indices // 8,
            (128 >> doc_indices % 8).astype(np.uint8),
        )

    def best(
        self,
        term_ids: np.ndarray,
        weights: np.ndarray,
        k: int,
        prior_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of up to ``k`` documents that may enter the top k, given ``prior_scores``."""
        present = np.flatnonzero(self._highest[term_ids])
        term_ids = term_ids[present]
        weights = weights[present]
        doc_indices = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        if weights @ self._highest[term_ids] < (
            min_score := _kth_highest(prior_scores, k)
        ):
            return doc_indices, scores

        candidates, upper_bounds = self._by_descending_maximum(term_ids, weights)
        while len(doc_indices) < (
            n_candidates := np.count_nonzero(upper_bounds >= min_score)
        ):
            next_docs = candidates[
                len(doc_indices) : min(4 * len(doc_indices) + 2 * k, n_candidates)
            ]
            doc_indices = np.append(doc_indices, next_docs)
            scores = np.append(scores, self._scores(next_docs, term_ids, weights))
            min_score = _kth_highest(np.append(prior_scores, scores), k)
        top_k = np.lexsort([doc_indices, -scores])[
            : min(k, np.count_nonzero(scores >= min_score))
        ]
        return doc_indices[top_k], scores[top_k]

    def _by_descending_maximum(
        self, term_ids: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return document indices and their score upper bounds, grouped by mask and sorted by descending bound."""
        chunks = _mask_slices(len(term_ids))
        masks = [_transpose_bitmaps(self._bitmaps[term_ids[chunk]]) for chunk in chunks]
        doc_indices = np.lexsort(masks)
        starts = run_starts(*(mask[doc_indices] for mask in masks))
        term_bounds = weights * self._highest[term_ids]
        mask_bounds = sum(
            term_bounds[chunk] @ self._holds(term_ids[chunk], doc_indices[starts])
            for chunk in chunks
        )
        upper_bounds = mask_bounds.repeat(np.diff(starts, append=len(doc_indices)))
        order = np.argsort(-upper_bounds, kind="stable")
        return doc_indices[order], upper_bounds[order]

    def _holds(self, term_ids: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        return np.unpackbits(self._bitmaps[term_ids], axis=1).take(doc_indices, axis=1)

    def _scores(
        self, doc_indices: np.ndarray, term_ids: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        scores = np.zeros(len(doc_indices), np.int64)
        for chunk in _mask_slices(len(term_ids)):
            term_pos, doc_pos = np.nonzero(self._holds(term_ids[chunk], doc_indices))
            postings = np.searchsorted(
                self._keys, term_ids[chunk][term_pos] << 16 | doc_indices[doc_pos]
            )
            np.add.at(
                scores, doc_pos, weights[chunk][term_pos] * self._earnings[postings]
            )
        return scores


def _mask_slices(n_terms: int) -> list[slice]:
    return [slice(start, start + _MASK_BITS) for start in range(0, n_terms, _MASK_BITS)]


def _transpose_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    """Transpose up to 64 term bitmaps into one presence mask per document."""
    bits = np.uint64(1) << np.arange(len(bitmaps), dtype=np.uint64)
    return np.bitwise_or.reduce(np.unpackbits(bitmaps, axis=1) * bits[:, None])


def _kth_highest(scores: np.ndarray, k: int) -> int:
    """Return the minimum score needed to enter the top ``k``. It is inclusive, since the smaller id wins a tie."""
    return max(np.partition(scores, -k)[-k], 1) if len(scores) >= k else 1


def _top_k_per_partition(
    block: Broadcast, k: int, damping: partial, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` hits in a partition, using scores from earlier segments to prune later ones."""
    terms, queries = block.value
    vocabulary = pa.array(terms)
    top_hits = {item_no: [] for item_no in queries}
    for segment_row in (
        batch[i : i + 1] for batch in batches for i in range(len(batch))
    ):
        segment = _Segment(
            segment_row,
            vocabulary,
            damping(segment_row["lengths"].flatten().to_numpy()),
        )
        doc_ids = segment_row["doc_ids"].flatten().to_pylist()
        for item_no, hits in top_hits.items():
            doc_indices, scores = segment.best(
                *queries[item_no], k, np.array([hit[1] for hit in hits], np.int64)
            )
            hits += zip(
                (doc_ids[doc_index] for doc_index in doc_indices), scores.tolist()
            )
            hits[:] = sorted(hits, key=lambda hit: (-hit[1], hit[0] is None, hit[0]))[
                :k
            ]
    if rows := [(item_no, *hit) for item_no, hits in top_hits.items() for hit in hits]:
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*rows)],
            ["item_no", "doc_id", "score"],
        )
