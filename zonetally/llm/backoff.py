"""Join-based Stupid Backoff scoring (Brants et al., "Large language models in machine translation", 2007)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.llm.arrays import run_indices
from zonetally.llm.ngrams import (
    Block,
    Corpus,
    Occurrences,
    PartitionSizing,
    build_count_table,
    join_counts,
)
from zonetally.runtime import ScratchSpace, materialize

_SCORES_SCHEMA = "doc_id bigint, digest bigint, n_words bigint, n_backoffs bigint, n_unknown bigint, log10_score double"


def backoff_scores(
    docs: DataFrame,
    training_docs: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
    packing: PartitionSizing = PartitionSizing(),
) -> DataFrame:
    """Score each full text against the n-gram counts of all ``training_docs``, or by default all other ``docs``.

    Texts are split on ASCII whitespace, with ASCII letters lowercased. A word's score is the count of the longest
    known n-gram ending in it divided by the count of that n-gram's context, times ``discount`` for each backoff
    step from ``order``. The start of a document also counts as a context. An unknown word scores
    ``discount ** order / (training word count + 1)``. Without ``training_docs``, scoring is leave-one-out: a
    document's own n-grams are subtracted from the counts so that they do not inflate its score.

    Returns ``doc_id``, ``digest``, ``n_words``, ``n_backoffs``, ``n_unknown``, the summed ``log10_score`` and
    ``perplexity`` for each row. A null or empty text scores 0 with a null perplexity. IDs are only passed through,
    and duplicate rows contribute to each other's counts. If there are no training words, every word is unknown.
    Empty input produces empty output. Other columns are ignored.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError("order must be at least 1, and discount above 0 and at most 1")
    with ScratchSpace(docs.sparkSession) as scratch:
        corpus = Corpus.store(docs, scratch, packing)
        training = (
            corpus
            if training_docs is None
            else Corpus.store(training_docs, scratch, packing)
        )
        n_shards = max(corpus.shards_needed(packing), training.shards_needed(packing))
        # Materialize one n-gram order at a time so that only one large shuffle is on disk.
        joined = [
            scratch.materialize(_join_ngram_counts(corpus, training, n, n_shards))
            for n in range(1, order + 1)
        ]
        model = _Model(
            order,
            discount,
            training.n_words,
            training.n_documents,
            leave_out=training is corpus,
        )
        scores = corpus.per_block(
            reduce(DataFrame.union, joined), model.score, _SCORES_SCHEMA
        )
        return materialize(
            scores.withColumn(
                "perplexity", F.expr("power(10, try_divide(-log10_score, n_words))")
            )
        )


def _join_ngram_counts(
    corpus: Corpus, training: Corpus, n: int, n_shards: int
) -> DataFrame:
    extract_ngrams = partial(Block.ngrams, n=n)
    exploded = corpus.explode(extract_ngrams, n_shards)
    if training is corpus:
        # An n-gram that occurs once appears in no other document, so it can be pruned from the count table.
        count_table = build_count_table(exploded, n_shards, min_count=2)
    else:
        count_table = build_count_table(
            training.explode(extract_ngrams, n_shards), n_shards
        )
    return join_counts(exploded, count_table).withColumn("n", F.lit(n))


@dataclass(frozen=True)
class _Model:
    order: int
    discount: float
    n_words: int
    n_documents: int
    leave_out: bool

    def score(self, block: Block, joined: pa.Table) -> pa.Table:
        doc_indices = run_indices(block.lengths)
        first_words = block.first_words()
        context_counts = (
            self.n_words - self.leave_out * block.lengths.astype(np.int64)
        )[doc_indices]
        ratios = 1 / (context_counts + 1)
        backoffs = np.full(len(doc_indices), self.order)
        for n in range(1, self.order + 1):
            occurrences = Occurrences.of(
                block.ngrams(n), doc_indices, joined.filter(pc.equal(joined["n"], n))
            )
            counts = occurrences.by_position(
                occurrences.table_counts - self.leave_out * occurrences.own_counts
            )
            is_known = (counts > 0) & (context_counts >= counts)
            np.divide(counts, context_counts, out=ratios, where=is_known)
            backoffs[is_known] = self.order - n
            context_counts = np.roll(counts, 1)
            context_counts[first_words] = self.n_documents - self.leave_out

        def sum_by_document(values: np.ndarray, dtype: type) -> np.ndarray:
            return np.bincount(doc_indices, values, len(block.lengths)).astype(dtype)

        return pa.table(
            {
                "doc_id": block.doc_ids,
                "digest": block.digests,
                "n_words": block.lengths.astype(np.int64),
                "n_backoffs": sum_by_document(backoffs, np.int64),
                "n_unknown": sum_by_document(backoffs == self.order, np.int64),
                "log10_score": sum_by_document(
                    np.log10(ratios) + backoffs * np.log10(self.discount), np.float64
                ),
            }
        )
