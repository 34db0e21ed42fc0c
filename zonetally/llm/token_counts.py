"""Exact token count statistics, derived from the suffix sums of a length histogram built in a single pass."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.llm.arrays import split_batches
from zonetally.llm.prefix_sums import PrefixSums
from zonetally.llm.tokenizer import BroadcastTokenizer
from zonetally.runtime import materialize


def length_histogram(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return one row per distinct document length, ``n_tokens``, measured without truncation or special tokens.

    ``n_docs`` is the number of documents of that length. ``docs_at_least`` and ``tokens_at_least`` are suffix sums
    over that length and all greater ones, so the row for the shortest length holds the corpus totals.
    ``share_at_most`` is the fraction of documents that fit in a context of that length, and ``truncated_total`` is
    the token count after truncating every document to it.

    Null and empty texts have length 0, duplicate rows are each counted, and empty input returns no rows.
    Only the ``text`` column is read.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_file)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            _, bounds = tokenizer.encode(batch["text"])
            yield pa.record_batch({"n_tokens": np.diff(bounds)})

    lengths = docs.select("text").mapInArrow(count_tokens, "n_tokens bigint")
    bins = materialize(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    total_docs, total_tokens = bins.selectExpr(
        "coalesce(sum(n_docs), 1)", "coalesce(sum(n_docs * n_tokens), 0)"
    ).first()
    suffix_sums = PrefixSums(
        bins.withColumn("longest_first", -F.col("n_tokens")),
        ["longest_first"],
        {"longer_docs": "n_docs", "longer_tokens": "n_docs * n_tokens"},
    )
    return suffix_sums.attach().selectExpr(
        "n_tokens",
        "n_docs",
        "longer_docs + n_docs AS docs_at_least",
        "longer_tokens + n_docs * n_tokens AS tokens_at_least",
        f"({total_docs}L - longer_docs) / {total_docs}L AS share_at_most",
        f"{total_tokens}L - longer_tokens + longer_docs * n_tokens AS truncated_total",
    )


def truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``tokens_kept``, ``tokens_lost`` and ``docs_cut`` per ``context_limit``. All are 0 for an empty corpus."""

    def build_totals_expr(limit: int) -> str:
        docs_cut, long_doc_tokens = (
            f"coalesce(max(if(n_tokens > {limit}, {metric}_at_least, 0)), 0)"
            for metric in ("docs", "tokens")
        )
        tokens_lost = f"({long_doc_tokens} - {limit}L * {docs_cut})"
        tokens_kept = f"coalesce(max(tokens_at_least), 0) - {tokens_lost}"
        return f"struct({limit}L AS context_limit, {tokens_kept} AS tokens_kept, {tokens_lost} AS tokens_lost, {docs_cut} AS docs_cut)"

    if not limits or min(limits) < 0:
        raise ValueError("give at least one limit, and no negative one")
    return _aggregate_to_rows(
        histogram, [build_totals_expr(int(limit)) for limit in limits]
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` that covers at least that fraction of documents.

    ``n_tokens`` is null for an empty corpus.
    """

    def build_quantile_expr(quantile: float) -> str:
        return f"struct({quantile}D AS share, min(if(share_at_most >= {quantile}D, n_tokens, NULL)) AS n_tokens)"

    if not quantiles or not all(0 <= quantile <= 1 for quantile in quantiles):
        raise ValueError("give at least one share, each from 0 to 1")
    return _aggregate_to_rows(
        histogram, [build_quantile_expr(float(quantile)) for quantile in quantiles]
    )


def _aggregate_to_rows(histogram: DataFrame, agg_exprs: Sequence[str]) -> DataFrame:
    return histogram.selectExpr(f"array({', '.join(agg_exprs)}) AS answers").select(
        F.inline("answers")
    )
