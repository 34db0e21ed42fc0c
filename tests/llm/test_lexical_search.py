import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_skewed_documents,
    edge_case_rows,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, table, to_tuples
from zonetally.llm import lexical_search, queries
from zonetally.llm.lexical_search import Bm25, build_index, search, search_index
from zonetally.runtime import materialize

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_ranking(rows, items, k=10, k1=8, b=75):
    """Yield the top ``k`` BM25 results for each query item by scoring every document."""

    def count_terms(text):
        return Counter(
            re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        )

    docs = [
        (doc_id, tf, tf.total())
        for doc_id, text, *_ in rows
        if (tf := count_terms(text))
    ]
    n_docs = len(docs)
    n_terms = sum(length for *_, length in docs)
    doc_freqs = Counter(term for _, tf, _ in docs for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * freq + 1)))
        for term, freq in doc_freqs.items()
    }
    for item_id, text in set(items):
        query_tf, scored = count_terms(text), []
        for doc_id, tf, length in docs:
            length_norm = 100 - b + b * length * n_docs // n_terms
            shared_terms = query_tf.keys() & tf.keys()
            if score := sum(
                query_tf[t]
                * idf[t]
                * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
                for t in shared_terms
            ):
                scored.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scored)[:k], 1):
            yield item_id, rank, doc_id, -score


def make_corpus():
    rows = [(i, generate_text(i, 5 + i % 90)) for i in range(400)]
    rows += [(900 - i, "Zebra_crossing, zebra!") for i in range(30)] + [
        (None, "zebra crossing zebra")
    ]
    return rows + [(950, "rare"), (None, "rare"), (951, "?!"), *edge_case_rows()]


def make_query_items():
    items = [(i, generate_text(1000 + i, 1 + 3 * i)) for i in range(12)]
    items += [
        (20, "ZEBRA zebra"),
        (21, "rare unheard"),
        (22, "Éa İb KK x"),
        (23, None),
        (24, "--"),
    ]
    return items + [
        (25, "unheard"),
        (26, generate_text(26, 20_000)),
        items[3],
        (3, "crossing"),
        (None, "the of"),
    ]


@pytest.mark.parametrize(
    "k, scoring", [(10, Bm25()), (1, Bm25(12, 100)), (1000, Bm25(0, 0))]
)
def test_ranking_matches_brute_force_scoring(spark, k, scoring):
    results = search(
        documents(spark, make_corpus()),
        with_conflicting_columns(table(spark, ITEMS_SCHEMA, make_query_items())),
        k,
        scoring,
    )
    assert_same_rows(
        results,
        reference_ranking(make_corpus(), make_query_items(), k, scoring.k1, scoring.b),
    )


def test_materialized_index_supports_union_and_batched_queries(spark, no_broadcasts):
    base_index, delta_index = (
        build_index(materialize(documents(spark, rows)))
        for rows in (make_corpus()[:200], make_corpus()[200:])
    )
    assert "Exchange" not in get_executed_plan(base_index)
    index = materialize(base_index.union(delta_index)).coalesce(2)
    results = search_index(
        index, table(spark, ITEMS_SCHEMA, make_query_items()), terms_per_block=60
    )
    assert_same_rows(results, reference_ranking(make_corpus(), make_query_items()))


def test_duplicate_rows_span_multiple_segments(spark):
    docs = make_skewed_documents(spark).coalesce(2)
    items = [(1, "same"), (2, "same 7 59999")]
    assert build_index(docs).selectExpr("max(size(doc_ids))").first()[0] == 4_096
    assert_same_rows(
        search(docs, table(spark, ITEMS_SCHEMA, items)),
        reference_ranking(to_tuples(docs), items),
    )


def test_prunes_term_masks_that_cannot_reach_top_k(monkeypatch):
    texts = [f"common filler{n % 7}" + " rare" * (n % 100 == 0) for n in range(3_000)]
    segment_data = lexical_search._build_inverted_segment(
        pa.record_batch({"doc_id": range(3_000), "text": texts})
    )
    segment = lexical_search._Segment(
        segment_data, pa.array(["common", "rare"]), np.full(3_000, 800)
    )
    scored_docs, original_scores = [], segment._scores
    monkeypatch.setattr(
        segment,
        "_scores",
        lambda docs, *args: scored_docs.extend(docs) or original_scores(docs, *args),
    )
    positions, _ = segment.best(
        np.array([0, 1]), np.array([1, 50]), 10, np.empty(0, np.int64)
    )
    assert positions.tolist() == list(range(0, 1_000, 100)) and sorted(
        scored_docs
    ) == list(range(0, 3_000, 100))


@pytest.mark.parametrize(
    "rows, items",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "")], [(1, "a")])],
)
def test_returns_no_rows_without_terms_or_queries(spark, rows, items):
    results = search(documents(spark, rows), table(spark, ITEMS_SCHEMA, items))
    assert (
        results.columns == ["item_id", "rank", "doc_id", "score"] and results.isEmpty()
    )


def test_search_job_matches_reference_on_sample_tables(spark, small_data):
    docs, items = (
        list(zip(*pq.read_table(f"{small_data}/{name}.parquet").to_pydict().values()))
        for name in ("documents", "benchmark")
    )
    assert_same_rows(
        queries.best_documents(spark, small_data), reference_ranking(docs, items)
    )
