from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction
from itertools import count

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support.rows import assert_same_rows
from zonetally.llm import queries
from zonetally.llm.mixing import Mixture, Weights, leaf_budgets, mix, resample_documents

# Number of ten-word documents per (language, source).
DOC_COUNTS = {
    ("en", "crawl"): 300,
    ("en", "blog"): 2,
    ("de", "crawl"): 40,
    ("en", "novels"): 50,
    ("de", "novels"): 1,
}
MIXTURE = Mixture(
    domain_of_source={"novels": "books"},
    domains=Weights({"web": 3, "books": 2}),
    languages=Weights({"en": 1, "de": 1}),
    budget=2_000,
    max_epochs=2,
)


@pytest.fixture(scope="module")
def corpus(spark):
    ids = count()
    return documents(
        spark,
        [
            (n := next(ids), generate_text(n, 10), *leaf)
            for leaf, size in DOC_COUNTS.items()
            for _ in range(size)
        ],
    )


def test_unused_budget_is_redistributed_to_siblings_first(corpus):
    # The blog's unused budget is reallocated within English web text, and that of German novels within books.
    assert_same_rows(
        leaf_budgets(corpus, MIXTURE),
        [
            ("web", "en", "crawl", 3_000, 560),
            ("web", "en", "blog", 20, 40),
            ("web", "de", "crawl", 400, 600),
            ("books", "en", "novels", 500, 780),
            ("books", "de", "novels", 10, 20),
        ],
    )


def test_unused_budget_propagates_up_when_siblings_are_exhausted(corpus):
    budgets = leaf_budgets(corpus, replace(MIXTURE, budget=5_000)).select(
        "lang", "source", "budget"
    )
    exhausted = [
        ("en", "blog", 40),
        ("de", "crawl", 800),
        ("en", "novels", 1_000),
        ("de", "novels", 20),
    ]
    assert_same_rows(budgets, [*exhausted, ("en", "crawl", 3_140)])


def test_leaves_sample_full_epochs_then_seeded_prefix(corpus, no_broadcasts):
    def collect_sample(docs, **overrides):
        return {
            (row.doc_id, row.epoch)
            for row in mix(docs, replace(MIXTURE, **overrides)).collect()
        }

    rows = mix(corpus, MIXTURE).collect()
    assert Counter((row.lang, row.source, row.epoch) for row in rows) == {
        **{("en", "crawl", 0): 56, ("en", "blog", 0): 2, ("en", "blog", 1): 2},
        **{("de", "crawl", 0): 40, ("de", "crawl", 1): 20},
        **{
            ("en", "novels", 0): 50,
            ("en", "novels", 1): 28,
            ("de", "novels", 0): 1,
            ("de", "novels", 1): 1,
        },
    }
    baseline = {(row.doc_id, row.epoch) for row in rows}
    assert baseline < collect_sample(corpus.repartition(7), budget=2_400)
    assert baseline != collect_sample(corpus, seed=1)


def test_handles_edge_cases_when_budget_exceeds_available_tokens(spark):
    rows = edge_case_rows()
    docs = documents(spark, [*rows, (1, "never drawn", "en", "banned")])
    sampled = resample_documents(
        docs, Mixture(sources=Weights({"banned": 0}), budget=10**9, max_epochs=2)
    )
    assert sampled.columns == docs.columns
    non_blank_rows = [row for row in rows if row[1] and row[1].strip()]
    assert_same_rows(
        sampled.select("doc_id", "text", "lang", "source"), 2 * non_blank_rows
    )
    assert sampled.select("epoch", "path").distinct().collect() == [("mine", "mine")]


def test_token_column_overrides_word_counts(corpus):
    docs = corpus.filter("lang = 'en' AND source = 'crawl'").withColumn(
        "length", F.expr("if(doc_id < 9, NULL, 100)")
    )
    sampled = mix(docs, Mixture(budget=1_000, token_column="length")).collect()
    assert len(sampled) == 10 and all(
        row.n_tokens == 100 and row.domain == "web" for row in sampled
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert mix(documents(spark, []), MIXTURE).collect() == []
    with pytest.raises(ValueError):
        Weights({"web": -1})
    with pytest.raises(ValueError):
        Mixture(max_epochs=0)


def reference_budgets(available, mixture, budget, node=()):
    """Recursively split a node's budget among its children by weight, redistributing any excess over capacity."""
    if len(node) == len(mixture.levels):
        return {node: int(budget + Fraction(1, 2))}
    level, capacity, allocated = mixture.levels[len(node)], Counter(), {}
    for path, n_tokens in available.items():
        if path[: len(node)] == node:
            capacity[path[len(node)]] += n_tokens * mixture.max_epochs
    while weights := {
        name: Fraction(level.named.get(name, level.others))
        for name in capacity.keys() - allocated.keys()
    }:
        shares = {
            name: (budget - sum(allocated.values())) * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        allocated |= {
            name: capacity[name] for name in shares if shares[name] >= capacity[name]
        } or shares
    child_budgets = (
        reference_budgets(available, mixture, share, (*node, name))
        for name, share in allocated.items()
    )
    return {path: share for budgets in child_budgets for path, share in budgets.items()}


def test_mixing_job_matches_sequential_reference(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    mixture = queries.MIXTURE
    docs_by_leaf = defaultdict(list)
    sort_exprs = ", ".join(
        f"xxhash64({mixture.seed}, {epoch}, doc_id, xxhash64(text))"
        for epoch in range(3)
    )
    for row in (
        spark.read.parquet(f"{sf_dir}/documents.parquet")
        .selectExpr("*", f"array({sort_exprs}) AS order")
        .collect()
    ):
        domain = mixture.domain_of_source.get(row.source, mixture.default_domain)
        docs_by_leaf[domain, row.lang, row.source].append(
            (row.doc_id, len(split_on_whitespace(row.text)), row.order)
        )
    available = {
        path: sum(n_tokens for _, n_tokens, _ in docs)
        for path, docs in docs_by_leaf.items()
    }

    expected = []
    for path, remaining_budget in reference_budgets(
        available, mixture, sum(available.values())
    ).items():
        for epoch in range(mixture.max_epochs):
            for doc_id, n_tokens, _ in sorted(
                docs_by_leaf[path], key=lambda doc: doc[2][epoch]
            ):
                expected += [(doc_id, path[0], n_tokens, epoch)] * (
                    0 < n_tokens <= 2 * remaining_budget
                )
                remaining_budget -= n_tokens
    assert_same_rows(
        queries.mixed_documents(spark, sf_dir).select(
            "doc_id", "domain", "n_tokens", "epoch"
        ),
        expected,
    )
