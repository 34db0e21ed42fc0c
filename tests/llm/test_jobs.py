"""Test the built-in jobs and the pipeline on the sample tables against the other tests' reference implementations."""

import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import documents, edge_case_rows
from tests.llm.test_backoff import reference_scores
from tests.llm.test_decontamination import reference_overlap
from tests.llm.test_jaccard import reference_components
from tests.llm.test_quality import reference_metrics
from tests.support.rows import assert_same_rows
from zonetally.llm import queries
from zonetally.llm.quality import BASE_METRICS
from zonetally.llm.sharding import read_shards
from zonetally.runtime import materialize


def read_sorted_rows(sf_dir, table_name, *columns):
    return sorted(
        zip(
            *pq.read_table(f"{sf_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(small_data):
    return read_sorted_rows(small_data, "documents", "doc_id", "text")


def test_token_ids_round_trip(spark, small_data, texts, plain_ids):
    token_ids = [np.array([*plain_ids(text), 2], "<u4") for _, text in texts]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(texts, offsets, token_ids)
    ]
    assert_same_rows(queries.packed_token_ids(spark, small_data), expected)
    histogram = queries.token_length_histogram(spark, small_data).select(
        "n_tokens", "n_docs"
    )
    assert_same_rows(histogram, Counter(len(ids) - 1 for ids in token_ids).items())


def test_shards_contain_all_documents(spark, small_data, texts):
    shards = queries.balanced_shards(spark, small_data)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts
    ]
    assert_same_rows(shards.drop("shard", "slot"), expected)
    assert {row.shard for row in shards.collect()} == set(range(16))


def test_scores_components_and_metrics_match_reference(spark, small_data, texts):
    assert_same_rows(
        queries.language_model_scores(spark, small_data),
        reference_scores(texts, None, 3),
    )
    assert_same_rows(
        queries.near_duplicate_components(spark, small_data).drop("representative"),
        reference_components(texts),
    )
    metrics = queries.quality_verdicts(spark, small_data).select(
        "doc_id", *BASE_METRICS, "base_failed"
    )
    assert_same_rows(
        metrics, [(doc_id, *reference_metrics(text)) for doc_id, text in texts]
    )


def test_contamination_digests_match_reference(spark, small_data, texts):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, _, item_ids, contaminated in reference_overlap(
            texts, read_sorted_rows(small_data, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, small_data), expected)


def test_url_filter_classifies_every_page(spark, small_data):
    verdicts = queries.url_verdicts(spark, small_data).collect()
    assert sorted((row.page_id,) for row in verdicts) == read_sorted_rows(
        small_data, "pages", "page_id"
    )
    assert all(
        (row.verdict == "block") == (row.block_probability > 0.5)
        for row in verdicts
        if row.rule is None
    )


def test_pages_without_matching_rule_are_classified_by_site(spark, data_root):
    predictions = queries.url_verdicts(spark, str(data_root / "sf0.1")).filter(
        "rule IS NULL"
    )
    outcomes = predictions.selectExpr("contains(host, 'adult')", "verdict").distinct()
    assert_same_rows(outcomes, [(True, "block"), (False, "allow")])


def test_toxicity_recall_and_precision_on_held_out_set(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    labels = dict(read_sorted_rows(sf_dir, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, sf_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    )
    assert confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[1, 1] >= 0.95 * (confusion[1, 1] + confusion[0, 1])


def test_each_pipeline_stage_produces_expected_output(spark, data_root, out_dir):
    sf_dir = str(data_root / "sf0.01")
    docs, results = spark.read.parquet(f"{sf_dir}/documents.parquet"), {}
    columns = docs.columns
    all_ids = {row.doc_id for row in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, sf_dir))
        results[name] = docs.collect()
    ids = {name: {row.doc_id for row in rows} for name, rows in results.items()}

    labels = dict(read_sorted_rows(sf_dir, "labels", "doc_id", "toxic"))
    assert {
        labels[doc_id] for doc_id in all_ids - ids["toxicity"] if doc_id in labels
    } == {1}
    assert (
        ids["near_duplicates"]
        == {row[2] for row in reference_components(results["toxicity"])}
        < ids["toxicity"]
    )
    overlap = reference_overlap(
        results["near_duplicates"],
        read_sorted_rows(sf_dir, "benchmark", "item_id", "text"),
    )
    assert (
        ids["decontamination"]
        == {row[0] for row in overlap if not row[-1]}
        < ids["near_duplicates"]
    )
    assert ids["mixing"] < ids["decontamination"] and len(results["mixing"]) > len(
        ids["mixing"]
    )
    assert_same_rows(docs.select(columns), results["mixing"])
    assert_same_rows(corpus_pipeline.run(spark, sf_dir, out_dir), results["sharding"])
    assert_same_rows(
        read_shards(spark.newSession(), out_dir).select(docs.columns),
        results["sharding"],
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []])
def test_pipeline_handles_edge_cases_and_empty_input(spark, small_data, rows):
    docs = documents(spark, rows)
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, small_data))
    actual = set(map(tuple, docs.select("doc_id", "text", "lang", "source").collect()))
    assert actual == {row for row in rows if row[1] and row[1].strip()}
