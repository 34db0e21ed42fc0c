"""All URLs in these tests are synthetic."""

import math
import random

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from tests.llm.corpus import get_executed_plan, generate_text, with_conflicting_columns
from tests.support.rows import assert_same_rows, table
from zonetally.llm.queries import URL_RULES
from zonetally.llm.url_filter import (
    Rule,
    UrlModel,
    classify_urls,
    label_by_rules,
    train_url_model,
)
from zonetally.llm.url_labels import generate_synthetic_labels, url_labels

LABELLED_URLS_SCHEMA = "url string, verdict string"


def generate_labelled_urls(seed, n_urls):
    rng = random.Random(seed)
    for _ in range(n_urls):
        blocked = rng.random() < 0.3
        topic = rng.choice(
            ["jackpot", "pillshop", "freespins"]
            if blocked
            else ["library", "recipes", "weather"]
        )
        name, page = generate_text(rng.random(), 2).split()
        host_and_path = (
            f"{name}-{topic}.test/{page}"
            if rng.random() < 0.5
            else f"{name}.test/{topic}/{page}"
        )
        yield f"https://{host_and_path}?n={rng.random()}", (
            "block" if blocked else "allow"
        )


def test_model_classifies_unseen_urls(spark):
    model = train_url_model(
        table(
            spark,
            LABELLED_URLS_SCHEMA,
            [*generate_labelled_urls(1, 900), (None, "block"), ("x://y", None)],
        ),
        max_rows=400,
    )
    unseen = table(spark, "url string, truth string", generate_labelled_urls(2, 500))
    classified = classify_urls(unseen, model)
    assert classified.filter("verdict = truth").count() >= 490
    assert "Python" not in get_executed_plan(
        classified
    ) and "Exchange" not in get_executed_plan(classified)


def murmur3(data, seed=42):
    """Compute Spark's variant of 32-bit MurmurHash3, which processes trailing bytes one at a time."""

    def rotate_left(word, bits):
        return (word % 2**32 << bits | word % 2**32 >> 32 - bits) % 2**32

    aligned_len = len(data) // 4 * 4
    for start, length in [
        *((i, 4) for i in range(0, aligned_len, 4)),
        *((i, 1) for i in range(aligned_len, len(data))),
    ]:
        word = int.from_bytes(data[start : start + length], "little", signed=True)
        seed = (
            rotate_left(seed ^ rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593, 13) * 5
            + 0xE6546B64
        )
    seed = seed % 2**32 ^ len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        seed = (seed ^ seed >> shift) * factor % 2**32
    return seed


def reference_probability(model, host, path):
    terms = {
        murmur3(padded[start : start + length].encode(), murmur3(name))
        for name, padded in ((b"host", f"#{host}#"), (b"path", f"#{path}#"))
        for length in (3, 4, 5)
        for start in range(len(padded) - length + 1)
    }
    buckets = {
        murmur3(term.to_bytes(4, "little")) % len(model.weights) for term in terms
    }
    return 1 / (
        1
        + math.exp(-model.intercept - sum(model.weights[bucket] for bucket in buckets))
    )


def test_model_trained_on_synthetic_labels_generalizes_to_held_out_hosts(spark):
    is_held_out = F.expr("crc32(split_part(url, '/', 3)) % 4 = 0")
    model = train_url_model(generate_synthetic_labels(spark).filter(~is_held_out))
    unseen = (
        generate_synthetic_labels(spark)
        .filter(is_held_out)
        .union(table(spark, LABELLED_URLS_SCHEMA, [("x://é.test/😀", "allow")]))
    )
    classified = classify_urls(
        unseen.withColumnRenamed("verdict", "truth"), model
    ).collect()
    assert sum(row.verdict == row.truth for row in classified) >= 0.97 * len(classified)
    assert all(
        row.block_probability
        == pytest.approx(reference_probability(model, row.host, row.path))
        for row in classified
    )


def test_labels_in_data_directory_override_synthetic_labels(spark, out_dir):
    custom_labels = table(spark, LABELLED_URLS_SCHEMA, generate_labelled_urls(3, 5))
    custom_labels.write.parquet(f"{out_dir}/url_labels.parquet")
    assert_same_rows(url_labels(spark, out_dir), custom_labels)


def test_block_rule_takes_precedence_among_equal_length_rules(spark):
    rules = [Rule("allow", "a.test", "/"), Rule("block", "test", "/x/")]
    for ordered_rules in (rules, rules[::-1]):
        classified = classify_urls(
            table(spark, "url string", [("http://a.test/x/",)]),
            UrlModel(),
            ordered_rules,
        )
        assert_same_rows(classified.select("rule", "verdict"), [("test/x/", "block")])


def test_scoring_and_training_hash_a_term_to_the_same_bucket(spark):
    terms = (
        spark.range(50)
        .select(F.hash("id").alias("term"))
        .withColumn("bucket", F.pmod(F.hash("term"), 64))
    )
    assert all(
        HashingTF(numFeatures=64).indexOf(term) == bucket
        for term, bucket in terms.collect()
    )


def test_longest_matching_rule_overrides_model(spark):
    long_path = "/" + "ab" * 100_000
    expected = [
        ("http://shop.com/x?y#z", "shop.com", "/x", "com/", "allow"),
        (
            "http://M.Example.COM/en/A",
            "m.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://net/es/1#/fr/", "net", "/es/1", "net/es/", "block"),
        ("http://shop.com?to=http://a.com/", "shop.com", "", None, "block"),
        ("http://É.com:80/a\nb", "É.com:80", "/a\nb", None, "block"),
        (f"http://a.org{long_path}", "a.org", long_path, None, "block"),
        *[("shop.com/x", "", "", None, "block")] * 2,
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    pages = with_conflicting_columns(table(spark, "url string", expected))
    classified = classify_urls(pages, UrlModel(intercept=3.0), URL_RULES)
    assert_same_rows(
        classified.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert_same_rows(
        label_by_rules(pages, URL_RULES),
        [(row[0], row[4]) for row in expected if row[3]],
    )


@pytest.mark.parametrize(
    "verdicts, probability", [([], 1 / 2), (["block"] * 2, 3 / 4), (["allow"], 1 / 3)]
)
def test_insufficient_labels_fall_back_to_smoothed_prior(spark, verdicts, probability):
    model = train_url_model(
        table(
            spark,
            LABELLED_URLS_SCHEMA,
            [(f"x://{n}", verdict) for n, verdict in enumerate(verdicts)],
        )
    )
    assert classify_urls(
        table(spark, "url string", [("x://y",)]), model
    ).first().block_probability == pytest.approx(probability)
    assert classify_urls(table(spark, "url string", []), model).collect() == []
