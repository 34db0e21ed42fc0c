"""Classify URLs with curated rules, falling back to logistic regression on hashed character n-grams."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.llm.documents import unpack_rows, pack_row
from zonetally.llm.expressions import ascii_lower, bound, null_to_empty
from zonetally.runtime import ScratchSpace

ALLOW, BLOCK = "allow", "block"

_NGRAM_LENGTHS = (3, 4, 5)
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """Assigns a ``verdict`` to URLs on ``host`` (lowercase) or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is '{ALLOW}' or '{BLOCK}'")


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression with one weight per hash bucket. The untrained default predicts 0.5 for every URL."""

    weights: tuple[float, ...] = (0.0,)
    intercept: float = 0.0

    def block_probability(self, host: Column, path: Column) -> Column:
        terms = _hashed_ngrams(host, path)
        buckets = F.array_distinct(
            F.transform(terms, lambda term: F.pmod(F.hash(term), len(self.weights)))
        )
        margin = bound(
            F.from_json(F.lit(json.dumps(self.weights)), "array<double>"),
            lambda weights: F.aggregate(
                buckets,
                F.lit(self.intercept),
                lambda acc, bucket: acc + weights[bucket],
            ),
        )
        return 1 / (1 + F.exp(-margin))


def train_url_model(
    labelled_urls: DataFrame,
    n_buckets: int = 1 << 14,
    regularization: float = 0.001,
    max_rows: int = 20_000,
) -> UrlModel:
    """Train on the ``url`` and ``verdict`` columns, using a deterministic sample of at most ``max_rows`` distinct rows.

    Rows with a null in either column are dropped. If the sample is empty or has only one class, the model always
    predicts the smoothed fraction of blocked URLs.
    """
    examples = (
        labelled_urls.select(
            "url", (F.col("verdict") == BLOCK).cast("double").alias("label")
        )
        .dropna()
        .distinct()
    )
    with ScratchSpace(labelled_urls.sparkSession) as scratch:
        sample = scratch.materialize(
            examples.orderBy(F.xxhash64("url"), "url", "label").limit(max_rows)
        )
        n_rows, n_blocked = sample.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if n_blocked in (0, n_rows):
            return UrlModel(
                intercept=math.log((n_blocked + 1) / (n_rows - n_blocked + 1))
            )
        terms = sample.select(
            "label", _hashed_ngrams(*host_and_path("url")).alias("terms")
        )
        features = HashingTF(
            numFeatures=n_buckets, binary=True, inputCol="terms", outputCol="features"
        ).transform(terms)
        estimator = LogisticRegression(
            regParam=regularization, standardization=False, maxIter=40, tol=1e-4
        )
        model = estimator.fit(scratch.materialize(features.drop("terms")))
    return UrlModel(
        tuple(model.coefficients.toArray().round(6).tolist()), model.intercept
    )


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``url`` and ``verdict`` for the pages that match a rule, for use as training data."""
    parsed = _parse_urls(pages).selectExpr("row.url", "host", "path")
    return parsed.select(
        "url", _longest_matching_rule(rules)["verdict"].alias("verdict")
    ).dropna()


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` based on ``url``. Does not shuffle.

    The matching rule with the longest combined host and path takes precedence, and block rules win ties. If no rule
    matches, ``rule`` is null and the URL is blocked when its probability exceeds ``threshold``. A URL that is null or
    lacks ``://`` gets an empty host and path and falls back to the model. Each row is classified independently, without
    truncating its URL. Empty input returns no rows, and existing columns with the output names are overwritten.
    """
    scored = _parse_urls(pages).withColumns(
        {
            "fit": _longest_matching_rule(rules),
            "block_probability": model.block_probability(F.col("host"), F.col("path")),
        }
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    classified = scored.withColumns(
        {"rule": F.col("fit.rule"), "verdict": F.coalesce("fit.verdict", model_verdict)}
    )
    return unpack_rows(
        classified, "host", "path", "rule", "block_probability", "verdict"
    )


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``, excluding any query or fragment."""
    host, path = (
        F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path = host_and_path("url")
    return pages.select(pack_row(), host.alias("host"), path.alias("path"))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _hashed_ngrams(host: Column, path: Column) -> Column:
    """Hash the character n-grams of the host and path. ``#`` is the boundary marker, as neither can contain it."""

    def hash_ngrams(name: str, part: Column, length: int) -> Column:
        ngrams = F.regexp_extract_all(
            F.concat(F.lit("#"), part, F.lit("#")), F.lit(f"(?s)(?=(.{{{length}}}))"), 1
        )
        return F.transform(ngrams, lambda ngram: F.hash(F.lit(name), ngram))

    return F.concat(
        *(
            hash_ngrams(*part, length)
            for part in (("host", host), ("path", path))
            for length in _NGRAM_LENGTHS
        )
    )
