"""Score toxicity by compression distance, comparing how well two Zstandard dictionaries compress windows of text.

One dictionary is trained on toxic texts and the other on non-toxic texts (see ``dictionaries``). Each window is
compressed with both, and its *compression gain* is the number of bytes saved by the toxic dictionary. Gains are
bucketed and calibrated on held-out texts, giving each window a log-likelihood ratio of toxic to non-toxic.

A text may be toxic throughout or only within a span. Windows with no gain lower the score, and the best span is
penalized by the number of possible spans, so spurious matches do not accumulate in long texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.llm.arrays import offsets, release_memory, slice_by_bytes
from zonetally.llm.dictionaries import (
    build_compressor,
    confirmed,
    normalize_texts,
    train_dictionaries,
    sliding_windows,
)
from zonetally.llm.documents import digest, select_with_key

# Minimum compression gain, in bytes, for a window to count as a single match and as an extended match.
THRESHOLDS = (2, 5)

_TEXT_BYTES_PER_BATCH = 2 << 20
_N_FOLDS = 3
# Cap the total calibration weight of a text's windows so that one long text cannot dominate its class.
_VOTES_PER_TEXT = 50
_MODEL_SCHEMA = "toxic binary, ordinary binary, weights array<double>, intercept double, slope double"


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, a log-likelihood ratio per gain bucket, and logistic calibration coefficients."""

    toxic: bytes
    ordinary: bytes
    weights: Sequence[float]
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls, texts: Sequence[bytes], is_toxic: np.ndarray, dictionary_bytes: int
    ) -> ToxicityModel:
        def fit_dictionaries(train_mask: np.ndarray) -> list[bytes]:
            texts_by_class = (
                list(compress(texts, train_mask & class_mask))
                for class_mask in (is_toxic, ~is_toxic)
            )
            return train_dictionaries(*texts_by_class, dictionary_bytes)

        folds = np.arange(len(texts)) % _N_FOLDS
        fold_dictionaries = [
            fit_dictionaries(folds != fold) for fold in range(_N_FOLDS)
        ]
        out_of_fold = (
            _bucketize_windows(list(compress(texts, folds == fold)), *pair)
            for fold, pair in enumerate(fold_dictionaries)
        )
        buckets, n_windows = map(np.concatenate, zip(*out_of_fold))
        labels = is_toxic[np.argsort(folds, kind="stable")]

        def estimate_bucket_probs(class_mask: np.ndarray) -> np.ndarray:
            window_weights = np.repeat(
                class_mask * _VOTES_PER_TEXT / np.maximum(n_windows, _VOTES_PER_TEXT),
                n_windows,
            )
            smoothed = np.bincount(buckets, window_weights, len(THRESHOLDS) + 1) + (
                class_mask.sum() + 1
            ) / (len(class_mask) + 2)
            return smoothed / smoothed.sum()

        weights = np.maximum.accumulate(
            np.log(estimate_bucket_probs(labels) / estimate_bucket_probs(~labels))
        )
        coefficients = _fit_logistic_regression(
            _log_likelihood_ratios(weights[buckets], n_windows), labels
        )
        # The calibration does not cover passages that were absent from the per-fold dictionaries.
        return cls(
            *map(confirmed, fit_dictionaries(folds >= 0), *fold_dictionaries),
            weights.tolist(),
            *coefficients,
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        buckets, n_windows = _bucketize_windows(
            normalize_texts(texts), self.toxic, self.ordinary
        )
        log_ratios = _log_likelihood_ratios(np.take(self.weights, buckets), n_windows)
        return np.where(
            n_windows > 0, _sigmoid(self.intercept + self.slope * log_ratios), 0.0
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. It depends only on the text, and is 0 without words."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                chunks = slice_by_bytes(texts, _TEXT_BYTES_PER_BATCH)
                yield pa.array(
                    np.concatenate(
                        [[], *(self.scores(texts[chunk]) for chunk in chunks)]
                    )
                )

        return toxicity(text)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 12_000,
    max_bytes: int = 24 << 20,
    dictionary_bytes: int = 110 << 10,
) -> ToxicityModel:
    """Train a model on the ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Training runs in a single task, which returns only the model to the driver. It uses a deterministic sample of full
    texts, limited to ``max_texts`` and ``max_bytes``; texts larger than a tenth of ``max_bytes`` are skipped.
    Identical texts are deduplicated and treated as toxic if any of their labels is. Null ids, labels and texts are
    ignored. Without toxic examples, no text scores above 0.5. Each dictionary is limited to ``dictionary_bytes``,
    which defaults to Zstandard's default dictionary size.
    """
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sizes = select_with_key(docs, F.octet_length("text").alias("size")).filter(
        F.col("size").between(1, max_bytes // 10)
    )
    deduplicated = (
        sizes.join(doc_labels, "doc_id")
        .groupBy("digest", "size")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_rows = deduplicated.orderBy("digest").take(max_texts)
    cumulative_bytes = accumulate(row.size for row in sampled_rows)
    is_toxic = {
        row.digest: row.toxic == 1
        for row, total in zip(sampled_rows, cumulative_bytes)
        if total <= max_bytes
    }
    if not is_toxic:
        return ToxicityModel.fit([], np.zeros(0, bool), dictionary_bytes)

    sample_labels = docs.sparkSession.createDataFrame(
        pa.table({"digest": list(is_toxic), "toxic": list(is_toxic.values())})
    )
    sample = (
        docs.select(digest(), "text")
        .join(F.broadcast(sample_labels), "digest")
        .distinct()
    )
    single_partition = sample.repartition(1).sortWithinPartitions("digest")
    return ToxicityModel(
        *single_partition.mapInArrow(
            partial(_fit_sample, dictionary_bytes), _MODEL_SCHEMA
        ).collect()[0]
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite the toxicity ``score`` column. Does not shuffle.

    Texts are scored without truncation. Null, empty and blank texts score 0, duplicate rows get the same score, and
    empty input returns no rows.
    """
    return docs.withColumn("score", model.score("text"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving the schema unchanged."""
    return docs.filter(model.score("text") < threshold)


def _fit_sample(
    dictionary_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    texts, labels = zip(
        *(
            (normalize_texts(batch["text"]), batch["toxic"].to_pylist())
            for batch in batches
        )
    )
    model = ToxicityModel.fit(
        list(chain(*texts)), np.concatenate(labels), dictionary_bytes
    )
    del texts
    release_memory()
    yield pa.RecordBatch.from_pylist([vars(model)])


def _bucketize_windows(
    texts: Sequence[bytes], toxic_dict: bytes, non_toxic_dict: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's bucket (the number of ``THRESHOLDS`` its gain reaches) and each text's window count."""
    compress_toxic, compress_non_toxic, compress_baseline = (
        build_compressor(dictionary).compress
        for dictionary in (toxic_dict, non_toxic_dict, b"")
    )

    def compute_gain(window: bytes) -> int:
        """Return the bytes saved by the toxic dictionary.

        A match in the non-toxic dictionary can displace a better match within the window and inflate the gain, so
        the result is capped at the gain over using no dictionary.
        """
        toxic_size = len(compress_toxic(window))
        non_toxic_size = len(compress_non_toxic(window))
        return (
            min(non_toxic_size, len(compress_baseline(window))) - toxic_size
            if toxic_size < non_toxic_size
            else 0
        )

    gains = [list(map(compute_gain, sliding_windows(text))) for text in texts]
    return np.digitize(list(chain(*gains)), THRESHOLDS), np.array(
        list(map(len, gains)), np.int64
    )


def _log_likelihood_ratios(
    window_log_ratios: np.ndarray, n_windows: np.ndarray
) -> np.ndarray:
    """Return each text's log-likelihood ratio, arcsinh-scaled so that a single outlier cannot skew the fit."""

    def aggregate_windows(log_ratios: np.ndarray) -> float:
        prefix_sums = np.append(0, log_ratios.cumsum())
        max_span_sum = (prefix_sums - np.minimum.accumulate(prefix_sums)).max()
        return np.logaddexp(
            prefix_sums[-1], max_span_sum - 2 * np.log1p(len(log_ratios))
        )

    bounds = offsets(n_windows)
    return np.arcsinh(
        [
            aggregate_windows(window_log_ratios[start:stop])
            for start, stop in zip(bounds, bounds[1:])
        ]
    )


def _fit_logistic_regression(log_ratios: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a logistic regression with a small L2 penalty using Newton's method, and return the intercept and slope."""
    features = np.column_stack([np.ones(len(labels)), log_ratios])
    coefficients = np.zeros(2)
    l2_penalty = 0.05
    for _ in range(30):
        predicted = _sigmoid(features @ coefficients)
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + l2_penalty * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, features.T @ (predicted - labels) + l2_penalty * coefficients
        )
    return coefficients.tolist()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
