import math
from collections import Counter

import pytest

from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support.rows import assert_same_rows
from zonetally.llm.backoff import backoff_scores
from zonetally.llm.ngrams import PartitionSizing

SMALL_PARTITIONS = PartitionSizing(text_bytes_per_block=2_000, ngrams_per_shard=5_000)
ROWS = [(i, generate_text(i % 90, 1 + i % 45)) for i in range(120)]


def ngram_counts(text, order):
    """Count all n-grams up to ``order``. The empty n-gram counts words, and padding-only n-grams count texts."""
    words = split_on_whitespace(ascii_lower(text))
    padded = [None] * order + words
    counts = Counter(
        tuple(padded[end - n : end])
        for end in range(order + 1, len(padded) + 1)
        for n in range(order + 1)
    )
    return counts + Counter((None,) * n for n in range(1, order) if words)


def reference_scores(rows, training, order):
    totals = Counter()
    for row in rows if training is None else training:
        totals.update(ngram_counts(row[1], order))
    for doc_id, text, *_ in rows:
        held_out = ngram_counts(text, order) if training is None else Counter()
        padded = [None] * order + split_on_whitespace(ascii_lower(text))
        backoffs = []
        score = 0.0
        for end in range(order + 1, len(padded) + 1):
            ngram = tuple(padded[end - order : end])
            while ngram and totals[ngram] == held_out[ngram]:
                ngram = ngram[1:]
            count = totals[ngram] - held_out[ngram]
            context_count = totals[ngram[:-1]] - held_out[ngram[:-1]]
            backoffs.append(order - len(ngram))
            score += math.log10(
                0.4 ** backoffs[-1]
                * (count / context_count if ngram else 1 / (context_count + 1))
            )
        yield doc_id, len(backoffs), sum(backoffs), backoffs.count(order), score, (
            10 ** (-score / len(backoffs)) if backoffs else None
        )


def test_scores_match_hand_computed_values(spark):
    training = documents(spark, [(1, "a b c"), (2, "A b d"), (3, "b c")])
    scores = backoff_scores(documents(spark, [(7, "a b c a x")]), training).first()
    # Two of three texts start with "a", both continue with "b", and one of those with "c".
    # The second "a" backs off to its unigram, and "x" is out of vocabulary.
    expected = 2 / 3 * 2 / 2 * 1 / 2 * (0.4**2 * 2 / 8) * (0.4**3 / 9)
    assert (scores.n_words, scores.n_backoffs, scores.n_unknown) == (5, 5, 1)
    assert scores.log10_score == pytest.approx(math.log10(expected))


@pytest.mark.parametrize(
    "order, packing",
    [(3, SMALL_PARTITIONS), (1, PartitionSizing()), (4, PartitionSizing())],
)
def test_leave_one_out_scores_match_reference(spark, order, packing):
    rows = ROWS + edge_case_rows()
    scores = backoff_scores(documents(spark, rows), order=order, packing=packing)
    assert_same_rows(scores.drop("digest"), reference_scores(rows, None, order))


@pytest.mark.parametrize("training", [ROWS[:70], []])
def test_scores_with_separate_training_corpus(spark, training):
    scores = backoff_scores(
        documents(spark, ROWS), documents(spark, training), packing=SMALL_PARTITIONS
    )
    assert_same_rows(scores.drop("digest"), reference_scores(ROWS, training, 3))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, rows):
    assert_same_rows(
        backoff_scores(documents(spark, rows)).drop("digest"),
        reference_scores(rows, None, 3),
    )
