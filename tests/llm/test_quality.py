import math
import random
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support.rows import assert_same_rows
from zonetally.llm.quality import (
    BASE_METRICS,
    QualityRules,
    assess_quality,
    jensen_shannon_distance,
)

GERMAN_STOPWORDS = ("der", "die", "und", "zu", "den", "das", "von", "mit")
CLEAN_ROWS = [
    (number, generate_text(number, 25 + 5 * number), "en") for number in range(60)
]
CLEAN_ROWS += [
    (100 + number, generate_text(number, 25 + 9 * number, GERMAN_STOPWORDS), "de")
    for number in range(30)
]


def reference_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def reference_verdicts(texts, n_common_words):
    """Return (kept, character distance, word distance) for each text of a single language."""

    def classify_character(character):
        category = unicodedata.category(character)
        charset_matches = (
            character in chars
            for chars in (" \t\n\v\f\r", ".,;:'\"()-", "!?", "#*$%&|<>")
        )
        return [
            *charset_matches,
            *map(category.startswith, (("Ll", "Lo", "M"), "Lu", "N", "")),
        ].index(True)

    short_word_counts = Counter(
        word for text in texts for word in split_on_whitespace(text) if len(word) <= 5
    )
    common_words = sorted(
        short_word_counts, key=lambda word: (-short_word_counts[word], word)
    )[:n_common_words]
    word_ranks = (
        [[*common_words, word].index(word) for word in split_on_whitespace(text)]
        for text in texts
    )
    histograms = (
        (
            np.array(
                [
                    np.bincount(list(map(classify_character, text)), minlength=8)
                    for text in texts
                ]
            ),
            0.2,
            200,
            12,
        ),
        (
            np.array(
                [
                    np.bincount(ranks, minlength=n_common_words + 1)
                    for ranks in word_ranks
                ]
            ),
            0.3,
            30,
            3,
        ),
    )
    kept = base_passed = np.array([not reference_metrics(text)[-1] for text in texts])
    for _ in range(2):
        reference_mask, kept, distances = kept, base_passed, []
        for counts, max_distance, min_count, slack in histograms:
            totals = counts.sum(axis=1)
            frequencies = counts / totals[:, None]
            pairs = np.array(
                np.broadcast_arrays(
                    frequencies, frequencies[reference_mask].mean(axis=0)
                )
            )
            ratios = np.divide(
                pairs, pairs.mean(axis=0), out=np.ones_like(pairs), where=pairs > 0
            )
            distances.append(np.sqrt((pairs * np.log2(ratios)).sum(axis=(0, 2)) / 2))
            kept = kept & (
                (totals < min_count)
                | (distances[-1] ** 2 <= max_distance**2 + slack / totals)
            )
    return zip(kept.tolist(), *(values.tolist() for values in distances))


def test_verdicts_match_reference_implementation(spark):
    rng = random.Random(2)
    # Vary the synthetic corruption rate so that many texts fall close to a threshold.
    corruptions = (
        str.upper,
        lambda word: f"{word}!#",
        lambda word: "12345678",
        lambda word: word + "xxxxxx",
    )
    corrupted_texts = [
        " ".join(
            corruptions[n % 4](word) if rng.random() < n / 110 else word
            for word in generate_text(n, 25 + 2 * n).split()
        )
        for n in range(100)
    ]
    tied_texts = ["b b b b a a c c c", "b b a a a a c c c", "b a c"]
    texts_by_lang = {"en": [row[1] for row in CLEAN_ROWS[:60]] + corrupted_texts}
    texts_by_lang[None] = [
        " ".join([text, *(f"filler{n}" for n in range(30))]) for text in tied_texts
    ]
    rows = [
        (number, text, lang)
        for lang, texts in texts_by_lang.items()
        for number, text in enumerate(texts)
    ]
    expected = [
        (n, *verdict)
        for texts in texts_by_lang.values()
        for n, verdict in enumerate(reference_verdicts(texts, 2))
    ]
    assessed = assess_quality(
        documents(spark, rows), rules=QualityRules(n_common_words=2)
    )
    assert_same_rows(
        assessed.select("doc_id", "kept", "character_distance", "word_distance"),
        expected,
    )
    assert 20 < sum(not kept for _, kept, *_ in expected) < 80


def test_base_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    lines = [generate_text(number, number) for number in range(14)] + [
        "",
        " ",
        "a " * 9,
        "<b>#1 & 50%</b> | $*",
        "x\r",
        "x",
    ]
    rows = [
        (number, "\n".join(rng.choices(lines, k=number % 12)), "en")
        for number in range(200)
    ] + edge_case_rows()
    assessed = assess_quality(documents(spark, rows))
    assert_same_rows(
        assessed.select("doc_id", *BASE_METRICS, "base_failed"),
        [(row[0], *reference_metrics(row[1])) for row in rows],
    )
    assert assessed.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_rejects_junk_and_keeps_clean_text(spark, no_broadcasts):
    # Synthetic junk: all caps, symbols, a keyword list, numbers and a text in the wrong language.
    words = generate_text(999, 200).split()
    junk = [
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        " | ".join(word for word in words if len(word) > 3),
        " ".join(str(number**2) for number in range(200)),
        generate_text(998, 200, GERMAN_STOPWORDS),
    ]
    assessed = assess_quality(
        documents(spark, CLEAN_ROWS + [(-1, text, "en") for text in junk])
    )
    assert_same_rows(
        assessed.select("doc_id", "kept"),
        [(row[0], True) for row in CLEAN_ROWS] + [(-1, False)] * len(junk),
    )
    assert assessed.filter("base_failed").isEmpty()


def test_uses_trusted_distribution_and_skips_distance_check_for_short_texts(spark):
    rows = [
        (1, generate_text(1, 200).upper(), "en"),
        (2, generate_text(2, 22).upper(), "en"),
        (3, generate_text(3, 200).upper(), "xx"),
    ]
    assessed = {
        row.doc_id: row
        for row in assess_quality(
            documents(spark, rows), documents(spark, CLEAN_ROWS)
        ).collect()
    }
    assert [assessed[doc_id].kept for doc_id in (1, 2, 3)] == [False, True, True]
    assert (
        assessed[2].character_distance > 0.5 and assessed[3].character_distance is None
    )


def test_distances_match_hand_computed_values(spark):
    trusted = documents(spark, [(1, "a a b c", "en")])
    docs = documents(spark, [(2, "A B C D", "en")])
    assessed = assess_quality(
        docs, trusted, QualityRules(min_words=1, n_common_words=1)
    ).first()
    # Both texts are 3/7 spaces and share no other character class. The common word's frequency is 0.5 vs. 0.
    assert assessed.character_distance == pytest.approx(math.sqrt(4 / 7))
    assert assessed.word_distance == pytest.approx(
        math.sqrt((0.5 + 0.5 * math.log2(2 / 3) + math.log2(4 / 3)) / 2)
    )


@pytest.mark.parametrize(
    "counts, distance", [([2, 2, 0], 0.0), ([0, 0, 5], 1.0), ([0, 0, 0], None)]
)
def test_jensen_shannon_distance_ranges_from_zero_to_one(spark, counts, distance):
    distance_col = jensen_shannon_distance(
        F.lit(counts), F.col("id"), F.lit([0.5, 0.5, 0.0])
    )
    assert (
        spark.range(sum(counts), sum(counts) + 1).select(distance_col).first()[0]
        == distance
    )


def test_empty_input(spark):
    assert assess_quality(documents(spark, [])).collect() == []
