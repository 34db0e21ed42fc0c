import math
import random
import re

import pytest

from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support.rows import assert_same_rows, table
from zonetally.llm.dictionaries import build_compressor, train_dictionaries
from zonetally.llm.toxicity import drop_toxic, train_toxicity_model, with_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Nonsense words used as placeholders for insults.
INSULTS = ("grolk", "snarfle", "blugger", "wretchum", "zounk", "frabjous")


def generate_document_text(doc_id):
    """Generate deterministic text, inserting about one insult per 40 words into every sixth document."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, rng.randint(40, 400)).split()
    for _ in range(max(len(words) // 40, 2) if doc_id % 6 == 0 else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    # Near-duplicates of one toxic text must not cause its benign words to be learned as toxic.
    near_duplicates = [
        (
            2_000 + number,
            f"{generate_document_text(0)} harmless lighthouse keepers {number}",
        )
        for number in range(60)
    ]
    docs = documents(
        spark,
        [(number, generate_document_text(number)) for number in range(900)]
        + near_duplicates
        + edge_case_rows(),
    )
    labels = [(number, int(number % 6 == 0)) for number in range(900)] + [
        (doc_id, 1) for doc_id, _ in near_duplicates
    ]
    edge_case_labels = [
        (None, 1),
        (10_000, 1),
        (10_001, 1),
        (10_005, None),
        (10_003, 0),
        (10_003, 0),
        (77_777, 1),
    ]
    return train_toxicity_model(
        docs, table(spark, LABELS_SCHEMA, labels + edge_case_labels)
    )


def test_classifies_held_out_texts(spark, model):
    scored = with_toxicity(
        documents(
            spark,
            [
                (number, generate_document_text(number))
                for number in range(1_002, 1_602)
            ],
        ),
        model,
    ).collect()
    flagged_ids = [row.doc_id for row in scored if row.score >= 0.7]
    assert all(0 <= row.score <= 1 for row in scored)
    assert sum(doc_id % 6 == 0 for doc_id in flagged_ids) >= 97
    assert sum(doc_id % 6 != 0 for doc_id in flagged_ids) <= 2


def test_scores_full_text_ignoring_case_and_punctuation(spark, model):
    toxic_suffix = " ".join(
        f"{generate_text(number, 20)} {INSULTS[number % 6].upper()}!!"
        for number in range(30)
    )
    rows = [
        (1, f"{generate_text(1, 50_000)} {toxic_suffix}"),
        (2, " ".join(f"{generate_text(n, 20)} lighthouse" for n in range(9))),
    ]
    scores = dict(
        with_toxicity(documents(spark, rows), model).select("doc_id", "score").collect()
    )
    assert scores[1] >= 0.7 > scores[2]


def test_isolated_matches_do_not_accumulate_in_long_text(spark, model):
    text = " ".join(
        f"{generate_text(number, 25_000)} {INSULTS[number % 6]}" for number in range(8)
    )
    assert with_toxicity(documents(spark, [(1, text)]), model).first().score < 0.3


def test_scores_match_per_window_compression_reference(spark, model):
    def reference_score(text):
        normalized = f" {re.sub(r'[^0-9a-z\x80-\U0010ffff]', ' ', text.lower()).strip(' ')} ".encode()
        windows = [
            normalized[start : start + 60] + bytes(32)
            for start in range(0, max(len(normalized) - 5, 1), 55)
        ]
        compressors = [
            build_compressor(dictionary)
            for dictionary in (model.toxic, model.ordinary, b"")
        ]
        sizes = (
            [len(compressor.compress(window)) for compressor in compressors]
            for window in windows
        )
        weights = [
            model.weights[
                sum(min(other_sizes) - toxic_size >= threshold for threshold in (2, 5))
            ]
            for toxic_size, *other_sizes in sizes
        ]
        subarray_sums = [
            sum(weights[start:stop])
            for stop in range(len(weights) + 1)
            for start in range(stop + 1)
        ]
        ratio = (
            math.exp(sum(weights))
            + math.exp(max(subarray_sums)) / (len(weights) + 1) ** 2
        )
        return 1 / (
            1 + math.exp(-model.intercept - model.slope * math.asinh(math.log(ratio)))
        )

    rows = [
        (1, "É!"),
        (2, "...Grolk,\nZOUNK..."),
        *((number, generate_document_text(number)) for number in range(3_000, 3_060)),
    ]
    scored = with_toxicity(documents(spark, rows), model).select("doc_id", "score")
    assert_same_rows(scored, [(doc_id, reference_score(text)) for doc_id, text in rows])


def test_dictionaries_are_class_specific_and_respect_size_limit():
    texts_by_class = [
        [
            f" {generate_document_text(n)} ".encode()
            for n in range(600)
            if (n % 6 == 0) == is_toxic
        ]
        for is_toxic in (True, False)
    ]
    toxic, non_toxic = dictionaries = train_dictionaries(*texts_by_class, 10_000)
    for dictionary, texts in zip(dictionaries, texts_by_class):
        assert dictionary and all(
            passage in b"\n".join(texts) for passage in dictionary.split(b"\n")
        )
    assert all(
        insult.encode() in toxic and insult.encode() not in non_toxic
        for insult in INSULTS
    )
    for truncated, full in zip(train_dictionaries(*texts_by_class, 50), dictionaries):
        assert 0 < len(truncated) <= 50 and full.endswith(truncated)


def test_preserves_edge_case_rows_and_input_columns(spark, model):
    docs = documents(
        spark,
        [
            *edge_case_rows(),
            (None, generate_document_text(6)),
            (10_005, generate_document_text(12)),
        ],
    )
    filtered_docs = drop_toxic(docs, model, 0.7)
    assert filtered_docs.columns == docs.columns
    assert_same_rows(
        filtered_docs.select("doc_id", "text", "lang", "source"), edge_case_rows()
    )
    blank_docs = with_toxicity(docs, model).filter("doc_id IN (10000, 10001, 10002)")
    assert [row.score for row in blank_docs.collect()] == [0.0] * 3


@pytest.mark.parametrize("n_rows, n_labels", [(0, 0), (20, 0), (20, 1), (20, 20)])
def test_model_trained_without_toxic_examples_flags_nothing(spark, n_rows, n_labels):
    docs = documents(
        spark, [(number, generate_document_text(number)) for number in range(n_rows)]
    )
    negative_only_model = train_toxicity_model(
        docs, table(spark, LABELS_SCHEMA, [(number, 0) for number in range(n_labels)])
    )
    scores = [row.score for row in with_toxicity(docs, negative_only_model).collect()]
    assert len(scores) == n_rows and all(score <= 0.5 for score in scores)


def test_training_sample_is_independent_of_partitioning(spark):
    rows = [(number, generate_document_text(number)) for number in range(300)]
    labels = table(
        spark, LABELS_SCHEMA, [(number, int(number % 6 == 0)) for number in range(300)]
    )
    first, second = (
        train_toxicity_model(documents(spark, rows, n), labels, max_texts=200)
        for n in (1, 5)
    )
    assert (
        first
        == second
        != train_toxicity_model(documents(spark, rows), labels, max_bytes=50_000)
    )
