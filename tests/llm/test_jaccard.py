import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support.rows import assert_same_rows
from zonetally.llm import jaccard
from zonetally.llm.jaccard import drop_near_duplicates, near_duplicates, similar_pairs
from zonetally.llm.ngrams import PartitionSizing
from zonetally.llm.shingle_sets import SimilarityThreshold

SMALL_PARTITIONS = PartitionSizing(text_bytes_per_block=5_000, ngrams_per_shard=10_000)


def shingles(text, n_words=5):
    words = split_on_whitespace(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, 1))
        if words
    )


def meets_jaccard_threshold(a, b, percent=80):
    return bool(a) and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))


def reference_components(rows, similarity=SimilarityThreshold()):
    shingle_sets = [shingles(row[1], similarity.n_words) for row in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if components[a] is not components[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], similarity.percent
        ):
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    for row, doc_shingles, members in zip(rows, shingle_sets, components):
        ids = [rows[i][0] for i in members if rows[i][0] is not None]
        yield row[0], len(doc_shingles), min(ids, default=None), len(members)


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["the", "of", f"new{rng.random()}"]
        )
    return " ".join(words)


def generate_duplicate_clusters(seed):
    """Generate duplicates, near-threshold edits, chained edits, prefixes of one text and texts that share a passage."""
    rng = random.Random(seed)
    texts = [
        apply_random_edits(generate_text(base, 40 + 25 * base), rng, rng.randrange(5))
        for base in range(6)
        for _ in range(25)
    ]
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], rng, 2))
    texts += [
        " ".join(generate_text(50, 200).split()[:length]) for length in range(1, 200, 3)
    ]
    texts += [
        f"{generate_text(60, 80)} {generate_text(100 + i, i % 25)}" for i in range(50)
    ]
    texts += [
        "Two WORDS",
        "two\twords\n",
        "two words more",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def actual_components(spark, rows, *settings):
    return near_duplicates(documents(spark, rows), *settings).select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityThreshold(), SimilarityThreshold(3, 55), SimilarityThreshold(5, 100)],
)
def test_components_match_all_pairs_reference(spark, similarity):
    rows = generate_duplicate_clusters(similarity.percent) + edge_case_rows()
    assert_same_rows(
        actual_components(spark, rows, similarity, SMALL_PARTITIONS),
        reference_components(rows, similarity),
    )


def test_exact_join_finds_all_similar_pairs_with_small_tiles(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(jaccard, "_CELLS_PER_TILE", 4)
    rows = generate_duplicate_clusters(2)
    pairs, members = similar_pairs(documents(spark, rows))

    shingle_sets = {
        bytes(row.fingerprint): shingles(rows[row.doc_id][1])
        for row in members.collect()
    }
    actual = [
        (frozenset([shingle_sets[bytes(a)], shingle_sets[bytes(b)]]), score)
        for a, b, score in pairs.collect()
    ]
    distinct_sets = {shingles(text) for _, text in rows}
    assert_same_rows(
        actual,
        [
            (frozenset([a, b]), len(a & b) / len(a | b))
            for a, b in combinations(distinct_sets, 2)
            if meets_jaccard_threshold(a, b)
        ],
    )


def test_similarity_threshold_is_inclusive_at_80_percent(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 80)),
        (3, make_text("b", 100)),
        (4, make_text("b", 79)),
    ]
    assert_same_rows(
        actual_components(spark, rows),
        [(1, 100, 1, 2), (2, 80, 1, 2), (3, 100, 3, 1), (4, 79, 4, 1)],
    )


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard._PrefixJoin._verified

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(jaccard._PrefixJoin, "_verified", verify_spy)
    rng = random.Random(3)
    rows = [
        (i, apply_random_edits(generate_text(1, 150), rng, 1 + i % 2))
        for i in range(3_000)
    ]
    assert actual_components(spark, rows).select(
        "component_id", "component_size"
    ).distinct().collect() == [(0, 3_000)]
    assert sum(candidate_counts) < 3 * len(rows)


def test_keeps_one_row_per_duplicate_cluster(spark):
    text = generate_text(1, 100)
    edge_cases = edge_case_rows()
    docs = documents(
        spark,
        [
            (3, text, "en", "a"),
            (2, text.upper().replace("É", "é"), "de", "b"),
            (4, f"{text} more"),
            *edge_cases,
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "source"),
        [(2, "b"), *((row[0], row[3]) for row in set(edge_cases))],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "")]])
def test_handles_empty_input_and_empty_texts(spark, rows):
    assert_same_rows(actual_components(spark, rows), reference_components(rows))
