import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_rows,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, table
from zonetally.llm.decontamination import (
    ContaminationRule,
    benchmark_overlap,
    drop_contaminated,
)
from zonetally.runtime import ScratchSpace, materialize

ITEMS_SCHEMA = "item_id bigint, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_overlap(rows, items, window_words=13):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        item_words = words(text)
        for start in range(
            max(len(item_words) - window_words + 1, 1) if item_words else 0
        ):
            ngram_index[tuple(item_words[start : start + window_words])].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text, *_ in rows:
        doc_words, hits, matched_ids = words(text), set(), set()
        for start, length in (
            (start, length)
            for length in lengths
            for start in range(len(doc_words) - length + 1)
        ):
            if item_ids := ngram_index.get(tuple(doc_words[start : start + length])):
                hits.update(range(start, start + length))
                matched_ids |= item_ids - {None}
        yield doc_id, len(doc_words), len(hits), frozenset(hits), tuple(
            sorted(matched_ids)
        ), bool(hits) and 20 * len(hits) >= len(doc_words)


def actual_overlap(spark, rows, items, rule=ContaminationRule()):
    for row in benchmark_overlap(
        documents(spark, rows),
        with_conflicting_columns(table(spark, ITEMS_SCHEMA, items)),
        rule,
    ).collect():
        assert all(
            span.stop < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )
        hits = frozenset(
            position for span in row.spans for position in range(span.start, span.stop)
        )
        yield row.doc_id, row.n_words, row.n_hit, hits, tuple(
            row.item_ids
        ), row.contaminated


@pytest.mark.parametrize(
    "rule",
    [
        ContaminationRule(),
        ContaminationRule(max_filter_bytes=120),
        ContaminationRule(window_words=2),
    ],
)
def test_overlap_matches_brute_force_search(spark, rule):
    rng = random.Random(1)
    items = [(i, generate_text(500 + i, 8 + 3 * i)) for i in range(12)]
    items += [
        (20, "Zebra"),
        (21, "quick, fox"),
        (22, "éa\u00a0İb"),
        (23, "go " * 20),
        (24, None),
        (25, "?!"),
    ]
    items += [items[5], (30, items[6][1]), (None, "orphan item")]
    rows = [
        (300, "ZEBRA"),
        (301, "a quick_fox, an orphan-item"),
        (302, "go " * 12),
        (303, "go\n" * 40),
        *edge_case_rows(),
    ]
    for i in range(150):
        excerpt = rng.choice(items[:12])[1].split()[rng.choice([0, 0, 3]) :][
            : rng.choice([12, 13, 14, 50])
        ]
        parts = [
            generate_text(i, rng.choice([0, 30, 250])),
            rng.choice([" ", ",\n", "\0"]).join(excerpt),
            generate_text(-i, i % 3),
        ]
        rows.append((i, " ".join(parts * rng.choice([1, 1, 2]))))

    assert_same_rows(
        actual_overlap(spark, rows, items, rule),
        reference_overlap(rows, items, rule.window_words),
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark, no_broadcasts):
    item = " ".join(f"word{i}" for i in range(13))
    rows = [
        (1, f"{item} {generate_text(1, 247)}"),
        (1, f"{item} {generate_text(1, 248)}"),
        (None, item),
        (None, "clean"),
        (2, None),
    ]
    docs = documents(spark, rows)
    clean_docs = drop_contaminated(docs, table(spark, ITEMS_SCHEMA, [(1, item)]))
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs.select("doc_id", "text"), [rows[1], *rows[3:]])


def test_shared_ngram_reports_all_matching_items(spark, no_broadcasts):
    template = " ".join(f"word{i}" for i in range(13))
    items = [(i, f"{template} answer{i}") for i in range(30_000)]
    rows = [
        (1, f"{generate_text(1, 20)} {template} answer7"),
        (2, template.removesuffix(" word12")),
        (3, generate_text(3, 40)),
    ]
    assert_same_rows(actual_overlap(spark, rows, items), reference_overlap(rows, items))


def test_scans_and_broadcasts_do_not_grow_with_benchmark_size(
    spark, no_broadcasts, monkeypatch
):
    calls = []
    original_materialize = ScratchSpace.materialize

    def materialize_spy(scratch, df):
        materialized = original_materialize(scratch, df)
        calls.append(
            (
                get_executed_plan(df),
                len(materialized.first().bitmap) if df.columns == ["bitmap"] else 0,
            )
        )
        return materialized

    monkeypatch.setattr(ScratchSpace, "materialize", materialize_spy)
    docs = materialize(documents(spark, [(i, generate_text(i, 60)) for i in range(20)]))
    items = table(
        spark, ITEMS_SCHEMA, [(i, generate_text(i, 30)) for i in range(10, 3_000)]
    )
    assert (
        drop_contaminated(
            docs, items, ContaminationRule(max_filter_bytes=4_096)
        ).count()
        == 10
    )
    plans, bitmap_lengths = zip(*calls)
    assert (
        len(
            re.findall(
                "ReadSchema: struct<(?:doc_id:bigint,)?text:string>", "".join(plans)
            )
        )
        == 2
    )
    assert "Broadcast" not in "".join(plans) and max(bitmap_lengths) == 4_096 / 8


@pytest.mark.parametrize("rows, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    assert_same_rows(actual_overlap(spark, rows, items), reference_overlap(rows, items))
