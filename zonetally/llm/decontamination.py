"""Detect benchmark passages in documents with a prefix-filtered set join.

A window of a benchmark item is a set of word shingles, each at its own offset. A document that contains the
window contains all of them, so the join needs only a single shingle as its prefix: the rarest in the corpus.
That shingle's offset determines the candidate start position. If the window fits within the document from
there, the candidate is verified by an exact word comparison.

The full set of corpus shingles is never shuffled. During the scan, a size-bounded Bloom filter drops nearly all
shingles absent from the benchmark, and only the few remaining ones enter a regular join.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonetally.llm.documents import KEY, join_by_key, select_with_key, without
from zonetally.llm.expressions import null_to_empty
from zonetally.operators.joins import HOT_KEY_ROWS, MAX_HOT_KEYS, join_on, salted_join
from zonetally.runtime import ScratchSpace, materialize

_SHINGLE_WORDS = 3
_MIN_FILTER_WORDS = 1 << 15
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


@dataclass(frozen=True)
class ContaminationRule:
    """Flags a document if it has matching windows of ``window_words`` that cover at least ``percent`` of its words.

    Only a Bloom filter of at most ``max_filter_bytes`` is sent to every task. If the benchmark has more shingles
    than the filter has bytes, more false positives reach the join, but the result is unchanged.
    """

    window_words: int = 13
    percent: int = 5
    max_filter_bytes: int = 16 << 20

    def holds(self) -> Column:
        return F.expr(f"n_hit > 0 AND 100 * n_hit >= {self.percent} * n_words")


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` per row.

    ``benchmark`` has ``item_id`` and ``text`` columns. Texts are split on non-alphanumeric ASCII characters, with
    ASCII letters lowercased. Each item yields sliding windows of ``window_words``; a shorter item is one window.
    ``spans`` are the word ranges ``[start, stop)`` of a document covered by matching windows, and ``n_hit`` is
    their total length. ``item_ids`` lists the items with a matching window in ascending order.

    Null and empty texts have no words: such a document is clean and such an item matches nothing. An item with
    a null ID counts toward ``n_hit`` but is not listed. Duplicate items count once, and duplicate documents each
    get an output row. Texts are never truncated, and ties for the rarest shingle do not affect the result.
    Empty ``docs`` produce no rows, and an empty benchmark leaves all documents clean. Other columns are ignored.
    """
    word_counts = select_with_key(
        docs, F.size(_tokenize()).cast("bigint").alias("n_words")
    )
    joined = join_by_key(
        word_counts, _find_matches(docs, benchmark, rule).drop("n_words"), "left"
    )
    filled = joined.selectExpr(
        *KEY,
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )
    return filled.withColumn("contaminated", rule.holds())


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` flags as contaminated, preserving the input columns."""
    return without(
        docs,
        materialize(
            _find_matches(docs, benchmark, rule).filter(rule.holds()).select(*KEY)
        ),
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each document that contains a benchmark window."""
    with ScratchSpace(docs.sparkSession) as scratch:
        item_windows = scratch.materialize(_item_windows(benchmark, rule.window_words))
        distinct_windows = item_windows.select("passage", "width").distinct()
        windows = scratch.materialize(
            distinct_windows.withColumn("window_no", F.monotonically_increasing_id())
        )
        widths = sorted(
            row.width for row in windows.select("width").distinct().collect()
        ) or [_SHINGLE_WORDS]
        tokenized = select_with_key(docs, _tokenize().alias("words"))
        corpus_shingles = _explode_shingles(
            tokenized.withColumn("width", F.explode(F.lit(widths)))
        )
        window_shingles = _explode_shingles(
            windows.withColumn("words", F.split("passage", " "))
        ).selectExpr("window_no", "shingle", "place AS offset", "size(words) AS length")

        def prefilter_corpus(targets: DataFrame) -> DataFrame:
            return corpus_shingles.filter(
                _build_bloom_predicate(
                    targets.select("shingle"), rule.max_filter_bytes, scratch
                )
            )

        counts = prefilter_corpus(window_shingles).groupBy("shingle").count()
        rarest = F.expr(
            "min(struct(coalesce(count, 0) AS count, shingle, offset, length)) AS rarest"
        )
        prefixes = (
            salted_join(window_shingles, counts, ["shingle"], "left")
            .groupBy("window_no")
            .agg(rarest)
        )
        probes = scratch.materialize(
            prefixes.select("rarest.*").filter("count > 0").drop("count").distinct()
        )

        bloom_hits = prefilter_corpus(probes).selectExpr(
            *KEY,
            "bigint(size(words)) AS n_words",
            "shingle",
            "place",
            f"greatest(place - {rule.window_words - 1}, 0) AS first",
            f"slice(words, first + 1, {2 * rule.window_words - 1}) AS around",
        )
        probe_matches = salted_join(
            scratch.materialize(bloom_hits), probes, ["shingle"]
        )
        aligned = probe_matches.withColumn("start", F.expr("place - offset"))
        candidates = scratch.materialize(
            aligned.filter("start BETWEEN 0 AND n_words - length").selectExpr(
                *KEY,
                "n_words",
                "start",
                "start + length AS stop",
                "concat_ws(' ', slice(around, start - first + 1, length)) AS passage",
            )
        )
        matches = scratch.materialize(_join_exact_windows(candidates, windows))
        item_lookup = scratch.materialize(
            _join_exact_windows(item_windows.select("passage", "item_id"), windows)
        )
        return materialize(
            join_on(
                _merge_spans(matches),
                _collect_matched_items(matches, item_lookup),
                KEY,
                "left",
                null_safe=True,
            )
        )


def _tokenize() -> Column:
    from_chars = string.ascii_uppercase + _SEPARATORS
    to_chars = string.ascii_lowercase + " " * len(_SEPARATORS)
    return F.array_remove(
        F.split(F.translate(null_to_empty("text"), from_chars, to_chars), " "), ""
    )


def _item_windows(benchmark: DataFrame, n_words: int) -> DataFrame:
    """Return one row per ``item_id`` and distinct window, with its ``passage`` text and shingle ``width``."""
    items = benchmark.select("item_id", _tokenize().alias("words")).filter(
        "size(words) > 0"
    )
    starts = items.selectExpr(
        "*", f"explode(sequence(1, greatest(size(words) - {n_words - 1}, 1))) AS start"
    )
    return starts.selectExpr(
        "item_id",
        f"concat_ws(' ', slice(words, start, {n_words})) AS passage",
        f"least(size(words), {min(n_words, _SHINGLE_WORDS)}) AS width",
    ).distinct()


def _join_exact_windows(df: DataFrame, windows: DataFrame) -> DataFrame:
    """Keep the rows whose ``passage`` exactly matches a window, replacing that column with ``window_no``."""
    return salted_join(df, windows.select("passage", "window_no"), ["passage"]).drop(
        "passage"
    )


def _explode_shingles(tokenized: DataFrame) -> DataFrame:
    """Return one row per position (``place``) in ``words``, with the hash of the ``width`` words starting there."""
    positions = tokenized.selectExpr(
        "*",
        "explode(if(size(words) >= width, sequence(0, size(words) - width), NULL)) AS place",
    )
    word_exprs = ", ".join(
        f"if(width > {offset}, words[place + {offset}], NULL)"
        for offset in range(_SHINGLE_WORDS)
    )
    return positions.selectExpr("*", f"xxhash64({word_exprs}) AS shingle")


def _build_bloom_predicate(
    shingles: DataFrame, max_bytes: int, scratch: ScratchSpace
) -> Column:
    """Build a Bloom filter predicate on ``shingle``, with few false positives and no false negatives.

    Each shingle sets three bits of one 64-bit word.
    """
    n_words = max(min(max(shingles.count(), _MIN_FILTER_WORDS), max_bytes // 8), 1)
    word_index = F.expr(f"int(shiftrightunsigned(shingle, 18) % {n_words})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    zero_words = shingles.sparkSession.range(n_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    words = (
        zero_words.union(shingles.select(word_index, bitmask))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bitmap = scratch.materialize(
        words.selectExpr("sort_array(collect_list(struct(word, bits))).bits AS bitmap")
    )
    return F.bitwise_not(F.get(bitmap.scalar(), word_index)).bitwiseAND(bitmask) == 0


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent matches into spans."""
    window_spec = Window.partitionBy(*KEY).orderBy("start")
    longest_matches = matches.groupBy(*KEY, "n_words", "start").agg(
        F.max("stop").alias("stop")
    )
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = longest_matches.withColumn(
        "opens_span", F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
    )
    numbered = flagged.withColumn("span_no", F.count_if("opens_span").over(window_spec))
    spans = numbered.groupBy(*KEY, "n_words", "span_no").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return spans.groupBy(*KEY, "n_words").agg(
        F.expr("sum(stop - start) AS n_hit"),
        F.expr("sort_array(collect_list(struct(start, stop))) AS spans"),
    )


def _collect_matched_items(matches: DataFrame, item_lookup: DataFrame) -> DataFrame:
    """Collect the matched item IDs per document. Hot windows are detected by join fan-out: documents times items."""
    doc_windows = matches.select(*KEY, "window_no").distinct()
    doc_counts, item_counts = (
        df.groupBy("window_no").count() for df in (doc_windows, item_lookup)
    )
    window_counts = doc_counts.toDF("window_no", "n_docs").join(
        item_counts, "window_no"
    )
    fanout = window_counts.selectExpr(
        "xxhash64(window_no)", "double(n_docs) * count AS n_rows"
    )
    hot_windows = (
        fanout.filter(F.col("n_rows") >= HOT_KEY_ROWS)
        .orderBy(F.desc("n_rows"))
        .take(MAX_HOT_KEYS)
    )
    items = salted_join(doc_windows, item_lookup, ["window_no"], hot=dict(hot_windows))
    return items.groupBy(*KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
