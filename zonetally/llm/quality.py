"""Quality filters that compare a document's character and common-word distributions with its language's baseline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonetally.llm.documents import KEY, select_with_key, scratch_for
from zonetally.llm.expressions import bound, null_to_empty, split_on_whitespace
from zonetally.operators.joins import salted_join
from zonetally.runtime import materialize

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = "[#*$%&|<>]"
# The histogram has three more bins: whitespace, lowercase and caseless letters, and everything else.
_CHAR_CLASS_PATTERNS = (r"\p{Lu}", r"\p{N}", r"[.,;:'\x22()-]", "[!?]", _SYMBOLS)
_PLAIN_CHARS_PATTERN = r"[\p{Ll}\s\p{Lo}\p{M}]+"
_REPEAT_WINDOW = 8


@dataclass(frozen=True)
class DivergenceThreshold:
    """The maximum Jensen-Shannon distance (0 to 1) allowed between a histogram and its language's baseline.

    Histograms with fewer than ``min_count`` observations are not checked. Small samples diverge more due to
    sampling noise, so ``slack / count`` is added to the square of ``max_distance``.
    """

    max_distance: float
    min_count: int
    slack: float

    def exceeded(self, distance: Column, count: Column) -> Column:
        threshold = F.sqrt(
            self.max_distance**2 + F.try_divide(F.lit(self.slack), count)
        )
        return F.coalesce(
            (count >= self.min_count) & (distance > threshold), F.lit(False)
        )


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. Common words are a language's most frequent short words (articles, prepositions etc.)."""

    min_words: int = 20
    max_repeat_percent: int = 30
    n_common_words: int = 24
    max_common_word_length: int = 5
    characters: DivergenceThreshold = DivergenceThreshold(
        max_distance=0.2, min_count=200, slack=12.0
    )
    words: DivergenceThreshold = DivergenceThreshold(
        max_distance=0.3, min_count=30, slack=3.0
    )


def assess_quality(
    docs: DataFrame,
    reference_docs: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics over each full text and compare them with the baseline for its ``lang``.

    Baselines come from ``reference_docs``, which defaults to ``docs``. Words are split on ASCII whitespace.
    Returns one row per input row, with ``doc_id``, ``digest`` and:

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points and ``#*$%&|<>`` characters;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by an 8-gram that occurs more than once;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``character_distance``: the distance between the text's character class distribution and the baseline;
    - ``word_distance``: the same for words, with one bin per common word and one for all other words;
    - ``kept``: true if ``base_failed`` is false and neither distance exceeds its threshold.

    A baseline is the mean distribution of the language's texts that pass these rules. A null ``lang`` is treated
    as its own language. If there is no baseline or the histogram is empty, the distance is null and does not reject
    the row. Null text is treated as empty and fails. Duplicate rows are each counted and get the same result.
    Word frequency ties are broken by ascending code point. Empty input gives empty output. Other columns are ignored.
    """
    with scratch_for(docs) as scratch:
        common_words_df = scratch.materialize(
            _find_common_words(
                docs if reference_docs is None else reference_docs, rules
            )
        )
        profiles_df = scratch.materialize(_build_profiles(docs, common_words_df, rules))
        ref_profiles_df = (
            profiles_df
            if reference_docs is None
            else scratch.materialize(
                _build_profiles(reference_docs, common_words_df, rules)
            )
        )
        # Low-quality texts bias the initial baseline, so recompute it from the texts that pass against it.
        initial_baseline_df = scratch.materialize(
            _baseline_distributions(ref_profiles_df.filter("NOT base_failed"), rules)
        )
        baseline_df = scratch.materialize(
            _baseline_distributions(
                _apply_quality_rules(
                    ref_profiles_df, initial_baseline_df, rules
                ).filter("kept"),
                rules,
            )
        )
        result_cols = ("base_failed", "kept", "character_distance", "word_distance")
        return materialize(
            _apply_quality_rules(profiles_df, baseline_df, rules).select(
                *KEY, *BASE_METRICS, *result_cols
            )
        )


def jensen_shannon_distance(counts: Column, total: Column, baseline: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence between ``counts / total`` and ``baseline``."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(
        counts,
        baseline,
        lambda count, q: kl_term(count / total, q) + kl_term(q, count / total),
    )
    divergence = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term) / 2
    return F.when(total > 0, F.sqrt(F.abs(divergence)))


def _baseline_distributions(profiles_df: DataFrame, rules: QualityRules) -> DataFrame:
    def mean_distribution(histogram_col: str, total_col: str, n_bins: int) -> Column:
        return F.array(
            *(
                F.expr(f"avg(try_divide({histogram_col}[{i}], {total_col}))")
                for i in range(n_bins)
            )
        )

    return profiles_df.groupBy("lang").agg(
        mean_distribution("characters", "n_chars", len(_CHAR_CLASS_PATTERNS) + 3).alias(
            "usual_characters"
        ),
        mean_distribution("words", "n_words", rules.n_common_words + 1).alias(
            "usual_words"
        ),
    )


def _apply_quality_rules(
    profiles_df: DataFrame, baseline_df: DataFrame, rules: QualityRules
) -> DataFrame:
    distances_df = salted_join(
        profiles_df, baseline_df, ["lang"], "left", null_safe=True
    ).withColumns(
        {
            "character_distance": jensen_shannon_distance(
                F.col("characters"), F.col("n_chars"), F.col("usual_characters")
            ),
            "word_distance": jensen_shannon_distance(
                F.col("words"), F.col("n_words"), F.col("usual_words")
            ),
        }
    )
    is_char_outlier = rules.characters.exceeded(
        F.col("character_distance"), F.col("n_chars")
    )
    is_word_outlier = rules.words.exceeded(F.col("word_distance"), F.col("n_words"))
    return distances_df.withColumn(
        "kept", ~(F.col("base_failed") | is_char_outlier | is_word_outlier)
    )


def _find_common_words(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each language's ``common`` words in descending order of frequency."""
    words_df = docs.select("lang", F.explode(split_on_whitespace("text")).alias("word"))
    counts_df = (
        words_df.filter(F.length("word") <= rules.max_common_word_length)
        .groupBy("lang", "word")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    # Spark applies the rank limit in every partition first, so no task gets a language's whole vocabulary.
    top_words_df = counts_df.withColumn("rank", rank).filter(
        F.col("rank") <= rules.n_common_words
    )
    return top_words_df.groupBy("lang").agg(
        F.expr("sort_array(collect_list(struct(rank, word))).word AS common")
    )


def _build_profiles(
    docs: DataFrame, common_words_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute the base metrics and the character and word histograms for each text."""
    texts_df = salted_join(
        select_with_key(docs, "lang", null_to_empty("text").alias("text")),
        common_words_df,
        ["lang"],
        "left",
        null_safe=True,
    )
    tokenized_df = texts_df.withColumns(
        {
            "words": split_on_whitespace("text"),
            "marked": F.regexp_replace("text", _PLAIN_CHARS_PATTERN, ""),
        }
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    counts = {
        "n_chars": F.length("text"),
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_marked": F.length("marked"),
        "n_dup_lines": bound(
            lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        **{
            f"class_{i}": _count_characters("marked", pattern)
            for i, pattern in enumerate(_CHAR_CLASS_PATTERNS)
        },
    }
    metrics_df = tokenized_df.select(
        *KEY,
        "lang",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        _word_histogram(F.col("words"), F.col("common"), rules.n_common_words).alias(
            "words"
        ),
    )
    class_cols = [f"class_{i}" for i in range(len(_CHAR_CLASS_PATTERNS))]
    bins = [
        "n_chars - word_chars",
        "word_chars - n_marked",
        *class_cols,
        " - ".join(["n_marked", *class_cols]),
    ]
    return metrics_df.selectExpr(
        "*",
        f"{class_cols[_CHAR_CLASS_PATTERNS.index(_SYMBOLS)]} AS n_symbols",
        f"array({', '.join(bins)}) AS characters",
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed",
    ).drop("n_marked", *class_cols)


def _count_characters(text_col: str, pattern: str) -> Column:
    return F.length(text_col) - F.length(F.regexp_replace(text_col, f"{pattern}+", ""))


def _word_histogram(words: Column, common_words: Column, n_bins: int) -> Column:
    """Count the occurrences of each common word, with a final bin for all other words."""

    def build_histogram(ranks: Column) -> Column:
        bins = F.sequence(F.lit(1).cast("bigint"), F.lit(n_bins))
        counts = F.transform(
            bins, lambda rank: F.size(ranks) - F.size(F.array_remove(ranks, rank))
        )
        return F.array_append(counts, F.size(words) - F.size(ranks))

    return bound(
        F.array_remove(
            F.transform(words, lambda word: F.array_position(common_words, word)), 0
        ),
        build_histogram,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated 8-grams, compared by 64-bit hashes built by doubling the n-gram size three times."""

    def double_ngrams(ngrams: Column, n: int) -> Column:
        def hash_pairs(ngrams: Column) -> Column:
            n_pairs = F.greatest(F.size(ngrams) - n, F.lit(0))
            return F.zip_with(
                F.slice(ngrams, 1, n_pairs),
                F.slice(ngrams, 1 + n, n_pairs),
                lambda a, b: F.xxhash64(a, b),
            )

        return bound(ngrams, hash_pairs)

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, increment: acc + increment)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_repeats,
            bound(bound(F.sort_array(ngrams), find_repeat_starts), count_covered_words),
        ).otherwise(0)

    return bound(
        double_ngrams(double_ngrams(double_ngrams(words, 1), 2), 4), count_from_hashes
    )
