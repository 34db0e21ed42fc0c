import math

from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support.rows import assert_same_rows
from zonetally.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncation_totals,
)


def test_histogram_truncation_totals_and_quantiles_match_reference(
    spark, tokenizer_file, plain_ids
):
    rows = [
        (number, generate_text(number, number * number % 70)) for number in range(190)
    ] + edge_case_rows()
    lengths = sorted(len(plain_ids(row[1])) for row in rows)

    histogram = length_histogram(documents(spark, rows), tokenizer_file)

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    def build_expected_row(n):
        tail_lengths = [length for length in lengths if length >= n]
        return (
            n,
            lengths.count(n),
            len(tail_lengths),
            sum(tail_lengths),
            sum(length <= n for length in lengths) / len(lengths),
            count_retained_tokens(n),
        )

    assert_same_rows(histogram, map(build_expected_row, set(lengths)))
    limits = [0, 1, 17, 100, 2_048, lengths[-1], 10**10]
    expected_totals = [
        (
            limit,
            count_retained_tokens(limit),
            sum(lengths) - count_retained_tokens(limit),
            sum(length > limit for length in lengths),
        )
        for limit in limits
    ]
    assert_same_rows(truncation_totals(histogram, limits), expected_totals)
    probabilities = [0.0, 0.25, 0.5, 0.999, 1.0]
    expected_quantiles = [
        (p, lengths[max(math.ceil(p * len(lengths)) - 1, 0)]) for p in probabilities
    ]
    assert_same_rows(length_quantiles(histogram, probabilities), expected_quantiles)


def test_empty_input(spark, tokenizer_file):
    histogram = length_histogram(documents(spark, []), tokenizer_file)
    assert histogram.collect() == []
    assert_same_rows(truncation_totals(histogram, [8]), [(8, 0, 0, 0)])
    assert_same_rows(length_quantiles(histogram, [0.5]), [(0.5, None)])
