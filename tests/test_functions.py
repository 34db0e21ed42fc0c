from fractions import Fraction

import pytest
from pyspark.errors import PySparkException

from tests.support.rows import assert_same_rows, table
from zonetally.functions.numbers import (
    binary_ratio,
    null_safe_sum,
    rounded_share,
    null_propagating_sum,
)
from zonetally.functions.text import (
    parse_count,
    parse_measure,
    decode_bytes,
    format_number_label,
)


def applied(spark, sql_type, expected, expression):
    """Assert that an expression over the ``value`` column maps each input to its expected result."""
    df = table(spark, f"value {sql_type}", [(value,) for value in expected])
    assert dict(df.selectExpr("value", expression).collect()) == expected


def test_rounded_share_rounds_exact_quotient_half_to_even(spark):
    pairs = spark.range(0, 401).selectExpr(
        "explode(sequence(0, id)) AS part", "id AS whole"
    )
    for part, whole, share in pairs.select(
        "*", rounded_share("part", "whole")
    ).collect():
        assert share == (float(round(Fraction(part, whole), 3)) if whole else None)


def test_sum_variants_propagate_or_ignore_nulls(spark):
    df = table(
        spark,
        "key string, value double",
        [("a", 1.0), ("a", 2.0), ("b", 1.0), ("b", None), ("c", None)],
    )
    sums = df.groupBy("key").agg(null_propagating_sum("value"), null_safe_sum("value"))
    assert_same_rows(sums, [("a", 3.0, 3.0), ("b", None, 1.0), ("c", None, 0.0)])


def test_binary_ratio_is_null_for_null_condition(spark):
    ratios = table(spark, "value int", [(1,), (2,), (None,)]).select(
        "value", binary_ratio("value = 1")
    )
    assert_same_rows(ratios, [(1, 1.0), (2, 0.0), (None, None)])


def test_formats_numbers_as_labels(spark):
    expected = {
        12.0: "12",
        12.5: "12.5",
        530330001001000.0: "530330001001000",
        1e300: "1.0E300",
        None: None,
    }
    applied(spark, "double", expected, format_number_label("value"))


def test_parse_measure_accepts_only_decimal_and_scientific_notation(spark):
    valid = {" 1.5 ": 1.5, "1.2e+02": 120.0, "-.5": -0.5, "7.": 7.0}
    invalid = [
        "",
        "NA",
        "*",
        "1,204",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1\n",
        None,
    ]
    applied(spark, "string", valid | dict.fromkeys(invalid), parse_measure("value"))


def test_parse_count_rejects_non_digits_and_overflow(spark):
    invalid = ["2147483648", "-1", "+1", "2.0", "two", "٣", "1\n"]
    applied(
        spark,
        "string",
        {"007": 7, "2147483647": 2**31 - 1} | dict.fromkeys(invalid),
        parse_count("value", "int"),
    )


def test_decode_bytes_matches_python_decoding(spark):
    cases = [
        (bytes(range(256)), "windows-1252"),
        ("Tårgav 🏠".encode(), "UTF-8"),
        (b"cut \xc3", "utf-8"),
    ]
    df = table(spark, "content binary, encoding string", cases).selectExpr(
        decode_bytes("content", "encoding")
    )
    assert_same_rows(
        df, [(content.decode(encoding, "replace"),) for content, encoding in cases]
    )


def test_decode_bytes_raises_on_unsupported_encoding(spark):
    df = table(
        spark, "content binary, encoding string", [("я".encode("koi8-r"), "koi8-r")]
    )
    with pytest.raises(PySparkException, match="Unsupported text encoding"):
        df.selectExpr(decode_bytes("content", "encoding")).collect()
