"""Sums and ratios with the null handling and rounding that published allocations rely on.

Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_propagating_sum(value: str) -> Column:
    """Return the sum, or null if any value is null, so missing data stays visible."""
    return F.expr(f"CASE WHEN count({value}) = count(*) THEN sum({value}) END")


def null_safe_sum(value: str) -> Column:
    """Return the sum, treating nulls as 0."""
    return F.expr(f"coalesce(sum({value}), 0)")


def ratio_sum(ratio: str) -> Column:
    """Sum three-decimal ratios as integer thousandths, so the result is order-independent. Propagates nulls."""
    return null_propagating_sum(f"bigint(rint({ratio} * 1000))") / 1000


def rounded_share(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` rounded half to even to three decimals, or null if ``denominator`` is 0.

    Both inputs are integers and rounding uses integer arithmetic: a tie such as 1/80 has no exact
    binary representation, so floating-point error would otherwise decide the rounding direction.
    """
    dividend = f"(2000 * ({numerator}) + ({denominator}))"
    divisor = f"(2 * ({denominator}))"
    half_up = f"({dividend} div {divisor})"
    tie_correction = f"int({dividend} % {divisor} = 0 AND {half_up} % 2 = 1)"
    return F.expr(
        f"CASE WHEN ({denominator}) > 0 THEN ({half_up} - {tie_correction}) / 1000 END"
    )


def binary_ratio(condition: str) -> Column:
    """Cast a condition to a ratio: 1 if true, 0 if false and null if null."""
    return F.expr(f"double({condition})")
