"""Column expressions for text and word arrays."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: Column | str) -> Column:
    """Split text on ASCII whitespace (code points 9 to 13 and 32). Null text yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(r"\S+"), 0)


def bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it inside an array lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]
