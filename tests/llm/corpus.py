"""Small synthetic corpora for the tests. All texts are generated from random syllables."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import table

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "digest",
        "size",
        "shard",
        "slot",
        "path",
        "epoch",
        "domain",
        "n_tokens",
        "score",
        "words",
        "common",
    ),
    *(
        "n_words",
        "shingle",
        "block",
        "component",
        "kept",
        "start",
        "count",
        "host",
        "verdict",
        "_range",
        "_salt",
    ),
)

_SYLLABLES = ("ba", "de", "ki", "lo", "mu", "ne", "ra", "si", "to", "vé")
_COMMON_WORDS = ("the", "of", "and", "to", "in", "a", "is", "it")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, n_words: int, common_words: Sequence[str] = _COMMON_WORDS
) -> str:
    rng = random.Random(seed)
    words = (
        (
            rng.choice(common_words)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        )
        for _ in range(n_words)
    )
    return " ".join(words)


def edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and a duplicate id and row."""
    duplicate_row = (first_id + 5, generate_text(first_id, 40), "en", "a")
    return [
        (first_id, None, "en", "a"),
        (first_id + 1, "", "en", "a"),
        (first_id + 2, " \t\r\n\x0b\x0c", None, "a"),
        (first_id + 3, generate_text(first_id + 3, 60_000), "en", None),
        (first_id + 4, " Éa\u00a0İb \x1c K\u212a 😀 x\x00y\u2028z\n", None, None),
        duplicate_row,
        duplicate_row,
        (first_id + 5, generate_text(first_id + 6, 30), "en", "a"),
        (None, generate_text(first_id + 7, 25), "en", "a"),
        (None, None, None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``rows`` and add every column in ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        table(spark, SCHEMA, rows).repartition(n_partitions)
    )


def make_skewed_documents(spark: SparkSession, n_rows: int = 60_000) -> DataFrame:
    """Build skewed documents: even rows share a null id and one text; odd rows use their index as id and text."""
    return spark.range(n_rows).selectExpr(
        "if(id % 2 = 0, NULL, id) AS doc_id",
        "if(id % 2 = 0, 'same', string(id)) AS text",
        "map('no', id) AS tags",
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
