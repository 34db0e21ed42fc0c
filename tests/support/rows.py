"""Helpers for building and comparing small test DataFrames."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Convert tuples to an Arrow table, padding short tuples with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def to_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    expected_by_key = defaultdict(list)
    for row in to_tuples(expected):
        expected_by_key[_exact_match_key(row)].append(row)
    unexpected = []
    for row in to_tuples(actual):
        candidates = expected_by_key[_exact_match_key(row)]
        matched_row = next(
            (candidate for candidate in candidates if _floats_close(row, candidate)),
            None,
        )
        if matched_row is None:
            unexpected.append(row)
        else:
            candidates.remove(matched_row)
    missing = [row for candidates in expected_by_key.values() for row in candidates]
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:3]}\n"
            f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
        )


def _exact_match_key(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def _floats_close(row: tuple, other: tuple) -> bool:
    pairs = zip(row, other, strict=True)
    return all(
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        for a, b in pairs
        if isinstance(a, float)
    )
