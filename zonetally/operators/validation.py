"""Reusable data quality checks for key uniqueness, referential integrity and missing values.

Each check returns the failing rows with ``n_rows``, the number of input rows that each one represents.
Invalid keys are computed from the key columns alone and materialized. This gives Spark accurate size
statistics, so it can fetch the matching rows without shuffling the much larger set of valid rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.operators.joins import salted_join
from zonetally.runtime import materialize


def filter_rows(df: DataFrame, condition: str) -> DataFrame:
    """Return the rows that match a SQL condition."""
    return df.filter(condition).selectExpr("*", "1L AS n_rows")


def find_orphans(df: DataFrame, key: str, *parent_dfs: DataFrame) -> DataFrame:
    """Return the rows whose key is null or missing from every parent table."""
    parent_keys = reduce(
        DataFrame.union, [parent_df.select(key) for parent_df in parent_dfs]
    ).distinct()
    orphan_keys = materialize(
        df.select(key).distinct().join(parent_keys, key, "left_anti")
    )
    return salted_join(df, orphan_keys, [key], "left_semi", null_safe=True).selectExpr(
        "*", "1L AS n_rows"
    )


def find_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one example row per duplicated key, with ``n_rows`` counting the rows beyond the first."""
    duplicates = _rows_with_duplicate_keys(df, keys).selectExpr(
        *keys, "struct(*) AS example"
    )
    per_key = duplicates.groupBy(*keys).agg(
        F.expr("max(example) AS example"), F.expr("count(*) - 1 AS n_rows")
    )
    return per_key.select("example.*", "n_rows")


def find_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every distinct row for keys whose rows differ in any column."""
    variants = (
        _rows_with_duplicate_keys(df, keys)
        .groupBy(*df.columns)
        .agg(F.expr("count(*) AS n_rows"))
    )
    return _rows_with_duplicate_keys(materialize(variants), keys)


def union_failures(failures: Mapping[str, DataFrame]) -> DataFrame:
    """Union the failing rows of the named checks, serializing each row to a JSON ``record``."""
    failure_dfs = (
        df.selectExpr(
            f"'{check_name}' AS check_name",
            "to_json(struct(* EXCEPT (n_rows))) AS record",
            "n_rows",
        )
        for check_name, df in failures.items()
    )
    return reduce(DataFrame.union, failure_dfs)


def _rows_with_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    duplicate_keys = materialize(
        df.groupBy(*keys).count().filter("count > 1").drop("count")
    )
    return salted_join(df, duplicate_keys, keys, "left_semi")
