"""Equi-join helpers for nullable and skewed join keys."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.runtime import fits_broadcast

HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 4_096
_SAMPLE_FRACTION = 0.005
_ROWS_PER_SALT = 2_000


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join on identically named keys and an optional SQL condition, keeping the left side's key columns.

    With ``null_safe``, null keys match each other.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        f"{key} {'<=>' if null_safe else '='} {alias}"
        for key, alias in right_aliases.items()
    ]
    if where:
        conditions.append(f"({where})")
    joined = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*right_aliases.values())


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Sample for keys with too many rows for one task and return their estimated row counts by key hash.

    The result only affects partitioning, never which rows are returned. Any key dropped by the
    ``MAX_HOT_KEYS`` limit accounts for less than ``1 / MAX_HOT_KEYS`` of the table.
    """
    sample = rows.selectExpr(f"{_key_hash(keys)} AS key").sample(
        _SAMPLE_FRACTION, seed=0
    )
    counts = (
        sample.groupBy("key")
        .count()
        .filter(f"count >= {HOT_KEY_ROWS * _SAMPLE_FRACTION}")
    )
    return {
        key: count / _SAMPLE_FRACTION
        for key, count in counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    }


def has_hot_key(keys: Sequence[str], hot: Mapping[int, float]) -> Column:
    """Return a boolean column that is true if the row's key is one of the ``hot_keys``."""
    return F.expr(_key_hash(keys)).isin(list(hot)) if hot else F.lit(False)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: str | None = None,
    null_safe: bool = False,
    hot: Mapping[int, float] | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Run ``join_on`` with salting to handle a skewed left side. Supports inner and all left join types.

    A hot key's left rows are spread across tasks in proportion to their count, and its right rows are
    replicated to each. Falls back to a plain join if there are no hot keys or ``right`` is small enough
    to broadcast. Detecting hot keys scans ``left`` once, so pass ``hot`` (from ``hot_keys``) if ``left``
    is expensive to compute. Join keys must have the same types on both sides. ``n_tasks`` overrides
    the number of partitions used for the join.
    """
    if hot is None and not fits_broadcast(right):
        hot = hot_keys(left, keys)

    def join_sides(*sides: DataFrame, on: Sequence[str]) -> DataFrame:
        partitioned = (
            side.repartition(n_tasks, *on) if n_tasks else side for side in sides
        )
        return join_on(*partitioned, on, how, where=where, null_safe=null_safe)

    if not hot:
        return join_sides(left, right, on=keys)
    n_salts = salt_count(
        keys, hot, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # Salting by row position spreads even duplicate rows. The local sort keeps salts deterministic on task retry.
    sorted_left = (
        left.selectExpr("*", f"{_row_hash(left)} AS _order")
        .sortWithinPartitions("_order")
        .drop("_order")
    )
    salted_left = sorted_left.selectExpr(
        "*", f"pmod(hash(monotonically_increasing_id()), {n_salts}) AS _salt"
    )
    replicated_right = right.selectExpr(
        "*", f"explode(sequence(0, {n_salts} - 1)) AS _salt"
    )
    return join_sides(salted_left, replicated_right, on=[*keys, "_salt"]).drop("_salt")


def salt_count(keys: Sequence[str], hot: Mapping[int, float], n_partitions: int) -> str:
    """Build the SQL for a key's salt count. Rounding up to powers of four limits it to a few set lookups."""
    tiers = defaultdict(list)
    for key, n_rows in hot.items():
        # Salts are hash-partitioned, so an even distribution needs several salts per partition.
        target_salts = min(n_rows / _ROWS_PER_SALT, 4 * n_partitions)
        tiers[4 ** max(math.ceil(math.log(target_salts, 4)), 1)].append(f"{key}L")
    cases = (
        f"WHEN {_key_hash(keys)} IN ({', '.join(tier)}) THEN {n_salts}"
        for n_salts, tier in tiers.items()
    )
    return f"CASE {' '.join(cases)} ELSE 1 END" if hot else "1"


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _row_hash(rows: DataFrame) -> str:
    """Build the SQL for a row hash. Adds null flags (Spark skips nulls) and casts unhashable maps and variants to string."""

    def to_hashable(column: str, sql_type: str) -> str:
        return (
            f"string(`{column}`)"
            if "map<" in sql_type or "variant" in sql_type
            else f"`{column}`"
        )

    return _key_hash(
        [
            f"{to_hashable(column, sql_type)}, `{column}` IS NULL"
            for column, sql_type in rows.dtypes
        ]
    )
