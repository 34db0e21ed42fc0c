"""Distributed prefix sums over a table or arbitrarily large groups, without moving a whole group to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from zonetally.operators.joins import join_on

_SAMPLES_PER_RANGE = 60


class PrefixSums:
    """Exclusive prefix sums, ordered by ``order`` and grouped by ``within``.

    Rows are split into range partitions of similar size, so a large group spans many partitions. Each
    partition computes local sums and adds the totals of the preceding partitions as an offset. Only one
    boundary and one total per partition are collected or broadcast. A row's partition depends only on its
    values, so task retries produce the same sums.

    ``totals`` maps each output column to the SQL expression to sum. Nulls sort first, and ties are ordered
    arbitrarily. ``narrow_df`` is scanned several times, so it should have few columns and be materialized.
    """

    def __init__(
        self,
        narrow_df: DataFrame,
        order: Sequence[str],
        totals: Mapping[str, str],
        within: Sequence[str] = (),
    ):
        self._outline = narrow_df
        self._order = order
        self._totals = totals
        self._within = within
        self._range, self._n_ranges = _assign_range_partitions(
            narrow_df, F.struct(*within, *order)
        )

    def attach(self, df: DataFrame | None = None) -> DataFrame:
        """Add the sums in one shuffle to ``narrow_df``, or to ``df``, which holds the same rows with extra columns."""
        ranged_df = (self._outline if df is None else df).withColumn(
            "_range", self._range
        )
        running_window = (
            Window.partitionBy("_range", *self._within)
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        local_sums_df = ranged_df.repartitionById(self._n_ranges, "_range").withColumns(
            {
                name: F.sum(F.expr(expr)).over(running_window) - F.expr(expr)
                for name, expr in self._totals.items()
            }
        )
        joined_df = join_on(
            local_sums_df,
            F.broadcast(self._carries()),
            ["_range", *self._within],
            "left",
            null_safe=True,
        )
        sums_df = joined_df.withColumns(
            {
                name: F.expr(f"{name} + coalesce(_carried_{name}, 0)")
                for name in self._totals
            }
        )
        return sums_df.drop("_range", *(f"_carried_{name}" for name in self._totals))

    def _carries(self) -> DataFrame:
        """Compute each partition's starting offsets. Only a partition's last group can continue into the next."""
        sums = [F.sum(F.expr(expr)).alias(name) for name, expr in self._totals.items()]
        group_totals_df = (
            self._outline.withColumn("_range", self._range)
            .groupBy("_range", *self._within)
            .agg(*sums)
        )
        last_group_df = group_totals_df.groupBy("_range").agg(
            F.max(F.struct(*self._within, *self._totals)).alias("last")
        )
        running_window = Window.partitionBy(*self._within).orderBy("_range")
        range_totals_df = last_group_df.select("_range", "last.*").repartition(1)
        return range_totals_df.select(
            *self._within,
            *(
                F.sum(name).over(running_window).alias(f"_carried_{name}")
                for name in self._totals
            ),
            F.lead("_range").over(Window.orderBy("_range")).alias("_range"),
        )


def _assign_range_partitions(df: DataFrame, key: Column) -> tuple[Column, int]:
    """Return a partition id expression (a binary search over sampled boundaries) and the partition count."""
    target_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys_df = df.select(key.alias("key"))
    sample_df = keys_df.sample(
        min(1.0, _SAMPLES_PER_RANGE * target_partitions / max(keys_df.count(), 1)),
        seed=0,
    )
    quantiles_expr = f"array_distinct(filter(keys, (key, i) -> i > 0 AND i % ceil(size(keys) / {target_partitions}) = 0))"
    boundaries_df = sample_df.selectExpr(
        "sort_array(collect_list(key)) AS keys"
    ).selectExpr(f"{quantiles_expr} AS keys")
    boundaries_json, n_boundaries = boundaries_df.select(
        F.to_json("keys"), F.size("keys")
    ).first()

    boundaries = F.from_json(
        F.lit(boundaries_json), ArrayType(keys_df.schema["key"].dataType)
    )
    steps = F.lit(
        [1 << bit for bit in reversed(range(max(n_boundaries.bit_length(), 1)))]
    )
    partition_id = F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: acc
        + F.when(key >= F.get(boundaries, acc + step - 1), step).otherwise(0),
    )
    return partition_id, n_boundaries + 1
