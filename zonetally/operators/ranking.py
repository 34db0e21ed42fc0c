"""Assign global row numbers to a report without shuffling it into a single partition."""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame

from zonetally.runtime import materialize

# monotonically_increasing_id() stores the row position in this many low bits and the partition ID above them.
_POSITION_BITS = 33


def with_report_order(df: DataFrame, *order_by: Column) -> DataFrame:
    """Add ``report_order``, a consecutive row number starting at 1. ``order_by`` must not produce ties.

    Rows are range-partitioned, sorted and numbered within each partition. Only the per-partition
    row counts are collected to the driver, to compute each partition's offset.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr("*", "monotonically_increasing_id() AS _place")
    )
    partition_id = f"int(shiftright(_place, {_POSITION_BITS}))"
    row_counts = dict(
        sorted_df.selectExpr(f"{partition_id} AS range_no")
        .groupBy("range_no")
        .count()
        .collect()
    )
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
            initial=1,
        )
    )
    offset = f"from_json('{json.dumps(offsets)}', 'array<bigint>')[{partition_id}]"
    return sorted_df.selectExpr(
        *df.columns, f"{offset} + (_place & {2**_POSITION_BITS - 1}) AS report_order"
    )
