from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    documents,
    make_skewed_documents,
    edge_case_rows,
    get_executed_plan,
    generate_text,
)
from tests.support.rows import assert_same_rows
from zonetally.llm.sharding import assign_shards, write_shards

ROWS = [
    (number * 3, generate_text(number, 5 + number * 7 % 90), "en", "a")
    for number in range(600)
]


def assert_sharded_by_bytes(rows, n_shards, by_id=True):
    """Assert that each row's byte midpoint is in its shard, slots are consecutive, and IDs are sorted iff ``by_id``."""
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    ids = [-1 if row.doc_id is None else row.doc_id for row in sorted_rows]
    assert (ids == sorted(ids)) == by_id
    total_bytes = sum(row.size for row in rows)
    offset = 0
    rows_per_shard = Counter()
    for row in sorted_rows:
        assert row.size == len((row.text or "").encode()) + 1
        assert (row.shard, row.slot) == (
            (2 * offset + row.size) * n_shards // (2 * total_bytes),
            rows_per_shard[row.shard],
        )
        offset += row.size
        rows_per_shard[row.shard] += 1


@pytest.mark.parametrize("n_shards", [1, 7, 1_000])
def test_shards_are_contiguous_and_balanced(spark, n_shards):
    sharded = assign_shards(documents(spark, ROWS), n_shards).collect()
    assert len(sharded) == len(ROWS)
    assert_sharded_by_bytes(sharded, n_shards)
    mean_shard_size = sum(row.size for row in sharded) / n_shards
    max_row_size = max(row.size for row in sharded)
    assert all(
        abs(sum(row.size for row in sharded if row.shard == shard) - mean_shard_size)
        < max_row_size
        for shard in range(n_shards)
    )


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    rows = ROWS + edge_case_rows()
    sharded = assign_shards(documents(spark, rows), 5)
    assert_same_rows(sharded.select("doc_id", "text", "lang", "source"), rows)
    assert_sharded_by_bytes(sharded.collect(), 5)
    assert sharded.select("row", "digest", "_range").distinct().collect() == [
        ("mine",) * 3
    ]
    assert "Python" not in get_executed_plan(sharded)


def test_seeded_shuffle_separates_duplicates_and_is_independent_of_partitioning(spark):
    first, second = (
        assign_shards(
            documents(spark, ROWS * 3 + edge_case_rows(), n), 4, seed=1
        ).collect()
        for n in (1, 5)
    )
    assert_sharded_by_bytes(first, 4, by_id=False)
    assert_same_rows(first, second)
    sorted_rows = sorted(first, key=lambda row: (row.shard, row.slot))
    assert (
        sum(row.doc_id == next_row.doc_id for row, next_row in pairwise(sorted_rows))
        < 10
    )


def test_output_files_contain_consecutive_slots(spark, out_dir):
    written = write_shards(documents(spark, ROWS), 4, out_dir)
    assert_sharded_by_bytes(written.collect(), 4)
    files = list(Path(out_dir).glob("*/shard=*/*.parquet"))
    assert len({file.parent for file in files}) == 4
    for slots in (pq.ParquetFile(file).read()["slot"].to_pylist() for file in files):
        assert slots == list(range(slots[0], slots[0] + len(slots)))


def test_skewed_input_is_written_by_multiple_tasks(spark, out_dir):
    written = write_shards(make_skewed_documents(spark), 2, out_dir).collect()
    assert sorted(row.tags["no"] for row in written) == list(range(60_000))
    assert_sharded_by_bytes(written, 2)
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in Path(out_dir).glob("*/shard=*/*.parquet")
        )
        < 15_000
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark, out_dir):
    assert write_shards(documents(spark, []), 4, out_dir).collect() == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, ROWS), 0)
