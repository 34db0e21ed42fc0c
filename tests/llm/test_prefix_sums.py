import random
from collections import Counter

from pyspark.sql import functions as F

from tests.support.rows import assert_same_rows, table
from zonetally.llm.prefix_sums import PrefixSums

SCHEMA = "name string, place bigint, value bigint"


def test_sums_carry_across_range_partitions_and_reset_per_group(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 6 + ["b", "c", None, f"rare{position}"]),
            position,
            rng.randrange(99),
        )
        for position in range(3_000)
    ]
    running_totals, expected = Counter(), []
    for name, position, value in rows:
        expected.append((name, position, value, running_totals[name]))
        running_totals[name] += value

    result = PrefixSums(
        table(spark, SCHEMA, rows), ["place"], {"before": "value"}, within=["name"]
    ).attach()

    assert_same_rows(result, expected)
    partition_counts = (
        result.filter("before >= 0").groupBy(F.spark_partition_id()).count()
    )
    assert max(count for _, count in partition_counts.collect()) < len(rows) / 4


def test_tied_sort_keys_get_consecutive_sums(spark):
    df = table(
        spark, SCHEMA, [("a", i // 100, 1) for i in range(500)] + [("a", None, 1)]
    )
    result = PrefixSums(df, ["place"], {"before": "value"}).attach()
    assert sorted(row.before for row in result.collect()) == list(range(501))
    assert result.filter("place IS NULL").first().before == 0


def test_handles_empty_input(spark):
    assert (
        PrefixSums(table(spark, SCHEMA, []), ["place"], {"before": "value"})
        .attach()
        .collect()
        == []
    )
