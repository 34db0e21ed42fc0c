"""Scalability tests: hot keys are salted and query plans avoid operators that do not scale on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support.hamlet import box, rings
from tests.support.rows import assert_same_rows, table
from zonetally import Atlas, allocate, load_inputs
from zonetally.catalog import discover_jobs
from zonetally.geography import CROSSED_ZONES, PARTIAL_AOI
from zonetally.operators.grid import Grid
from zonetally.operators.joins import hot_keys, join_on, salted_join
from zonetally.operators.ranking import with_report_order
from zonetally.operators.tagging import blocks_touching
from zonetally.sources.tables import SCHEMAS, load_table


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with auto-broadcast and partition coalescing disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def skewed(cluster):
    """Return join inputs where a third of the left rows have key 7 and another third have a null key."""
    left = cluster.range(300_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key", "id"
    )
    return left, cluster.range(501).selectExpr(
        "nullif(id, 500) AS key", "id * 2 AS value"
    )


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_hot_keys_detects_only_skewed_keys(skewed):
    left, right = skewed
    assert len(hot_keys(left, ["key"])) == 2
    assert hot_keys(right, ["key"]) == {}


@pytest.mark.parametrize(
    ("how", "null_safe"),
    [("left", False), ("inner", True), ("left_semi", False), ("left_anti", False)],
)
def test_salted_join_matches_unsalted_join(skewed, how, null_safe):
    def compute_checksum(df):
        return df.selectExpr("count(*)", "sum(hash(*))")

    salted, unsalted = (
        join(*skewed, ["key"], how, null_safe=null_safe)
        for join in (salted_join, join_on)
    )
    assert salted.columns == unsalted.columns
    assert_same_rows(compute_checksum(salted), compute_checksum(unsalted))


def test_salted_join_supports_map_and_variant_columns(skewed):
    left, right = skewed
    complex_df = left.selectExpr(
        "*",
        "struct(map('id', id) AS tags) AS nested",
        "parse_json(string(id)) AS loose",
    )
    joined = salted_join(complex_df, right, ["key"], "left")
    assert (
        joined.selectExpr("count_if(nested.tags['id'] = bigint(loose))").first()[0]
        == left.count()
    )


def test_salting_distributes_hot_key_even_with_duplicate_rows_in_one_partition(skewed):
    left, right = skewed
    for df in (left, left.drop("id").coalesce(1)):
        partition_counts = (
            salted_join(df, right, ["key"], "left")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert max(count for _, count in partition_counts.collect()) < 300_000 / 4


def test_only_shuffle_joins_are_salted(spark, cluster, capsys):
    def capture_join_plan(session):
        left = session.range(100_000).selectExpr("least(id, 7) AS key")
        right = session.range(10).toDF("key")
        return capture_plan(salted_join(left, right, ["key"], "left"), capsys)

    assert "_salt" in capture_join_plan(cluster)
    assert "_salt" not in capture_join_plan(
        spark
    ) and "BroadcastHashJoin" in capture_join_plan(spark)


def test_coincident_points_are_salted_and_all_tagged(spark, hamlet_data, capsys):
    points = spark.range(60_000).selectExpr("id AS parcel_id", "100D AS x", "100D AS y")
    tagged = Atlas.build(load_table(spark, hamlet_data, "block_shapes")).tag(points)
    assert "_salt" in capture_plan(tagged, capsys)
    assert_same_rows(tagged.groupBy("geoid10").count(), [("B08", 60_000)])


def test_blocks_in_hot_cell_are_salted_and_distant_blocks_are_pruned(
    cluster, capsys, monkeypatch
):
    # 40,000 unit squares fill part of one cell, and a thousand more lie far away.
    corners = ", ".join(
        f"struct(x + {dx} AS x, y + {dy} AS y)"
        for dx, dy in [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
    )
    origins = cluster.range(41_000).selectExpr(
        "id", "id % 200 + if(id < 40000, 1D, 1e6D) AS x", "id DIV 200 + 1D AS y"
    )
    blocks = origins.selectExpr(
        "string(id) AS geoid10", f"array(array({corners})) AS rings"
    )
    zones = table(
        cluster,
        SCHEMAS["zone_shapes"],
        [(1, "park", "Green", rings(box(10.5, 10.5, 20.5, 30.5)))],
    )
    split_inputs, original = [], Grid.patches
    monkeypatch.setattr(
        Grid,
        "patches",
        lambda grid, shapes, prefix: split_inputs.append(shapes)
        or original(grid, shapes, prefix),
    )

    touching = blocks_touching(blocks, zones, ["park"], Grid(1024))

    assert "_salt" in capture_plan(touching, capsys)
    assert touching.count() == 11 * 21
    assert [shapes.count() for shapes in split_inputs] == [40_000, 1]


def test_salted_partitioning_is_deterministic_across_task_retries(skewed):
    left, right = skewed

    def sum_by_partition(order):
        near_duplicate_exprs = (
            "key",
            "if(id % 2 = 0, id div 60, NULL) AS a",
            "if(id % 2 = 1, id div 60, NULL) AS b",
        )
        sorted_df = (
            left.sortWithinPartitions(order)
            .selectExpr(*near_duplicate_exprs)
            .checkpoint()
        )
        return (
            salted_join(sorted_df, right, ["key"], "left", hot=skewed_keys)
            .groupBy(F.spark_partition_id())
            .sum("a", "b")
        )

    skewed_keys = hot_keys(left, ["key"])
    assert_same_rows(sum_by_partition(F.asc("id")), sum_by_partition(F.desc("id")))


def test_report_order_is_consecutive_across_partitions(cluster):
    df = cluster.range(5_000).selectExpr("id", "nullif(id % 3, 0) AS size")
    numbered = with_report_order(df, F.desc_nulls_last("size"), F.asc("id")).select(
        "report_order", "id"
    )
    assert_same_rows(
        numbered, enumerate(sorted(range(5_000), key=lambda n: (-(n % 3), n)), 1)
    )


def test_allocation_prunes_columns_and_pushes_down_filters(cluster, small_data, capsys):
    allocation = allocate(load_inputs(cluster, small_data, aoi=True), PARTIAL_AOI, 2012)
    plan = capture_plan(allocation.select("geoid10", "zone_key", "hh_alloc"), capsys)
    assert "ReadSchema: struct<parcel_id:bigint,residential_units:int>" in plan
    assert (
        "ReadSchema: struct<geoid10:string,hhp2012:double,gq2012:double,hu2012:double>"
        in plan
    )
    assert "EqualTo(in_scope,1)" in plan and "GreaterThan(hu2012,0.0)" in plan


def test_household_allocation_shuffles_each_input_once(cluster, small_data, capsys):
    plan = capture_plan(
        allocate(load_inputs(cluster, small_data, picks=False), CROSSED_ZONES, 2010),
        capsys,
    )
    shuffle_keys = [
        re.sub(r"#\d+L?", "", match)
        for match in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    ]
    assert sorted(shuffle_keys) == [
        *["geoid10"] * 4,
        "geoid10, county, zone, zone2",
        *["parcel_id"] * 2,
    ]


@pytest.mark.parametrize(
    "job",
    [
        "zone_population_totals",
        "close_household_ratios",
        "review_priority_blocks",
        "compare_centroid_method",
        "approx_area_shares",
    ],
)
def test_plans_avoid_python_udfs_and_non_scalable_operators(
    cluster, small_data, capsys, job
):
    plan = capture_plan(discover_jobs()[job](cluster, small_data), capsys)
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )
