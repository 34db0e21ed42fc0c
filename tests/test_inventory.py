"""Test staging parcels and buildings as co-bucketed tables."""

import pytest

from tests.support.rows import assert_same_rows
from zonetally import InputError, Inventory, allocate, load_inputs, published_columns
from zonetally.geography import PARTIAL_AOI
from zonetally.sources.tables import load_tables


def get_final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_staged_tables_preserve_rows_and_weight_parcels_without_shuffle(
    spark, hamlet_data, out_dir
):
    parcels, buildings = load_tables(spark, hamlet_data, "parcels", "buildings")
    inventory = Inventory.stage(parcels, buildings, out_dir, "hamlet")
    assert_same_rows(spark.table("hamlet_parcels"), parcels)
    assert_same_rows(spark.table("hamlet_buildings"), buildings)
    plan = get_final_plan(inventory.weighted_parcels())
    assert "Exchange" not in plan and "Bucketed: true" in plan

    staged, unstaged = (
        load_inputs(spark, hamlet_data, aoi=True, inventory=source)
        for source in (inventory, None)
    )
    columns = published_columns(PARTIAL_AOI)
    assert_same_rows(
        *(
            allocate(inputs, PARTIAL_AOI, 2010).select(columns)
            for inputs in (staged, unstaged)
        )
    )


def test_open_loads_latest_complete_version_without_existing_catalog_entry(
    spark, hamlet_data, out_dir
):
    parcels, buildings = load_tables(spark, hamlet_data, "parcels", "buildings")
    with pytest.raises(InputError, match="no staged inventory"):
        Inventory.open(spark, out_dir)
    with pytest.raises(InputError, match="parcel_id is int"):
        Inventory.stage(parcels.selectExpr("int(parcel_id)"), buildings, out_dir)
    Inventory.stage(parcels.limit(3), buildings, out_dir)
    latest = Inventory.stage(parcels, buildings, out_dir, n_buckets=3)
    with pytest.raises(Exception, match="disk full"):
        Inventory.stage(
            parcels.limit(1),
            buildings.selectExpr("*", "string(raise_error('disk full')) AS x"),
            out_dir,
        )

    reopened = Inventory.open(spark, out_dir, "unknown_so_far").weighted_parcels()
    assert "Exchange" not in get_final_plan(reopened)
    assert_same_rows(reopened, latest.weighted_parcels())


@pytest.mark.parametrize("parcel_id", ["id", "if(id % 2 = 0, 7, id)"])
def test_skewed_parcel_is_preaggregated_and_excluded_from_building_scans(
    spark, out_dir, parcel_id
):
    parcels = spark.range(90_000).selectExpr(f"{parcel_id} AS parcel_id")
    skewed_key_expr = "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id END AS parcel_id"
    buildings = spark.range(150_000).selectExpr(
        skewed_key_expr, "2 AS residential_units"
    )
    inventory = Inventory.stage(parcels, buildings, out_dir)
    weighted = inventory.weighted_parcels()

    expected_count_expr = (
        "CASE WHEN parcel_id = 5 THEN 50000 WHEN parcel_id % 3 = 1 THEN 1 ELSE 0 END"
    )
    assert (
        weighted.filter(
            f"n_buildings = {expected_count_expr} AND units = 2 * n_buildings"
        ).count()
        == 90_000
    )
    assert inventory.buildings.count() == 150_000 and weighted.count() == 90_000
    plan = get_final_plan(weighted)
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "_buildings_" in line
    ]
    assert (
        "hashpartitioning" not in plan
        and scans
        and all("NOT in_crowded_parcel" in scan for scan in scans)
    )
