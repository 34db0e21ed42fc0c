"""Streaming jobs must converge to the batch result despite late data, duplicates and mid-run failures."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.support.hamlet import START, write_tables
from tests.support.plain_files import build_estimates_file
from tests.support.rows import to_arrow_table, assert_same_rows
from zonetally import load_inputs
from zonetally.geography import CROSSED_ZONES, JURISDICTIONS
from zonetally.plans.tagging import REGIONAL_LAYERS
from zonetally.sources.tables import SCHEMAS, load_tables
from zonetally.streaming.job import read_landing_stream
from zonetally.streaming.new_units import MonthlyNewUnits
from zonetally.streaming.parcel_tagging import ParcelTagging
from zonetally.streaming.parcel_units import ParcelUnits
from zonetally.streaming.zone_population import ZonePopulation

SINGLE_KEY_ROWS = {
    "building_changes": (-1, 1, "add", 7, 2, START, START),
    "deliveries": (
        1,
        "estimates",
        "e.csv",
        "utf-8",
        START,
        build_estimates_file([2017], [["B1", 1, 1, 0, 1, 1]]),
    ),
    "parcel_points": (1, 5.0, 5.0),
}


@pytest.mark.parametrize(
    ("new_job", "static", "feed"),
    [
        (ParcelUnits, ["buildings"], "building_changes"),
        (MonthlyNewUnits, ["parcels"], "building_changes"),
        (
            partial(ParcelTagging, layers=REGIONAL_LAYERS),
            ["block_shapes", "zone_shapes"],
            "parcel_points",
        ),
        (partial(ZonePopulation, geography=JURISDICTIONS), [], "deliveries"),
    ],
)
def test_single_key_micro_batch_accesses_only_its_own_state(
    spark, data_root, tmp_path, out_dir, new_job, static, feed
):
    data_dir = str(data_root / "sf0.01")
    landing_dir = tmp_path / "landing"
    job = new_job(
        *(load_tables(spark, data_dir, *static) or [load_inputs(spark, data_dir)]),
        folder=out_dir,
    )
    landing_dir.mkdir()
    job.catch_up(read_landing_stream(spark, str(landing_dir), feed, 1))

    # Corrupt the persisted static tables so that the next micro-batch fails if it reads any of them.
    for file in [
        *Path(out_dir).glob("seeds/**/*.parquet"),
        *Path(out_dir).glob("shares/**/*.parquet"),
    ]:
        file.write_bytes(b"unreadable")
    pq.write_table(
        to_arrow_table(SCHEMAS[feed], [SINGLE_KEY_ROWS[feed]]),
        landing_dir / "one.parquet",
    )
    query = job.start(read_landing_stream(spark, str(landing_dir), feed, 1))
    query.awaitTermination()

    state_operators = query.lastProgress.stateOperators
    assert sum(op.numRowsTotal for op in state_operators) > 500
    assert all(
        1 <= op.numRowsUpdated <= 2 and op.customMetrics["rocksdbGetCount"] < 10
        for op in state_operators
    )


def count_state_rows(query):
    return next(
        op.numRowsTotal
        for op in query.lastProgress.stateOperators
        if "Pandas" in op.operatorName
    )


def test_sparse_building_ids_are_bucketed_into_few_state_rows(spark, tmp_path, out_dir):
    columns = (
        "id * 999 AS building_id",
        "id % 10 AS parcel_id",
        "1 AS residential_units",
    )
    buildings = spark.range(5_000).selectExpr(*columns)
    job = ParcelUnits(buildings, out_dir)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    update_event = (1, 999, "update", 2, 7, START, START)
    pq.write_table(
        to_arrow_table(SCHEMAS["building_changes"], [update_event]),
        landing_dir / "one.parquet",
    )
    query = job.start(
        read_landing_stream(spark, str(landing_dir), "building_changes", 1)
    )
    query.awaitTermination()

    assert_same_rows(job.result(), [(1, 499, 499), (2, 501, 507)])
    assert count_state_rows(query) < 1_000


def test_unrevised_blocks_are_bucketed_into_few_state_rows(spark, tmp_path, out_dir):
    blocks = [
        (f"{n}-1", "07", "001", "01", "1", "K", *[2.0, 2.0, 0.0, 1.0, 1.0] * 8)
        for n in range(2_000)
    ]
    parcels = [(n, f"{n}-1", "K", "A") for n in range(2_000)]
    inputs = load_inputs(
        spark,
        write_tables(
            {"block_estimates": blocks, "parcels": parcels}, tmp_path / "data"
        ),
    )
    job = ZonePopulation(inputs, JURISDICTIONS, out_dir)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    revision = (
        1,
        "estimates",
        "e.csv",
        "utf-8",
        START,
        build_estimates_file([2017], [["7-1", 5, 5, 0, 1, 1]]),
    )
    pq.write_table(
        to_arrow_table(SCHEMAS["deliveries"], [revision]), landing_dir / "one.parquet"
    )
    query = job.start(read_landing_stream(spark, str(landing_dir), "deliveries", 1))
    query.awaitTermination()

    totals = (
        job.result().where("est_year >= 2016").select("est_year", "n_blocks", "hh_pop")
    )
    assert_same_rows(totals, [(2016, 2_000, 4_000.0), (2017, 2_000, 4_003.0)])
    assert count_state_rows(query) < 1_000
