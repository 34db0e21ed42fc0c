"""Incrementally update zone populations as revised estimate files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.geography import JURISDICTIONS, Geography
from zonetally.operators import merges
from zonetally.operators.allocation import (
    AllocationInputs,
    allocate_by_shares,
    compute_block_shares,
    filter_blocks_in_scope,
)
from zonetally.operators.estimates import unpivot_years
from zonetally.plans.inputs import load_inputs
from zonetally.plans.maintained import get_estimate_quarantine
from zonetally.runtime import new_temp_path
from zonetally.sources import records
from zonetally.sources.files import delivered_files
from zonetally.sources.outputs import BatchedOutput, Output
from zonetally.sources.tables import load_table
from zonetally.streaming.job import StreamJob, replay
from zonetally.streaming.state import (
    lookup_state,
    part,
    multiplex_streams,
    timestamp_micros_sql,
    track_state_changes,
)

_BLOCK_YEAR_KEYS = ["geoid10", "est_year"]
_ZONE_YEAR_KEYS = ["est_year", "zone_key"]
_MEASURES = ("hhp", "gq", "hu")
_TOTAL_COLUMNS = ("n_blocks", "hh_pop", "gq_pop")

# Use decimals so that retracting a value restores the previous total exactly, with no floating-point drift.
_POPULATION_TYPE = "decimal(38, 12)"


class ZonePopulation(StreamJob):
    """Upserts ``totals`` per year and zone.

    Parcel weights are computed once, and the state holds each block's shares and latest measures. A batch allocates
    the old and new measures of only the revised blocks, then applies the delta to the totals.
    """

    def __init__(
        self, inputs: AllocationInputs, geography: Geography, folder: str
    ) -> None:
        spark = inputs.estimates.sparkSession
        super().__init__(spark, folder)
        self.inputs, self.geography = inputs, geography
        self.quarantine = get_estimate_quarantine(spark, folder)
        self.totals = BatchedOutput(
            spark,
            f"{folder}/totals",
            f"est_year int, zone_key string, n_blocks bigint, hh_pop {_POPULATION_TYPE}, gq_pop {_POPULATION_TYPE}, batch bigint",
            _get_current_totals,
        )
        yearly_df = unpivot_years(inputs.estimates)
        shares_df = Output(spark, f"{folder}/shares").stage_once(
            lambda: compute_block_shares(inputs, geography)
        )
        pieces_col = F.collect_list(F.struct(*shares_df.columns)).alias("pieces")
        self.shares = self.seed(
            "shares", lambda: shares_df.groupBy("geoid10").agg(pieces_col)
        )
        initial_measures_col = F.struct(*_MEASURES).alias("first")
        self.unrevised = self.seed(
            "unrevised",
            lambda: yearly_df.select(*_BLOCK_YEAR_KEYS, initial_measures_col),
        )
        self.page = self.pages("unrevised", ["geoid10"])
        initial_totals_df = self._signed_totals(
            yearly_df.selectExpr("*", "1 AS sign"), shares_df
        )
        self.totals.add(initial_totals_df.selectExpr("*", "0L AS batch"), 0)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = records.estimate_records(delivered_files(stream_df, "estimates"))
        ordering_fields = f"{timestamp_micros_sql('received_at')}, delivery_id"
        version_exprs = (
            f"if({name} IS NULL, NULL, struct({ordering_fields}, {name} AS value)) AS {name}"
            for name in _MEASURES
        )
        revisions_df = records.usable(parsed_df).selectExpr(
            *_BLOCK_YEAR_KEYS, *version_exprs
        )
        measure_exprs = (
            f"struct({', '.join(f'coalesce({state}.{name}.value, new.first.{name}) AS {name}' for name in _MEASURES)})"
            for state in ("old", "new")
        )
        changes_df = track_state_changes(
            revisions_df, _BLOCK_YEAR_KEYS, self.page, self.unrevised
        )
        revised_df = changes_df.selectExpr(
            "new.geoid10",
            "new.est_year",
            f"array({', '.join(measure_exprs)}) AS old_and_new",
        )
        return multiplex_streams(
            revised=revised_df.filter("old_and_new[0] != old_and_new[1]"),
            shares=lookup_state(revisions_df, self.shares, "geoid10"),
            bad=records.quarantined(parsed_df),
        )

    def handle(self, batch_df: DataFrame, batch_number: int) -> None:
        self.quarantine.add(part(batch_df, "bad"), batch_number)
        exploded_df = part(batch_df, "revised").selectExpr(
            *_BLOCK_YEAR_KEYS, "posexplode(old_and_new) AS (is_new, measures)"
        )
        signed_df = exploded_df.selectExpr(
            *_BLOCK_YEAR_KEYS, "measures.*", "2 * is_new - 1 AS sign"
        )
        deltas_df = self._signed_totals(
            signed_df, part(batch_df, "shares").selectExpr("inline(pieces)")
        )
        totals_df = (
            self.totals.read(before=batch_number)
            .union(deltas_df.selectExpr("*", f"{batch_number}L AS batch"))
            .groupBy(*_ZONE_YEAR_KEYS)
            .agg(
                *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
                F.expr("max(batch) AS batch"),
            )
        )
        self.totals.add(totals_df.filter(f"batch = {batch_number}"), batch_number)

    def result(self) -> DataFrame:
        population_exprs = ("double(hh_pop) AS hh_pop", "double(gq_pop) AS gq_pop")
        return self.totals.read().selectExpr(
            *_ZONE_YEAR_KEYS, "n_blocks", *population_exprs
        )

    def _signed_totals(self, estimates: DataFrame, shares: DataFrame) -> DataFrame:
        """Allocate long-format estimates and aggregate by year and zone, multiplying each row by its ``sign``."""
        allocation_df = allocate_by_shares(
            filter_blocks_in_scope(estimates, self.inputs, self.geography),
            shares,
            self.geography,
        )
        block_totals_df = allocation_df.groupBy(
            "geoid10", *_ZONE_YEAR_KEYS, "sign"
        ).agg(
            F.expr(
                f"sum(CAST(sign * coalesce(hh_alloc, 0) AS {_POPULATION_TYPE})) AS hh_pop"
            ),
            F.expr(
                f"sum(CAST(sign * coalesce(gq_alloc, 0) AS {_POPULATION_TYPE})) AS gq_pop"
            ),
        )
        counts_df = block_totals_df.withColumnRenamed("sign", "n_blocks")
        return counts_df.groupBy(*_ZONE_YEAR_KEYS).agg(
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
        )


def stream_jurisdiction_population(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update jurisdiction populations as revised estimate files arrive."""
    folder = f"{out_dir or new_temp_path(spark, 'streams')}/jurisdiction_population"
    deliveries_df = load_table(spark, data_dir, "deliveries").filter(
        "kind = 'estimates'"
    )
    job = ZonePopulation(load_inputs(spark, data_dir), JURISDICTIONS, folder)
    return job.catch_up(replay(deliveries_df, "deliveries", folder)).withColumnRenamed(
        "zone_key", "juris"
    )


def _get_current_totals(totals: DataFrame) -> DataFrame:
    """Return the latest totals for each zone and year, excluding those with no remaining blocks."""
    return merges.get_latest_rows(totals, _ZONE_YEAR_KEYS, ["batch"]).filter(
        "n_blocks > 0"
    )
