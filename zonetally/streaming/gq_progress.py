"""Streaming job that applies group-quarters (GQ) picks and tracks review progress."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.geography import CENSUS_YEAR, CROSSED_ZONES, Geography
from zonetally.operators.allocation import AllocationInputs, allocate
from zonetally.operators.joins import join_on
from zonetally.operators.labels import accepted_picks
from zonetally.operators.worklists import NEEDS_PICK
from zonetally.plans.inputs import load_inputs
from zonetally.runtime import new_temp_path, run_concurrently
from zonetally.sources.outputs import BatchedOutput
from zonetally.streaming.job import StreamJob, replay
from zonetally.streaming.state import lookup_state, part, multiplex_streams


class GqReviewProgress(StreamJob):
    """Upserts the ``ratios`` of picked worklist pieces and writes picks with no matching piece to ``unmatched``.

    State holds the worklist keyed by piece and the picks seen so far, so a micro-batch only accesses the pieces it
    references.
    """

    def __init__(
        self, inputs: AllocationInputs, geography: Geography, year: int, folder: str
    ) -> None:
        spark = inputs.estimates.sparkSession
        super().__init__(spark, folder)
        self.geography = geography
        self.piece = ["geoid10", *geography.keys]
        piece_schema = ", ".join(f"{column} string" for column in self.piece)
        self.unmatched = BatchedOutput(
            spark, f"{folder}/unmatched", piece_schema, DataFrame.distinct
        )
        self.ratios = BatchedOutput(
            spark,
            f"{folder}/ratios",
            f"{piece_schema}, countyfp10 string, gq double, n_rows bigint, gq_ratio double",
            _get_max_ratios,
        )
        open_pieces = allocate(inputs.without_picks(), geography, year).filter(
            NEEDS_PICK
        )
        piece_counts = open_pieces.groupBy(
            *self.piece, "countyfp10", "gq", "gq_ratio"
        ).agg(F.expr("count(*) AS n_rows"))
        self.key = F.struct(*self.piece).alias("piece")
        by_piece = (
            self.ratios.add(piece_counts, 0)
            .select(self.key, F.struct("*").alias("listed"))
            .groupBy("piece")
        )
        self.worklist = self.seed(
            "worklist", lambda: by_piece.agg(F.expr("collect_list(listed) AS listed"))
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        picks = accepted_picks(stream, self.geography)
        return multiplex_streams(
            picks=picks,
            chosen=lookup_state(picks.select(self.key), self.worklist, "piece"),
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        picks = part(batch_df, "picks")
        matched_pieces = part(batch_df, "chosen").selectExpr("inline(listed)")
        run_concurrently(
            self.spark,
            [
                partial(
                    self.ratios.add,
                    matched_pieces.withColumn("gq_ratio", F.lit(1.0)),
                    batch_id,
                ),
                partial(
                    self.unmatched.add,
                    join_on(
                        picks, matched_pieces, self.piece, "left_anti", null_safe=True
                    ),
                    batch_id,
                ),
            ],
        )

    def result(self) -> DataFrame:
        """Return the block count and GQ population by county and status ('open', 'settled' or 'conflict')."""
        status_expr = "CASE sum(n_rows * gq_ratio) WHEN 0 THEN 'open' WHEN 1 THEN 'settled' ELSE 'conflict' END"
        blocks = (
            self.ratios.read()
            .groupBy("geoid10", "countyfp10", "gq")
            .agg(F.expr(f"{status_expr} AS status"))
        )
        return blocks.groupBy("countyfp10", "status").agg(
            F.expr("count(*) AS n_blocks"), F.expr("sum(gq) AS gq_pop")
        )


def stream_gq_review_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = CENSUS_YEAR,
) -> DataFrame:
    """Replay the analysts' group-quarters picks as a stream and return review progress by county."""
    folder = f"{out_dir or new_temp_path(spark, 'streams')}/gq_review_progress_{year}"
    inputs = load_inputs(spark, data_dir)
    job = GqReviewProgress(inputs, CROSSED_ZONES, year, folder)
    return job.catch_up(replay(inputs.reviews.gq_picks, "gq_picks", folder))


def _get_max_ratios(ratios: DataFrame) -> DataFrame:
    """Return the maximum ``gq_ratio`` per piece. Picks never cancel each other, so a picked piece stays picked."""
    return ratios.groupBy(ratios.drop("gq_ratio").columns).agg(
        F.expr("max(gq_ratio) AS gq_ratio")
    )
