"""Tag incoming parcel points and incrementally update the block pieces table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.operators.grid import Grid
from zonetally.operators.tagging import Atlas, Layer, labelled_shapes, unplaced_parcels
from zonetally.plans.tagging import GEOMETRY_TABLES, REGIONAL_LAYERS
from zonetally.runtime import new_temp_path, run_concurrently
from zonetally.sources.outputs import BatchedOutput, Output
from zonetally.sources.tables import SCHEMAS, load_tables
from zonetally.streaming.job import StreamJob, replay
from zonetally.streaming.state import lookup_state, part, multiplex_streams


class ParcelTagging(StreamJob):
    """Appends points to ``tagged``, those with no matching block to ``unplaced``, and parcel counts to ``pieces``.

    Shapes are split into patches once and stored in state by grid cell. A batch looks up only its points' cells.
    """

    def __init__(
        self,
        block_shapes: DataFrame,
        zone_shapes: DataFrame,
        layers: Mapping[str, Layer],
        folder: str,
    ) -> None:
        spark = block_shapes.sparkSession
        super().__init__(spark, folder)
        self.piece = ("geoid10", *layers)
        label_schema = ", ".join(f"{column} string" for column in self.piece)
        self.tagged = BatchedOutput(
            spark, f"{folder}/tagged", f"{SCHEMAS['parcel_points']}, {label_schema}"
        )
        self.unplaced = BatchedOutput(
            spark, f"{folder}/unplaced", f"{SCHEMAS['parcel_points']}, reason string"
        )
        self.pieces = BatchedOutput(
            spark, f"{folder}/pieces", f"{label_schema}, n_parcels bigint", self._total
        )

        def build_spatial_index() -> DataFrame:
            patches_df = Atlas.build(
                block_shapes, zone_shapes, layers, self.grid
            ).patches
            return patches_df.groupBy("cell").agg(
                F.collect_list(F.struct(*patches_df.columns)).alias("patches")
            )

        grid_output = Output(spark, f"{folder}/grid")
        if not grid_output.exists():
            grid_output.write_value(
                astuple(
                    Grid.fitted_to(labelled_shapes(block_shapes, zone_shapes, layers))
                )
            )
        cell_size, splits = grid_output.read_value()
        self.grid = Grid(cell_size, tuple(map(tuple, splits)))
        self.cells = self.seed("atlas", build_spatial_index)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return multiplex_streams(
            points=stream_df,
            cells=lookup_state(self.grid.with_cells(stream_df), self.cells, "cell"),
        )

    def handle(self, batch_df: DataFrame, batch_number: int) -> None:
        spatial_index = Atlas(
            self.grid, part(batch_df, "cells").selectExpr("inline(patches)"), self.piece
        )
        tagged_df = self.tagged.add(
            spatial_index.tag(part(batch_df, "points"), ("parcel_id", "x", "y")),
            batch_number,
        )
        counts_df = self._total(
            tagged_df.filter("geoid10 IS NOT NULL").selectExpr("*", "1L AS n_parcels")
        )
        run_concurrently(
            self.spark,
            [
                partial(self.pieces.add, counts_df, batch_number),
                partial(self.unplaced.add, unplaced_parcels(tagged_df), batch_number),
            ],
        )

    def result(self) -> DataFrame:
        return self.pieces.read().selectExpr(
            "*", "count(*) OVER (PARTITION BY geoid10) AS n_pieces"
        )

    def _total(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self.piece).agg(F.expr("sum(n_parcels) AS n_parcels"))


def stream_parcel_tagging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tag incoming parcel points and incrementally update the block pieces table."""
    folder = f"{out_dir or new_temp_path(spark, 'streams')}/parcel_tagging"
    points_df, block_shapes_df, zone_shapes_df = load_tables(
        spark, data_dir, *GEOMETRY_TABLES
    )
    job = ParcelTagging(block_shapes_df, zone_shapes_df, REGIONAL_LAYERS, folder)
    return job.catch_up(replay(points_df, "parcel_points", folder))
