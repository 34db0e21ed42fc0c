"""A resumable four-step allocation that pauses for analyst review between steps."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.geography import CROSSED_ZONES, LATEST_YEAR, Run
from zonetally.operators import worklists
from zonetally.operators.allocation import (
    AllocationInputs,
    apportion,
    assign_no_parcel,
    assign_undeveloped,
    mark_picks,
    published_columns,
    build_unreviewed_frame,
)
from zonetally.operators.labels import chosen_pieces, upsert_picks, incomplete_lookups
from zonetally.plans.allocation import check_and_publish
from zonetally.plans.inputs import load_inputs
from zonetally.runtime import materialize, new_temp_path
from zonetally.sources.outputs import Output
from zonetally.sources.projects import Publication


class Stop(Enum):
    """The checkpoint a run has reached. The three intermediate values name the worklist awaiting review."""

    NOT_STARTED = "not_started"
    NO_PARCEL = "no_parcel"
    UNDEVELOPED_SPLIT = "undeveloped_split"
    GQ_SPLIT = "gq_split"
    PUBLISHED = "published"


@dataclass(frozen=True)
class AppliedPicks:
    """The GQ picks applied to the current version of an allocation, keyed by block and ``keys``."""

    output: Output
    keys: Sequence[str]
    mode: int | None = None

    def take(
        self, review_sheet: DataFrame, publish: Callable[[DataFrame], object]
    ) -> None:
        """Upsert a review sheet's picks by block, then call ``publish`` with all picks unless nothing changed.

        The picks are saved last, so an interrupted publish is retried on the next call.
        """
        if self.output.exists():
            existing = self.output.read()
            chosen = materialize(
                upsert_picks(existing, review_sheet, self.keys, self.mode)
            )
            if (
                chosen.union(existing)
                .groupBy(chosen.columns)
                .count()
                .filter("count = 1")
                .isEmpty()
            ):
                return
        else:
            chosen = materialize(chosen_pieces(review_sheet, self.keys, self.mode))
        publish(chosen)
        self.output.write(chosen)


class ReviewedRun:
    """A run that checkpoints its progress in the project folder so it can resume days later.

    A step is complete only once its state is saved, which happens last, so an interrupted step can
    be retried. A step is a no-op unless it is the next one pending and its reviewed table is
    provided. Each step returns the run's resulting checkpoint. Only the final step can be rerun
    after completion, to correct the picks.
    """

    def __init__(self, spark: SparkSession, run: Run, out_dir: str) -> None:
        self.run = run
        self.geography = run.geography
        self.publication = Publication(spark, out_dir, run.project, run.year)

    def stop(self) -> Stop:
        """Return the latest checkpoint reached."""
        return next(
            (
                checkpoint
                for checkpoint in reversed(Stop)
                if self._state(checkpoint).exists()
            ),
            Stop.NOT_STARTED,
        )

    def start(self, inputs: AllocationInputs) -> Stop:
        """Step 1: compute piece weights and list blocks without parcels. Later steps do not need ``inputs``."""
        if self.stop() is Stop.NOT_STARTED:
            frame = materialize(
                build_unreviewed_frame(inputs, self.geography, self.run.year)
            )
            self._end_at(Stop.NO_PARCEL, frame, worklists.no_parcel_blocks(frame))
        return self.stop()

    def take_no_parcel_lookup(self, lookup: DataFrame | None) -> Stop:
        """Step 2: assign zones to blocks without parcels and list split blocks without housing units."""
        if lookup is not None and self.stop() is Stop.NO_PARCEL:
            self._report_null_labels(Stop.NO_PARCEL, lookup)
            frame = assign_no_parcel(
                self._state(Stop.NO_PARCEL).read(), lookup, self.geography
            )
            self._end_at(
                Stop.UNDEVELOPED_SPLIT, frame, worklists.undeveloped_split_blocks(frame)
            )
        return self.stop()

    def take_undeveloped_lookup(self, lookup: DataFrame | None) -> Stop:
        """Step 3: resolve split blocks without housing units and list candidate pieces for GQ population."""
        if lookup is not None and self.stop() is Stop.UNDEVELOPED_SPLIT:
            self._report_null_labels(Stop.UNDEVELOPED_SPLIT, lookup)
            frame = assign_undeveloped(
                self._state(Stop.UNDEVELOPED_SPLIT).read(), lookup, self.geography
            )
            without_picks = apportion(mark_picks(frame, None, self.geography))
            self._end_at(
                Stop.GQ_SPLIT,
                frame,
                worklists.gq_split_pieces(without_picks, self.geography.keys),
            )
        return self.stop()

    def take_gq_picks(self, picks: DataFrame | None) -> Stop:
        """Step 4: allocate the GQ population, reconcile and publish.

        After publication, new picks are upserted by block and produce a new version without recomputing
        parcel weights. Submitting unchanged picks is a no-op.
        """
        if picks is not None and self.stop() in (Stop.GQ_SPLIT, Stop.PUBLISHED):
            AppliedPicks(
                self._state(Stop.PUBLISHED), self.geography.keys, self.geography.mode
            ).take(picks, self._publish)
        return self.stop()

    def sit_through(self, inputs: AllocationInputs) -> Stop:
        """Run all remaining steps using the reviewed tables in ``inputs``."""
        self.start(inputs)
        self.take_no_parcel_lookup(inputs.reviews.no_parcel_lookup)
        if (
            self.take_undeveloped_lookup(inputs.reviews.undeveloped_lookup)
            is Stop.GQ_SPLIT
        ):
            self.take_gq_picks(inputs.reviews.gq_picks)
        return self.stop()

    def take_answer(self, reviewed: DataFrame | None) -> Stop:
        """Dispatch a reviewed table to step 2, 3 or 4, depending on the current checkpoint."""
        handlers = {
            Stop.NO_PARCEL: self.take_no_parcel_lookup,
            Stop.UNDEVELOPED_SPLIT: self.take_undeveloped_lookup,
            Stop.GQ_SPLIT: self.take_gq_picks,
            Stop.PUBLISHED: self.take_gq_picks,
        }
        checkpoint = self.stop()
        return handlers[checkpoint](reviewed) if checkpoint in handlers else checkpoint

    def handout(self, checkpoint: Stop) -> Output:
        """Return the output for a checkpoint: its review worklist, or the allocation for ``PUBLISHED``."""
        if checkpoint is Stop.PUBLISHED:
            return self.publication.allocation
        return self.publication.worklist(self.geography.name, checkpoint.value)

    def result(self) -> DataFrame:
        """Return the published rows."""
        return self.publication.allocation.read().select(
            published_columns(self.geography)
        )

    def history(self) -> DataFrame:
        """Return the rows of every published version, with their ``version_no``."""
        return self.publication.history(self.result().schema)

    def _publish(self, chosen: DataFrame) -> None:
        with_picks = mark_picks(
            self._state(Stop.GQ_SPLIT).read(),
            chosen.withColumn("gqyes", F.lit(1)),
            self.geography,
        )
        check_and_publish(
            materialize(apportion(with_picks)), self.publication, self.geography
        )

    def _end_at(self, checkpoint: Stop, frame: DataFrame, worklist: DataFrame) -> None:
        self.handout(checkpoint).write(worklist)
        self._state(checkpoint).write(frame)

    def _report_null_labels(self, checkpoint: Stop, lookup: DataFrame) -> None:
        self.publication.report(f"{checkpoint.value}_lookup_null_labels").write(
            incomplete_lookups(lookup, self.geography)
        )

    def _state(self, checkpoint: Stop) -> Output:
        return Output(
            self.publication.spark,
            f"{self.publication.folder}/sittings/{self.geography.name}_{checkpoint.value}",
        )


def allocate_with_review_stops(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = LATEST_YEAR,
) -> DataFrame:
    """Allocate crossed zones in four steps, resuming from a checkpoint to apply each reviewed table."""
    run = ReviewedRun(
        spark,
        Run(CROSSED_ZONES.name, CROSSED_ZONES, year),
        out_dir or new_temp_path(spark, "projects"),
    )
    run.sit_through(load_inputs(spark, data_dir))
    return run.result()
