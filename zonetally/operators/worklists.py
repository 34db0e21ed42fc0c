"""Build the three worklists of blocks whose allocation requires manual review by an analyst."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from zonetally.geography import Geography
from zonetally.operators.allocation import Reviews
from zonetally.operators.labels import accepted_picks
from zonetally.operators.weights import (
    NO_PARCELS,
    UNDEVELOPED_SPLIT,
    distinct_frame_blocks,
)
from zonetally.sources.tables import MEASURES

NEEDS_PICK = "gq > 0 AND n_pieces > 1"

_NO_PARCEL_COLUMNS = (
    "geoid10",
    "bigint(NULL) AS n_parcels",
    "bigint(NULL) AS block_units",
    "hu",
    "gq",
)


def blocks_without_parcels(blocks: DataFrame, parcels: DataFrame) -> DataFrame:
    """Build the no-parcel worklist directly from blocks and parcels, without computing building weights."""
    unmatched = blocks.join(
        parcels.select("geoid10").distinct(), "geoid10", "left_anti"
    )
    return unmatched.selectExpr(*_NO_PARCEL_COLUMNS)


def no_parcel_blocks(frame: DataFrame) -> DataFrame:
    """Return the worklist of blocks without parcels, which need a centroid lookup."""
    return frame.filter(f"status = '{NO_PARCELS}'").selectExpr(*_NO_PARCEL_COLUMNS)


def undeveloped_split_blocks(frame: DataFrame) -> DataFrame:
    """Return the worklist of split blocks without housing units, which need a centroid lookup."""
    split_blocks = distinct_frame_blocks(frame).filter(
        f"status = '{UNDEVELOPED_SPLIT}'"
    )
    return split_blocks.select(
        "geoid10", "n_parcels", "block_units", "hu", "gq", "n_pieces"
    )


def pieces_needing_lookup(frame: DataFrame) -> DataFrame:
    """Return the pieces of blocks that need a centroid lookup, with the ``worklist`` key used in the lookups."""
    case_expr = f"CASE status WHEN '{NO_PARCELS}' THEN 'no_parcel' WHEN '{UNDEVELOPED_SPLIT}' THEN 'undeveloped' END"
    return frame.selectExpr(f"{case_expr} AS worklist", "*").filter(
        "worklist IS NOT NULL"
    )


def gq_split_pieces(allocation: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the worklist of all pieces of split blocks with GQ. The analyst sets ``gqyes`` to 1 on one per block."""
    return allocation.filter(NEEDS_PICK).selectExpr(
        "geoid10",
        *keys,
        *MEASURES,
        "hh_ratio",
        "0D AS gq_ratio",
        "hh_alloc",
        "n_pieces",
        "0 AS gqyes",
    )


def all_worklists(allocation: DataFrame, keys: Sequence[str]) -> dict[str, DataFrame]:
    """Return all three worklists, keyed by kind."""
    return {
        "no_parcel": no_parcel_blocks(allocation),
        "undeveloped_split": undeveloped_split_blocks(allocation),
        "gq_split": gq_split_pieces(allocation, keys),
    }


def gq_split_block_counties(allocation: DataFrame) -> DataFrame:
    """Return the distinct block and county pairs on the GQ worklist, showing which county reviews which block."""
    return allocation.filter(NEEDS_PICK).select("geoid10", "county").distinct()


def open_tasks(frame: DataFrame, reviews: Reviews, geography: Geography) -> DataFrame:
    """Return the unreviewed worklist entries, with the number of ``people`` affected by each."""
    tasks = distinct_frame_blocks(frame).selectExpr(
        "geoid10",
        "countyfp10",
        f"""stack(3, 'no_parcel', status = '{NO_PARCELS}', hhp,
                     'undeveloped', status = '{UNDEVELOPED_SPLIT}', hhp,
                     'gq', {NEEDS_PICK}, gq) AS (task, due, people)""",
    )
    required_tasks = tasks.filter("due").selectExpr(
        "task", "geoid10", "countyfp10", "coalesce(people, 0) AS people"
    )
    reviews_by_task = {
        "no_parcel": reviews.no_parcel_lookup,
        "undeveloped": reviews.undeveloped_lookup,
        "gq": (
            None
            if reviews.gq_picks is None
            else accepted_picks(reviews.gq_picks, geography)
        ),
    }
    reviewed_dfs = [
        df.selectExpr(f"'{task}' AS task", "geoid10")
        for task, df in reviews_by_task.items()
        if df is not None
    ]
    if not reviewed_dfs:
        return required_tasks
    return required_tasks.join(
        reduce(DataFrame.union, reviewed_dfs).distinct(),
        ["task", "geoid10"],
        "left_anti",
    )


def top_priority_tasks(tasks: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` tasks affecting the most people per county and task type, with their rank as ``priority``.

    Spark applies the limit within each input partition before the shuffle, so a large county causes no skew.
    """
    ranked = tasks.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY countyfp10, task ORDER BY people DESC, geoid10) AS priority",
    )
    return ranked.filter(f"priority <= {top_n:d}")
