"""Filter and reshape block estimates by year and block.

Estimates are published in *wide* format, with a column per measure and year such as ``hhp2010``. They are staged
in *long* format, with ``est_year`` and the five unsuffixed measures. The functions here accept either format.
Staged files may repeat a block and year; deduplication keeps the latest delivery to avoid double counting.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.geography import InputError
from zonetally.operators.merges import latest_measures
from zonetally.sources.tables import MEASURES, require_columns

IS_POPULATED = "(hu > 0 OR gq > 0)"

_BLOCK_COLUMNS = ("geoid10", "countyfp10", "tractce10", "countyname")
_MEASURE_COLUMN_PATTERN = re.compile(
    rf"(?:{'|'.join(MEASURES)})([0-9]{{4}})", re.IGNORECASE
)


def measure_columns(year: int) -> list[str]:
    """Return the wide-format measure column names for a year."""
    return [f"{measure}{year}" for measure in MEASURES]


def estimate_years(estimates: DataFrame) -> list[int]:
    """The years that the estimates cover. Fails if one of them lacks a measure or is not a four-digit year."""
    if _is_long_format(estimates):
        invalid_row = (
            estimates.filter("(est_year BETWEEN 1000 AND 9999) IS NOT TRUE")
            .select("est_year")
            .first()
        )
        if invalid_row:
            raise InputError(
                f"the estimates have rows for {invalid_row.est_year}, which is not a four-digit year"
            )
        year_rows = estimates.select("est_year").distinct().collect()
    else:
        year_rows = [
            match.groups()
            for match in map(_MEASURE_COLUMN_PATTERN.fullmatch, estimates.columns)
            if match
        ]
    years = sorted({int(year) for (year,) in year_rows})
    if not years:
        raise InputError("the estimates have no measures for any year")
    _require_measures(estimates, years)
    return years


def latest_complete_year(
    estimates: DataFrame, blocks: DataFrame, min_coverage: float
) -> int | None:
    """Return the latest year whose long-format estimates cover at least ``min_coverage`` of the distinct ``blocks``."""
    year_counts = filter_listed_blocks(estimates, blocks).groupBy("est_year").count()
    return (
        year_counts.filter(F.col("count") >= min_coverage * blocks.count())
        .agg(F.max("est_year"))
        .first()[0]
    )


def filter_years(estimates: DataFrame, years: Sequence[int]) -> DataFrame:
    """Filter estimates to ``years``, preserving the wide or long format, with one record per block and year.

    Raises ``InputError`` if a year is missing, or if a block has duplicates and no delivery metadata to order them.
    """
    columns = _require_measures(estimates, years)
    block_columns = _block_columns(estimates)
    if _is_long_format(estimates):
        estimates = estimates.filter(F.col("est_year").isin(list(years)))
        if {"received_at", "delivery_id"} <= set(estimates.columns):
            attribute_aggs = (
                F.max(column).alias(column) for column in block_columns[1:]
            )
            estimates = estimates.groupBy("geoid10", "est_year").agg(
                *latest_measures(), *attribute_aggs
            )
        _require_unique_blocks(estimates, years)
    return estimates.selectExpr(*block_columns, *columns)


def select_year(estimates: DataFrame, year: int) -> DataFrame:
    """Select the block identifiers and one year's five measures. Raises the same errors as ``filter_years``."""
    return select_year_measures(
        filter_years(estimates, [year]), year, _block_columns(estimates)
    )


def select_year_measures(
    df: DataFrame, year: int, keep_columns: Sequence[str]
) -> DataFrame:
    """Select ``keep_columns`` and one year's five measures from any DataFrame with wide or long estimates."""
    if _is_long_format(df):
        return df.filter(f"est_year = {year:d}").selectExpr(*keep_columns, *MEASURES)
    return df.selectExpr(
        *keep_columns, *(f"{measure}{year} AS {measure}" for measure in MEASURES)
    )


def unpivot_years(
    estimates: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Convert estimates to long format, one row per block and year, for the given years (default: all)."""
    years = years or estimate_years(estimates)
    filtered = filter_years(estimates, years)
    if _is_long_format(estimates):
        return filtered
    year_structs = (
        f"struct({year} AS est_year, {', '.join(f'{measure}{year} AS {measure}' for measure in MEASURES)})"
        for year in years
    )
    return filtered.selectExpr(
        *_block_columns(estimates), f"inline(array({', '.join(year_structs)}))"
    )


def filter_populated_blocks(blocks: DataFrame) -> DataFrame:
    """Keep the blocks eligible for allocation: those with housing units or group quarters population."""
    return blocks.filter(IS_POPULATED)


def filter_listed_blocks(blocks: DataFrame, block_list: DataFrame) -> DataFrame:
    """Keep the blocks that appear in ``block_list``, ignoring duplicates in the list."""
    return blocks.join(block_list.select("geoid10").distinct(), "geoid10", "left_semi")


def _is_long_format(estimates: DataFrame) -> bool:
    return "est_year" in estimates.columns


def _require_measures(estimates: DataFrame, years: Sequence[int]) -> list[str]:
    """Validate that the measure columns for ``years`` exist and return their names."""
    wide_columns = [column for year in years for column in measure_columns(year)]
    columns = ["est_year", *MEASURES] if _is_long_format(estimates) else wide_columns
    require_columns(estimates, columns, "the estimates")
    return columns


def _require_unique_blocks(estimates: DataFrame, years: Sequence[int]) -> None:
    max_row_counts = dict(
        estimates.groupBy("geoid10", "est_year")
        .count()
        .groupBy("est_year")
        .max("count")
        .collect()
    )
    if missing_columns := [
        column
        for year in years
        if year not in max_row_counts
        for column in measure_columns(year)
    ]:
        raise InputError(f"missing in the estimates: {', '.join(missing_columns)}")
    if years_with_duplicates := [
        str(year) for year in years if max_row_counts[year] > 1
    ]:
        raise InputError(
            f"the estimates have several rows for one block in {', '.join(years_with_duplicates)}"
        )


def _block_columns(estimates: DataFrame) -> list[str]:
    require_columns(estimates, ["geoid10"], "the estimates")
    available_columns = {column.lower() for column in estimates.columns}
    return [column for column in _BLOCK_COLUMNS if column in available_columns]
