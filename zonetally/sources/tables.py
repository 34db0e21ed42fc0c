"""Load and validate input tables, each a Parquet file or directory ``<table>.parquet``, or a staged ``<table>``."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonetally.geography import InputError
from zonetally.runtime import run_concurrently
from zonetally.sources.outputs import Output

# Total population, household population, group-quarters population, housing units, occupied housing units.
MEASURES = ("pop", "hhp", "gq", "hu", "ohu")

_LABELS_SCHEMA = "cntyname string, juris string, anxcity string, add_remove string, code string, cityid double"
_RINGS_SCHEMA = "rings array<array<struct<x: double, y: double>>>"
_DELIVERY_SCHEMA = (
    "delivery_id bigint, kind string, file_name string, text_encoding string,"
    " received_at timestamp_ntz, file_bytes binary"
)

# Block estimates also have five measure columns per year, such as hhp2010; see operators.estimates.
SCHEMAS = {
    "block_estimates": (
        "geoid10 string, statefp10 string, countyfp10 string, tractce10 string, blockce10 string,"
        " countyname string"
    ),
    "buildings": (
        "building_id bigint, parcel_id bigint, residential_units int, building_type string,"
        " floor_sqft int, stories int, year_built int"
    ),
    "parcels": f"parcel_id bigint, geoid10 string, {_LABELS_SCHEMA}, in_scope int",
    "aoi_blocks": "geoid10 string",
    "centroid_lookups": f"geoid10 string, worklist string, {_LABELS_SCHEMA}",
    "gq_picks": (
        "geoid10 string, geog int, bcounty string, bsecfield string, bsecfield2 string, gqyes int,"
        " reviewed_at timestamp_ntz, remark string"
    ),
    "parcel_points": "parcel_id bigint, x double, y double",
    "block_shapes": f"geoid10 string, {_RINGS_SCHEMA}",
    "zone_shapes": f"shape_id bigint, layer string, zone_label string, {_RINGS_SCHEMA}",
    "building_changes": (
        "change_id bigint, building_id bigint, change_type string, parcel_id bigint,"
        " residential_units int, changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "deliveries": _DELIVERY_SCHEMA,
    "aoi_deliveries": f"{_DELIVERY_SCHEMA}, project string, geog int",
    "run_settings": "run_id bigint, project string, geog int, data_year string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table with the schema inferred from its files, so that missing columns can be detected."""
    staged_version = Output(spark, f"{data_dir}/{name}").current_version()
    return spark.read.parquet(staged_version or f"{data_dir}/{name}.parquet")


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load multiple input tables, listing their files concurrently."""
    return run_concurrently(
        spark, [partial(load_table, spark, data_dir, name) for name in names]
    )


def require_columns(df: DataFrame, columns: Iterable[str], table_label: str) -> None:
    """Raise an ``InputError`` listing any of ``columns`` that are missing from ``df``."""
    actual_columns = {column.lower() for column in df.columns}
    missing = [column for column in columns if column.lower() not in actual_columns]
    if missing:
        raise InputError(f"missing in {table_label}: {', '.join(missing)}")


def require_schema(df: DataFrame, schema: str, table_label: str) -> None:
    """Raise an ``InputError`` if a column in ``schema`` is missing or has the wrong type. Extra columns are allowed."""
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    require_columns(df, expected_types, table_label)
    actual_types = {column.lower(): sql_type for column, sql_type in df.dtypes}
    mismatches = [
        f"{name} is {actual_types[name]}, not {expected}"
        for name, expected in expected_types.items()
        if actual_types[name] != expected
    ]
    if mismatches:
        raise InputError(f"wrong types in {table_label}: {'; '.join(mismatches)}")
