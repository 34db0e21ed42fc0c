"""Stateful transformations that use Spark's state store to keep a micro-batch's cost proportional to its size.

A stream-static join scans the static table in every batch. Instead, these helpers load the table into the state
store once, in the first batch (see ``StreamJob.seed``), and then look up its rows by key.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from zonetally.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def lookup_state(stream_df: DataFrame, seed_df: DataFrame, key: str) -> DataFrame:
    """For each micro-batch, emit the seed rows whose ``key`` appears in it. ``seed_df`` must have one row per key."""
    combined_df = seed_df.selectExpr(key, "struct(*) AS row", "false AS asked").union(
        stream_df.selectExpr(key, "NULL", "true")
    )
    updated_df = combined_df.groupBy(key).agg(
        F.expr("any_value(row, true) AS row"), F.expr("bool_or(asked) AS asked")
    )
    return updated_df.where("asked AND row IS NOT NULL").select("row.*")


def track_state_changes(
    versions_df: DataFrame,
    keys: Sequence[str],
    page_expr: str,
    seed_df: DataFrame | None = None,
) -> DataFrame:
    """Emit the ``old`` and ``new`` state of each key changed in a micro-batch. ``old`` is null for a new key.

    The non-key columns of ``versions_df`` are structs, and a key's state is the running maximum of each, regardless
    of arrival order or duplicates. ``page_expr`` is a SQL expression that buckets keys into pages (see
    ``StreamJob.pages``). A page's keys are stored together because each state group costs one Python call.

    ``seed_df`` provides the initial states. They are stored without parsing and are not emitted as changes.
    """
    input_df = versions_df.withColumn("seeded", F.lit(False))
    if seed_df is not None:
        input_df = input_df.unionByName(
            seed_df.withColumn("seeded", F.lit(True)), allowMissingColumns=True
        )
    encoded_df = input_df.selectExpr(
        f"{page_expr} AS page",
        f"to_json(struct({', '.join(keys)})) AS key",
        "to_json(struct(* EXCEPT (seeded))) AS version",
        "seeded",
    )
    changes_df = encoded_df.groupBy("page").applyInPandasWithState(
        _update_page_state,
        "old string, new string",
        "states binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return changes_df.select(
        *(
            F.from_json(name, input_df.drop("seeded").schema).alias(name)
            for name in changes_df.columns
        )
    )


def timestamp_micros_sql(column: str) -> str:
    """Return SQL converting a timestamp to epoch microseconds for a version struct, as JSON would truncate it."""
    return f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {column}) AS {column}"


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union named streams so that they share micro-batches. Use ``part`` to extract an individual stream."""
    wrapped_dfs = (df.select(F.struct("*").alias(name)) for name, df in streams.items())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), wrapped_dfs)


def part(multiplexed_df: DataFrame, stream_name: str) -> DataFrame:
    return multiplexed_df.where(F.col(stream_name).isNotNull()).select(
        f"{stream_name}.*"
    )


def _update_page_state(
    _: tuple, batches: Iterator[pd.DataFrame], stored: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a page's compressed Arrow table and yield changes. Only keys with updates become Python objects."""
    tables = [pa.ipc.open_stream(stored.get[0]).read_all()] if stored.exists else []
    updates = {}
    for pdf in batches:
        keys = pdf["key"].to_numpy()
        versions = pdf["version"].to_numpy()
        is_seed = pdf["seeded"].to_numpy(bool)
        tables.append(_build_page(keys[is_seed], versions[is_seed]))
        _merge_versions(updates, keys[~is_seed], versions[~is_seed])
    page = pa.concat_tables(tables)
    has_update = pc.is_in(page["key"], pa.array(list(updates), pa.string()))
    old_states = _merge_versions({}, *page.filter(has_update).to_pydict().values())
    new_states = _merge_versions(dict(old_states), updates, updates.values())
    stored.update(
        (
            _serialize_page(
                page.filter(pc.invert(has_update)),
                _build_page(list(new_states), list(new_states.values())),
            ),
        )
    )
    if changes := [
        (old_states.get(key), state)
        for key, state in new_states.items()
        if state != old_states.get(key)
    ]:
        yield pd.DataFrame(changes, columns=["old", "new"], dtype=object)


def _build_page(keys: Sequence[str], states: Sequence[str]) -> pa.Table:
    return pa.table(
        {"key": pa.array(keys, pa.string()), "state": pa.array(states, pa.string())}
    )


def _serialize_page(*tables: pa.Table) -> bytes:
    page = pa.concat_tables(tables).combine_chunks()
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, page.schema, options=options) as writer:
        writer.write_table(page)
    return sink.getvalue().to_pybytes()


def _merge_versions(
    states: dict[str, str], keys: Iterable[str], versions: Iterable[str]
) -> dict[str, str]:
    for key, version in zip(keys, versions):
        states[key] = _max_version(states[key], version) if key in states else version
    return states


def _max_version(state_json: str, version_json: str) -> str:
    """Merge a version into the state, keeping the lexicographic maximum of each struct.

    JSON encoding omits nulls, so only fields after those that determine the ordering may be null.
    """

    def sort_key(struct: dict) -> list:
        return [
            json.dumps(field) if isinstance(field, list | dict) else field
            for field in struct.values()
        ]

    current = json.loads(state_json)
    updates = {
        name: struct
        for name, struct in json.loads(version_json).items()
        if isinstance(struct, dict)
        and (name not in current or sort_key(struct) > sort_key(current[name]))
    }
    return json.dumps(current | updates) if updates else state_json
