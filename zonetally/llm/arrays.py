"""NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BYTES_PER_SLICE = 6 << 20


class TokenizedTexts(NamedTuple):
    """The words of some texts, end to end, as places in a vocabulary, and how many each text has."""

    vocabulary: pa.Array
    places: np.ndarray
    lengths: np.ndarray


def slice_by_bytes(
    texts: pa.Array, max_bytes: int = BYTES_PER_SLICE
) -> Iterator[slice]:
    """Consecutive runs of whole texts with at most ``max_bytes`` each. A longer text makes a run of its own."""
    ends = offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            int(np.searchsorted(ends, ends[start] + max_bytes, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop
    release_memory()


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BYTES_PER_SLICE
) -> Iterator[pa.RecordBatch]:
    """The batches cut into ``slices`` of their ``text`` column, which bounds a task's working memory."""
    for batch in batches:
        yield from (batch[part] for part in slice_by_bytes(batch["text"], max_bytes))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lower-case A to Z and split at ASCII white space. A null text has no words."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), None, texts)
    texts = pc.ascii_split_whitespace(texts)
    encoded = texts.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_value_length(texts).fill_null(0).to_numpy(),
    )


def release_memory() -> None:
    """Hand back what Arrow and NumPy have freed. A worker lives on between tasks, and would keep it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(values)), np.uint64, len(values)
    )


def as_bytes(values: pa.Array) -> list[bytes]:
    return values.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the columns takes a new value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose cells hold the raw ``values`` between consecutive ``bounds``."""
    byte_bounds = pa.array(np.asarray(bounds, np.int64) * values.itemsize).cast(
        pa.int32()
    )
    buffers = [
        None,
        byte_bounds.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack(
    cells: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``packed``: the values of all cells end to end, and their bounds."""
    cells = cells.cast(pa.large_binary())
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    if not len(cells):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_bounds, data = cells.buffers()
    bounds = np.frombuffer(byte_bounds, np.int64)[
        cells.offset : cells.offset + len(cells) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize
