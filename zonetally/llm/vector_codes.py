"""Integer product quantisation with nearest-centroid search in the Walsh-Hadamard domain.

Each vector is split into equal-length subvectors, and each subvector is encoded as the index of a centroid in that
subspace's codebook (Jégou, Douze and Schmid, 2011). For subvectors padded to ``n`` components, the transform scales
squared distances by exactly ``n`` and concentrates them in the low sequencies when adjacent components are similar.
The search therefore accumulates squared differences in sequency order and prunes a candidate as soon as its partial
distance exceeds the best known distance. Integer arithmetic keeps the results independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.llm.arrays import pack, run_starts
from zonetally.llm.documents import unpack_rows, pack_row
from zonetally.operators.joins import salted_join
from zonetally.sources.outputs import Output

_VECTORS_PER_BATCH = 1_024
# Number of lowest-sequency coefficients used for the initial nearest-centroid guess.
_INITIAL_GUESS_SEQUENCIES = 2


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Centroids for vectors quantised as ``floor(scale * x)``. ``entries`` has axes (subspace, centroid, component)."""

    entries: np.ndarray
    scale: int

    def parts(self, vectors: pa.Array) -> np.ndarray:
        """Quantise, zero-pad and split vectors into an integer array with axes (subspace, vector, component)."""
        n_parts, _, subvector_dim = self.entries.shape
        lengths = pc.list_value_length(vectors).to_numpy()
        components = np.floor(vectors.flatten().to_numpy() * self.scale)
        if lengths.max(initial=0) > n_parts * subvector_dim:
            raise ValueError(
                f"the codebooks are for at most {n_parts * subvector_dim} components"
            )
        if np.abs(components).max(initial=0) > math.isqrt(
            2**60 // (subvector_dim * max(n_parts, subvector_dim))
        ):
            raise ValueError(
                "components are too large for 64-bit distances; choose a smaller scale"
            )
        padded = np.zeros((len(vectors), n_parts * subvector_dim), np.int64)
        padded[np.arange(n_parts * subvector_dim) < lengths[:, None]] = components
        return padded.reshape(-1, n_parts, subvector_dim).swapaxes(0, 1)

    def assign(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the subvectors, nearest-centroid indices and squared distances for each batch of vectors."""
        for start in range(0, len(vectors), _VECTORS_PER_BATCH):
            subvectors = self.parts(vectors[start : start + _VECTORS_PER_BATCH])
            yield subvectors, *map(
                np.stack, zip(*map(nearest_entries, subvectors, self.entries))
            )


def train_codebooks(
    vectors: DataFrame,
    n_parts: int = 16,
    n_entries: int = 64,
    n_iterations: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Train codebooks with k-means on every valid ``embedding`` (non-null, with only finite components).

    Centroids are initialised from the vectors with the smallest ``vec_id``, with null ids last and ties broken by
    vector. Each iteration moves a centroid to the floored mean of its assigned subvectors; empty clusters are left
    unchanged. Rows are not deduplicated. Vectors are zero-padded to the maximum length, rounded up to a multiple of
    ``n_parts``. With fewer than ``n_entries`` valid rows, each codebook has one centroid per row and may be empty.

    Each iteration is one scan. Tasks pre-aggregate, so only codebook-sized sums are shuffled or collected.
    """
    if not 1 <= n_entries <= 256:
        raise ValueError("an index takes one byte, so n_entries must be from 1 to 256")
    valid_vectors = _filter_finite_vectors(vectors).select(
        "vec_id", _embedding_as_doubles().alias("vector")
    )
    subvector_dim = math.ceil(
        (valid_vectors.agg(F.max(F.size("vector"))).first()[0] or 1) / n_parts
    )
    seeds = valid_vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").take(n_entries)
    empty = Codebooks(np.zeros((n_parts, 0, subvector_dim), np.int64), scale)
    codebooks = replace(
        empty,
        entries=empty.parts(
            pa.array([row.vector for row in seeds], pa.list_(pa.float64()))
        ),
    )
    for _ in range(n_iterations):
        codebooks = _update_centroids(codebooks, valid_vectors.select("vector"))
    return codebooks


def write_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Write the codebooks as the latest version under ``path``. Codes cannot be decoded without them."""
    Output(spark, path).write_value(
        [codebooks.scale, codebooks.entries.shape, codebooks.entries.ravel().tolist()]
    )


def read_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Read the latest codebooks from ``write_codebooks``, to decode existing codes or encode vectors consistently."""
    scale, shape, components = Output(spark, path).read_value()
    return Codebooks(np.array(components, np.int64).reshape(shape), scale)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return rows with a valid ``embedding``, adding ``code`` (one byte per subvector) and the squared ``error``.

    Requires no shuffle. Ties go to the lowest centroid index. Empty vectors are treated as all zeros, duplicate rows
    get identical codes and empty input gives empty output. Existing ``code`` and ``error`` columns are replaced.
    Components large enough to overflow a 64-bit distance raise ValueError.
    """

    @F.arrow_udf("code binary, error bigint")
    def encode_batch(batch: pa.Array) -> pa.Array:
        _, indices, distances = (
            np.concatenate(chunks, axis=1) for chunks in zip(*codebooks.assign(batch))
        )
        codes = pack(
            indices.T.astype(np.uint8).ravel(), np.arange(len(batch) + 1) * len(indices)
        )
        return pa.StructArray.from_arrays(
            [codes, pa.array(distances.sum(axis=0))], ["code", "error"]
        )

    encoded = _filter_finite_vectors(vectors).select(
        pack_row(), encode_batch(_embedding_as_doubles()).alias("coded")
    )
    return unpack_rows(encoded.select("row", "coded.*"), "code", "error")


def decode_vector(code: Column | str, codebooks: Codebooks) -> Column:
    """Reconstruct the integer vector for ``code``, including padding. A null code returns null."""
    centroids = F.from_json(
        F.lit(str(codebooks.entries.tolist())), "array<array<array<bigint>>>"
    )

    def lookup_centroid(codebook: Column, subspace_idx: Column) -> Column:
        return codebook[
            F.conv(F.hex(F.substring(code, subspace_idx + 1, 1)), 16, 10).cast("int")
        ]

    return F.flatten(F.transform(centroids, lookup_centroid))


def with_label_errors(encoded: DataFrame) -> DataFrame:
    """Add ``label_error``, the total ``error`` of stored rows with the same ``label``. Null labels form one group."""
    totals = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return unpack_rows(
        salted_join(
            encoded.select(pack_row(), "label"), totals, ["label"], null_safe=True
        ),
        "label_error",
    )


def walsh_transform(rows: np.ndarray) -> np.ndarray:
    """Return Walsh-Hadamard coefficients with axes (ascending sequency, row), zero-padding rows to a power of two."""
    size = 1 << (rows.shape[1] - 1).bit_length()
    spectra = np.zeros((size, 1, len(rows)), np.int64)
    spectra[: rows.shape[1], 0] = rows.T
    while len(spectra) > 1:
        # A Walsh function of sequency k extends to sequency 2k or 2k + 1, depending on its final sign.
        left = spectra[0::2]
        right = spectra[1::2] * (1 - np.arange(spectra.shape[1]) % 2 * 2)[:, None]
        spectra = np.stack([left + right, left - right], axis=2).reshape(
            len(left), 2 * left.shape[1], len(rows)
        )
    return spectra[0]


def nearest_entries(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each subvector's nearest-centroid index and squared distance. Ties go to the lowest index."""
    query_coeffs = walsh_transform(parts)
    centroid_coeffs = walsh_transform(entries)
    coeff_pairs = list(zip(query_coeffs, centroid_coeffs))
    partial_distances = sum(
        (q[:, None] - c) ** 2 for q, c in coeff_pairs[:_INITIAL_GUESS_SEQUENCIES]
    )
    upper_bounds = (
        (query_coeffs - centroid_coeffs[:, partial_distances.argmin(axis=1)]) ** 2
    ).sum(axis=0)

    query_idx, centroid_idx = np.nonzero(partial_distances <= upper_bounds[:, None])
    distances = partial_distances[query_idx, centroid_idx]
    for q, c in coeff_pairs[_INITIAL_GUESS_SEQUENCIES:]:
        distances += (q[query_idx] - c[centroid_idx]) ** 2
        candidates = np.flatnonzero(distances <= upper_bounds[query_idx])
        query_idx = query_idx[candidates]
        centroid_idx = centroid_idx[candidates]
        distances = distances[candidates]

    min_distances = np.minimum.reduceat(distances, run_starts(query_idx))
    nearest = np.flatnonzero(distances == min_distances[query_idx])
    return centroid_idx[nearest[run_starts(query_idx[nearest])]], min_distances // len(
        coeff_pairs
    )


def _embedding_as_doubles() -> Column:
    return F.col("embedding").cast("array<double>")


def _filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(
        F.forall(_embedding_as_doubles(), lambda x: F.abs(x) < math.inf)
    )


def _update_centroids(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    n_parts, n_entries, subvector_dim = codebooks.entries.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts * n_entries, subvector_dim), np.int64)
        counts = np.zeros(n_parts * n_entries, np.int64)
        for batch in batches:
            for subvectors, indices, _ in codebooks.assign(batch["vector"]):
                flat_indices = indices + np.arange(n_parts)[:, None] * n_entries
                np.add.at(sums, flat_indices, subvectors)
                np.add.at(counts, flat_indices, 1)
        used = np.flatnonzero(counts.repeat(subvector_dim))
        yield pa.record_batch(
            {
                "component": used,
                "total": sums.ravel()[used],
                "n": counts[used // subvector_dim],
            }
        )

    partial_sums = vectors.mapInArrow(
        aggregate_partition, "component bigint, total bigint, n bigint"
    )
    centroids = codebooks.entries.copy()
    for component, total, n in (
        partial_sums.groupBy("component").sum("total", "n").collect()
    ):
        centroids.flat[component] = total // n
    return replace(codebooks, entries=centroids)
