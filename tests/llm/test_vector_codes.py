import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import get_executed_plan, with_conflicting_columns
from tests.support.rows import assert_same_rows, table
from zonetally.llm import queries
from zonetally.llm.vector_codes import (
    decode_vector,
    encode_vectors,
    nearest_entries,
    read_codebooks,
    train_codebooks,
    walsh_transform,
    with_label_errors,
    write_codebooks,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_codes(rows, n_parts=16, n_entries=64, n_iterations=2):
    """Return the codebooks and each valid row's (ID, code, error, label error), using brute-force search."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    width = math.ceil(max([1, *(len(row[1]) for row in valid_rows)]) / n_parts)
    int_vectors = [
        [math.floor(256 * x) for x in row[1]] + [0] * (n_parts * width - len(row[1]))
        for row in valid_rows
    ]

    def find_nearest(subvector, codebook):
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, entry)), index)
            for index, entry in enumerate(codebook)
        )

    codebooks, assignments = [], []
    for start in range(0, n_parts * width, width):
        subvectors = [vector[start : start + width] for vector in int_vectors]
        codebook = subvectors[:n_entries]
        for _ in range(n_iterations):
            clusters = [[] for _ in codebook]
            for subvector in subvectors:
                clusters[find_nearest(subvector, codebook)[1]].append(subvector)
            codebook = [
                [sum(values) // len(cluster) for values in zip(*cluster)] or centroid
                for cluster, centroid in zip(clusters, codebook)
            ]
        codebooks.append(codebook)
        assignments.append(
            [find_nearest(subvector, codebook) for subvector in subvectors]
        )
    encoded = [
        (bytes(index for _, index in matches), sum(error for error, _ in matches))
        for matches in zip(*assignments)
    ]
    label_errors = Counter()
    for row, (_, error) in zip(valid_rows, encoded):
        label_errors[row[2]] += error
    return codebooks, [
        (row[0], *encoding, label_errors[row[2]])
        for row, encoding in zip(valid_rows, encoded)
    ]


def edge_case_vectors(dim):
    rng = random.Random(dim)
    rows = [
        (n, [rng.randint(-3, 3) / 512 for _ in range(dim)], rng.choice([0, 1, None]))
        for n in range(150)
    ]
    invalid_vectors = [None, [0.5, None], [math.nan], [math.inf], [-math.inf, 0.0]]
    rows += [(-number, vector, 1) for number, vector in enumerate(invalid_vectors)]
    return [
        *rows,
        rows[3],
        rows[3],
        (2, [-900.25] * dim, 7),
        (None, [0.1], None),
        (400, [], 0),
        (None, None, None),
    ]


@pytest.mark.parametrize("size", [1, 2, 4, 8, 32])
def test_walsh_transform_is_orthogonal_and_in_sequency_order(size):
    basis = walsh_transform(np.eye(size, dtype=np.int64))
    assert (basis @ basis.T == size * np.eye(size)).all()
    assert (np.diff(basis, axis=1) != 0).sum(axis=1).tolist() == list(range(size))


@pytest.mark.parametrize("width", [1, 2, 3, 4, 7, 16])
@pytest.mark.parametrize("spread", [2, 10**7])
def test_pruned_search_returns_nearest_entry_with_lowest_index(width, spread):
    subvectors, entries = np.split(
        np.random.default_rng(width).integers(-spread, spread, (600, width)), [536]
    )
    distances = ((subvectors[:, None] - entries) ** 2).sum(axis=2)
    indexes, errors = nearest_entries(subvectors, entries)
    assert (indexes == distances.argmin(axis=1)).all() and (
        errors == distances.min(axis=1)
    ).all()


@pytest.mark.parametrize(
    "rows",
    [
        edge_case_vectors(12),
        edge_case_vectors(18),
        edge_case_vectors(4)[:5],
        [(1, [], 1)],
        [(1, None, 1)],
        [],
    ],
)
def test_codes_match_brute_force_reference(spark, no_broadcasts, rows):
    vectors = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, rows).repartition(5)
    ).selectExpr("*", "1 AS code", "2 AS Error")
    expected_codebooks, expected = reference_codes(rows, n_parts=4, n_entries=8)
    codebooks = train_codebooks(vectors, n_parts=4, n_entries=8)
    encoded = with_label_errors(encode_vectors(vectors, codebooks))
    assert codebooks.entries.tolist() == expected_codebooks
    assert encoded.columns == [*vectors.columns[:-2], "code", "error", "label_error"]
    assert_same_rows(encoded.select("vec_id", "code", "error", "label_error"), expected)


def test_error_column_equals_squared_reconstruction_error(spark):
    vectors = table(spark, VECTORS_SCHEMA, edge_case_vectors(12)[:150])
    codebooks = train_codebooks(vectors, n_parts=3, n_entries=20)
    encoded = encode_vectors(vectors, codebooks).withColumn(
        "restored", decode_vector("code", codebooks)
    )
    assert "Exchange" not in get_executed_plan(encoded)
    for row in encoded.collect():
        pairs = zip(row.embedding, row.restored, strict=True)
        assert sum((math.floor(256 * x) - y) ** 2 for x, y in pairs) == row.error


def test_rejects_components_that_would_overflow(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        train_codebooks(table(spark, VECTORS_SCHEMA, [(1, [1e30] * 16, 0)]))


def test_embedding_codes_query_matches_reference_on_sample_data(spark, small_data):
    codebooks, encoded = reference_codes(
        list(
            zip(*pq.read_table(f"{small_data}/embeddings.parquet").to_pydict().values())
        )
    )
    digest = sha256(
        ",".join(
            str(x) for codebook in codebooks for entry in codebook for x in entry
        ).encode()
    ).hexdigest()
    expected = [
        (vec_id, code.hex(), *errors, digest) for vec_id, code, *errors in encoded
    ]
    assert_same_rows(queries.embedding_codes(spark, small_data), expected)


@pytest.mark.parametrize("n_rows", [0, 40])
def test_reloaded_codebooks_produce_identical_codes(spark, out_dir, n_rows):
    vectors = table(
        spark,
        VECTORS_SCHEMA,
        [(n, [math.sin(n * i) for i in range(10)], 0) for n in range(n_rows)],
    )
    trained = train_codebooks(vectors, n_parts=4, n_entries=8, scale=100)
    write_codebooks(spark, trained, out_dir)
    reloaded = read_codebooks(spark, out_dir)
    assert reloaded.scale == 100 and np.array_equal(reloaded.entries, trained.entries)
    assert (
        encode_vectors(vectors, reloaded).collect()
        == encode_vectors(vectors, trained).collect()
    )
