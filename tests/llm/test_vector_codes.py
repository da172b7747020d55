"""Vector codes against plain rounds of assigning and averaging."""

from __future__ import annotations

import numpy as np
import pytest

from lakeshore.llm.vector_codes import compress_vectors, embedding_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, parts int"


def _expected(vectors, positions, size, rounds):
    parts = np.floor(np.array(vectors, float) * 4096).astype(np.int64).reshape(len(vectors), positions, -1)
    books = parts[:size].transpose(1, 0, 2).copy()

    def apart():
        return np.stack([((parts[:, p, None] - books[p][None]) ** 2).sum(2) for p in range(positions)], 1)

    for _ in range(rounds):
        nearest = apart().argmin(2)
        for p in range(positions):
            for entry in range(books.shape[1]):
                own = nearest[:, p] == entry
                if own.any():
                    books[p, entry] = parts[own, p].sum(0) // own.sum()
    return apart().argmin(2), apart().min(2).sum(1), books


@pytest.mark.parametrize("n, rounds", [(700, 6), (9, 3), (1, 2)])
def test_codes_equal_plain_rounds(spark, n, rounds):
    rng = np.random.default_rng(n)
    vectors = np.float32(rng.integers(-3, 4, (n, 16)) * 0.25 + 0.01 * rng.standard_normal((n, 16)))
    # Repeated vectors tie.
    vectors[n // 2 :: 3] = vectors[0]
    rows = [(i, v.tolist(), i % 3 or None, "c", 1) for i, v in enumerate(vectors)]
    odd = [None, [], [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1e9] * 16, [1.0] * 8]
    rows += [(10_000 + i, v, 1, "c", 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    codes, books = compress_vectors(table, positions=4, rounds=rounds)
    wanted, errors, entries = _expected(vectors, 4, 16, rounds)
    assert sorted((r.vec_id, bytes(r.codes), r.error) for r in codes.collect()) == [
        (i, bytes(c.tolist()), e) for i, (c, e) in enumerate(zip(wanted, errors.tolist()))
    ]
    assert (books.entries == entries).all()


def test_no_vectors(spark):
    codes, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert codes.count() == 0 and books.entries.size == 0
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 9, 1, "", 1)], SCHEMA))


def test_errors_of_labels(spark, odd):
    rows = embedding_codes(spark, odd).collect()
    by_label = {}
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()}
    for row in rows:
        by_label[labels[row.vec_id]] = by_label.get(labels[row.vec_id], 0) + row.error
    assert None in by_label and all(r.label_error == by_label[labels[r.vec_id]] and len(r.code) == 16 for r in rows)
