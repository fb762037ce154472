"""Vector codes against a plain loop over all entries. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from quoteflow.llm import vector_codes

FIELDS = "vec_id long, embedding array<double>, label int, code string"


def plain_codebooks(parts: np.ndarray, rounds: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codebooks, codes and squared distances by comparing every part with every entry."""
    books = parts[:64].copy()

    def assign():
        distances = ((parts[:, None] - books[None]) ** 2).sum(axis=3)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(rounds):
        nearest, _ = assign()
        for part in range(parts.shape[1]):
            for entry in set(nearest[:, part].tolist()):
                mine = parts[nearest[:, part] == entry, part]
                books[entry, part] = mine.sum(axis=0) // len(mine)
    return (books, *assign())


@pytest.fixture(scope="module")
def made():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 32)).round(2)
    vectors[100:140] = vectors[5]  # ties and repeated vectors
    vectors[200] = 0
    return vectors


def test_nearest_entries_are_those_of_brute_force():
    rng = np.random.default_rng(1)
    for dims, entries, spread in ((1, 64, 5), (4, 64, 300), (3, 7, 2), (8, 1, 50), (4, 64, vector_codes.LARGEST)):
        book = rng.integers(-spread, spread + 1, (entries, dims))
        points = rng.integers(-2 * spread, 2 * spread + 1, (500, dims)).clip(-vector_codes.LARGEST, vector_codes.LARGEST)
        distances = ((points[:, None] - book[None]) ** 2).sum(axis=2)
        nearest, error = vector_codes.SlicedBook(book).nearest(points)
        assert nearest.tolist() == distances.argmin(axis=1).tolist() and error.tolist() == distances.min(axis=1).tolist()


def test_codes_are_those_of_a_plain_loop(spark, made):
    odd = [None, [float("nan")] * 32, [None] * 32, [float("inf")] + [0.0] * 31]
    rows = [(i, v, i % 3 or None, "extra") for i, v in enumerate([*made.tolist(), *odd])]
    vectors = spark.createDataFrame(rows, FIELDS).repartition(5)
    parts = np.floor(made * 256).astype(np.int64).reshape(len(made), 16, -1)
    books, codes, errors = plain_codebooks(parts)

    trained = vector_codes.train(vectors)
    assert (trained.entries == books.transpose(1, 0, 2)).all()
    found = {r["vec_id"]: r for r in vector_codes.encode(vectors, trained).collect()}
    assert sorted(found) == list(range(len(made)))
    assert all(list(found[i]["code"]) == codes[i].tolist() for i in found)
    assert all(found[i]["error"] == errors[i].sum() for i in found)
    described = trained.decode(codes)
    assert ((described * 256 - np.floor(made * 256)) ** 2).sum(axis=1).tolist() == errors.sum(axis=1).tolist()


def test_odd_vectors_have_defined_codes(spark):
    rows = [(None, [1e30, -1e30], None, None), (1, [], 1, None), (1, [0.5], 1, None), (1, [0.5], 1, None)]
    vectors = spark.createDataFrame(rows, FIELDS)
    books = vector_codes.train(vectors)
    assert books.entries.shape == (16, 4, 1)
    assert sorted(r["error"] for r in vector_codes.encode(vectors, books).collect()) == [0, 0, 0, 0]
    assert vector_codes.train(vectors.limit(0)) is None
    with pytest.raises(ValueError):
        vector_codes.train(vectors, entries=65)


def test_stored_embeddings(spark, odd_tables, scratch_dir):
    rows = vector_codes.compress_embeddings(spark, odd_tables).collect()
    labels = {}
    for row in rows:
        labels.setdefault(row["label_error"], 0)
        labels[row["label_error"]] += row["error"]
    assert len({r["codebooks_sha256"] for r in rows}) == 1 and all(len(r["code"]) == 32 for r in rows)
    assert all(total % error == 0 for error, total in labels.items())
    spark.createDataFrame([], FIELDS).write.parquet(f"{scratch_dir}/embeddings.parquet")
    assert vector_codes.compress_embeddings(spark, scratch_dir).count() == 0
