"""Compressing vectors to one small code per part, with exact integer codebooks.

Vectors are cut into parts, and each part is named by the nearest of up to 64
entries of its codebook. The nearest entry is found by slicing and intersecting:
the entries are sorted along each dimension, with a 64-bit mask for every prefix
of that order. The distance to some entry gives a first radius; in each dimension
it selects a range of the sorted coordinates, whose entries are the difference of
two prefix masks. Only entries in the masks of all dimensions can be as near, and
only these are measured. All arithmetic is on integers, so results do not depend
on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.session import materialize
from quoteflow.sources.tables import read_table

#: vector components are kept as whole multiples of 1 / SCALE
SCALE = 256
#: scaled components beyond this size count as this size, so that squared distances fit 64 bits
LARGEST = 1 << 25
PARTS = 16
#: entries of a codebook; one bit each in a mask, so 64 at most
ENTRIES = 64
ROUNDS = 2


class SlicedBook:
    """One part's codebook (entries x dimensions), ready for exact nearest-entry search."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.left_shift(np.uint64(1), order.astype(np.uint64))
        nothing = np.zeros((1, entries.shape[1]), np.uint64)
        self.prefixes = np.concatenate([nothing, np.bitwise_or.accumulate(bits, axis=0)])
        self.order = order

    def _distances(self, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return ((points - self.entries[entries]) ** 2).sum(axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point (the lower of equally near ones) and its squared distance."""
        last = len(self.entries) - 1
        dims = range(points.shape[1])
        above = [np.minimum(np.searchsorted(self.sorted[:, d], points[:, d]), last) for d in dims]
        reach = np.min([self._distances(points, self.order[above[d], d]) for d in dims], axis=0)
        # One more than the rounded root, which may be too small by rounding.
        radius = np.sqrt(reach.astype(np.float64)).astype(np.int64) + 1

        candidates = np.full(len(points), ~np.uint64(0))
        for d in dims:
            low = np.searchsorted(self.sorted[:, d], points[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], points[:, d] + radius, "right")
            candidates &= self.prefixes[high, d] ^ self.prefixes[low, d]

        best = np.full(len(points), np.iinfo(np.int64).max)
        nearest = np.zeros(len(points), np.int64)
        rows = np.arange(len(points))
        while len(rows):
            left = candidates[rows]
            lowest = left & (~left + np.uint64(1))
            entry = np.bitwise_count(lowest - np.uint64(1)).astype(np.int64)
            distance = self._distances(points[rows], entry)
            better = distance < best[rows]
            best[rows[better]], nearest[rows[better]] = distance[better], entry[better]
            candidates[rows] = left ^ lowest
            rows = rows[left != lowest]
        return nearest, best


class Codebooks(NamedTuple):
    """Integer codebooks: parts x entries x dimensions of a part."""

    entries: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code (one entry number per part) and squared distance of each integer vector, part by part."""
        parts = vectors.reshape(len(vectors), len(self.entries), -1)
        found = [SlicedBook(book).nearest(parts[:, p]) for p, book in enumerate(self.entries)]
        codes, errors = (np.stack(values, axis=1) for values in zip(*found))
        return codes, errors

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that codes stand for, in the original scale."""
        described = self.entries[np.arange(codes.shape[1]), codes]
        return described.reshape(len(codes), -1) / SCALE

    def sha256(self) -> str:
        """Hex digest of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def finite(vector: Column) -> Column:
    """Whether a vector is there and has neither null nor non-finite components."""
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & real, F.lit(False))


def scaled(embeddings: pa.Array, dims: int) -> np.ndarray:
    """Arrow lists of numbers as rows of ``dims`` integers, filled up with zeros."""
    lengths = pc.list_value_length(embeddings).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    out = np.zeros((len(lengths), dims), np.int64)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.clip(values, -LARGEST, LARGEST)
    return out


def _cell_totals(books: Codebooks, dims: int):
    """Sums the parts assigned to each entry over a whole task; the last number of an entry counts them."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.entries.shape
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            vectors = scaled(batch.column(0), dims)
            codes, _ = books.encode(vectors)
            counted = np.concatenate(
                [vectors.reshape(len(vectors), parts, width), np.ones((len(vectors), parts, 1), np.int64)], axis=2
            )
            np.add.at(totals, (np.arange(parts), codes), counted)
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals.ravel()[cells])], names=["cell", "total"])

    return add_up


def train(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks fitted on all of ``vectors`` (``vec_id``, ``embedding``), or None without a usable one.

    They start as the parts of the vectors with the smallest ids. In each round
    every part goes to its nearest entry, and each entry becomes the mean of its
    parts, rounded down; entries without parts stay. Tasks add up their rows, so
    only one number per component and task is shuffled, and only the codebooks
    reach the driver.
    """
    if not 1 <= entries <= ENTRIES:
        raise ValueError(f"a codebook has 1 to {ENTRIES} entries")
    usable = vectors.where(finite(F.col("embedding"))).select("vec_id", "embedding")
    longest = usable.agg(F.max(F.size("embedding"))).first()[0]
    if longest is None:
        return None
    dims = max(1, -(-longest // parts)) * parts
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toArrow()
    start = scaled(first.column("embedding").combine_chunks(), dims)
    books = Codebooks(start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy())
    for _ in range(rounds):
        sums = usable.select("embedding").mapInArrow(_cell_totals(books, dims), "cell long, total long")
        cells = sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        totals = np.zeros(books.entries.shape[:2] + (books.entries.shape[2] + 1,), np.int64)
        totals.ravel()[cells.column("cell").to_numpy()] = cells.column("total").to_numpy()
        counts = totals[:, :, -1:]
        books = Codebooks(np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books.entries))
    return books


def encode(vectors: DataFrame, books: Codebooks, keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The columns in ``keep``, ``code`` (one byte per part) and ``error`` (squared distance, in scaled units).

    Vectors that are null or hold null or non-finite components are left out.
    Shorter vectors count as filled up with zeros, repeated rows stay, and
    further columns do not matter.
    """
    dims = books.entries.shape[0] * books.entries.shape[2]
    kept = vectors.where(finite(F.col("embedding"))).select(*keep, F.col("embedding").alias("_embedding"))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, embeddings = batch.columns
            codes, errors = books.encode(scaled(embeddings, dims))
            code = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*others, code, pa.array(errors.sum(axis=1))], names=[*keep, "code", "error"])

    fields = [f"`{field.name}` {field.dataType.simpleString()}" for field in kept.schema.fields[:-1]]
    return kept.mapInArrow(encode_batches, ", ".join([*fields, "code binary", "error long"]))


def compress_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings as codes, with their errors, the errors of their labels and a digest of the codebooks."""
    vectors = read_table(spark, tables, "embeddings")
    books = train(vectors)
    if books is None:
        nothing = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
        return spark.createDataFrame([], nothing)
    codes = materialize(encode(vectors, books, keep=("vec_id", "label")))
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(books.sha256()).alias("codebooks_sha256"),
    )
