"""Near-duplicate embeddings by product quantisation.

Vectors are sorted into inverted lists around coarse centres. What is left of a
vector beside its centre is cut into subspaces, each stored as one byte that
names a codebook entry. Every vector looks through the lists nearest to it: a
table of its distances to all codebook entries gives the distance to a stored
vector by one lookup per subspace. Whatever may be near enough, given how
exactly the codes describe the vector, is compared again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.components import connected_components
from quoteflow.session import materialize
from quoteflow.sources.tables import read_table

MIN_COSINE = 0.95
#: vectors that centres and codebooks are fitted on; all vectors are indexed
FIT_VECTORS = 20_000
VECTORS_PER_LIST = 250
MOST_LISTS = 1024
PROBES = 8
SUBSPACES = 8
CODES = 64
#: stored vectors, and searching vectors, that meet in one task
BLOCK = 2048
#: exact comparisons held in memory at a time
PAIRS_AT_ONCE = 100_000


class Quantiser(NamedTuple):
    """Coarse centres (lists x dims) and codebooks (subspaces x codes x dims per subspace)."""

    centres: np.ndarray
    books: np.ndarray

    def nearest_lists(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest lists of each vector, nearest first."""
        order = np.argsort(_distances(vectors, self.centres), axis=1, kind="stable")
        return order[:, :count].astype(np.int32)

    def encode(self, vectors: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code bytes of vectors in their lists, and how far off the described vectors are."""
        rest = (vectors - self.centres[lists]).reshape(len(vectors), len(self.books), -1)
        codes = np.stack([_distances(rest[:, s], book).argmin(axis=1) for s, book in enumerate(self.books)], axis=1)
        described = np.stack([book[codes[:, s]] for s, book in enumerate(self.books)], axis=1)
        return codes.astype(np.uint8), np.sqrt(((rest - described) ** 2).sum(axis=(1, 2)))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``."""
    return np.maximum((a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1), 0)


def _k_means(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    centres = points[np.linspace(0, len(points) - 1, count).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        order = np.argsort(nearest, kind="stable")
        used, starts = np.unique(nearest[order], return_index=True)
        centres[used] = np.add.reduceat(points[order], starts) / np.diff([*starts, len(points)])[:, None]
    return centres


def fit(sample: np.ndarray, vectors: int) -> Quantiser:
    """Fit centres and codebooks on unit vectors; ``vectors`` is how many will be indexed."""
    lists = int(np.clip(vectors // VECTORS_PER_LIST, 1, min(MOST_LISTS, len(sample))))
    centres = _k_means(sample, lists)
    rest = sample - centres[_distances(sample, centres).argmin(axis=1)]
    parts = rest.reshape(len(sample), SUBSPACES, -1)
    return Quantiser(centres, np.stack([_k_means(parts[:, s], min(CODES, len(sample))) for s in range(SUBSPACES)]))


def _unit(embeddings: pd.Series, dims: int) -> np.ndarray:
    """Unit vectors of embeddings, filled up with zeros."""
    vectors = np.zeros((len(embeddings), dims))
    for row, values in enumerate(embeddings):
        vectors[row, : len(values)] = values / np.abs(values).max()
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matches(min_cosine: float, quantiser: Quantiser, dims: int):
    """Finds, in one block of a list, the links between searching and stored vectors."""
    reach = np.sqrt(max(0.0, 2 - 2 * min_cosine))

    def match(block: pd.DataFrame) -> pd.DataFrame:
        stored, searching = block[block["stored"]], block[~block["stored"]]
        if not len(stored) or not len(searching):
            return pd.DataFrame({"id": [], "links": [], "label": []})
        centre = quantiser.centres[int(block["list"].iloc[0])]
        a, b = _unit(searching["vector"], dims), _unit(stored["vector"], dims)
        codes = np.frombuffer(b"".join(stored["codes"]), np.uint8).reshape(len(b), -1)
        limit = (reach + stored["error"].to_numpy() + 1e-6) ** 2
        ids_a, ids_b = searching["id"].to_numpy(), stored["id"].to_numpy()
        size_a, size_b = searching["copies"].to_numpy(), stored["copies"].to_numpy()
        own_a = searching["lists"].map(lambda x: x[0]).to_numpy()
        lists_b = np.array([np.resize(x, PROBES) for x in stored["lists"]])

        links_a, links_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        found: list[np.ndarray] = []
        rows = max(1, PAIRS_AT_ONCE // len(b))
        for start in range(0, len(a), rows):
            part = a[start : start + rows]
            rest = (part - centre).reshape(len(part), len(quantiser.books), -1)
            table = np.stack([_distances(rest[:, s], book) for s, book in enumerate(quantiser.books)])
            far = sum(table[s][:, codes[:, s]] for s in range(len(table)))
            i, j = np.nonzero(far <= limit)
            cosine = np.einsum("ij,ij->i", part[i], b[j])
            i = i + start
            near = (cosine >= min_cosine) & (ids_a[i] != ids_b[j])
            i, j = i[near], j[near]
            links_a += np.bincount(i, size_b[j], len(a)).astype(np.int64)
            # A stored vector that searches the other's list as well counts this link there.
            unseen = ~(lists_b[j] == own_a[i][:, None]).any(axis=1)
            links_b += np.bincount(j[unseen], size_a[i[unseen]], len(b)).astype(np.int64)
            found.append(np.stack([i, j + len(a)]))
        ids = np.concatenate([ids_a, ids_b])
        labels = _labels(ids, np.concatenate(found, axis=1))
        links = np.concatenate([links_a, links_b])
        told = (links > 0) | (labels != ids)
        return pd.DataFrame({"id": ids, "links": links, "label": labels})[told]

    return match


def _labels(ids: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The smallest id that each position reaches over ``pairs`` of positions."""
    labels = ids.copy()
    while True:
        lowest = np.minimum(labels[pairs[0]], labels[pairs[1]])
        after = labels.copy()
        np.minimum.at(after, pairs[0], lowest)
        np.minimum.at(after, pairs[1], lowest)
        if (after == labels).all():
            return labels
        labels = after


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept`` for each row of ``vectors`` (``vec_id``, ``embedding``).

    Two rows are linked when the cosine of their embeddings is at least
    ``min_cosine``. Equal embeddings are compared once and counted by number.
    Embeddings without a direction have no links and are kept. Shorter
    embeddings count as filled up with zeros. Crowded lists are cut into
    blocks, so no task holds a whole list, and links are summed up inside a
    block instead of being written out pair by pair.
    """
    vectors = vectors.select("vec_id", "embedding")
    classes = vectors.where(usable(F.col("embedding"))).groupBy("embedding")
    classes = classes.agg(F.min("vec_id").alias("lowest"), F.count(F.lit(1)).alias("copies"))
    classes = materialize(
        classes.select(F.xxhash64("embedding").alias("id"), "lowest", "copies", F.size("embedding").alias("dims"), F.col("embedding").cast("array<double>").alias("vector"))
    )
    count, longest = classes.agg(F.count(F.lit(1)), F.max("dims")).first()
    linked = _linked_classes(classes, count, -(-longest // SUBSPACES) * SUBSPACES, min_cosine) if count else None
    rows = vectors.withColumn("id", F.when(usable(F.col("embedding")), F.xxhash64("embedding"))).select("vec_id", "id")
    if linked is None:
        linked = classes.select("id", F.lit(0).alias("n_links"), F.col("lowest").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(linked, "id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def _linked_classes(classes: DataFrame, count: int, dims: int, min_cosine: float) -> DataFrame:
    """``id``, ``n_links`` and ``component_id`` of each class of equal vectors."""
    sample = classes.orderBy(F.xxhash64("id")).limit(FIT_VECTORS).select("vector").toArrow().to_pandas()
    quantiser = fit(_unit(sample["vector"], dims), count)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            unit = _unit(batch["vector"], dims)
            lists = quantiser.nearest_lists(unit, PROBES)
            codes, error = quantiser.encode(unit, lists[:, 0])
            yield batch.assign(lists=list(lists), codes=[c.tobytes() for c in codes], error=error)

    fields = "id long, copies long, vector array<double>"
    indexed = materialize(
        classes.select("id", "copies", "vector").mapInPandas(index, f"{fields}, lists array<int>, codes binary, error double")
    )
    stored = indexed.withColumn("list", F.col("lists")[0]).withColumn("stored", F.lit(True))
    searching = indexed.withColumn("list", F.explode("lists")).withColumn("stored", F.lit(False))
    blocks = {
        side: F.create_map(*(F.lit(int(x)) for row in rows.groupBy("list").count().collect() for x in (row[0], -(-row[1] // BLOCK))))
        for side, rows in (("stored", stored), ("searching", searching))
    }

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Put a row into one block of its own side, and send it to every block of the other."""
        mine = F.pmod(F.xxhash64("id"), F.element_at(blocks[own], F.col("list")))
        theirs = F.explode(F.sequence(F.lit(0), F.coalesce(F.element_at(blocks[other], F.col("list")), F.lit(1)) - 1))
        return rows.withColumn(f"{own}_block", mine.cast("int")).withColumn(f"{other}_block", theirs)

    both = spread(stored, "stored", "searching").unionByName(spread(searching, "searching", "stored"))
    found = materialize(
        both.groupBy("list", "stored_block", "searching_block").applyInPandas(
            _matches(min_cosine, quantiser, dims), "id long, links long, label long"
        )
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("label").alias("b")))
    labelled = (
        classes.join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    lowest = labelled.groupBy("component").agg(F.min("lowest").alias("component_id"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    return labelled.join(lowest, "component").select("id", n_links.alias("n_links"), "component_id")


def link_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings with their near-duplicate links and groups."""
    return near_duplicates(read_table(spark, tables, "embeddings"))
