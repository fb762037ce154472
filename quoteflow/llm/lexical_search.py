"""The best documents for each item of a query set, by the words they share.

One pass over the texts keeps, per document, only the words that items hold, and
gives the corpus statistics. The search then runs over that small index. Each task
builds a tree over a batch of documents, whose nodes hold the greatest weight of
every word below them, and meets it with a tree over the items, whose nodes hold
all words below them. The weights of an item node's words in a document node
cannot be exceeded by any pair of the two. If that is below the weakest of the
scores that the items have in their lists already, all pairs are left out at once.
A search over a small part of the documents gives the first such scores, so that
tasks start with useful bounds and hand on few rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quoteflow.session import materialize
from quoteflow.sources.tables import read_table

BEST = 50
#: items, and characters of items, that are searched at once; more are searched in turn
ITEMS_AT_ONCE = 2000
ITEM_CHARS_AT_ONCE = 10_000_000
#: one in so many documents gives the first scores to beat
PROBE = 32
#: bytes of text whose words are in memory at a time
STRETCH = 1 << 20
#: document weights (documents x words) that are in memory at a time
CELLS = 4_000_000
DOCUMENTS_PER_LEAF = 32
ITEMS_PER_LEAF = 8
#: stands for a missing doc_id, so that such documents come last among equals
NO_ID = 2**63 - 1

INDEX_FIELDS = "doc long, length long, words array<int>, counts array<long>"

#: ASCII letters in lower case, digits and all bytes of other characters; the rest separates terms
_TERM_BYTES = bytes(byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in bytes(range(256)).lower())


def terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded length."""
    raw = text.encode().translate(_TERM_BYTES)
    start = 0
    while start < len(raw):
        end = raw.find(b" ", start + STRETCH)
        end = end if end >= 0 else len(raw)
        yield raw[start:end].split()
        start = end


class ItemNode(NamedTuple):
    """Items (by number), the words that any of them holds, and which item of a leaf holds which."""

    items: np.ndarray
    words: np.ndarray
    children: tuple[ItemNode, ...]
    holds: np.ndarray | None


def item_tree(held: Sequence[np.ndarray], items: np.ndarray | None = None) -> ItemNode:
    """A tree over items given by their distinct words: those that share a common word stay together."""
    items = np.arange(len(held)) if items is None else items
    words, counts = np.unique(np.concatenate([held[i] for i in items]), return_counts=True)
    if len(items) <= ITEMS_PER_LEAF:
        return ItemNode(items, words, (), np.stack([np.isin(words, held[i]) for i in items], axis=1).astype(np.float64))
    share = counts / len(items)
    with_word = np.zeros(len(items), bool)
    if len(words):
        dividing = words[np.abs(share - 0.5).argmin()]
        with_word = np.array([dividing in held[i] for i in items])
    if not 0.1 < with_word.mean() < 0.9:
        with_word = np.arange(len(items)) < len(items) // 2
    return ItemNode(items, words, (item_tree(held, items[with_word]), item_tree(held, items[~with_word])), None)


class DocumentNode(NamedTuple):
    """Documents (by row) and the greatest weight of every word in them."""

    rows: np.ndarray
    maxima: np.ndarray
    children: tuple[DocumentNode, ...]


def document_tree(weights: np.ndarray, rows: np.ndarray | None = None) -> DocumentNode:
    """A tree over documents (rows of ``weights``), halved between two that have little in common."""
    rows = np.arange(len(weights)) if rows is None else rows
    if len(rows) <= DOCUMENTS_PER_LEAF:
        return DocumentNode(rows, weights[rows].max(axis=0), ())
    here = weights[rows]
    one = here[here.sum(axis=1).argmax()]
    likeness = here @ one
    other = here[likeness.argmin()]
    order = np.argsort(likeness - here @ other, kind="stable")
    del here
    halves = tuple(document_tree(weights, rows[half]) for half in np.array_split(order, 2))
    return DocumentNode(rows, np.maximum(halves[0].maxima, halves[1].maxima), halves)


class BestLists:
    """The best documents of each item so far, and the score that a further one must reach."""

    def __init__(self, weakest: np.ndarray, best: int):
        self.weakest = np.maximum(weakest, 1).astype(np.float64)
        self.best = best
        self._found: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in weakest]
        self._sizes = np.zeros(len(weakest), np.int64)

    def add(self, item: int, docs: np.ndarray, scores: np.ndarray) -> None:
        """Put scored documents on an item's list."""
        self._found[item].append((docs, scores))
        self._sizes[item] += len(docs)
        if self._sizes[item] >= self.best:
            self.weakest[item] = max(self.weakest[item], self.of(item)[1][-1])

    def of(self, item: int) -> tuple[np.ndarray, np.ndarray]:
        """An item's best documents and their scores, best first; equal scores by document."""
        docs, scores = (np.concatenate(part) for part in zip(*self._found[item]))
        order = np.lexsort((docs, -scores))[: self.best]
        self._found[item] = [(docs[order], scores[order])]
        self._sizes[item] = len(order)
        return self._found[item][0]

    def columns(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, document and score of everything on the lists."""
        full = [item for item, found in enumerate(self._found) if found]
        lists = [self.of(item) for item in full]
        items = np.repeat(np.array(full, np.int64), [len(docs) for docs, _ in lists])
        docs, scores = (np.concatenate([np.empty(0, np.int64), *part]) for part in (zip(*lists) if lists else ((), ())))
        return items, docs, scores.astype(np.int64)


def search_trees(items: ItemNode, documents: DocumentNode, weights: np.ndarray, docs: np.ndarray, lists: BestLists) -> None:
    """Put every document on the lists that it belongs on, leaving out pairs of nodes that cannot matter."""
    waiting = [(items, documents)]
    while waiting:
        some, under = waiting.pop()
        maxima = under.maxima[some.words]
        if some.holds is None:
            if maxima.sum() >= lists.weakest[some.items].min():
                # The half of the documents with the greater bound is searched first.
                halves = sorted(under.children or (under,), key=lambda node: node.maxima[some.words].sum())
                waiting += [(child, half) for half in halves for child in some.children]
            continue
        open_items = np.flatnonzero(maxima @ some.holds >= lists.weakest[some.items])
        if not len(open_items):
            continue
        if under.children:
            waiting += [(some, half) for half in sorted(under.children, key=lambda node: node.maxima[some.words].sum())]
            continue
        scores = weights[np.ix_(under.rows, some.words)] @ some.holds[:, open_items]
        for column, item in enumerate(some.items[open_items].tolist()):
            enough = np.flatnonzero(scores[:, column] >= lists.weakest[item])
            if len(enough):
                lists.add(item, docs[under.rows[enough]], scores[enough, column])


class Statistics(NamedTuple):
    """Documents with terms, all their terms, and in how many documents each item word is."""

    documents: int
    terms: int
    holders: np.ndarray

    def weights(self, lengths: np.ndarray, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What each word adds to a document's score, from the document's length and the word's count in it."""
        ratio = (2 * self.documents + 2) / (2 * self.holders + 1)
        rarity = np.array([math.floor(1000 * math.log(x)) for x in ratio.tolist()], np.int64)
        length = 50 + 50 * lengths * self.documents // self.terms
        return rarity[words] * (1_000_000_000 * counts // (1000 * counts + 20 * length))


def _index(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with terms: its number of terms, and how often it has which words of the vocabulary."""

    def find_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.get
        for batch in batches:
            docs, lengths, words, counts, ends = [], [], [], [], [0]
            for doc, text in zip(*batch.columns):
                found, length = Counter(), 0
                for stretch in terms(text.as_py()):
                    found.update(map(number, stretch))
                    length += len(stretch)
                if length:
                    found.pop(None, None)
                    docs.append(doc.as_py())
                    lengths.append(length)
                    words.extend(found)
                    counts.extend(found.values())
                    ends.append(len(words))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, t)) for x, t in ((words, pa.int32()), (counts, pa.int64()))]
            columns = [pa.array(docs, pa.int64()), pa.array(lengths, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "length", "words", "counts"])

    identified = documents.where("text is not null").select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "text")
    return materialize(identified.mapInArrow(find_words, INDEX_FIELDS))


def _search(index: DataFrame, tree: ItemNode, statistics: Statistics, weakest: np.ndarray, best: int) -> DataFrame:
    """``item``, ``doc`` and ``score`` of each item's best documents."""
    width = len(statistics.holders)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = BestLists(weakest, best)
        step = max(DOCUMENTS_PER_LEAF, CELLS // max(width, 1))
        for batch in batches:
            for start in range(0, len(batch), step):
                docs, lengths, words, counts = batch.slice(start, step).columns
                sizes = np.diff(words.offsets.to_numpy())
                rows = np.repeat(np.arange(len(docs)), sizes)
                columns, often = words.flatten().to_numpy(), counts.flatten().to_numpy()
                weights = np.zeros((len(docs), width))
                weights[rows, columns] = statistics.weights(lengths.to_numpy()[rows], columns, often)
                search_trees(tree, document_tree(weights), weights, docs.to_numpy(), lists)
        yield pa.RecordBatch.from_arrays([*map(pa.array, lists.columns())], names=["item", "doc", "score"])

    found = index.mapInArrow(search_batches, "item long, doc long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return found.withColumn("rank", rank).where(F.col("rank") <= best)


def _best_for_block(documents: DataFrame, items: list, best: int) -> DataFrame | None:
    """The best documents for items that fit in memory, or None if none has a term."""
    vocabulary: dict[bytes, int] = {}
    held = []
    for item in items:
        words = {word for stretch in terms(item["text"] or "") for word in stretch}
        held.append(np.array(sorted(vocabulary.setdefault(word, len(vocabulary)) for word in words), np.int64))
    if not vocabulary:
        return None
    spark = documents.sparkSession
    index = _index(documents, vocabulary)
    totals = index.agg(F.count(F.lit(1)), F.sum("length")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for word, count in index.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holders[word] = count
    statistics = Statistics(totals[0], totals[1] or 1, holders)
    tree = item_tree(held)

    weakest = np.zeros(len(items), np.int64)
    probe = index.where(F.pmod(F.xxhash64("doc"), F.lit(PROBE)) == 0)
    for item, score in _search(probe, tree, statistics, weakest, best).where(F.col("rank") == best).select("item", "score").collect():
        weakest[item] = score
    numbered = spark.createDataFrame([(n, item["item_id"]) for n, item in enumerate(items)], "item long, item_id long")
    doc_id = F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id")
    return _search(index, tree, statistics, weakest, best).join(numbered, "item").select("item_id", "rank", doc_id, "score")


def best_documents(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents for each item.

    Terms are runs of letters, digits and non-ASCII characters, with ASCII
    letters in lower case. An item's words count once each; a document scores by
    how rare they are and how often it has them for its length. Documents without
    any of them are not listed. Equal scores are ranked by ``doc_id``, missing
    ids last. Null and empty texts have no terms. Repeated documents are listed
    as often as they occur; repeated items count once. Further columns do not
    matter. Large sets of items are searched in blocks of bounded size, each of
    which reads the documents once.
    """
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    count, characters = items.agg(F.count(F.lit(1)), F.sum(F.length("text"))).first()
    blocks = max(-(-count // ITEMS_AT_ONCE), -(-(characters or 0) // ITEM_CHARS_AT_ONCE))
    found = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        ranked = _best_for_block(documents, rows, best) if rows else None
        found = found.unionByName(ranked) if ranked is not None else found
    return found


def rank_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return best_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
