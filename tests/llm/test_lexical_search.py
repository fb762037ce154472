"""Ranked lexical search against scoring every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from quoteflow.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
DOCUMENT = "doc_id long, text string, score string, rank long"


def plain_ranking(documents, items, best):
    """Every item's best documents, by scoring all of them."""
    found = [(doc, Counter(TERM.findall((text or "").translate(LOWER)))) for doc, text in documents]
    found = [(doc, terms, sum(terms.values())) for doc, terms in found if terms]
    number, total = len(found), sum(length for _, _, length in found)
    holders = Counter(term for _, terms, _ in found for term in terms)
    ranking = []
    for item, text in set(items):
        scores = []
        for doc, terms, length in found:
            score = 0
            for term in set(TERM.findall((text or "").translate(LOWER))) & set(terms):
                rarity = math.floor(1000 * math.log((2 * number + 2) / (2 * holders[term] + 1)))
                score += rarity * (10**9 * terms[term] // (1000 * terms[term] + 20 * (50 + 50 * length * number // total)))
            if score > 0:
                scores.append((-score, doc is None, doc))
        ranking += [(item, place, doc, -score) for place, (score, _, doc) in enumerate(sorted(scores)[:best], 1)]
    return Counter(ranking)


@pytest.fixture(scope="module")
def made():
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)] + ["É漢字", "x y", "Don", "t", "42"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=rng.randint(1, 90))) for _ in range(900)]
    texts += [None, "", "?!", texts[0], texts[0], "long W1, w2. " * 90_000, "w" * 3_000_000]
    items = [(i, " ".join(rng.choices(words, weights, k=rng.randint(1, 40)))) for i in range(40)]
    items += [(40, None), (41, ""), (42, "nowhere"), (43, "DON'T"), items[0], (None, "w1 w2")]
    return [*enumerate(texts), (None, texts[3])], items


@pytest.mark.parametrize("best", [1, 7, 50])
def test_ranking_is_that_of_scoring_all(spark, made, best):
    documents, items = made
    rows = spark.createDataFrame([(*row, "extra", 0) for row in documents], DOCUMENT).repartition(3)
    queries = spark.createDataFrame([(*row, "extra") for row in items], "item_id long, text string, doc_id string")
    found = lexical_search.best_documents(rows, queries, best).collect()
    assert Counter(map(tuple, found)) == plain_ranking(documents, items, best)


def test_items_searched_in_blocks_are_ranked_alike(spark, made, monkeypatch):
    documents, items = made
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 15)
    rows = spark.createDataFrame([(*row, "extra", 0) for row in documents], DOCUMENT)
    found = lexical_search.best_documents(rows, spark.createDataFrame(items, "item_id long, text string"), 5).collect()
    assert Counter(map(tuple, found)) == plain_ranking(documents, items, 5)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a word", "", 0)], DOCUMENT)
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.best_documents(documents.limit(0), items).count() == 0
    assert lexical_search.best_documents(documents, items.limit(0)).count() == 0
    assert lexical_search.best_documents(documents, items.selectExpr("item_id", "'?' AS text")).count() == 0
