"""Toxicity scores from character n-grams.

A text's features are the character n-grams of its distinct words, each scaled
by how much more often it occurs in toxic texts than in others (the logarithm of
naive Bayes count ratios). A logistic classifier over these features gives the
score. It is trained on a bounded sample of labelled texts and then applied to
every document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.word_numbers import WordNumbers
from quoteflow.sources.tables import read_table

NGRAMS = (3, 4, 5, 6)
BUCKET_BITS = 20
#: labelled texts used for training, for each of the two labels
TRAINING_TEXTS = 3000
THRESHOLD = 0.3
SMOOTHING = 0.5
LEAST_TEXTS = 3
LEAST_RATIO = 1.0
PENALTY = 1e-3
MOMENTUM = 0.9
STEPS = 300
#: a worker that knows more distinct words than this forgets them before its next texts
KNOWN_WORDS = 300_000
#: texts a worker takes at once, which bounds the n-grams it holds
TEXTS_AT_ONCE = 500


class ToxicityModel(NamedTuple):
    """Weight of each n-gram bucket (0 for those that tell nothing) and the bias."""

    weights: np.ndarray
    bias: float


def distinct_words(text: str | None) -> set[str]:
    """The lower-cased words of a text, each once."""
    return set((text or "").lower().split())


def word_ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every n-gram in ``words``, and the position of its word.

    A blank before and after the word counts as a character, so n-grams tell
    where words begin and end.
    """
    points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    blank = points == 32
    word_of = np.cumsum(blank) - 1
    rolling, inside = points.copy(), np.ones(len(points), bool)
    buckets, owners = [], []
    for n in range(2, min(NGRAMS[-1], len(points)) + 1):
        if n > 2:  # characters between the first and the last must belong to one word
            inside = inside[:-1] & ~blank[n - 2 : len(points) - 1]
        else:
            inside = inside[:-1]
        rolling = rolling[:-1] * np.uint32(0x01000193) + points[n - 1 :]
        if n in NGRAMS:
            mixed = (rolling ^ rolling >> np.uint32(15)) * np.uint32(0x9E3779B1)
            buckets.append((mixed >> np.uint32(32 - BUCKET_BITS))[inside])
            owners.append(word_of[: len(inside)][inside])
    if not buckets:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    return np.concatenate(buckets), np.concatenate(owners)


def fit(texts: Iterable[str | None], toxic: np.ndarray) -> ToxicityModel:
    """Train on texts with labels 0 and 1. With texts of one label only, every score is about that label.

    A feature's value is its log-count ratio times the number of distinct words
    of the text that have the n-gram. N-grams that are rare, or about as common
    in both kinds of text, are left out.
    """
    toxic = np.asarray(toxic, np.float64)
    buckets = 1 << BUCKET_BITS
    of_label = np.bincount(toxic.astype(int), minlength=2)
    if not of_label.all():
        return ToxicityModel(np.zeros(buckets, np.float32), float(np.log((of_label[1] + 0.1) / (of_label[0] + 0.9))))
    vocabulary = WordNumbers()
    words = [vocabulary.numbers(distinct_words(text)) for text in texts]
    bucket, owner = word_ngrams(list(vocabulary))
    bucket = bucket[np.argsort(owner, kind="stable")]
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(vocabulary)))])
    del owner

    def ngrams(own: np.ndarray) -> np.ndarray:
        return np.concatenate([np.empty(0, np.uint32), *(bucket[ends[w] : ends[w + 1]] for w in own)])

    counts = np.zeros((2, buckets))
    for own, label in zip(words, toxic.astype(int)):
        counts[label, np.unique(ngrams(own))] += 1
    rates = (counts + SMOOTHING) / (of_label[:, None] + 2 * SMOOTHING)
    ratio = np.log(rates[1] / rates[0])
    telling = (np.abs(ratio) >= LEAST_RATIO) & (counts.sum(axis=0) >= LEAST_TEXTS)

    features = [np.unique(found[telling[found]], return_counts=True) for found in map(ngrams, words)]
    row = np.repeat(np.arange(len(words)), [len(found) for found, _ in features])
    found = np.concatenate([found for found, _ in features])
    value = ratio[found] * np.concatenate([times for _, times in features])
    column = (np.cumsum(telling) - 1)[found]
    size = int(telling.sum())
    importance = 0.5 / of_label[toxic.astype(int)]
    step = 4.0 / max(1.0, float(np.quantile(np.bincount(row, value**2, len(words)), 0.9)))
    weights, slope, bias, slope_bias = np.zeros(size), np.zeros(size), 0.0, 0.0
    for _ in range(STEPS):
        raw = np.bincount(row, value * weights[column], len(words)) + bias
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic) * importance
        slope = MOMENTUM * slope + np.bincount(column, value * error[row], size) + PENALTY * weights
        slope_bias = MOMENTUM * slope_bias + error.sum()
        weights -= step * slope
        bias -= 0.1 * slope_bias
    full = np.zeros(buckets, np.float32)
    full[telling] = weights * ratio[telling]
    return ToxicityModel(full, float(bias))


class Scorer:
    """Scores texts with a model; the score of a word is worked out once and remembered."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.words, self.values = WordNumbers(), np.empty(0)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        return np.concatenate([np.empty(0), *(self._scores(some) for some in batched(texts, TEXTS_AT_ONCE))])

    def _scores(self, texts: tuple[str | None, ...]) -> np.ndarray:
        if len(self.words) > KNOWN_WORDS:
            self._forget()
        numbers = [self.words.numbers(distinct_words(text)) for text in texts]
        new = self.words.since(len(self.values))
        if new:
            bucket, owner = word_ngrams(new)
            self.values = np.concatenate([self.values, np.bincount(owner, self.model.weights[bucket], len(new))])
        raw = np.array([self.values[own].sum() for own in numbers], np.float64) + self.model.bias
        return 1 / (1 + np.exp(-np.clip(raw, -500, 500)))


def train(documents: DataFrame, labels: DataFrame, texts_per_label: int = TRAINING_TEXTS) -> ToxicityModel:
    """Train on at most ``texts_per_label`` documents of each label, picked by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other rows are left out).
    The picked ids are few whatever the size of the tables, so they are sent to
    the documents, and only the distinct words of the picked texts reach the driver.
    """

    @F.pandas_udf("string")
    def each_word_once(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: " ".join(distinct_words(text)))

    order = F.xxhash64("doc_id")
    of_label = (labels.where(F.col("toxic") == label).select("doc_id", "toxic") for label in (0, 1))
    picked = [rows.orderBy(order, "doc_id").limit(texts_per_label) for rows in of_label]
    texts = documents.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    texts = texts.select(each_word_once("text").alias("words"), F.col("toxic").cast("int"))
    rows = texts.limit(2 * texts_per_label).toArrow()
    return fit((words.as_py() for words in rows["words"]), rows["toxic"].to_numpy())


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability (0 to 1) that a whole text is toxic; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model)
        for texts in batches:
            yield pd.Series(scorer.scores(texts))

    return score(text)


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` scored below ``threshold`` by a model trained on ``labels``; all columns stay as they are."""
    model = train(documents, labels)
    return documents.where(toxicity_score(F.col("text"), model) < threshold)


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents scored. A quarter, chosen by a checksum of the id, is held out of the training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    documents = read_table(spark, tables, "documents")
    labels = read_table(spark, tables, "labels")
    model = train(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
