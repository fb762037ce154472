"""Near-duplicate documents by SimHash and Golay-code keys.

A fingerprint has 64 bits: the majority of the hashes of the text's word
shingles. Texts are near duplicates when their fingerprints differ in at most
three bits. To find those pairs without comparing all, a fingerprint is cut
into three segments. Three differing bits leave two segments with at most one
each, so every pair is found through two segments whose nearest Golay codewords
agree with one of those around the other's segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.components import connected_components
from quoteflow.llm.golay import LENGTH, codeword_indices
from quoteflow.session import new_run_dir
from quoteflow.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
SEGMENTS = 3
_KEY_TYPE = "bits long, low boolean, key long"


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text, as a signed long.

    Words are separated by ASCII white space and A-Z are lower-cased. A bit is
    set when more than half of the shingles' hashes have it. A text with fewer
    words than a shingle counts as one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def with_fingerprint(documents: DataFrame, text_col: str, name: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` and the fingerprint of every whole text as column ``name``."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return documents.withColumn(name, fingerprint(F.col(text_col)))


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keys of each fingerprint for every pair of segments.

    One side of a match (``low``) gives all codewords around its first segment
    with the nearest to its second, the other side the reverse. If both
    segments differ in at most one bit, the two sides share a key.
    """
    for batch in batches:
        bits = batch["bits"].to_numpy(np.int64)
        segments = [codeword_indices((bits.view(np.uint64) >> np.uint64(i * LENGTH)).astype(np.int64) & (1 << LENGTH) - 1) for i in range(SEGMENTS)]
        for table, (first, second) in enumerate(combinations(segments, 2)):
            for low, a, b in ((True, first, second[:, :1]), (False, first[:, :1], second)):
                keys = (np.int64(table) << 24) + (a << 12) + b
                rows = pd.DataFrame({"bits": np.repeat(bits, keys.shape[1]), "low": low, "key": keys.ravel()})
                yield rows.drop_duplicates()


def linked_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs ``a`` < ``b`` of different fingerprints (column ``bits``) at most ``max_distance`` bits apart."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find pairs up to {MAX_DISTANCE} bits apart, not {max_distance}")
    distinct = fingerprints.select("bits").where("bits is not null").distinct()
    keys = distinct.mapInPandas(_keys, _KEY_TYPE)
    one = keys.where("low").select(F.col("bits").alias("a"), "key")
    other = keys.where("not low").select(F.col("bits").alias("b"), "key")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return one.join(other, "key").where(close & (F.col("a") != F.col("b"))).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def duplicate_groups(fingerprinted: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Per fingerprint (``bits``) its group: ``component``, the smallest fingerprint reachable over links, and ``component_id``, the smallest ``doc_id``.

    Only ``component`` tells groups apart: ids can be missing or repeated.
    ``fingerprinted`` has ``doc_id`` and ``bits`` and is read more than once.
    Documents with one fingerprint are joined up before any link is followed,
    so copies cost nothing however many there are.
    """
    members = fingerprinted.groupBy("bits").agg(F.min("doc_id").alias("lowest"))
    links = connected_components(linked_fingerprints(fingerprinted, max_distance))
    grouped = members.join(links, F.col("bits") == F.col("node"), "left").select(
        "bits", "lowest", F.coalesce("component", "bits").alias("component")
    )
    lowest = grouped.groupBy("component").agg(F.min("lowest").alias("component_id"))
    return grouped.join(lowest, "component").select("bits", "component", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``documents`` with one document of every group of near duplicates, the one with the smallest ``doc_id``.

    All columns are kept as they are. Repeated rows count as duplicates, as do
    all texts without words. Documents without an id stay only where no other
    member of their group has one.
    """
    spark = documents.sparkSession
    stored = f"{new_run_dir(spark, 'near-duplicates')}/documents"
    packed = documents.select(F.struct("*").alias("document"), "doc_id", "text")
    with_fingerprint(packed, "text", "bits").drop("text").write.parquet(stored)
    packed = spark.read.parquet(stored)
    groups = duplicate_groups(packed.select("doc_id", "bits"), max_distance)
    kept = packed.join(groups.withColumnRenamed("bits", "group_bits"), F.col("bits") == F.col("group_bits"))
    kept = kept.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return kept.dropDuplicates(["component"]).select("document.*")


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its fingerprint and the group of near duplicates it belongs to."""
    stored = f"{new_run_dir(spark, 'fingerprints')}/fingerprints"
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    with_fingerprint(documents, "text", "bits").select("doc_id", "bits").write.parquet(stored)
    fingerprinted = spark.read.parquet(stored)
    return fingerprinted.join(duplicate_groups(fingerprinted), "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
