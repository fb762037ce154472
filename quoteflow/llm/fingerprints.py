"""SimHash fingerprints of texts, and search for all fingerprints within a Hamming radius.

Every word of a text is a term. A term's hash votes on each bit of the
fingerprint, for it where the hash has a one and against it where it has a
zero. A term weighs as much as it has characters beyond three, and at least 1:
long words say more about a text than the short ones that all texts share, but
a text can consist of short words only.

All of it is plain DataFrame expressions. The votes of two bits are counted in
one 64-bit sum (32 bits each, enough for any text, as its weights add up to no more
than its length), so a text costs 64 sums for its 128 bits.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMMON_LENGTH = 3
HALF = 32
LOW_HALF = (1 << HALF) - 1
ONE_IN_EACH_HALF = (1 << HALF) | 1
WORD_GAP = r"[\x20\x09-\x0D]+"


def fingerprints(texts: DataFrame, keys: Sequence[str], text_col: str = "text", words: int = 2) -> DataFrame:
    """``keys`` and ``bits``, an array of ``words`` longs, for each text.

    ``keys`` must tell the rows apart; rows that share all keys are taken as
    parts of one text. Null, empty and blank texts get all zeros. Terms are
    counted before the shuffle, so one short row per text is exchanged and
    neither long nor repeated texts burden a single task.
    """
    terms = texts.select(*keys, F.explode(F.split(F.coalesce(F.col(text_col), F.lit("")), WORD_GAP)).alias("term"))
    weight = F.when(F.col("term") == "", 0).otherwise(F.greatest(F.length("term") - COMMON_LENGTH, F.lit(1))).cast("long")
    hashed = terms.select(
        *keys, weight.alias("weight"), *(F.xxhash64("term", F.lit(n)).alias(f"hash{n}") for n in range(words))
    )
    votes = [
        F.sum(F.shiftrightunsigned(f"hash{n}", bit).bitwiseAND(F.lit(ONE_IN_EACH_HALF)) * F.col("weight")).alias(f"v{n}_{bit}")
        for n in range(words)
        for bit in range(HALF)
    ]
    counted = hashed.groupBy(*keys).agg(F.sum("weight").alias("total"), *votes)

    def bit(votes_for: Column, at: int) -> Column:
        return F.shiftleft((votes_for * 2 > F.col("total")).cast("long"), at)

    def word(n: int) -> Column:
        low = [bit(F.col(f"v{n}_{b}").bitwiseAND(F.lit(LOW_HALF)), b) for b in range(HALF)]
        high = [bit(F.shiftrightunsigned(f"v{n}_{b}", HALF), b + HALF) for b in range(HALF)]
        return reduce(lambda a, b: a.bitwiseOR(b), low + high)

    return counted.select(*keys, F.array(*(word(n) for n in range(words))).alias("bits"))


def as_hex(bits: Column, words: int = 2) -> Column:
    """The fingerprint as lower-case hexadecimal digits, 16 for each long."""
    return F.lower(F.concat(*(F.lpad(F.hex(bits[n]), 16, "0") for n in range(words))))


def distance(a: Column, b: Column, words: int = 2) -> Column:
    """Number of bits in which two fingerprints differ."""
    return reduce(lambda x, y: x + y, (F.bit_count(a[n].bitwiseXOR(b[n])) for n in range(words)))


def likeness(a: Column, b: Column, words: int = 2) -> Column:
    """1 for equal fingerprints, 0 for opposite ones."""
    return 1 - distance(a, b, words) / F.lit(64.0 * words)


def _tables(bits: Column, radius: int, words: int) -> Column:
    """The fingerprint's key in every permuted table.

    The bits are cut into ``radius + 2`` blocks. Fingerprints within the radius
    differ in at most ``radius`` blocks, so at least two blocks agree: there is
    one table for each pair of blocks, keyed by those two blocks.
    """
    width = 64 * words // (radius + 2)
    as_bits = F.concat(*(F.lpad(F.bin(bits[n]), 64, "0") for n in range(words)))
    last = radius + 1
    blocks = [F.substring(as_bits, 1 + i * width, width if i < last else 64 * words) for i in range(radius + 2)]
    return F.array(*(F.xxhash64(F.lit(i * 64 + j), blocks[i], blocks[j]) for i, j in combinations(range(radius + 2), 2)))


def within_radius(queries: DataFrame, index: DataFrame, radius: int, words: int = 2) -> DataFrame:
    """All pairs (``query``, ``found``) of fingerprints at most ``radius`` bits apart.

    Both inputs have a column ``bits``. Equal fingerprints are looked up once,
    so pass any number of copies; join the result back on the fingerprints.
    A fingerprint that is on both sides finds itself. Null fingerprints find nothing.
    """

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        distinct = rows.where(F.col("bits").isNotNull()).select(F.col("bits").alias(name)).distinct()
        return distinct.select(name, F.explode(_tables(F.col(name), radius, words)).alias("key"))

    return (
        keyed(queries, "query")
        .join(keyed(index, "found"), "key")
        .where(distance(F.col("query"), F.col("found"), words) <= radius)
        .select("query", "found")
        .distinct()
    )
