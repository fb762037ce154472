"""Byte-level BPE: texts to token ids and back.

The new words of a batch of texts are encoded together. All their bytes lie in
one row of symbols, and an index leads from each possible merge to the places
where its pair occurs. Merges are replayed in rank order; each one touches only
its own places and their neighbours. A word is encoded once per worker,
however often it occurs.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from quoteflow.llm.word_numbers import WordNumbers
from quoteflow.sources.tables import read_table

#: what separates a text into the pieces that are encoded on their own
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: a worker that knows more distinct words than this forgets them before its next batch
KNOWN_WORDS = 250_000
#: and so does one that keeps more token ids, which a few very long words can have
KNOWN_TOKENS = 2_000_000
#: characters of text that are encoded together
STRETCH_CHARS = 2_000_000


class ByteBpe:
    """A vocabulary of byte strings whose ids are also the ranks of the merges that make them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(pattern).findall
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self._forget()

    @cached_property
    def _merges(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens that merge, sorted, and what each makes."""
        ranks = self.ranks
        merges = {
            (ranks[token[:cut]] << 32) + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        pairs = np.array(sorted(merges), np.int64)
        return pairs, np.array([merges[pair] for pair in pairs.tolist()], np.int64)

    @cached_property
    def _parts_of_lower(self) -> set[int]:
        """Tokens that are part of a merge with a lower rank than their own."""
        pairs, merged = self._merges
        parts = np.concatenate([pairs >> 32, pairs & 0xFFFFFFFF])
        return set(parts[np.tile(merged, 2) < parts].tolist())

    def _forget(self) -> None:
        self._words = WordNumbers()
        self._ids = np.empty(0, np.int32)
        self._ends = np.zeros(1, np.int64)

    def _merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token made of each pair of tokens, or -1. Word ends (negative) merge with nothing."""
        pairs = (left << 32) + right
        known, merged = self._merges
        at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        return np.where((known[at] == pairs) & (left >= 0) & (right >= 0), merged[at], -1)

    def encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words, one after another, and how many each word has.

        The lowest merge of all comes first, in all its places at once; of places
        that overlap, as in a run of one character, every other one from the left.
        Only if the new token may allow a lower merge, which then precedes the
        next place of a word, the places of a word are merged one by one.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        word_of = np.repeat(np.arange(len(words)), lengths)
        symbols = np.full(len(word_of) + 1, -1, np.int64)
        starts = np.cumsum(lengths) - lengths
        raw = np.frombuffer(b"\0".join([*words, b""]), np.uint8)
        symbols[:-1] = self._byte_ids[raw]
        symbols[starts + lengths - 1] = -1
        for number, word in enumerate(words):
            if len(word) > 1 and (whole := self.ranks.get(word)) is not None:
                symbols[starts[number] : starts[number] + len(word)] = -2
                symbols[starts[number]] = whole
        after = np.arange(1, len(symbols) + 1)
        before = np.arange(-1, len(symbols) - 1)

        merged = self._merge(symbols[:-1], symbols[1:])
        found = np.flatnonzero(merged >= 0)
        found = found[np.argsort(merged[found], kind="stable")]
        first = np.flatnonzero(np.diff(merged[found], prepend=-1))
        places = {int(merged[p[0]]): [p] for p in np.split(found, first[1:]) if len(p)}
        queue = list(places)
        heapq.heapify(queue)

        def put(rank: int, at: np.ndarray) -> None:
            if rank not in places:
                places[rank] = []
                heapq.heappush(queue, rank)
            places[rank].append(at)

        while queue:
            rank = heapq.heappop(queue)
            at = np.unique(np.concatenate(places.pop(rank)))
            at = at[symbols[at] >= 0]
            at = at[self._merge(symbols[at], symbols[after[at]]) == rank]
            if rank in self._parts_of_lower:
                repeated = np.diff(word_of[at], prepend=-1) == 0
                if repeated.any():
                    put(rank, at[repeated])
                    at = at[~repeated]
            elif len(at):
                places_before = np.arange(len(at))
                starts_run = np.concatenate([[True], after[at[:-1]] != at[1:]])
                run_start = np.maximum.accumulate(np.where(starts_run, places_before, 0))
                at = at[(places_before - run_start) % 2 == 0]
            second = after[at]
            symbols[at], symbols[second] = rank, -2
            following = after[second]
            after[at], before[following] = following, at
            previous = before[at]
            previous_or_end = np.where(previous >= 0, previous, len(symbols) - 1)
            left = np.concatenate([previous_or_end, at])
            new = self._merge(symbols[left], symbols[np.concatenate([at, following])])
            left, new = left[new >= 0], new[new >= 0]
            if len(new):
                order = np.argsort(new, kind="stable")
                left, new = left[order], new[order]
                first = np.flatnonzero(np.diff(new, prepend=-1))
                for start, end in zip(first.tolist(), [*first[1:].tolist(), len(new)]):
                    put(int(new[start]), left[start:end])
        kept = symbols[:-1] >= 0
        return symbols[:-1][kept].astype(np.int32), np.bincount(word_of[kept], minlength=len(words))

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, one after another, and how many each text has."""
        if len(self._words) > KNOWN_WORDS or len(self._ids) > KNOWN_TOKENS:
            self._forget()
        known = len(self._words)
        numbers = [self._words.numbers(self.pieces(text)) for text in texts]
        new = self._words.since(known)
        if new:
            ids, counts = self.encode_words([word.encode() for word in new])
            self._ids = np.concatenate([self._ids, ids])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(counts)])
        encoded = [self._tokens_of(words) for words in numbers]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.concatenate([np.empty(0, np.int32), *encoded]), counts

    def _tokens_of(self, words: np.ndarray) -> np.ndarray:
        """The ids of numbered words, put together."""
        starts = self._ends[words]
        counts = self._ends[words + 1] - starts
        ends = np.cumsum(counts)
        return self._ids[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.token_bytes.__getitem__, ids))


@cache
def load(ranks_path: str) -> ByteBpe:
    """The vocabulary stored at ``ranks_path``: a base64 token and its rank on each line. Kept per process."""
    with open(ranks_path, "rb") as lines:
        return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def default_ranks() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def _stretches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``STRETCH_CHARS`` of text (its last column), a long text by itself."""
    lengths = pc.fill_null(pc.utf8_length(batch.columns[-1]), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(lengths) - 1) // STRETCH_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def encode(
    documents: DataFrame,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    ranks_path: str | None = None,
    verify: bool = False,
) -> DataFrame:
    """The columns in ``keep`` and ``ids``, the token ids of the whole text, for each row of ``documents``.

    Null and empty texts have no ids. Strings that look like special tokens are
    ordinary text. With ``verify``, the ids are decoded again where they are made,
    and ``decodes`` says whether that gives the text. The rank file must be
    readable on every executor. ``keep`` must not name ``ids`` or ``decodes``;
    other columns of ``documents`` do not matter.
    """
    path = ranks_path or default_ranks()
    kept = documents.select(*keep)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            for part in _stretches(batch):
                *others, texts = part.columns
                ids, counts = bpe.encode(text.as_py() or "" for text in texts)
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(ids))
                made = [lists]
                if verify:
                    decoded = (bpe.decode(row.values.to_numpy().tolist()) for row in lists)
                    same = [text == (given.as_py() or "").encode() for text, given in zip(decoded, texts)]
                    made.append(pa.array(same, pa.bool_()))
                yield pa.RecordBatch.from_arrays([*others, *made], names=names)

    added = [StructField("ids", ArrayType(IntegerType())), StructField("decodes", BooleanType())][: 1 + verify]
    names = [*keep, *(field.name for field in added)]
    schema = StructType([*kept.schema.fields, *added])
    return documents.select(*keep, F.col(text_col).alias("_text")).mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, ids_col: str = "ids", ranks_path: str | None = None) -> DataFrame:
    """``encoded`` and ``decoded``, the bytes its ids stand for."""
    path = ranks_path or default_ranks()

    @F.arrow_udf("binary")
    def to_bytes(ids: pa.Array) -> pa.Array:
        bpe = load(path)
        return pa.array([bpe.decode(row.values.to_numpy().tolist() if row.is_valid else ()) for row in ids], pa.binary())

    return encoded.withColumn("decoded", to_bytes(F.col(ids_col)))


def encoded_digests(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Per document: number of tokens, and SHA-256 digests of its ids and of the bytes decoded from them."""
    return decode(encode(documents, ranks_path=ranks_path), ranks_path=ranks_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents encoded and decoded again, as counts and digests."""
    return encoded_digests(read_table(spark, tables, "documents"))
