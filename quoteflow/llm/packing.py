"""Packing documents into token sequences of one size with little padding.

Each task keeps a fixed number of open windows and puts every document, in the
order it comes, where it fits best. When it fits nowhere, the fullest window is
closed; a gap of more than a few tokens in it is first filled with the start of
the document. The windows still open at the end of all tasks are merged by the
same rule in groups of bounded size. What a group has left is joined and cut into
full windows, and its tail into sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quoteflow.llm.byte_bpe import SPLIT_PATTERN
from quoteflow.session import new_run_dir
from quoteflow.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
#: the id that ends each document
END_ID = 1
OPEN_WINDOWS = 64
#: a window that lacks no more tokens than this is closed as it is
MOST_PADDING = 8
#: tokens of open windows that are merged in one task
MERGED_TOKENS = 4_000_000
#: a task hands on finished pieces when they hold this many tokens
TOKENS_AT_ONCE = 2_000_000

PIECE_FIELDS = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """A run of a document's token ids."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` ids, and the rest."""
        return self._replace(ids=self.ids[:length]), self._replace(start=self.start + length, ids=self.ids[length:])


class Windows:
    """Open windows of ``size`` tokens, at most ``most_open`` at a time."""

    def __init__(self, size: int = SEQUENCE_TOKENS, most_open: int = OPEN_WINDOWS, most_padding: int = MOST_PADDING):
        self.size, self.most_open, self.most_padding = size, most_open, most_padding
        self._gaps: list[tuple[int, int]] = []
        self._pieces: dict[int, list[Piece]] = {}
        self._opened = 0

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Put a piece into the open windows; gives the windows that this closes."""
        while len(piece.ids) >= self.size:
            full, piece = piece.cut(self.size)
            yield [full]
        while len(piece.ids):
            best = bisect_left(self._gaps, (len(piece.ids), -1))
            if best < len(self._gaps):
                gap, window = self._gaps.pop(best)
            elif len(self._gaps) < self.most_open:
                gap, window = self.size, self._opened
                self._pieces[window] = []
                self._opened += 1
            else:
                gap, window = self._gaps.pop(0)
                if gap > self.most_padding:
                    start, piece = piece.cut(gap)
                    self._pieces[window].append(start)
                yield self._pieces.pop(window)
                continue
            self._pieces[window].append(piece)
            if gap > len(piece.ids):
                insort(self._gaps, (gap - len(piece.ids), window))
            else:
                yield self._pieces.pop(window)
            return

    def left_open(self) -> Iterator[list[Piece]]:
        """The windows that are still open, fullest first; none are open afterwards."""
        for _, window in self._gaps:
            yield self._pieces.pop(window)
        self._gaps = []


def joined(windows: Iterable[list[Piece]], size: int = SEQUENCE_TOKENS) -> Iterator[list[Piece]]:
    """The pieces of windows one after another, cut into full windows and a tail of powers of two."""
    windows = [*windows]
    left = sum(len(piece.ids) for window in windows for piece in window)
    room = sequence = None
    for window in windows:
        for piece in window:
            while len(piece.ids):
                if not room:
                    room, sequence = min(size, 1 << (left.bit_length() - 1)) if left < size else size, []
                part, piece = piece.cut(min(room, len(piece.ids)))
                sequence.append(part)
                room -= len(part.ids)
                left -= len(part.ids)
                if not room:
                    yield sequence


class Encoder:
    """Token ids of texts by a byte-level BPE tokenizer file.

    The ids are those of the ``tokenizers`` library without added special
    tokens. ``tiktoken`` finds the same ids several times faster, but refuses
    very long runs of white space; such texts go through the former.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        special = {token.content: number for number, token in self._tokenizer.get_added_tokens_decoder().items()}
        # Printable characters stand for their own byte in the file, the others for the remaining bytes in order.
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [byte for byte in range(256) if byte not in own]
        byte_of = {chr(byte): byte for byte in own} | {chr(256 + n): byte for n, byte in enumerate(rest)}
        ranks = {
            bytes(map(byte_of.__getitem__, token)): number
            for token, number in self._tokenizer.get_vocab(with_added_tokens=False).items()
            if token not in special
        }
        self._fast = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str, end_id: int) -> np.ndarray:
        """The ids of a text and ``end_id``, as little-endian 32-bit numbers."""
        try:
            ids = self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.append(np.asarray(ids, "<u4"), np.array([end_id], "<u4"))


@cache
def load(path: str) -> Encoder:
    """The tokenizer file at ``path``, read once per process."""
    return Encoder(path)


def _columns(windows: list[tuple[int, list[Piece]]]) -> dict[str, list]:
    """The pieces of numbered windows as columns."""
    columns = {field.split()[0]: [] for field in PIECE_FIELDS.split(", ")}
    for number, window in windows:
        offset = 0
        for piece in window:
            row = (piece.doc_id, piece.start, len(piece.ids), piece.ids.tobytes(), piece.doc_tokens, number, offset)
            for column, value in zip(columns.values(), row):
                column.append(value)
            offset += len(piece.ids)
    return columns


def pack(
    documents: DataFrame,
    size: int = SEQUENCE_TOKENS,
    most_open: int = OPEN_WINDOWS,
    end_id: int = END_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers, and
    ``doc_tokens`` counts the document's. Each document is its whole text's ids
    and ``end_id``; null and empty texts are that id alone. Rows are packed one
    by one, so repeated rows and rows without ``doc_id`` are packed as they are,
    and further columns do not matter. An empty table gives no rows. Sequences
    are numbered uniquely but not without gaps. The tokenizer file must be
    readable on every executor. Results are stored once in the shared folder.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    spark = documents.sparkSession
    folder = new_run_dir(spark, "packing")
    schema = f"{PIECE_FIELDS}, open boolean"

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows = load(path), Windows(size, most_open)
        number = TaskContext.get().partitionId() << 32
        done, tokens = [], 0

        def batch(finished: list, still_open: bool) -> pa.RecordBatch:
            columns = _columns(finished)
            flags = [still_open] * len(columns["start"])
            types = [pa.binary() if name == "ids" else pa.int64() for name in columns]
            arrays = [pa.array(values, kind) for values, kind in zip(columns.values(), types)]
            return pa.RecordBatch.from_arrays([*arrays, pa.array(flags, pa.bool_())], names=[*columns, "open"])

        for rows in batches:
            for doc_id, text in zip(*rows.columns):
                ids = encoder.ids(text.as_py() or "", end_id)
                for window in windows.place(Piece(doc_id.as_py(), 0, ids, len(ids))):
                    done.append((number, window))
                    number += 1
                    tokens += size
                    if tokens >= TOKENS_AT_ONCE:
                        yield batch(done, False)
                        done, tokens = [], 0
        yield batch(done, False)
        yield batch([*enumerate(windows.left_open(), number)], True)

    packed = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack_rows, schema)
    packed.write.partitionBy("open").option("compression", "zstd").parquet(f"{folder}/packed")
    packed = spark.read.schema(schema).parquet(f"{folder}/packed")
    still_open = packed.where("open").drop("open")
    groups = -(-(still_open.agg(F.sum("length")).first()[0] or 0) // MERGED_TOKENS)

    def merge(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        merging = Windows(size, most_open)
        rows = rows.sort_values(["length", "sequence_id", "offset"], ascending=[False, True, True])
        pieces = (
            Piece(None if pd.isna(row.doc_id) else int(row.doc_id), row.start, np.frombuffer(row.ids, "<u4"), row.doc_tokens)
            for row in rows.itertuples()
        )
        closed = [window for piece in pieces for window in merging.place(piece)]
        closed += joined(merging.left_open(), size)
        merged = pd.DataFrame(_columns([*enumerate(closed, (1 << 62) + (group[0] << 32))]))
        return merged.astype({"doc_id": "Int64"})

    group = F.pmod(F.xxhash64("sequence_id"), F.lit(max(groups, 1))).alias("group")
    merged = still_open.groupBy(group).applyInPandas(merge, PIECE_FIELDS)
    merged.write.option("compression", "zstd").parquet(f"{folder}/merged")
    return packed.where("not open").drop("open").unionByName(spark.read.parquet(f"{folder}/merged"))


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed, with a CRC-32 of each piece's ids in place of the ids."""
    pieces = pack(read_table(spark, tables, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
