"""Packed sequences read back piece by piece. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from quoteflow.llm import packing

DOCUMENT = "doc_id long, text string, length string, ids string"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


def check_pieces(pieces, expected, size):
    """Every document is there once, in order, and sequences have no gaps; gives their lengths."""
    documents, sequences = {}, {}
    for piece in pieces:
        documents.setdefault(piece["doc_id"], []).append(piece)
        sequences.setdefault(piece["sequence_id"], []).append(piece)
    assert documents.keys() == expected.keys()
    for doc_id, ids in expected.items():
        mine = sorted(documents[doc_id], key=lambda p: p["start"])
        read = b"".join(bytes(p["ids"]) for p in mine)
        assert np.frombuffer(read, "<u4").tolist() == ids
        assert [p["start"] for p in mine] == [0, *accumulate(p["length"] for p in mine[:-1])]
        assert {p["doc_tokens"] for p in mine} == {len(ids)}
    for sequence in sequences.values():
        sequence.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in sequence] == [0, *accumulate(p["length"] for p in sequence[:-1])]
    lengths = [sum(p["length"] for p in s) for s in sequences.values()]
    assert max(lengths) <= size
    return lengths


@pytest.mark.parametrize("size,partitions", [(2048, 1), (64, 4)])
def test_all_ids_are_packed_once_with_little_padding(spark, tokenizer, size, partitions):
    rng = random.Random(1)
    words = "river stone market É漢字 🙂 window 1234 don't".split()
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(400)]
    texts += [None, "", " " * 400_000, "a" * 100_000, "a<|endoftext|>b", texts[0], "\n" * 300_000 + "x"]
    rows = [(i, text, "extra", "extra") for i, text in enumerate(texts)] + [(None, "no id", None, None)]
    documents = spark.createDataFrame(rows, DOCUMENT).repartition(partitions)
    expected = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text, *_ in rows}
    lengths = check_pieces(packing.pack(documents, size, most_open=16).collect(), expected, size)
    padding = sum(size - n for n in lengths if n & (n - 1))
    assert padding <= packing.MOST_PADDING * len(lengths) and padding < 0.03 * sum(lengths)


def test_documents_that_fit_stay_whole():
    windows = packing.Windows(size=100, most_open=2, most_padding=5)

    def put(doc_id, length):
        return [[(p.doc_id, len(p.ids)) for p in w] for w in windows.place(packing.Piece(doc_id, 0, np.zeros(length), length))]

    assert put(1, 60) == [] and put(2, 70) == []
    assert put(3, 30) == [[(2, 70), (3, 30)]]  # best fit, and full
    assert put(4, 97) == []
    assert put(5, 50) == [[(4, 97)]]  # the fullest is as good as full
    assert put(6, 60) == [[(1, 60), (6, 40)]]  # the fullest is filled up first
    assert [[p.doc_id for p in w] for w in windows.left_open()] == [[5, 6]]


def test_tails_have_lengths_that_need_no_padding():
    windows = [[packing.Piece(i, 0, np.arange(n), n)] for i, n in enumerate([90, 41, 60, 100])]
    lengths = [sum(len(p.ids) for p in w) for w in packing.joined(windows, 128)]
    assert lengths == [128, 128, 32, 2, 1]


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], DOCUMENT)).count() == 0
