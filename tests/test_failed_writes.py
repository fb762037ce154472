"""Stores stay readable and writable when a write fails half way."""

from __future__ import annotations

import datetime as dt

import pytest

from quoteflow.schema import RAW_FIELDS, WIDE_SCHEMA
from quoteflow.session import Storage
from quoteflow.sinks import history_files
from quoteflow.sinks.wide import ParquetWideStore
from quoteflow.sources.history_files import read_history


def history(spark, price):
    rows = [(code, 1, *[price] * len(RAW_FIELDS)) for code in ("AAA", "BBB")]
    return spark.createDataFrame(rows, ["code", "line_no", *RAW_FIELDS])


def prices(spark, root):
    return {r["code"]: r["GiaDongCua"] for r in read_history(spark, root).collect()}


class FailingMoves:
    """A file system whose n-th rename fails."""

    def __init__(self, fs, fails_at):
        self.fs, self.left = fs, fails_at

    def __getattr__(self, name):
        return getattr(self.fs, name)

    def rename(self, source, target):
        self.left -= 1
        return False if self.left == 0 else self.fs.rename(source, target)


@pytest.mark.parametrize("fails_at", [1, 2, 3, 4])
def test_every_symbol_stays_readable_when_a_move_fails(spark, scratch_dir, monkeypatch, fails_at):
    root = f"{scratch_dir}/history"
    history_files.write_history(history(spark, "1"), root)

    def storage(session, path):
        made = Storage(session, path)
        made.fs = FailingMoves(made.fs, fails_at)
        return made

    with monkeypatch.context() as patched:
        patched.setattr(history_files, "Storage", storage)
        with pytest.raises(OSError):
            history_files.write_history(history(spark, "2"), root)
    assert set(prices(spark, root)) == {"AAA", "BBB"}
    history_files.write_history(history(spark, "3"), root)
    assert prices(spark, root) == {"AAA": "3", "BBB": "3"}


def test_an_interrupted_swap_is_undone_by_the_next_write(spark, scratch_dir):
    root = f"{scratch_dir}/history"
    history_files.write_history(history(spark, "1"), root)
    files = Storage(spark, root)
    files.fs.mkdirs(files.Path(f"{root}/_replaced-x"))
    files.fs.rename(files.Path(f"{root}/code=AAA"), files.Path(f"{root}/_replaced-x/code=AAA"))
    history_files.write_history(history(spark, "2").where("code = 'BBB'"), root)
    assert prices(spark, root) == {"AAA": "1", "BBB": "2"}


def test_the_wide_store_takes_writes_after_a_failed_one(spark, scratch_dir):
    store = ParquetWideStore(f"{scratch_dir}/wide")
    row = [("AAA", dt.date(2024, 1, 5), *[None] * (len(WIDE_SCHEMA) - 2))]
    files = Storage(spark, store.root)
    files.fs.mkdirs(files.Path(f"{store.root}/version=000000001"))
    store.write(spark.createDataFrame(row, WIDE_SCHEMA))
    assert store.read(spark).count() == 1


def test_headers_may_list_any_number_of_other_columns(spark, scratch_dir):
    names = [f"other{i}" for i in range(30)] + RAW_FIELDS
    frame = spark.createDataFrame([tuple(str(i) for i in range(len(names)))], names)
    frame.write.option("header", True).csv(f"{scratch_dir}/wide-files/code=AAA")
    assert prices(spark, f"{scratch_dir}/wide-files") == {"AAA": str(names.index("GiaDongCua"))}
