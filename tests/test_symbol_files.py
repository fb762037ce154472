"""Flat per-symbol history files: growing headers, untouched files, failures. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from quoteflow.plans import symbol_files
from quoteflow.schema import RAW_FIELDS
from quoteflow.sinks.history_files import write_symbol_files
from quoteflow.sinks.topic import RecordedTopic
from quoteflow.sources.history_files import read_history

LINES = "code string, line_no long, " + ", ".join(f"{n} string" for n in RAW_FIELDS) + ", extra map<string,string>"
ATTEMPTS = "attempt_id long, code string, page int, attempt int, requested_at timestamp, status int, error string, body string"


def line(code, number, day, price=None, extra=None):
    return (code, number, day, price, *[None] * (len(RAW_FIELDS) - 2), extra or {})


def answer(code, page, rows, error=None):
    body = None if error else json.dumps({"Success": True, "Data": {"Data": rows}}, ensure_ascii=False)
    return (0, code, page, 1, dt.datetime(2024, 1, 9), 200, error, body)


STORED = [
    line("AAA", 1, "05/01/2024", 'say "hi", é\nnext'),
    line("AAA", 2, None, ""),
    line("BB.X Y", 1, "05/01/2024", " 1 "),
    line("CCC", 1, "05/01/2024", "7"),
]


@pytest.fixture()
def root(spark, scratch_dir):
    write_symbol_files(spark.createDataFrame(STORED, LINES), f"{scratch_dir}/files")
    return f"{scratch_dir}/files"


@pytest.fixture(scope="module")
def tickers(spark):
    return spark.createDataFrame([("AAA", None)], "code string, pages_wanted int")


def stored_lines(spark, root):
    rows = symbol_files.read_symbol_files(spark, root).collect()
    return {(r["code"], r["line_no"]): (r["Ngay"], r["GiaDieuChinh"], r["extra"]) for r in rows}


def contents(root):
    return {name: open(f"{root}/{name}", "rb").read() for name in os.listdir(root) if name.endswith(".csv")}


def test_round_trip(spark, root):
    assert sorted(contents(root)) == ["AAA.csv", "BB.X Y.csv", "CCC.csv"]
    assert stored_lines(spark, root) == {(r[0], r[1]): (r[2], r[3], {}) for r in STORED}


def test_headers_grow_and_other_files_stay(spark, root, tickers):
    log = [
        answer("AAA", 1, [{"Ngay": "05/01/2024", "lost": "x"}, {"Ngay": "08/01/2024", "GiaDieuChinh": 9.50, "Note, 1": 'a"b'}]),
        answer("DDD", 1, [{"Ngay": "08/01/2024", "ngay": "", "Zero": None}]),
        answer("CCC", 1, None, error="timeout"),
    ]
    attempts = spark.createDataFrame(log, ATTEMPTS)
    before = contents(root)
    refresh = symbol_files.refresh_symbol_files(spark, tickers, attempts, root)
    assert sorted(refresh.written) == ["AAA.csv", "DDD.csv"]
    assert [(r["code"], r["page"]) for r in refresh.failures.collect()] == [("CCC", 1)]
    after = contents(root)
    assert all(after[name] == before[name] for name in ("BB.X Y.csv", "CCC.csv"))
    assert after["AAA.csv"].decode().splitlines()[0] == ",".join(RAW_FIELDS) + ',"Note, 1",lost'
    lines = stored_lines(spark, root)
    # The fetched row of 5 January loses to the stored one, yet its field is in the header.
    assert lines["AAA", 1] == ("05/01/2024", 'say "hi", é\nnext', {"Note, 1": None, "lost": None})
    assert lines["AAA", 3] == ("08/01/2024", "9.5", {"Note, 1": 'a"b', "lost": None})
    assert lines["DDD", 1] == ("08/01/2024", None, {"ngay": "", "Zero": None})

    later = [answer("AAA", 1, [{"Ngay": "09/01/2024", "Volume": "3"}])]
    symbol_files.refresh_symbol_files(spark, tickers, attempts, root)
    assert stored_lines(spark, root) == lines
    symbol_files.refresh_symbol_files(spark, tickers, spark.createDataFrame(later, ATTEMPTS), root)
    assert stored_lines(spark, root)["AAA", 4] == ("09/01/2024", None, {"Note, 1": None, "Volume": "3", "lost": None})


def test_every_line_is_published_with_its_files_fields(spark, root, tickers, scratch_dir):
    topic = RecordedTopic(f"{scratch_dir}/topic")
    attempts = spark.createDataFrame([answer("AAA", 1, [{"Ngay": "08/01/2024", "code": "aaa", "Note": "é"}])], ATTEMPTS)
    symbol_files.fetch_merge_publish(spark, tickers, attempts, root, topic)
    sent = [(bytes(r["key"]).decode(), json.loads(bytes(r["value"]))) for r in topic.read(spark).collect()]
    assert sorted((key, fields["code"], fields.get("Note")) for key, fields in sent) == [
        ("", "AAA", ""), ("05/01/2024", "AAA", ""), ("05/01/2024", "BB.X Y", None), ("05/01/2024", "CCC", None), ("08/01/2024", "AAA", "é"),
    ]
    assert all(isinstance(text, str) for _, fields in sent for text in fields.values())


def test_a_failed_merge_publishes_nothing(spark, root, tickers, scratch_dir):
    broken = spark.createDataFrame([answer("AAA", 1, [{"Ngay": "08/01/2024"}])], ATTEMPTS).withColumn(
        "body", F.when(F.rand() < 2, F.raise_error(F.lit("unreadable log (made up for the test)"))).otherwise(F.col("body"))
    )
    topic = RecordedTopic(f"{scratch_dir}/topic")
    before = contents(root)
    with pytest.raises(Exception, match="unreadable log"):
        symbol_files.fetch_merge_publish(spark, tickers, broken, root, topic)
    assert contents(root) == before and not os.path.exists(topic.folder)


def test_a_removed_symbol_stays_away(spark, root):
    write_symbol_files(spark.createDataFrame([line("AAA", 1, "new")], LINES), root)
    os.rename(f"{root}/AAA.csv", f"{root}/AAA.csv.removed")
    write_symbol_files(spark.createDataFrame([line("CCC", 1, "new")], LINES), root)
    assert sorted(contents(root)) == ["BB.X Y.csv", "CCC.csv"]


def test_unquoted_empty_texts_of_other_tools(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/others")
    with open(f"{scratch_dir}/others/AAA.csv", "w") as file:
        file.write(",".join(RAW_FIELDS) + "\n05/01/2024,,3" + "," * (len(RAW_FIELDS) - 3) + "\n")
    read = [read_history(spark, f"{scratch_dir}/others", "file_name", unquoted_empty=u).first() for u in (None, "")]
    assert [(r["Ngay"], r["GiaDieuChinh"], r["GiaDongCua"]) for r in read] == [("05/01/2024", None, "3"), ("05/01/2024", "", "3")]
