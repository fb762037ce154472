"""Related symbols against plain loops, compaction and the audit of quotes. All quotes here are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random

import numpy as np
import pytest

from quoteflow.plans import related
from quoteflow.plans.audit import audit_quotes
from quoteflow.plans.clean import clean_quotes, run_clean_quotes
from quoteflow.plans.compaction import compact_messages, compact_topic
from quoteflow.schema import MESSAGE_FIELDS
from quoteflow.sinks.topic import RecordedTopic
from quoteflow.sources.tables import read_table

START = dt.date(2020, 1, 1)


def plainly_related(series: dict[str, dict], listed: int) -> dict[str, dict[str, tuple[float, int]]]:
    found = {}
    for code, own in series.items():
        pairs = []
        for other, theirs in series.items():
            days = sorted(own.keys() & theirs.keys())
            a, b = np.array([own[d] for d in days]), np.array([theirs[d] for d in days])
            if other != code and len(days) >= 20 and min(a.std(ddof=1), b.std(ddof=1)) >= 1e-6:
                pairs.append((-np.corrcoef(a, b)[0, 1], other, len(days)))
        found[code] = {other: (-value, days) for value, other, days in sorted(pairs)[:listed]}
    return found


@pytest.mark.parametrize("block_symbols", [4, 500])
def test_related_symbols_equal_plain_loops(spark, monkeypatch, block_symbols):
    monkeypatch.setattr(related, "BLOCK_SYMBOLS", block_symbols)
    draw = random.Random(3)
    market = [draw.gauss(1, 0.02) for _ in range(200)]
    series = {
        f"S{n:02}": {day: market[day] * draw.gauss(1, 0.001 * n) for day in draw.sample(range(200), 150)} for n in range(18)
    }
    series["FLAT"] = dict.fromkeys(range(200), 1.0)
    series["NEW"] = {day: market[day] for day in range(19)}
    # Far from its median on all days that others have, where it hardly moves.
    series["LEAP"] = {day: 1.5 + 1e-3 * market[day] for day in range(150)} | {500 + day: 1.0 for day in range(400)}
    rows = [(code, START + dt.timedelta(days=day), value) for code, days in series.items() for day, value in days.items()]
    rows += [("S01", START + dt.timedelta(days=900), None), ("S02", START + dt.timedelta(days=900), float("inf"))]
    found = {}
    for row in related.related_symbols(spark.createDataFrame(rows, "code string, ngay date, growth double")).collect():
        found.setdefault(row["code"], {})[row["other"]] = (row["correlation"], row["n_days"])
    expected = {code: others for code, others in plainly_related(series, 10).items() if others}
    assert found.keys() == expected.keys() and "FLAT" not in found and "NEW" not in found and "LEAP" in found
    for code, others in expected.items():
        assert found[code].keys() == others.keys()
        for other, (value, days) in others.items():
            assert found[code][other] == (pytest.approx(value, abs=1e-9), days)


def test_no_quotes_have_no_related_symbols(spark):
    assert related.related_symbols(spark.createDataFrame([], "code string, ngay date, growth double")).count() == 0


def test_compacted_topic_cleans_to_the_same_quotes(spark, odd_tables, scratch_dir):
    target = RecordedTopic(f"{scratch_dir}/topic")
    remaining = compact_topic(read_table(spark, odd_tables, "topic_messages"), target)
    written = target.read(spark)
    columns = ["partition", "key", "value", "timestamp"]
    assert written.select("offset", *columns).exceptAll(remaining.select("new_offset", *columns)).isEmpty()
    assert written.count() == remaining.count()
    before, after = run_clean_quotes(spark, odd_tables), clean_quotes(written)
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    again = compact_messages(written)
    assert again.count() == written.count() and again.where("offset <> new_offset").isEmpty()


def test_each_check_finds_its_quote(spark):
    good = dict.fromkeys(MESSAGE_FIELDS, "0") | {
        "code": "AAA", "GiaDieuChinh": "10", "GiaDongCua": "10", "GiaMoCua": "9.5", "GiaCaoNhat": "10.5", "GiaThapNhat": "9",
        "KhoiLuongKhopLenh": "100", "GiaTriKhopLenh": "1000000", "ThayDoi": "0(0 %)",
    }
    changes = [
        {"ThayDoi": "5(100 %)"},
        {},
        {"GtThoaThuan": "-1"},
        {"GiaMoCua": "11"},
        {"GiaTriKhopLenh": "1000"},
        {"ThayDoi": "0.1(1 %)"},
        {"GiaMoCua": "NaN", "GiaTriKhopLenh": "", "ThayDoi": ""},
    ]
    rows = [
        (0, at, json.dumps(good | {"Ngay": f"{at + 1:02}/01/2020"} | change).encode(), dt.datetime(2020, 2, 1))
        for at, change in enumerate(changes)
    ]
    found = audit_quotes(spark.createDataFrame(rows, "partition int, offset long, value binary, timestamp timestamp"))
    assert {(r["offset"], r["check"]) for r in found.collect()} == {(2, "negative"), (3, "range"), (4, "value"), (5, "change")}
