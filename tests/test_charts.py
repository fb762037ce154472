"""Price indicators against plain loops, and recovered history files. All quotes here are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from quoteflow.plans.prices import price_indicators, restate_adjusted_prices
from quoteflow.plans.recovery import messages_at, recover_history_files
from quoteflow.plans.publish import publish_messages
from quoteflow.schema import RAW_FIELDS
from quoteflow.sinks.history_files import write_history
from quoteflow.sources.history_files import read_history

START = dt.date(2020, 1, 1)


def test_indicators_equal_plain_loops(spark):
    draw = random.Random(5)
    series = {
        code: [(START + dt.timedelta(days=day), draw.uniform(1, 90)) for day in sorted(draw.sample(range(900), rows))]
        for code, rows in (("AAA", 260), ("BBB", 21), ("CCC", 1))
    }
    rows = [(code, day, price) for code, prices in series.items() for day, price in prices]
    found = {(r["code"], r["ngay"]): r for r in price_indicators(spark.createDataFrame(rows, "code string, ngay date, price double")).collect()}
    assert len(found) == len(rows)
    for code, prices in series.items():
        values = [price for _, price in prices]
        growth = [None, *(b / a for a, b in zip(values, values[1:]))]
        for at, (day, price) in enumerate(prices):
            year = [p for d, p in prices if day - dt.timedelta(days=364) <= d <= day]
            expected = {
                "growth": growth[at],
                **{f"avg_{n}": statistics.fmean(values[at + 1 - n : at + 1]) if at + 1 >= n else None for n in (20, 50, 200)},
                "volatility_20": statistics.stdev(growth[at - 19 : at + 1]) if at >= 20 else None,
                "high_1y": max(year),
                "low_1y": min(year),
                "of_peak": price / max(values[: at + 1]),
            }
            for name, value in expected.items():
                assert found[code, day][name] == (value if value is None else pytest.approx(value, abs=1e-9)), (code, at, name)


def test_older_prices_follow_the_next_revision(spark):
    rows = [
        ("AAA", 0, 1, "01/01/2020", "10"),
        ("AAA", 0, 2, "2/1/2020", "20"),
        ("AAA", 0, 3, "03/01/2020", "30"),
        ("AAA", 0, 4, "04/01/2020", "40"),
        ("AAA", 0, 5, "05/01/2020", "NaN"),
        ("AAA", 1, 1, "03/01/2020", "60"),
        ("AAA", 1, 2, "02/01/2020", "10"),
        ("AAA", 1, 3, "02/01/2020", "99"),
    ]
    merged = spark.createDataFrame(rows, "code string, src int, ord long, Ngay string, GiaDieuChinh string")
    found = restate_adjusted_prices(merged).orderBy("ngay").collect()
    assert [r["adjusted"] for r in found] == [5.0, 10.0, 60.0, 40.0]


def test_lost_lines_return_to_the_files(spark, scratch_dir):
    def line(code: str, number: int, day: str) -> tuple:
        return (code, number, day, *("1" for _ in RAW_FIELDS[1:]))

    schema = f"code string, line_no long, {', '.join(f'{name} string' for name in RAW_FIELDS)}"
    full = spark.createDataFrame([line("AAA", n, f"0{n}/01/2020") for n in (1, 2, 3)] + [line("BBB", 1, "01/01/2020")], schema)
    topic = publish_messages(full).selectExpr(
        "0 AS partition", "line_no AS offset", "key", "value", "timestamp'2020-02-01' AS timestamp"
    )
    root = f"{scratch_dir}/history"
    write_history(full.where("line_no <> 2"), root)
    tickers = full.select("code").distinct()
    assert recover_history_files(spark, tickers, topic, root) == ["code=AAA"]
    days = [r["Ngay"] for r in read_history(spark, root).where("code = 'AAA'").orderBy("line_no").collect()]
    assert days == ["01/01/2020", "03/01/2020", "02/01/2020"]
    assert recover_history_files(spark, tickers, topic, root) == []


def test_messages_are_found_by_position_where_they_lie(spark):
    offsets = [None, 0, 1, 7, 8, 9, 32768, 32769, 10**12, 10**12 + 1]
    topic = spark.createDataFrame([(p, o, f"{p} {o}") for p in (0, 3) for o in offsets] * 2, "partition int, offset long, value string")
    wanted = [(0, 0), (0, 8), (3, 7), (3, 32768), (0, 32769), (3, 10**12)]
    found = messages_at(topic, spark.createDataFrame(wanted, "partition int, offset long"))
    # A message without an offset may come along with offset 0.
    got = [(r["partition"], r["offset"]) for r in found.where("offset IS NOT NULL").collect()]
    assert sorted(got) == sorted(wanted * 2)
    plan = found._jdf.queryExecution().toString()
    assert "SortMergeJoin" not in plan and "BuildLeft" not in plan
