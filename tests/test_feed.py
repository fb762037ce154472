"""The live page fetcher, driven by a scripted transport (no network, no sleeping)."""

from __future__ import annotations

import json

from quoteflow.plans.refresh import RefreshRun
from quoteflow.operators.pages import fetch_pages
from quoteflow.sources.feed import crawl_recorded, fetch_attempts, fetch_symbol


def page(rows, success=True):
    return json.dumps({"Success": success, "Data": {"Data": rows}})


def quote(day):
    return {"Ngay": day, "GiaDieuChinh": "1", "GiaDongCua": "1"}


class ScriptedFeed:
    """A made-up feed: per (symbol, page), a list of outcomes consumed one per request."""

    def __init__(self, script):
        self.script = {k: list(v) for k, v in script.items()}

    def __call__(self, symbol, page_number, page_size):
        outcomes = self.script.get((symbol, page_number)) or [(200, page([]))]
        outcome = outcomes.pop(0) if len(outcomes) > 1 else outcomes[0]
        if isinstance(outcome, Exception):
            raise outcome
        return outcome


SCRIPT = {
    ("AAA", 1): [(200, page([quote("02/01/2026")]))],
    ("AAA", 2): [TimeoutError("timed out")] * 4 + [(200, page([quote("01/01/2026")]))],
    ("AAA", 3): [(200, page([]))],
    ("BBB", 1): [(200, page([quote("02/01/2026")]))],
    ("BBB", 2): [(503, "<html>busy</html>")],
    ("CCC", 1): [(200, '{"Success": true, "Data": ')] + [(200, page([quote("02/01/2026")], success=False))],
}


def test_fetch_symbol_retries_and_stops():
    feed = ScriptedFeed(SCRIPT)
    rows = fetch_symbol("AAA", 60, feed, delay=0, sleep=lambda s: None)
    assert [(r[1], r[2], r[5] is None) for r in rows] == [
        (1, 1, True), (2, 1, False), (2, 2, False), (2, 3, False), (2, 4, False), (2, 5, True), (3, 1, True)
    ]
    rows = fetch_symbol("BBB", 60, ScriptedFeed(SCRIPT), delay=0, sleep=lambda s: None)
    assert [r[5] for r in rows if r[1] == 2] == ["HTTP 503"] * 5
    rows = fetch_symbol("CCC", 60, ScriptedFeed(SCRIPT), delay=0, sleep=lambda s: None)
    assert [r[5] for r in rows] == ["invalid JSON", None]


def test_page_limit_is_respected():
    feed = ScriptedFeed({("AAA", p): [(200, page([quote(f"0{p}/01/2026")]))] for p in range(1, 9)})
    rows = fetch_symbol("AAA", 3, feed, delay=0, sleep=lambda s: None)
    assert [r[1] for r in rows] == [1, 2, 3]


def test_fetched_log_feeds_the_refresh(spark):
    symbols = spark.createDataFrame([("AAA", None), ("BBB", None), ("CCC", 5)], "code string, pages_wanted int")
    log = fetch_attempts(symbols, ScriptedFeed(SCRIPT), delay=0, concurrency=2)
    tickers = spark.createDataFrame([], "code string, exchange string, company_name string, listed_on date, pages_wanted int, active boolean")
    history = spark.createDataFrame([], (
        "code string, line_no bigint, Ngay string, GiaDieuChinh string, GiaDongCua string, ThayDoi string, "
        "KhoiLuongKhopLenh string, GiaTriKhopLenh string, KLThoaThuan string, GtThoaThuan string, "
        "GiaMoCua string, GiaCaoNhat string, GiaThapNhat string"
    ))
    run = RefreshRun(tickers, log, history)
    assert sorted((r["code"], r["page"]) for r in run.kept.collect()) == [("AAA", 1), ("AAA", 2), ("BBB", 1)]
    assert [(r["code"], r["page"], r["last_error"]) for r in run.failures().collect()] == [("BBB", 2, "HTTP 503")]
    assert run.refreshed().count() == 3


def scripted_transport():
    """Transport factory for the data source test (made-up feed responses)."""
    return ScriptedFeed(SCRIPT)


def test_data_source_reads_attempts(spark):
    from quoteflow.sources.feed import QuotePagesDataSource

    spark.dataSource.register(QuotePagesDataSource)
    log = (
        spark.read.format("quote_pages")
        .option("symbols", "AAA,BBB,CCC")
        .option("transport", "tests.test_feed:scripted_transport")
        .option("delay", "0")
        .option("partitions", "2")
        .load()
    )
    rows = {(r["code"], r["page"], r["attempt"]): r["error"] for r in log.collect()}
    assert rows[("AAA", 2, 5)] is None and rows[("AAA", 2, 4)] == "TimeoutError: timed out"
    assert [rows[("BBB", 2, a)] for a in range(1, 6)] == ["HTTP 503"] * 5
    assert ("AAA", 4, 1) not in rows


def test_a_recorded_log_answers_a_crawl(spark):
    full = page([quote("02/01/2026")])
    log = [
        ("AAA", 1, 2, None, "reset", None), ("AAA", 1, 4, 200, None, full),  # attempts 1 and 3 were not recorded
        ("AAA", 2, 1, 200, None, full), ("AAA", 3, 1, 200, None, full),
        ("BBB", 1, 1, 200, None, page([], success=False)), ("BBB", 2, 1, 200, None, full),
        ("CCC", 1, 1, None, "timeout", None), ("CCC", 1, 2, None, "reset", None), ("CCC", 2, 1, 200, None, full),
        ("DDD", 2, 1, 200, None, full), ("EEE", 1, 1, 200, None, full), ("FFF", 1, 1, 200, None, None),
    ]
    symbols = spark.createDataFrame([(c, 2 if c == "AAA" else None) for c in ("AAA", "BBB", "CCC", "DDD", "FFF", "GGG")], "code string, pages_wanted int")
    recorded = spark.createDataFrame(log, "code string, page int, attempt int, status int, error string, body string")
    asked = fetch_pages(crawl_recorded(symbols, recorded)).collect()
    assert sorted((r["code"], r["page"], r["attempts"], r["ok"], r["last_error"]) for r in asked) == [
        ("AAA", 1, 2, True, "reset"), ("AAA", 2, 1, True, None), ("BBB", 1, 1, True, None), ("CCC", 1, 2, False, "reset"), ("FFF", 1, 1, True, None),
    ]
