"""Page outcomes, the kept prefix and the merge on hand-made attempt logs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from quoteflow.plans.refresh import RefreshRun

ATTEMPT_SCHEMA = (
    "attempt_id bigint, code string, page int, attempt int, requested_at timestamp, "
    "status int, error string, body string"
)
TICKER_SCHEMA = "code string, exchange string, company_name string, listed_on date, pages_wanted int, active boolean"
HISTORY_SCHEMA = (
    "code string, line_no bigint, Ngay string, GiaDieuChinh string, GiaDongCua string, ThayDoi string, "
    "KhoiLuongKhopLenh string, GiaTriKhopLenh string, KLThoaThuan string, GtThoaThuan string, "
    "GiaMoCua string, GiaCaoNhat string, GiaThapNhat string"
)


def quote(day, price="10"):
    return {"Ngay": day, "GiaDieuChinh": price, "GiaDongCua": price, "ThayDoi": "0(0.00 %)"}


def body(rows, success=True):
    return json.dumps({"Success": success, "Data": {"Data": rows, "TotalCount": len(rows)}})


class Log:
    """A made-up attempt log for a few symbols."""

    def __init__(self):
        self.rows = []

    def add(self, code, page, outcomes):
        for i, outcome in enumerate(outcomes, start=1):
            error, text = (outcome, None) if isinstance(outcome, str) and not outcome.startswith("{") else (None, outcome)
            self.rows.append(
                (len(self.rows), code, page, i, dt.datetime(2026, 1, 1), None if error else 200, error, text)
            )
        return self


def run_for(spark, log, tickers=(), history=()):
    return RefreshRun(
        spark.createDataFrame(list(tickers), TICKER_SCHEMA),
        spark.createDataFrame(log.rows, ATTEMPT_SCHEMA),
        spark.createDataFrame(list(history), HISTORY_SCHEMA),
    )


def test_retries_and_stops(spark):
    log = (
        Log()
        .add("AAA", 1, ["timeout", "reset", "HTTP 500", "HTTP 502", body([quote("02/01/2026")])])
        .add("AAA", 2, [body([quote("01/01/2026")])])
        .add("BBB", 1, [body([quote("02/01/2026")])])
        .add("BBB", 2, ["timeout"] * 5 + [body([quote("01/01/2026")])])
        .add("CCC", 1, [body([quote("02/01/2026")], success=False)])
        .add("DDD", 1, [body([quote("03/01/2026")])])
        .add("DDD", 3, [body([quote("01/01/2026")])])
    )
    run = run_for(spark, log)
    pages = {(r["code"], r["page"]): r for r in run.pages.collect()}
    assert pages[("AAA", 1)]["attempts"] == 5 and pages[("AAA", 1)]["ok"]
    assert pages[("AAA", 1)]["last_error"] == "HTTP 502"
    assert pages[("BBB", 2)]["attempts"] == 5 and not pages[("BBB", 2)]["ok"]
    assert pages[("BBB", 2)]["body"] is None
    assert pages[("CCC", 1)]["attempts"] == 1 and pages[("CCC", 1)]["ok"]
    kept = sorted((r["code"], r["page"]) for r in run.kept.collect())
    # BBB stops at its failed page 2; CCC's page says Success false; DDD has no page 2.
    assert kept == [("AAA", 1), ("AAA", 2), ("BBB", 1), ("DDD", 1)]
    failures = [(r["code"], r["page"], r["last_error"], r["kept_pages"]) for r in run.failures().collect()]
    assert failures == [("BBB", 2, "timeout", 1)]


def test_page_limit_and_short_pages(spark):
    log = Log()
    for page in range(1, 6):
        log.add("AAA", page, [body([quote(f"0{page}/01/2026")])])  # one row per page: short pages
    tickers = [("AAA", "MAIN", "A Corp", None, 3, True)]
    kept = sorted(r["page"] for r in run_for(spark, log, tickers).kept.collect())
    assert kept == [1, 2, 3]


def test_empty_list_ends_the_run(spark):
    log = Log().add("AAA", 1, [body([quote("02/01/2026")])]).add("AAA", 2, [body([])]).add("AAA", 3, [body([quote("01/01/2026")])])
    run = run_for(spark, log)
    assert [r["page"] for r in run.kept.collect()] == [1]
    assert run.failures().count() == 0


def test_merge_keeps_stored_rows_and_text_keys(spark):
    log = Log().add("AAA", 1, [body([quote("05/01/2024", "99"), quote("5/1/2024", "98"), quote("06/01/2024", "97")])])
    history = [("AAA", 1, "05/01/2024", "10", "10", None, None, None, None, None, None, None, None)]
    refreshed = sorted(
        (r["line_no"], r["Ngay"], r["GiaDieuChinh"]) for r in run_for(spark, log, history=history).refreshed().collect()
    )
    assert refreshed == [(1, "05/01/2024", "10"), (2, "5/1/2024", "98"), (3, "06/01/2024", "97")]


def test_refresh_is_idempotent(spark):
    log = Log().add("AAA", 1, [body([quote("05/01/2024"), quote("06/01/2024")])])
    first = run_for(spark, log).refreshed()
    again = RefreshRun(
        spark.createDataFrame([], TICKER_SCHEMA), spark.createDataFrame(log.rows, ATTEMPT_SCHEMA), first
    ).refreshed()
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_fetched_field_drift_is_kept_in_extra(spark):
    row = dict(quote("05/01/2024"), ThayDoiPhanTram="0.1", code="aaa")
    log = Log().add("AAA", 1, [body([row])])
    run = run_for(spark, log)
    from quoteflow.operators.pages import element_extra

    extra = run.kept_elements.select(element_extra(F.col("element")).alias("x")).collect()[0]["x"]
    assert extra == {"ThayDoiPhanTram": "0.1"}


def test_date_text_variants_and_revisions(spark):
    from quoteflow.plans.refresh import date_text_variants, history_revisions

    log = Log().add("AAA", 1, [body([quote("5/1/2024", "11"), quote("06/01/2024", "12.0"), quote("07/01/2024", "x")])])
    history = [
        ("AAA", 1, "05/01/2024", "10", None, None, None, None, None, None, None, None, None),
        ("AAA", 2, "06/01/2024", "12", None, None, None, None, None, None, None, None, None),
        ("AAA", 3, "07/01/2024", "y", None, None, None, None, None, None, None, None, None),
    ]
    run = run_for(spark, log, history=history)
    variants = [(r["code"], str(r["ngay"]), r["n_texts"], r["n_rows"]) for r in date_text_variants(run.merged).collect()]
    assert variants == [("AAA", "2024-01-05", 2, 2)]
    revisions = sorted(
        (r["ngay_text"], r["stored"], r["fetched"])
        for r in history_revisions(run.history, run.kept_rows.drop("rows_before")).collect()
    )
    # 12 and 12.0 are the same price; x and y are unreadable and differ as text.
    assert revisions == [("07/01/2024", "y", "x")]
