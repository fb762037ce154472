"""Fetching the paged price-history feed for many symbols at once.

``fetch_attempts`` requests pages 1, 2, ... of every symbol and returns one
row per HTTP attempt - the same shape as a recorded attempt log - so the
refresh jobs run unchanged on live or recorded data. Within a symbol, pages
are requested in order (page k+1 only after page k succeeded and was usable);
symbols are spread over ``concurrency`` tasks, which caps the request rate.

A page is tried up to ``max_attempts`` times: any transport error, an HTTP
error status or a body that is not JSON is retried after ``delay + 1``
seconds. After a usable page the fetcher waits ``delay`` seconds. A symbol
stops at its page limit, at a page that failed every attempt, or at a page
that is not usable (``Success`` not true, or an empty row list).

``crawl_recorded`` asks a recorded attempt log instead of the feed, by the same
rules, to repeat a crawl or to try out other page limits and retry counts.

Store the result (for example under ``spark.checkpoint.dir``) before merging:
a retried Spark task requests its symbols again.

The same fetch is also a Spark data source: register ``QuotePagesDataSource``
with ``spark.dataSource.register`` and read ``format("quote_pages")``.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from quoteflow.schema import DEFAULT_PAGE_LIMIT, MAX_ATTEMPTS

# A transport takes (symbol, page, page_size) and returns (HTTP status, body text).
Transport = Callable[[str, int, int], tuple[int, str]]

# An exchange makes one request: (symbol, page, page_size, which request for this page it is, from 1)
# gives (HTTP status, error or None, body text), or None where nobody answers any more.
Exchange = Callable[[str, int, int, int], tuple[int | None, str | None, str | None] | None]

ATTEMPT_COLUMNS = "code string, page int, attempt int, requested_at timestamp, status int, error string, body string"


def http_transport(endpoint: str, timeout: float = 20.0) -> Transport:
    """GET ``endpoint?Symbol=..&PageIndex=..&PageSize=..`` with a timeout."""

    def get(symbol: str, page: int, page_size: int) -> tuple[int, str]:
        query = urllib.parse.urlencode({"Symbol": symbol, "PageIndex": page, "PageSize": page_size})
        with urllib.request.urlopen(f"{endpoint}?{query}", timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")

    return get


def live_exchange(transport: Transport) -> Exchange:
    """Requests through ``transport``; errors of any kind and bodies that are not JSON count as failures."""

    def request(symbol: str, page: int, page_size: int, number: int) -> tuple[int | None, str | None, str | None]:
        status, text = None, None
        try:
            status, text = transport(symbol, page, page_size)
            if status != 200:
                return status, f"HTTP {status}", text
            json.loads(text)
        except urllib.error.HTTPError as exc:
            return exc.code, f"HTTP {exc.code}", None
        except json.JSONDecodeError:
            return status, "invalid JSON", text
        except Exception as exc:
            return status, f"{type(exc).__name__}: {exc}", text
        return status, None, text

    return request


def _usable(body: str | None) -> bool:
    try:
        envelope = json.loads(body or "")
    except json.JSONDecodeError:
        return False
    if not isinstance(envelope, dict) or envelope.get("Success") is not True:
        return False
    data = envelope.get("Data")
    rows = data.get("Data") if isinstance(data, dict) else None
    return isinstance(rows, list) and len(rows) > 0


def fetch_symbol(
    symbol: str,
    page_limit: int,
    transport: Transport,
    page_size: int = 20,
    max_attempts: int = MAX_ATTEMPTS,
    delay: float = 1.0,
    sleep: Callable[[float], None] = time.sleep,
) -> list[tuple]:
    """Attempt rows for one symbol, requesting pages in order until its run stops."""
    return crawl_symbol(symbol, page_limit, live_exchange(transport), page_size, max_attempts, delay, sleep)


def crawl_symbol(
    symbol: str,
    page_limit: int,
    exchange: Exchange,
    page_size: int = 20,
    max_attempts: int = MAX_ATTEMPTS,
    delay: float = 1.0,
    sleep: Callable[[float], None] = time.sleep,
) -> list[tuple]:
    """``fetch_symbol`` over any way of making requests."""
    rows = []
    for page in range(1, page_limit + 1):
        body = None
        for attempt in range(1, max_attempts + 1):
            requested_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            response = exchange(symbol, page, page_size, attempt)
            if response is None:
                break
            status, error, text = response
            rows.append((symbol, page, attempt, requested_at, status, error, text))
            if error is None:
                body = text
                break
            sleep(delay + 1)
        if not _usable(body):
            break
        sleep(delay)
    return rows


def fetch_attempts(
    symbols: DataFrame,
    transport: Transport,
    page_size: int = 20,
    max_attempts: int = MAX_ATTEMPTS,
    delay: float = 1.0,
    concurrency: int = 8,
) -> DataFrame:
    """One row per HTTP attempt for every symbol in ``symbols`` (``code`` and optional ``pages_wanted``).

    The output has the columns of a recorded attempt log, with
    ``attempt_id`` a hash of (code, page, attempt).
    """
    limit = F.lit(DEFAULT_PAGE_LIMIT)
    if "pages_wanted" in symbols.columns:
        limit = F.coalesce(F.col("pages_wanted"), limit)
    work = symbols.select("code", limit.cast("int").alias("page_limit")).repartition(concurrency)

    def fetch(batches):
        for batch in batches:
            for code, page_limit in zip(batch["code"], batch["page_limit"]):
                rows = fetch_symbol(code, int(page_limit), transport, page_size, max_attempts, delay)
                yield pd.DataFrame(rows, columns=["code", "page", "attempt", "requested_at", "status", "error", "body"])

    attempts = work.mapInPandas(fetch, ATTEMPT_COLUMNS)
    return attempts.select(
        F.xxhash64("code", "page", "attempt").alias("attempt_id"),
        "code",
        "page",
        "attempt",
        "requested_at",
        "status",
        "error",
        "body",
    )


def crawl_recorded(symbols: DataFrame, log: DataFrame, page_size: int = 20, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """The attempts that a crawl of ``symbols`` makes when ``log`` answers in place of the feed.

    The nth request for a page gets its nth recorded attempt, by attempt number.
    A page without a further recorded attempt is not asked for again, and one
    without any ends its symbol. Each symbol is crawled by itself, next to its own
    part of the log, which holds at most ``max_attempts`` answers a page.
    """
    limit = F.coalesce(F.col("pages_wanted"), F.lit(DEFAULT_PAGE_LIMIT)).cast("int")
    wanted = symbols.groupBy("code").agg(F.max(limit).alias("page_limit"))
    number = F.row_number().over(Window.partitionBy("code", "page").orderBy("attempt"))
    answers = log.select("code", "page", number.alias("number"), "status", "error", "body")
    answers = answers.where(F.col("number") <= max_attempts)

    def crawl(key: tuple, symbol: pd.DataFrame, recorded: pd.DataFrame) -> pd.DataFrame:
        recorded = recorded.astype(object).where(recorded.notna(), None)
        responses = {(r.page, r.number): (r.status, r.error, r.body) for r in recorded.itertuples()}
        rows = []
        for limit in symbol["page_limit"]:
            rows += crawl_symbol(
                key[0], int(limit), lambda _, page, size, n: responses.get((page, n)), page_size, max_attempts, 0, lambda _: None
            )
        made = pd.DataFrame(rows, columns=["code", "page", "attempt", "requested_at", "status", "error", "body"])
        return made.astype({"status": "Int32", "requested_at": "datetime64[us]"})

    return wanted.groupBy("code").cogroup(answers.groupBy("code")).applyInPandas(crawl, ATTEMPT_COLUMNS)


# --- the same fetch as a Spark data source ------------------------------------------


def load_transport(spec: str) -> Transport:
    """``module:function`` naming a transport factory taking no arguments, or an http(s) endpoint."""
    if spec.startswith(("http://", "https://")):
        return http_transport(spec)
    module, _, name = spec.partition(":")
    import importlib

    return getattr(importlib.import_module(module), name)()


class QuotePagesDataSource(DataSource):
    """``spark.read.format("quote_pages")``: one row per HTTP attempt, as ``fetch_attempts``.

    Options: ``symbols`` (comma-separated), ``transport`` (an http(s)
    endpoint, or ``module:function`` returning a transport), ``pages_wanted``
    (page limit, default 60), ``page_size`` (20), ``max_attempts`` (5),
    ``delay`` (seconds, 1) and ``partitions`` (groups of symbols fetched in
    parallel, default 8). Symbols are dealt round-robin into the partitions;
    within a partition they are fetched one after another.
    """

    @classmethod
    def name(cls) -> str:
        return "quote_pages"

    def schema(self) -> str:
        return ATTEMPT_COLUMNS

    def reader(self, schema) -> "DataSourceReader":
        return _QuotePagesReader(self.options)


class _QuotePagesReader(DataSourceReader):
    def __init__(self, options):
        self.symbols = [c.strip() for c in options.get("symbols", "").split(",") if c.strip()]
        self.transport = options["transport"]
        self.page_limit = int(options.get("pages_wanted", DEFAULT_PAGE_LIMIT))
        self.page_size = int(options.get("page_size", 20))
        self.max_attempts = int(options.get("max_attempts", MAX_ATTEMPTS))
        self.delay = float(options.get("delay", 1.0))
        self.groups = max(1, min(int(options.get("partitions", 8)), len(self.symbols) or 1))

    def partitions(self):
        return [InputPartition(self.symbols[i :: self.groups]) for i in range(self.groups)]

    def read(self, partition):
        transport = load_transport(self.transport)
        for symbol in partition.value:
            yield from fetch_symbol(
                symbol, self.page_limit, transport, self.page_size, self.max_attempts, self.delay
            )
