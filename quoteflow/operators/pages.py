"""The paged price-history feed: attempts, pages and the rows inside them.

A refresh asks the feed for pages 1, 2, ... of each symbol, up to the
symbol's page limit. Each page is tried up to five times; an attempt
succeeds when it gets a parseable response. A successful page counts only
when its envelope says ``Success: true`` and its row list is non-empty; an
unusable page is final and ends the symbol's run, as does a page that failed
all its attempts or was never requested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions import quoted_numbers
from quoteflow.schema import DEFAULT_PAGE_LIMIT, MAX_ATTEMPTS, MESSAGE_FIELDS, RAW_FIELDS

PAGE_KEY = ["code", "page"]

def fetch_pages(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Outcome of each requested (code, page) after up to ``max_attempts`` tries.

    ``attempts`` counts tries up to and including the first success;
    ``ok`` says one of them succeeded and ``body`` is that response;
    ``last_error`` is the error of the last failed try counted. A response
    whose envelope says ``Success: false`` is still a success: it is final and
    not retried. Pages that failed every try are reported with ``ok`` false.
    """
    tries = attempts.where(F.col("attempt") <= max_attempts).select(*PAGE_KEY, "attempt", "error", "body")
    page = Window.partitionBy(*PAGE_KEY)
    succeeded = F.col("error").isNull()
    tries = tries.withColumn("first_ok", F.min(F.when(succeeded, F.col("attempt"))).over(page))
    counted = tries.where(F.col("attempt") <= F.coalesce(F.col("first_ok"), F.lit(max_attempts)))
    return counted.groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max(F.col("first_ok").isNotNull()).alias("ok"),
        F.max_by("body", F.when(succeeded, F.col("attempt"))).alias("body"),
        F.max_by("error", F.when(~succeeded, F.col("attempt"))).alias("last_error"),
    )


def checked_pages(pages: DataFrame) -> DataFrame:
    """Each requested page with its envelope read once: ``usable``, ``n_rows`` and ``rows``.

    The envelope is ``{"Success": bool, "Data": {"Data": [row, ...]}}``. Usable
    means the page was fetched (``ok``) and its body is a JSON object and
    nothing else, whose ``Success`` is JSON true and whose ``Data.Data`` is a
    non-empty list; a missing ``Success`` counts as false. ``n_rows`` is the
    list's length when it is a list, else 0. ``rows`` holds each element's
    members as a map from name to text, NULL for an element that is not an
    object. Numbers keep the digits they were sent with, also inside nested
    values, which are given as JSON text. A body that names a member twice in
    one object is not readable.
    """
    # Read inside a list with one more element, so that text after the body cannot go unseen.
    listed = F.try_parse_json(F.concat(F.lit("["), quoted_numbers("body"), F.lit(',"last"]')))
    parsed = pages.select(*PAGE_KEY, "attempts", "ok", "last_error", listed.alias("__listed"))
    whole = (F.try_variant_get("__listed", "$[1]", "string") == "last") & F.try_variant_get(
        "__listed", "$[2]", "string"
    ).isNull()
    success = F.try_variant_get("__listed", "$[0].Success", "variant")
    parsed = parsed.select(
        *PAGE_KEY,
        "attempts",
        "ok",
        "last_error",
        F.when(F.col("ok") & whole, F.try_variant_get("__listed", "$[0].Data.Data", "array<variant>")).alias("__rows"),
        ((F.schema_of_variant(success) == "BOOLEAN") & F.try_variant_get(success, "$", "boolean")).alias("__success"),
    )
    n_rows = F.when(F.col("__rows").isNotNull(), F.size("__rows")).otherwise(F.lit(0))
    return parsed.select(
        *PAGE_KEY,
        "attempts",
        "ok",
        "last_error",
        (F.coalesce("__success", F.lit(False)) & (n_rows > 0)).alias("usable"),
        n_rows.cast("int").alias("n_rows"),
        F.transform("__rows", lambda row: F.try_variant_get(row, "$", "map<string,string>")).alias("rows"),
    )


def page_filter(checked: DataFrame) -> DataFrame:
    """For each successfully fetched page: is it usable, and how many rows it lists."""
    return checked.where(F.col("ok")).select(*PAGE_KEY, "usable", "n_rows")


def page_elements(pages_with_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of each page's row list, with its 1-based ``pos``.

    ``element`` maps the element's member names to their text. A page lists at most a page size
    of rows, so the explode is bounded.
    """
    return pages_with_rows.select(
        *PAGE_KEY,
        *keep,
        F.posexplode("rows").alias("__pos0", "element"),
    ).select(*PAGE_KEY, *keep, (F.col("__pos0") + 1).cast("int").alias("pos"), "element")


def element_fields(elements: DataFrame, keep: list[str]) -> DataFrame:
    """The raw fields of each element, plus the element's own ``feed_code``.

    Names match case-sensitively; a string gives its text, a number its
    digits as sent, an absent member or JSON null gives NULL. An element that
    is not a JSON object gives NULL everywhere.
    """

    def member(name: str) -> Column:
        return F.try_element_at("element", F.lit(name))

    return elements.select(*keep, *[member(n).alias(n) for n in RAW_FIELDS], member("code").alias("feed_code"))


def element_extra(element: Column) -> Column:
    """Every member of an element other than the raw fields and code, as text.

    A JSON null maps to NULL; an element with no other member gives an empty map.
    """
    others = F.map_filter(element, lambda name, _: ~name.isin(MESSAGE_FIELDS))
    return F.coalesce(others, F.create_map().cast("map<string,string>"))


def page_limits(tickers: DataFrame) -> DataFrame:
    """Per listed symbol, its page limit (the default when it names none)."""
    return tickers.select(
        "code", F.coalesce(F.col("pages_wanted"), F.lit(DEFAULT_PAGE_LIMIT)).alias("page_limit")
    )


def page_runs(checked: DataFrame, tickers: DataFrame) -> DataFrame:
    """Each recorded page within its symbol's limit, with where it stands in the run.

    ``no_gap`` means pages 1..page were all recorded; ``in_run`` means they
    were also all usable, so the page is kept; ``run_before`` says the same of
    the pages before it; ``rows_before`` counts the rows listed by the pages
    before it. The per-symbol window sees at most one row per page up to the
    page limit, so a symbol's size does not matter.
    """
    limited = checked.join(page_limits(tickers), "code", "left").withColumn(
        "page_limit", F.coalesce(F.col("page_limit"), F.lit(DEFAULT_PAGE_LIMIT))
    )
    limited = limited.where((F.col("page") >= 1) & (F.col("page") <= F.col("page_limit")))
    order = Window.partitionBy("code").orderBy("page")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ranked = limited.withColumn("no_gap", F.col("page") == F.row_number().over(order))
    step_ok = F.col("no_gap") & F.col("usable")
    return ranked.select(
        *PAGE_KEY,
        "ok",
        "last_error",
        "usable",
        "n_rows",
        "rows",
        "no_gap",
        F.coalesce(F.min(step_ok).over(upto), F.lit(False)).alias("in_run"),
        F.coalesce(F.min(step_ok).over(before), F.lit(True)).alias("run_before"),
        F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("rows_before"),
    )


def kept_pages(runs: DataFrame) -> DataFrame:
    """Pages 1..k-1 of each symbol, where page k is the first unrecorded, failed or unusable one."""
    return runs.where(F.col("in_run")).select(*PAGE_KEY, "n_rows", "rows_before", "rows")


def stopped_by_failure(runs: DataFrame) -> DataFrame:
    """Symbols whose run ended at a recorded page that failed all its attempts."""
    stop = runs.where(F.col("run_before") & F.col("no_gap") & ~F.col("ok"))
    return stop.select(
        "code", "page", "last_error", (F.col("page") - 1).cast("int").alias("kept_pages")
    )
