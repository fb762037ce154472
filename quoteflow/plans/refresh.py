"""Refreshing stored history from the paged feed.

A refresh run replays (or performs) the page requests of every symbol,
keeps each symbol's pages from 1 up to its first unusable or failed page
within its page limit, stacks the kept rows after the stored history, keeps
the first row per raw date text, and renumbers the lines. Symbols without a
kept page keep their stored rows untouched. The recorded ``fetch_attempts``
table stands in for the feed: one row per HTTP attempt.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import duckdb_rules as r
from quoteflow.functions import flexible_date, numeric_double
from quoteflow.operators.history import (
    dedup_keep_first,
    fetched_rows,
    number_within,
    stored_rows,
    union_history,
)
from quoteflow.operators.ordering import keep_first
from quoteflow.operators.pages import (
    checked_pages,
    element_extra,
    element_fields,
    fetch_pages,
    kept_pages,
    page_elements,
    page_filter,
    page_runs,
    stopped_by_failure,
)
from quoteflow.schema import DEFAULT_PAGE_LIMIT, MAX_ATTEMPTS, MESSAGE_FIELDS, RAW_FIELDS
from quoteflow.session import materialize
from quoteflow.sinks.history_files import write_history
from quoteflow.sources.feed import crawl_recorded
from quoteflow.sources.history_files import read_history
from quoteflow.sources.tables import read_table

HISTORY_COLUMNS = ["code", "line_no", *RAW_FIELDS]


@dataclass
class RefreshRun:
    """One refresh run's inputs and the DataFrames derived from them (built lazily)."""

    tickers: DataFrame
    attempts: DataFrame
    history: DataFrame | None

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "RefreshRun":
        """A run over the stored tables of a folder."""
        return cls(
            read_table(spark, tables_dir, "tickers"),
            read_table(spark, tables_dir, "fetch_attempts"),
            read_table(spark, tables_dir, "history_rows"),
        )

    @cached_property
    def pages(self) -> DataFrame:
        """Outcome of each requested page."""
        return fetch_pages(self.attempts)

    @cached_property
    def checked(self) -> DataFrame:
        """Each requested page with its envelope read: usable, n_rows, rows."""
        return checked_pages(self.pages)

    @cached_property
    def filtered(self) -> DataFrame:
        """Usability of each successfully fetched page."""
        return page_filter(self.checked)

    @cached_property
    def elements(self) -> DataFrame:
        """Every element of every usable page."""
        return page_elements(self.checked.where(F.col("usable")))

    @cached_property
    def runs(self) -> DataFrame:
        """Each recorded page within its limit, with its place in the symbol's run."""
        return page_runs(self.checked, self.tickers)

    @cached_property
    def kept(self) -> DataFrame:
        """Kept pages: (code, page, n_rows, rows_before, rows)."""
        return kept_pages(self.runs)

    @cached_property
    def kept_elements(self) -> DataFrame:
        """Every element of every kept page, with the rows listed before its page."""
        return page_elements(self.kept, keep=("rows_before",))

    @cached_property
    def kept_rows(self) -> DataFrame:
        """Raw fields of every row of every kept page, tagged with the requested symbol."""
        return element_fields(self.kept_elements, ["code", "page", "pos", "rows_before"])

    @cached_property
    def fetched(self) -> DataFrame:
        """Kept page rows in merge form (src 1, ord by page then position)."""
        return fetched_rows(self.kept_rows)

    @cached_property
    def touched(self) -> DataFrame:
        """Symbols with at least one kept page."""
        return self.kept.select("code").distinct()

    @cached_property
    def merged(self) -> DataFrame:
        """Stored rows then fetched rows, for every symbol."""
        return union_history(stored_rows(self.history), self.fetched)

    def touched_history(self) -> DataFrame:
        """The new history of symbols with kept pages: merged, deduplicated, renumbered."""
        touched_stored = stored_rows(self.history.join(self.touched, "code", "left_semi"))
        # Numbering reads its input twice (bucket sizes, then rows): store the survivors once.
        survivors = materialize(dedup_keep_first(union_history(touched_stored, self.fetched)))
        return number_within(survivors, "code", ["src", "ord"], "line_no").select(*HISTORY_COLUMNS)

    def refreshed(self) -> DataFrame:
        """The new history: (code, line_no, raw fields) for every symbol stored or fetched."""
        untouched = self.history.join(self.touched, "code", "left_anti").select(*HISTORY_COLUMNS)
        return self.touched_history().unionByName(untouched)

    def write(self, history_root: str) -> list[str]:
        """Replace the history files of touched symbols; untouched symbols keep their files."""
        return write_history(self.touched_history(), history_root)

    def failures(self) -> DataFrame:
        """Symbols whose run was cut short by a page that failed all its attempts."""
        return stopped_by_failure(self.runs)


def refresh_history_files(
    spark: SparkSession, tickers: DataFrame, attempts: DataFrame, history_root: str
) -> tuple[list[str], DataFrame]:
    """The refresh job over stored files: merge kept pages into the touched symbols' history and rewrite it.

    Returns the replaced symbol folders and the symbols stopped by exhausted
    retries. If writing fails, the stored history stays as it was.
    """
    run = RefreshRun(tickers, attempts, None)
    # One name per symbol; the files of all other symbols are not opened.
    touched = [row["code"] for row in run.touched.collect()]
    run.history = read_history(spark, history_root, symbols=touched)
    failures = run.failures()
    return run.write(history_root), failures


# --- jobs ----------------------------------------------------------------------


def run_fetch_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested page: attempts, success, body, last error."""
    return RefreshRun.from_tables(spark, tables_dir).pages


def run_paged_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page that a crawl of all listed symbols asks for, with its outcome; the attempt log answers."""
    tickers = read_table(spark, tables_dir, "tickers")
    return fetch_pages(crawl_recorded(tickers, read_table(spark, tables_dir, "fetch_attempts")))


def run_page_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetched page: usable or not, and its row count."""
    return RefreshRun.from_tables(spark, tables_dir).filtered


def run_page_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feed row of every usable page, tagged with the requested symbol."""
    run = RefreshRun.from_tables(spark, tables_dir)
    return element_fields(run.elements, ["code", "page", "pos"]).drop("feed_code")


def run_tag_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a feed row's own symbol differs from the requested one."""
    run = RefreshRun.from_tables(spark, tables_dir)
    rows = element_fields(run.elements, ["code", "page", "pos"])
    replaced = F.col("feed_code").isNotNull() & (F.col("feed_code") != F.col("code"))
    return rows.select("code", "page", "pos", "feed_code", replaced.alias("replaced"))


def run_page_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages each symbol keeps."""
    return RefreshRun.from_tables(spark, tables_dir).kept.select("code", "page", "n_rows")


def run_union_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of kept pages, unknown members kept aside in a map."""
    run = RefreshRun.from_tables(spark, tables_dir)
    with_extra = run.kept_elements.withColumn("extra", element_extra(F.col("element")))
    return element_fields(with_extra, ["code", "page", "pos", "extra"]).select(
        "code", "page", "pos", *RAW_FIELDS, "extra"
    )


def page_new_fields(elements: DataFrame) -> DataFrame:
    """Member names in feed rows that the raw quote schema does not have."""
    names = F.explode(F.map_keys("element")).alias("field")
    carriers = elements.select("code", "page", "pos", names).where(~F.col("field").isin(MESSAGE_FIELDS))
    return carriers.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("code").alias("n_symbols")
    )


def run_page_new_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member names in feed rows that the quote schema does not have."""
    return page_new_fields(RefreshRun.from_tables(spark, tables_dir).elements)


def run_union_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows then fetched rows of every symbol, in merge order."""
    return RefreshRun.from_tables(spark, tables_dir).merged


def run_dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first merged row per symbol and raw date text."""
    return dedup_keep_first(RefreshRun.from_tables(spark, tables_dir).merged)


def run_refresh_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new history of every symbol."""
    return RefreshRun.from_tables(spark, tables_dir).refreshed()


def run_fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols cut short by a page that failed all attempts."""
    return RefreshRun.from_tables(spark, tables_dir).failures()


def history_revisions(history: DataFrame, kept_rows: DataFrame) -> DataFrame:
    """Dates where the feed now serves another adjusted price than stored history keeps.

    Per (code, date text) the first stored row is paired with the first kept
    fetched row. Prices differ when both read as numbers and are unequal, or
    when either is unreadable and the texts differ.
    """
    stored = keep_first(history.where(F.col("Ngay").isNotNull()), ["code", "Ngay"], ["line_no"]).select(
        "code", F.col("Ngay").alias("ngay_text"), F.col("GiaDieuChinh").alias("stored")
    )
    fetched = keep_first(kept_rows.where(F.col("Ngay").isNotNull()), ["code", "Ngay"], ["page", "pos"]).select(
        "code", F.col("Ngay").alias("ngay_text"), F.col("GiaDieuChinh").alias("fetched")
    )
    pairs = stored.join(fetched, ["code", "ngay_text"])
    s, f = numeric_double("stored"), numeric_double("fetched")
    differ = F.when(s.isNotNull() & f.isNotNull(), s != f).otherwise(
        ~F.col("stored").eqNullSafe(F.col("fetched"))
    )
    return pairs.where(differ).select("code", "ngay_text", "stored", "fetched")


def run_history_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates where the feed now serves another adjusted price than stored."""
    run = RefreshRun.from_tables(spark, tables_dir)
    return history_revisions(run.history, run.kept_rows.drop("rows_before"))


def date_text_variants(merged: DataFrame) -> DataFrame:
    """Trading dates written in more than one text within a symbol's merged rows."""
    dated = merged.select("code", F.col("Ngay").alias("date_text"), flexible_date("Ngay").alias("trading_date"))
    out = (
        dated.where(F.col("trading_date").isNotNull())
        .groupBy("code", "trading_date")
        .agg(F.countDistinct("date_text").alias("n_texts"), F.count(F.lit(1)).alias("n_rows"))
    )
    return out.where(F.col("n_texts") >= 2).select(
        "code", F.col("trading_date").alias("ngay"), "n_texts", "n_rows"
    )


def run_date_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates written in more than one text within a symbol's merged rows."""
    return date_text_variants(RefreshRun.from_tables(spark, tables_dir).merged)


# --- expected results as DuckDB SQL--------------------------------------------------

_FETCH_PAGES = f"""
tries AS (
  SELECT code, page, attempt, error, body,
         min(CASE WHEN error IS NULL THEN attempt END) OVER (PARTITION BY code, page) AS first_ok
  FROM fetch_attempts WHERE attempt <= {MAX_ATTEMPTS}
),
fetched_pages AS (
  SELECT code, page, CAST(count(*) AS INTEGER) AS attempts, bool_or(first_ok IS NOT NULL) AS ok,
         max(CASE WHEN error IS NULL THEN body END) AS body,
         arg_max(error, attempt) FILTER (WHERE error IS NOT NULL) AS last_error
  FROM tries WHERE attempt <= coalesce(first_ok, {MAX_ATTEMPTS})
  GROUP BY code, page
)"""

_PAGE_FILTER = f"""{_FETCH_PAGES},
ok_pages AS (
  SELECT code, page, CASE WHEN json_valid(body) THEN body END AS vb FROM fetched_pages WHERE ok
),
ok_objects AS (
  SELECT code, page, CASE WHEN json_type(vb) = 'OBJECT' THEN vb END AS ob FROM ok_pages
),
envelopes AS (
  SELECT code, page, ob,
         coalesce(json_type(ob, '$.Success') = 'BOOLEAN' AND json_extract_string(ob, '$.Success') = 'true', false) AS success,
         coalesce(json_type(ob, '$.Data') = 'OBJECT' AND json_type(ob, '$.Data.Data') = 'ARRAY', false) AS has_list
  FROM ok_objects
),
filtered_pages AS (
  SELECT code, page, ob,
         CAST(CASE WHEN has_list THEN json_array_length(ob, '$.Data.Data') ELSE 0 END AS INTEGER) AS n_rows,
         success AND has_list AND json_array_length(ob, '$.Data.Data') > 0 AS usable
  FROM envelopes
)"""

_ELEMENTS = f"""{_PAGE_FILTER},
element_lists AS (
  SELECT code, page, json_extract(ob, '$.Data.Data[*]') AS arr FROM filtered_pages WHERE usable
),
elements AS (
  SELECT code, page, CAST(generate_subscripts(arr, 1) AS INTEGER) AS pos, unnest(arr) AS element
  FROM element_lists
),
element_fields AS (
  SELECT code, page, pos, element,
         {", ".join(f"CASE WHEN json_type(element) = 'OBJECT' THEN {r.field('element', n)} END AS {n}" for n in RAW_FIELDS)},
         CASE WHEN json_type(element) = 'OBJECT' THEN {r.field('element', 'code')} END AS feed_code
  FROM elements
)"""

KEPT_PAGES_SQL = f"""{_ELEMENTS},
limits AS (
  SELECT code, coalesce(pages_wanted, {DEFAULT_PAGE_LIMIT}) AS page_limit FROM tickers
),
runs AS (
  SELECT p.code, p.page, p.ok, p.last_error,
         coalesce(p.ok AND f.usable, false) AS good, coalesce(f.n_rows, 0) AS n_rows,
         coalesce(l.page_limit, {DEFAULT_PAGE_LIMIT}) AS page_limit
  FROM fetched_pages p
  LEFT JOIN filtered_pages f USING (code, page)
  LEFT JOIN limits l USING (code)
),
ranked AS (
  SELECT *, page = row_number() OVER (PARTITION BY code ORDER BY page) AS no_gap
  FROM runs WHERE page >= 1 AND page <= page_limit
),
steps AS (
  SELECT *, coalesce(bool_and(no_gap AND good) OVER (PARTITION BY code ORDER BY page
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), false) AS in_run,
            coalesce(bool_and(no_gap AND good) OVER (PARTITION BY code ORDER BY page
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS run_before
  FROM ranked
),
kept AS (SELECT code, page, n_rows FROM steps WHERE in_run),
kept_rows AS (
  SELECT e.* FROM element_fields e JOIN kept k USING (code, page)
),
offsets AS (
  SELECT code, page, coalesce(sum(n_rows) OVER (PARTITION BY code ORDER BY page
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rows_before
  FROM kept
),
merged AS (
  SELECT code, 0 AS src, CAST(line_no AS BIGINT) AS ord, {r.RAW_LIST} FROM history_rows
  UNION ALL
  SELECT k.code, 1 AS src, CAST(o.rows_before + k.pos AS BIGINT) AS ord, {", ".join("k." + n for n in RAW_FIELDS)}
  FROM kept_rows k JOIN offsets o USING (code, page)
)"""

# DuckDB SQL stating what fetch_pages returns.
FETCH_PAGES_SQL = f"WITH {_FETCH_PAGES} SELECT * FROM fetched_pages"

# DuckDB SQL stating what paged_source returns: listed symbols' pages up to the one that ends their run.
PAGED_SOURCE_SQL = f"""WITH {KEPT_PAGES_SQL}
SELECT p.* FROM fetched_pages p JOIN steps s USING (code, page)
WHERE s.run_before AND s.no_gap AND code IN (SELECT code FROM tickers)
"""

# DuckDB SQL stating what page_filter returns.
PAGE_FILTER_SQL = f"WITH {_PAGE_FILTER} SELECT code, page, usable, n_rows FROM filtered_pages"

# DuckDB SQL stating what page_rows returns.
PAGE_ROWS_SQL = f"WITH {_ELEMENTS} SELECT code, page, pos, {r.RAW_LIST} FROM element_fields"

# DuckDB SQL stating what tag_symbol returns.
TAG_SYMBOL_SQL = f"""WITH {_ELEMENTS}
SELECT code, page, pos, feed_code, coalesce(feed_code <> code, false) AS replaced FROM element_fields
"""

# DuckDB SQL stating what page_prefix returns.
PAGE_PREFIX_SQL = f"WITH {KEPT_PAGES_SQL} SELECT code, page, n_rows FROM kept"

# DuckDB SQL stating what union_pages returns.
UNION_PAGES_SQL = f"""WITH {KEPT_PAGES_SQL}
SELECT code, page, pos, {r.RAW_LIST},
       CASE WHEN json_type(element) = 'OBJECT' THEN
         map_from_entries([{{'k': k, 'v': element->>('$."' || k || '"')}}
                           FOR k IN json_keys(element)
                           IF k NOT IN ({", ".join(f"'{n}'" for n in MESSAGE_FIELDS)})])
       ELSE MAP {{}} END AS extra
FROM kept_rows
"""

# DuckDB SQL stating what page_new_fields returns.
PAGE_NEW_FIELDS_SQL = f"""WITH {_ELEMENTS},
names AS (
  SELECT DISTINCT code, page, pos, unnest(json_keys(element)) AS field
  FROM elements WHERE json_type(element) = 'OBJECT'
)
SELECT field, count(*) AS n_rows, count(DISTINCT code) AS n_symbols
FROM names WHERE field NOT IN ({", ".join(f"'{n}'" for n in MESSAGE_FIELDS)})
GROUP BY field
"""

# DuckDB SQL stating what union_history returns.
UNION_HISTORY_SQL = f"WITH {KEPT_PAGES_SQL} SELECT * FROM merged"

# DuckDB SQL stating what dedup_keep_first returns.
DEDUP_KEEP_FIRST_SQL = f"""WITH {KEPT_PAGES_SQL}
SELECT * FROM merged QUALIFY row_number() OVER (PARTITION BY code, Ngay ORDER BY src, ord) = 1
"""

# DuckDB SQL stating what refresh_history returns.
REFRESH_HISTORY_SQL = f"""WITH {KEPT_PAGES_SQL},
touched AS (SELECT DISTINCT code FROM kept),
survivors AS (
  SELECT * FROM merged WHERE code IN (SELECT code FROM touched)
  QUALIFY row_number() OVER (PARTITION BY code, Ngay ORDER BY src, ord) = 1
)
SELECT code, CAST(row_number() OVER (PARTITION BY code ORDER BY src, ord) AS BIGINT) AS line_no, {r.RAW_LIST}
FROM survivors
UNION ALL
SELECT code, line_no, {r.RAW_LIST} FROM history_rows WHERE code NOT IN (SELECT code FROM touched)
"""

# DuckDB SQL stating what fetch_failures returns.
FETCH_FAILURES_SQL = f"""WITH {KEPT_PAGES_SQL}
SELECT code, page, last_error, CAST(page - 1 AS INTEGER) AS kept_pages
FROM steps WHERE run_before AND no_gap AND NOT ok
"""

# DuckDB SQL stating what history_revisions returns.
HISTORY_REVISIONS_SQL = f"""WITH {KEPT_PAGES_SQL},
s AS (
  SELECT code, Ngay AS ngay_text, GiaDieuChinh AS stored FROM history_rows WHERE Ngay IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code, Ngay ORDER BY line_no) = 1
),
f AS (
  SELECT code, Ngay AS ngay_text, GiaDieuChinh AS fetched FROM kept_rows WHERE Ngay IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code, Ngay ORDER BY page, pos) = 1
)
SELECT code, ngay_text, stored, fetched FROM s JOIN f USING (code, ngay_text)
WHERE CASE WHEN {r.num('stored')} IS NOT NULL AND {r.num('fetched')} IS NOT NULL
           THEN {r.num('stored')} <> {r.num('fetched')}
           ELSE stored IS DISTINCT FROM fetched END
"""

# DuckDB SQL stating what date_text_variants returns.
DATE_TEXT_VARIANTS_SQL = f"""WITH {KEPT_PAGES_SQL},
dated AS (SELECT code, Ngay AS date_text, {r.flexible_date('Ngay')} AS trading_date FROM merged)
SELECT code, trading_date AS ngay, count(DISTINCT date_text) AS n_texts, count(*) AS n_rows
FROM dated WHERE trading_date IS NOT NULL GROUP BY code, trading_date HAVING count(DISTINCT date_text) >= 2
"""
