"""Monitoring the daily chain: how current each stage is, and what was not published.

For every ticker: the latest trading date in its stored history, among the
topic's clean messages, and in the wide store, and how many days the store
trails the topic. A symbol whose store lags its topic, or whose topic lags
its history, points at a stage that did not run or dropped data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow import duckdb_rules as r
from quoteflow.functions import flexible_date
from quoteflow.operators.messages import key_filter, typed_wide, with_payload
from quoteflow.sources.tables import read_table


def symbol_freshness(tickers: DataFrame, history: DataFrame, topic: DataFrame, store: DataFrame) -> DataFrame:
    """One row per ticker with the latest date of each stage (NULL when the stage has none)."""
    stored = history.groupBy("code").agg(F.max(flexible_date("Ngay")).alias("history_date"))
    published = key_filter(typed_wide(topic)).groupBy("code").agg(F.max("ngay").alias("topic_date"))
    loaded = store.groupBy("code").agg(F.max("ngay").alias("store_date"))
    out = (
        tickers.select("code", "active")
        .join(stored, "code", "left")
        .join(published, "code", "left")
        .join(loaded, "code", "left")
    )
    return out.select(
        "code",
        "active",
        "history_date",
        "topic_date",
        "store_date",
        F.datediff("topic_date", "store_date").alias("store_lag_days"),
    )


def run_symbol_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, the latest date in history, topic and store, and the store's lag."""
    return symbol_freshness(
        read_table(spark, tables_dir, "tickers"),
        read_table(spark, tables_dir, "history_rows"),
        read_table(spark, tables_dir, "topic_messages"),
        read_table(spark, tables_dir, "wide_store"),
    )


def unpublished_history(history: DataFrame, topic: DataFrame) -> DataFrame:
    """History lines whose (symbol, date text) no decodable topic message carries.

    A publish resends every line, so such lines point at a publish run that
    failed or has not run since the history was refreshed. Keys compare as
    exact text; lines without a date are left out.
    """
    published = (
        with_payload(topic, ["partition", "offset"])
        .where(~F.col("malformed") & F.col("code").isNotNull() & F.col("Ngay").isNotNull())
        .select("code", "Ngay")
        .distinct()
    )
    lines = history.where(F.col("Ngay").isNotNull()).select("code", "line_no", "Ngay")
    return lines.join(published, ["code", "Ngay"], "left_anti").select("code", "line_no", "Ngay")


def run_unpublished_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History lines whose symbol and date text no topic message carries."""
    return unpublished_history(
        read_table(spark, tables_dir, "history_rows"), read_table(spark, tables_dir, "topic_messages")
    )


def symbol_history_gaps(history: DataFrame, min_weekdays: int = 5) -> DataFrame:
    """Runs of at least ``min_weekdays`` consecutive weekdays missing from a symbol's history.

    Between a symbol's first and last stored trading date (dates read with
    padding optional), every weekday without a stored line is missing; single
    holidays give short runs, a lost or rebuilt file gives a long one. The
    calendar per symbol has one row per day of its range, so it is bounded by
    the calendar, not by the number of lines; runs are found by numbering the
    missing days (gaps and islands) within each symbol.
    """
    dated = history.select("code", flexible_date("Ngay").alias("day")).where(F.col("day").isNotNull()).distinct()
    span = dated.groupBy("code").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select("code", F.explode(F.sequence("first", "last")).alias("day")).where(
        F.dayofweek("day").between(2, 6)
    )
    missing = calendar.join(dated, ["code", "day"], "left_anti")
    weekday_no = F.floor(F.datediff("day", F.lit("1970-01-05")) / 7) * 5 + (F.dayofweek("day") - 2)
    numbered = missing.withColumn("__n", weekday_no).withColumn(
        "__run", F.col("__n") - F.row_number().over(Window.partitionBy("code").orderBy("day"))
    )
    runs = numbered.groupBy("code", "__run").agg(
        F.min("day").alias("gap_start"), F.max("day").alias("gap_end"), F.count(F.lit(1)).cast("int").alias("weekdays")
    )
    return runs.where(F.col("weekdays") >= min_weekdays).select("code", "gap_start", "gap_end", "weekdays")


def run_symbol_history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of five or more missing weekdays inside each symbol's stored history."""
    return symbol_history_gaps(read_table(spark, tables_dir, "history_rows"))


# DuckDB SQL stating what symbol_history_gaps returns.
SYMBOL_HISTORY_GAPS_SQL = f"""
WITH dated AS (
  SELECT DISTINCT code, {r.flexible_date('Ngay')} AS day FROM history_rows
),
known AS (SELECT * FROM dated WHERE day IS NOT NULL),
span AS (SELECT code, min(day) AS first_day, max(day) AS last_day FROM known GROUP BY code),
calendar AS (
  SELECT code, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM span
),
missing AS (
  SELECT c.code, c.day FROM calendar c
  WHERE isodow(c.day) <= 5 AND NOT EXISTS (SELECT 1 FROM known k WHERE k.code = c.code AND k.day = c.day)
),
numbered AS (
  SELECT code, day,
         CAST(floor(date_diff('day', DATE '1970-01-05', day) / 7) AS BIGINT) * 5 + (isodow(day) - 1)
           - row_number() OVER (PARTITION BY code ORDER BY day) AS run
  FROM missing
)
SELECT code, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS weekdays
FROM numbered GROUP BY code, run HAVING count(*) >= 5
"""


# DuckDB SQL stating what unpublished_history returns.
UNPUBLISHED_HISTORY_SQL = f"""
WITH {r.DECODED_MESSAGES},
published AS (
  SELECT DISTINCT code, Ngay FROM decoded WHERE NOT malformed AND code IS NOT NULL AND Ngay IS NOT NULL
)
SELECT h.code, h.line_no, h.Ngay FROM history_rows h
WHERE h.Ngay IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM published p WHERE p.code = h.code AND p.Ngay = h.Ngay)
"""


# DuckDB SQL stating what symbol_freshness returns.
SYMBOL_FRESHNESS_SQL = f"""
WITH {r.DECODED_MESSAGES},
typed AS (SELECT {r.wide_select()} FROM decoded),
published AS (
  SELECT code, max(ngay) AS topic_date FROM typed
  WHERE code IS NOT NULL AND ngay IS NOT NULL GROUP BY code
),
stored AS (SELECT code, max({r.flexible_date('Ngay')}) AS history_date FROM history_rows GROUP BY code),
loaded AS (SELECT code, max(ngay) AS store_date FROM wide_store GROUP BY code)
SELECT t.code, t.active, s.history_date, p.topic_date, l.store_date,
       CAST(date_diff('day', l.store_date, p.topic_date) AS INTEGER) AS store_lag_days
FROM tickers t
LEFT JOIN stored s ON s.code = t.code
LEFT JOIN published p ON p.code = t.code
LEFT JOIN loaded l ON l.code = t.code
"""
