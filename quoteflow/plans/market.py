"""Summaries of the clean quotes for dashboards and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import duckdb_rules as r
from quoteflow.functions import change_amount, change_percent, finite
from quoteflow.operators.messages import key_filter, wide_columns, with_payload
from quoteflow.operators.ordering import keep_first
from quoteflow.plans.clean import CLEAN_QUOTES_SQL, PUBLISH_ORDER, clean_quotes
from quoteflow.schema import MESSAGE_ID, WIDE_KEY
from quoteflow.sources.tables import read_table


def market_summary(topic: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per trading day and exchange: quotes, risers and fallers, traded value, strongest gainer.

    Quotes are those of ``clean_quotes``, with the signed change that the wide
    table drops. Symbols that ``tickers`` does not list form a group with a NULL
    exchange. A missing change counts neither as up, down nor flat.
    """
    decoded = with_payload(topic, [*MESSAGE_ID, "timestamp"])
    signed = [change_amount("ThayDoi").alias("amount"), change_percent("ThayDoi").alias("percent")]
    typed = decoded.select(*MESSAGE_ID, "timestamp", *wide_columns(), *signed)
    quotes = keep_first(key_filter(typed), WIDE_KEY, PUBLISH_ORDER)
    listed = quotes.join(tickers.select("code", "exchange"), "code", "left")

    def amount(name: str) -> Column:
        return F.coalesce(finite(name), F.lit(0.0))

    # The least of (-percent, code) is the highest percent and, among equals, the first code.
    gainer = F.when(F.col("percent") > 0, F.struct((-F.col("percent")).alias("fall"), "code"))
    days = listed.groupBy("ngay", "exchange").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.count_if(F.col("amount") > 0).alias("n_up"),
        F.count_if(F.col("amount") < 0).alias("n_down"),
        F.count_if(F.col("amount") == 0).alias("n_flat"),
        F.sum(amount("giatrikhoplenh") + amount("gtthoathuan")).alias("total_value"),
        F.min(gainer).alias("top"),
    )
    return days.select("*", F.col("top.code").alias("top_code"), (-F.col("top.fall")).alias("top_percent")).drop("top")


def run_market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trading day of the stored topic, per exchange."""
    return market_summary(read_table(spark, tables_dir, "topic_messages"), read_table(spark, tables_dir, "tickers"))


def price_bars(quotes: DataFrame) -> DataFrame:
    """Weekly (Monday to Sunday) and monthly bars per symbol from daily wide rows.

    The open is that of the first day that has one, the close that of the last.
    Missing, NaN and infinite values are skipped. Both periods are aggregated in
    one shuffle, combined on the map side.
    """
    periods = [
        F.struct(F.lit(unit).alias("period"), F.trunc("ngay", unit).alias("start")) for unit in ("week", "month")
    ]
    spread = quotes.select("*", F.inline(F.array(*periods)))

    def day_with(name: str) -> Column:
        return F.when(finite(name).isNotNull(), F.col("ngay"))

    return spread.groupBy("code", "period", "start").agg(
        F.min_by("giamocua", day_with("giamocua")).alias("open"),
        F.max(finite("giacaonhat")).alias("high"),
        F.min(finite("giathapnhat")).alias("low"),
        F.max_by("giadongcua", day_with("giadongcua")).alias("close"),
        F.sum(F.col("khoiluongkhoplenh").cast("double")).alias("volume"),
        F.sum(finite("giatrikhoplenh")).alias("value"),
        F.count(F.lit(1)).alias("n_days"),
    )


def run_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly and monthly bars of the stored topic's clean quotes."""
    return price_bars(clean_quotes(read_table(spark, tables_dir, "topic_messages")))


# DuckDB SQL stating what market_summary returns.
MARKET_SUMMARY_SQL = f"""
WITH {r.DECODED_MESSAGES},
typed AS (
  SELECT "partition", "offset", "timestamp", {r.wide_select()},
         {r.change_part('ThayDoi', 1)} AS amount, {r.change_part('ThayDoi', 2)} AS percent
  FROM decoded
),
quotes AS (
  SELECT * FROM typed WHERE code IS NOT NULL AND ngay IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code, ngay ORDER BY "timestamp", "partition", "offset") = 1
)
SELECT ngay, exchange, count(*) AS n_quotes,
       count(*) FILTER (WHERE amount > 0) AS n_up, count(*) FILTER (WHERE amount < 0) AS n_down,
       count(*) FILTER (WHERE amount = 0) AS n_flat,
       sum(CASE WHEN isfinite(giatrikhoplenh) THEN giatrikhoplenh ELSE 0 END
           + CASE WHEN isfinite(gtthoathuan) THEN gtthoathuan ELSE 0 END) AS total_value,
       first(q.code ORDER BY percent DESC, q.code) FILTER (WHERE percent > 0) AS top_code,
       max(percent) FILTER (WHERE percent > 0) AS top_percent
FROM quotes q LEFT JOIN tickers t ON q.code = t.code
GROUP BY ngay, exchange
"""

# DuckDB SQL stating what price_bars returns.
PRICE_BARS_SQL = f"""
WITH spread AS (
  SELECT *, unnest(['week', 'month']) AS period FROM ({CLEAN_QUOTES_SQL})
)
SELECT code, period, CAST(date_trunc(period, ngay) AS DATE) AS start,
       arg_min(giamocua, ngay) FILTER (WHERE isfinite(giamocua)) AS open,
       max(giacaonhat) FILTER (WHERE isfinite(giacaonhat)) AS high,
       min(giathapnhat) FILTER (WHERE isfinite(giathapnhat)) AS low,
       arg_max(giadongcua, ngay) FILTER (WHERE isfinite(giadongcua)) AS close,
       CAST(sum(khoiluongkhoplenh) AS DOUBLE) AS volume,
       sum(giatrikhoplenh) FILTER (WHERE isfinite(giatrikhoplenh)) AS value,
       count(*) AS n_days
FROM spread GROUP BY ALL
"""
