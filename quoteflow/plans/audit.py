"""Checking clean quotes against their own arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow import duckdb_rules as r
from quoteflow.functions import change_amount, finite
from quoteflow.operators.messages import key_filter, wide_columns, with_payload
from quoteflow.operators.ordering import keep_first
from quoteflow.plans.clean import PUBLISH_ORDER
from quoteflow.schema import MESSAGE_ID, WIDE_DOUBLE_SOURCES, WIDE_KEY, WIDE_LONG_SOURCES
from quoteflow.sources.tables import read_table

#: prices are in thousands of the currency that traded values are in
PRICE_UNIT = 1000
#: how far a traded value may lie outside volume times the day's price range
VALUE_TOLERANCE = 0.01
#: how far the stated change may differ from the difference of two closes
CHANGE_TOLERANCE = 0.005


def audit_quotes(topic: DataFrame) -> DataFrame:
    """One row per clean quote and failed check, with the message the quote comes from.

    * ``negative``: a price, volume or value below zero.
    * ``range``: open or close outside the day's lowest and highest price, or
      these two the wrong way round.
    * ``value``: the traded value does not fit volume and price range, as after
      a mix-up of units.
    * ``change``: the stated change is not the difference to the symbol's
      previous close, as after a missing day.

    Missing, NaN and infinite numbers fail no check.
    """
    decoded = with_payload(topic, [*MESSAGE_ID, "timestamp"])
    typed = decoded.select(*MESSAGE_ID, "timestamp", *wide_columns(), change_amount("ThayDoi").alias("change"))
    quotes = keep_first(key_filter(typed), WIDE_KEY, PUBLISH_ORDER)
    numbers = [*WIDE_DOUBLE_SOURCES, *WIDE_LONG_SOURCES]
    quotes = quotes.select(
        *WIDE_KEY, *MESSAGE_ID, *[finite(F.col(n).cast("double")).alias(n) for n in numbers], finite("change").alias("change")
    )
    earlier_close = F.lag("giadongcua").over(Window.partitionBy("code").orderBy("ngay"))
    checks = _failures(earlier_close)
    names = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks.items()]))
    failed = quotes.select(*WIDE_KEY, *MESSAGE_ID, names.alias("checks"))
    return failed.select(*WIDE_KEY, F.explode("checks").alias("check"), *MESSAGE_ID)


def _failures(earlier_close: Column) -> dict[str, Column]:
    """Each check's name with the condition under which a quote fails it."""
    low, high, volume, value = (F.col(n) for n in ("giathapnhat", "giacaonhat", "khoiluongkhoplenh", "giatrikhoplenh"))
    outside = [(F.col(price) < low) | (F.col(price) > high) for price in ("giamocua", "giadongcua")]
    moved = F.col("giadongcua") - earlier_close
    return {
        "negative": F.least(*WIDE_DOUBLE_SOURCES, *WIDE_LONG_SOURCES) < 0,
        "range": outside[0] | outside[1] | (low > high),
        "value": (value < (1 - VALUE_TOLERANCE) * PRICE_UNIT * volume * low)
        | (value > (1 + VALUE_TOLERANCE) * PRICE_UNIT * volume * high),
        "change": F.abs(F.col("change") - moved) > CHANGE_TOLERANCE,
    }


def run_audit_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed checks of the stored topic's clean quotes."""
    return audit_quotes(read_table(spark, tables_dir, "topic_messages"))


_NUMBERS = [*WIDE_DOUBLE_SOURCES, *WIDE_LONG_SOURCES]

# DuckDB SQL stating what audit_quotes returns.
AUDIT_QUOTES_SQL = f"""
WITH {r.DECODED_MESSAGES},
typed AS (
  SELECT "partition", "offset", "timestamp", {r.wide_select()}, {r.change_part('ThayDoi', 1)} AS change FROM decoded
),
winners AS (
  SELECT * FROM typed WHERE code IS NOT NULL AND ngay IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code, ngay ORDER BY "timestamp", "partition", "offset") = 1
),
quotes AS (
  SELECT code, ngay, "partition", "offset",
         {", ".join(f"CASE WHEN isfinite(CAST({n} AS DOUBLE)) THEN CAST({n} AS DOUBLE) END AS {n}" for n in [*_NUMBERS, "change"])}
  FROM winners
),
checked AS (
  SELECT *, giadongcua - lag(giadongcua) OVER (PARTITION BY code ORDER BY ngay) AS moved FROM quotes
)
SELECT code, ngay, 'negative' AS "check", "partition", "offset" FROM checked WHERE {" OR ".join(f"{n} < 0" for n in _NUMBERS)}
UNION ALL
SELECT code, ngay, 'range', "partition", "offset" FROM checked
WHERE giamocua < giathapnhat OR giamocua > giacaonhat OR giadongcua < giathapnhat OR giadongcua > giacaonhat
   OR giathapnhat > giacaonhat
UNION ALL
SELECT code, ngay, 'value', "partition", "offset" FROM checked
WHERE giatrikhoplenh < CAST(990 AS DOUBLE) * khoiluongkhoplenh * giathapnhat
   OR giatrikhoplenh > CAST(1010 AS DOUBLE) * khoiluongkhoplenh * giacaonhat
UNION ALL
SELECT code, ngay, 'change', "partition", "offset" FROM checked WHERE abs(change - moved) > CAST(0.005 AS DOUBLE)
"""
