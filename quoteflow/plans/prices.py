"""Price series for charts: adjusted prices brought up to date, and indicators over them.

Corporate actions such as splits change past adjusted prices. The feed then
serves revised values, but merging history keeps the stored ones, so a symbol's
stored series breaks where the fetched one begins. Restating takes the feed's
price wherever it has one and rescales older prices to fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow import duckdb_rules as r
from quoteflow.functions import finite, flexible_date, numeric_double
from quoteflow.plans.refresh import UNION_HISTORY_SQL, RefreshRun

AVERAGE_DAYS = (20, 50, 200)
VOLATILITY_DAYS = 20
#: a price counts towards the one-year range from this many days before
YEAR_DAYS = 364


def restate_adjusted_prices(merged: DataFrame) -> DataFrame:
    """Per (code, ngay): the ``stored``, ``fetched`` and restated (``adjusted``) price.

    ``merged`` stacks stored rows (``src`` 0) and fetched rows (``src`` 1) in
    order of ``ord``. Rows without a date or a price above zero do not count;
    of several for one date, the first does. A date that only the stored
    history has is multiplied by fetched / stored of the symbol's next later
    date that has both, or left as it is if there is none. The window sees one
    row per symbol and trading day.
    """
    priced = merged.select(
        "code", "src", "ord", flexible_date("Ngay").alias("ngay"), finite(numeric_double("GiaDieuChinh")).alias("price")
    ).where("ngay IS NOT NULL AND price > 0")
    first = [
        F.min_by("price", F.when(F.col("src") == src, F.col("ord"))).alias(name)
        for src, name in enumerate(("stored", "fetched"))
    ]
    days = priced.groupBy("code", "ngay").agg(*first)
    # Latest date first: the nearest later date with both prices is then the last one seen.
    later = Window.partitionBy("code").orderBy(F.col("ngay").desc()).rowsBetween(Window.unboundedPreceding, 0)
    factor = F.coalesce(F.last(F.col("fetched") / F.col("stored"), ignorenulls=True).over(later), F.lit(1.0))
    return days.select(
        "code", "ngay", "stored", "fetched", F.coalesce("fetched", F.col("stored") * factor).alias("adjusted")
    )


def run_restate_adjusted_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every symbol's price series with the feed's revisions."""
    return restate_adjusted_prices(RefreshRun.from_tables(spark, tables_dir).merged)


def price_indicators(prices: DataFrame) -> DataFrame:
    """Growth, moving averages, volatility, one-year range and distance from the peak.

    ``prices`` has one row per (``code``, ``ngay``) with its ``price``. Averages
    and volatility are NULL until a symbol has enough rows. All windows share
    one shuffle and one sort, and see one row per symbol and trading day.
    """
    by_day = Window.partitionBy("code").orderBy(F.unix_date("ngay"))

    def last_rows(n: int):
        return by_day.rowsBetween(1 - n, 0)

    growth = F.col("price") / F.lag("price").over(by_day)
    rows = prices.select("code", "ngay", "price", growth.alias("growth"), F.row_number().over(by_day).alias("row"))
    year, so_far = by_day.rangeBetween(-YEAR_DAYS, 0), by_day.rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "code",
        "ngay",
        "price",
        "growth",
        *[F.when(F.col("row") >= n, F.avg("price").over(last_rows(n))).alias(f"avg_{n}") for n in AVERAGE_DAYS],
        # A symbol's first row has no growth.
        F.when(F.col("row") > VOLATILITY_DAYS, F.stddev_samp("growth").over(last_rows(VOLATILITY_DAYS))).alias(
            f"volatility_{VOLATILITY_DAYS}"
        ),
        F.max("price").over(year).alias("high_1y"),
        F.min("price").over(year).alias("low_1y"),
        (F.col("price") / F.max("price").over(so_far)).alias("of_peak"),
    )


def run_price_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators over every symbol's restated prices."""
    restated = run_restate_adjusted_prices(spark, tables_dir)
    return price_indicators(restated.select("code", "ngay", F.col("adjusted").alias("price")))


# DuckDB SQL stating what restate_adjusted_prices returns.
RESTATE_ADJUSTED_PRICES_SQL = f"""
WITH priced AS (
  SELECT code, src, ord, {r.flexible_date('Ngay')} AS ngay, {r.num('GiaDieuChinh')} AS price
  FROM ({UNION_HISTORY_SQL})
),
days AS (
  SELECT code, ngay, arg_min(price, ord) FILTER (WHERE src = 0) AS stored,
         arg_min(price, ord) FILTER (WHERE src = 1) AS fetched
  FROM priced WHERE ngay IS NOT NULL AND isfinite(price) AND price > 0
  GROUP BY code, ngay
)
SELECT d.code, d.ngay, d.stored, d.fetched,
       coalesce(d.fetched, d.stored * coalesce(both_known.ratio, 1)) AS adjusted
FROM days d ASOF LEFT JOIN (
  SELECT code, ngay, fetched / stored AS ratio FROM days WHERE fetched / stored IS NOT NULL
) both_known ON d.code = both_known.code AND d.ngay <= both_known.ngay
"""
