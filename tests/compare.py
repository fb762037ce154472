"""Order-insensitive comparison of a Spark result with DuckDB SQL stating the expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("tickers", "fetch_attempts", "history_rows", "topic_messages", "wide_store")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return float(v)
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if math.isinf(f):
            return f
        return float(f"{f:.12g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    return [tuple(r) for r in rel.select(*[f'"{c}"' for c in columns]).fetchall()]


def assert_same_rows(spark_df, con, sql: str, show: int = 5):
    cols = spark_df.columns
    a = rows_multiset(spark_rows(spark_df))
    b = rows_multiset(duck_rows(con, sql, cols))
    only_spark = a - b
    only_sql = b - a
    assert not only_spark and not only_sql, (
        f"{sum(only_spark.values())} rows only in Spark, {sum(only_sql.values())} only in SQL\n"
        f"spark: {list(only_spark)[:show]}\nsql: {list(only_sql)[:show]}"
    )
    return sum(a.values())
