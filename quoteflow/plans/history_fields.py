"""Field readers applied to every stored history row.

Each job maps one history row to one output row keyed by (code, line_no):
the trading date read padded or flexibly, prices and volumes read leniently
or strictly, the change read as a magnitude or split into signed parts, and
the row encoded as a keyed JSON message. They are the building blocks of the
wide and relational loads, exposed on their own for auditing stored files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import duckdb_rules as r
from quoteflow.functions import (
    change_amount,
    change_magnitude,
    change_matches,
    change_percent,
    encode_payload,
    flexible_date,
    lenient_long,
    numeric_double,
    padded_date,
)
from quoteflow.schema import (
    MESSAGE_FIELDS,
    RELATIONAL_NUMBER_SOURCES,
    WIDE_DOUBLE_SOURCES,
    WIDE_LONG_SOURCES,
)
from quoteflow.sources.tables import read_table

ROW_KEY = ["code", "line_no"]


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "history_rows")


def date_padded(history: DataFrame) -> DataFrame:
    """Each line's zero-padded day-first date."""
    return history.select(*ROW_KEY, padded_date("Ngay").alias("ngay"))


def date_flexible(history: DataFrame) -> DataFrame:
    """Each line's day-first date with optional padding, and whether strict loading refuses it."""
    ngay = flexible_date("Ngay")
    return history.select(*ROW_KEY, ngay.alias("ngay"), ngay.isNull().alias("reject"))


def double_lenient(history: DataFrame) -> DataFrame:
    """Each line's seven prices and values as doubles."""
    return history.select(*ROW_KEY, *[numeric_double(src).alias(c) for c, src in WIDE_DOUBLE_SOURCES.items()])


def long_lenient(history: DataFrame) -> DataFrame:
    """Each line's two volumes as 64-bit integers, fraction dropped."""
    return history.select(*ROW_KEY, *[lenient_long(src).alias(c) for c, src in WIDE_LONG_SOURCES.items()])


def double_strict(history: DataFrame) -> DataFrame:
    """Each line's nine numbers as doubles, and whether strict loading refuses the line."""
    values = {c: numeric_double(src) for c, src in RELATIONAL_NUMBER_SOURCES.items()}
    reject = None
    for v in values.values():
        reject = v.isNull() if reject is None else (reject | v.isNull())
    return history.select(*ROW_KEY, *[v.alias(c) for c, v in values.items()], reject.alias("reject"))


def change_magnitude_rows(history: DataFrame) -> DataFrame:
    """Each line's unsigned change magnitude."""
    return history.select(*ROW_KEY, change_magnitude("ThayDoi").alias("thaydoi"))


def change_parts_rows(history: DataFrame) -> DataFrame:
    """Each line's signed change amount and percent, and whether strict loading refuses it."""
    amount, percent = change_amount("ThayDoi"), change_percent("ThayDoi")
    reject = F.col("ThayDoi").isNull() | (change_matches("ThayDoi") & (amount.isNull() | percent.isNull()))
    return history.select(
        *ROW_KEY, amount.alias("thay_doi_gia"), percent.alias("thay_doi_phan_tram"), reject.alias("reject")
    )


def message_value(prefix: str = "") -> F.Column:
    """The JSON text published for a history row: twelve string members, NULL as ''."""
    return encode_payload({n: F.col(f"{prefix}{n}") for n in MESSAGE_FIELDS})


def message_key() -> F.Column:
    """The message key: the raw date text, '' when it is NULL (not the symbol)."""
    return F.coalesce(F.col("Ngay"), F.lit(""))


def encode_json(history: DataFrame) -> DataFrame:
    """Each line's published JSON value."""
    return history.select(*ROW_KEY, message_value().alias("value"))


def keyed_message(history: DataFrame) -> DataFrame:
    """Each line's message key."""
    return history.select(*ROW_KEY, message_key().alias("key"))


def run_date_padded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zero-padded day-first trading date of each history line."""
    return date_padded(_history(spark, tables_dir))


def run_date_flexible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day-first trading date of each history line, padding optional, and whether strict loading refuses it."""
    return date_flexible(_history(spark, tables_dir))


def run_double_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven prices and values of each history line as doubles."""
    return double_lenient(_history(spark, tables_dir))


def run_long_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two volumes of each history line as 64-bit integers, fraction dropped."""
    return long_lenient(_history(spark, tables_dir))


def run_double_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine numbers of each history line as doubles, and whether strict loading refuses the line."""
    return double_strict(_history(spark, tables_dir))


def run_change_magnitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unsigned size of the daily change of each history line."""
    return change_magnitude_rows(_history(spark, tables_dir))


def run_change_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The signed amount and percent of the daily change of each history line."""
    return change_parts_rows(_history(spark, tables_dir))


def run_encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON message value each history line is published with."""
    return encode_json(_history(spark, tables_dir))


def run_keyed_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message key (the raw date text) each history line is published with."""
    return keyed_message(_history(spark, tables_dir))


# --- expected results as DuckDB SQL--------------------------------------------------

# DuckDB SQL stating what date_padded returns.
DATE_PADDED_SQL = f"SELECT code, line_no, {r.padded_date('Ngay')} AS ngay FROM history_rows"

# DuckDB SQL stating what date_flexible returns.
DATE_FLEXIBLE_SQL = f"""
SELECT code, line_no, ngay, ngay IS NULL AS reject
FROM (SELECT code, line_no, {r.flexible_date('Ngay')} AS ngay FROM history_rows)
"""

# DuckDB SQL stating what double_lenient returns.
DOUBLE_LENIENT_SQL = (
    "SELECT code, line_no, "
    + ", ".join(f"{r.num(src)} AS {c}" for c, src in WIDE_DOUBLE_SOURCES.items())
    + " FROM history_rows"
)

# DuckDB SQL stating what long_lenient returns.
LONG_LENIENT_SQL = (
    "SELECT code, line_no, "
    + ", ".join(f"{r.long(src)} AS {c}" for c, src in WIDE_LONG_SOURCES.items())
    + " FROM history_rows"
)

# DuckDB SQL stating what double_strict returns.
DOUBLE_STRICT_SQL = f"""
SELECT *, {" OR ".join(f"{c} IS NULL" for c in RELATIONAL_NUMBER_SOURCES)} AS reject
FROM (SELECT code, line_no, {", ".join(f"{r.num(src)} AS {c}" for c, src in RELATIONAL_NUMBER_SOURCES.items())}
      FROM history_rows)
"""

# DuckDB SQL stating what change_magnitude returns.
CHANGE_MAGNITUDE_SQL = f"SELECT code, line_no, {r.magnitude('ThayDoi')} AS thaydoi FROM history_rows"

# DuckDB SQL stating what change_parts returns.
CHANGE_PARTS_SQL = f"""
SELECT code, line_no, thay_doi_gia, thay_doi_phan_tram,
       ThayDoi IS NULL OR (coalesce({r.change_matches('ThayDoi')}, false)
                           AND (thay_doi_gia IS NULL OR thay_doi_phan_tram IS NULL)) AS reject
FROM (SELECT code, line_no, ThayDoi, {r.change_part('ThayDoi', 1)} AS thay_doi_gia,
             {r.change_part('ThayDoi', 2)} AS thay_doi_phan_tram FROM history_rows)
"""

# DuckDB SQL stating what encode_json: the JSON object of the twelve fields as strings returns.
ENCODE_JSON_SQL = (
    "SELECT code, line_no, CAST(json_object("
    + ", ".join(f"'{n}', coalesce({n}, '')" for n in MESSAGE_FIELDS)
    + ") AS VARCHAR) AS value FROM history_rows"
)

# DuckDB SQL stating what keyed_message returns.
KEYED_MESSAGE_SQL = "SELECT code, line_no, coalesce(Ngay, '') AS key FROM history_rows"
