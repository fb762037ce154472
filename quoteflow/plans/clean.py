"""Cleaning topic messages into the wide quote table, and keeping that table current.

The wide table holds one row per (code, ngay). Among all messages for a key
the earliest published wins (timestamp, then partition, then offset), and all
of its columns come from that message. Old dates are never dropped: any key
not seen before is emitted however late it arrives.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators.messages import key_filter, typed_wide
from quoteflow.operators.ordering import keep_first
from quoteflow.schema import WIDE_COLUMNS, WIDE_KEY, WIDE_VALUE_COLUMNS
from quoteflow.session import new_run_dir
from quoteflow.sinks.wide import ParquetWideStore
from quoteflow.sources.tables import read_table
from quoteflow.sources.topic import from_offsets

# Order that decides which message of a key wins.
PUBLISH_ORDER = ["timestamp", "partition", "offset"]


def clean_quotes(topic: DataFrame) -> DataFrame:
    """Typed, keyed, unique wide rows from topic messages (batch form)."""
    rows = key_filter(typed_wide(topic, keep=("timestamp",)))
    return keep_first(rows, WIDE_KEY, PUBLISH_ORDER).select(*WIDE_COLUMNS)


def run_clean_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the whole stored topic into wide rows."""
    return clean_quotes(read_table(spark, tables_dir, "topic_messages"))


def upsert_wide_store(store: DataFrame, topic: DataFrame) -> DataFrame:
    """The wide store's new state after upserting the topic's clean rows.

    Messages and stored rows meet in one shuffle, in which any message of a key
    comes before the stored row.
    """
    messages = key_filter(typed_wide(topic, keep=("timestamp",))).withColumn("stored", F.lit(False))
    stored = store.select(*WIDE_COLUMNS, F.lit(True).alias("stored"))
    stacked = messages.unionByName(stored, allowMissingColumns=True)
    return keep_first(stacked, WIDE_KEY, ["stored", *PUBLISH_ORDER]).select(*WIDE_COLUMNS)


def run_upsert_wide_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide store's state after upserting the clean rows."""
    store = read_table(spark, tables_dir, "wide_store")
    return upsert_wide_store(store, read_table(spark, tables_dir, "topic_messages"))


def run_wide_column_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed a store with the stored wide table, write the clean rows into it, read it back."""
    store = ParquetWideStore(new_run_dir(spark, "wide-store"))
    store.write(read_table(spark, tables_dir, "wide_store"))
    store.write(clean_quotes(read_table(spark, tables_dir, "topic_messages")))
    return store.read(spark)


def wide_store_reconcile(store: DataFrame, topic: DataFrame) -> DataFrame:
    """Key-by-key comparison of the stored wide table with what the topic cleans to.

    ``status`` is ``store_only``, ``topic_only``, ``same`` (all ten values
    equal; NULL equals NULL and NaN equals NaN) or ``differs``; ``n_diff``
    counts differing value columns.
    """
    s = store.distinct().select(*WIDE_KEY, F.struct(*WIDE_VALUE_COLUMNS).alias("s"))
    c = clean_quotes(topic).select(*WIDE_KEY, F.struct(*WIDE_VALUE_COLUMNS).alias("c"))
    both = s.join(c, WIDE_KEY, "full_outer")
    n_diff = sum(
        (~F.col("s")[v].eqNullSafe(F.col("c")[v])).cast("int") for v in WIDE_VALUE_COLUMNS
    )
    status = (
        F.when(F.col("c").isNull(), F.lit("store_only"))
        .when(F.col("s").isNull(), F.lit("topic_only"))
        .when(n_diff == 0, F.lit("same"))
        .otherwise(F.lit("differs"))
    )
    return both.select(
        *WIDE_KEY,
        status.alias("status"),
        F.when(F.col("s").isNotNull() & F.col("c").isNotNull(), n_diff).otherwise(F.lit(0)).cast("int").alias("n_diff"),
    )


def run_wide_store_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: only in store, only in topic, same or differs (and how many columns)."""
    store = read_table(spark, tables_dir, "wide_store")
    return wide_store_reconcile(store, read_table(spark, tables_dir, "topic_messages"))


def incremental_clean_quotes(
    topic: DataFrame, store: DataFrame, start_offsets: Mapping[int, int] | None = None
) -> DataFrame:
    """Clean only messages at or after each partition's start offset; keep keys the store lacks.

    ``start_offsets`` maps a partition to the first offset not yet loaded
    (partitions not named start at 0). Winner and typing are those of
    ``clean_quotes`` over the selected messages.
    """
    held = store.select(*WIDE_KEY).distinct()
    return clean_quotes(from_offsets(topic, start_offsets or {})).join(held, WIDE_KEY, "left_anti")


def run_incremental_clean_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the start of every partition: the clean keys the stored wide table lacks."""
    return incremental_clean_quotes(
        read_table(spark, tables_dir, "topic_messages"), read_table(spark, tables_dir, "wide_store")
    )


def clean_quotes_job(topic: DataFrame, store) -> None:
    """Clean the topic and upsert the rows into the wide store (keyed by code and ngay)."""
    store.write(clean_quotes(topic))


def incremental_clean_job(topic: DataFrame, store, start_offsets: Mapping[int, int] | None = None) -> None:
    """Clean messages after the loaded positions and append the keys the store lacks."""
    spark = topic.sparkSession
    store.write(incremental_clean_quotes(topic, store.read(spark), start_offsets))


def _clean_quotes_sql() -> str:
    from quoteflow import duckdb_rules as r

    return f"""
WITH {r.DECODED_MESSAGES},
typed AS (
  SELECT "partition", "offset", "timestamp",
         {r.wide_select()}
  FROM decoded
)
SELECT {", ".join(WIDE_COLUMNS)} FROM typed
WHERE code IS NOT NULL AND ngay IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code, ngay ORDER BY "timestamp", "partition", "offset") = 1
"""


# DuckDB SQL stating what clean_quotes over the topic_messages table returns.
CLEAN_QUOTES_SQL = _clean_quotes_sql()


_WIDE_VALUES = ", ".join(WIDE_VALUE_COLUMNS)

# DuckDB SQL stating what upsert_wide_store and wide_column_sink return.
UPSERT_WIDE_STORE_SQL = f"""
WITH clean AS ({CLEAN_QUOTES_SQL})
SELECT {", ".join(WIDE_COLUMNS)} FROM clean
UNION ALL
SELECT DISTINCT {", ".join("w." + c for c in WIDE_COLUMNS)} FROM wide_store w
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.code = w.code AND c.ngay = w.ngay)
"""

# DuckDB SQL stating what wide_store_reconcile returns.
WIDE_STORE_RECONCILE_SQL = f"""
WITH clean AS ({CLEAN_QUOTES_SQL}),
store AS (SELECT DISTINCT {", ".join(WIDE_COLUMNS)} FROM wide_store),
j AS (
  SELECT coalesce(s.code, c.code) AS code, coalesce(s.ngay, c.ngay) AS ngay,
         s.code IS NOT NULL AS in_store, c.code IS NOT NULL AS in_topic,
         {" + ".join(f"CAST(s.{v} IS DISTINCT FROM c.{v} AS INTEGER)" for v in WIDE_VALUE_COLUMNS)} AS d
  FROM store s FULL OUTER JOIN clean c ON s.code = c.code AND s.ngay = c.ngay
)
SELECT code, ngay,
       CASE WHEN NOT in_topic THEN 'store_only' WHEN NOT in_store THEN 'topic_only'
            WHEN d = 0 THEN 'same' ELSE 'differs' END AS status,
       CAST(CASE WHEN in_store AND in_topic THEN d ELSE 0 END AS INTEGER) AS n_diff
FROM j
"""

# DuckDB SQL stating what incremental_clean_quotes with every start offset at 0 returns.
INCREMENTAL_CLEAN_QUOTES_SQL = f"""
WITH clean AS ({CLEAN_QUOTES_SQL})
SELECT * FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM wide_store w WHERE w.code = c.code AND w.ngay = c.ngay)
"""
