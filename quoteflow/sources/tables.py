"""The project's stored tables, one Parquet file or folder each under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

QUOTE_TABLES = ("tickers", "fetch_attempts", "history_rows", "topic_messages", "wide_store")


def table_path(root: str, name: str) -> str:
    """Where table ``name`` is stored under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Nothing is selected here: each job projects the columns it needs, which
    Catalyst prunes into the Parquet scan.
    """
    return spark.read.parquet(table_path(root, name))
