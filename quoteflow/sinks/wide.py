"""The wide quote store: one row per (code, ngay), where every write is an upsert.

``CassandraWideStore`` writes through the Spark Cassandra connector, where an
insert on an existing primary key replaces the row. ``ParquetWideStore``
gives the same semantics on a folder: each write appends a version holding
only the written rows, and a read keeps the newest row per key; nothing is
overwritten, so a failed write leaves the last good state readable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators.ordering import keep_first
from quoteflow.session import Storage
from quoteflow.schema import WIDE_COLUMNS, WIDE_KEY


def upsert(store: DataFrame, rows: DataFrame) -> DataFrame:
    """The store after writing ``rows``: written rows replace stored rows whole.

    Both sides are stacked with a priority and one row per key is kept, so the
    stored table and the new rows meet in a single shuffle on the key, and
    repeated stored copies of a key collapse in the same step. Applying the
    same rows twice gives the same state.
    """
    stacked = rows.select(*WIDE_COLUMNS, F.lit(0).alias("__priority")).unionByName(
        store.select(*WIDE_COLUMNS, F.lit(1).alias("__priority"))
    )
    return keep_first(stacked, WIDE_KEY, ["__priority"]).select(*WIDE_COLUMNS)


@dataclass
class CassandraWideStore:
    """A Cassandra table keyed by (code, ngay); every write is an upsert."""

    keyspace: str
    table: str

    def write(self, rows: DataFrame) -> None:
        """Upsert the rows."""
        (
            rows.select(*WIDE_COLUMNS)
            .write.format("org.apache.spark.sql.cassandra")
            .options(keyspace=self.keyspace, table=self.table)
            .mode("append")
            .save()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """The store's current rows."""
        return (
            spark.read.format("org.apache.spark.sql.cassandra")
            .options(keyspace=self.keyspace, table=self.table)
            .load()
            .select(*WIDE_COLUMNS)
        )

    def append_new_keys(self, rows: DataFrame) -> None:
        """Write only rows whose key the table does not hold yet."""
        held = self.read(rows.sparkSession).select(*WIDE_KEY)
        self.write(rows.join(held, WIDE_KEY, "left_anti"))

    def stream_options(self) -> dict[str, str]:
        """Options for a streaming Cassandra sink."""
        return {"keyspace": self.keyspace, "table": self.table}


@dataclass
class ParquetWideStore:
    """Upsert semantics on a folder: each write adds a version, reads keep the newest row per key.

    A write stores only the written rows, as ``<root>/version=<n>/``, so its
    cost grows with the batch, not with the table. A read takes, per
    (code, ngay), the row of the highest completed version (one shuffle on the
    key, pre-limited per map task). Versions without a ``_SUCCESS`` marker
    (an interrupted write) are ignored. Each write should hold one row per key.
    """

    root: str

    def _completed_versions(self, spark: SparkSession) -> list[tuple[int, str]]:
        storage = Storage(spark, self.root)
        out = []
        for status in storage.children(self.root):
            name = status.getPath().getName()
            if name.startswith("version=") and storage.completed(status.getPath()):
                out.append((int(name.split("=", 1)[1]), status.getPath().toString()))
        return sorted(out)

    def read(self, spark: SparkSession) -> DataFrame:
        """The store's current rows."""
        versions = self._completed_versions(spark)
        if not versions:
            from quoteflow.schema import WIDE_SCHEMA

            return spark.createDataFrame([], WIDE_SCHEMA)
        stacked = spark.read.option("basePath", self.root).parquet(*[p for _, p in versions])
        return keep_first(stacked, WIDE_KEY, [F.col("version").desc()]).select(*WIDE_COLUMNS)

    def write(self, rows: DataFrame) -> None:
        """Upsert the rows."""
        # Unfinished versions of failed writes stay ignored, but their numbers are taken.
        names = [status.getPath().getName() for status in Storage(rows.sparkSession, self.root).children(self.root)]
        number = 1 + max((int(name.split("=", 1)[1]) for name in names if name.startswith("version=")), default=0)
        rows.select(*WIDE_COLUMNS).write.parquet(f"{self.root}/version={number:09d}")

    def append_new_keys(self, rows: DataFrame) -> None:
        """Write only rows whose key the store does not hold yet."""
        spark = rows.sparkSession
        held = self.read(spark).select(*WIDE_KEY)
        self.write(rows.join(held, WIDE_KEY, "left_anti"))
