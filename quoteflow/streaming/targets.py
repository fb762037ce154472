"""Where streaming jobs write."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from quoteflow.session import Storage


@dataclass
class StreamTarget:
    """A streaming sink: a format (``parquet``, ``org.apache.spark.sql.cassandra``, ``kafka``...) and options."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    path: str | None = None

    @classmethod
    def folder(cls, path: str, format: str = "parquet") -> "StreamTarget":
        """A file sink writing ``format`` files under ``path``."""
        return cls(format=format, path=path)

    @classmethod
    def cassandra(cls, keyspace: str, table: str) -> "StreamTarget":
        """A Cassandra table sink."""
        return cls(format="org.apache.spark.sql.cassandra", options={"keyspace": keyspace, "table": table})


def write_batch_once(batch: DataFrame, root: str, batch_id: int, format: str = "parquet") -> None:
    """Write one micro-batch into a fresh attempt folder of that batch.

    A replayed batch writes a new attempt beside the earlier one instead of
    adding rows to it; ``read_batches`` reads one completed attempt per batch,
    so every batch counts exactly once. Nothing written earlier is removed.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    path = f"{root.rstrip('/')}/batch={batch_id}/attempt={stamp}-{uuid.uuid4().hex[:8]}"
    batch.write.format(format).save(path)


def read_batches(spark: SparkSession, root: str, format: str = "parquet") -> DataFrame:
    """Rows of every batch under ``root``, taking each batch's latest completed attempt."""
    storage = Storage(spark, root)
    chosen = []
    for batch in storage.children(root):
        if not batch.getPath().getName().startswith("batch="):
            continue
        attempts = sorted(
            a.getPath().toString()
            for a in storage.children(batch.getPath().toString())
            if a.getPath().getName().startswith("attempt=") and storage.completed(a.getPath())
        )
        if attempts:
            chosen.append(attempts[-1])
    if not chosen:
        raise FileNotFoundError(f"no completed batch under {root}")
    return spark.read.format(format).load(chosen).drop("batch", "attempt")


def drain(query) -> None:
    """Wait for a bounded (``availableNow``) query to finish; raise its failure if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
