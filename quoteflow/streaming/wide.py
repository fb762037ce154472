"""The wide cleaning as a stream: each (code, ngay) emitted once for the life of the checkpoint.

The stream keeps every key it has emitted in its dedup state (inside the
checkpoint), so a restart never re-emits a key and a key is never dropped for
being old: republished history arrives with old trading dates all the time,
and an unseen old date must still be stored. The state holds one entry per
symbol and trading day, which stays small; it never expires.

``dedup_within_watermark`` is the bounded alternative: keys are forgotten once
the publish-time watermark passes them, so state stays bounded but a key
republished after the delay is emitted again (the store's upsert absorbs it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.operators.messages import key_filter, typed_wide
from quoteflow.schema import MESSAGE_ID, WIDE_COLUMNS, WIDE_KEY
from quoteflow.streaming.targets import StreamTarget


def stream_dedup(keyed_rows: DataFrame) -> DataFrame:
    """First row per (code, ngay) over a stream of key-filtered wide rows; state never expires."""
    return keyed_rows.dropDuplicates(WIDE_KEY)


def clean_quotes_stream(messages: DataFrame, parse_partitions: int | None = None) -> DataFrame:
    """Typed, keyed, first-seen wide rows from a stream of topic messages (append mode).

    ``parse_partitions`` spreads each micro-batch over that many tasks before
    parsing, for sources whose batches arrive in few partitions (a few large
    files). Kafka sources split batches themselves (``min_partitions``).
    """
    if parse_partitions:
        messages = messages.repartition(parse_partitions, *MESSAGE_ID)
    return stream_dedup(key_filter(typed_wide(messages))).select(*WIDE_COLUMNS)


def dedup_within_watermark(messages: DataFrame, delay: str = "1 day") -> DataFrame:
    """Wide rows deduplicated per key only while the publish-time watermark allows."""
    rows = key_filter(typed_wide(messages, keep=("timestamp",)))
    return (
        rows.withWatermark("timestamp", delay)
        .dropDuplicatesWithinWatermark(WIDE_KEY)
        .select(*WIDE_COLUMNS)
    )


def start(
    rows: DataFrame,
    target: StreamTarget,
    checkpoint: str,
    available_now: bool = False,
    extra_columns: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start appending ``rows`` to ``target`` with offsets and state in ``checkpoint``."""
    out = rows
    for name, value in (extra_columns or {}).items():
        out = out.withColumn(name, F.lit(value))
    writer = out.writeStream.format(target.format).options(**target.options).outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(target.path) if target.path else writer.start()
