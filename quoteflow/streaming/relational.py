"""Strictly validated messages streamed into the relational table, and the fan-out.

Each micro-batch is decoded once (the decoded rows are cached while both
outputs are written): accepted rows are appended to the relational table, rejected
messages to the quarantine. Appends are at least once: if a batch is replayed
after a failure, its rows may be appended again with the same partition and
offset. Copies of one record inside a batch count once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.operators.messages import distinct_messages, key_filter, wide_from_decoded, with_payload
from quoteflow.operators.ordering import keep_first
from quoteflow.plans.clean import PUBLISH_ORDER
from quoteflow.plans.relational import load_relational
from quoteflow.schema import MESSAGE_ID, WIDE_COLUMNS, WIDE_KEY
from quoteflow.sinks.relational import RelationalTable


def relational_batch_writer(table: RelationalTable, quarantine: RelationalTable) -> Callable[[DataFrame, int], None]:
    """The per-batch writer of the relational stream: accepted rows to ``table``, refusals to ``quarantine``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = with_payload(distinct_messages(batch), [*MESSAGE_ID, "key", "value"]).persist()
        try:
            accepted, rejected = load_relational(None, on_error="reject", decoded=decoded)
            table.append(accepted)
            quarantine.append(rejected)
        finally:
            decoded.unpersist()

    return write


def start_load_relational_stream(
    messages: DataFrame,
    table: RelationalTable,
    quarantine: RelationalTable,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the relational stream with offsets in ``checkpoint``."""
    writer = messages.writeStream.foreachBatch(relational_batch_writer(table, quarantine))
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def fanout_batch_writer(wide_store, table: RelationalTable, quarantine: RelationalTable):
    """Write one micro-batch to both stores from a single read of the topic.

    The batch is decoded once and cached. Wide rows: the earliest message per
    key within the batch, then only keys the wide store does not hold yet;
    checking the store makes a replayed batch add nothing twice. Relational
    rows: every accepted message.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # Decode the batch once; both stores read the cached decoded rows.
        decoded = with_payload(distinct_messages(batch), [*MESSAGE_ID, "timestamp", "key", "value"]).persist()
        try:
            rows = key_filter(wide_from_decoded(decoded, keep=("timestamp",)))
            first = keep_first(rows, WIDE_KEY, PUBLISH_ORDER).select(*WIDE_COLUMNS)
            wide_store.append_new_keys(first)
            accepted, rejected = load_relational(None, on_error="reject", decoded=decoded)
            table.append(accepted)
            quarantine.append(rejected)
        finally:
            decoded.unpersist()

    return write


def start_fanout_stream(
    messages: DataFrame,
    wide_store,
    table: RelationalTable,
    quarantine: RelationalTable,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start one stream that feeds the wide store and the relational table."""
    writer = messages.writeStream.foreachBatch(fanout_batch_writer(wide_store, table, quarantine))
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def fanout_summary(wide_rows: DataFrame, relational_rows: DataFrame) -> DataFrame:
    """Per symbol: rows the wide store and the relational table received."""
    w = wide_rows.groupBy("code").agg(F.count(F.lit(1)).alias("wide_rows"))
    r = relational_rows.groupBy("code").agg(F.count(F.lit(1)).alias("relational_rows"))
    return w.join(r, "code", "full_outer").select(
        "code",
        F.coalesce("wide_rows", F.lit(0)).alias("wide_rows"),
        F.coalesce("relational_rows", F.lit(0)).alias("relational_rows"),
    )
