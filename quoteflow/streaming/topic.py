"""Consuming the raw topic as a stream into a landing folder, exactly once per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quoteflow.operators.messages import distinct_messages
from quoteflow.schema import MESSAGE_ID
from quoteflow.streaming.targets import write_batch_once


def once_per_position(messages: DataFrame) -> DataFrame:
    """The stream with every record once, though its files hold copies of some, in one batch or in several.

    A broker gives each record once, so this is for recorded topics. The
    positions seen are kept in the query's checkpoint for good: one entry per record.
    """
    return messages.dropDuplicates(MESSAGE_ID)


def start_topic_landing(messages: DataFrame, root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Land every message unchanged; copies of a record within a batch count once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(distinct_messages(batch), root, batch_id)

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
