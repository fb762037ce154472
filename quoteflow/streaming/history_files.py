"""Publishing history files as they arrive in a watched folder.

New ``code=<symbol>/*.csv`` files are picked up by Spark's file stream
source, which records processed files in the checkpoint, so each file is
read once, also across restarts. Each micro-batch is bound by header names
(``bind_by_header``) and published as keyed JSON messages. Messages of a
batch land in a fresh attempt folder of that batch, and ``read_batches``
takes one completed attempt per batch, so a replayed batch counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quoteflow.plans.publish import PUBLISH_SEQUENCE, publish_messages
from quoteflow.schema import RAW_FIELDS
from quoteflow.sources.history_files import CSV_READ_OPTIONS, bind_by_header, positional_schema
from quoteflow.streaming.targets import write_batch_once


def history_file_stream(spark: SparkSession, folder: str, extra_columns: int = 200) -> DataFrame:
    """Positional rows of CSV files arriving under ``folder`` (one ``code=`` folder per symbol).

    A stream fixes its columns before the first file arrives: headers may list
    up to ``extra_columns`` columns besides the known ones. A known column
    beyond that fails the batch.
    """
    schema = positional_schema(len(RAW_FIELDS) + extra_columns)
    return spark.readStream.schema(schema).options(**CSV_READ_OPTIONS).csv(folder)


def start_history_publisher(
    files: DataFrame,
    checkpoint: str,
    messages_root: str | None = None,
    topic=None,
    available_now: bool = False,
) -> StreamingQuery:
    """Publish every line of every arriving file as a (key, value) message.

    Messages go to ``topic`` (a ``KafkaTopic`` or ``RecordedTopic``; at least
    once if a batch is replayed) or, exactly once per batch, to attempt
    folders under ``messages_root`` (read back with ``read_batches``).
    """
    if (messages_root is None) == (topic is None):
        raise ValueError("give either messages_root or topic")

    def publish(batch: DataFrame, batch_id: int) -> None:
        messages = publish_messages(bind_by_header(batch, RAW_FIELDS))
        if topic is not None:
            topic.append(messages, PUBLISH_SEQUENCE)
        else:
            write_batch_once(messages, messages_root, batch_id)

    writer = files.select("*", "_metadata").writeStream.foreachBatch(publish)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
