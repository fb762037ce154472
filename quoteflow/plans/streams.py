"""Streaming jobs run over a recorded topic until it is drained (``availableNow``).

Each function streams the stored topic from its earliest message into fresh
targets under the session's shared folder, waits for the stream to drain,
and returns what the targets hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.session import Storage, new_run_dir
from quoteflow.sinks.relational import RelationalTable
from quoteflow.sinks.wide import ParquetWideStore
from quoteflow.sources.tables import table_path
from quoteflow.sources.topic import topic_stream
from quoteflow.streaming import relational as rel_stream
from quoteflow.streaming import topic as topic_streaming
from quoteflow.streaming import wide
from quoteflow.streaming.targets import StreamTarget, drain, read_batches


def recorded_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored topic table as a stream.

    A table stored as a folder of Parquet files is streamed as that folder; a
    table stored as one file is streamed from its parent folder, restricted
    to the file's name.
    """
    path = table_path(tables_dir, "topic_messages")
    if Storage(spark, path).is_folder(path):
        return topic_stream(spark, folder=path)
    return topic_stream(spark, folder=tables_dir, file_glob="topic_messages.parquet")


def run_clean_quotes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the wide cleaning as a checkpointed stream until the topic is drained."""
    run = new_run_dir(spark, "clean-quotes-stream")
    target = StreamTarget.folder(f"{run}/wide")
    rows = wide.clean_quotes_stream(recorded_topic_stream(spark, tables_dir))
    drain(wide.start(rows, target, f"{run}/checkpoint", True))
    return spark.read.parquet(target.path)


def run_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First row per symbol and date over the stream of keyed wide rows."""
    return run_clean_quotes_stream(spark, tables_dir)


def run_stream_dedup_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same with a publish-time watermark so state can expire."""
    run = new_run_dir(spark, "dedup-watermark")
    target = StreamTarget.folder(f"{run}/wide")
    rows = wide.dedup_within_watermark(recorded_topic_stream(spark, tables_dir))
    drain(wide.start(rows, target, f"{run}/checkpoint", True))
    return spark.read.parquet(target.path)


def run_topic_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message landed once by a stream."""
    run = new_run_dir(spark, "topic-landing")
    messages = topic_streaming.once_per_position(recorded_topic_stream(spark, tables_dir))
    drain(topic_streaming.start_topic_landing(messages, f"{run}/landed", f"{run}/checkpoint", True))
    return read_batches(spark, f"{run}/landed").select("partition", "offset", "key", "value", "topic", "timestamp")


def run_load_relational_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relational load as a stream, refusals to quarantine."""
    run = new_run_dir(spark, "relational-stream")
    table = RelationalTable(path=f"{run}/relational")
    quarantine = RelationalTable(path=f"{run}/quarantine")
    messages = topic_streaming.once_per_position(recorded_topic_stream(spark, tables_dir))
    drain(rel_stream.start_load_relational_stream(messages, table, quarantine, f"{run}/checkpoint", True))
    return table.read(spark)


def run_stream_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One read of the topic feeding both stores; rows per symbol in each."""
    run = new_run_dir(spark, "fanout")
    store = ParquetWideStore(f"{run}/wide")
    table = RelationalTable(path=f"{run}/relational")
    quarantine = RelationalTable(path=f"{run}/quarantine")
    messages = topic_streaming.once_per_position(recorded_topic_stream(spark, tables_dir))
    drain(rel_stream.start_fanout_stream(messages, store, table, quarantine, f"{run}/checkpoint", True))
    return rel_stream.fanout_summary(store.read(spark), table.read(spark))

