"""The quote topic, as a bounded table or an unbounded stream.

On a cluster the topic is Kafka: pass ``kafka_options`` (at least
``kafka.bootstrap.servers``) and the topic name. Without a broker, a folder
of Parquet files with the Kafka source's columns (partition, offset, key,
value, topic, timestamp) stands in for it, so the same jobs run on recorded
topics.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.schema import TOPIC_SCHEMA

TOPIC_COLUMNS = ["partition", "offset", "key", "value", "topic", "timestamp"]


def _min_partitions(spark: SparkSession, min_partitions: int | None) -> str:
    return str(min_partitions or spark.sparkContext.defaultParallelism)


def read_topic(
    spark: SparkSession,
    *,
    path: str | None = None,
    kafka_options: Mapping[str, str] | None = None,
    topic: str | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Every message from the earliest to the latest offset of each partition.

    Saved consumer positions are ignored, so each run replays the whole topic.
    From Kafka, offset ranges are split into at least ``min_partitions`` Spark
    partitions (default: the session's parallelism): a topic with a few
    partitions would otherwise be parsed by that few tasks.
    """
    if kafka_options is not None:
        reader = spark.read.format("kafka").options(**kafka_options)
        return (
            reader.option("subscribe", topic)
            .option("minPartitions", _min_partitions(spark, min_partitions))
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
            .select(*TOPIC_COLUMNS)
        )
    if path is None:
        raise ValueError("give either kafka_options and topic, or the path of a recorded topic")
    return spark.read.parquet(path).select(*TOPIC_COLUMNS)


def from_offsets(topic: DataFrame, start_offsets: Mapping[int, int]) -> DataFrame:
    """Messages at or after each partition's start offset; partitions not named start at 0."""
    start = F.lit(0)
    for partition, offset in sorted(start_offsets.items()):
        start = F.when(F.col("partition") == F.lit(partition), F.lit(offset)).otherwise(start)
    return topic.where(F.col("offset") >= start)


def topic_stream(
    spark: SparkSession,
    *,
    folder: str | None = None,
    file_glob: str | None = None,
    kafka_options: Mapping[str, str] | None = None,
    topic: str | None = None,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """The topic as an unbounded stream, from the earliest offset on first start.

    After a restart the position comes from the query's checkpoint. With a
    recorded topic, each Parquet file arriving in ``folder`` (optionally only
    names matching ``file_glob``) is read exactly once. From Kafka, each
    micro-batch is split into at least ``min_partitions`` Spark partitions
    (default: the session's parallelism).
    """
    if kafka_options is not None:
        return (
            spark.readStream.format("kafka")
            .options(**kafka_options)
            .option("subscribe", topic)
            .option("minPartitions", _min_partitions(spark, min_partitions))
            .option("startingOffsets", "earliest")
            .load()
            .select(*TOPIC_COLUMNS)
        )
    if folder is None:
        raise ValueError("give either kafka_options and topic, or the folder of a recorded topic")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select(*TOPIC_COLUMNS)
