"""Publishing keyed messages to the quote topic.

``KafkaTopic`` writes with Spark's Kafka sink and the producer settings of a
durable publisher: acknowledgement by all in-sync replicas, idempotence,
gzip compression, bounded retries. A send that still fails fails the Spark
task and so the job; nothing is only logged. ``RecordedTopic`` appends to a
folder with the Kafka source's columns, assigning each message a partition
(by key hash) and the next dense offset of that partition, so the topic
readers in ``quoteflow.sources.topic`` can consume it.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators.history import number_within
from quoteflow.session import Storage
from quoteflow.sources.topic import TOPIC_COLUMNS, from_offsets

# Producer settings for publishing quotes.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.retries": "3",
    "kafka.compression.type": "gzip",
    "kafka.batch.size": "32768",
    "kafka.linger.ms": "1",
    "kafka.max.block.ms": "1000",
    "kafka.max.in.flight.requests.per.connection": "5",
}


@dataclass
class KafkaTopic:
    """A Kafka topic written with durable producer settings."""

    bootstrap_servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def writer_options(self) -> dict[str, str]:
        """Options for Spark's Kafka sink, caller options last."""
        return {
            **PRODUCER_OPTIONS,
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.topic,
            **self.options,
        }

    def append(self, messages: DataFrame, order: Sequence[str] = ()) -> None:
        """Send every (key, value) message; order within a partition follows the DataFrame."""
        messages.select("key", "value").write.format("kafka").options(**self.writer_options()).save()

    def copy(self, messages: DataFrame) -> None:
        """Send messages to the partitions they name, each partition's in order of ``offset``."""
        ordered = messages.repartition("partition").sortWithinPartitions("partition", "offset")
        ordered.select("partition", "key", "value").write.format("kafka").options(**self.writer_options()).save()

    def stream_options(self) -> dict[str, str]:
        """The same options, for a streaming Kafka sink."""
        return self.writer_options()

    def position(self, spark: SparkSession) -> int:
        """Where the topic stands now, for ``read_from``: the time in milliseconds."""
        return int(time.time() * 1000)

    def read_from(self, spark: SparkSession, position: int) -> DataFrame:
        """Every record published since ``position`` was taken, going by the records' timestamps."""
        connection = {name: value for name, value in self.options.items() if name.startswith("kafka.")}
        options = {**connection, "kafka.bootstrap.servers": self.bootstrap_servers, "startingTimestamp": str(position)}
        reader = spark.read.format("kafka").options(**options).option("subscribe", self.topic)
        # A partition without newer records has none to read.
        reader = reader.option("startingOffsetsByTimestampStrategy", "latest").option("endingOffsets", "latest")
        return reader.load().select(*TOPIC_COLUMNS)


@dataclass
class RecordedTopic:
    """A folder holding a topic's records with Kafka's columns, appended to in order."""

    folder: str
    topic: str = "quotes"
    partitions: int = 3

    def _next_offsets(self, spark: SparkSession) -> DataFrame:
        if not Storage(spark, self.folder).exists(self.folder):
            return spark.createDataFrame([], "partition int, next_offset long")
        return (
            spark.read.parquet(self.folder)
            .groupBy("partition")
            .agg((F.max("offset") + 1).alias("next_offset"))
        )

    def append(self, messages: DataFrame, order: Sequence[str]) -> None:
        """Append (key, value) messages; ``order`` (ending in an integer position) sets offset order.

        A message goes to partition ``pmod(xxhash64(key), partitions)``; its
        offset continues the partition's dense sequence. Numbering runs in
        buckets (``number_within``), so a partition holding most messages is
        still numbered by many tasks.
        """
        spark = messages.sparkSession
        keyed = messages.withColumn(
            "partition", F.pmod(F.xxhash64("key"), F.lit(self.partitions)).cast("int")
        )
        numbered = number_within(keyed, "partition", list(order), "__n")
        starts = self._next_offsets(spark)
        out = numbered.join(starts, "partition", "left").select(
            "partition",
            (F.coalesce(F.col("next_offset"), F.lit(0)) + F.col("__n") - 1).cast("long").alias("offset"),
            "key",
            "value",
            F.lit(self.topic).alias("topic"),
            F.current_timestamp().alias("timestamp"),
        )
        out.select(*TOPIC_COLUMNS).write.mode("append").parquet(self.folder)

    def copy(self, messages: DataFrame) -> None:
        """Fill this topic, which must not exist yet, with messages at the partitions, offsets and times they name."""
        messages.withColumn("topic", F.lit(self.topic)).select(*TOPIC_COLUMNS).write.parquet(self.folder)

    def position(self, spark: SparkSession) -> dict[int, int]:
        """Where the topic stands now, for ``read_from``: each partition's next offset."""
        return {row["partition"]: row["next_offset"] for row in self._next_offsets(spark).collect()}

    def read_from(self, spark: SparkSession, position: Mapping[int, int]) -> DataFrame:
        """Every record published since ``position`` was taken."""
        return from_offsets(self.read(spark), position)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every record of the recorded topic."""
        return spark.read.parquet(self.folder).select(*TOPIC_COLUMNS)
