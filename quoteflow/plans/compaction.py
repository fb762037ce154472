"""Rewriting the quote topic without its resends.

Every publish sends whole histories again, and loaders that start over read the
topic from its start. A compacted topic gives them each distinct message once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators.history import number_within
from quoteflow.operators.ordering import keep_first
from quoteflow.plans.clean import PUBLISH_ORDER
from quoteflow.schema import MESSAGE_ID
from quoteflow.session import materialize, new_run_dir
from quoteflow.sinks.topic import RecordedTopic
from quoteflow.sources.tables import read_table


def compact_messages(topic: DataFrame) -> DataFrame:
    """The earliest of all messages with the same key and value bytes, and its offset in a new topic.

    Malformed messages and missing values stay too, once each. Within its
    partition a message keeps its place among those that remain;
    ``new_offset`` counts them from 0.
    """
    messages = topic.select(*MESSAGE_ID, "key", "value", "timestamp")
    # The hash comes first only to decide most comparisons of the sort by itself.
    same = messages.withColumn("hash", F.xxhash64("key", "value"))
    first = keep_first(same, ["hash", "key", "value"], PUBLISH_ORDER).drop("hash")
    # Numbering reads its input twice.
    numbered = number_within(materialize(first), "partition", ["offset"], "place")
    return numbered.select(*MESSAGE_ID, (F.col("place") - 1).alias("new_offset"), "key", "value", "timestamp")


def compact_topic(topic: DataFrame, target) -> DataFrame:
    """Write the messages that remain to ``target``, a new topic; the old one is only read.

    Returns the messages with their old and new offsets. A failed send fails the job.
    """
    remaining = materialize(compact_messages(topic))
    target.copy(remaining.withColumn("offset", F.col("new_offset")))
    return remaining


def run_compact_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the stored topic into a fresh recorded one."""
    return compact_topic(read_table(spark, tables_dir, "topic_messages"), RecordedTopic(new_run_dir(spark, "compact-topic")))


# DuckDB SQL stating what compact_topic returns.
COMPACT_TOPIC_SQL = """
WITH remaining AS (
  SELECT "partition", "offset", key, value, "timestamp" FROM topic_messages
  QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") = 1
)
SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1 AS new_offset FROM remaining
"""
