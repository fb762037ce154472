"""Publishing stored history to the topic, and the chained daily run.

Every run publishes a symbol's whole history again, one message per line:
the key is the raw date text (not the symbol, so one symbol spreads over all
partitions) and the value is one flat JSON object of the twelve fields as
strings. Downstream cleaning therefore sees most messages many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import duckdb_rules as r
from quoteflow.plans.clean import clean_quotes
from quoteflow.plans.history_fields import message_key, message_value
from quoteflow.plans.refresh import REFRESH_HISTORY_SQL, RefreshRun
from quoteflow.schema import MESSAGE_FIELDS, WIDE_COLUMNS
from quoteflow.session import new_run_dir
from quoteflow.sinks.topic import RecordedTopic
from quoteflow.sources.history_files import read_history
from quoteflow.sources.tables import read_table

# Offset order of a publish: file by file, line by line.
PUBLISH_SEQUENCE = ["code", "line_no"]


def publish_messages(history: DataFrame) -> DataFrame:
    """One (key, value) message per history row, as UTF-8 bytes, with the row's position."""
    return history.select(
        "code",
        "line_no",
        message_key().cast("binary").alias("key"),
        message_value().cast("binary").alias("value"),
    )


def run_publish_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One keyed JSON message per history line."""
    return publish_messages(read_table(spark, tables_dir, "history_rows")).select("key", "value")


def run_topic_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the history to a fresh recorded topic and read it back."""
    topic = RecordedTopic(new_run_dir(spark, "topic"))
    topic.append(publish_messages(read_table(spark, tables_dir, "history_rows")), PUBLISH_SEQUENCE)
    return topic.read(spark).select("key", "value")


def publish_history_job(spark: SparkSession, history_root: str, topic) -> None:
    """Publish every stored history line of every symbol to the topic (a full resend)."""
    topic.append(publish_messages(read_history(spark, history_root)), PUBLISH_SEQUENCE)


def daily_run(spark: SparkSession, run: RefreshRun, history_root: str, topic, wide_store) -> DataFrame:
    """The daily chain: rewrite refreshed history files, publish all history, clean the messages into the store.

    ``run`` carries the symbol list and the attempt log (live or recorded) and
    reads the stored history from ``history_root``. The topic's position before
    publishing is handed on to the cleaning, which reads only this run's
    messages back. Returns the symbols cut short by exhausted retries.
    """
    failures = run.failures()
    run.write(history_root)
    before = topic.position(spark)
    publish_history_job(spark, history_root, topic)
    wide_store.write(clean_quotes(topic.read_from(spark, before)))
    return failures


# DuckDB SQL stating what publish_history and topic_sink return.
PUBLISH_HISTORY_SQL = (
    "SELECT encode(coalesce(Ngay, '')) AS key, encode(CAST(json_object("
    + ", ".join(f"'{n}', coalesce({n}, '')" for n in MESSAGE_FIELDS)
    + ") AS VARCHAR)) AS value FROM history_rows"
)

# DuckDB SQL stating what the wide store holds after a first daily run.
REFRESH_PUBLISH_LOAD_SQL = f"""
WITH refreshed AS ({REFRESH_HISTORY_SQL}),
published AS (
  SELECT line_no, {", ".join(f"coalesce({n}, '') AS {n}" for n in MESSAGE_FIELDS)} FROM refreshed
),
typed AS (SELECT line_no, {r.wide_select()} FROM published)
SELECT {", ".join(WIDE_COLUMNS)} FROM typed
WHERE code IS NOT NULL AND ngay IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code, ngay ORDER BY line_no) = 1
"""
