"""Restoring history lines that were lost with a symbol's file.

Every publish resends a symbol's whole history, so the topic still holds lines
of files that were lost and rebuilt from a later date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow import duckdb_rules as r
from quoteflow.operators.history import number_within
from quoteflow.operators.messages import with_payload
from quoteflow.operators.ordering import keep_first
from quoteflow.plans.clean import PUBLISH_ORDER
from quoteflow.schema import MESSAGE_ID, RAW_FIELDS
from quoteflow.session import materialize
from quoteflow.sinks.history_files import write_history
from quoteflow.sources.history_files import read_history
from quoteflow.sources.tables import read_table


def messages_at(topic: DataFrame, positions: DataFrame) -> DataFrame:
    """The messages at the given (partition, offset), found without moving or decoding any other.

    Positions are handed to all tasks as bitmaps, at most one bit for each offset of the topic.
    """
    partition, offset = F.coalesce("partition", F.lit(0)), F.coalesce("offset", F.lit(0))
    place = [partition.alias("__partition"), F.bitmap_bucket_number(offset).alias("__bucket")]
    bitmaps = positions.groupBy(*place).agg(F.bitmap_construct_agg(F.bitmap_bit_position(offset)).alias("__bitmap"))
    bit = F.bitmap_bit_position(offset)
    byte = F.substring("__bitmap", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (bit % 8).cast("int")) == 1
    placed = topic.select("*", *place).join(F.broadcast(bitmaps), ["__partition", "__bucket"])
    return placed.where(is_set).select(*topic.columns)


def lost_lines(tickers: DataFrame, history: DataFrame, topic: DataFrame) -> DataFrame:
    """Published lines of known symbols whose date text the symbol's history lacks.

    The earliest message of a (symbol, date text) gives the line. ``ord`` numbers
    a symbol's lost lines in publish order; there is at most one per date text.
    Most messages repeat stored lines, so lost ones are found by symbol, date text
    and position alone; only their messages are then read in full.
    """
    key, named = ["code", "Ngay"], "NOT malformed AND Ngay <> ''"
    published = with_payload(topic, PUBLISH_ORDER).where(named).select(*key, *PUBLISH_ORDER, F.lit(1).alias("source"))
    stored = history.select(*key, F.lit(0).alias("source"))
    first = keep_first(published.unionByName(stored, allowMissingColumns=True), key, ["source", *PUBLISH_ORDER])
    known = tickers.select("code").union(history.select("code")).distinct()
    lost = materialize(first.where("source = 1").join(known, "code", "left_semi").select(*key, *MESSAGE_ID))
    lines = with_payload(messages_at(topic, lost), PUBLISH_ORDER).where(named).join(lost.select(*key), key, "left_semi")
    in_order = Window.partitionBy("code").orderBy(*PUBLISH_ORDER)
    return keep_first(lines, key, PUBLISH_ORDER).select(
        "code", F.row_number().over(in_order).cast("long").alias("ord"), *RAW_FIELDS
    )


def recover_history(tickers: DataFrame, history: DataFrame, topic: DataFrame) -> DataFrame:
    """Every symbol's stored lines in their order, then its lost lines, numbered from 1.

    ``recovered`` marks the lost lines. Run again on its result, it recovers nothing.
    """
    # Numbering reads its input twice: decode the topic once.
    lost = materialize(lost_lines(tickers, history, topic)).withColumn("recovered", F.lit(True))
    stored = history.select("code", F.col("line_no").alias("ord"), *RAW_FIELDS, F.lit(False).alias("recovered"))
    numbered = number_within(stored.unionByName(lost), "code", ["recovered", "ord"], "line_no")
    return numbered.select("code", "line_no", *RAW_FIELDS, "recovered")


def recover_history_files(spark: SparkSession, tickers: DataFrame, topic: DataFrame, history_root: str) -> list[str]:
    """Complete the history files of symbols with lost lines; other symbols' files are not touched.

    Returns the names of the replaced symbol folders.
    """
    complete = recover_history(tickers, read_history(spark, history_root), topic)
    affected = complete.where("recovered").select("code").distinct()
    return write_history(complete.join(affected, "code", "left_semi"), history_root)


def run_recover_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history completed from the stored topic."""
    tables = (read_table(spark, tables_dir, name) for name in ("tickers", "history_rows", "topic_messages"))
    return recover_history(*tables)


# DuckDB SQL stating what recover_history returns.
RECOVER_HISTORY_SQL = f"""
WITH {r.DECODED_MESSAGES},
lost AS (
  SELECT * FROM decoded d
  WHERE NOT malformed AND Ngay <> ''
    AND (code IN (SELECT code FROM tickers) OR code IN (SELECT code FROM history_rows))
    AND NOT EXISTS (SELECT 1 FROM history_rows h WHERE h.code = d.code AND h.Ngay = d.Ngay)
  QUALIFY row_number() OVER (PARTITION BY code, Ngay ORDER BY "timestamp", "partition", "offset") = 1
),
lines AS (
  SELECT code, false AS recovered, NULL AS "timestamp", NULL AS "partition", line_no AS "offset", {r.RAW_LIST}
  FROM history_rows
  UNION ALL
  SELECT code, true, "timestamp", "partition", "offset", {r.RAW_LIST} FROM lost
)
SELECT code, row_number() OVER (PARTITION BY code ORDER BY recovered, "timestamp", "partition", "offset") AS line_no,
       {r.RAW_LIST}, recovered
FROM lines
"""
