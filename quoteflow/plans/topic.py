"""Reading the quote topic and measuring what it holds.

These jobs answer questions about the raw topic: what each message decodes
to, how lenient typing reads it, which members drift from the schema, how
much of the topic is repeated resends, which keys carry conflicting versions,
and which keys arrive after later dates of their symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow import duckdb_rules as r
from quoteflow.functions import padded_date, payload_text
from quoteflow.operators.messages import distinct_messages, key_filter, typed_wide, with_payload
from quoteflow.operators.ordering import keep_first
from quoteflow.plans.clean import PUBLISH_ORDER
from quoteflow.schema import MESSAGE_FIELDS, MESSAGE_ID, WIDE_COLUMNS, WIDE_VALUE_COLUMNS
from quoteflow.sources.tables import read_table, table_path
from quoteflow.sources.topic import read_topic


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


# --- decoding -----------------------------------------------------------------


def payload_texts(topic: DataFrame) -> DataFrame:
    """Key and value bytes of each message as UTF-8 text, one row per message."""
    return distinct_messages(
        topic.select(*MESSAGE_ID, payload_text("key").alias("key_text"), payload_text("value").alias("value_text"))
    )


def run_payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's key and value bytes decoded as UTF-8 text."""
    return payload_texts(_topic(spark, tables_dir))


def run_topic_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the whole recorded topic from its start, key and value as text."""
    return payload_texts(read_topic(spark, path=table_path(tables_dir, "topic_messages")))


def decode_json(topic: DataFrame) -> DataFrame:
    """The twelve payload fields of each message as text, and whether it is malformed."""
    decoded = with_payload(topic, MESSAGE_ID)
    return distinct_messages(decoded.select(*MESSAGE_ID, *MESSAGE_FIELDS, "malformed"))


def run_decode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve payload fields as text, and whether the payload is one JSON object."""
    return decode_json(_topic(spark, tables_dir))


def typed_wide_rows(topic: DataFrame) -> DataFrame:
    """Lenient wide typing of every message, one row per message."""
    return distinct_messages(typed_wide(topic))


def run_typed_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient wide typing of every message; bad values become NULL."""
    return typed_wide_rows(_topic(spark, tables_dir))


def keyed_wide_rows(topic: DataFrame) -> DataFrame:
    """Typed wide rows with a symbol and a date, one row per surviving message."""
    return distinct_messages(key_filter(typed_wide(topic)))


def run_key_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed wide rows that have a symbol and a trading date."""
    return keyed_wide_rows(_topic(spark, tables_dir))


# --- measuring ----------------------------------------------------------------


def message_field_drift(topic: DataFrame) -> DataFrame:
    """Member names of JSON-object payloads outside the expected twelve.

    Only names are extracted (no full parse), and only rows carrying an
    unexpected name reach the shuffle. Per name: the number of messages
    carrying it and the carrying message with the lowest (partition, offset).
    """
    names = F.explode(F.array_distinct(F.json_object_keys(payload_text("value")))).alias("field")
    carriers = topic.select(*MESSAGE_ID, names).where(~F.col("field").isin(MESSAGE_FIELDS)).distinct()
    first = F.min(F.struct(*MESSAGE_ID))
    return carriers.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_messages"),
        first["partition"].alias("example_partition"),
        first["offset"].alias("example_offset"),
    )


def run_message_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload member names the schema does not expect, with counts and an example."""
    return message_field_drift(_topic(spark, tables_dir))


def replay_counts(topic: DataFrame) -> DataFrame:
    """Per decoded symbol: messages, distinct payloads and distinct trading dates.

    Messages that are not one JSON object are left out; a NULL symbol is one
    group. Many messages over few payloads means the topic is mostly resends.
    """
    decoded = with_payload(topic, [*MESSAGE_ID, "value"]).where(~F.col("malformed"))
    # A digest stands for the payload, so that no payload is shuffled.
    payload = F.sha2("value", 256).alias("payload")
    per_message = distinct_messages(decoded.select(*MESSAGE_ID, payload, "code", padded_date("Ngay").alias("ngay")))
    return per_message.groupBy("code").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.countDistinct("payload").alias("n_payloads"),
        F.countDistinct("ngay").alias("n_keys"),
    )


def run_replay_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: messages, distinct payloads, distinct dates (how much is resend)."""
    return replay_counts(_topic(spark, tables_dir))


def conflicting_duplicates(topic: DataFrame) -> DataFrame:
    """Keys whose messages disagree in any typed value (NULL equals NULL, NaN equals NaN)."""
    rows = keyed_wide_rows(topic)
    out = rows.groupBy("code", "ngay").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.countDistinct(F.struct(*WIDE_VALUE_COLUMNS)).alias("n_versions"),
    )
    return out.where(F.col("n_versions") >= 2)


def run_conflicting_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose messages disagree in value."""
    return conflicting_duplicates(_topic(spark, tables_dir))


def late_arrivals(topic: DataFrame) -> DataFrame:
    """New keys that arrive after a later date of the same symbol.

    Messages are ordered by publish time (timestamp, partition, offset). A
    key's first message is late when an earlier message of its symbol has a
    later date; ``lag_days`` is how much later the latest such date is. An
    event-time watermark on the trading date would drop these keys.

    The first message per key is found with a partial/final group limit over
    all messages. The per-symbol running maximum then runs over one row per
    key, which is at most one row per symbol and calendar day.
    """
    rows = key_filter(typed_wide(topic, keep=("timestamp",))).select("code", "ngay", *PUBLISH_ORDER)
    firsts = keep_first(rows, ["code", "ngay"], PUBLISH_ORDER)
    before = Window.partitionBy("code").orderBy(*PUBLISH_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    seen = firsts.withColumn("latest_before", F.max("ngay").over(before))
    late = seen.where(F.col("latest_before") > F.col("ngay"))
    return late.select(
        "code",
        "ngay",
        "partition",
        "offset",
        F.datediff("latest_before", "ngay").cast("int").alias("lag_days"),
    )


def run_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys first seen after a later date of their symbol, with the lag in days."""
    return late_arrivals(_topic(spark, tables_dir))


def dedup_state_size_estimate(topic: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per symbol, an estimate of the distinct dates the stream dedup keeps in state.

    ``n_keys_est`` is a HyperLogLog++ estimate (mergeable sketches, so a hot
    symbol is combined map-side); ``n_messages`` counts its messages exactly.
    """
    rows = distinct_messages(key_filter(typed_wide(topic)).select(*MESSAGE_ID, "code", "ngay"))
    return rows.groupBy("code").agg(
        F.approx_count_distinct("ngay", rsd=relative_error).cast("double").alias("n_keys_est"),
        F.count(F.lit(1)).alias("n_messages"),
    )


def run_dedup_state_size_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, an estimate of the keys the stream dedup keeps."""
    return dedup_state_size_estimate(_topic(spark, tables_dir))


# --- expected results as DuckDB SQL--------------------------------------------------

# DuckDB SQL stating what payload_text and topic_replay return.
PAYLOAD_TEXT_SQL = """
SELECT DISTINCT "partition", "offset",
       CASE WHEN key IS NOT NULL THEN decode(key) END AS key_text,
       CASE WHEN value IS NOT NULL THEN decode(value) END AS value_text
FROM topic_messages
"""

# DuckDB SQL stating what decode_json returns.
DECODE_JSON_SQL = f"""
WITH {r.DECODED_MESSAGES}
SELECT DISTINCT "partition", "offset", {", ".join(MESSAGE_FIELDS)}, malformed FROM decoded
"""

_TYPED = f"""
WITH {r.DECODED_MESSAGES},
typed AS (
  SELECT DISTINCT "partition", "offset", "timestamp", value,
         {r.wide_select()}
  FROM decoded
)"""

# DuckDB SQL stating what typed_wide returns.
TYPED_WIDE_SQL = f"""{_TYPED}
SELECT "partition", "offset", {", ".join(WIDE_COLUMNS)} FROM typed
"""

# DuckDB SQL stating what key_filter returns.
KEY_FILTER_SQL = f"""{_TYPED}
SELECT "partition", "offset", {", ".join(WIDE_COLUMNS)} FROM typed
WHERE code IS NOT NULL AND ngay IS NOT NULL
"""

# DuckDB SQL stating what message_field_drift returns.
MESSAGE_FIELD_DRIFT_SQL = f"""
WITH d AS (
  SELECT DISTINCT "partition", "offset", decode(value) AS t FROM topic_messages WHERE value IS NOT NULL
),
k AS (
  SELECT DISTINCT "partition", "offset", unnest(json_keys(j)) AS field
  FROM (SELECT *, CASE WHEN json_type(vt) = 'OBJECT' THEN vt END AS j
        FROM (SELECT *, CASE WHEN json_valid(t) THEN t END AS vt FROM d))
  WHERE j IS NOT NULL
),
u AS (
  SELECT * FROM k WHERE field NOT IN ({", ".join(f"'{n}'" for n in MESSAGE_FIELDS)})
)
SELECT field, n_messages, "partition" AS example_partition, "offset" AS example_offset FROM (
  SELECT field, "partition", "offset",
         count(*) OVER (PARTITION BY field) AS n_messages,
         row_number() OVER (PARTITION BY field ORDER BY "partition", "offset") AS rn
  FROM u
) WHERE rn = 1
"""

# DuckDB SQL stating what replay_counts returns.
REPLAY_COUNTS_SQL = f"""
WITH {r.DECODED_MESSAGES}
SELECT code, count(*) AS n_messages, count(DISTINCT value) AS n_payloads,
       count(DISTINCT {r.padded_date("Ngay")}) AS n_keys
FROM decoded WHERE NOT malformed GROUP BY code
"""

# DuckDB SQL stating what conflicting_duplicates returns.
CONFLICTING_DUPLICATES_SQL = f"""{_TYPED}
SELECT code, ngay, count(*) AS n_messages,
       count(DISTINCT struct_pack({", ".join(f"{c} := {c}" for c in WIDE_VALUE_COLUMNS)})) AS n_versions
FROM typed WHERE code IS NOT NULL AND ngay IS NOT NULL
GROUP BY code, ngay
HAVING count(DISTINCT struct_pack({", ".join(f"{c} := {c}" for c in WIDE_VALUE_COLUMNS)})) >= 2
"""

# DuckDB SQL stating what late_arrivals returns.
LATE_ARRIVALS_SQL = f"""{_TYPED},
firsts AS (
  SELECT * FROM typed WHERE code IS NOT NULL AND ngay IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code, ngay ORDER BY "timestamp", "partition", "offset") = 1
),
seen AS (
  SELECT code, ngay, "partition", "offset",
         max(ngay) OVER (PARTITION BY code ORDER BY "timestamp", "partition", "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM firsts
)
SELECT code, ngay, "partition", "offset", CAST(date_diff('day', ngay, latest_before) AS INTEGER) AS lag_days
FROM seen WHERE latest_before > ngay
"""

# DuckDB SQL stating what topic_stream_source: every message once, unchanged returns.
TOPIC_MESSAGES_SQL = """
SELECT DISTINCT "partition", "offset", key, value, topic, "timestamp" FROM topic_messages
"""
