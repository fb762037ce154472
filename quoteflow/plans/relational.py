"""Strict validation and the relational quote table.

The relational path accepts a message only when every field is present and
readable: a day/month/four-digit-year date (padding optional), nine numeric
literals and, when the change has the ``amount(percent %)`` form, two
numeric parts. Accepted messages become thirteen typed columns with the
change split into a signed amount and a signed percent. Nothing is
deduplicated: equal payloads at different offsets give separate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import duckdb_rules as r
from quoteflow.functions import payload_text
from quoteflow.operators.messages import distinct_messages, typed_relational, validated, validated_from_decoded
from quoteflow.schema import MESSAGE_ID, RELATIONAL_VALUE_COLUMNS
from quoteflow.session import materialize, new_run_dir
from quoteflow.sinks.relational import RelationalTable
from quoteflow.sources.tables import read_table

ON_ERROR_MODES = ("fail", "reject")


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def validate_strict(topic: DataFrame) -> DataFrame:
    """For every message: whether the strict path accepts it, and the first reason if not."""
    checked = validated(topic)
    return distinct_messages(
        checked.select(*MESSAGE_ID, F.col("reason").isNull().alias("accepted"), "reason")
    )


def run_validate_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message, accepted or the first reason it is refused."""
    return validate_strict(_topic(spark, tables_dir))


def _quarantine(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(
        *MESSAGE_ID,
        payload_text("key").alias("key_text"),
        payload_text("value").alias("payload"),
        "reason",
    )


def load_relational(topic: DataFrame, on_error: str = "fail", decoded: DataFrame | None = None):
    """Relational rows of every accepted message, one per message.

    ``on_error="fail"`` (the default) fails the job on the first rejected
    message, naming it and the reason. ``on_error="reject"`` returns a pair
    ``(accepted, rejected)``; the rejected rows carry the message's key and
    payload text and the reason, ready for a quarantine table. ``decoded``
    may pass the messages already decoded by ``with_payload`` (keeping
    ``key`` and ``value``), so a caller feeding several outputs parses once.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}")
    if decoded is None:
        checked = validated(topic, keep=("key", "value"))
    else:
        checked = validated_from_decoded(decoded, keep=("key", "value"))
    if on_error == "fail":
        failure = F.raise_error(
            F.concat(
                F.lit("message rejected by strict validation at partition "),
                F.col("partition").cast("string"),
                F.lit(" offset "),
                F.col("offset").cast("string"),
                F.lit(": "),
                F.col("reason"),
            )
        )
        guarded = checked.withColumn("reason", F.when(F.col("reason").isNotNull(), failure))
        return distinct_messages(typed_relational(guarded))
    accepted = distinct_messages(typed_relational(checked))
    rejected = distinct_messages(_quarantine(checked))
    return accepted, rejected


def load_relational_job(
    topic: DataFrame, table: RelationalTable, quarantine: RelationalTable | None = None, on_error: str = "fail"
) -> None:
    """Validate every message strictly and append accepted rows to the relational table.

    With ``on_error="fail"`` a refused message fails the job before anything
    is appended. With ``"reject"`` refused messages go to ``quarantine``.
    """
    if on_error == "fail":
        table.append(load_relational(topic, on_error="fail"))
        return
    if quarantine is None:
        raise ValueError("reject mode needs a quarantine table")
    # Validate once and store the slim result (key and payload only for refused
    # messages), so the two appends do not parse the topic twice.
    checked = validated(topic, keep=("key", "value"))
    refused = F.col("reason").isNotNull()
    slim = checked.select(
        *[F.when(refused, F.col(c)).alias(c) if c in ("key", "value") else F.col(c) for c in checked.columns]
    )
    stored = materialize(slim)
    table.append(distinct_messages(typed_relational(stored)))
    quarantine.append(distinct_messages(_quarantine(stored)))


def run_load_relational(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted relational rows of the whole topic (refused messages go to quarantine)."""
    accepted, _ = load_relational(_topic(spark, tables_dir), on_error="reject")
    return accepted


def run_typed_relational(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict relational rows of the accepted messages."""
    return distinct_messages(typed_relational(validated(_topic(spark, tables_dir))))


def quarantine_messages(topic: DataFrame) -> DataFrame:
    """Every message the strict path refuses, with its key and payload text and the reason."""
    _, rejected = load_relational(topic, on_error="reject")
    return rejected


def run_quarantine_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused messages with key, payload and reason."""
    return quarantine_messages(_topic(spark, tables_dir))


def relational_replay_duplicates(relational_rows: DataFrame) -> DataFrame:
    """Per (code, ngay) with two or more relational rows: rows and distinct versions."""
    out = relational_rows.groupBy("code", "ngay").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(F.struct(*RELATIONAL_VALUE_COLUMNS)).alias("n_versions"),
    )
    return out.where(F.col("n_rows") >= 2)


def run_relational_replay_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(symbol, date) groups the relational table holds more than once."""
    return relational_replay_duplicates(run_load_relational(spark, tables_dir))


def run_jdbc_append_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the accepted rows to a fresh relational table and read the table back."""
    table = RelationalTable(path=new_run_dir(spark, "relational-table"))
    table.append(run_load_relational(spark, tables_dir))
    return table.read(spark)


# --- expected results as DuckDB SQL--------------------------------------------------

_CHECKED = f"""
WITH {r.DECODED_MESSAGES},
checked AS (
  SELECT *, {r.strict_reason()} AS reason FROM decoded
)"""

# DuckDB SQL stating what validate_strict returns.
VALIDATE_STRICT_SQL = f"""{_CHECKED}
SELECT "partition", "offset", reason IS NULL AS accepted, reason FROM checked
"""

# DuckDB SQL stating what load_relational, typed_relational and jdbc_append_sink return.
LOAD_RELATIONAL_SQL = f"""{_CHECKED}
SELECT "partition", "offset",
       {r.relational_select()}
FROM checked WHERE reason IS NULL
"""

# DuckDB SQL stating what quarantine_messages returns.
QUARANTINE_MESSAGES_SQL = f"""{_CHECKED}
SELECT "partition", "offset", CASE WHEN key IS NOT NULL THEN decode(key) END AS key_text,
       t AS payload, reason
FROM checked WHERE reason IS NOT NULL
"""

# DuckDB SQL stating what relational_replay_duplicates returns.
RELATIONAL_REPLAY_DUPLICATES_SQL = f"""
WITH rel AS ({LOAD_RELATIONAL_SQL})
SELECT code, ngay, count(*) AS n_rows,
       count(DISTINCT struct_pack({", ".join(f"{c} := {c}" for c in RELATIONAL_VALUE_COLUMNS)})) AS n_versions
FROM rel GROUP BY code, ngay HAVING count(*) >= 2
"""
