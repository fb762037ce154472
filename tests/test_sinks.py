"""Sinks: upserts, plain appends, the recorded topic."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from quoteflow.plans.clean import clean_quotes
from quoteflow.plans.publish import PUBLISH_SEQUENCE, publish_messages
from quoteflow.plans.topic import dedup_state_size_estimate, keyed_wide_rows
from quoteflow.schema import WIDE_SCHEMA
from quoteflow.sinks.relational import RelationalTable
from quoteflow.sinks.topic import KafkaTopic, RecordedTopic
from quoteflow.sinks.wide import ParquetWideStore
from quoteflow.sources.tables import read_table


def wide_row(code, day, price):
    """A made-up wide row for the tests."""
    return (code, day, price, price, 0.0, 1, 1.0, 0, 0.0, price, price, price)


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, scratch_dir):
    store = ParquetWideStore(f"{scratch_dir}/wide")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    store.write(spark.createDataFrame([wide_row("A", d1, 1.0), wide_row("A", d2, 2.0)], WIDE_SCHEMA))
    update = spark.createDataFrame([(*wide_row("A", d2, 5.0)[:3], None, *wide_row("A", d2, 5.0)[4:])], WIDE_SCHEMA)
    store.write(update)
    once = sorted(map(tuple, store.read(spark).collect()))
    store.write(update)
    assert sorted(map(tuple, store.read(spark).collect())) == once
    assert once[1][3] is None and once[1][2] == 5.0 and once[0][2] == 1.0


def test_relational_appends_double(spark, scratch_dir):
    table = RelationalTable(path=f"{scratch_dir}/rel")
    rows = spark.createDataFrame([(1, "A")], "n int, code string")
    table.append(rows)
    table.append(rows)
    assert table.read(spark).count() == 2


def test_recorded_topic_offsets_are_dense(spark, small_tables, scratch_dir):
    topic = RecordedTopic(f"{scratch_dir}/topic", partitions=3)
    messages = publish_messages(read_table(spark, small_tables, "history_rows"))
    topic.append(messages, PUBLISH_SEQUENCE)
    topic.append(messages, PUBLISH_SEQUENCE)
    stored = topic.read(spark)
    n = messages.count()
    assert stored.count() == 2 * n
    for r in stored.groupBy("partition").agg({"offset": "max", "*": "count"}).collect():
        assert r["max(offset)"] == r["count(1)"] - 1
    sample = json.loads(stored.first()["value"].decode())
    assert len(sample) == 12 and all(isinstance(v, str) for v in sample.values())


def test_kafka_writer_options():
    opts = KafkaTopic("broker:9092", "quotes").writer_options()
    assert opts["kafka.acks"] == "all" and opts["kafka.enable.idempotence"] == "true"
    assert opts["kafka.compression.type"] == "gzip" and opts["kafka.retries"] == "3"
    assert opts["topic"] == "quotes"


def test_state_size_estimate_within_five_percent(spark, data_root):
    topic = read_table(spark, f"{data_root}/sf0.01", "topic_messages")
    est = {r["code"]: r["n_keys_est"] for r in dedup_state_size_estimate(topic).collect()}
    exact = {
        r["code"]: r["n"]
        for r in keyed_wide_rows(topic).groupBy("code").agg(F.countDistinct("ngay").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for code, n in exact.items():
        assert abs(est[code] - n) <= 0.05 * n, code


def test_store_reconcile_sees_revised_prices(spark, small_tables):
    from quoteflow.plans.clean import wide_store_reconcile

    out = wide_store_reconcile(read_table(spark, small_tables, "wide_store"), read_table(spark, small_tables, "topic_messages"))
    statuses = {r["status"] for r in out.collect()}
    assert statuses <= {"same", "differs", "store_only", "topic_only"}
    assert clean_quotes(read_table(spark, small_tables, "topic_messages")).count() == out.where("status <> 'store_only'").count()


def test_replayed_batch_counts_once(spark, scratch_dir):
    from quoteflow.streaming.targets import read_batches, write_batch_once

    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    write_batch_once(rows, f"{scratch_dir}/out", 0)
    write_batch_once(rows, f"{scratch_dir}/out", 0)  # the same batch replayed after a failure
    write_batch_once(rows.limit(1), f"{scratch_dir}/out", 1)
    assert sorted(r["n"] for r in read_batches(spark, f"{scratch_dir}/out").collect()) == [1, 1, 2]


def test_connector_settings():
    from quoteflow.streaming.targets import StreamTarget

    target = StreamTarget.cassandra("markets", "daily_quotes")
    assert target.format == "org.apache.spark.sql.cassandra"
    assert dict(target.options) == {"keyspace": "markets", "table": "daily_quotes"}
    table = RelationalTable(url="jdbc:postgresql://db/quotes", table="stock_prices", max_connections=4)
    assert table.jdbc_properties() == {"batchsize": "10000", "numPartitions": "4"}


def test_reconcile_statuses_on_made_up_rows(spark):
    import datetime as dt

    from quoteflow.plans.clean import wide_store_reconcile
    from quoteflow.schema import TOPIC_SCHEMA

    def message(offset, code, day, close):
        value = json.dumps({
            "Ngay": day, "GiaDieuChinh": "1", "GiaDongCua": close, "ThayDoi": "N/A", "KhoiLuongKhopLenh": "1",
            "GiaTriKhopLenh": "1", "KLThoaThuan": "1", "GtThoaThuan": "1", "GiaMoCua": "1", "GiaCaoNhat": "1",
            "GiaThapNhat": "1", "code": code,
        }).encode()
        return (0, offset, b"k", value, "quotes", dt.datetime(2024, 1, 1, 0, 0, offset))

    topic = spark.createDataFrame(
        [
            message(0, "A", "01/01/2024", "1"),
            message(1, "A", "02/01/2024", "NaN"),
            message(2, "B", "01/01/2024", "7"),
            message(3, "D", "01/01/2024", "1"),
        ],
        TOPIC_SCHEMA,
    )
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    stored = [
        ("A", d1, 1.0, 1.0, None, 1, 1.0, 1, 1.0, 1.0, 1.0, 1.0),  # same: NULL equals NULL
        ("A", d2, 1.0, float("nan"), None, 1, 1.0, 1, 1.0, 1.0, 1.0, 1.0),  # same: NaN equals NaN
        ("B", d1, 2.0, 8.0, None, 1, 1.0, 1, 1.0, 1.0, 1.0, 1.0),  # differs in two columns
        ("C", d3, 1.0, 1.0, None, 1, 1.0, 1, 1.0, 1.0, 1.0, 1.0),  # only in the store
    ]
    out = {(r["code"], r["ngay"]): (r["status"], r["n_diff"]) for r in wide_store_reconcile(
        spark.createDataFrame(stored, WIDE_SCHEMA), topic
    ).collect()}
    assert out == {
        ("A", d1): ("same", 0),
        ("A", d2): ("same", 0),
        ("B", d1): ("differs", 2),
        ("C", d3): ("store_only", 0),
        ("D", d1): ("topic_only", 0),
    }
