"""Streaming jobs across stops and restarts on one checkpoint."""

from __future__ import annotations

import datetime as dt
import json

from quoteflow.schema import TOPIC_SCHEMA
from quoteflow.sinks.relational import RelationalTable
from quoteflow.sinks.wide import ParquetWideStore
from quoteflow.sources.topic import topic_stream
from quoteflow.streaming import relational as rel_stream
from quoteflow.streaming import wide
from quoteflow.streaming.targets import StreamTarget


def quote(code, day, price):
    """A made-up quote message for the tests."""
    return json.dumps(
        {
            "Ngay": day, "GiaDieuChinh": price, "GiaDongCua": price, "ThayDoi": "0(0.00 %)",
            "KhoiLuongKhopLenh": "1", "GiaTriKhopLenh": "1", "KLThoaThuan": "0", "GtThoaThuan": "0",
            "GiaMoCua": price, "GiaCaoNhat": price, "GiaThapNhat": price, "code": code,
        }
    ).encode()


def land(spark, folder, offset0, messages):
    rows = [
        (0, offset0 + i, b"k", value, "quotes", dt.datetime(2024, 3, 1, 0, 0, offset0 + i))
        for i, value in enumerate(messages)
    ]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def test_restart_emits_new_keys_only(spark, scratch_dir):
    topic, target = f"{scratch_dir}/topic", StreamTarget.folder(f"{scratch_dir}/wide")
    ckpt = f"{scratch_dir}/ckpt"

    def run():
        drain(wide.start(wide.clean_quotes_stream(topic_stream(spark, folder=topic)), target, ckpt, True))

    land(spark, topic, 0, [quote("A", "01/03/2024", "1")])
    run()
    land(spark, topic, 1, [quote("A", "01/03/2024", "2"), quote("A", "01/01/2024", "3")])
    run()
    run()  # nothing new: a restart re-emits nothing
    values = sorted(r["giadongcua"] for r in spark.read.parquet(target.path).collect())
    assert values == [1.0, 3.0]


def test_relational_stream_and_quarantine(spark, scratch_dir):
    topic = f"{scratch_dir}/topic"
    land(spark, topic, 0, [quote("A", "1/3/2024", "1"), b'{"Ngay": "01/03/2024"', quote("A", "01/03/2024", "x")])
    table, quarantine = RelationalTable(path=f"{scratch_dir}/rel"), RelationalTable(path=f"{scratch_dir}/q")
    drain(rel_stream.start_load_relational_stream(topic_stream(spark, folder=topic), table, quarantine, f"{scratch_dir}/ck", True))
    assert [r["gia_dong_cua"] for r in table.read(spark).collect()] == [1.0]
    assert sorted(r["reason"] for r in quarantine.read(spark).collect()) == ["bad_number", "malformed"]


def test_fanout_feeds_both_stores_once(spark, scratch_dir):
    topic = f"{scratch_dir}/topic"
    store = ParquetWideStore(f"{scratch_dir}/wide")
    table, quarantine = RelationalTable(path=f"{scratch_dir}/rel"), RelationalTable(path=f"{scratch_dir}/q")
    ckpt = f"{scratch_dir}/ck"

    def run():
        drain(rel_stream.start_fanout_stream(topic_stream(spark, folder=topic), store, table, quarantine, ckpt, True))

    land(spark, topic, 0, [quote("A", "01/03/2024", "1"), quote("A", "01/03/2024", "2")])
    run()
    land(spark, topic, 2, [quote("A", "01/03/2024", "3"), quote("B", "01/03/2024", "4")])
    run()
    wide_rows = sorted((r["code"], r["giadongcua"]) for r in store.read(spark).collect())
    assert wide_rows == [("A", 1.0), ("B", 4.0)]
    assert table.read(spark).count() == 4


def test_history_files_published_once_across_restarts(spark, small_tables, scratch_dir):
    from pyspark.sql import functions as F

    from quoteflow.plans.publish import publish_messages
    from quoteflow.sinks.history_files import write_history
    from quoteflow.sinks.topic import RecordedTopic
    from quoteflow.sources.tables import read_table
    from quoteflow.streaming.history_files import history_file_stream, start_history_publisher

    rows = read_table(spark, small_tables, "history_rows")
    early = F.col("code") < "M"
    incoming, topic = f"{scratch_dir}/incoming", RecordedTopic(f"{scratch_dir}/topic")

    def run():
        drain(start_history_publisher(history_file_stream(spark, incoming), f"{scratch_dir}/ck", topic=topic, available_now=True))

    write_history(rows.where(early), incoming)
    run()
    write_history(rows.where(~early), incoming)
    run()
    run()
    got = sorted((r["key"], r["value"]) for r in topic.read(spark).collect())
    want = sorted((r["key"], r["value"]) for r in publish_messages(rows).collect())
    assert got == want


def test_watermark_dedup_forgets_old_keys(spark, scratch_dir):
    topic, target, ckpt = f"{scratch_dir}/topic", StreamTarget.folder(f"{scratch_dir}/wide"), f"{scratch_dir}/ck"

    def land_at(offset, when, value):
        spark.createDataFrame([(0, offset, b"k", value, "quotes", when)], TOPIC_SCHEMA).write.mode("append").parquet(topic)

    def run():
        drain(wide.start(wide.dedup_within_watermark(topic_stream(spark, folder=topic), "1 day"), target, ckpt, True))

    t0 = dt.datetime(2024, 3, 1)
    land_at(0, t0, quote("A", "01/03/2024", "1"))
    run()
    land_at(1, t0 + dt.timedelta(hours=1), quote("A", "01/03/2024", "2"))  # within the delay: dropped
    run()
    land_at(2, t0 + dt.timedelta(days=10), quote("B", "01/03/2024", "3"))  # moves the watermark on
    run()
    land_at(3, t0 + dt.timedelta(days=10, hours=1), quote("A", "01/03/2024", "4"))  # state expired: emitted again
    run()
    values = sorted(r["giadongcua"] for r in spark.read.parquet(target.path).collect())
    assert values == [1.0, 3.0, 4.0]


def test_copies_of_a_record_in_two_batches_count_once(spark, small_tables, scratch_dir):
    from quoteflow.plans.relational import load_relational
    from quoteflow.sinks.relational import RelationalTable
    from quoteflow.sources.tables import read_table
    from quoteflow.sources.topic import topic_stream
    from quoteflow.streaming.relational import start_load_relational_stream
    from quoteflow.streaming.targets import drain
    from quoteflow.streaming.topic import once_per_position

    messages = read_table(spark, small_tables, "topic_messages").distinct().limit(200).coalesce(1)
    for _ in range(2):
        messages.write.mode("append").parquet(f"{scratch_dir}/topic")
    table, refused = RelationalTable(path=f"{scratch_dir}/table"), RelationalTable(path=f"{scratch_dir}/refused")
    stream = once_per_position(topic_stream(spark, folder=f"{scratch_dir}/topic", max_files_per_trigger=1))
    drain(start_load_relational_stream(stream, table, refused, f"{scratch_dir}/checkpoint", True))
    accepted, _ = load_relational(spark.read.parquet(f"{scratch_dir}/topic"), on_error="reject")
    positions = [tuple(r) for r in table.read(spark).select("partition", "offset").collect()]
    assert len(positions) == len(set(positions)) == accepted.count() > 0
