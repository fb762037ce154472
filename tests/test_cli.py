"""The command-line runner."""

from __future__ import annotations

from quoteflow.__main__ import available_jobs, main
from quoteflow.plans.clean import run_clean_quotes


def test_every_job_is_listed():
    jobs = available_jobs()
    assert jobs["clean_quotes"] is run_clean_quotes
    assert {"refresh_history", "load_relational", "symbol_freshness", "clean_quotes_stream"} <= set(jobs)


def test_run_writes_the_result(spark, small_tables, scratch_dir):
    out = f"{scratch_dir}/clean"
    assert main(["run", "clean_quotes", "--tables", small_tables, "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).count() == run_clean_quotes(spark, small_tables).count()


def test_daily_chain(spark, small_tables, scratch_dir):
    from quoteflow.sinks.history_files import write_history
    from quoteflow.sinks.wide import ParquetWideStore
    from quoteflow.sources.history_files import read_history
    from quoteflow.sources.tables import read_table

    history = f"{scratch_dir}/history"
    write_history(read_table(spark, small_tables, "history_rows"), history)
    args = [
        "daily",
        "--tickers", f"{small_tables}/tickers.parquet",
        "--attempts", f"{small_tables}/fetch_attempts.parquet",
        "--history", history,
        "--topic-folder", f"{scratch_dir}/topic",
        "--store-folder", f"{scratch_dir}/wide",
    ]
    assert main(args, spark=spark) == 0
    assert ParquetWideStore(f"{scratch_dir}/wide").read(spark).count() > 0
    assert spark.read.parquet(f"{scratch_dir}/topic").count() == read_history(spark, history).count()


def test_stream_loaders(spark, small_tables, scratch_dir):
    from quoteflow.plans.clean import clean_quotes
    from quoteflow.plans.relational import load_relational
    from quoteflow.sources.tables import read_table

    topic = read_table(spark, small_tables, "topic_messages")
    topic.write.parquet(f"{scratch_dir}/topic")
    common = ["--topic-folder", f"{scratch_dir}/topic", "--available-now"]
    wide = ["stream-wide", *common, "--checkpoint", f"{scratch_dir}/ck-wide", "--out-folder", f"{scratch_dir}/wide"]
    assert main(wide, spark=spark) == 0
    assert spark.read.parquet(f"{scratch_dir}/wide").count() == clean_quotes(topic).count()
    rel = [
        "stream-relational", *common, "--checkpoint", f"{scratch_dir}/ck-rel",
        "--out-folder", f"{scratch_dir}/rel", "--quarantine-folder", f"{scratch_dir}/q",
    ]
    assert main(rel, spark=spark) == 0
    accepted, rejected = load_relational(topic, on_error="reject")
    assert spark.read.parquet(f"{scratch_dir}/rel").count() == accepted.count()
    assert spark.read.parquet(f"{scratch_dir}/q").count() == rejected.count()


def test_publish(spark, small_tables, scratch_dir):
    from quoteflow.sinks.history_files import write_history
    from quoteflow.sources.tables import read_table

    history = f"{scratch_dir}/history"
    write_history(read_table(spark, small_tables, "history_rows"), history)
    assert main(["publish", "--history", history, "--topic-folder", f"{scratch_dir}/topic"], spark=spark) == 0
    assert spark.read.parquet(f"{scratch_dir}/topic").count() == read_table(spark, small_tables, "history_rows").count()


def test_fetch(spark, scratch_dir):
    tickers = spark.createDataFrame(
        [("AAA", None, True), ("BBB", None, True), ("ZZZ", None, False)], "code string, pages_wanted int, active boolean"
    )
    tickers.write.parquet(f"{scratch_dir}/tickers")
    args = [
        "fetch", "--tickers", f"{scratch_dir}/tickers", "--transport", "tests.test_feed:scripted_transport",
        "--out", f"{scratch_dir}/attempts", "--delay", "0", "--concurrency", "2",
    ]
    assert main(args, spark=spark) == 0
    log = spark.read.parquet(f"{scratch_dir}/attempts")
    assert {r["code"] for r in log.select("code").distinct().collect()} == {"AAA", "BBB"}
    assert log.where("code = 'AAA' and page = 2").count() == 5
