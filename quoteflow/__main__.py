"""Run a job from the command line.

    python -m quoteflow list
    spark-submit --py-files quoteflow.zip quoteflow/__main__.py run clean_quotes --tables T --out O

``run`` executes ``run_<job>(spark, tables)`` over a folder of the stored
tables and writes the result to ``--out`` (Parquet unless ``--format`` says
otherwise). The output path must not exist yet: nothing is overwritten.

``daily`` runs the daily chain: merge an attempt log into the history
folder, publish all history, and clean it into the wide store. Targets are
Kafka and Cassandra when ``--kafka-servers`` and ``--keyspace`` are given,
else a recorded-topic folder and a Parquet wide store.

``fetch`` requests the feed's pages for every active symbol into an
attempt log. ``publish`` resends every stored history line to the topic.
``stream-wide`` and ``stream-relational`` start the two continuous loaders:
topic to wide store (each symbol-date once for the life of the checkpoint)
and topic to relational table with a quarantine. They run until stopped, or
until the topic is drained with ``--available-now``.
"""

from __future__ import annotations

import argparse
import importlib
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PLAN_MODULES = (
    "clean",
    "topic",
    "relational",
    "history_fields",
    "refresh",
    "publish",
    "streams",
    "monitoring",
    "market",
    "prices",
    "recovery",
    "audit",
    "compaction",
    "related",
)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<job>`` function of the plan modules, by job name."""
    jobs = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"quoteflow.plans.{name}")
        for attr in dir(module):
            if attr.startswith("run_") and callable(getattr(module, attr)):
                jobs[attr.removeprefix("run_")] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Parse the command line and run it; returns the process exit code."""
    parser = argparse.ArgumentParser(prog="quoteflow", description="Run quote jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of stored tables")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet for each stored table")
    run.add_argument("--out", required=True, help="where to write the result (must not exist)")
    run.add_argument("--format", default="parquet")
    daily = sub.add_parser("daily", help="refresh history, publish it, clean it into the wide store")
    daily.add_argument("--tickers", required=True, help="Parquet table of symbols and page limits")
    daily.add_argument("--attempts", required=True, help="Parquet attempt log of this run's page requests")
    daily.add_argument("--history", required=True, help="history folder (code=<symbol>/ CSV files)")
    daily.add_argument("--kafka-servers")
    daily.add_argument("--topic", default="quotes")
    daily.add_argument("--topic-folder", help="recorded topic folder when no Kafka servers are given")
    daily.add_argument("--keyspace")
    daily.add_argument("--table", default="daily_quotes")
    daily.add_argument("--store-folder", help="Parquet wide store when no keyspace is given")
    fetch = sub.add_parser("fetch", help="request the feed's pages for every active symbol into an attempt log")
    fetch.add_argument("--tickers", required=True, help="Parquet table of symbols and page limits")
    fetch.add_argument("--transport", required=True, help="feed endpoint URL, or module:function giving a transport")
    fetch.add_argument("--out", required=True, help="where to write the attempt log (must not exist)")
    fetch.add_argument("--concurrency", type=int, default=8, help="symbols fetched in parallel")
    fetch.add_argument("--delay", type=float, default=1.0, help="seconds to wait after each usable page")
    chain = sub.add_parser("merge-publish", help="merge fetched pages into flat history files, then publish all lines")
    chain.add_argument("--tickers", required=True, help="Parquet table of symbols and page limits")
    chain.add_argument("--attempts", required=True, help="Parquet attempt log of this run's page requests")
    chain.add_argument("--files", required=True, help="folder of <symbol>.csv history files")
    chain.add_argument("--kafka-servers")
    chain.add_argument("--topic", default="quotes")
    chain.add_argument("--topic-folder", help="recorded topic folder when no Kafka servers are given")
    publish = sub.add_parser("publish", help="publish every stored history line to the topic")
    publish.add_argument("--history", required=True, help="history folder (code=<symbol>/ CSV files)")
    publish.add_argument("--kafka-servers")
    publish.add_argument("--topic", default="quotes")
    publish.add_argument("--topic-folder", help="recorded topic folder when no Kafka servers are given")
    wide = sub.add_parser("stream-wide", help="stream the topic into the wide store")
    relational = sub.add_parser("stream-relational", help="stream the topic into the relational table")
    for p in (wide, relational):
        p.add_argument("--kafka-servers")
        p.add_argument("--topic", default="quotes")
        p.add_argument("--topic-folder", help="recorded topic folder when no Kafka servers are given")
        p.add_argument("--checkpoint", required=True, help="checkpoint folder shared by the cluster")
        p.add_argument("--available-now", action="store_true", help="stop once the topic is drained")
    wide.add_argument("--keyspace")
    wide.add_argument("--table", default="daily_quotes")
    wide.add_argument("--out-folder", help="Parquet folder when no keyspace is given")
    relational.add_argument("--jdbc-url")
    relational.add_argument("--table", default="stock_prices")
    relational.add_argument("--out-folder", help="Parquet folder when no JDBC url is given")
    relational.add_argument("--quarantine-folder", required=True)
    args = parser.parse_args(argv)

    if args.command == "fetch":
        return _fetch(args, spark or SparkSession.builder.appName("quoteflow-fetch").getOrCreate())
    if args.command == "merge-publish":
        return _merge_publish(args, spark or SparkSession.builder.appName("quoteflow-merge-publish").getOrCreate())
    if args.command == "publish":
        return _publish(args, spark or SparkSession.builder.appName("quoteflow-publish").getOrCreate())
    if args.command in ("stream-wide", "stream-relational"):
        return _stream(args, spark or SparkSession.builder.appName(f"quoteflow-{args.command}").getOrCreate())
    if args.command == "daily":
        return _daily(args, spark or SparkSession.builder.appName("quoteflow-daily").getOrCreate())
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}\t{doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = spark or SparkSession.builder.appName(f"quoteflow-{args.job}").getOrCreate()
    jobs[args.job](spark, args.tables).write.format(args.format).mode("errorifexists").save(args.out)
    return 0


def _topic(args):
    from quoteflow.sinks.topic import KafkaTopic, RecordedTopic

    if args.kafka_servers:
        return KafkaTopic(args.kafka_servers, args.topic)
    if args.topic_folder:
        return RecordedTopic(args.topic_folder, args.topic)
    raise SystemExit("give --kafka-servers or --topic-folder")


def _fetch(args, spark: SparkSession) -> int:
    from pyspark.sql import functions as F

    from quoteflow.sources.feed import fetch_attempts, load_transport

    tickers = spark.read.parquet(args.tickers)
    if "active" in tickers.columns:
        tickers = tickers.where(F.coalesce(F.col("active"), F.lit(True)))
    attempts = fetch_attempts(tickers, load_transport(args.transport), delay=args.delay, concurrency=args.concurrency)
    attempts.write.mode("errorifexists").parquet(args.out)
    return 0


def _publish(args, spark: SparkSession) -> int:
    from quoteflow.plans.publish import publish_history_job

    publish_history_job(spark, args.history, _topic(args))
    return 0


def _report(failures: DataFrame) -> None:
    for row in failures.collect():
        print(f"cut short: {row['code']} page {row['page']} after {row['kept_pages']} pages: {row['last_error']}")


def _merge_publish(args, spark: SparkSession) -> int:
    from quoteflow.plans.symbol_files import fetch_merge_publish

    tickers, attempts = spark.read.parquet(args.tickers), spark.read.parquet(args.attempts)
    _report(fetch_merge_publish(spark, tickers, attempts, args.files, _topic(args)).failures)
    return 0


def _daily(args, spark: SparkSession) -> int:
    from quoteflow.plans.publish import daily_run
    from quoteflow.plans.refresh import RefreshRun
    from quoteflow.sinks.wide import CassandraWideStore, ParquetWideStore
    from quoteflow.sources.history_files import read_history

    topic = _topic(args)
    if args.keyspace:
        store = CassandraWideStore(args.keyspace, args.table)
    elif args.store_folder:
        store = ParquetWideStore(args.store_folder)
    else:
        raise SystemExit("give --keyspace or --store-folder")
    run = RefreshRun(
        spark.read.parquet(args.tickers), spark.read.parquet(args.attempts), read_history(spark, args.history)
    )
    _report(daily_run(spark, run, args.history, topic, store))
    return 0


def _stream(args, spark: SparkSession) -> int:
    from quoteflow.sinks.relational import RelationalTable
    from quoteflow.sources.topic import topic_stream
    from quoteflow.streaming import relational, wide
    from quoteflow.streaming.targets import StreamTarget
    from quoteflow.streaming.topic import once_per_position

    if args.kafka_servers:
        kafka = {"kafka.bootstrap.servers": args.kafka_servers}
        messages = topic_stream(spark, kafka_options=kafka, topic=args.topic)
    elif args.topic_folder:
        messages = topic_stream(spark, folder=args.topic_folder)
        if args.command == "stream-relational":
            messages = once_per_position(messages)
    else:
        raise SystemExit("give --kafka-servers or --topic-folder")
    if args.command == "stream-wide":
        if args.keyspace:
            target = StreamTarget.cassandra(args.keyspace, args.table)
        elif args.out_folder:
            target = StreamTarget.folder(args.out_folder)
        else:
            raise SystemExit("give --keyspace or --out-folder")
        query = wide.start(wide.clean_quotes_stream(messages), target, args.checkpoint, args.available_now)
    else:
        if args.jdbc_url:
            table = RelationalTable(url=args.jdbc_url, table=args.table)
        elif args.out_folder:
            table = RelationalTable(path=args.out_folder)
        else:
            raise SystemExit("give --jdbc-url or --out-folder")
        quarantine = RelationalTable(path=args.quarantine_folder)
        query = relational.start_load_relational_stream(
            messages, table, quarantine, args.checkpoint, args.available_now
        )
    query.awaitTermination()
    return 0 if query.exception() is None else 1


if __name__ == "__main__":
    sys.exit(main())
