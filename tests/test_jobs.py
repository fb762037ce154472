"""Jobs that write: the wide and relational loads and the daily chain, on file stand-ins."""

from __future__ import annotations

from pyspark.sql import functions as F

from quoteflow.plans.clean import clean_quotes, clean_quotes_job, incremental_clean_job
from quoteflow.plans.publish import PUBLISH_SEQUENCE, REFRESH_PUBLISH_LOAD_SQL, daily_run, publish_messages
from quoteflow.plans.refresh import RefreshRun
from quoteflow.plans.relational import load_relational, load_relational_job
from quoteflow.sinks.history_files import write_history
from quoteflow.sinks.relational import RelationalTable
from quoteflow.sinks.topic import RecordedTopic
from quoteflow.sinks.wide import ParquetWideStore
from quoteflow.sources.history_files import read_history
from quoteflow.sources.tables import read_table
from tests.compare import assert_same_rows


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_wide_load_and_incremental_load(spark, small_tables, scratch_dir):
    topic = read_table(spark, small_tables, "topic_messages")
    store = ParquetWideStore(f"{scratch_dir}/wide")
    first_half = topic.where(F.col("offset") % 2 == 0)
    clean_quotes_job(first_half, store)
    incremental_clean_job(topic, store)
    expected = rows_of(clean_quotes(first_half).unionByName(
        clean_quotes(topic).join(clean_quotes(first_half).select("code", "ngay"), ["code", "ngay"], "left_anti")
    ))
    assert rows_of(store.read(spark)) == expected


def test_relational_load_with_quarantine(spark, small_tables, scratch_dir):
    topic = read_table(spark, small_tables, "topic_messages")
    table, quarantine = RelationalTable(path=f"{scratch_dir}/rel"), RelationalTable(path=f"{scratch_dir}/q")
    load_relational_job(topic, table, quarantine, on_error="reject")
    accepted, rejected = load_relational(topic, on_error="reject")
    assert table.read(spark).count() == accepted.count()
    assert quarantine.read(spark).count() == rejected.count() > 0


def test_daily_run_writes_history_topic_and_store(spark, small_tables, small_duck, scratch_dir):
    history_root = f"{scratch_dir}/history"
    write_history(read_table(spark, small_tables, "history_rows"), history_root)
    run = RefreshRun(
        read_table(spark, small_tables, "tickers"),
        read_table(spark, small_tables, "fetch_attempts"),
        read_history(spark, history_root),
    )
    expected_history = rows_of(RefreshRun.from_tables(spark, small_tables).refreshed())
    topic, store = RecordedTopic(f"{scratch_dir}/topic"), ParquetWideStore(f"{scratch_dir}/wide")
    # An earlier run's message, which must not win over what this run publishes.
    older = RefreshRun.from_tables(spark, small_tables).refreshed().where("line_no = 1").withColumn("GiaDongCua", F.lit("-1"))
    topic.append(publish_messages(older), PUBLISH_SEQUENCE)
    sent_before = topic.read(spark).count()
    daily_run(spark, run, history_root, topic, store)
    assert rows_of(read_history(spark, history_root)) == expected_history
    assert topic.read(spark).count() == sent_before + len(expected_history)
    assert_same_rows(store.read(spark), small_duck, REFRESH_PUBLISH_LOAD_SQL)


def test_unpublished_history_finds_lines_missing_from_the_topic(spark, small_tables):
    from quoteflow.plans.monitoring import unpublished_history
    from quoteflow.plans.publish import publish_messages

    history = read_table(spark, small_tables, "history_rows")
    messages = publish_messages(history.where(F.col("line_no") != 1)).select(
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), "key", "value",
        F.lit("quotes").alias("topic"), F.current_timestamp().alias("timestamp"),
    )
    missing = {(r["code"], r["line_no"]) for r in unpublished_history(history, messages).collect()}
    first_lines = history.where((F.col("line_no") == 1) & F.col("Ngay").isNotNull()).select("code", "line_no", "Ngay")
    repeated = history.where(F.col("line_no") != 1).select("code", "Ngay")
    expected = {(r["code"], r["line_no"]) for r in first_lines.join(repeated, ["code", "Ngay"], "left_anti").collect()}
    assert missing == expected and expected


def test_history_gaps_on_a_made_up_calendar(spark):
    import datetime as dt

    from quoteflow.plans.monitoring import symbol_history_gaps

    start = dt.date(2024, 1, 1)  # a Monday
    days = [start + dt.timedelta(days=i) for i in range(28) if (start + dt.timedelta(days=i)).weekday() < 5]
    kept = [d for d in days if not (dt.date(2024, 1, 8) <= d <= dt.date(2024, 1, 12)) and d != dt.date(2024, 1, 17)]
    rows = [("AAA", i + 1, d.strftime("%d/%m/%Y")) for i, d in enumerate(kept)] + [("AAA", 99, "2024-01-08")]
    history = spark.createDataFrame(rows, "code string, line_no long, Ngay string")
    gaps = [(r["gap_start"], r["gap_end"], r["weekdays"]) for r in symbol_history_gaps(history).collect()]
    # the missing week is reported; the single missing day (17 January) is not; the ISO text is not a date
    assert gaps == [(dt.date(2024, 1, 8), dt.date(2024, 1, 12), 5)]


def test_refresh_history_files_rewrites_touched_symbols_only(spark, small_tables, scratch_dir):
    from quoteflow.plans.refresh import refresh_history_files

    root = f"{scratch_dir}/history"
    write_history(read_table(spark, small_tables, "history_rows"), root)
    replaced, failures = refresh_history_files(
        spark, read_table(spark, small_tables, "tickers"), read_table(spark, small_tables, "fetch_attempts"), root
    )
    run = RefreshRun.from_tables(spark, small_tables)
    assert sorted(replaced) == sorted(f"code={r['code']}" for r in run.touched.collect())
    assert rows_of(read_history(spark, root)) == rows_of(run.refreshed())
    plan = read_history(spark, root, symbols=["AAA"])._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(code" in plan
    assert rows_of(failures) == rows_of(run.failures())
