"""The scheduled run over flat history files: fetch, merge into one CSV per symbol, publish every line.

Each symbol has one file, ``<code>.csv``, with a header of its own. When the feed
sends fields that the quote schema does not have, the file gets a column for each,
and so do the messages published from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators.history import dedup_keep_first, number_within
from quoteflow.operators.pages import element_extra, element_fields
from quoteflow.plans.history_fields import message_key
from quoteflow.plans.publish import PUBLISH_SEQUENCE
from quoteflow.plans.refresh import RefreshRun
from quoteflow.schema import MESSAGE_FIELDS, RAW_FIELDS
from quoteflow.session import materialize
from quoteflow.sinks.history_files import further_names, write_symbol_files
from quoteflow.sources.history_files import read_history


@dataclass
class FilesRefresh:
    """What a refresh did: the files it wrote, and the symbols cut short by a page that failed all attempts."""

    written: list[str]
    failures: DataFrame


def read_symbol_files(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of every ``<root>/<code>.csv``: code, line_no, raw fields, and ``extra`` for further columns."""
    return read_history(spark, root, symbol_from="file_name", further=True)


def refresh_symbol_files(spark: SparkSession, tickers: DataFrame, attempts: DataFrame, root: str) -> FilesRefresh:
    """Merge the kept pages of an attempt log into the symbols' files, rewriting only symbols that have some.

    Stored lines stay and win over fetched ones of the same date text. A
    rewritten file's header keeps its further columns and gains those of the
    symbol's kept page rows, also of rows that are not taken over. A symbol
    without a file gets one. If the merge or the write fails, all files stay as
    they were. Running again with the same pages changes no line.
    """
    stored = read_symbol_files(spark, root)
    run = RefreshRun(tickers, attempts, stored)
    merge_columns = ["code", "src", "ord", *RAW_FIELDS, "extra"]
    old = stored.join(run.touched, "code", "left_semi").withColumns({"src": F.lit(0), "ord": F.col("line_no")})
    elements = run.kept_elements.withColumn("extra", element_extra(F.col("element")))
    new = element_fields(elements, ["code", "pos", "rows_before", "extra"]).withColumns(
        {"src": F.lit(1), "ord": (F.col("rows_before") + F.col("pos")).cast("long")}
    )
    merged = materialize(old.select(*merge_columns).unionByName(new.select(*merge_columns)))
    survivors = materialize(dedup_keep_first(merged))
    numbered = number_within(survivors, "code", ["src", "ord"], "line_no")
    return FilesRefresh(write_symbol_files(numbered, root, further_names(merged)), run.failures())


def symbol_file_messages(lines: DataFrame) -> DataFrame:
    """One (key, value) message per line of ``read_symbol_files``, with the line's position.

    The value is one flat JSON object of strings: the quote fields, the symbol
    and every further column of the symbol's file. Empty cells are empty strings.
    """
    known = F.create_map(*[part for name in MESSAGE_FIELDS for part in (F.lit(name), F.coalesce(name, F.lit("")))])
    further = F.transform_values("extra", lambda _, text: F.coalesce(text, F.lit("")))
    return lines.select(
        "code",
        "line_no",
        message_key().cast("binary").alias("key"),
        F.to_json(F.map_concat(known, further)).cast("binary").alias("value"),
    )


def fetch_merge_publish(spark: SparkSession, tickers: DataFrame, attempts: DataFrame, root: str, topic) -> FilesRefresh:
    """The scheduled chain: refresh the files from an attempt log, then publish every line of every file.

    ``attempts`` is a recorded log or the live one of ``sources.feed.fetch_attempts``
    (stored first, since it is read more than once). Publishing starts only
    after all files are in place, so a failed merge publishes nothing; symbols
    whose pages failed still have their stored lines published. Any send error
    fails the job.
    """
    refresh = refresh_symbol_files(spark, tickers, attempts, root)
    topic.append(symbol_file_messages(read_symbol_files(spark, root)), PUBLISH_SEQUENCE)
    return refresh
