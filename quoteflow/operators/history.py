"""Merging fetched rows into stored per-symbol history.

History is kept in arrival order, not date order. A merge stacks the stored
rows (``src`` 0, ``ord`` their line number) before the newly fetched rows
(``src`` 1, ``ord`` their rank by page then position), keeps the first row
for each raw date text, and renumbers the survivors from 1. Stored rows
therefore always win over fetched ones, even when the feed now serves a
revised adjusted price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators.ordering import keep_first
from quoteflow.schema import RAW_FIELDS

MERGE_ORDER = ["src", "ord"]
UNION_COLUMNS = ["code", "src", "ord", *RAW_FIELDS]


def stored_rows(history: DataFrame) -> DataFrame:
    """Stored history rows in merge form: ``src`` 0 and ``ord`` = line number."""
    return history.select(
        "code",
        F.lit(0).alias("src"),
        F.col("line_no").cast("long").alias("ord"),
        *RAW_FIELDS,
    )


def fetched_rows(kept_rows: DataFrame) -> DataFrame:
    """Kept page rows in merge form: ``src`` 1 and ``ord`` = rank by page then position.

    ``rows_before`` is how many rows the symbol's earlier kept pages list, so
    the rank is that count plus the position in the page.
    """
    return kept_rows.select(
        "code",
        F.lit(1).alias("src"),
        (F.col("rows_before") + F.col("pos")).cast("long").alias("ord"),
        *RAW_FIELDS,
    )


def union_history(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Stored then fetched rows by field name; a field one side lacks is NULL."""
    return stored.unionByName(fetched, allowMissingColumns=True).select(*UNION_COLUMNS)


def dedup_keep_first(merged: DataFrame) -> DataFrame:
    """The first row per (code, raw date text) in merge order.

    Dates compare as exact text: ``05/01/2024`` and ``5/1/2024`` are two keys,
    and all rows of a symbol with a NULL date form one key. Kept rows are
    unchanged.
    """
    return keep_first(merged, ["code", "Ngay"], MERGE_ORDER)


def number_within(
    df: DataFrame,
    group: str,
    order: list[str],
    out: str,
    rows_per_bucket: int = 1_000_000,
) -> DataFrame:
    """Number the rows of each group 1, 2, ... by ``order`` without one task per group.

    ``order`` ends with an integer position that is unique within the group
    and the preceding columns. Rows are cut into buckets of at most
    ``rows_per_bucket`` positions; bucket sizes are counted with map-side
    combining, a running sum over the (few) buckets of a group gives each
    bucket's first number, and rows are numbered within their bucket. A group
    holding a third of all rows is thereby spread over many tasks.
    """
    *prefix, position = order
    bucketed = df.withColumn("__bucket", F.floor(F.col(position) / F.lit(rows_per_bucket)).cast("long"))
    bucket_key = [group, *prefix, "__bucket"]
    sizes = bucketed.groupBy(*bucket_key).agg(F.count(F.lit(1)).alias("__size"))
    running = Window.partitionBy(group).orderBy(*prefix, "__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*bucket_key, F.coalesce(F.sum("__size").over(running), F.lit(0)).alias("__start"))
    within = Window.partitionBy(*bucket_key).orderBy(position)
    numbered = bucketed.join(starts, bucket_key).withColumn(
        out, (F.col("__start") + F.row_number().over(within)).cast("long")
    )
    return numbered.drop("__bucket", "__start")
