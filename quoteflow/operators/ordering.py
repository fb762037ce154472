"""Choosing one row per key by an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The first row of each key group by ``order``; all columns come from that row.

    Planned as a partial ``WindowGroupLimit`` before the shuffle and a final one
    after it, so each map task forwards at most one row per key it holds: a
    key repeated many times costs one row per task in the exchange.
    """
    rank = "__rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)
