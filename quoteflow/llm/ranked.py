"""Running totals inside groups of any size, without sorting a whole group in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def uniform(*keys: Column) -> Column:
    """A repeatable draw in (0, 1) from the hash of ``keys`` (53 bits, never 0 or 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 11) + F.lit(0.5)) * F.lit(2.0**-53)


def running_totals(rows: DataFrame, group: str, draw: str, amount: str, before: str) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the rows of the same group that come earlier.

    Rows are ordered by ``draw``, a double in [0, 1] that should be spread out
    (a hash draw), then by the remaining columns. The range of draws is cut
    into about sqrt(rows) slices. Slice totals are summed up first and rows
    are then sorted within their slice only, so a group that holds a large
    part of the table is still spread over many tasks.

    ``rows`` is read twice: pass a stored table. A null group is a group of its
    own; an empty table gives an empty result. Rows equal in every column are
    interchangeable, so repeated rows do not make the result ambiguous.
    """
    slices = math.isqrt(rows.count()) + 1
    rows = rows.withColumn("_slice", F.least(F.floor(F.col(draw) * slices), F.lit(slices - 1)))
    earlier_slices = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "_slice")
        .agg(F.sum(amount).alias("_total"))
        .select(
            F.col(group).alias("_start_group"),
            F.col("_slice").alias("_start_slice"),
            F.coalesce(F.sum("_total").over(earlier_slices), F.lit(0)).alias("_start"),
        )
    )
    ties = [c for c in rows.columns if c not in (group, "_slice", draw)]
    earlier_rows = (
        Window.partitionBy(group, "_slice").orderBy(draw, *ties).rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = rows.join(
        starts, F.col(group).eqNullSafe(F.col("_start_group")) & (F.col("_slice") == F.col("_start_slice"))
    )
    within = F.coalesce(F.sum(amount).over(earlier_rows), F.lit(0))
    return placed.withColumn(before, F.col("_start") + within).drop(
        "_slice", "_start_group", "_start_slice", "_start"
    )
