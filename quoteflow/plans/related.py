"""Which symbols' prices move alike.

Every pair of symbols is compared over the days that both have, so the work
grows with the square of the number of symbols. Symbols are dealt into blocks,
and each pair of blocks is one task's matrix products; no row is made for a
pair of quotes, nor for a pair of symbols that does not reach a symbol's list.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.functions import finite
from quoteflow.plans.prices import run_price_indicators

#: related symbols listed for each symbol
LISTED = 10
#: common days that a pair of symbols needs
COMMON_DAYS = 20
#: a growth that varies less than this over the common days has no correlation
LEAST_DEVIATION = 1e-6
#: symbols compared with as many others in one task
BLOCK_SYMBOLS = 500

RELATED = "code string, other string, correlation double, n_days long"


def correlations(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of each row of ``first`` with each of ``second``, and the number of common days.

    Columns are days, NaN where a row has none. The correlation is NaN where
    either side hardly varies over the common days.
    """
    has_first, has_second = (np.isfinite(x).astype(float) for x in (first, second))
    # Taking a row's median off keeps the sums of squares small beside what they differ by.
    x, y = (np.nan_to_num(m - np.nanmedian(m, axis=1, keepdims=True)) for m in (first, second))
    days = has_first @ has_second.T
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_x, mean_y = x @ has_second.T / days, has_first @ y.T / days
        square_x, square_y = (x * x) @ has_second.T / days, has_first @ (y * y).T / days
        spread_x, spread_y = square_x - mean_x**2, square_y - mean_y**2
        found = (x @ y.T / days - mean_x * mean_y) / np.sqrt(spread_x * spread_y)
        least = LEAST_DEVIATION**2 * (days - 1) / days
        found[~((spread_x >= least) & (spread_y >= least))] = np.nan
        # Where nearly all of a sum of squares cancels out, its rest is too rough: take the means off first.
        rough = (days > 1) & ((spread_x < 1e-5 * square_x) | (spread_y < 1e-5 * square_y))
    for i, j in np.argwhere(rough):
        both = np.isfinite(first[i]) & np.isfinite(second[j])
        a, b = first[i, both] - first[i, both].mean(), second[j, both] - second[j, both].mean()
        flat = min(a @ a, b @ b) < LEAST_DEVIATION**2 * (len(a) - 1)
        found[i, j] = np.nan if flat else a @ b / np.sqrt((a @ a) * (b @ b))
    return np.clip(found, -1, 1), days.astype(np.int64)


def _compare_blocks(listed: int, common_days: int) -> Callable[[pa.Table], pa.Table]:
    def compare(pair: pa.Table) -> pa.Table:
        """The best partners that the symbols of two blocks find in the other block, or in their only one."""
        pair = pair.sort_by("code")
        codes = np.array(pair["code"].to_pylist(), object)
        lengths = pair["days"].combine_chunks().value_lengths().to_numpy()
        days, column = np.unique(pair["days"].combine_chunks().flatten().to_numpy(), return_inverse=True)
        growth = np.full((len(codes), len(days)), np.nan)
        growth[np.repeat(np.arange(len(codes)), lengths), column] = pair["growths"].combine_chunks().flatten().to_numpy()
        block = pair["block"].to_numpy()
        in_first = block == pair["first"][0].as_py()
        alone = pair["first"][0] == pair["second"][0]
        sides = (in_first, in_first) if alone else (in_first, ~in_first)
        found, common = correlations(growth[sides[0]], growth[sides[1]])
        found[common < common_days] = np.nan
        if alone:
            np.fill_diagonal(found, np.nan)
        columns = [[], [], [], []]
        views = [(found, common, *sides)] if alone else [(found, common, *sides), (found.T, common.T, *sides[::-1])]
        for values, shared, own, others in views:
            best = np.argsort(-values, axis=1, kind="stable")[:, :listed]
            row = np.repeat(np.arange(len(best)), best.shape[1])
            best = best.ravel()
            counts = ~np.isnan(values[row, best])
            row, best = row[counts], best[counts]
            for out, part in zip(columns, (codes[own][row], codes[others][best], values[row, best], shared[row, best])):
                out.append(part)
        types = (pa.string(), pa.string(), pa.float64(), pa.int64())
        arrays = [pa.array(np.concatenate(parts), kind) for parts, kind in zip(columns, types)]
        return pa.Table.from_arrays(arrays, names=["code", "other", "correlation", "n_days"])

    return compare


def related_symbols(growth: DataFrame, listed: int = LISTED, common_days: int = COMMON_DAYS) -> DataFrame:
    """For each symbol, the ``listed`` others whose daily growth correlates most with its own.

    ``growth`` has one row per (``code``, ``ngay``) with its ``growth``;
    missing and infinite ones do not count. Pairs with fewer than
    ``common_days`` common days are left out. Among equal correlations the
    first symbol by name is listed.
    """
    usable = growth.select("code", F.unix_date("ngay").alias("day"), finite("growth").alias("growth")).where("growth IS NOT NULL")
    # A symbol has one row per trading day, so its series fits in one row.
    series = usable.groupBy("code").agg(F.collect_list(F.struct("day", "growth")).alias("series"))
    blocks = usable.agg(F.count_distinct("code")).first()[0] // BLOCK_SYMBOLS + 1
    block, partner = F.pmod(F.xxhash64("code"), F.lit(blocks)).alias("block"), F.col("partner")
    dealt = series.select("code", F.col("series.day").alias("days"), F.col("series.growth").alias("growths"), block)
    dealt = dealt.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("partner"))
    dealt = dealt.select(
        "code", "days", "growths", "block", F.least("block", partner).alias("first"), F.greatest("block", partner).alias("second")
    )
    found = dealt.groupBy("first", "second").applyInArrow(_compare_blocks(listed, common_days), RELATED)
    best = Window.partitionBy("code").orderBy(F.col("correlation").desc(), "other")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= listed).drop("rank")


def run_related_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Related symbols by the growth of every symbol's restated prices."""
    return related_symbols(run_price_indicators(spark, tables_dir))
