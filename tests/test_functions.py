"""Field readers on edge-case texts."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quoteflow.functions import (
    change_amount,
    change_magnitude,
    change_percent,
    flexible_date,
    lenient_long,
    numeric_double,
    padded_date,
)


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def apply(spark, fn, values):
    rows = one_column(spark, values).select("s", fn(F.col("s")).alias("out")).collect()
    return {r["s"]: r["out"] for r in rows}


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


CHANGE_CASES = {
    "0.2(0.40 %)": (0.2, 0.2, 0.4),
    "-0.1(-0.09 %)": (0.1, -0.1, -0.09),
    "0(0.00 %)": (0.0, 0.0, 0.0),
    "1.5(2%)": (1.5, 1.5, 2.0),
    "+0.5(0.4 %)": (0.5, None, None),
    "0.2 (0.40 %)": (0.2, None, None),
    "0,2(0,40 %)": (0.0, None, None),
    "N/A": (None, None, None),
    "": (None, None, None),
    "1.2.3(4 %)": (None, None, 4.0),
    "-(- %)": (None, None, None),
}


def test_change_readers(spark):
    values = list(CHANGE_CASES)
    mag = apply(spark, change_magnitude, values)
    amount = apply(spark, change_amount, values)
    percent = apply(spark, change_percent, values)
    for text, (m, a, p) in CHANGE_CASES.items():
        assert mag[text] == m, text
        assert amount[text] == a, text
        assert percent[text] == p, text


def test_dates(spark):
    values = ["05/01/2024", "5/1/2024", "31/02/2024", "2024-01-05", "05/01/24", "", " 05/01/2024", "29/02/2024"]
    padded = apply(spark, padded_date, values)
    flexible = apply(spark, flexible_date, values)
    day = dt.date(2024, 1, 5)
    assert padded["05/01/2024"] == day and flexible["05/01/2024"] == day
    assert padded["5/1/2024"] is None and flexible["5/1/2024"] == day
    for bad in ["31/02/2024", "2024-01-05", "05/01/24", "", " 05/01/2024"]:
        assert padded[bad] is None and flexible[bad] is None, bad
    assert padded["29/02/2024"] == dt.date(2024, 2, 29)


NUMBER_CASES = {
    "1200": (1200.0, 1200),
    "1200.0": (1200.0, 1200),
    "1200.9": (1200.9, 1200),
    "-1.9": (-1.9, -1),
    "1e3": (1000.0, None),
    " 12 ": (12.0, 12),
    "9007199254740993": (9007199254740992.0, 9007199254740993),
    "99999999999999999999": (1e20, None),
    "NaN": (float("nan"), None),
    "Infinity": (float("inf"), None),
    "-Infinity": (float("-inf"), None),
    "1,200": (None, None),
    "": (None, None),
    "1d": (None, None),
    "1_000": (None, None),
    "+5": (5.0, 5),
}


def test_numbers(spark):
    values = list(NUMBER_CASES)
    doubles = apply(spark, numeric_double, values)
    longs = apply(spark, lenient_long, values)
    for text, (d, n) in NUMBER_CASES.items():
        assert same(doubles[text], d), text
        assert longs[text] == n, text


@pytest.mark.parametrize("fn", [numeric_double, lenient_long, padded_date, flexible_date, change_magnitude])
def test_null_in_null_out(spark, fn):
    assert apply(spark, fn, [None])[None] is None
