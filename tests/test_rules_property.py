"""Field rules against plain-Python versions of the same rules, on generated texts."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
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

NUMBER = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
SPECIAL = re.compile(r"\s*([+-]?NaN|\+?Infinity|-Infinity)\s*", re.ASCII)
INTEGER = re.compile(r"\s*([+-]?\d+)(\.\d+)?\s*", re.ASCII)
CHANGE = re.compile(r"([-0-9.]+)\(([-0-9.]+)\s*%", re.ASCII)


def py_double(s):
    if s is None:
        return None
    if NUMBER.fullmatch(s) or SPECIAL.fullmatch(s):
        return float(s.strip().replace("Infinity", "inf"))
    return None


def py_long(s):
    m = INTEGER.fullmatch(s) if s is not None else None
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


def py_date(s, padded):
    if s is None:
        return None
    pattern = r"\d{2}/\d{2}/\d{4}" if padded else r"\d{1,2}/\d{1,2}/\d{4}"
    if not re.fullmatch(pattern, s, re.ASCII):
        return None
    d, m, y = (int(x) for x in s.split("/"))
    try:
        return dt.date(y, m, d) if y >= 1 else None
    except ValueError:
        return None


def py_magnitude(s):
    m = re.search(r"[0-9.]+", s) if s is not None else None
    if not m:
        return None
    try:
        return float(m.group(0))
    except ValueError:
        return None


def py_change(s, group):
    m = CHANGE.match(s) if s is not None else None
    return py_double(m.group(group)) if m else None


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


number_text = st.one_of(
    st.text(alphabet="0123456789+-.eE ,dNaInfity\t", max_size=12),
    st.builds(lambda x: repr(x), st.floats(allow_nan=True, allow_infinity=True)),
    st.builds(str, st.integers(min_value=-(2**70), max_value=2**70)),
)
date_text = st.one_of(
    st.text(alphabet="0123456789/- ", max_size=11),
    st.builds(
        lambda d, m, y, pad: f"{d:02d}/{m:02d}/{y:04d}" if pad else f"{d}/{m}/{y}",
        st.integers(0, 32), st.integers(0, 13), st.integers(1000, 2999), st.booleans(),
    ),
)
change_text = st.one_of(
    st.text(alphabet="0123456789-+.(%) ,", max_size=14),
    st.builds(
        lambda a, p, sp: f"{a}({p}{sp}%)",
        st.floats(-50, 50).map(lambda x: f"{x:.2f}"), st.floats(-10, 10).map(lambda x: f"{x:.2f}"),
        st.sampled_from(["", " ", "  "]),
    ),
)

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def spark_map(spark, values, fn):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r["out"] for r in rows.select("i", fn(F.col("s")).alias("out")).orderBy("i").collect()]


@SETTINGS
@given(st.lists(number_text, min_size=150, max_size=150))
def test_numbers_match_plain_rules(spark, texts):
    doubles = spark_map(spark, texts, numeric_double)
    longs = spark_map(spark, texts, lenient_long)
    for text, d, n in zip(texts, doubles, longs):
        assert same(d, py_double(text)), text
        assert n == py_long(text), text


@SETTINGS
@given(st.lists(date_text, min_size=150, max_size=150))
def test_dates_match_plain_rules(spark, texts):
    for padded, fn in ((True, padded_date), (False, flexible_date)):
        for text, got in zip(texts, spark_map(spark, texts, fn)):
            assert got == py_date(text, padded), (padded, text)


@SETTINGS
@given(st.lists(change_text, min_size=150, max_size=150))
def test_change_matches_plain_rules(spark, texts):
    mags = spark_map(spark, texts, change_magnitude)
    amounts = spark_map(spark, texts, change_amount)
    percents = spark_map(spark, texts, change_percent)
    for text, m, a, p in zip(texts, mags, amounts, percents):
        assert same(m, py_magnitude(text)), text
        assert same(a, py_change(text, 1)), text
        assert same(p, py_change(text, 2)), text
