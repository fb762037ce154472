"""Message decoding and both typing paths against a plain-Python reading of generated payloads."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quoteflow.plans.relational import validate_strict
from quoteflow.plans.topic import decode_json, typed_wide_rows
from quoteflow.schema import (
    MESSAGE_FIELDS,
    RELATIONAL_NUMBER_SOURCES,
    TOPIC_SCHEMA,
    WIDE_DOUBLE_SOURCES,
    WIDE_LONG_SOURCES,
)
from tests.test_rules_property import (
    CHANGE,
    change_text,
    date_text,
    number_text,
    py_change,
    py_date,
    py_double,
    py_long,
    py_magnitude,
    same,
)

# JSON numbers whose text Java and Python write alike (small values, two decimals).
json_number = st.one_of(st.integers(-10**6, 10**6), st.integers(-10**6, 10**6).map(lambda n: n / 100 + 0.5))
member = st.one_of(st.none(), json_number, st.text(alphabet="0123456789./-", max_size=10))


@st.composite
def payload(draw):
    fields = {}
    for name in MESSAGE_FIELDS:
        if draw(st.integers(0, 9)) == 0:
            continue  # absent member
        if name == "Ngay":
            fields[name] = draw(st.one_of(date_text, member))
        elif name == "ThayDoi":
            fields[name] = draw(st.one_of(change_text, member))
        elif name == "code":
            fields[name] = draw(st.sampled_from(["AAA", "", " BBB", "aaa", None]))
        else:
            fields[name] = draw(st.one_of(number_text, member))
    if draw(st.booleans()):
        fields[draw(st.sampled_from(["GhiChu", "ngay", "extra"]))] = "free text"
    text = json.dumps(fields)
    shape = draw(st.integers(0, 9))
    if shape == 0:
        text = text[: len(text) // 2]  # truncated, made up for the test
    elif shape == 1:
        text = "[" + text + "]"
    return text


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def python_reading(text):
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return None
    return {n: as_text(obj.get(n)) for n in MESSAGE_FIELDS}


def python_reason(f):
    if f is None:
        return "malformed"
    if any(f[n] is None for n in MESSAGE_FIELDS):
        return "missing_field"
    if py_date(f["Ngay"], padded=False) is None:
        return "bad_date"
    if any(py_double(f[src]) is None for src in RELATIONAL_NUMBER_SOURCES.values()):
        return "bad_number"
    if CHANGE.match(f["ThayDoi"]) and (py_change(f["ThayDoi"], 1) is None or py_change(f["ThayDoi"], 2) is None):
        return "bad_change"
    return None


SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(payload(), min_size=25, max_size=40))
def test_messages_match_plain_python(spark, payloads):
    ts = dt.datetime(2024, 1, 1)
    topic = spark.createDataFrame(
        [(0, i, b"k", p.encode(), "quotes", ts) for i, p in enumerate(payloads)], TOPIC_SCHEMA
    )
    decoded = {r["offset"]: r for r in decode_json(topic).collect()}
    reasons = {r["offset"]: r["reason"] for r in validate_strict(topic).collect()}
    wide = {r["offset"]: r for r in typed_wide_rows(topic).collect()}
    for i, text in enumerate(payloads):
        fields = python_reading(text)
        assert decoded[i]["malformed"] == (fields is None), text
        for n in MESSAGE_FIELDS:
            assert decoded[i][n] == (None if fields is None else fields[n]), (text, n)
        assert reasons[i] == python_reason(fields), text
        f = fields or {n: None for n in MESSAGE_FIELDS}
        w = wide[i]
        assert w["ngay"] == py_date(f["Ngay"], padded=True), text
        assert same(w["thaydoi"], py_magnitude(f["ThayDoi"])), text
        for col, src in WIDE_DOUBLE_SOURCES.items():
            assert same(w[col], py_double(f[src])), (text, col)
        for col, src in WIDE_LONG_SOURCES.items():
            assert w[col] == py_long(f[src]), (text, col)
