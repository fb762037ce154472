"""Message decoding and both typing paths on hand-made messages."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from quoteflow.plans.clean import clean_quotes
from quoteflow.plans.relational import load_relational, validate_strict
from quoteflow.plans.topic import decode_json, keyed_wide_rows
from quoteflow.schema import MESSAGE_FIELDS, TOPIC_SCHEMA

BASE = {
    "Ngay": "05/01/2024",
    "GiaDieuChinh": "23.5",
    "GiaDongCua": "23.5",
    "ThayDoi": "-0.1(-0.09 %)",
    "KhoiLuongKhopLenh": "1200.0",
    "GiaTriKhopLenh": "28200000",
    "KLThoaThuan": "0",
    "GtThoaThuan": "0",
    "GiaMoCua": "23.6",
    "GiaCaoNhat": "23.9",
    "GiaThapNhat": "23.1",
    "code": "AAA",
}


def message(offset, value, partition=0, ts=None):
    raw = value if isinstance(value, (str, type(None))) else json.dumps(value)
    ts = ts or dt.datetime(2024, 1, 6, 0, 0, offset)
    return (partition, offset, b"05/01/2024", None if raw is None else raw.encode(), "quotes", ts)


def with_(**changes):
    out = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            out.pop(k)
        else:
            out[k] = v
    return out


# Made-up messages, one per edge case of the two loading paths.
CASES = {
    0: (BASE, None),
    1: ('{"Ngay": "05/01/2024", "code"', "malformed"),
    2: ("[" + json.dumps(BASE) + "]", "malformed"),
    3: (with_(code=...), "missing_field"),
    4: (with_(Ngay=..., ngay="05/01/2024"), "missing_field"),
    5: (with_(code=""), None),
    6: (with_(GiaMoCua=""), "bad_number"),
    7: (dict(with_(GiaDongCua=23.5), GhiChu="free text"), None),
    8: (with_(Ngay="5/1/2024"), None),
    9: (with_(Ngay="31/02/2024"), "bad_date"),
    10: (with_(ThayDoi="1.2.3(4 %)"), "bad_change"),
    11: (with_(ThayDoi="N/A"), None),
    12: (None, "malformed"),
    13: ("", "malformed"),
    14: (with_(GiaTriKhopLenh=None), "missing_field"),
}


@pytest.fixture()
def topic(spark):
    rows = [message(o, v) for o, (v, _) in CASES.items()]
    rows.append(message(0, BASE))  # a stored copy of the first record
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_decode_json_flags_malformed(topic):
    rows = {r["offset"]: r for r in decode_json(topic).collect()}
    assert len(rows) == len(CASES)
    for offset in (1, 2, 12, 13):
        assert rows[offset]["malformed"] and all(rows[offset][f] is None for f in MESSAGE_FIELDS)
    assert rows[4]["Ngay"] is None and not rows[4]["malformed"]
    assert rows[7]["GiaDongCua"] == "23.5"


def test_strict_reasons(topic):
    reasons = {r["offset"]: r["reason"] for r in validate_strict(topic).collect()}
    assert reasons == {o: reason for o, (_, reason) in CASES.items()}


def test_relational_rows(topic):
    accepted, rejected = load_relational(topic, on_error="reject")
    rows = {r["offset"]: r for r in accepted.collect()}
    assert set(rows) == {o for o, (_, reason) in CASES.items() if reason is None}
    assert rows[0]["thay_doi_gia"] == -0.1 and rows[0]["thay_doi_phan_tram"] == -0.09
    assert rows[0]["khoi_luong_khop_lenh"] == 1200.0
    assert rows[8]["ngay"] == dt.date(2024, 1, 5)
    assert rows[11]["thay_doi_gia"] is None and rows[11]["thay_doi_phan_tram"] is None
    assert rows[5]["code"] == ""
    assert {r["offset"] for r in rejected.collect()} == {o for o, (_, reason) in CASES.items() if reason}


def test_fail_mode_raises(topic):
    with pytest.raises(Exception, match="rejected by strict validation"):
        load_relational(topic).collect()


def test_wide_rows_keep_lenient_values(topic):
    rows = {r["offset"]: r for r in keyed_wide_rows(topic).collect()}
    # malformed, missing code, unpadded and impossible dates are dropped
    assert set(rows) == {0, 5, 6, 7, 10, 11, 14}
    assert rows[0]["thaydoi"] == 0.1 and rows[0]["khoiluongkhoplenh"] == 1200
    assert rows[6]["giamocua"] is None
    assert rows[10]["thaydoi"] is None


def test_clean_quotes_earliest_message_wins(spark):
    later = with_(GiaDongCua="99")
    rows = [
        message(5, later, partition=0, ts=dt.datetime(2024, 1, 7)),
        message(9, BASE, partition=1, ts=dt.datetime(2024, 1, 6)),
        message(3, with_(Ngay="04/01/2020"), partition=2, ts=dt.datetime(2024, 1, 8)),
    ]
    out = {r["ngay"]: r for r in clean_quotes(spark.createDataFrame(rows, TOPIC_SCHEMA)).collect()}
    assert out[dt.date(2024, 1, 5)]["giadongcua"] == 23.5
    # an old date arriving last is still emitted
    assert dt.date(2020, 1, 4) in out


def test_clean_quotes_tie_on_time_goes_to_lower_partition(spark):
    ts = dt.datetime(2024, 1, 6)
    rows = [message(1, with_(GiaDongCua="2"), partition=1, ts=ts), message(7, with_(GiaDongCua="1"), partition=0, ts=ts)]
    out = clean_quotes(spark.createDataFrame(rows, TOPIC_SCHEMA)).collect()
    assert [r["giadongcua"] for r in out] == [1.0]


def test_key_filter_keeps_blank_codes(spark):
    rows = [message(0, with_(code=" ")), message(1, with_(code=None))]
    out = keyed_wide_rows(spark.createDataFrame(rows, TOPIC_SCHEMA)).select("code").collect()
    assert [r["code"] for r in out] == [" "]


def test_one_parse_per_message(topic):
    plan = clean_quotes(topic)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "WindowGroupLimit" in plan
