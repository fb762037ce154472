"""Message values and page bodies must be exactly one JSON value; numbers keep their digits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quoteflow.operators.messages import typed_wide, with_payload
from quoteflow.operators.pages import checked_pages, element_extra, element_fields, page_elements
from quoteflow.schema import TOPIC_SCHEMA

PAGES = "code string, page int, attempts int, ok boolean, last_error string, body string"
OBJECT = '{"code": "AAA", "Ngay": "05/01/2024", "GiaDongCua": "23.5"}'


def decoded(spark, value):
    row = (0, 0, b"k", value.encode(), "quotes", dt.datetime(2024, 1, 5))
    return spark.createDataFrame([row], TOPIC_SCHEMA)


@pytest.mark.parametrize(
    ("value", "malformed"),
    [(OBJECT, False), (f" {OBJECT}\n", False), (f"{OBJECT} garbage", True), (OBJECT + OBJECT, True), (OBJECT + "}", True), (f"{OBJECT},{OBJECT}", True), (f"{OBJECT}]", True), (f"[{OBJECT}]", True), ("7", True), ("null", True), ("", True), (OBJECT[:-1], True), ("{'code': 'AAA'}", True)],
)
def test_a_value_is_exactly_one_object(spark, value, malformed):
    row = with_payload(decoded(spark, value), ["offset"]).first()
    assert row["malformed"] is malformed
    assert row["code"] == (None if malformed else "AAA")


def test_numbers_keep_their_digits(spark):
    # Made up: a text that looks like a member must not be taken for one.
    value = '{"code": "a \\"GiaMoCua\\": 7", "GiaDongCua": 23.50, "KhoiLuongKhopLenh": 1e3, "GiaMoCua": null}'
    row = with_payload(decoded(spark, value), ["offset"]).first()
    assert (row["GiaDongCua"], row["KhoiLuongKhopLenh"], row["GiaMoCua"]) == ("23.50", "1e3", None)
    assert typed_wide(decoded(spark, value)).first()["khoiluongkhoplenh"] is None


def test_members_of_inner_objects_do_not_count(spark):
    value = '{"meta": {"Ngay": 5, "GiaDongCua": "9"}, "Ngay": "01/03/2024", "list": [{"code": "BBB"}]}'
    row = with_payload(decoded(spark, value), ["offset"]).first()
    assert (row["Ngay"], row["GiaDongCua"], row["code"], row["malformed"]) == ("01/03/2024", None, None, False)


def test_page_rows_are_read_as_sent(spark):
    # Made up: numbers in place of strings, elements that are not objects, and text that looks like JSON.
    rows = """[{"Ngay": "05/01/2024", "GiaDongCua": 12.50, "KhoiLuongKhopLenh": 1e3, "extra": "a: 1.50", "code": null},
               "{\\"Ngay\\": \\"06/01/2024\\"}", null, 7, {"ngay": "07/01/2024"}]"""
    body = f'{{"Success": true, "Data": {{"Data": {rows}}}}}'
    pages = spark.createDataFrame([("AAA", 1, 1, True, None, body)], PAGES)
    elements = page_elements(checked_pages(pages))
    found = element_fields(elements.withColumn("extra", element_extra(F.col("element"))), ["pos", "extra"]).orderBy("pos").collect()
    assert [(r["Ngay"], r["GiaDongCua"], r["KhoiLuongKhopLenh"]) for r in found] == [("05/01/2024", "12.50", "1e3"), *[(None, None, None)] * 4]
    assert [r["extra"] for r in found] == [{"extra": "a: 1.50"}, {}, {}, {}, {"ngay": "07/01/2024"}]


@pytest.mark.parametrize("flag", ['"true"', "1", "null", "false"])
def test_only_json_true_is_success(spark, flag):
    body = f'{{"Success": {flag}, "Data": {{"Data": [{{}}]}}}}'
    page = checked_pages(spark.createDataFrame([("AAA", 1, 1, True, None, body)], PAGES)).first()
    assert (page["usable"], page["n_rows"]) == (False, 1)


def test_a_page_with_trailing_text_is_not_usable(spark):
    body = '{"Success": true, "Data": {"Data": [{"Ngay": "05/01/2024"}]}}'
    rows = [("AAA", 1, 1, True, None, body), ("AAA", 2, 1, True, None, body + " more")]
    pages = spark.createDataFrame(rows, PAGES)
    assert {r["page"]: r["usable"] for r in checked_pages(pages).collect()} == {1: True, 2: False}
