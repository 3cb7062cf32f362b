"""Payment log validation, JSON scan, merge and streaming ingest."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest

from shop_checks import bag, data_dir
from skewkit.sources.paylog import (
    parse_pay_log,
    payment_rows,
    scan_json,
    upsert_payments,
    validate_lines,
)
from skewkit.sources.schemas import PAY_LOG_SCHEMA
from skewkit.sources.shop import Shop

# Made-up log lines for the test, one per rule and a few that pass.
LINES = [
    (1, "f", '{"orderid": "odid-1", "discount": "1.00", "paymoney": "10.00", "createtime": "t", "dt": "20190725", "dn": "webA"}', None),
    (2, "f", '  {"orderid": "odid-2", "paymoney": 12.5, "dt": "20190725"}  ', None),
    (3, "f", "   ", "blank"),
    (4, "f", '{"orderid": "odid-3", "paymoney": "1.00", "dt": "20190725"', "not_json"),
    (5, "f", 'junk{"orderid": "odid-3", "paymoney": "1.00", "dt": "20190725"}', "not_json"),
    (6, "f", '{"orderid": "odid-3", "paymoney": "1.00", "dt": "20190725"} trailing', "not_json"),
    (7, "f", "[1, 2]", "not_json"),
    (8, "f", '{"paymoney": "1.00", "dt": "20190725"}', "bad_orderid"),
    (9, "f", '{"orderid": 17, "paymoney": "1.00", "dt": "20190725"}', "bad_orderid"),
    (10, "f", '{"orderid": "ODID-3", "paymoney": "1.00", "dt": "20190725"}', "bad_orderid"),
    (11, "f", '{"orderid": "odid-3", "paymoney": "1.00", "dt": 20190725}', "bad_dt"),
    (12, "f", '{"orderid": "odid-3", "paymoney": "1.00", "dt": "2019-07-25"}', "bad_dt"),
    (13, "f", '{"orderid": "odid-3", "dt": "20190725"}', "bad_paymoney"),
    (14, "f", '{"orderid": "odid-3", "paymoney": "12,50", "dt": "20190725"}', "bad_paymoney"),
    (15, "f", '{"orderid": "odid-3", "paymoney": 1.005, "dt": "20190725"}', "bad_paymoney"),
    (16, "f", '{"orderid": "odid-3", "paymoney": " 7.5 ", "dt": "20190725", "dn": 5, "memo": "\\u5907"}', None),
    (17, "f", '{"orderid": "odid-1", "discount": "1.00", "paymoney": "10.0", "createtime": "t", "dt": "20190725", "dn": "webA"}', None),
]


def _lines(spark, rows):
    return spark.createDataFrame([r[:3] for r in rows], PAY_LOG_SCHEMA)


def test_each_line_gets_its_first_failed_rule(spark):
    got = {r.line_id: r.reason for r in validate_lines(_lines(spark, LINES)).collect()}
    assert got == {r[0]: r[3] for r in LINES}


def test_accepted_records_are_distinct_and_keep_smallest_line(spark):
    records, rejects = parse_pay_log(_lines(spark, LINES))
    recs = {r.line_id: r for r in records.collect()}
    # Lines 1 and 17 carry the same payment (10.00 == 10.0): one record, at line 1.
    assert sorted(recs) == [1, 2, 16]
    assert recs[2].paymoney == Decimal("12.50") and recs[2].dn is None
    assert recs[16].paymoney == Decimal("7.50") and recs[16].dn is None
    assert rejects.count() == sum(1 for r in LINES if r[3])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_scan_json_matches_python_json(spark, folder):
    source = data_dir(folder)
    lines = Shop(spark, source).pay_log
    got = scan_json(lines)
    expected = []
    names = set()
    parsed = []
    for r in lines.collect():
        try:
            obj = json.loads(r.value.strip())
        except ValueError:
            continue
        if isinstance(obj, dict):
            names |= set(obj)
            parsed.append((r.line_id, obj))
    cols = sorted(names)
    assert got.columns == ["line_id", *cols]

    def text(v):
        return v if isinstance(v, str) or v is None else json.dumps(v)

    for line_id, obj in parsed:
        expected.append((line_id, *[text(obj.get(c)) for c in cols]))
    assert bag(got.collect()) == bag(expected)


def test_scan_json_keeps_numbers_and_names_as_written(spark):
    # Made-up lines: long blanks, a name that ends in a backslash, names that differ in case, nested values.
    lines = [
        (1, "f", '{"paymoney":' + " " * 25 + '12.50, "dn": "webA", "DN": 1.0E+2}'),
        (2, "f", '{"a\\\\": 12.50, "memo": "say \\"x\\": 7.10,", "dn": null}'),
        (3, "f", '{"memo": {"n": [1.50, "é", true]}, "dn": false, "dn": 10000000000000000000000.0}'),
        (4, "f", '{"memo": "\\ud800"}'),
        (5, "f", '[1.50]'),
    ]
    found = scan_json(spark.createDataFrame(lines, PAY_LOG_SCHEMA))
    assert found.columns == ["line_id", "DN", "a\\", "dn", "memo", "paymoney"]
    assert sorted(map(tuple, found.collect())) == [
        (1, "1.0E+2", None, "webA", None, "12.50"),
        (2, None, "12.50", None, 'say "x": 7.10,', None),
        (3, None, None, "10000000000000000000000.0", '{"n": [1.50, "\\u00e9", true]}', None),
        (4, None, None, None, "?", None),
    ]


def test_upsert_replaces_orders_and_is_idempotent(spark):
    pay = spark.createDataFrame(
        [("odid-1", "0", "5.00", "t", "20190722", "webA"), ("odid-1", "0", "6.00", "t", "20190723", None),
         ("odid-2", "0", "7.00", "t", "20190722", "webA"), ("odid-2", "0", "7.00", "t", "20190722", "webA")],
        "orderid string, discount string, paymoney string, createtime string, dt string, dn string",
    )
    pay.write.mode("overwrite").partitionBy("dt", "dn").saveAsTable("upsert_target")
    records, _ = parse_pay_log(_lines(spark, LINES[:1]))
    first = bag(upsert_payments(spark, "upsert_target", records).collect())
    second = bag(upsert_payments(spark, "upsert_target", records).collect())
    assert first == second
    expected = bag([
        ("odid-2", "0", "7.00", "t", "20190722", "webA"), ("odid-2", "0", "7.00", "t", "20190722", "webA"),
        *[tuple(r) for r in payment_rows(records).collect()],
    ])
    assert first == expected
    # odid-1's only row in (20190723, NULL) was replaced by a row elsewhere: the partition is gone.
    parts = {(r.dt, r.dn) for r in spark.table("upsert_target").select("dt", "dn").distinct().collect()}
    assert ("20190723", None) not in parts


def _first_failed_rule(value: str):
    """The validation rules written directly against Python's json module."""
    import re

    text = value.strip()
    if text == "":
        return "blank"
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    orderid, dt, money = obj.get("orderid"), obj.get("dt"), obj.get("paymoney")
    if not (isinstance(orderid, str) and re.fullmatch(r"odid-[0-9]+", orderid)):
        return "bad_orderid"
    if not (isinstance(dt, str) and re.fullmatch(r"[0-9]{8}", dt)):
        return "bad_dt"
    if isinstance(money, str):
        return None if re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", money.strip()) else "bad_paymoney"
    if isinstance(money, (int, float)) and not isinstance(money, bool):
        d = Decimal(repr(money))
        return None if d == d.quantize(Decimal("0.01")) else "bad_paymoney"
    return "bad_paymoney"


def test_rules_match_a_direct_python_check(spark):
    lines = Shop(spark, data_dir("odd")).pay_log
    got = {r.line_id: r.reason for r in validate_lines(lines).select("line_id", "reason").collect()}
    expected = {r.line_id: _first_failed_rule(r.value) for r in lines.collect()}
    assert got == expected
