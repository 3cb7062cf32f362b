"""Column functions on small hand-made rows, including odd ones."""

from __future__ import annotations

from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from skewkit.functions.amounts import amount, amount_sql, amount_status
from skewkit.functions.hashing import md5_prefix_hash
from skewkit.functions.salting import is_hot, register_salt_functions, salt_key, unsalt_key
from skewkit.functions.text import trim_ws

AMOUNTS = [
    ("199.00", Decimal("199.00"), "valid"),
    (" 192.00  ", Decimal("192.00"), "valid"),
    ("\t12.5\t", Decimal("12.50"), "valid"),
    ("192", Decimal("192.00"), "valid"),
    ("-3.1", Decimal("-3.10"), "valid"),
    ("12,50", None, "invalid"),
    ("N/A", None, "invalid"),
    ("free", None, "invalid"),
    ("1e3", None, "invalid"),
    ("￥39.00", None, "invalid"),
    ("1.005", None, "invalid"),
    (".5", None, "invalid"),
    ("", None, "invalid"),
    (" ", None, "invalid"),
    ("-", None, "invalid"),
    (None, None, "null"),
]


def test_amount_rule(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in AMOUNTS], "a string")
    got = df.select(amount("a").alias("v"), amount_status("a").alias("s")).collect()
    assert [(r.v, r.s) for r in got] == [(v, s) for _, v, s in AMOUNTS]


def test_amount_rule_matches_its_sql_form():
    con = duckdb.connect()
    for text, value, _ in AMOUNTS:
        got = con.execute(f"SELECT {amount_sql('x')} FROM (SELECT ?::VARCHAR AS x)", [text]).fetchone()[0]
        assert got == value, text


def test_trim_ws_strips_tabs_and_unicode_spaces(spark):
    df = spark.createDataFrame([("\t a b 　",), ("x",), (None,)], "t string")
    assert [r[0] for r in df.select(trim_ws("t")).collect()] == ["a b", "x", None]


def test_md5_prefix_hash_matches_duckdb(spark):
    rows = [("odid-1", "Java 实战", "1.00"), ("odid-2", None, "2.00"), (None, None, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = [r[0] for r in df.select(md5_prefix_hash("a", "b", "c")).collect()]
    con = duckdb.connect()
    exp = [
        con.execute(
            "SELECT ('0x' || substr(md5(concat_ws('|', ?::VARCHAR, ?::VARCHAR, ?::VARCHAR)), 1, 8))::BIGINT", list(r)
        ).fetchone()[0]
        for r in rows
    ]
    assert got == exp


def test_salt_and_unsalt_keep_keys_distinct(spark):
    keys = [("a_b",), ("",), ("None",), (None,), ("101",)]
    df = spark.createDataFrame(keys, "k string")
    out = df.select("k", salt_key("k", F.lit(3)).alias("s")).select("k", "s", unsalt_key("s").alias("u")).collect()
    for r in out:
        assert r.u == r.k
        assert (r.s is None) == (r.k is None)
    assert len({r.u for r in out}) == len(keys)


def test_salt_key_on_bigint_keys(spark):
    df = spark.createDataFrame([(101,), (None,)], "k bigint")
    got = [r[0] for r in df.select(salt_key("k", F.lit(6))).collect()]
    assert got == ["6_101", None]


def test_registered_sql_functions(spark):
    salt_fn, unsalt_fn = register_salt_functions(spark, "t_salt", "t_unsalt")
    row = spark.sql(f"SELECT {salt_fn}('a_b', 10, 7) AS s, {unsalt_fn}({salt_fn}('a_b', 10, 7)) AS u, "
                    f"{salt_fn}(NULL, 10, 7) AS n").first()
    assert (row.s, row.u, row.n) == ("3_a_b", "a_b", None)


def test_is_hot_never_null(spark):
    df = spark.createDataFrame([(101,), (5,), (None,)], "k bigint")
    assert [r[0] for r in df.select(is_hot("k", [101, 103])).collect()] == [True, False, False]
    assert [r[0] for r in df.select(is_hot("k", [])).collect()] == [False, False, False]


def test_salted_sums_equal_plain_on_awkward_keys(spark):
    from skewkit.operators.aggregate import salted_sum

    # Made-up amounts for the test; the 'x' group holds only NULL or malformed amounts.
    rows = [("a_b", "1.00"), ("a_b", "2.50"), ("", "3.00"), ("None", "4.00"), (None, "5.00"),
            (None, None), ("x", None), ("x", "bad")]
    df = spark.createDataFrame(rows, "k string, v string")
    plain = {r.k: r.t for r in df.groupBy("k").agg(F.sum(amount("v")).alias("t")).collect()}
    for salts in (1, 3, 7):
        got = {r.k: r.total for r in salted_sum(df, ["k"], amount("v"), salts=salts).collect()}
        assert got == plain
    assert plain["x"] is None and len(plain) == 5
