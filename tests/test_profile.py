"""Profiles without a single exact answer, checked against brute force or tolerances."""

from __future__ import annotations

import collections
import math

from shop_checks import bag, data_dir
from skewkit.plans import jobs


def _within(estimate, exact):
    return abs(estimate - exact) <= 2 if exact < 40 else abs(estimate - exact) <= 0.05 * exact


def test_column_stats_approx_within_tolerance(spark):
    source = data_dir("odd")
    exact = {(r.table_name, r.column_name): r for r in jobs.column_stats(spark, source).collect()}
    approx = {(r.table_name, r.column_name): r for r in jobs.column_stats_approx(spark, source).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert _within(a.distinct_count, e.distinct_count), k
        for f in ("data_type", "min_value", "max_value", "null_count", "max_len"):
            assert getattr(a, f) == getattr(e, f), (k, f)
        assert (a.avg_len is None and e.avg_len is None) or math.isclose(a.avg_len, e.avg_len)


def test_approx_distinct_orders_within_tolerance(spark):
    source = data_dir("sf0.01")
    got = jobs.approx_distinct_orders_per_course(spark, source).collect()
    cart = spark.read.parquet(f"{source}/course_shopping_cart.parquet").collect()
    lines, orders = collections.Counter(), collections.defaultdict(set)
    for r in cart:
        lines[r.courseid] += 1
        if r.orderid is not None:
            orders[r.courseid].add(r.orderid)
    assert len(got) == len(lines)
    for r in got:
        assert r.n_lines == lines[r.courseid]
        assert _within(r.approx_orders, len(orders[r.courseid]))


def test_table_stats_publish_exact_rows(spark):
    source = data_dir("sf0.001")
    got = {r.table_name: r for r in jobs.table_stats(spark, source).collect()}
    for name in ("sale_courses", "course_shopping_cart", "course_pay"):
        assert got[name].n_rows == spark.read.parquet(f"{source}/{name}.parquet").count()
        assert got[name].size_bytes > 0


def test_sampled_hot_keys_find_the_hot_courses(spark):
    got = jobs.sampled_hot_keys(spark, data_dir("sf0.01"), seed=7).collect()
    cart_courses = [r for r in got if r.table_name == "course_shopping_cart" and r.column_name == "courseid"]
    assert [r.rank for r in cart_courses] == list(range(1, 11))
    assert {"101", "103"} <= {r.key_value for r in cart_courses}


def test_limit_rows_is_a_sub_bag(spark):
    source = data_dir("odd")
    got = collections.Counter(tuple(r) for r in jobs.limit_rows(spark, source).collect())
    full = collections.Counter(tuple(r) for r in spark.read.parquet(f"{source}/course_shopping_cart.parquet").collect())
    assert sum(got.values()) == min(10_000, sum(full.values()))
    assert all(full[k] >= n for k, n in got.items())


def test_latest_course_snapshot_picks_latest_day_then_first_site(spark):
    source = data_dir("odd")
    rows = spark.read.parquet(f"{source}/sale_courses.parquet").collect()
    best = {}
    for r in rows:
        key = (r.dt is not None, r.dt or "", r.dn is None, r.dn or "")
        cur = best.get(r.courseid)
        if cur is None or (key[0], key[1]) > (cur[0][0], cur[0][1]) or (
            (key[0], key[1]) == (cur[0][0], cur[0][1]) and (key[2], key[3]) < (cur[0][2], cur[0][3])
        ):
            best[r.courseid] = (key, [r])
        elif key == cur[0]:
            cur[1].append(r)
    got = jobs.latest_course_snapshot(spark, source).collect()
    assert len(got) == len(best)
    for r in got:
        assert tuple(r) in {tuple(x) for x in best[r.courseid][1]}


def test_sql_salted_total_keeps_bigint_keys(spark):
    df = jobs.sales_by_course_sql_salted(spark, data_dir("odd"))
    assert dict(df.dtypes)["courseid"] == "bigint"
    plain = jobs.sales_by_course(spark, data_dir("odd"))
    assert bag(df.collect()) == bag(plain.collect())


def test_column_profile_of_chosen_columns(spark):
    from skewkit.operators.profile import column_profile

    cart = spark.read.parquet(f"{data_dir('odd')}/course_shopping_cart.parquet")
    some = {r.column_name: r for r in column_profile(cart, "c", columns=["courseid", "dn"]).collect()}
    every = {r.column_name: r for r in column_profile(cart, "c").collect()}
    assert set(some) == {"courseid", "dn"} and len(every) == len(cart.columns)
    for name, row in some.items():
        assert row == every[name]
