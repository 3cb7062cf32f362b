"""Prices, order reports, refreshed details and table comparison on made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shop_checks import assert_same_rows, data_dir
from skewkit.plans import pricing
from skewkit.plans.orders import course_pairs_in_orders, courses_bought_together, match_orphan_payments, payment_delay, top_lines_per_course
from skewkit.session import conf_scope
from skewkit.sources.shop import Shop


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prices_are_the_same_beyond_the_broadcast_bound(spark):
    source = data_dir("odd")
    shop = Shop(spark, source)
    with conf_scope(spark, {"spark.sql.shuffle.partitions": "40"}):  # so that a tenth of the lines is more than one task's share
        spread = pricing.price_at_sale(shop.course, shop.cart, limit_bytes=1)
    assert "BroadcastHashJoin" not in plan_of(spread)
    assert "__salt" in plan_of(spread)
    assert_same_rows(spread, pricing.PRICE_AT_SALE_SQL, source)


@pytest.mark.parametrize("block", [1, 3, 200])
def test_pairs_of_large_orders_are_complete(spark, block):
    draw = random.Random(2)
    orders = {f"o{i}": draw.sample(range(40), draw.choice([1, 2, 5, 30])) for i in range(30)}
    bought = spark.createDataFrame([(o, c) for o, courses in orders.items() for c in courses], "orderid string, courseid long")
    expected = Counter(p for courses in orders.values() for p in combinations(sorted(courses), 2))
    assert Counter(map(tuple, course_pairs_in_orders(bought, block).collect())) == expected
    lines = bought.union(bought).union(spark.createDataFrame([("o1", None), ("alone", None)], bought.schema))
    together = {(r.course_a, r.course_b): r for r in courses_bought_together(lines, block).collect()}
    assert {k: r.n_orders for k, r in together.items()} == expected
    a, b = next(iter(together))
    counts = [sum(c in courses for courses in orders.values()) for c in (a, b)]
    assert together[a, b].lift == pytest.approx(expected[a, b] * len(orders) / (counts[0] * counts[1]))


def test_delay_percentiles_equal_sorted_delays(spark):
    draw = random.Random(4)
    delays = [draw.choice([-7200, -1, 0, 0, 59, 60, 3599, 3600, 90_000, 90_001]) for _ in range(237)]
    at = F.date_format(F.timestamp_seconds(F.lit(1_563_700_000) + F.col("delay")), "yyyy-MM-dd HH:mm:ss")
    paid = spark.createDataFrame([(f"o{i}", d) for i, d in enumerate(delays)], "orderid string, delay long")
    pay = paid.select("orderid", at.alias("createtime"))
    cart = paid.withColumn("delay", F.lit(0)).select("orderid", at.alias("createtime")).union(spark.createDataFrame([("unpaid", "2019-07-21 10:00:00"), ("never", "2019-07-32 10:00:00")], pay.schema))
    row = payment_delay(cart, pay).collect()
    in_order = sorted(delays)
    assert [(r.n_orders, r.n_paid, r.median_seconds, r.p95_seconds) for r in row] == [(238, 237, in_order[118], in_order[225])]


def test_stray_payments_match_up_to_the_limit_on_both_sides(spark):
    # Made-up lines around a payment at 10:00:00, on the edges of the ten minutes and beyond.
    lines = [("a", "5.00", "2019-07-21 09:50:00"), ("b", " 5 ", "2019-07-21 10:10:00"), ("b", "5.0", "2019-07-21 10:10:00"), ("c", "5.00", "2019-07-21 10:10:01"), ("d", "5.01", "2019-07-21 10:00:00"), ("e", "5.00", "soon")]
    cart = spark.createDataFrame(lines, "orderid string, sellmoney string, createtime string")
    pay = spark.createDataFrame([("x", "5.00", "2019-07-21 10:00:00"), ("x", "5.00", "2019-07-21 10:00:00"), ("y", None, "2019-07-21 10:00:00"), ("z", "5.00", None)], "orderid string, paymoney string, createtime string")
    found = match_orphan_payments(cart, pay)
    assert sorted((r.orderid, r.n_lines, r.match_orderid, r.gap_seconds) for r in found.collect()) == [("x", 3, "a", 600), ("x", 3, "a", 600), ("y", 0, None, None), ("z", 0, None, None)]


def test_top_lines_are_limited_before_the_shuffle(spark):
    assert plan_of(top_lines_per_course(Shop(spark, data_dir("sf0.001")).cart)).count("WindowGroupLimit") == 2
