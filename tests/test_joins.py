"""Join strategies: same rows as the plain join on edge cases, and the intended plans."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shop_checks import bag, data_dir
from skewkit.operators.aggregate import join_key_salts
from skewkit.operators.joins import measure, replicate_rows, salted_join
from skewkit.operators.joins import join as strategy_join
from skewkit.session import conf_scope
from skewkit.sources.shop import Shop

FACT = "k bigint, dt string, v string"
DIM = "k bigint, dt string, name string"


def _plain_and_salted(spark, fact_rows, dim_rows, how, hot, salts=36):
    fact = spark.createDataFrame(fact_rows, FACT)
    dim = spark.createDataFrame(dim_rows, DIM)
    plain = fact.join(dim, ["k", "dt"], how)
    salted = salted_join(fact, dim, ["k", "dt"], how, hot=hot, salts=salts)
    return bag(plain.select(*sorted(plain.columns)).collect()), bag(salted.select(*sorted(plain.columns)).collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_with_one_fact_row(spark, how):
    plain, salted = _plain_and_salted(spark, [(101, "d1", "x")], [(101, "d1", "c101")], how, [101])
    assert plain == salted and len(salted) == 1


def test_hot_key_missing_from_dimension_keeps_fact_key(spark):
    fact_rows, dim_rows = [(101, "d1", "x"), (101, "d1", "y")], [(5, "d1", "c5")]
    plain, salted = _plain_and_salted(spark, fact_rows, dim_rows, "left", [101])
    assert plain == salted
    fact = spark.createDataFrame(fact_rows, FACT)
    dim = spark.createDataFrame(dim_rows, DIM)
    out = salted_join(fact, dim, ["k", "dt"], "left", hot=[101]).collect()
    assert [r.k for r in out] == [101, 101]


def test_duplicate_dimension_keys_fan_out_alike(spark):
    fact = [(101, "d1", "x"), (101, "d1", "x"), (7, "d1", "y"), (None, "d1", "z")]
    dim = [(101, "d1", "a"), (101, "d1", "b"), (7, "d1", "c"), (None, "d1", "n")]
    for how in ("inner", "left"):
        plain, salted = _plain_and_salted(spark, fact, dim, how, [101, 103])
        assert plain == salted


@pytest.mark.parametrize("fact,dim,hot", [([], [(1, "d", "a")], [1]), ([(1, "d", "x")], [], [1]), ([(1, "d", "x")], [(1, "d", "a")], [])])
def test_empty_inputs(spark, fact, dim, hot):
    plain, salted = _plain_and_salted(spark, fact, dim, "left", hot)
    assert plain == salted


def test_dimension_preserving_salted_join_is_refused(spark):
    fact = spark.createDataFrame([(101, "d", "x")], FACT)
    dim = spark.createDataFrame([(101, "d", "a")], DIM)
    for how in ("right", "full", "outer"):
        with pytest.raises(ValueError):
            salted_join(fact, dim, ["k", "dt"], how, hot=[101])


def test_replicate_rows_counts(spark):
    dim = spark.createDataFrame([(101, "d", "a"), (101, "d", "a"), (5, "d", "b"), (None, "d", "c")], DIM)
    out = replicate_rows(dim, "k", [101, 103], 36, name="salt").collect()
    assert len(out) == 2 * 36 + 2
    assert sorted({r.salt for r in out if r.k == 101}) == list(range(36))


keys = st.one_of(st.none(), st.sampled_from([101, 103, 1, 2]))
rows = st.lists(st.tuples(keys, st.sampled_from(["d1", "d2", None]), st.sampled_from(["x", "y"])), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fact=rows, dim=rows, how=st.sampled_from(["inner", "left"]), salts=st.sampled_from([1, 2, 36]))
def test_salted_equals_plain_for_any_rows(spark, fact, dim, how, salts):
    plain, salted = _plain_and_salted(spark, fact, dim, how, [101, 103], salts)
    assert plain == salted


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_falls_back_beyond_the_bound(spark):
    shop = Shop(spark, data_dir("sf0.001"))
    assert not measure(shop.course, limit_bytes=1000).fits
    df = strategy_join(shop.cart, shop.course.select("courseid", "teacherid"), ["courseid"], "left",
                       strategy="broadcast", limit_bytes=1000)
    df.collect()
    assert "BroadcastHashJoin" not in _plan(df)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fact=rows, dim=rows, how=st.sampled_from(["inner", "left"]),
       counts=st.dictionaries(st.sampled_from([101, 103, 1]), st.integers(1, 5), max_size=3))
def test_salted_with_salts_per_key_equals_plain(spark, fact, dim, how, counts):
    f = spark.createDataFrame(fact, FACT)
    d = spark.createDataFrame(dim, DIM)
    plain = f.join(d, ["k", "dt"], how)
    salted = salted_join(f, d, ["k", "dt"], how, hot=counts)
    cols = sorted(plain.columns)
    assert bag(plain.select(*cols).collect()) == bag(salted.select(*cols).collect())


def test_hot_key_salts_spread_keys_above_one_task(spark):
    from skewkit.operators.aggregate import hot_key_salts

    df = spark.createDataFrame([(1,)] * 50 + [(2,)] * 10 + [(3,)] * 5 + [(None,)] * 40, "k bigint")
    assert hot_key_salts(df, "k", rows_per_task=10) == {1: 5}
    assert hot_key_salts(df, "k", rows_per_task=4) == {1: 13, 2: 3, 3: 2}
    assert hot_key_salts(df.limit(0), "k") == {}


def test_salt_plan_matches_brute_force(spark):
    import collections
    import math

    from skewkit.plans.jobs import salt_plan

    source = data_dir("odd")
    cart = spark.read.parquet(f"{source}/course_shopping_cart.parquet").collect()
    counts = collections.Counter(r.courseid for r in cart if r.courseid is not None)
    got = {r.courseid: (r.rows, r.salts, r.rows_per_salt) for r in salt_plan(spark, source, rows_per_task=500).collect()}
    expected = {k: (n, math.ceil(n / 500), math.ceil(n / math.ceil(n / 500))) for k, n in counts.items() if n > 500}
    assert got == expected and expected


@pytest.mark.parametrize("hint", ["BROADCAST", "BROADCASTJOIN", "MAPJOIN"])
def test_sql_broadcast_hints_broadcast_with_auto_broadcast_off(spark, hint):
    from skewkit.plans.jobs import course_pairs, course_pairs_sql
    from skewkit.session import conf_scope

    source = data_dir("sf0.001")
    with conf_scope(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df = course_pairs_sql(spark, source, hint)
        rows = df.collect()
        assert "BroadcastHashJoin" in _plan(df)
    assert bag(rows) == bag(course_pairs(spark, source).collect())


def test_ranged_payments_switch_to_broadcast_at_run_time(spark):
    from skewkit.plans.jobs import ranged_payments
    from skewkit.session import conf_scope

    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    }
    with conf_scope(spark, settings):
        df = ranged_payments(spark, data_dir("sf0.01"))
        static = df._jdf.queryExecution().sparkPlan().toString()
        df.collect()
        final = _plan(df)
    assert "SortMergeJoin" in static
    assert "BroadcastHashJoin" in final


def test_join_keys_may_be_one_name_or_a_list(spark):
    fact = spark.createDataFrame([(1, "d", "x"), (2, "d", "y")], FACT)
    dim = spark.createDataFrame([(1, "d", "a")], DIM)
    for strategy in ("auto", "merge", "broadcast"):
        one = strategy_join(fact, dim.drop("dt"), "k", "left", strategy=strategy)
        many = strategy_join(fact, dim.drop("dt"), ["k"], "left", strategy=strategy)
        assert bag(one.collect()) == bag(many.collect())
    salted = salted_join(fact, dim.drop("dt"), "k", "left", hot=[1], salts=4)
    assert bag(salted.collect()) == bag(fact.join(dim.drop("dt"), "k", "left").collect())


def _formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_filters_and_columns_reach_the_scan(spark):
    from skewkit.plans import jobs

    source = data_dir("sf0.001")
    partition = _formatted(jobs.filter_partition(spark, source))
    assert "EqualTo(dt,20190722)" in partition and "EqualTo(dn,webA)" in partition
    outside = _formatted(jobs.filter_exclude_partition(spark, source))
    assert "PushedFilters: [Or(" in outside
    ranged = _formatted(jobs.filter_key_range(spark, source))
    assert "GreaterThanOrEqual(orderid,odid-1000)" in ranged and "LessThanOrEqual(orderid,odid-1099)" in ranged
    totals = _formatted(jobs.sales_by_course(spark, source))
    assert "ReadSchema: struct<courseid:bigint,sellmoney:string>" in totals


def test_hot_keys_by_share_skip_null_and_cold_keys(spark):
    from skewkit.operators.aggregate import hot_keys

    df = spark.createDataFrame([(1,)] * 30 + [(2,)] * 9 + [(None,)] * 50 + [(3,)] * 11, "k bigint")
    assert sorted(hot_keys(df, "k", min_share=0.1)) == [1, 3]
    assert hot_keys(df.limit(0), "k") == []


def test_a_hot_key_is_spread_beyond_the_broadcast_bound(spark):
    fact = spark.range(8_000).select(F.when(F.col("id") % 4 > 0, 101).otherwise(F.col("id")).alias("courseid"), F.col("id").alias("line"))
    dim = spark.range(0, 8_000).select(F.col("id").alias("courseid"), F.lit("x").alias("name"))
    with conf_scope(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = strategy_join(fact, dim, ["courseid"], "left", strategy="broadcast", limit_bytes=1)
        tasks = joined.where("courseid = 101").select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
        assert joined.where("name IS NOT NULL").count() == 8_000
    assert len(tasks) > 2
    assert max(t["count"] for t in tasks) < 6_000 / 2


def test_salts_follow_the_rows_that_a_join_emits(spark):
    left = spark.createDataFrame([(1,)] * 10 + [(2,)] * 10 + [(None,)] * 50, "k long")
    right = spark.createDataFrame([(1,)] * 10 + [(2,)] + [(3,)] * 90, "k long")
    assert join_key_salts(left, right, "k", rows_per_task=20) == {1: 5}
    assert join_key_salts(left.limit(0), right, "k") == {}
