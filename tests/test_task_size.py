"""Work per task and bytes shuffled stay small as the shop tables grow."""

from __future__ import annotations

import itertools

import pytest

from shop_checks import data_dir
from skewkit.operators import layout
from skewkit.plans import quality
from skewkit.session import conf_scope
from skewkit.sources.shop import Shop


def _below(df, node: str) -> str:
    """The part of the optimized plan under the first line that holds ``node``."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    at = next(i for i, line in enumerate(lines) if node in line)
    return "\n".join(itertools.takewhile(lambda line: depth(line) > depth(lines[at]), lines[at + 1 :]))


def test_lines_are_dealt_out_before_repeats_are_removed(spark):
    cart = Shop(spark, data_dir("sf0.001")).cart
    assert "Repartition" in _below(quality.dedup_cart_lines(cart.unionByName(cart)), "Aggregate")
    assert layout.spread(cart, "orderid", rows_per_task=20).rdd.getNumPartitions() == -(-cart.count() // 20)


def test_order_estimates_use_sketches_that_grow_with_their_orders(spark):
    plan = quality.approx_distinct_orders_per_course(Shop(spark, data_dir("sf0.001")).cart)
    assert "hll_sketch_agg" in plan._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("module, write", [
    (layout, lambda spark: layout.write_partitions(Shop(spark, data_dir("sf0.001")).cart, "open_files_rewritten")),
])
def test_partitions_are_written_without_sorting_the_rows(spark, monkeypatch, module, write):
    used = {}
    monkeypatch.setattr(module, "conf_scope", lambda session, settings: used.update(settings) or conf_scope(session, settings))
    assert write(spark).count() == Shop(spark, data_dir("sf0.001")).cart.count()
    assert int(used["spark.sql.maxConcurrentOutputFileWriters"]) > 0
