"""Raw JSON logs: read back equal, and load into partitioned tables."""

from __future__ import annotations

import os

from shop_checks import bag, data_dir
from skewkit.sources.schemas import PAY_SCHEMA
from skewkit.sources.shop import Shop, read_json_lines


def _json_source(spark, scratch) -> str:
    source = os.path.join(scratch, "json_logs")
    if not os.path.exists(source):
        shop = Shop(spark, data_dir("odd"))
        for name in ("sale_courses", "course_shopping_cart", "course_pay"):
            shop.table(name).write.json(os.path.join(source, f"{name}.json"))
    return source


def test_payments_written_as_json_read_back_equal(spark, scratch):
    source = _json_source(spark, scratch)
    pay = Shop(spark, data_dir("odd")).pay
    declared = read_json_lines(spark, os.path.join(source, "course_pay.json"), PAY_SCHEMA)
    assert declared.columns == pay.columns
    assert bag(declared.collect()) == bag(pay.collect())
    inferred = read_json_lines(spark, os.path.join(source, "course_pay.json"))
    assert inferred.columns == sorted(pay.columns)
    assert bag(inferred.select(*pay.columns).collect()) == bag(pay.collect())


def test_catalog_table_reads_the_same_by_name_or_current_database(spark):
    from skewkit.plans.jobs import catalog_tables
    from skewkit.sources.shop import read_catalog_table

    names = catalog_tables(spark, data_dir("sf0.001"), database="read_test")
    current = spark.catalog.currentDatabase()
    try:
        by_name = read_catalog_table(spark, names["course_shopping_cart"]).collect()
        by_current = read_catalog_table(spark, "course_shopping_cart", database="read_test").collect()
    finally:
        spark.catalog.setCurrentDatabase(current)
    assert bag(by_name) == bag(by_current) == bag(Shop(spark, data_dir("sf0.001")).cart.collect())


def test_kept_table_is_read_from_the_cache(spark):
    from pyspark import StorageLevel

    from skewkit.operators.layout import keep

    for level in (StorageLevel.MEMORY_AND_DISK, StorageLevel.MEMORY_ONLY):
        cart = keep(Shop(spark, data_dir("sf0.001")).cart, level)
        try:
            assert cart.count() > 0
            assert "InMemoryTableScan" in cart._jdf.queryExecution().executedPlan().toString()
        finally:
            cart.unpersist()


def test_off_heap_caching_without_off_heap_memory_warns(spark):
    import pytest
    from pyspark import StorageLevel

    from skewkit.operators.layout import keep

    cart = Shop(spark, data_dir("sf0.001")).cart
    with pytest.warns(RuntimeWarning, match="OFF_HEAP"):
        kept = keep(cart, StorageLevel.OFF_HEAP)
    kept.unpersist()
