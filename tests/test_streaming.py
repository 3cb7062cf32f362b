"""The cart stream appends every row once, across stops and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shop_checks import assert_same_rows, data_dir
from skewkit.sources.shop import Shop
from skewkit.streaming import totals


def test_hourly_totals_survive_stops_and_repeated_batches(spark, scratch):
    source = os.path.join(scratch, "hourly_source")
    folder = os.path.join(source, "course_shopping_cart.parquet")
    odd = data_dir("odd")
    cart = Shop(spark, odd).cart
    bucket = F.abs(F.hash("orderid", "coursename")) % 4
    cart.where(bucket == 0).write.parquet(folder)
    totals.stream_hourly_sales(spark, source, target="hourly_test", max_files_per_trigger=1)
    cart.where(bucket == 1).coalesce(1).write.mode("append").parquet(folder)
    # A stop after the batch was stored and before it was committed: the next run repeats its number.
    number = 1 + max(r["batch"] for r in spark.table("hourly_test_sums").collect())
    totals.add_batch(cart.where(bucket == 1), number, "hourly_test", "hourly_test_sums")
    totals.stream_hourly_sales(spark, source, target="hourly_test")
    cart.where(bucket > 1).write.mode("append").parquet(folder)
    final = totals.stream_hourly_sales(spark, source, target="hourly_test", max_files_per_trigger=1)
    assert_same_rows(final, totals.HOURLY_SALES_SQL, odd)
    assert spark.table("hourly_test_sums").select("batch").distinct().count() <= 2
