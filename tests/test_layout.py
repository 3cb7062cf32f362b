"""File layout of writes: files per partition, surviving partitions, compaction, sizes."""

from __future__ import annotations

import collections
import os
import re

from pyspark.sql import functions as F

from shop_checks import bag, data_dir
from skewkit.operators.layout import compact, export_partitions, hand_out_partitions, write_partitions
from skewkit.plans.jobs import send_orderids
from skewkit.sources.shop import Shop

HOT = {"dt": "20190722", "dn": "webA"}


def _files_by_partition(df) -> dict[tuple[str, str], int]:
    counts = collections.Counter()
    for f in df.inputFiles():
        m = re.search(r"dt=([^/]*)/dn=([^/]*)/", f)
        counts[(m.group(1), m.group(2))] += 1
    return counts


def test_write_partitions_spreads_only_the_hot_partition(spark):
    cart = Shop(spark, data_dir("odd")).cart
    # A partition the input lacks, which must survive the overwrite.
    old = cart.limit(3).withColumn("dt", F.lit("19990101"))
    old.write.mode("overwrite").partitionBy("dt", "dn").saveAsTable("layout_target")
    stored = write_partitions(cart, "layout_target", hot=HOT, shards=5)
    files = _files_by_partition(stored)
    hot = files.pop(("20190722", "webA"))
    assert 2 <= hot <= 5
    assert set(files.values()) == {1}
    assert any(k[0] == "19990101" for k in files)
    assert any(k[1] == "__HIVE_DEFAULT_PARTITION__" for k in files)
    written = stored.where(F.col("dt") != "19990101")
    assert bag(written.collect()) == bag(cart.select(*stored.columns).collect())


def test_compaction_writes_fewer_files_with_same_rows(spark):
    cart = Shop(spark, data_dir("sf0.001")).cart
    cart.repartition(40).write.mode("overwrite").partitionBy("dt", "dn").saveAsTable("many_small")
    before = len(spark.table("many_small").inputFiles())
    out = compact(spark, "many_small", "compacted")
    assert len(out.inputFiles()) < before
    assert bag(out.select(*cart.columns).collect()) == bag(cart.collect())


def test_export_is_safe_to_repeat(spark, scratch):
    cart = Shop(spark, data_dir("sf0.001")).cart.repartition(4)
    target = os.path.join(scratch, "export_twice")
    n1 = export_partitions(cart, ["orderid"], target)
    n2 = export_partitions(cart, ["orderid"], target)
    back = spark.read.parquet(target)
    assert n1 == n2 == cart.count()
    assert bag(back.collect()) == bag(cart.select("orderid").collect())


def test_partitions_are_handed_to_a_callback(spark, scratch):
    cart = Shop(spark, data_dir("sf0.001")).cart.repartition(3)
    folder = os.path.join(scratch, "sent")
    os.makedirs(folder)

    def send(partition, batches):
        with open(os.path.join(folder, str(partition)), "w") as out:
            for batch in batches:
                out.writelines(f"{i}\n" for i in batch["orderid"].to_pylist())

    assert send_orderids(cart, send) == cart.count()
    sent = [line.strip() for name in os.listdir(folder) for line in open(os.path.join(folder, name))]
    assert sorted(os.listdir(folder)) == ["0", "1", "2"]
    assert sorted(sent) == sorted(r.orderid for r in cart.select("orderid").collect())
    assert hand_out_partitions(cart, ["orderid"], lambda partition, batches: None) == len(sent)


def test_small_file_report_counts_files_and_rows(spark):
    from skewkit.plans.jobs import small_file_report

    source = data_dir("odd")
    report = small_file_report(spark, source, database="files_report").collect()
    cart = [r for r in report if r.table_name == "course_shopping_cart"]
    stored = spark.table("files_report.course_shopping_cart")
    assert sum(r.n_rows for r in cart) == Shop(spark, source).cart.count()
    files = _files_by_partition(stored)
    got = {(r.dt or "__HIVE_DEFAULT_PARTITION__", r.dn or "__HIVE_DEFAULT_PARTITION__"): r.n_files for r in cart}
    assert got == dict(files)
    for r in cart:
        assert r.total_bytes > 0 and r.min_file_rows <= r.max_file_rows


def test_row_bounded_layout_spreads_every_large_partition(spark):
    import math

    cart = Shop(spark, data_dir("odd")).cart
    stored = write_partitions(cart, "bounded_target", max_rows_per_file=2000)
    files = _files_by_partition(stored)
    sizes = {}
    for f in stored.inputFiles():
        sizes[f] = spark.read.parquet(f).count()
    assert max(sizes.values()) <= 2000
    counts = {(r.dt or "__HIVE_DEFAULT_PARTITION__", r.dn or "__HIVE_DEFAULT_PARTITION__"): r["count"]
              for r in cart.groupBy("dt", "dn").count().collect()}
    for part, n in counts.items():
        assert files[part] >= math.ceil(n / 2000)
    assert bag(stored.collect()) == bag(cart.select(*stored.columns).collect())
