"""Every job that stores a table can run again in a new session over the same warehouse."""

from __future__ import annotations

import os
import subprocess
import sys

from shop_checks import data_dir

WRITERS = """
import sys
from pyspark.sql import SparkSession
from skewkit.plans import detail, jobs
from skewkit.sources import ingest, paylog
from skewkit.streaming import ingest as streaming

warehouse, source = sys.argv[1:]
spark = (
    SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
    .config("spark.sql.warehouse.dir", warehouse).config("spark.checkpoint.dir", warehouse + "-checkpoints").getOrCreate()
)
for job in (
    ingest.ingest_shop_tables, ingest.ingest_bucketed_facts, paylog.parse_pay_log_job, paylog.pay_log_rejects_job,
    paylog.upsert_pay_delivery_job, streaming.stream_cart_ingest_job, streaming.stream_pay_log_ingest_job,
    jobs.rewrite_cart_partitions, jobs.small_file_report, detail.detail_by_cart_job, detail.detail_by_cart_adaptive_job,
    detail.detail_by_course_job, detail.detail_by_course_sized_files_job, detail.detail_bucketed_job,
):
    print("ROWS", job.__name__, job(spark, source).count())
"""


def test_stored_tables_are_replaced_from_a_new_session(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    runs = []
    for _ in range(2):
        done = subprocess.run(
            [sys.executable, "-c", WRITERS, str(tmp_path / "warehouse"), data_dir("sf0.001")],
            cwd=tmp_path, env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True, timeout=600,
        )
        assert done.returncode == 0, done.stderr[-3000:]
        runs.append([line for line in done.stdout.splitlines() if line.startswith("ROWS")])
    assert len(runs[0]) == 14
    assert runs[0] == runs[1]
