"""Running sales totals kept while the cart log arrives as a stream.

Each micro-batch adds its totals to those of the batch before and stores the sum under its own
number.  A batch that is repeated after a stop starts from the same earlier sum and replaces its
own, so nothing is counted twice, wherever the stop came.  Lines count in their hour however late
they arrive; what is kept grows with hours and sites, not with lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.functions.amounts import amount, amount_sql
from skewkit.functions.text import log_time
from skewkit.session import conf_scope, replace_table, table_exists
from skewkit.sources.shop import CART
from skewkit.streaming.ingest import read_stream, run_stream, table_checkpoint, table_name

TOTALS = "hour string, dn string, n_lines bigint, total decimal(38,2)"


def hourly_sales(cart: DataFrame) -> DataFrame:
    """Lines and amount sold per hour of creation and site; unreadable times are one hour, NULL."""
    hour = F.when(log_time("createtime").isNotNull(), F.substring("createtime", 1, 13))
    return cart.groupBy(hour.alias("hour"), "dn").agg(F.count("*").alias("n_lines"), F.sum(amount("sellmoney")).alias("total"))


def add_batch(batch: DataFrame, number: int, target: str, sums: str) -> None:
    """Add micro-batch ``number`` to the latest sums before it, and make the result the content of ``target``."""
    spark = batch.sparkSession
    spark.catalog.refreshTable(sums)  # an earlier run may have written it from another session
    stored = sorted(r["batch"] for r in spark.table(sums).select("batch").distinct().collect())
    earlier = [b for b in stored if b < number]
    before = spark.table(sums).where(F.col("batch") == (earlier[-1] if earlier else -1)).drop("batch")
    both = before.unionByName(hourly_sales(batch)).groupBy("hour", "dn").agg(F.sum("n_lines").alias("n_lines"), F.sum("total").alias("total"))
    with conf_scope(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        both.withColumn("batch", F.lit(number).cast("bigint")).coalesce(1).write.insertInto(sums, overwrite=True)
    spark.table(sums).where(F.col("batch") == number).drop("batch").write.insertInto(target, overwrite=True)
    # A repeat of this batch needs the sums just before it, but none older.
    for old in earlier[:-1]:
        spark.sql(f"ALTER TABLE {sums} DROP IF EXISTS PARTITION (batch = {old})")


def stream_hourly_sales(spark: SparkSession, source: str, target: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the totals per hour and site in the table ``target`` up to date with the cart log.

    Runs until the available input is consumed; run it again to pick up new files.  A target
    created afresh receives all input.
    """
    target = target or table_name("hourly_sales", source)
    sums = f"{target}_sums"
    if not table_exists(spark, target):
        # The sums first: a target without them would never receive what they held.
        replace_table(spark.createDataFrame([], f"{TOTALS}, batch bigint"), sums, partition_by=["batch"])
        replace_table(spark.createDataFrame([], TOTALS), target)
    lines = read_stream(spark, source, CART, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(lambda batch, number: add_batch(batch, number, target, sums))
    run_stream(writer.option("checkpointLocation", table_checkpoint(spark, target)).trigger(availableNow=True).start())
    for table in (target, sums):
        spark.catalog.refreshTable(table)
    return spark.table(target).select("hour", "dn", "n_lines", F.col("total").cast("double").alias("totalsell"))


def stream_hourly_sales_job(spark: SparkSession, source: str) -> DataFrame:
    """Stream the source's cart log into its totals per hour and site."""
    return stream_hourly_sales(spark, source)


HOURLY_SALES_SQL = f"""
SELECT CASE WHEN regexp_full_match(createtime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
             AND try_strptime(createtime, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN createtime[1:13] END AS hour,
       dn, count(*) AS n_lines, CAST(sum({amount_sql('sellmoney')}) AS DOUBLE) AS totalsell
FROM course_shopping_cart GROUP BY ALL
"""
