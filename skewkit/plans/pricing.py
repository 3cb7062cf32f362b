"""Cart lines against the list price in force when they were logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.functions.amounts import amount, amount_sql
from skewkit.operators.joins import DEFAULT_BROADCAST_BYTES, join
from skewkit.sources.shop import Shop


def list_prices(course: DataFrame) -> DataFrame:
    """One row per course with a price: ``prices``, its lowest valid price in each dump by day.

    A price holds from its day until the next one in the list.
    """
    priced = course.select("courseid", "dt", amount("money").alias("price")).where("dt IS NOT NULL AND price IS NOT NULL")
    daily = priced.groupBy("courseid", "dt").agg(F.min("price").alias("price"))
    return daily.groupBy("courseid").agg(F.array_sort(F.collect_list(F.struct("dt", "price"))).alias("prices"))


def price_at_sale(course: DataFrame, cart: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Every cart line with the latest list price up to its day, and how far below it sold.

    The catalogue is reduced to one row per course first, so no cart line is multiplied
    whatever the number of dumps and repeats; lines of hot courses are never gathered.
    """
    lines = cart.select("courseid", "orderid", "discount", "sellmoney", "dt", "dn")
    priced = join(lines, list_prices(course), ["courseid"], "left", strategy="broadcast", limit_bytes=limit_bytes)
    known = F.filter("prices", lambda p: p["dt"] <= F.col("dt"))
    dated = priced.withColumn("known", known).withColumn("in_force", F.get("known", F.size("known") - 1))
    return dated.select(
        *lines.columns,
        F.col("in_force.dt").alias("price_dt"),
        F.col("in_force.price").cast("double").alias("list_price"),
        (F.col("in_force.price") - amount("sellmoney")).cast("double").alias("price_gap"),
    )


def price_at_sale_job(spark: SparkSession, source: str) -> DataFrame:
    """The source's cart lines with the list price of their day."""
    shop = Shop(spark, source)
    return price_at_sale(shop.course, shop.cart)


PRICE_AT_SALE_SQL = f"""
WITH prices AS (
  SELECT courseid, dt, min({amount_sql('money')}) AS price FROM sale_courses
  WHERE dt IS NOT NULL AND {amount_sql('money')} IS NOT NULL GROUP BY courseid, dt
), lines AS (SELECT *, row_number() OVER () AS line FROM course_shopping_cart),
found AS (
  SELECT l.line, max(p.dt) AS price_dt FROM lines l JOIN prices p ON p.courseid = l.courseid AND p.dt <= l.dt GROUP BY l.line
)
SELECT l.courseid, l.orderid, l.discount, l.sellmoney, l.dt, l.dn, f.price_dt, CAST(p.price AS DOUBLE) AS list_price,
       CAST(p.price - {amount_sql('l.sellmoney')} AS DOUBLE) AS price_gap
FROM lines l LEFT JOIN found f ON f.line = l.line LEFT JOIN prices p ON p.courseid = l.courseid AND p.dt = f.price_dt
"""
