"""Sales and payment totals over the shop tables.

The cart is large and skewed on course; the catalogue is small but can repeat a course
in several day and site dumps.  Reports that need catalogue attributes first total the
cart per (course, day, site) -- a partial aggregation that collapses hot courses inside
each map task -- and only then join the small totals to the catalogue.  The cart is
never shuffled on its raw rows by course.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewkit.functions.amounts import amount, amount_sql
from skewkit.functions.hashing import fast_hash
from skewkit.functions.salting import hot_key_list, is_hot, register_salt_functions, salt_count
from skewkit.operators.aggregate import hot_key_salts, salted_sum
from skewkit.session import unique_name

AGGREGATION_SALTS = 7


def _as_double(c: str) -> F.Column:
    return F.col(c).cast("double")


def sales_by_course(cart: DataFrame) -> DataFrame:
    """Total sold per course (NULL a group), exact, as a double."""
    return cart.groupBy("courseid").agg(F.sum(amount("sellmoney")).cast("double").alias("totalsell"))


def sales_by_course_salted(cart: DataFrame, salts: int = AGGREGATION_SALTS) -> DataFrame:
    """Total per (course, salt), then per course.  Keys keep their type; equal to the plain total."""
    totals = salted_sum(cart, ["courseid"], amount("sellmoney"), salts=salts, name="totalsell", hash_columns=["orderid"])
    return totals.select("courseid", _as_double("totalsell").alias("totalsell"))


def sales_by_course_auto_salted(cart: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Salt only the courses with more lines than one task should take, each over as many
    salts as its lines need; equal to the plain total."""
    hot = hot_key_salts(cart, "courseid", rows_per_task)
    salt = F.pmod(fast_hash("orderid"), salt_count("courseid", hot, 1))
    salt = F.when(is_hot("courseid", hot_key_list(hot)), salt).otherwise(F.lit(0))
    partial = (
        cart.select("courseid", salt.alias("__salt"), amount("sellmoney").alias("__v"))
        .groupBy("courseid", "__salt")
        .agg(F.sum("__v").alias("__part"))
    )
    return partial.groupBy("courseid").agg(F.sum("__part").cast("double").alias("totalsell"))


# Salted total in SQL.  The inner table sums each salted key; the outer one takes the salts off.
SALTED_SALES_SQL = """
WITH lines AS (SELECT {salt}(CAST(courseid AS STRING), row_hash, {salts}) AS spread_key, amount FROM {cart})
SELECT CAST({unsalt}(spread_key) AS BIGINT) AS courseid, CAST(SUM(subtotal) AS DOUBLE) AS totalsell
FROM (SELECT spread_key, SUM(amount) AS subtotal FROM lines GROUP BY spread_key)
GROUP BY {unsalt}(spread_key)
"""


def sales_by_course_sql_salted(cart: DataFrame, salts: int = AGGREGATION_SALTS) -> DataFrame:
    """The salted total written in SQL, calling registered salt and unsalt functions."""
    spark = cart.sparkSession
    salt_fn, unsalt_fn = register_salt_functions(spark)
    view = unique_name("cart_amounts")
    cart.select(
        "courseid",
        fast_hash("orderid").alias("row_hash"),
        amount("sellmoney").alias("amount"),
    ).createOrReplaceTempView(view)
    return spark.sql(SALTED_SALES_SQL.format(salt=salt_fn, unsalt=unsalt_fn, salts=salts, cart=view))


def cart_totals(cart: DataFrame, keys: Sequence[str] = ("courseid", "dt", "dn")) -> DataFrame:
    """Lines and exact amount per key of the cart: the cart collapsed before any join."""
    return cart.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(amount("sellmoney")).alias("sold")
    )


def course_revenue(course: DataFrame, cart: DataFrame) -> DataFrame:
    """Total sold per (course id, catalogue name); lines match courses in their own partition.

    A line matching two catalogue rows counts once per row, as the join would count it.
    """
    totals = cart_totals(cart)
    matched = totals.join(course.select("courseid", "dt", "dn", "coursename"), ["courseid", "dt", "dn"])
    return matched.groupBy("courseid", "coursename").agg(F.sum("sold").cast("double").alias("totalsell"))


def _credit_by(course: DataFrame, cart: DataFrame, attribute: str) -> DataFrame:
    """Credit each cart line once to every distinct non-NULL ``attribute`` of its course rows
    in the same partition; lines and amount per attribute value."""
    owners = (
        course.select("courseid", "dt", "dn", attribute).where(F.col(attribute).isNotNull()).distinct()
    )
    credited = cart_totals(cart).join(owners, ["courseid", "dt", "dn"])
    return credited.groupBy(attribute).agg(
        F.sum("n_lines").alias("n_lines"), F.sum("sold").cast("double").alias("totalsell")
    )


def teacher_revenue(course: DataFrame, cart: DataFrame) -> DataFrame:
    """Lines and amount per teacher; a line counts once per distinct teacher of its course."""
    return _credit_by(course, cart, "teacherid")


def subject_sales(course: DataFrame, cart: DataFrame) -> DataFrame:
    """Lines and amount per subject; a line counts once per distinct subject of its course."""
    return _credit_by(course, cart, "edusubjectid")


def daily_site_revenue(cart: DataFrame) -> DataFrame:
    """Lines, distinct orders and amount per (dt, dn) partition of the cart.

    The distinct count is planned as a grouping on (dt, dn, orderid) first, so even the
    hot partition is spread by order before it is counted.
    """
    return cart.groupBy("dt", "dn").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("orderid").alias("n_orders"),
        F.sum(amount("sellmoney")).cast("double").alias("totalsell"),
    )


def order_payment_by_course(cart: DataFrame, pay: DataFrame, orderid: str = "odid-0") -> DataFrame:
    """Payments of one order summed per course of its lines; a payment counts once per line.

    The order filter is applied to both sides, so both scans push it down.
    """
    one_pay = pay.where(F.col("orderid") == orderid).select("orderid", "paymoney")
    one_cart = cart.where(F.col("orderid") == orderid).select("orderid", "courseid")
    return (
        one_pay.join(one_cart, ["orderid"])
        .groupBy("courseid")
        .agg(F.sum(amount("paymoney")).cast("double").alias("coursepay"))
    )


def course_conversion(cart: DataFrame, pay: DataFrame) -> DataFrame:
    """Per course: lines, lines of orders paid in any partition, and their share.

    Lines are first counted per (course, order); the paid flag then joins on order,
    which spreads evenly, never on the skewed course.
    """
    per_order = cart.groupBy("courseid", "orderid").agg(F.count(F.lit(1)).alias("n"))
    paid = pay.select("orderid").distinct().withColumn("paid", F.lit(True))
    flagged = per_order.join(paid, ["orderid"], "left")
    out = flagged.groupBy("courseid").agg(
        F.sum("n").alias("n_lines"),
        F.sum(F.when(F.col("paid"), F.col("n")).otherwise(F.lit(0))).alias("n_paid_lines"),
    )
    return out.withColumn("paid_share", F.col("n_paid_lines") / F.col("n_lines"))


def order_reconciliation(cart: DataFrame, pay: DataFrame) -> DataFrame:
    """Per order found in either table: lines, payments, amount sold, amount paid, difference.

    Each side is totalled per order before the full outer join, so the join meets one
    row per order from each side.
    """
    sold = cart.groupBy("orderid").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(amount("sellmoney")).alias("sold")
    )
    paid = pay.groupBy("orderid").agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum(amount("paymoney")).alias("paid")
    )
    both = sold.join(paid, ["orderid"], "full")
    return both.select(
        "orderid",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("n_payments", F.lit(0)).alias("n_payments"),
        F.col("sold").cast("double").alias("sold"),
        F.col("paid").cast("double").alias("paid"),
        (F.col("paid") - F.col("sold")).cast("double").alias("diff"),
    )


# ---------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over views named as the shop tables.

SALES_BY_COURSE_SQL = f"""
SELECT courseid, CAST(sum({amount_sql('sellmoney')}) AS DOUBLE) AS totalsell
FROM course_shopping_cart GROUP BY courseid
"""

COURSE_REVENUE_SQL = f"""
SELECT c.courseid, s.coursename, CAST(sum({amount_sql('c.sellmoney')}) AS DOUBLE) AS totalsell
FROM course_shopping_cart c
JOIN sale_courses s ON s.courseid = c.courseid AND s.dt = c.dt AND s.dn = c.dn
GROUP BY c.courseid, s.coursename
"""

TEACHER_REVENUE_SQL = f"""
SELECT o.teacherid, count(*) AS n_lines, CAST(sum({amount_sql('c.sellmoney')}) AS DOUBLE) AS totalsell
FROM course_shopping_cart c
JOIN (SELECT DISTINCT courseid, dt, dn, teacherid FROM sale_courses WHERE teacherid IS NOT NULL) o
  ON o.courseid = c.courseid AND o.dt = c.dt AND o.dn = c.dn
GROUP BY o.teacherid
"""

SUBJECT_SALES_SQL = f"""
SELECT o.edusubjectid, count(*) AS n_lines, CAST(sum({amount_sql('c.sellmoney')}) AS DOUBLE) AS totalsell
FROM course_shopping_cart c
JOIN (SELECT DISTINCT courseid, dt, dn, edusubjectid FROM sale_courses WHERE edusubjectid IS NOT NULL) o
  ON o.courseid = c.courseid AND o.dt = c.dt AND o.dn = c.dn
GROUP BY o.edusubjectid
"""

DAILY_SITE_REVENUE_SQL = f"""
SELECT dt, dn, count(*) AS n_lines, count(DISTINCT orderid) AS n_orders,
       CAST(sum({amount_sql('sellmoney')}) AS DOUBLE) AS totalsell
FROM course_shopping_cart GROUP BY dt, dn
"""

ORDER_PAYMENT_BY_COURSE_SQL = f"""
SELECT c.courseid, CAST(sum({amount_sql('p.paymoney')}) AS DOUBLE) AS coursepay
FROM course_pay p JOIN course_shopping_cart c ON c.orderid = p.orderid
WHERE p.orderid = 'odid-0' GROUP BY c.courseid
"""

COURSE_CONVERSION_SQL = """
SELECT c.courseid, count(*) AS n_lines,
       count(*) FILTER (WHERE p.orderid IS NOT NULL) AS n_paid_lines,
       CAST(count(*) FILTER (WHERE p.orderid IS NOT NULL) AS DOUBLE) / count(*) AS paid_share
FROM course_shopping_cart c
LEFT JOIN (SELECT DISTINCT orderid FROM course_pay) p ON p.orderid = c.orderid
GROUP BY c.courseid
"""

ORDER_RECONCILIATION_SQL = f"""
WITH s AS (SELECT orderid, count(*) AS n_lines, sum({amount_sql('sellmoney')}) AS sold
           FROM course_shopping_cart GROUP BY orderid),
     p AS (SELECT orderid, count(*) AS n_payments, sum({amount_sql('paymoney')}) AS paid
           FROM course_pay GROUP BY orderid)
SELECT coalesce(s.orderid, p.orderid) AS orderid, coalesce(s.n_lines, 0) AS n_lines,
       coalesce(p.n_payments, 0) AS n_payments, CAST(s.sold AS DOUBLE) AS sold,
       CAST(p.paid AS DOUBLE) AS paid, CAST(p.paid - s.sold AS DOUBLE) AS diff
FROM s FULL OUTER JOIN p ON s.orderid = p.orderid
"""
