"""Data-quality and consistency reports over the raw shop tables.

The logs arrive dirty: repeated rows, late lines, unpaid orders, payments without
carts, payments landing in another partition, prices that change between dumps.  Each
report is a set-based query; semi and anti joins compare keys "in any partition" and
first reduce the other side to its distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewkit.functions.amounts import amount, amount_sql, amount_status
from skewkit.operators.layout import spread
from skewkit.operators.profile import SKETCH_LG_K, approx_distinct

# Amount columns of the shop tables: (table, column).
AMOUNT_COLUMNS = (
    ("sale_courses", "money"),
    ("course_shopping_cart", "discount"),
    ("course_shopping_cart", "sellmoney"),
    ("course_pay", "discount"),
    ("course_pay", "paymoney"),
)

# Parse formats of the cart's creation time and of a day partition.
CREATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_FORMAT = "yyyyMMdd"


def amount_quality(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Per amount column of one table: rows, NULLs, valid and invalid texts, valid total.

    One scan of the table answers every column.
    """
    aggs = []
    for c in columns:
        status = amount_status(c)
        aggs += [
            F.count_if(status == "null").alias(f"{c}__null"),
            F.count_if(status == "valid").alias(f"{c}__valid"),
            F.count_if(status == "invalid").alias(f"{c}__invalid"),
            F.sum(amount(c)).cast("double").alias(f"{c}__total"),
        ]
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
            F.col("__rows").alias("n_rows"), F.col(f"{c}__null").alias("n_null"),
            F.col(f"{c}__valid").alias("n_valid"), F.col(f"{c}__invalid").alias("n_invalid"),
            F.col(f"{c}__total").alias("total"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def amount_quality_report(course: DataFrame, cart: DataFrame, pay: DataFrame) -> DataFrame:
    """Amount quality of every amount column of the three shop tables."""
    tables = {"sale_courses": course, "course_shopping_cart": cart, "course_pay": pay}
    parts = []
    for name, df in tables.items():
        cols = [c for t, c in AMOUNT_COLUMNS if t == name]
        parts.append(amount_quality(df.select(*cols), name, cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_cart_lines(cart: DataFrame) -> DataFrame:
    """Lines logged in a day partition later than the day they were created, with the lag.

    Rows whose creation time or day does not parse are skipped, not failed.
    """
    created = F.to_date(F.try_to_timestamp(F.col("createtime"), F.lit(CREATETIME_FORMAT)))
    logged = F.to_date(F.try_to_timestamp(F.col("dt"), F.lit(DAY_FORMAT)))
    lag = F.datediff(logged, created)
    return cart.withColumn("days_late", lag.cast("int")).where(F.col("days_late") >= 1)


def unpaid_cart_lines(cart: DataFrame, pay: DataFrame) -> DataFrame:
    """Cart lines whose order has no payment in any partition."""
    return cart.join(pay.select("orderid").distinct(), ["orderid"], "left_anti").select(*cart.columns)


def orphan_payments(cart: DataFrame, pay: DataFrame) -> DataFrame:
    """Payments whose order has no cart line in any partition."""
    return pay.join(cart.select("orderid").distinct(), ["orderid"], "left_anti").select(*pay.columns)


def cross_partition_payments(cart: DataFrame, pay: DataFrame) -> DataFrame:
    """Orders whose payment sits in another (dt, dn) partition than a cart line of theirs.

    Both sides are reduced to distinct (order, partition) first, so an order with many
    lines or payments meets the other side as a handful of rows.
    """
    c = cart.select("orderid", F.col("dt").alias("cart_dt"), F.col("dn").alias("cart_dn")).distinct()
    p = pay.select("orderid", F.col("dt").alias("pay_dt"), F.col("dn").alias("pay_dn")).distinct()
    same = F.col("cart_dt").eqNullSafe(F.col("pay_dt")) & F.col("cart_dn").eqNullSafe(F.col("pay_dn"))
    return c.join(p, ["orderid"]).where(~same)


def duplicate_payments(pay: DataFrame) -> DataFrame:
    """Orders with two or more distinct payment rows, with their number and total."""
    distinct_rows = pay.distinct()
    per_order = distinct_rows.groupBy("orderid").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum(amount("paymoney")).cast("double").alias("total_paid"),
    )
    return per_order.where(F.col("n_payments") >= 2)


def courses_without_carts(course: DataFrame, cart: DataFrame) -> DataFrame:
    """Catalogue courses that no cart line names, with their number of catalogue rows."""
    rows = course.groupBy("courseid").agg(F.count(F.lit(1)).alias("n_catalogue_rows"))
    carted = cart.select("courseid").where(F.col("courseid").isNotNull()).distinct()
    return rows.join(carted, ["courseid"], "left_anti")


def unknown_course_carts(course: DataFrame, cart: DataFrame) -> DataFrame:
    """Per non-NULL cart course missing from the catalogue: lines and distinct orders.

    Lines are counted per (course, order) first; only then are known courses removed.
    """
    per_order = (
        cart.where(F.col("courseid").isNotNull())
        .groupBy("courseid", "orderid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = course.select("courseid").distinct()
    unknown = per_order.join(known, ["courseid"], "left_anti")
    return unknown.groupBy("courseid").agg(
        F.sum("n").alias("n_lines"), F.count("orderid").alias("n_orders")
    )


def course_price_changes(course: DataFrame) -> DataFrame:
    """Courses whose valid list price differs between catalogue rows."""
    prices = course.select("courseid", amount("money").alias("price")).where(F.col("price").isNotNull())
    per_course = prices.groupBy("courseid").agg(
        F.count_distinct("price").alias("n_prices"),
        F.min("price").cast("double").alias("min_price"),
        F.max("price").cast("double").alias("max_price"),
    )
    return per_course.where(F.col("n_prices") >= 2)


def latest_course_snapshot(course: DataFrame) -> DataFrame:
    """One catalogue row per course: from its latest day (NULL oldest), then its smallest
    site (NULL last).

    Two aggregations replace a window over each course: first the best site per
    (course, day), then the latest day per course.  Both combine partially, so a course
    with very many catalogue rows never lands whole in one task.
    """
    cols = course.columns
    row = F.struct(*[F.col(c) for c in cols])
    per_day = course.groupBy("courseid", "dt").agg(
        F.min_by(row, F.struct(F.col("dn").isNull(), F.col("dn"))).alias("r")
    )
    latest = per_day.groupBy("courseid").agg(
        F.max_by(F.col("r"), F.struct(F.col("dt").isNotNull(), F.col("dt"))).alias("r")
    )
    return latest.select(*[F.col("r").getField(c).alias(c) for c in cols])


def approx_distinct_orders_per_course(cart: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact lines and a sketched estimate of distinct orders per course.

    The sketch merges partially, so a hot course costs one sketch per task.  It grows with the
    orders it has seen, so the many courses with few orders take little memory.
    """
    return cart.groupBy("courseid").agg(
        F.count(F.lit(1)).alias("n_lines"),
        approx_distinct(F.col("orderid"), lg_k).alias("approx_orders"),
    )


def dedup_cart_lines(cart: DataFrame) -> DataFrame:
    """Cart lines with exact repeats removed (two NULLs equal).

    Equal lines are brought together before they are compared, in as many tasks as the lines
    need: a task that reads a well compressed file would else hold all its lines in memory.
    """
    return spread(cart, *cart.columns).distinct()


# ---------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over views named as the shop tables.

AMOUNT_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       count({amount_sql(c)}) AS n_valid,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {amount_sql(c)} IS NULL) AS n_invalid,
       CAST(sum({amount_sql(c)}) AS DOUBLE) AS total
FROM {t}"""
    for t, c in AMOUNT_COLUMNS
)

LATE_CART_LINES_SQL = """
SELECT * FROM (
  SELECT *, CAST(date_diff('day', CAST(try_strptime(createtime, '%Y-%m-%d %H:%M:%S') AS DATE),
                                  CAST(try_strptime(dt, '%Y%m%d') AS DATE)) AS INTEGER) AS days_late
  FROM course_shopping_cart
) WHERE days_late >= 1
"""

UNPAID_CART_LINES_SQL = """
SELECT c.* FROM course_shopping_cart c
WHERE NOT EXISTS (SELECT 1 FROM course_pay p WHERE p.orderid = c.orderid)
"""

ORPHAN_PAYMENTS_SQL = """
SELECT p.* FROM course_pay p
WHERE NOT EXISTS (SELECT 1 FROM course_shopping_cart c WHERE c.orderid = p.orderid)
"""

CROSS_PARTITION_PAYMENTS_SQL = """
SELECT DISTINCT c.orderid, c.dt AS cart_dt, c.dn AS cart_dn, p.dt AS pay_dt, p.dn AS pay_dn
FROM course_shopping_cart c JOIN course_pay p ON p.orderid = c.orderid
WHERE c.dt IS DISTINCT FROM p.dt OR c.dn IS DISTINCT FROM p.dn
"""

DUPLICATE_PAYMENTS_SQL = f"""
SELECT orderid, count(*) AS n_payments, CAST(sum({amount_sql('paymoney')}) AS DOUBLE) AS total_paid
FROM (SELECT DISTINCT * FROM course_pay) GROUP BY orderid HAVING count(*) >= 2
"""

COURSES_WITHOUT_CARTS_SQL = """
SELECT courseid, count(*) AS n_catalogue_rows FROM sale_courses s
WHERE NOT EXISTS (SELECT 1 FROM course_shopping_cart c WHERE c.courseid = s.courseid)
GROUP BY courseid
"""

UNKNOWN_COURSE_CARTS_SQL = """
SELECT courseid, count(*) AS n_lines, count(DISTINCT orderid) AS n_orders
FROM course_shopping_cart c
WHERE courseid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sale_courses s WHERE s.courseid = c.courseid)
GROUP BY courseid
"""

COURSE_PRICE_CHANGES_SQL = f"""
SELECT courseid, count(DISTINCT price) AS n_prices, CAST(min(price) AS DOUBLE) AS min_price,
       CAST(max(price) AS DOUBLE) AS max_price
FROM (SELECT courseid, {amount_sql('money')} AS price FROM sale_courses)
WHERE price IS NOT NULL GROUP BY courseid HAVING count(DISTINCT price) >= 2
"""

DEDUP_CART_LINES_SQL = "SELECT DISTINCT * FROM course_shopping_cart"
