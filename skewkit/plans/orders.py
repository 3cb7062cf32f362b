"""Reports over orders: courses bought together, time until payment, orders of stray payments, largest discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skewkit.functions.amounts import amount, amount_sql
from skewkit.functions.text import log_time
from skewkit.sources.shop import Shop

#: Courses of one order that are paired in one row; larger orders are split into blocks of so many.
BLOCK_COURSES = 200
#: Delays are totalled per stretch of so many seconds before single ones are looked at.
STRETCH_SECONDS = 3600
#: A stray payment belongs to an order created at most so many seconds away.
MATCH_SECONDS = 600
TOP_LINES = 10


def course_pairs_in_orders(bought: DataFrame, block: int = BLOCK_COURSES) -> DataFrame:
    """Every pair of courses of every order, from distinct (orderid, courseid) rows.

    The courses of an order are dealt into blocks, and each two blocks are paired in a row of
    their own, so a huge order is spread over many tasks.  Ordinary orders have one block.
    """
    large = bought.groupBy("orderid").agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1")
    dealt = bought.join(large, ["orderid"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("courseid"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cells = dealt.withColumn("other", other).select("orderid", "courseid", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    held = cells.groupBy("orderid", "low", "high").agg(F.collect_list(F.struct("courseid", "block")).alias("courses"))
    partners = lambda a: F.filter("courses", lambda b: (b["courseid"] > a["courseid"]) & ((F.col("low") == F.col("high")) | (b["block"] != a["block"])))
    pairs = F.flatten(F.transform("courses", lambda a: F.transform(partners(a), lambda b: F.struct(a["courseid"].alias("course_a"), b["courseid"].alias("course_b")))))
    return held.select(F.explode(pairs).alias("pair")).select("pair.*")


def courses_bought_together(cart: DataFrame, block: int = BLOCK_COURSES) -> DataFrame:
    """Pairs of courses that share an order, with how much more often than by chance they do.

    Pairs are counted in each task before they are shuffled.
    """
    bought = cart.select("orderid", "courseid").where("courseid IS NOT NULL").distinct()
    pairs = course_pairs_in_orders(bought, block).groupBy("course_a", "course_b").agg(F.count("*").alias("n_orders"))
    orders = bought.groupBy("courseid").agg(F.count("*").alias("orders"))
    total = bought.select(F.count_distinct("orderid").alias("total"))
    counts = lambda side: orders.select(F.col("courseid").alias(f"course_{side}"), F.col("orders").alias(f"orders_{side}"))
    both = pairs.join(counts("a"), "course_a").join(counts("b"), "course_b").crossJoin(F.broadcast(total))
    lift = F.col("n_orders").cast("double") * F.col("total") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return both.select("course_a", "course_b", "n_orders", "orders_a", "orders_b", lift.alias("lift"))


def payment_delay(cart: DataFrame, pay: DataFrame) -> DataFrame:
    """Per day of the first cart line: orders, paid orders, and the median and 95th percentile of the delay.

    Percentiles are exact.  Delays are counted per value, and the counts of a day are summed
    by stretches of an hour first, so no task sorts the delays of a whole day.
    """
    first = lambda df, name: df.select("orderid", log_time("createtime").alias("at")).groupBy("orderid").agg(F.min("at").alias(name))
    orders = first(cart, "ordered").where("ordered IS NOT NULL").join(first(pay, "paid"), ["orderid"], "left")
    seconds = F.expr("timestampdiff(SECOND, ordered, paid)")
    counts = orders.groupBy(F.to_date("ordered").alias("day"), seconds.alias("delay")).agg(F.count("*").alias("n"))
    days = counts.groupBy("day").agg(F.sum("n").alias("n_orders"), F.coalesce(F.sum(F.when(F.col("delay").isNotNull(), F.col("n"))), F.lit(0)).alias("n_paid"))

    delays = counts.where("delay IS NOT NULL").withColumn("stretch", F.floor(F.col("delay") / STRETCH_SECONDS))
    upto = lambda keys, order: F.sum("n").over(Window.partitionBy(*keys).orderBy(order))
    stretches = delays.groupBy("day", "stretch").agg(F.sum("n").alias("n"))
    before = stretches.select("day", "stretch", (upto(["day"], "stretch") - F.col("n")).alias("before"))
    ranked = delays.withColumn("within", upto(["day", "stretch"], "delay")).join(before, ["day", "stretch"]).join(days, ["day"])
    reached = (F.col("before") + F.col("within")) * 100
    least = lambda share: F.min(F.when(reached >= share * F.col("n_paid"), F.col("delay")))
    found = ranked.groupBy("day").agg(least(50).alias("median_seconds"), least(95).alias("p95_seconds"))
    return days.join(found, ["day"], "left").select("day", "n_orders", "n_paid", "median_seconds", "p95_seconds")


def match_orphan_payments(cart: DataFrame, pay: DataFrame, within: int = MATCH_SECONDS) -> DataFrame:
    """Each payment whose order has no cart line, with the unpaid line nearest in time that has its amount.

    Lines are totalled per amount and second, and meet the distinct amounts and seconds of the
    payments in stretches of ``within`` seconds and their neighbours.  So the pairs in a
    stretch are bounded by its seconds, however many lines and payments share a price.
    """
    second = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', at)")
    timed = lambda df, money: df.withColumn("amount", amount(money)).withColumn("at", log_time("createtime")).withColumn("second", second).drop("at")
    orphans = timed(pay.join(cart.select("orderid").distinct(), ["orderid"], "left_anti"), "paymoney")
    unpaid = timed(cart.join(pay.select("orderid").distinct(), ["orderid"], "left_anti"), "sellmoney").where("amount IS NOT NULL AND second IS NOT NULL")
    lines = unpaid.groupBy("amount", F.col("second").alias("line_second")).agg(F.count("*").alias("n"), F.min("orderid").alias("line_orderid"))
    lines = lines.withColumn("stretch", F.floor(F.col("line_second") / within))

    asked = orphans.select("amount", "second").where("amount IS NOT NULL AND second IS NOT NULL").distinct()
    stretch = F.floor(F.col("second") / within)
    near = asked.withColumn("stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1))).join(lines, ["amount", "stretch"])
    gap = F.abs(F.col("line_second") - F.col("second"))
    found = near.where(gap <= within).groupBy("amount", "second").agg(F.sum("n").alias("n_lines"), F.min(F.struct(gap.alias("gap"), "line_orderid")).alias("best"))
    return orphans.join(found, ["amount", "second"], "left").select(
        *pay.columns, F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.col("best.line_orderid").alias("match_orderid"), F.col("best.gap").alias("gap_seconds")
    )


def top_lines_per_course(cart: DataFrame, k: int = TOP_LINES) -> DataFrame:
    """The ``k`` distinct lines of each course with the largest discounts; ties by the other columns.

    Each task passes on ``k`` lines of a course at most, so a hot course never meets whole.
    """
    ties = [F.asc_nulls_last(c) for c in ("orderid", "createtime", "sellmoney", "discount", "coursename", "dt", "dn")]
    order = Window.partitionBy("courseid").orderBy(F.desc("amount"), *ties)
    lines = cart.distinct().withColumn("amount", amount("discount")).where("amount IS NOT NULL")
    ranked = lines.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return ranked.select("courseid", "position", "orderid", "coursename", "discount", "sellmoney", "createtime", "dt", "dn")


def courses_bought_together_job(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of courses in the source's orders."""
    return courses_bought_together(Shop(spark, source).cart)


def payment_delay_job(spark: SparkSession, source: str) -> DataFrame:
    """The source's payment delays by day."""
    shop = Shop(spark, source)
    return payment_delay(shop.cart, shop.pay)


def match_orphan_payments_job(spark: SparkSession, source: str) -> DataFrame:
    """Unpaid orders that the source's stray payments may belong to."""
    shop = Shop(spark, source)
    return match_orphan_payments(shop.cart, shop.pay)


def top_lines_per_course_job(spark: SparkSession, source: str) -> DataFrame:
    """The most discounted lines of the source's courses."""
    return top_lines_per_course(Shop(spark, source).cart)


COURSES_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT orderid, courseid FROM course_shopping_cart WHERE courseid IS NOT NULL),
     counts AS (SELECT courseid, count(*) AS n FROM bought GROUP BY courseid),
     pairs AS (
       SELECT a.courseid AS course_a, b.courseid AS course_b, count(*) AS n_orders
       FROM bought a JOIN bought b ON b.orderid = a.orderid AND b.courseid > a.courseid GROUP BY 1, 2
     )
SELECT course_a, course_b, n_orders, a.n AS orders_a, b.n AS orders_b,
       n_orders * (SELECT count(DISTINCT orderid) FROM bought) / CAST(a.n * b.n AS DOUBLE) AS lift
FROM pairs JOIN counts a ON a.courseid = course_a JOIN counts b ON b.courseid = course_b
"""

PAYMENT_DELAY_SQL = r"""
WITH c AS (SELECT orderid, min(try_strptime(createtime, '%Y-%m-%d %H:%M:%S')) AS ordered FROM course_shopping_cart
           WHERE regexp_full_match(createtime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') GROUP BY orderid),
     p AS (SELECT orderid, min(try_strptime(createtime, '%Y-%m-%d %H:%M:%S')) AS paid FROM course_pay
           WHERE regexp_full_match(createtime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') GROUP BY orderid),
     o AS (SELECT CAST(ordered AS DATE) AS day, date_diff('second', ordered, paid) AS delay
           FROM c LEFT JOIN p ON p.orderid = c.orderid WHERE ordered IS NOT NULL)
SELECT day, count(*) AS n_orders, count(delay) AS n_paid,
       quantile_disc(delay, 0.5) AS median_seconds, quantile_disc(delay, 0.95) AS p95_seconds
FROM o GROUP BY day
"""

MATCH_ORPHAN_PAYMENTS_SQL = rf"""
WITH o AS (SELECT row_number() OVER () AS payment, *, {amount_sql('paymoney')} AS amount,
             CASE WHEN regexp_full_match(createtime, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_strptime(createtime, '%Y-%m-%d %H:%M:%S') END AS at
           FROM course_pay WHERE orderid NOT IN (SELECT orderid FROM course_shopping_cart)),
     u AS (SELECT orderid, {amount_sql('sellmoney')} AS amount,
             CASE WHEN regexp_full_match(createtime, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_strptime(createtime, '%Y-%m-%d %H:%M:%S') END AS at
           FROM course_shopping_cart WHERE orderid NOT IN (SELECT orderid FROM course_pay)),
     m AS (SELECT payment, u.orderid, abs(date_diff('second', o.at, u.at)) AS gap FROM o JOIN u ON u.amount = o.amount
           WHERE abs(date_diff('second', o.at, u.at)) <= 600),
     b AS (SELECT payment, count(*) AS n_lines, min({{'gap': gap, 'orderid': orderid}}) AS best FROM m GROUP BY payment)
SELECT o.orderid, discount, paymoney, createtime, dt, dn, coalesce(n_lines, 0) AS n_lines,
       best.orderid AS match_orderid, best.gap AS gap_seconds
FROM o LEFT JOIN b ON b.payment = o.payment
"""

TOP_LINES_PER_COURSE_SQL = f"""
SELECT courseid, row_number() OVER (PARTITION BY courseid ORDER BY {amount_sql('discount')} DESC, orderid NULLS LAST, createtime NULLS LAST,
         sellmoney NULLS LAST, discount NULLS LAST, coursename NULLS LAST, dt NULLS LAST, dn NULLS LAST) AS position,
       orderid, coursename, discount, sellmoney, createtime, dt, dn
FROM (SELECT DISTINCT * FROM course_shopping_cart) WHERE {amount_sql('discount')} IS NOT NULL QUALIFY position <= 10
"""
