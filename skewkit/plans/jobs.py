"""Ready-made jobs over the shop tables.

Each job takes a session and a *source* (a folder of ``<table>.parquet`` datasets or a
catalog database, see ``skewkit.sources.shop``), reads the whole tables it needs and
returns a DataFrame.  Jobs that store a result write it to the catalog table named by
``target`` and return that table as stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.functions.hashing import md5_prefix_hash
from skewkit.functions.salting import salt_key, unsalt_key
from skewkit.operators import aggregate, joins, layout, profile, relational
from skewkit.plans import quality, revenue
from skewkit.session import run_concurrently, shared_dir, unique_name
from skewkit.sources.schemas import CART_SCHEMA, COURSE_SCHEMA, PAY_SCHEMA
from skewkit.sources.shop import CART, COURSE, PAY, Shop, is_path, read_catalog_table, table_path

# The shop's known hot courses and hot partition.
HOT_COURSES = (101, 103)
HOT_PARTITION = {"dt": "20190722", "dn": "webA"}
JOIN_SALTS = 36
KEY_SALTS = 7
SHARDS = 5
# Columns whose md5 row hash drives repeatable salts, shards and samples.
ROW_HASH_COLUMNS = ("orderid", "coursename", "sellmoney")
# The order looked up, and the order id range kept, by the filter jobs.
LOOKUP_ORDER = "odid-0"
ORDER_RANGE = ("odid-1000", "odid-1099")
LIMIT_ROWS = 10_000
RAW_DATABASE = "shop_raw"


def _shop(spark: SparkSession, source: str) -> Shop:
    return Shop(spark, source)


# ---------------------------------------------------------------------------------------
# Filters, projections, splits


def filter_key_equals(spark: SparkSession, source: str, orderid: str = LOOKUP_ORDER) -> DataFrame:
    """All cart lines of one order; the equality is pushed into the scan."""
    return relational.filter_key_equals(_shop(spark, source).cart, "orderid", orderid)


def filter_key_range(
    spark: SparkSession, source: str, low: str = ORDER_RANGE[0], high: str = ORDER_RANGE[1]
) -> DataFrame:
    """Payments whose order id lies in a text range, inclusive; the range is pushed into the scan."""
    return relational.filter_key_range(_shop(spark, source).pay, "orderid", low, high)


def filter_partition(spark: SparkSession, source: str) -> DataFrame:
    """Cart lines of the hot (day, site) partition."""
    return relational.filter_partition(_shop(spark, source).cart, HOT_PARTITION)


def filter_exclude_partition(spark: SparkSession, source: str) -> DataFrame:
    """Cart lines outside the hot partition, NULL partitions included: the exact complement."""
    return relational.filter_exclude_partition(_shop(spark, source).cart, HOT_PARTITION)


def split_hot_keys(spark: SparkSession, source: str) -> DataFrame:
    """Every cart line flagged hot (courses 101 and 103) or not; the flag is never NULL."""
    return relational.split_hot_keys(_shop(spark, source).cart, "courseid", HOT_COURSES)


def union_all(spark: SparkSession, source: str) -> DataFrame:
    """The hot-course and other cart lines appended by column name: the cart again, repeats kept."""
    hot, cold = relational.hot_and_cold(_shop(spark, source).cart, "courseid", HOT_COURSES)
    return relational.union_all(hot, cold)


def rename_clashing_columns(spark: SparkSession, source: str) -> DataFrame:
    """Cart lines ready to join payments: discount and createtime prefixed, the cart's course name dropped."""
    cart = relational.prefix_columns(_shop(spark, source).cart, "cart_", ["discount", "createtime"])
    return cart.drop("coursename").select(
        "courseid", "orderid", "cart_discount", "sellmoney", "cart_createtime", "dt", "dn"
    )


def conform_course_schema(spark: SparkSession, source: str) -> DataFrame:
    """Catalogue rows in the declared 15-column schema, matched by name."""
    return relational.conform_schema(_shop(spark, source).course, COURSE_SCHEMA)


def limit_rows(spark: SparkSession, source: str, n: int = LIMIT_ROWS) -> DataFrame:
    """An arbitrary ``n`` cart lines, a sub-bag of the cart."""
    return relational.limit_rows(_shop(spark, source).cart, n)


def sample_rows(spark: SparkSession, source: str, modulus: int = 10) -> DataFrame:
    """A repeatable one-in-``modulus`` sample of cart lines by md5 row hash."""
    return relational.sample_by_hash(_shop(spark, source).cart, ROW_HASH_COLUMNS, modulus)


# ---------------------------------------------------------------------------------------
# Salts and shards


def salt_key_job(spark: SparkSession, source: str, salts: int = KEY_SALTS) -> DataFrame:
    """Each line's course id prefixed with a repeatable salt in ``0 .. salts-1``."""
    cart = _shop(spark, source).cart
    salt = F.pmod(md5_prefix_hash(*ROW_HASH_COLUMNS), F.lit(salts))
    return cart.select("orderid", "courseid", salt_key("courseid", salt).alias("salted_key"))


def unsalt_key_job(spark: SparkSession, source: str, salts: int = KEY_SALTS) -> DataFrame:
    """Salted course ids next to the text after their first underscore and the original id."""
    salted = salt_key_job(spark, source, salts)
    return salted.select("salted_key", unsalt_key("salted_key").alias("unsalted_key"), "courseid")


def assign_shard(spark: SparkSession, source: str) -> DataFrame:
    """A writer shard per cart line: 0 to 4 in the hot partition, 0 elsewhere."""
    return layout.assign_shard(_shop(spark, source).cart, HOT_PARTITION, SHARDS, ROW_HASH_COLUMNS)


def salt_rows(spark: SparkSession, source: str, salts: int = JOIN_SALTS) -> DataFrame:
    """A join salt per cart line: 0 to 35 for the hot courses, 0 otherwise."""
    salt = F.pmod(md5_prefix_hash(*ROW_HASH_COLUMNS), F.lit(salts))
    return joins.salt_rows(_shop(spark, source).cart, "courseid", HOT_COURSES, salts, salt=salt, name="salt")


def replicate_rows(spark: SparkSession, source: str, salts: int = JOIN_SALTS) -> DataFrame:
    """Catalogue rows of the hot courses once per salt, other rows once with salt 0."""
    return joins.replicate_rows(_shop(spark, source).course, "courseid", HOT_COURSES, salts, name="salt")


# ---------------------------------------------------------------------------------------
# Joins


_COURSE_CART_COLUMNS = ("courseid", "dt", "dn", "orderid", "sellmoney", "coursename", "money")


def _course_cart(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    shop = _shop(spark, source)
    lines = shop.cart.select("courseid", "dt", "dn", "orderid", "sellmoney")
    courses = shop.course.select("courseid", "dt", "dn", "coursename", "money")
    return lines, courses


def join_course_cart_inner(spark: SparkSession, source: str) -> DataFrame:
    """Cart lines with their catalogue rows of the same course, day and site."""
    lines, courses = _course_cart(spark, source)
    return lines.join(courses, ["courseid", "dt", "dn"], "inner").select(*_COURSE_CART_COLUMNS)


def join_course_cart_right(spark: SparkSession, source: str) -> DataFrame:
    """Every cart line, with its catalogue rows where they exist (the course side is the
    optional one, so the cart stays on the left)."""
    lines, courses = _course_cart(spark, source)
    return lines.join(courses, ["courseid", "dt", "dn"], "left").select(*_COURSE_CART_COLUMNS)


def course_pairs_salted(spark: SparkSession, source: str, salts: int = JOIN_SALTS) -> DataFrame:
    """The inner course-cart join with the hot courses spread over ``salts`` tasks."""
    lines, courses = _course_cart(spark, source)
    pairs = joins.salted_join(lines, courses, ["courseid", "dt", "dn"], "inner", hot=HOT_COURSES, salts=salts)
    return pairs.select(*_COURSE_CART_COLUMNS)


def course_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Each cart line paired with its course's catalogue rows; the catalogue is measured
    and broadcast when it fits, else both sides are shuffled."""
    shop = _shop(spark, source)
    lines = shop.cart.select(F.col("courseid").alias("cart_courseid"))
    ids = shop.course.select("courseid")
    cond = F.col("cart_courseid") == F.col("courseid")
    dim = F.broadcast(ids) if joins.measure(ids).fits else ids.hint("merge")
    return lines.join(dim, cond, "inner").select("courseid", "cart_courseid")


# Spellings Spark SQL accepts for a broadcast hint.
BROADCAST_HINTS = ("BROADCAST", "BROADCASTJOIN", "MAPJOIN")

COURSE_PAIRS_HINTED_SQL = """
SELECT /*+ {hint}(s) */ s.courseid, c.courseid AS cart_courseid
FROM {cart} c JOIN {course} s ON s.courseid = c.courseid
"""


def course_pairs_sql(spark: SparkSession, source: str, hint: str = "BROADCAST") -> DataFrame:
    """``course_pairs`` written in SQL with a join hint on the catalogue side.

    The hint is one of ``BROADCAST_HINTS`` when the catalogue ids are measured to fit,
    and ``MERGE`` otherwise, so SQL users get the same size check as the DataFrame API.
    """
    if hint.upper() not in BROADCAST_HINTS:
        raise ValueError(f"not a broadcast hint: {hint}")
    shop = _shop(spark, source)
    cart_view, course_view = unique_name("cart"), unique_name("course")
    shop.cart.select("courseid").createOrReplaceTempView(cart_view)
    ids = shop.course.select("courseid")
    ids.createOrReplaceTempView(course_view)
    chosen = hint.upper() if joins.measure(ids).fits else "MERGE"
    return spark.sql(COURSE_PAIRS_HINTED_SQL.format(hint=chosen, cart=cart_view, course=course_view))


def cart_payments(spark: SparkSession, source: str) -> DataFrame:
    """Every cart line with the payments of its order in any partition, unpaid lines kept."""
    shop = _shop(spark, source)
    return shop.cart.select("orderid", "courseid", "sellmoney").join(
        shop.pay.select("orderid", "paymoney"), ["orderid"], "left"
    )


def ranged_payments(
    spark: SparkSession, source: str, low: str = ORDER_RANGE[0], high: str = ORDER_RANGE[1]
) -> DataFrame:
    """Payments of an order id range joined to every cart line.

    The range is a pushed-down filter on the payment scan; the filtered side is small
    at run time, where adaptive execution can switch the join to a broadcast.
    """
    shop = _shop(spark, source)
    pays = shop.pay.where(F.col("orderid").between(low, high)).select(
        "orderid", F.col("discount").alias("pay_discount"), "paymoney",
        F.col("createtime").alias("pay_createtime"), F.col("dt").alias("pay_dt"), F.col("dn").alias("pay_dn"),
    )
    lines = shop.cart.select(
        "orderid", "courseid", F.col("discount").alias("cart_discount"), "sellmoney",
        F.col("createtime").alias("cart_createtime"), "dt", "dn",
    )
    return lines.join(pays, ["orderid"], "left").select(
        "orderid", "pay_discount", "paymoney", "pay_createtime", "pay_dt", "pay_dn",
        "courseid", "cart_discount", "sellmoney", "cart_createtime", "dt", "dn",
    )


# ---------------------------------------------------------------------------------------
# Aggregations and reports


def key_frequency(spark: SparkSession, source: str) -> DataFrame:
    """Cart lines per course id, NULL a group of its own."""
    return aggregate.key_counts(_shop(spark, source).cart, "courseid")


def top_keys(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The ``k`` course ids with the most cart lines, ranked."""
    return aggregate.top_keys(_shop(spark, source).cart, "courseid", k).select(
        F.col("rank").cast("int").alias("rank"), "courseid", "n"
    )


def sales_by_course(spark: SparkSession, source: str) -> DataFrame:
    """Exact total sold per course."""
    return revenue.sales_by_course(_shop(spark, source).cart)


def sales_by_course_salted(spark: SparkSession, source: str) -> DataFrame:
    """The total sold per course through per-(course, salt) partial sums."""
    return revenue.sales_by_course_salted(_shop(spark, source).cart, KEY_SALTS)


def sales_by_course_auto_salted(spark: SparkSession, source: str) -> DataFrame:
    """The total sold per course, salting only the courses the counts show to be hot."""
    return revenue.sales_by_course_auto_salted(_shop(spark, source).cart)


def sales_by_course_sql_salted(spark: SparkSession, source: str) -> DataFrame:
    """The salted total per course written in SQL with registered salt functions."""
    return revenue.sales_by_course_sql_salted(_shop(spark, source).cart, KEY_SALTS)


def course_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Total sold per course id and catalogue name, lines matched in their own partition."""
    shop = _shop(spark, source)
    return revenue.course_revenue(shop.course, shop.cart)


def teacher_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Lines and amount credited to each teacher of the course, in the same partition."""
    shop = _shop(spark, source)
    return revenue.teacher_revenue(shop.course, shop.cart)


def subject_sales(spark: SparkSession, source: str) -> DataFrame:
    """Lines and amount credited to each subject of the course, in the same partition."""
    shop = _shop(spark, source)
    return revenue.subject_sales(shop.course, shop.cart)


def daily_site_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Lines, distinct orders and amount per (day, site) partition of the cart."""
    return revenue.daily_site_revenue(_shop(spark, source).cart)


def order_payment_by_course(spark: SparkSession, source: str, orderid: str = LOOKUP_ORDER) -> DataFrame:
    """One order's payments summed per course of its lines."""
    shop = _shop(spark, source)
    return revenue.order_payment_by_course(shop.cart, shop.pay, orderid)


def course_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Per course: lines, lines of paid orders, and their share."""
    shop = _shop(spark, source)
    return revenue.course_conversion(shop.cart, shop.pay)


def order_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Per order: lines, payments, amount sold, amount paid and the difference."""
    shop = _shop(spark, source)
    return revenue.order_reconciliation(shop.cart, shop.pay)


def amount_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Missing, valid and malformed values and the valid total of every amount column."""
    shop = _shop(spark, source)
    return quality.amount_quality_report(shop.course, shop.cart, shop.pay)


def late_cart_lines(spark: SparkSession, source: str) -> DataFrame:
    """Cart lines logged days after they were created, with the lag."""
    return quality.late_cart_lines(_shop(spark, source).cart)


def unpaid_cart_lines(spark: SparkSession, source: str) -> DataFrame:
    """Cart lines whose order has no payment anywhere."""
    shop = _shop(spark, source)
    return quality.unpaid_cart_lines(shop.cart, shop.pay)


def orphan_payments(spark: SparkSession, source: str) -> DataFrame:
    """Payments whose order has no cart line anywhere."""
    shop = _shop(spark, source)
    return quality.orphan_payments(shop.cart, shop.pay)


def cross_partition_payments(spark: SparkSession, source: str) -> DataFrame:
    """Orders paid in another (day, site) partition than a cart line of theirs."""
    shop = _shop(spark, source)
    return quality.cross_partition_payments(shop.cart, shop.pay)


def duplicate_payments(spark: SparkSession, source: str) -> DataFrame:
    """Orders paid more than once with differing payment rows."""
    return quality.duplicate_payments(_shop(spark, source).pay)


def courses_without_carts(spark: SparkSession, source: str) -> DataFrame:
    """Catalogue courses that no cart line names."""
    shop = _shop(spark, source)
    return quality.courses_without_carts(shop.course, shop.cart)


def unknown_course_carts(spark: SparkSession, source: str) -> DataFrame:
    """Cart lines and orders per course id missing from the catalogue."""
    shop = _shop(spark, source)
    return quality.unknown_course_carts(shop.course, shop.cart)


def course_price_changes(spark: SparkSession, source: str) -> DataFrame:
    """Courses whose valid list price differs between catalogue dumps."""
    return quality.course_price_changes(_shop(spark, source).course)


def latest_course_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """One current catalogue row per course, from its latest dump."""
    return quality.latest_course_snapshot(_shop(spark, source).course)


def approx_distinct_orders_per_course(spark: SparkSession, source: str) -> DataFrame:
    """Exact lines and estimated distinct orders per course."""
    return quality.approx_distinct_orders_per_course(_shop(spark, source).cart)


def dedup_cart_lines(spark: SparkSession, source: str) -> DataFrame:
    """The cart without exact repeats."""
    return quality.dedup_cart_lines(_shop(spark, source).cart)


# ---------------------------------------------------------------------------------------
# Profiles and statistics


def _tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    shop = _shop(spark, source)
    return {COURSE: shop.course, CART: shop.cart, PAY: shop.pay}


def _key_pairs(spark: SparkSession, source: str) -> list[tuple[str, str, DataFrame]]:
    shop = _shop(spark, source)
    return [
        (CART, "courseid", shop.cart),
        (COURSE, "courseid", shop.course),
        (PAY, "orderid", shop.pay),
        (CART, "orderid", shop.cart),
    ]


def partition_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rows per (day, site) partition of each shop table and the partition's share."""
    return profile.partition_shares(_tables(spark, source))


def hot_keys_exact(spark: SparkSession, source: str, min_share: float = 0.01) -> DataFrame:
    """Every key holding at least ``min_share`` of its table, for four table and key pairs."""
    return profile.hot_keys_exact(_key_pairs(spark, source), min_share)


def sampled_hot_keys(spark: SparkSession, source: str, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """The ten most frequent keys of a 10% sample, for four table and key pairs."""
    return profile.sampled_hot_keys(_key_pairs(spark, source), fraction, 10, seed)


def join_key_fanout(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """Courses whose cart-to-catalogue join emits the most rows: the keys to salt first."""
    shop = _shop(spark, source)
    fanout = profile.join_fanout(shop.cart.select("courseid"), shop.course.select("courseid"), "courseid", k)
    return fanout.select(
        "rank", "courseid", F.col("left_rows").alias("cart_rows"),
        F.col("right_rows").alias("course_rows"), "output_rows",
    )


def salt_plan(spark: SparkSession, source: str, rows_per_task: int | None = None) -> DataFrame:
    """Courses with more cart lines than one task should take, and the salts each needs."""
    return aggregate.salt_plan(_shop(spark, source).cart, "courseid", rows_per_task)


def hot_partition_lines(spark: SparkSession, source: str, min_share: float = 0.1, k: int = 5) -> DataFrame:
    """The largest courses inside each cart partition that holds at least ``min_share`` of
    all lines: whether one course or the whole partition makes it hot."""
    return profile.hot_partition_keys(_shop(spark, source).cart, "courseid", ("dt", "dn"), min_share, k)


def small_file_report(spark: SparkSession, source: str, database: str = "shop") -> DataFrame:
    """Load the shop logs into tables partitioned by (dt, dn), then report files, rows and
    bytes per partition of each stored table, to pick partitions to compact or spread."""
    from skewkit.sources.ingest import SHOP_LOGS, ingest_shop_tables

    ingest_shop_tables(spark, source, database=database)
    parts = [profile.partition_files(spark.table(f"{database}.{n}"), n) for n in SHOP_LOGS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_tables(spark: SparkSession, source: str, database: str = RAW_DATABASE) -> dict[str, str]:
    """Catalog names of the shop tables of ``source``.

    A folder's datasets are named as external tables in ``database`` (files are neither
    copied nor moved); a database source already holds them.
    """
    if not is_path(source):
        return {n: f"{source}.{n}" for n in (COURSE, CART, PAY)}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = {}
    for n in (COURSE, CART, PAY):
        name = f"{database}.{n}"
        profile.register_external(spark, name, table_path(source, n))
        names[n] = name
    return names


def table_stats(spark: SparkSession, source: str, database: str = RAW_DATABASE) -> DataFrame:
    """Publish each shop table's row count and stored size to the catalog; read them back."""
    names = catalog_tables(spark, source, database)
    run_concurrently([lambda n=n: profile.analyze_table(spark, n) for n in names.values()])
    parts = [
        profile.catalog_statistics(spark, name).withColumn("table_name", F.lit(short))
        for short, name in names.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_stats(spark: SparkSession, source: str, database: str = RAW_DATABASE) -> DataFrame:
    """Exact column profile of every shop table; column statistics are also published."""
    names = catalog_tables(spark, source, database)
    run_concurrently([lambda n=n: profile.analyze_table(spark, n, columns=[]) for n in names.values()])
    return profile.column_stats({s: spark.table(n) for s, n in names.items()}, exact=True)


def column_stats_approx(spark: SparkSession, source: str) -> DataFrame:
    """The column profile of the shop tables with sketched distinct counts."""
    return profile.column_stats(_tables(spark, source), exact=False)


def read_shop_table(spark: SparkSession, source: str, database: str = RAW_DATABASE) -> DataFrame:
    """The cart read from the catalog, by its qualified name."""
    names = catalog_tables(spark, source, database)
    return read_catalog_table(spark, names[CART])


# ---------------------------------------------------------------------------------------
# Writes, caching and export


def rewrite_cart_partitions(spark: SparkSession, source: str, target: str = "dynamic_csc") -> DataFrame:
    """Rewrite the cart into ``target`` by (dt, dn): one file per partition, up to five for
    the hot partition; partitions of ``target`` that the cart lacks are kept.  Returns
    the partitions just written, as stored."""
    cart = _shop(spark, source).cart
    stored = layout.write_partitions(cart, target, ("dt", "dn"), hot=HOT_PARTITION, shards=SHARDS)
    written = cart.select("dt", "dn").distinct()
    same = stored["dt"].eqNullSafe(written["dt"]) & stored["dn"].eqNullSafe(written["dn"])
    return stored.join(written, same, "left_semi")


def send_orderids(cart: DataFrame, send: Callable, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> int:
    """Keep the cart for reuse, hand each partition's order ids to ``send(partition, batches)``
    and release the cart; returns how many ids were sent."""
    cart = layout.keep(cart, level)
    try:
        return layout.hand_out_partitions(cart, ["orderid"], send)
    finally:
        cart.unpersist()


def cache_and_export_orderids(
    spark: SparkSession,
    source: str,
    target_dir: str | None = None,
    level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> DataFrame:
    """Keep the cart for reuse, export each partition's order ids through a per-partition
    writer, release the cart, and return the exported ids as read back."""
    target_dir = target_dir or shared_dir(spark, "export", unique_name("orderids"))
    cart = layout.keep(_shop(spark, source).cart, level)
    try:
        layout.export_partitions(cart, ["orderid"], target_dir)
    finally:
        cart.unpersist()
    return spark.read.parquet(target_dir)


# ---------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over views named as the shop tables.

FILTER_KEY_EQUALS_SQL = "SELECT * FROM course_shopping_cart WHERE orderid = 'odid-0'"
FILTER_KEY_RANGE_SQL = "SELECT * FROM course_pay WHERE orderid BETWEEN 'odid-1000' AND 'odid-1099'"
FILTER_PARTITION_SQL = "SELECT * FROM course_shopping_cart WHERE dt = '20190722' AND dn = 'webA'"
FILTER_EXCLUDE_PARTITION_SQL = """
SELECT * FROM course_shopping_cart WHERE NOT coalesce(dt = '20190722' AND dn = 'webA', false)
"""
SPLIT_HOT_KEYS_SQL = """
SELECT *, coalesce(courseid IN (101, 103), false) AS is_hot FROM course_shopping_cart
"""
CART_SQL = "SELECT * FROM course_shopping_cart"
CART_ORDERIDS_SQL = "SELECT orderid FROM course_shopping_cart"
RENAME_CLASHING_COLUMNS_SQL = """
SELECT courseid, orderid, discount AS cart_discount, sellmoney, createtime AS cart_createtime, dt, dn
FROM course_shopping_cart
"""
COURSE_SQL = "SELECT * FROM sale_courses"

ROW_HASH_SQL = "('0x' || substr(md5(concat_ws('|', orderid, coursename, sellmoney)), 1, 8))::BIGINT"
SAMPLE_ROWS_SQL = f"SELECT * FROM course_shopping_cart WHERE {ROW_HASH_SQL} % 10 = 0"
SALT_KEY_SQL = f"""
SELECT orderid, courseid,
       CASE WHEN courseid IS NOT NULL THEN CAST({ROW_HASH_SQL} % 7 AS VARCHAR) || '_' || CAST(courseid AS VARCHAR) END AS salted_key
FROM course_shopping_cart
"""
UNSALT_KEY_SQL = f"""
SELECT salted_key, substr(salted_key, strpos(salted_key, '_') + 1) AS unsalted_key, courseid
FROM ({SALT_KEY_SQL})
"""
ASSIGN_SHARD_SQL = f"""
SELECT *, CAST(CASE WHEN dt = '20190722' AND dn = 'webA' THEN {ROW_HASH_SQL} % 5 ELSE 0 END AS INTEGER) AS shard
FROM course_shopping_cart
"""
SALT_ROWS_SQL = f"""
SELECT *, CAST(CASE WHEN courseid IN (101, 103) THEN {ROW_HASH_SQL} % 36 ELSE 0 END AS INTEGER) AS salt
FROM course_shopping_cart
"""
REPLICATE_ROWS_SQL = """
SELECT s.*, CAST(r.salt AS INTEGER) AS salt
FROM sale_courses s
JOIN (SELECT range AS salt FROM range(36)) r
  ON r.salt = 0 OR coalesce(s.courseid IN (101, 103), false)
"""

JOIN_COURSE_CART_INNER_SQL = """
SELECT c.courseid, c.dt, c.dn, c.orderid, c.sellmoney, s.coursename, s.money
FROM course_shopping_cart c
JOIN sale_courses s ON s.courseid = c.courseid AND s.dt = c.dt AND s.dn = c.dn
"""
JOIN_COURSE_CART_RIGHT_SQL = """
SELECT c.courseid, c.dt, c.dn, c.orderid, c.sellmoney, s.coursename, s.money
FROM sale_courses s
RIGHT JOIN course_shopping_cart c ON s.courseid = c.courseid AND s.dt = c.dt AND s.dn = c.dn
"""
COURSE_PAIRS_SQL = """
SELECT s.courseid, c.courseid AS cart_courseid
FROM course_shopping_cart c JOIN sale_courses s ON s.courseid = c.courseid
"""
CART_PAYMENTS_SQL = """
SELECT c.orderid, c.courseid, c.sellmoney, p.paymoney
FROM course_shopping_cart c LEFT JOIN course_pay p ON p.orderid = c.orderid
"""
RANGED_PAYMENTS_SQL = """
SELECT c.orderid, p.discount AS pay_discount, p.paymoney, p.createtime AS pay_createtime,
       p.dt AS pay_dt, p.dn AS pay_dn, c.courseid, c.discount AS cart_discount,
       c.sellmoney, c.createtime AS cart_createtime, c.dt, c.dn
FROM course_shopping_cart c
LEFT JOIN course_pay p
  ON p.orderid = c.orderid AND p.orderid BETWEEN 'odid-1000' AND 'odid-1099'
"""
KEY_FREQUENCY_SQL = "SELECT courseid, count(*) AS n FROM course_shopping_cart GROUP BY courseid"
TOP_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, courseid ASC NULLS LAST) AS INTEGER) AS rank, courseid, n
FROM (SELECT courseid, count(*) AS n FROM course_shopping_cart GROUP BY courseid)
ORDER BY n DESC, courseid ASC NULLS LAST LIMIT 10
"""
PARTITION_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, dt, dn, count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM {t}) AS share
FROM {t} GROUP BY dt, dn"""
    for t in (COURSE, CART, PAY)
)
HOT_KEYS_EXACT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value,
       count(*) AS n, count(*) / (SELECT count(*) FROM {t}) AS share
FROM {t} GROUP BY {c} HAVING count(*) / (SELECT count(*) FROM {t}) >= 0.01"""
    for t, c in ((CART, "courseid"), (COURSE, "courseid"), (PAY, "orderid"), (CART, "orderid"))
)
COLUMN_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{f.name}' AS column_name,
       '{'bigint' if f.dataType.simpleString() == 'bigint' else 'string'}' AS data_type,
       CAST(min({f.name}) AS VARCHAR) AS min_value, CAST(max({f.name}) AS VARCHAR) AS max_value,
       count(*) - count({f.name}) AS null_count, count(DISTINCT {f.name}) AS distinct_count,
       avg(length(CAST({f.name} AS VARCHAR))) AS avg_len,
       max(length(CAST({f.name} AS VARCHAR))) AS max_len
FROM {t}"""
    for t, schema in (
        (COURSE, COURSE_SCHEMA),
        (CART, CART_SCHEMA),
        (PAY, PAY_SCHEMA),
    )
    for f in schema.fields
)
JOIN_KEY_FANOUT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY c.n * s.n DESC, c.courseid) AS INTEGER) AS rank, c.courseid,
       c.n AS cart_rows, s.n AS course_rows, c.n * s.n AS output_rows
FROM (SELECT courseid, count(*) AS n FROM course_shopping_cart WHERE courseid IS NOT NULL GROUP BY courseid) c
JOIN (SELECT courseid, count(*) AS n FROM sale_courses GROUP BY courseid) s ON s.courseid = c.courseid
ORDER BY output_rows DESC, c.courseid LIMIT 20
"""
HOT_PARTITION_LINES_SQL = """
WITH c AS (SELECT dt, dn, courseid, count(*) AS key_rows FROM course_shopping_cart GROUP BY dt, dn, courseid),
     r AS (SELECT *, sum(key_rows) OVER (PARTITION BY dt, dn) AS partition_rows,
                  row_number() OVER (PARTITION BY dt, dn ORDER BY key_rows DESC, courseid ASC NULLS LAST) AS rank
           FROM c)
SELECT dt, dn, partition_rows, partition_rows / (SELECT count(*) FROM course_shopping_cart) AS partition_share,
       CAST(rank AS INTEGER) AS rank, courseid, key_rows, key_rows / partition_rows AS key_share
FROM r
WHERE partition_rows >= 0.1 * (SELECT count(*) FROM course_shopping_cart) AND rank <= 5
"""
