"""Raw payment log deliveries: validate, quarantine, parse and merge.

A delivery is a table of text lines (``line_id``, ``source_file``, ``value``), each meant
to be one JSON object with the six payment fields.  Validation runs in the JVM: each
line is parsed once as a ``VARIANT`` and the typed fields are read from it.  The line is
wrapped in ``[ ]`` before parsing so the parser must consume all of it -- an object
followed by stray text is not one JSON object.

Checks, in order, on the line trimmed of white space:

* ``blank``        -- nothing left after trimming;
* ``not_json``     -- not exactly one JSON object;
* ``bad_orderid``  -- ``orderid`` is not a string ``'odid-'`` plus digits;
* ``bad_dt``       -- ``dt`` is not a string of 8 digits;
* ``bad_paymoney`` -- ``paymoney`` is neither a JSON number nor a string amount, or
                      has more than two decimal places.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.functions.amounts import amount, amount_sql
from skewkit.functions.text import trim_ws
from skewkit.operators.joins import measure
from skewkit.session import conf_scope, replace_table, table_exists, unique_name
from skewkit.sources.shop import PAY_LOG, Shop

#: Type of a parsed payment's amount; a larger one is rejected.
PAYMENT_TYPE = "decimal(18,2)"
PAYMENT_FIELDS = ("orderid", "discount", "paymoney", "createtime", "dt", "dn")
RECORD_COLUMNS = ("line_id", *PAYMENT_FIELDS)
REJECT_COLUMNS = ("line_id", "source_file", "value", "reason")

ORDERID_PATTERN = r"\Aodid-[0-9]+\z"
DT_PATTERN = r"\A[0-9]{8}\z"
#: A field may be repeated in an object; its last value counts.  Read when a parse is planned.
REPEATED_FIELDS = {"spark.sql.variant.allowDuplicateKeys": "true"}
NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _field(doc: Column, name: str) -> Column:
    return F.variant_get(doc, f"$[0].{name}", "variant")


def _kind(doc: Column, name: str) -> Column:
    """The JSON type of a top-level field: 'STRING', 'BIGINT', 'DECIMAL(5,2)', ... or NULL."""
    return F.schema_of_variant(_field(doc, name))


def _text_field(doc: Column, name: str) -> Column:
    """The field's value if it is a JSON string, else NULL."""
    return F.when(_kind(doc, name) == "STRING", F.variant_get(doc, f"$[0].{name}", "string"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Every line with its first failed check in ``reason`` (NULL if accepted) and the
    six parsed payment fields (NULL unless accepted)."""
    text = trim_ws(F.col("value"))
    doc = F.try_parse_json(F.concat(F.lit("["), F.col("__text"), F.lit("]")))

    one_object = (
        F.col("__text").startswith("{")
        & F.col("__doc").isNotNull()
        & F.variant_get(F.col("__doc"), "$[1]", "variant").isNull()
    )
    d = F.col("__doc")
    orderid = _text_field(d, "orderid")
    dt = _text_field(d, "dt")

    money_kind = _kind(d, "paymoney")
    # A number's digits are kept whole, so more than two decimal places always show.
    stated = F.when((money_kind == "STRING") | money_kind.rlike(NUMBER_KINDS), F.variant_get(d, "$[0].paymoney", "string"))
    paymoney = amount(stated).try_cast(PAYMENT_TYPE)

    with conf_scope(lines.sparkSession, REPEATED_FIELDS):
        parsed = lines.withColumn("__text", text).withColumn("__doc", doc)
    checked = (
        parsed.withColumn("orderid", orderid)
        .withColumn("dt", dt)
        .withColumn("paymoney", paymoney)
        .withColumn(
            "reason",
            F.when(F.col("__text") == "", F.lit("blank"))
            .when(~F.coalesce(one_object, F.lit(False)), F.lit("not_json"))
            .when(~F.coalesce(F.col("orderid").rlike(ORDERID_PATTERN), F.lit(False)), F.lit("bad_orderid"))
            .when(~F.coalesce(F.col("dt").rlike(DT_PATTERN), F.lit(False)), F.lit("bad_dt"))
            .when(F.col("paymoney").isNull(), F.lit("bad_paymoney")),
        )
    )
    accepted = F.col("reason").isNull()
    return checked.select(
        "line_id", "source_file", "value", "reason",
        *[
            F.when(accepted, c).alias(name)
            for name, c in (
                ("orderid", F.col("orderid")),
                ("discount", _text_field(d, "discount")),
                ("paymoney", F.col("paymoney")),
                ("createtime", _text_field(d, "createtime")),
                ("dt", F.col("dt")),
                ("dn", _text_field(d, "dn")),
            )
        ],
    )


def rejected_lines(checked: DataFrame) -> DataFrame:
    """The lines that fail a check, with the first failed rule."""
    return checked.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def accepted_records(checked: DataFrame) -> DataFrame:
    """One record per distinct accepted payment (all six fields, NULLs equal), kept at
    its smallest ``line_id``.  The grouping combines partially, so a payment re-sent
    many times costs one row per task before the shuffle."""
    return (
        checked.where(F.col("reason").isNull())
        .groupBy(*PAYMENT_FIELDS)
        .agg(F.min("line_id").alias("line_id"))
        .select(*RECORD_COLUMNS)
    )


def parse_pay_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted records, rejected lines) of one delivery."""
    checked = validate_lines(lines)
    return accepted_records(checked), rejected_lines(checked)


def json_objects(lines: DataFrame) -> DataFrame:
    """The lines that are exactly one JSON object, trimmed, with their ``line_id``."""
    text = trim_ws(F.col("value"))
    doc = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    is_object = text.startswith("{") & doc.isNotNull() & F.variant_get(doc, "$[1]", "variant").isNull()
    with conf_scope(lines.sparkSession, REPEATED_FIELDS):
        return lines.select("line_id", text.alias("json")).where(F.coalesce(is_object, F.lit(False)))


class Number(str):
    """A JSON number as it was written."""


def as_written(value: object) -> str:
    """A JSON value as text, its numbers unchanged."""
    if isinstance(value, Number):
        return value
    if isinstance(value, dict):
        return "{" + ", ".join(f"{json.dumps(k)}: {as_written(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(map(as_written, value)) + "]"
    return json.dumps(value)


def object_fields(line: str) -> list[tuple[str, str | None]]:
    """The fields of a JSON object: a string as its content, anything else as written; NULL for null."""
    known = json.loads(line, parse_int=Number, parse_float=Number, strict=False)
    text = lambda v: v if v is None or isinstance(v, str) else as_written(v)
    # half a surrogate pair, which only an escape can write, has no place in a column
    return [tuple(x and x.encode("utf-8", "replace").decode() for x in (k, text(v))) for k, v in known.items()]


def scan_json(lines: DataFrame) -> DataFrame:
    """Read JSON lines with an inferred schema: one text column per field name seen.

    Field names are gathered with a distributed distinct (their number is bounded by
    the log's format, not by its size) and told apart by case; values are read as text --
    a JSON string as its content, a number as written.
    """

    @F.arrow_udf("map<string,string>")
    def fields(objects: pa.Array) -> pa.Array:
        return pa.array([object_fields(o) for o in objects.to_pylist()], pa.map_(pa.string(), pa.string()))

    read = json_objects(lines).select("line_id", fields("json").alias("fields"))
    names = sorted(r["k"] for r in read.select(F.explode(F.map_keys("fields")).alias("k")).distinct().collect())
    return read.select("line_id", *[F.try_element_at("fields", F.lit(n)).alias(n) for n in names])


# ---------------------------------------------------------------------------------------
# Tables


def quarantine(rejects: DataFrame, target: str) -> DataFrame:
    """Replace the quarantine table with this delivery's rejected lines."""
    return replace_table(rejects, target)


def payment_rows(records: DataFrame) -> DataFrame:
    """Accepted records in the payment table's form: amount as text with two decimals."""
    return records.select(
        "orderid", "discount", F.col("paymoney").cast("string").alias("paymoney"),
        "createtime", "dt", "dn",
    )


def _same_partition(left: DataFrame, right: DataFrame) -> Column:
    return left["dt"].eqNullSafe(right["dt"]) & left["dn"].eqNullSafe(right["dn"])


def upsert_payments(spark: SparkSession, target: str, records: DataFrame) -> DataFrame:
    """Merge accepted records into the payment table ``target`` (partitioned by dt, dn).

    Every payment of an order named by the delivery is replaced by the delivery's
    records of that order; all other rows stay.  Only the partitions that lose or gain
    rows are rewritten, with a dynamic partition overwrite; the new content is staged as
    a table in the shared folder first, because a table cannot be overwritten while the
    same job reads it.  Applying a delivery twice leaves the same table.
    """
    kept_records = not records.is_cached
    if kept_records:
        records = records.persist()
    current = spark.table(target)
    new_rows = payment_rows(records)
    orders = records.select("orderid").distinct()
    # A delivery is small next to the table: its order ids are measured and, if they fit,
    # shipped to every task, so the payment table is scanned but never shuffled.
    shipped = F.broadcast(orders) if measure(orders).fits else orders.hint("merge")
    losing = current.join(shipped, ["orderid"], "left_semi").select("dt", "dn")
    # The partitions to rewrite: bounded by the table's partitions, reused twice below.
    touched = losing.unionByName(new_rows.select("dt", "dn")).distinct().persist()
    # At most one row per partition of the table; measured all the same before shipping.
    parts = F.broadcast(touched) if measure(touched).fits else touched
    in_touched = current.join(parts, _same_partition(current, parts), "left_semi")
    kept = in_touched.join(shipped, ["orderid"], "left_anti")
    content = kept.unionByName(new_rows).select(*current.columns)

    # A managed table in the warehouse: dropping it afterwards removes exactly its files.
    stage = unique_name(f"{target.replace('.', '_')}_stage")
    try:
        staged = replace_table(content, stage)
        with conf_scope(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            staged.write.insertInto(target, overwrite=True)
        # A partition whose rows were all replaced by rows elsewhere is dropped outright.
        emptied = touched.join(staged, _same_partition(touched, staged), "left_anti").collect()
        for row in emptied:
            spec = ", ".join(
                f"{k} = {_sql_literal(row[k])}" for k in ("dt", "dn")
            )
            spark.sql(f"ALTER TABLE {target} DROP IF EXISTS PARTITION ({spec})")
        # Only now: after a failed overwrite the staged table may hold the only copy.
        spark.sql(f"DROP TABLE IF EXISTS {stage}")
    finally:
        touched.unpersist()
        if kept_records:
            records.unpersist()
    spark.catalog.refreshTable(target)
    return spark.table(target)


def _sql_literal(value: str | None) -> str:
    if value is None:
        return "'__HIVE_DEFAULT_PARTITION__'"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def delivery_changes(pay: DataFrame, records: DataFrame) -> DataFrame:
    """Per order named by a delivery: payments and amount paid before and after merging it.

    The delivery's order ids are measured and shipped to the scan of the payment table,
    so the table is read once and never shuffled.
    """
    orders = records.select("orderid").distinct()
    shipped = F.broadcast(orders) if measure(orders).fits else orders.hint("merge")
    before = (
        pay.join(shipped, ["orderid"], "left_semi")
        .groupBy("orderid")
        .agg(F.count(F.lit(1)).alias("n_before"), F.sum(amount("paymoney")).alias("paid_before"))
    )
    after = records.groupBy("orderid").agg(
        F.count(F.lit(1)).alias("n_after"), F.sum("paymoney").alias("paid_after")
    )
    both = after.join(before, ["orderid"], "left")
    return both.select(
        "orderid",
        F.coalesce("n_before", F.lit(0)).alias("n_before"),
        F.col("paid_before").cast("double").alias("paid_before"),
        "n_after",
        F.col("paid_after").cast("double").alias("paid_after"),
    )


# ---------------------------------------------------------------------------------------
# Jobs


def parse_pay_log_job(
    spark: SparkSession, source: str, target: str = "pay_delivery", quarantine_table: str = "pay_log_quarantine"
) -> DataFrame:
    """Validate a delivery, quarantine its rejects and store its distinct payments.

    The validated lines feed both outputs, so they are kept for the job's duration and
    each line is parsed once.
    """
    checked = validate_lines(Shop(spark, source).table(PAY_LOG)).persist()
    try:
        quarantine(rejected_lines(checked), quarantine_table)
        return replace_table(accepted_records(checked), target)
    finally:
        checked.unpersist()


def pay_log_rejects_job(spark: SparkSession, source: str, target: str = "pay_log_quarantine") -> DataFrame:
    """Store a delivery's rejected lines in the quarantine table and return them."""
    checked = validate_lines(Shop(spark, source).table(PAY_LOG))
    return quarantine(rejected_lines(checked), target)


def scan_json_payments_job(spark: SparkSession, source: str) -> DataFrame:
    """A delivery read as JSON with an inferred schema."""
    return scan_json(Shop(spark, source).table(PAY_LOG))


def delivery_changes_job(spark: SparkSession, source: str) -> DataFrame:
    """What merging the source's payment delivery would change, order by order."""
    shop = Shop(spark, source)
    records, _ = parse_pay_log(shop.table(PAY_LOG))
    return delivery_changes(shop.pay, records)


def upsert_pay_delivery_job(
    spark: SparkSession,
    source: str,
    target: str = "course_pay_current",
    quarantine_table: str = "pay_log_quarantine",
    reload: bool = True,
) -> DataFrame:
    """Load the payment table from the source (unless ``reload`` is off and it exists),
    then merge the source's payment log delivery into it in place."""
    shop = Shop(spark, source)
    if reload or not table_exists(spark, target):
        replace_table(shop.pay, target, partition_by=("dt", "dn"))
    checked = validate_lines(shop.table(PAY_LOG)).persist()
    try:
        quarantine(rejected_lines(checked), quarantine_table)
        return upsert_payments(spark, target, accepted_records(checked))
    finally:
        checked.unpersist()


# ---------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the validation rules, over a view named pay_log_lines.

_TRIMMED = "regexp_replace(value, '^\\s+|\\s+$', '', 'g')"

PAY_LOG_CHECKS_SQL = f"""
WITH t AS (
  SELECT line_id, source_file, value, {_TRIMMED} AS s FROM pay_log_lines
), j AS (
  SELECT *, CASE WHEN s LIKE '{{%' AND json_valid(s) THEN s::JSON END AS doc FROM t
), f AS (
  SELECT *,
    json_type(doc, '$.orderid') AS k_orderid, doc->>'$.orderid' AS v_orderid,
    json_type(doc, '$.dt') AS k_dt, doc->>'$.dt' AS v_dt,
    json_type(doc, '$.paymoney') AS k_pay, doc->>'$.paymoney' AS v_pay,
    CASE WHEN json_type(doc, '$.discount') = 'VARCHAR' THEN doc->>'$.discount' END AS discount,
    CASE WHEN json_type(doc, '$.createtime') = 'VARCHAR' THEN doc->>'$.createtime' END AS createtime,
    CASE WHEN json_type(doc, '$.dn') = 'VARCHAR' THEN doc->>'$.dn' END AS dn
  FROM j
), m AS (
  SELECT *,
    CASE
      WHEN k_pay = 'VARCHAR' AND regexp_full_match(regexp_replace(v_pay, '^\\s+|\\s+$', '', 'g'), '-?[0-9]+(\\.[0-9]{{1,2}})?')
        THEN TRY_CAST(regexp_replace(v_pay, '^\\s+|\\s+$', '', 'g') AS DECIMAL(18,2))
      WHEN k_pay IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           AND TRY_CAST(v_pay AS DECIMAL(38,10)) = round(TRY_CAST(v_pay AS DECIMAL(38,10)), 2)
        THEN TRY_CAST(v_pay AS DECIMAL(18,2))
    END AS paymoney
  FROM f
)
SELECT line_id, source_file, value,
  CASE
    WHEN s = '' THEN 'blank'
    WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'not_json'
    WHEN k_orderid IS DISTINCT FROM 'VARCHAR' OR NOT regexp_full_match(v_orderid, 'odid-[0-9]+') THEN 'bad_orderid'
    WHEN k_dt IS DISTINCT FROM 'VARCHAR' OR NOT regexp_full_match(v_dt, '[0-9]{{8}}') THEN 'bad_dt'
    WHEN paymoney IS NULL THEN 'bad_paymoney'
  END AS reason,
  v_orderid AS orderid, discount, paymoney, createtime, v_dt AS dt, dn
FROM m
"""

PAY_LOG_REJECTS_SQL = f"""
SELECT line_id, source_file, value, reason FROM ({PAY_LOG_CHECKS_SQL}) WHERE reason IS NOT NULL
"""

PARSE_PAY_LOG_SQL = f"""
SELECT min(line_id) AS line_id, orderid, discount, paymoney, createtime, dt, dn
FROM ({PAY_LOG_CHECKS_SQL}) WHERE reason IS NULL
GROUP BY orderid, discount, paymoney, createtime, dt, dn
"""

UPSERT_PAY_DELIVERY_SQL = f"""
WITH delivered AS ({PARSE_PAY_LOG_SQL})
SELECT * FROM course_pay WHERE orderid NOT IN (SELECT orderid FROM delivered)
UNION ALL
SELECT orderid, discount, CAST(paymoney AS VARCHAR) AS paymoney, createtime, dt, dn FROM delivered
"""

DELIVERY_CHANGES_SQL = f"""
WITH delivered AS ({PARSE_PAY_LOG_SQL}),
     a AS (SELECT orderid, count(*) AS n_after, sum(paymoney) AS paid_after FROM delivered GROUP BY orderid),
     b AS (SELECT orderid, count(*) AS n_before, sum({amount_sql('paymoney')}) AS paid_before
           FROM course_pay WHERE orderid IN (SELECT orderid FROM delivered) GROUP BY orderid)
SELECT a.orderid, coalesce(b.n_before, 0) AS n_before, CAST(b.paid_before AS DOUBLE) AS paid_before,
       a.n_after, CAST(a.paid_after AS DOUBLE) AS paid_after
FROM a LEFT JOIN b ON b.orderid = a.orderid
"""
