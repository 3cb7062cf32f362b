"""Declared schemas of the shop logs and of the tables built from them.

Every field is nullable: the logs are raw and no table declares a key.
"""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType


def _schema(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, LongType() if kind == "bigint" else StringType(), True))
    return StructType(fields)


# sale_courses: the course catalogue, dumped per day and site.
COURSE_SCHEMA = _schema(
    "courseid bigint, coursename string, status string, pointlistid bigint, majorid bigint, "
    "chapterid bigint, chaptername string, edusubjectid bigint, edusubjectname string, "
    "teacherid bigint, teachername string, coursemanager string, money string, dt string, dn string"
)

# course_shopping_cart: cart lines, the large skewed fact.
CART_SCHEMA = _schema(
    "courseid bigint, orderid string, coursename string, discount string, sellmoney string, "
    "createtime string, dt string, dn string"
)

# course_pay: payments.
PAY_SCHEMA = _schema(
    "orderid string, discount string, paymoney string, createtime string, dt string, dn string"
)

# pay_log_lines: a raw delivery of the payment log, one JSON text per line.
PAY_LOG_SCHEMA = _schema("line_id bigint, source_file string, value string")

SCHEMAS = {
    "sale_courses": COURSE_SCHEMA,
    "course_shopping_cart": CART_SCHEMA,
    "course_pay": PAY_SCHEMA,
    "pay_log_lines": PAY_LOG_SCHEMA,
}

# Day and site: how every shop table is partitioned.
PARTITION_COLUMNS = ("dt", "dn")

# The 22 columns of a sale detail row, in order.
DETAIL_COLUMNS = (
    "courseid", "coursename", "status", "pointlistid", "majorid", "chapterid", "chaptername",
    "edusubjectid", "edusubjectname", "teacherid", "teachername", "coursemanager", "money",
    "orderid", "cart_discount", "sellmoney", "cart_createtime", "pay_discount", "paymoney",
    "pay_createtime", "dt", "dn",
)

DETAIL_SCHEMA = _schema(
    ", ".join(
        f"{c} {'bigint' if c in {'courseid', 'pointlistid', 'majorid', 'chapterid', 'edusubjectid', 'teacherid'} else 'string'}"
        for c in DETAIL_COLUMNS
    )
)
