"""Reading the shop tables.

A *source* names where the tables live: either a folder holding one Parquet dataset per
table (``<source>/<table>.parquet``) or a catalog database.  Readers apply the declared
schema, so a scan never infers types and column pruning reaches the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skewkit.sources.schemas import SCHEMAS

COURSE = "sale_courses"
CART = "course_shopping_cart"
PAY = "course_pay"
PAY_LOG = "pay_log_lines"


def is_path(source: str) -> bool:
    """Whether ``source`` names a folder rather than a catalog database."""
    return "/" in source or ":" in source


def table_path(source: str, name: str) -> str:
    """The dataset of ``name`` inside folder ``source``."""
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One shop table from a folder of Parquet datasets or a catalog database."""
    if is_path(source):
        schema = SCHEMAS.get(name)
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(table_path(source, name))
    return spark.table(f"{source}.{name}")


def read_catalog_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """A catalog table by qualified name, or from ``database`` made current first."""
    if database is None:
        return spark.table(name)
    spark.catalog.setCurrentDatabase(database)
    return spark.table(name)


@dataclass(frozen=True)
class Shop:
    """The shop tables of one source."""

    spark: SparkSession
    source: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source, name)

    @property
    def course(self) -> DataFrame:
        return self.table(COURSE)

    @property
    def cart(self) -> DataFrame:
        return self.table(CART)

    @property
    def pay(self) -> DataFrame:
        return self.table(PAY)

    @property
    def pay_log(self) -> DataFrame:
        return self.table(PAY_LOG)


def read_json_lines(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """JSON Lines files as a DataFrame: with a declared schema (no inference pass), or
    with the schema inferred from the files -- one column per field name, sorted."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)
