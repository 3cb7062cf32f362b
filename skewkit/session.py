"""Session-level helpers: shared folders, scoped settings and table writes."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator, Mapping

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def warehouse_dir(spark: SparkSession) -> str:
    """The session's table warehouse location."""
    return spark.conf.get("spark.sql.warehouse.dir")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder every executor can reach, for checkpoints and job-owned files.

    Uses the cluster's ``spark.checkpoint.dir``; where that is unset, a folder under the
    warehouse, which is shared because tables live there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = warehouse_dir(spark).rstrip("/") + "/_skewkit"
    return "/".join([root.rstrip("/"), *parts])


def unique_name(prefix: str) -> str:
    """A fresh name with ``prefix``, for tables and folders a job owns."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def conf_scope(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of an eager action, then restore them.

    Settings are read when a query is planned and run, so wrap the write or action
    itself, never the construction of a lazy DataFrame.
    """
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, str(v))
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def save_table(spark: SparkSession, writer: DataFrameWriter, name: str) -> DataFrame:
    """Store what ``writer`` holds as the catalog table ``name`` and return the table.

    Where the table's usual folder is taken by files that the catalog does not know, as
    after a session without a lasting catalog, they are left alone and the table gets a
    fresh folder in the warehouse.
    """
    try:
        writer.saveAsTable(name)
    except PySparkException as taken:
        if taken.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        folder = f"{warehouse_dir(spark).rstrip('/')}/{unique_name(name.replace('.', '_'))}"
        writer.option("path", folder).saveAsTable(name)
    return spark.table(name)


def replace_table(
    df: DataFrame,
    name: str,
    partition_by: tuple[str, ...] | list[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Create or replace a catalog table from ``df`` and return the table as stored."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return save_table(df.sparkSession, writer, name)


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the catalog holds ``name``."""
    return spark.catalog.tableExists(name)


def run_concurrently(actions, max_workers: int = 4) -> list:
    """Run independent Spark actions (writes, ANALYZE statements) as concurrent jobs.

    Spark schedules jobs submitted from several driver threads side by side, so tables
    that do not depend on each other are written or analysed together instead of one
    after another.  Results come back in the order given; the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    actions = list(actions)
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
