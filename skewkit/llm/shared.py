"""Helpers the text operators share: word pattern, checkpoints and repeatable noise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.session import shared_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone."""
    return F.translate(text, UPPER, UPPER.lower())


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored where every executor can read it.

    Uses the cluster's ``spark.checkpoint.dir``; only a session without one gets a folder
    under the warehouse.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession, "checkpoints"))
    return df.checkpoint()


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished rounds.

    It does so once the driver's JVM has collected the plans that made them, which a long loop of
    small jobs may not bring about before the disks are full.
    """
    spark.sparkContext._jvm.java.lang.System.gc()


def uniform(*keys: Column) -> Column:
    """A number in (0, 1) that depends on ``keys`` alone, so retried tasks agree."""
    return (F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
