"""Turn raw documents into packed training sequences, stage by stage.

Each stage is a function of (spark, docs, folder): ``docs`` is what the stage before has left,
``folder`` holds the tables of labels and benchmark items.  ``run`` stores the result of each
stage, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skewkit.llm import decontaminate, importance, near_dup, packing, secret_scan
from skewkit.llm.shared import read
from skewkit.session import shared_dir, unique_name


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that resemble text marked good."""
    return importance.keep_good(docs, read(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dup.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate.keep_clean(docs, read(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document, with its secrets masked."""
    return secret_scan.without_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences."""
    return packing.pack_documents(docs, packing.word_vocabulary())


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; gives the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    results = shared_dir(spark, unique_name("corpus"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{results}/{name}")
        docs = spark.read.parquet(f"{results}/{name}")
    return docs
