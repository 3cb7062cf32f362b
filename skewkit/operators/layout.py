"""How a result lands on storage: files per partition, file sizes, caching and export.

Writes here are eager: settings that steer the scan or the shuffle are applied around
the write itself and restored afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from skewkit.functions.hashing import bucket_of, md5_prefix_hash
from skewkit.operators.relational import partition_predicate
from skewkit.session import conf_scope, replace_table, save_table, table_exists

# Writers for the hot partition, and the columns whose hash picks one.
HOT_PARTITION_SHARDS = 5
SHARD_HASH_COLUMNS = ("orderid", "coursename", "sellmoney")


# Rows that one task can sort or hash in a few hundred MB of memory.
ROWS_PER_TASK = 1_000_000

# Lets a task keep this many partitions' files open at a time, so that it need not sort its rows
# by partition before it writes them; only beyond that it sorts the rest.
OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "100"}


def spread(df: DataFrame, *columns: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Deal rows out by the values of ``columns``, to at least as many tasks as their count needs."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(parts, math.ceil(df.count() / rows_per_task)), *columns)


def assign_shard(
    df: DataFrame,
    hot: Mapping[str, str] | Sequence[Mapping[str, str]],
    shards: int = HOT_PARTITION_SHARDS,
    hash_columns: Sequence[str] = SHARD_HASH_COLUMNS,
    name: str = "shard",
) -> DataFrame:
    """A writer shard per row: ``0 .. shards-1`` inside the hot partition(s), 0 elsewhere.

    The shard comes from a hash of the row, so a retried task picks the same writer.
    """
    specs = [hot] if isinstance(hot, Mapping) else list(hot)
    in_hot = F.lit(False)
    for spec in specs:
        in_hot = in_hot | partition_predicate(spec)
    shard = bucket_of(md5_prefix_hash(*hash_columns), shards)
    return df.withColumn(name, F.when(in_hot, shard).otherwise(F.lit(0)).cast("int"))


def ensure_partitioned_table(
    spark: SparkSession, target: str, like: DataFrame, partition_by: Sequence[str]
) -> None:
    """Create ``target`` empty, with ``like``'s columns and partitioning, if it does not exist."""
    if not table_exists(spark, target):
        save_table(spark, like.limit(0).write.format("parquet").partitionBy(*partition_by), target)


def partition_writers(
    df: DataFrame,
    partition_by: Sequence[str],
    max_rows_per_file: int,
    hash_columns: Sequence[str] | None = None,
    name: str = "__shard",
) -> tuple[DataFrame, int]:
    """Give each row a writer shard so that every partition gets ``ceil(rows / max)``
    writers, from exact per-partition counts; returns the rows and the total writers.

    The per-partition counts (one row per partition) are measured and joined back by a
    broadcast when they fit; no row list reaches the driver, only the total.
    """
    from skewkit.functions.hashing import fast_hash
    from skewkit.operators.joins import measure

    keys = [f"__p{i}" for i in range(len(partition_by))]
    per_part = (
        df.groupBy(*partition_by)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select(
            *[F.col(c).alias(k) for c, k in zip(partition_by, keys)],
            F.ceil(F.col("__rows") / F.lit(max_rows_per_file)).cast("int").alias("__writers"),
        )
    )
    writers_total = int(per_part.agg(F.sum("__writers")).first()[0] or 0)
    small = F.broadcast(per_part) if measure(per_part).fits else per_part
    cond = None
    for c, k in zip(partition_by, keys):
        term = df[c].eqNullSafe(small[k])
        cond = term if cond is None else cond & term
    hashed = fast_hash(*(hash_columns or df.columns))
    laid = df.join(small, cond, "left").withColumn(name, F.pmod(hashed, F.col("__writers")).cast("int"))
    return laid.drop(*keys, "__writers"), max(writers_total, 1)


def write_partitions(
    df: DataFrame,
    target: str,
    partition_by: Sequence[str] = ("dt", "dn"),
    hot: Mapping[str, str] | Sequence[Mapping[str, str]] = (),
    shards: int = HOT_PARTITION_SHARDS,
    hash_columns: Sequence[str] = SHARD_HASH_COLUMNS,
    max_rows_per_file: int | None = None,
) -> DataFrame:
    """Overwrite the partitions of ``target`` that ``df`` holds; partitions ``df`` lacks
    survive (dynamic overwrite).

    By default each partition is written by one task, so it gets one file, and each hot
    partition by up to ``shards`` tasks.  With ``max_rows_per_file``, every partition
    instead gets as many writers as its row count needs and no file exceeds that many
    rows -- the layout to use when single partitions outgrow one task.  Either way one
    shuffle on (partition columns, shard) with an explicit count puts each
    partition-and-shard on exactly one writer, which keeps the files of its partitions open
    side by side (``OPEN_FILES``) and so need not sort their rows.
    """
    spark = df.sparkSession
    partition_by = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    ensure_partitioned_table(spark, target, df, partition_by)
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), shards)
    if max_rows_per_file:
        laid, writers = partition_writers(df, partition_by, max_rows_per_file)
        n = max(n, writers)
    elif hot:
        laid = assign_shard(df, hot, shards, hash_columns, name="__shard")
    else:
        laid = df.withColumn("__shard", F.lit(0))
    spread = laid.repartition(n, *[F.col(c) for c in partition_by], F.col("__shard")).drop("__shard")
    columns = spark.table(target).columns
    settings = {"spark.sql.sources.partitionOverwriteMode": "dynamic", **OPEN_FILES}
    if max_rows_per_file:
        # A table insert takes no writer options; the file bound is a session setting.
        settings["spark.sql.files.maxRecordsPerFile"] = str(max_rows_per_file)
    with conf_scope(spark, settings):
        spread.select(*columns).write.insertInto(target, overwrite=True)
    spark.catalog.refreshTable(target)
    return spark.table(target)


# Split size for packing small files, and the cost charged per opened file.
SPLIT_BYTES = 128 * 1024 * 1024
OPEN_COST_BYTES = 16 * 1024


def compact(
    spark: SparkSession,
    source: DataFrame | str,
    target: str,
    split_bytes: int = SPLIT_BYTES,
    open_cost_bytes: int = OPEN_COST_BYTES,
) -> DataFrame:
    """Rewrite a table of many small files as an unpartitioned table of fewer, larger ones.

    The scan packs small files into read splits of up to ``split_bytes``; each split
    becomes one output file.  A low open cost lets more files share a split.
    """
    settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": str(open_cost_bytes),
    }
    with conf_scope(spark, settings):
        df = spark.table(source) if isinstance(source, str) else source
        return replace_table(df, target)


def keep(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keep ``df`` for reuse at ``level``.

    ``OFF_HEAP`` only holds blocks in memory when the cluster enables off-heap memory
    (``spark.memory.offHeap.enabled`` and a size); otherwise they land on disk, and the
    caller is warned.
    """
    if level.useOffHeap:
        conf = df.sparkSession.sparkContext.getConf()
        enabled = conf.get("spark.memory.offHeap.enabled", "false").lower() == "true"
        if not enabled:
            import warnings

            warnings.warn(
                "OFF_HEAP caching without spark.memory.offHeap.enabled: blocks will be kept on disk",
                RuntimeWarning,
                stacklevel=2,
            )
    return df.persist(level)


def hand_out_partitions(df: DataFrame, columns: Sequence[str], send: Callable[[int, Iterator[pa.RecordBatch]], None]) -> int:
    """Call ``send(partition, batches)`` once for each partition of ``df``, in the task that holds it.

    ``batches`` gives the partition's rows of ``columns`` as Arrow record batches, one in
    memory at a time.  Returns the number of rows handed out.  Spark repeats a failed task,
    and may run a slow one twice, so ``send`` must bear seeing a partition again, for
    instance by writing under the partition's number.
    """

    def hand_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = 0

        def counted() -> Iterator[pa.RecordBatch]:
            nonlocal rows
            for batch in batches:
                rows += batch.num_rows
                yield batch

        left = counted()
        send(TaskContext.get().partitionId(), left)
        for _ in left:  # what ``send`` did not take
            pass
        yield pa.RecordBatch.from_pydict({"n": [rows]})

    return int(df.select(*columns).mapInArrow(hand_out, "n long").agg(F.sum("n")).first()[0] or 0)


def export_partitions(df: DataFrame, columns: Sequence[str], target_dir: str) -> int:
    """Store each partition's rows of ``columns`` as one Parquet file named after the
    partition; returns the number of rows written.

    Each file is written under a temporary name and renamed, so a retried or speculative
    task replaces the file rather than adding a second one.
    """
    schema = to_arrow_schema(df.select(*columns).schema)

    def write(partition: int, batches: Iterator[pa.RecordBatch]) -> None:
        fs, root = pafs.FileSystem.from_uri(target_dir)
        fs.create_dir(root, recursive=True)
        name = f"part-{partition:05d}.parquet"
        unfinished = f"{root}/.{name}.{TaskContext.get().taskAttemptId()}.tmp"
        with pq.ParquetWriter(unfinished, schema, filesystem=fs) as writer:
            for batch in batches:
                writer.write_batch(batch)
        fs.move(unfinished, f"{root}/{name}")

    return hand_out_partitions(df, columns, write)
