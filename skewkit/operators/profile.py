"""Profiles of tables, columns, partitions and keys: where the rows are, what they hold.

Every profile is one aggregation per table; only the small profile reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from skewkit.operators.aggregate import key_counts, sampled_top_keys

# Size of the approximate distinct-count sketch: 2^14 HLL buckets, about 0.8% error.
SKETCH_LG_K = 14


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct(c, lg_k: int = SKETCH_LG_K):
    """Estimated number of distinct non-NULL values, from a mergeable HLL sketch.

    The sketch is one binary buffer per column, so profiling many columns at once stays
    cheap; the sketch skips empty strings, which are counted back exactly.
    """
    empty = F.max((c.cast("string") == F.lit("")).cast("int"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)) + F.coalesce(empty, F.lit(0))


def _kind(data_type) -> str:
    if isinstance(data_type, IntegralType):
        return "bigint"
    if isinstance(data_type, StringType):
        return "string"
    return data_type.simpleString()


def exact_distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-NULL values per column: column_name, distinct_count.

    The table is unpivoted to (column, value-as-text) pairs and made distinct in one
    shuffle; partial aggregation removes repeats inside each task first.  This is one
    narrow pass instead of a distinct aggregate per column, which would copy every
    input row once per column together with all the other aggregates' inputs.
    """
    values = [F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields]
    pairs = df.unpivot([], values, "column_name", "value").where(F.col("value").isNotNull())
    return pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))


def column_profile(
    df: DataFrame,
    table_name: str,
    exact: bool = True,
    lg_k: int = SKETCH_LG_K,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Per column (``columns``, or every column when None): type, min, max, NULLs,
    distinct values, mean and largest text length.

    Numbers compare as numbers, text by code points.  Everything but exact distinct
    counts comes from one aggregation over the table.  ``exact=False`` estimates the
    distinct counts with mergeable sketches in that same pass; exact counts take one
    more pass (``exact_distinct_counts``).
    """
    if columns is not None:
        df = df.select(*columns)
    aggs, rows = [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        text = c.cast("string")
        aggs += [
            F.min(c).cast("string").alias(f"min{i}"),
            F.max(c).cast("string").alias(f"max{i}"),
            F.count_if(c.isNull()).alias(f"nul{i}"),
            F.avg(F.length(text)).alias(f"avg{i}"),
            F.max(F.length(text)).cast("bigint").alias(f"len{i}"),
        ]
        distinct = F.lit(None).cast("bigint")
        if not exact:
            aggs.append(approx_distinct(c, lg_k).alias(f"dst{i}"))
            distinct = F.col(f"dst{i}").cast("bigint")
        rows.append(
            F.struct(
                F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                F.lit(_kind(f.dataType)).alias("data_type"), F.col(f"min{i}").alias("min_value"),
                F.col(f"max{i}").alias("max_value"), F.col(f"nul{i}").alias("null_count"),
                distinct.alias("distinct_count"),
                F.col(f"avg{i}").alias("avg_len"), F.col(f"len{i}").alias("max_len"),
            )
        )
    profile = df.agg(*aggs).select(F.inline(F.array(*rows)))
    if not exact:
        return profile
    counts = exact_distinct_counts(df)
    columns = profile.columns
    return (
        profile.drop("distinct_count")
        .join(counts, ["column_name"], "left")
        .withColumn("distinct_count", F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint"))
        .select(*columns)
    )


def column_stats(tables: Mapping[str, DataFrame], exact: bool = True) -> DataFrame:
    """Column profiles of several tables, one after another."""
    return _union([column_profile(df, name, exact) for name, df in tables.items()])


def partition_shares(
    tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ("dt", "dn")
) -> DataFrame:
    """Rows per partition of each table and the partition's share of its table.

    The share is taken over the per-partition counts, whose number is bounded by the
    days and sites, so the window over them is small.
    """
    parts = []
    for name, df in tables.items():
        counts = key_counts(df, list(partition_by), "n_rows")
        share = F.col("n_rows") / F.sum("n_rows").over(_whole())
        parts.append(counts.select(F.lit(name).alias("table_name"), *partition_by, "n_rows", share.alias("share")))
    return _union(parts)


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(0))


def key_shares(df: DataFrame, table_name: str, key: str, min_share: float = 0.01) -> DataFrame:
    """Every key value (NULL included) holding at least ``min_share`` of the rows, exactly.

    The row count is taken first, so the filter is a constant; no window spans the keys.
    """
    total = df.count()
    counts = key_counts(df.select(key), key)
    kept = counts.where(F.col("n") >= F.lit(min_share * total)) if total else counts.limit(0)
    return kept.select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("column_name"),
        F.col(key).cast("string").alias("key_value"), "n",
        (F.col("n") / F.lit(max(total, 1))).alias("share"),
    )


def hot_keys_exact(pairs: Sequence[tuple[str, str, DataFrame]], min_share: float = 0.01) -> DataFrame:
    """``key_shares`` over several (table name, column, table) pairs."""
    return _union([key_shares(df, t, c, min_share) for t, c, df in pairs])


def sampled_hot_keys(
    pairs: Sequence[tuple[str, str, DataFrame]],
    fraction: float = 0.1,
    k: int = 10,
    seed: int | None = None,
) -> DataFrame:
    """Top ``k`` keys of a ``fraction`` Bernoulli sample of each pair; counts not scaled."""
    parts = []
    for t, c, df in pairs:
        top = sampled_top_keys(df, c, fraction, k, seed)
        parts.append(
            top.select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                F.col("rank").cast("int").alias("rank"), F.col(c).cast("string").alias("key_value"), "n",
            )
        )
    return _union(parts)


# ---------------------------------------------------------------------------------------
# Catalog statistics


def _quoted(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def analyze_table(spark: SparkSession, table: str, columns: Sequence[str] | None = None) -> None:
    """Publish row count and size (and column statistics, if asked) to the catalog."""
    spark.sql(f"ANALYZE TABLE {_quoted(table)} COMPUTE STATISTICS")
    if columns is not None:
        if columns:
            cols = ", ".join(f"`{c}`" for c in columns)
            spark.sql(f"ANALYZE TABLE {_quoted(table)} COMPUTE STATISTICS FOR COLUMNS {cols}")
        else:
            spark.sql(f"ANALYZE TABLE {_quoted(table)} COMPUTE STATISTICS FOR ALL COLUMNS")


def catalog_statistics(spark: SparkSession, table: str) -> DataFrame:
    """The table's published statistics, read back: table_name, n_rows, size_bytes."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(table)}")
    stats = described.where(F.col("col_name") == "Statistics").select(
        F.regexp_extract("data_type", r"([0-9]+) bytes", 1).cast("bigint").alias("size_bytes"),
        F.regexp_extract("data_type", r"([0-9]+) rows", 1).cast("bigint").alias("n_rows"),
    )
    return stats.select(F.lit(table).alias("table_name"), "n_rows", "size_bytes")


def register_external(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> None:
    """Name files already stored at ``path`` as a catalog table, without copying them.

    An earlier external table of that name is re-pointed; a managed table of that name
    is left alone and reported, since dropping it would delete its data.
    """
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not an external table")
        spark.sql(f"DROP TABLE {_quoted(table)}")
    spark.sql(f"CREATE TABLE {_quoted(table)} USING {fmt} LOCATION '{path}'")


def join_fanout(left: DataFrame, right: DataFrame, key: str, k: int = 20) -> DataFrame:
    """The ``k`` keys whose equi-join of ``left`` and ``right`` emits the most rows.

    Per key: rows on each side and their product, the rows the join emits for that key
    and so the work of the task that receives it.  Both sides are counted per key first
    (partial aggregation), so only one small row per key is joined.  Ranked by emitted
    rows, ties by key; NULL keys never match and are left out.
    """
    counts_left = key_counts(left.where(F.col(key).isNotNull()), key, "left_rows")
    counts_right = key_counts(right.where(F.col(key).isNotNull()), key, "right_rows")
    pairs = counts_left.join(counts_right, [key]).withColumn(
        "output_rows", F.col("left_rows") * F.col("right_rows")
    )
    top = pairs.orderBy(F.desc("output_rows"), F.asc(key)).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("output_rows"), F.asc(key))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "left_rows", "right_rows", "output_rows")


def partition_files(df: DataFrame, table_name: str, partition_by: Sequence[str] = ("dt", "dn")) -> DataFrame:
    """Files, rows and bytes per partition of a stored file-based table.

    Reads Spark's hidden ``_metadata`` columns (file path and size) with the partition
    columns only, so no data column is decoded; rows are counted per file first, then
    per partition.  Many small files per partition call for compaction; one huge file
    for a busy partition calls for more writers.
    """
    per_file = df.select(
        *partition_by, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
    ).groupBy(*partition_by, "file").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size"))
    per_partition = per_file.groupBy(*partition_by).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("rows").alias("n_rows"),
        F.sum("size").alias("total_bytes"),
        F.min("rows").alias("min_file_rows"),
        F.max("rows").alias("max_file_rows"),
    )
    return per_partition.select(
        F.lit(table_name).alias("table_name"), *partition_by, "n_files", "n_rows", "total_bytes",
        (F.col("total_bytes") / F.col("n_files")).alias("avg_file_bytes"), "min_file_rows", "max_file_rows",
    )


def hot_partition_keys(
    df: DataFrame,
    key: str,
    partition_by: Sequence[str] = ("dt", "dn"),
    min_share: float = 0.1,
    k: int = 5,
) -> DataFrame:
    """For each partition holding at least ``min_share`` of the rows: its ``k`` largest keys,
    their rows and their share of the partition.

    One share near 1 means a hot key made the partition hot (salt the key); many small
    shares mean the partition is busy throughout (spread its writers).  Rows are counted
    per (partition, key) first, so the ranking window only sees those counts.
    """
    from pyspark.sql import Window

    total = df.count()
    counts = key_counts(df.select(*partition_by, key), [*partition_by, key], "key_rows")
    per_partition = Window.partitionBy(*partition_by)
    ranked = counts.select(
        "*",
        F.sum("key_rows").over(per_partition).alias("partition_rows"),
        F.row_number().over(per_partition.orderBy(F.desc("key_rows"), F.asc_nulls_last(key))).alias("rank"),
    )
    hot = ranked.where((F.col("partition_rows") >= F.lit(min_share * total)) & (F.col("rank") <= k))
    return hot.select(
        *partition_by, "partition_rows", (F.col("partition_rows") / F.lit(max(total, 1))).alias("partition_share"),
        F.col("rank").cast("int").alias("rank"), key, "key_rows",
        (F.col("key_rows") / F.col("partition_rows")).alias("key_share"),
    )
