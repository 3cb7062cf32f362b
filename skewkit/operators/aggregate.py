"""Grouping and counting over skewed keys.

Spark aggregates partially inside each map task before it shuffles, so a hot key
reaches the reducer as one partial row per task, not as its raw rows.  The salted form
is kept for aggregates that cannot combine partially and for explicit control of the
first shuffle's spread.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skewkit.functions.salting import row_salt

SALT_COLUMN = "__salt"


def key_counts(df: DataFrame, keys: Sequence[str] | str, name: str = "n") -> DataFrame:
    """Rows per key value, NULL a group of its own, repeats counted."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_keys(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of ``key``: rank, key, n.

    Ties break on the key ascending, NULL last, so the answer is stable.  The sort is a
    per-task top-k merged once (``TakeOrderedAndProject``); only ``k`` rows are ranked.
    """
    ordered = key_counts(df, key).orderBy(F.desc("n"), F.asc_nulls_last(key)).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc_nulls_last(key))
    return ordered.select(F.row_number().over(w).alias("rank"), key, "n")


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> list:
    """Non-NULL values of ``key`` holding at least ``min_share`` of the rows.

    At most ``1 / min_share`` values qualify, so the list brought to the driver is bounded.
    """
    total = df.count()
    if total == 0:
        return []
    threshold = max(1, int(min_share * total))
    rows = key_counts(df.where(F.col(key).isNotNull()), key).where(F.col("n") >= threshold).collect()
    return [r[key] for r in rows]


def salt_plan(df: DataFrame, key: str, rows_per_task: int | None = None) -> DataFrame:
    """Each non-NULL key with more rows than one task should take: its rows, the salts
    that spread it, ``ceil(rows / rows_per_task)``, and the rows each salt then holds.

    ``rows_per_task`` defaults to the table's rows over the shuffle partitions, the load
    of an average task.  Only keys above that load qualify, so the plan has at most as
    many rows as there are shuffle partitions.
    """
    total = df.count()
    if rows_per_task is None:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows_per_task = max(1, math.ceil(total / parts))
    heavy = key_counts(df.select(key).where(F.col(key).isNotNull()), key).where(F.col("n") > rows_per_task)
    salts = F.ceil(F.col("n") / F.lit(rows_per_task))
    return heavy.select(
        key,
        F.col("n").alias("rows"),
        salts.cast("int").alias("salts"),
        F.ceil(F.col("n") / salts).alias("rows_per_salt"),
        F.lit(rows_per_task).cast("bigint").alias("rows_per_task"),
    )


def hot_key_salts(df: DataFrame, key: str, rows_per_task: int | None = None) -> dict:
    """``salt_plan`` as a mapping from each hot key to its number of salts (bounded by the
    shuffle partitions, so it can be brought to the driver)."""
    return {r[key]: int(r["salts"]) for r in salt_plan(df, key, rows_per_task).collect()}


def join_key_salts(left: DataFrame, right: DataFrame, key: str, rows_per_task: int | None = None) -> dict:
    """Each key whose equi-join emits more rows than one task should take, with its salts.

    As ``hot_key_salts``, but sized by the rows that leave the join, so a key that is common on
    both sides is spread by the product of its counts.
    """
    emitted = key_counts(left, key, "l").join(key_counts(right, key, "r"), [key]).select(key, (F.col("l") * F.col("r")).alias("n"))
    if rows_per_task is None:
        parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows_per_task = max(1, math.ceil((emitted.agg(F.sum("n")).first()[0] or 0) / parts))
    heavy = emitted.where(F.col("n") > rows_per_task).collect()
    return {r[key]: math.ceil(r["n"] / rows_per_task) for r in heavy}


def salted_sum(
    df: DataFrame,
    keys: str | Sequence[str],
    value: Column,
    salts: int = 7,
    name: str = "total",
    hash_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Sum ``value`` per key in two steps: per (key, salt), then per key.

    Exact for decimal values whatever the salts; keys keep their type and NULL stays a
    group of its own.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    salt = row_salt(salts, hash_columns or df.columns)
    partial = (
        df.select(*keys, salt.alias(SALT_COLUMN), value.alias("__v"))
        .groupBy(*keys, SALT_COLUMN)
        .agg(F.sum("__v").alias("__part"))
    )
    return partial.groupBy(*keys).agg(F.sum("__part").alias(name))


def sampled_top_keys(
    df: DataFrame, key: str, fraction: float = 0.1, k: int = 10, seed: int | None = None
) -> DataFrame:
    """Top ``k`` key values of a Bernoulli sample; counts are sample counts, not scaled up."""
    sample = df.select(key).sample(withReplacement=False, fraction=fraction, seed=seed)
    return top_keys(sample, key, k)
