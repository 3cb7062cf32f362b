"""Join strategies for a large skewed fact and its dimensions.

* ``auto``      -- a plain join; Catalyst and adaptive execution pick the strategy.
* ``broadcast`` -- ship the dimension to every task, but only after measuring it;
                   beyond the bound the fact's hot keys are counted and salted.
* ``merge``     -- shuffle both sides and sort-merge; nothing is shipped whole.
* salted        -- spread the fact rows of hot keys over ``salts`` groups and replicate
                   only the hot dimension rows, so no task receives a whole hot key.

A broadcast's size is checked with an exact count and byte sum, never assumed: a
dimension grows with the data, and a broadcast that outgrows executor memory fails
the whole job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from skewkit.functions.hashing import fast_hash
from skewkit.functions.salting import Hot, hot_key_list, is_hot, salt_count
from skewkit.operators.aggregate import hot_key_salts

# Largest dimension shipped whole to every task, measured as rows in memory.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Fixed per-row and per-field overheads of Spark's row format, for the byte estimate.
ROW_OVERHEAD_BYTES = 16
FIELD_BYTES = 8

SALT_COLUMN = "__salt"


@dataclass(frozen=True)
class SizeCheck:
    rows: int
    bytes: int
    limit_bytes: int

    @property
    def fits(self) -> bool:
        return self.bytes <= self.limit_bytes


def row_bytes(df: DataFrame) -> Column:
    """Approximate in-memory bytes of one row: fixed slots plus variable-length data."""
    size = F.lit(ROW_OVERHEAD_BYTES)
    for f in df.schema.fields:
        size = size + F.lit(FIELD_BYTES)
        if isinstance(f.dataType, (StringType, BinaryType)):
            size = size + F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
        elif isinstance(f.dataType, (ArrayType, MapType, StructType)):
            size = size + F.coalesce(F.octet_length(F.col(f.name).cast("string")), F.lit(0))
    return size


def measure(df: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_BYTES) -> SizeCheck:
    """Exact row count and approximate byte size of ``df``.

    The row count comes first and is cheap; bytes are summed only when the rows alone
    could still fit, so a large table is not scanned column by column for nothing.
    """
    rows = df.count()
    if rows * (ROW_OVERHEAD_BYTES + FIELD_BYTES * len(df.columns)) > limit_bytes:
        return SizeCheck(rows, limit_bytes + 1, limit_bytes)
    total = df.agg(F.sum(row_bytes(df)).alias("b")).first()["b"] or 0
    return SizeCheck(rows, int(total), limit_bytes)


def join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    strategy: str = "auto",
    limit_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Equi-join on column names (one name or a list) with a chosen strategy; NULL keys
    never match.

    ``broadcast`` ships ``right`` to every task if it is measured to fit.  Otherwise rows
    of ``left`` whose first key is hot are spread by salts, as many as their counts call for.
    """
    on = [on] if isinstance(on, str) else list(on)
    if strategy == "auto":
        return left.join(right, on, how)
    if strategy == "merge":
        return left.join(right.hint("merge"), on, how)
    if strategy == "shuffle_hash":
        return left.join(right.hint("shuffle_hash"), on, how)
    if strategy == "broadcast":
        if how in ("inner", "left", "left_outer", "left_semi", "left_anti") and measure(right, limit_bytes).fits:
            return left.join(F.broadcast(right), on, how)
        if how in ("inner", "left", "left_outer") and (hot := hot_key_salts(left, on[0])):
            return salted_join(left, right, on, how, hot=hot)
        return left.join(right.hint("merge"), on, how)
    raise ValueError(f"unknown join strategy: {strategy}")


def salt_rows(
    df: DataFrame,
    key: str,
    hot: Hot,
    salts: int,
    salt: Column | None = None,
    name: str = SALT_COLUMN,
) -> DataFrame:
    """Add a salt to each row: for hot keys a value in ``0 .. n-1`` from ``salt`` (default:
    a hash of the whole row, so a retried task assigns the same salts), 0 otherwise."""
    if salt is None:
        salt = F.pmod(fast_hash(*df.columns), salt_count(key, hot, salts))
    hot_row = is_hot(key, hot_key_list(hot))
    return df.withColumn(name, F.when(hot_row, salt).otherwise(F.lit(0)).cast("int"))


def replicate_rows(df: DataFrame, key: str, hot: Hot, salts: int, name: str = SALT_COLUMN) -> DataFrame:
    """One copy of each hot-key row per salt ``0 .. n-1``; other rows once, salt 0."""
    every = F.sequence(F.lit(0), salt_count(key, hot, salts) - F.lit(1))
    hot_row = is_hot(key, hot_key_list(hot))
    return df.withColumn(name, F.explode(F.when(hot_row, every).otherwise(F.array(F.lit(0)))))


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    hot: Hot = (),
    salts: int = 36,
    key: str | None = None,
) -> DataFrame:
    """Join ``fact`` to ``dim`` with the hot keys of ``key`` spread over several tasks.

    ``hot`` lists the hot keys (each spread over ``salts`` tasks) or maps each to its own
    number of salts.  Equal to ``fact.join(dim, on, how)`` for ``inner`` and ``left``.  A
    join that keeps unmatched dimension rows is refused: each unused salt would add a
    false unmatched row.
    """
    if how not in ("inner", "left", "left_outer"):
        raise ValueError("a salted join can only keep the fact side: use 'inner' or 'left'")
    on = [on] if isinstance(on, str) else list(on)
    key = key or on[0]
    if not hot_key_list(hot) or (not isinstance(hot, Mapping) and salts <= 1):
        return fact.join(dim, on, how)
    salted_fact = salt_rows(fact, key, hot, salts)
    # A shuffle join on the salted keys: that is the point of salting.  A dimension small
    # enough to broadcast needs no salts; use the broadcast strategy for it instead.
    replicated = replicate_rows(dim, key, hot, salts).hint("merge")
    return salted_fact.join(replicated, [*on, SALT_COLUMN], how).drop(SALT_COLUMN)
