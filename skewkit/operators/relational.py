"""Projections, renames, filters, splits and unions over whole tables.

Every filter here is a plain column predicate, so Catalyst pushes it into the Parquet
scan (``PushedFilters``) and, on partitioned tables, prunes directories.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skewkit.functions.hashing import md5_prefix_hash
from skewkit.functions.salting import is_hot


def project(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Pick and order columns."""
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by a mapping."""
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns by name."""
    return df.drop(*names)


def prefix_columns(df: DataFrame, prefix: str, names: Sequence[str]) -> DataFrame:
    """Rename ``names`` to ``prefix + name`` so two sides of a join no longer clash."""
    return df.withColumnsRenamed({n: prefix + n for n in names})


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order, matched by name and cast to its types."""
    return df.to(schema)


def filter_key_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value``; pushed into the scan."""
    return df.where(F.col(column) == F.lit(value))


def filter_key_range(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows whose ``column`` lies in ``[low, high]`` in the column's own order (text: code points)."""
    return df.where(F.col(column).between(F.lit(low), F.lit(high)))


def partition_predicate(spec: Mapping[str, str]) -> Column:
    """True for rows in exactly the partition ``spec``; NULL values never match."""
    cond = F.lit(True)
    for name, value in spec.items():
        cond = cond & (F.col(name) == F.lit(value))
    return F.coalesce(cond, F.lit(False))


def filter_partition(df: DataFrame, spec: Mapping[str, str]) -> DataFrame:
    """Rows of exactly the partition ``spec``.

    Plain equalities, so the scan receives them as pushed filters (and a partitioned
    table prunes directories); a NULL value fails the equality and is dropped.
    """
    cond = None
    for name, value in spec.items():
        term = F.col(name) == F.lit(value)
        cond = term if cond is None else cond & term
    return df.where(cond) if cond is not None else df


def filter_exclude_partition(df: DataFrame, spec: Mapping[str, str]) -> DataFrame:
    """Every row outside ``spec``, NULL partition values included: the exact complement.

    Written as a disjunction of inequalities and NULL tests, which the scan accepts as a
    pushed filter, rather than as a negated NULL-safe test, which it cannot push.
    """
    cond = None
    for name, value in spec.items():
        term = (F.col(name) != F.lit(value)) | F.col(name).isNull()
        cond = term if cond is None else cond | term
    return df.where(cond) if cond is not None else df.limit(0)


def split_hot_keys(df: DataFrame, key: str, hot: Sequence, flag: str = "is_hot") -> DataFrame:
    """Flag hot-key rows; the flag is never NULL, so the two parts are disjoint and complete."""
    return df.withColumn(flag, is_hot(key, hot))


def hot_and_cold(df: DataFrame, key: str, hot: Sequence) -> tuple[DataFrame, DataFrame]:
    """(rows with a hot key, all other rows, NULL keys included); both predicates push
    down to the scan."""
    if not hot:
        return df.limit(0), df
    k = F.col(key)
    return df.where(k.isin(list(hot))), df.where(~k.isin(list(hot)) | k.isNull())


def union_all(*parts: DataFrame) -> DataFrame:
    """Append parts by column name, keeping every repeat."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """At most ``n`` rows, in ``order_by`` order when given, else arbitrary ones."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def sample_by_hash(df: DataFrame, hash_columns: Sequence[str], modulus: int = 10) -> DataFrame:
    """Rows whose md5 row hash is divisible by ``modulus``: repeatable, no shuffle."""
    return df.where(F.pmod(md5_prefix_hash(*hash_columns), F.lit(modulus)) == 0)
