"""Repeatable row hashes.

Salts, shards and samples must not depend on task order or retries, so they come from
a hash of the row's own values.  Two hashes are offered:

* ``md5_prefix_hash`` -- the first eight hex digits of the md5 of the values joined by
  ``'|'`` (NULL parts skipped), as a non-negative integer.  Other engines compute it
  alike, so a salt or sample taken with it can be checked outside Spark.
* ``fast_hash`` -- Spark's 64-bit xxHash of the values: much cheaper, used where the
  chosen salt is internal to a job and never shown.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def md5_prefix_hash(*cols: Column | str) -> Column:
    """Integer value of the first 8 hex digits of md5(concat_ws('|', cols))."""
    text = F.concat_ws("|", *[c.cast("string") for c in _cols(cols)])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def fast_hash(*cols: Column | str) -> Column:
    """Spark's xxHash64 of the values; deterministic for a given row."""
    return F.xxhash64(*_cols(cols))


def bucket_of(col: Column, buckets: int) -> Column:
    """A value in ``0 .. buckets-1`` from a hash column."""
    return F.pmod(col, F.lit(buckets)).cast("int")
