"""Salting helpers: spread a hot key over several groups, then undo it.

A salted key is the text ``'<salt>_<key>'``.  Unsalting keeps what follows the first
underscore, so keys that themselves contain underscores come back whole.  NULL keys stay
NULL so they keep forming their own group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from skewkit.functions.hashing import bucket_of, fast_hash


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def salt_key(key: Column | str, salt: Column) -> Column:
    """``'<salt>_<key>'`` with the key in decimal form; NULL when the key is NULL."""
    k = _col(key)
    return F.when(k.isNotNull(), F.concat(salt.cast("string"), F.lit("_"), k.cast("string")))


def unsalt_key(salted: Column | str) -> Column:
    """Text after the first underscore; NULL stays NULL."""
    s = _col(salted)
    return F.substr(s, F.instr(s, "_") + F.lit(1))


def row_salt(salts: int, cols: Sequence[Column | str]) -> Column:
    """A repeatable salt in ``0 .. salts-1`` from a hash of the given columns."""
    return bucket_of(fast_hash(*cols), salts)


def is_hot(key: Column | str, hot: Sequence) -> Column:
    """True for keys in ``hot``, False for every other key, NULL included."""
    k = _col(key)
    if not hot:
        return F.lit(False)
    return F.coalesce(k.isin(list(hot)), F.lit(False))


Hot = Sequence | Mapping
"""Hot keys: a list (every hot key gets the same number of salts) or a mapping from each
hot key to its own number of salts, e.g. from ``operators.aggregate.hot_key_salts``."""


def salt_count(key: str, hot: Hot, salts: int) -> Column:
    """Salts for each row's key: its own count for a mapping, ``salts`` for a list, 1 else."""
    if isinstance(hot, Mapping):
        if not hot:
            return F.lit(1)
        counts = F.create_map(*[x for k, n in hot.items() for x in (F.lit(k), F.lit(int(n)))])
        return F.coalesce(counts[F.col(key)], F.lit(1))
    return F.when(is_hot(key, hot), F.lit(salts)).otherwise(F.lit(1))


def hot_key_list(hot: Hot) -> list:
    return list(hot.keys()) if isinstance(hot, Mapping) else list(hot)


# SQL bodies of the registered salt functions; ``h`` is any row hash, ``n`` the number of salts.
SALT_KEY_FUNCTION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION {name}(k STRING, h BIGINT, n INT) RETURNS STRING "
    "RETURN CASE WHEN k IS NULL THEN NULL ELSE concat(CAST(pmod(h, n) AS STRING), '_', k) END"
)
UNSALT_KEY_FUNCTION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION {name}(v STRING) RETURNS STRING "
    "RETURN substr(v, instr(v, '_') + 1)"
)


def register_salt_functions(
    spark: SparkSession, salt_name: str = "salt_key", unsalt_name: str = "unsalt_key"
) -> tuple[str, str]:
    """Register SQL functions for salting and unsalting in the session.

    They are SQL functions, not Python UDFs, so calls are inlined into the plan and run
    in generated code.
    """
    spark.sql(SALT_KEY_FUNCTION.format(name=salt_name))
    spark.sql(UNSALT_KEY_FUNCTION.format(name=unsalt_name))
    return salt_name, unsalt_name
