"""Money amounts carried as text.

The shop logs carry every amount as text, and the text is dirty: padded, missing,
``N/A``, ``12,50``, ``1e3``.  One rule decides what counts as an amount everywhere in
the library: after trimming white space, an optional minus, digits, and an optional
point followed by one or two digits.  Anything else is no amount (NULL).

Valid amounts become ``DECIMAL(38,2)`` so that sums are exact whatever way they are
split (salted, partial, per partition); reports convert to ``DOUBLE`` only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from skewkit.functions.text import trim_ws

# The accepted shape of an amount after trimming.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"
# The same shape with the surrounding white space allowed, checked in one regex pass.
PADDED_AMOUNT_PATTERN = r"(?U)^\s*-?[0-9]+(\.[0-9]{1,2})?\s*$"
AMOUNT_TYPE = DecimalType(38, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount(col: Column | str) -> Column:
    """Parse amount text to ``DECIMAL(38,2)``; NULL for NULL or malformed text.

    One regex match validates the padded text; the cast itself skips ASCII padding, and
    only text padded with other white space (tabs aside: no-break, ideographic) is
    trimmed by a second regex before casting.
    """
    c = _col(col)
    value = F.coalesce(c.try_cast(AMOUNT_TYPE), trim_ws(c).try_cast(AMOUNT_TYPE))
    return F.when(c.rlike(PADDED_AMOUNT_PATTERN), value)


def amount_status(col: Column | str) -> Column:
    """'null', 'valid' or 'invalid' for one amount text."""
    c = _col(col)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(amount(c).isNotNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )


def amount_sql(column: str) -> str:
    """The amount rule as a DuckDB SQL expression, for expected-result queries run outside Spark."""
    trimmed = f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({trimmed}, '-?[0-9]+(\\.[0-9]{{1,2}})?') "
        f"THEN TRY_CAST({trimmed} AS DECIMAL(38,2)) END"
    )
