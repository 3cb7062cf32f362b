"""Text helpers that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware (tabs, no-break and ideographic spaces too).
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def trim_ws(col: Column | str) -> Column:
    """Strip white space of any kind from both ends; Spark's ``trim`` only strips spaces."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, EDGE_WHITESPACE, "")


def as_text(col: Column | str) -> Column:
    """A value as text: numbers in decimal form, strings unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def log_time(col: Column | str) -> Column:
    """A log's ``yyyy-MM-dd HH:mm:ss`` text as a time without a zone; NULL unless it is a
    real time written exactly so."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), c.try_cast("timestamp_ntz"))
