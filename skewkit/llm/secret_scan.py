"""Find credentials in text, by their form and by the entropy of sliding windows.

Three patterns catch secrets of a known form.  Other secrets look random: over every long
string of hexadecimal or base-64 characters a window slides, its character counts updated by
one character in and one out, and the stretches whose Shannon entropy reaches the limit of
their character class are reported.  Strings on the allow-list (plain words, numbers, words
joined by separators) are never reported for their entropy.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from math import log2

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.llm.shared import read

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ASSIGN_VALUE_CHARS = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")

#: Characters in a window, and per character class its strings and the least entropy in bits.
WINDOW = 24
CLASSES = (
    (re.compile(rf"(?<![0-9A-Fa-f])[0-9A-Fa-f]{{{WINDOW},}}+(?![A-Za-z0-9+/_=-])"), 3.0),
    (re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}+"), 3.9),
)
#: Strings that are long but no secrets: words and short numbers joined by separators, and numbers.
ALLOWED = r"[+/_=-]*(?:[A-Za-z]+|[0-9]{1,8})(?:[+/_=-]+(?:[A-Za-z]+|[0-9]{1,8}))*[+/_=-]*|[0-9]+|[+/_=-]+"

SPANS = "array<struct<kind:string,start:int,end:int>>"
MASK = "[secret]"


def random_stretches(string: str, least: float) -> Iterator[tuple[int, int]]:
    """Maximal stretches of ``string`` covered by windows with ``least`` bits of entropy or more."""
    weight = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]
    counts = Counter(string[:WINDOW])
    total = sum(weight[n] for n in counts.values())
    begun = end = None
    for start in range(len(string) - WINDOW + 1):
        if start:
            old, new = string[start - 1], string[start + WINDOW - 1]
            total += weight[counts[old] - 1] - weight[counts[old]]
            counts[old] -= 1
            total += weight[counts[new] + 1] - weight[counts[new]]
            counts[new] += 1
        if log2(WINDOW) - total / WINDOW >= least:
            if begun is not None and start > end:
                yield begun, end
                begun = None
            begun, end = start if begun is None else begun, start + WINDOW
    if begun is not None:
        yield begun, end


def spans_in(text: str, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in ``text``, by start and then kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGN_VALUE_CHARS]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    # How far the known forms that start up to each place reach: what ends before that lies within one.
    known = sorted((start, end) for _, start, end in found)
    starts, reach = [start for start, _ in known], list(accumulate((end for _, end in known), max))
    random = set()
    for strings, least in CLASSES:
        for m in strings.finditer(text):
            if allowed.fullmatch(m[0]):
                continue
            for a, b in random_stretches(m[0], least):
                start, end = m.start() + a, m.start() + b
                before = bisect_right(starts, start)
                if not before or reach[before - 1] < end:
                    random.add(("entropy", start, end))
    return sorted([*found, *random], key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(text: Column | str, allowed: str = ALLOWED) -> Column:
    """The secrets in ``text`` as an array of (kind, start, end), in characters, end exclusive.

    Null and empty texts have none.  ``allowed`` is a pattern of whole strings that are never
    reported for their entropy.
    """
    skip = re.compile(allowed)

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans_in(t or "", skip)] for t in texts])

    return scan(text)


def mask_secrets(text: Column | str, allowed: str = ALLOWED) -> Column:
    """``text`` with every secret replaced by ``[secret]``; null stays null.

    Only texts with secrets come back from Python.
    """
    skip = re.compile(allowed)

    def changed(text: str | None) -> str | None:
        parts, at = [], 0
        for _, start, end in spans_in(text or "", skip):
            if start >= at:
                parts += [text[at:start], MASK]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else None

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array((changed(t.as_py()) for t in texts), pa.string())

    return F.coalesce(mask(text), text)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document how many secrets of each known form it holds, a digest of them, and all spans.

    Every row of ``docs`` gives one row, repeated and null ids included.
    """
    spans = docs.select("doc_id", find_secrets("text").alias("found"))
    written = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return spans.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(written(F.filter("found", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )


def without_secrets(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` with their secrets masked, and ``n_chars``, if there, counted anew."""
    masked = docs.withColumn("text", mask_secrets("text"))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Scan every document for secrets."""
    return secret_report(read(spark, folder, "documents"))
