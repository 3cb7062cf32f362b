"""Quality rules for documents: repetition, symbols, and lines that a host repeats everywhere.

Each document is measured by itself first.  Then lines are compared across documents: a line,
with case, digits and spacing evened out, that too many documents of one host carry is menu or
licence text.  A document that such lines make up for the most part is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.llm.shared import checkpoint, read

BLANKS = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]+"
WINDOW = 8


def joined_hashes(hashes: str, reach: int) -> Column:
    """A hash of each element with the element ``reach`` places on, for array column ``hashes``."""
    left = F.expr(f"slice({hashes}, 1, greatest(size({hashes}) - {reach}, 0))")
    right = F.expr(f"slice({hashes}, {reach + 1}, greatest(size({hashes}) - {reach}, 0))")
    return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))


def repeated_words(windows: str) -> Column:
    """Words covered by windows whose hash occurs twice or more in array column ``windows``."""
    placed = F.expr(f"sort_array(transform({windows}, (h, i) -> struct(h, i)))")
    n = F.size(windows)
    twins = F.flatten(
        F.zip_with(F.slice(placed, 1, n - 1), F.slice(placed, 2, n - 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
    )
    covered = F.aggregate(
        F.sort_array(F.array_distinct(twins)),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda done, i: F.struct((done["words"] + i + WINDOW - F.greatest(done["end"], i)).alias("words"), (i + WINDOW).alias("end")),
        lambda done: done["words"],
    )
    return F.when(F.size(F.array_distinct(windows)) < n, covered).otherwise(0)


def measure(docs: DataFrame, host: str) -> DataFrame:
    """Counts of each document, its host, and a (hash, chars) pair for each of its lines with a word."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    base = docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), text.alias("text"), lines.alias("lines"))
    base = base.select(
        "doc_id",
        "host",
        F.array_remove(F.split("text", BLANKS), "").alias("words"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("lines", line_summary).alias("lines"),
    )
    base = base.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    for reach in (1, 2, 4):
        base = base.withColumn("hashes", joined_hashes("hashes", reach))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.col("n_dup_lines"),
        "n_repeat_words": repeated_words("hashes"),
    }
    chars = F.aggregate("lines", F.lit(0), lambda total, line: total + line["chars"])
    return base.select("doc_id", *[c.cast("long").alias(name) for name, c in counts.items()], "host", "lines", chars.alias("line_chars"))


def line_summary(line: Column) -> Column:
    """A hash of a line's words in lower case, digits left out, and its length."""
    return F.struct(F.xxhash64(F.split(F.lower(line), "[\\x20\\x09-\\x0D0-9]+")).alias("hash"), F.length(line).alias("chars"))


def frequent_lines(measured: DataFrame, min_documents: int, share: float) -> DataFrame:
    """(host, hash) of the lines in at least ``min_documents`` and ``share`` of their host's documents."""
    size = measured.groupBy("host").agg(F.count("*").alias("documents"))
    distinct = measured.select("host", F.explode(F.array_distinct("lines.hash")).alias("hash"))
    found = distinct.groupBy("host", "hash").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
    return found.join(size, "host").where(F.col("n") >= share * F.col("documents")).select("host", "hash")


def judge_documents(docs: DataFrame, host: str = "source", min_documents: int = 20, share: float = 0.01, least_left: float = 0.5) -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    ``base_failed`` marks documents of fewer than 20 words and those with more than 30 % of
    their words in repeated windows of eight.  Of the others a document is kept if lines that
    its host does not repeat hold at least ``least_left`` of its characters.  A null text has no
    words; documents without a host are compared with one another.
    """
    measured = checkpoint(measure(docs, host).withColumn("row", F.monotonically_increasing_id()))
    lines = measured.select("row", "host", F.inline("lines"))
    removed = lines.join(frequent_lines(measured, min_documents, share), ["host", "hash"]).groupBy("row").agg(F.sum("chars").alias("removed"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    left = F.col("line_chars") - F.coalesce("removed", F.lit(0))
    return measured.join(removed, "row", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (left >= least_left * F.col("line_chars"))).alias("kept"),
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality rules to every document, with its source as the host."""
    return judge_documents(read(spark, folder, "documents"))
