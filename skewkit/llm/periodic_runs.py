"""Find stretches of words that repeat with a fixed period, and collapse each to one period.

Periods are searched by octave.  For periods from ``half`` to ``2 * half`` a document is cut into
overlapping tiles, one around every ``2 * half``-th word.  Two Z-functions from that word give how
far each period holds after it and before it, so each tile is solved alone.  A run of four
periods always covers the middle of some tile; what neighbouring tiles saw of it is brought
together by document and period, and stitched.

Tiles are solved where the document is read.  Very long documents are cut up first and their parts
dealt out to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skewkit.llm.hashing import code_points, hash_runs, word_spans

#: A run has at least so many periods, and so many words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Documents of more characters are dealt out in parts that start so many words apart, or more for long periods.
LONG_TEXT, PART_WORDS = 2_000_000, 200_000
ROWS_AT_ONCE = 500
#: A fragment of a run, or a part of a document still to be searched, with the hashes of its words.
FRAGMENTS = "doc_id long, text_hash long, period long, start long, end long, words binary"
NAMES = [c.split()[0] for c in FRAGMENTS.split(", ")]
RUN = "struct<start:bigint,period:bigint,length:bigint>"


def prefix_matches(words: list[int], most: int) -> list[int]:
    """The Z-function of ``words`` for its first ``most`` places: how far each repeats the beginning."""
    n, found, left, right = len(words), [0] * min(most, len(words)), 0, 0
    for i in range(1, len(found)):
        k = min(right - i, found[i - left]) if i < right else 0
        if i + k >= right:
            while i + k < n and words[k] == words[i + k]:
                k += 1
            left, right = i, i + k
        found[i] = k
    return found


@lru_cache(maxsize=100_000)
def prime_factors(n: int) -> tuple[int, ...]:
    """The distinct primes that divide ``n``."""
    found, p = [], 2
    while p * p <= n:
        if n % p == 0:
            found.append(p)
            while n % p == 0:
                n //= p
        p += 1
    return (*found, n) if n > 1 else tuple(found)


def solve_tile(words: np.ndarray, middle: int, half: int, periods: list[int]) -> Iterator[tuple[int, int, int]]:
    """(period, start, end) of the places around ``middle`` whose word comes again one period later.

    Of ``periods`` only those count that no shorter one divides, so each run is found once.
    """
    width = 2 * half
    after = words[middle : middle + 3 * width].tolist()
    ahead = prefix_matches(after, width)
    periods = [q for q in periods if not any(ahead[q // r] >= q - q // r for r in prime_factors(q))]
    if not periods:
        return
    before = words[max(0, middle - width) : middle + width].tolist()[::-1]
    near = min(width, len(after))
    left_side = before[near:]
    # the place of period q in ``back`` is the one where the words before ``middle + q`` begin, read backwards
    zero = len(left_side) + 1 + near
    back = prefix_matches([*left_side, None, *before], zero - half + 1)
    for q in periods:
        left, right = back[zero - q], min(ahead[q], 2 * width)
        cut = left == width or right == 2 * width
        if cut or left + right + q >= max(LEAST_PERIODS * q, LEAST_WORDS):
            yield q, middle - left, middle + right


def solve_octave(words: np.ndarray, half: int, first: int = 0, last: int | None = None) -> list[list[int]]:
    """Solve the tiles of one octave whose middles lie in ``words[first:last]`` and join what overlaps.

    A tile is looked at only where more than ``half`` words after its middle come again within the
    octave, as they do in the first tile whose middle a run reaches.
    """
    width, seen = 2 * half, half + 1
    places = np.arange(len(words) - seen + 1)
    hashes = np.zeros(-(-len(places) // width) * width, dtype=np.uint64)
    hashes[: len(places)] = hash_runs(words, places, places + seen)
    tiles = hashes.reshape(-1, width)[first // width : last and last // width]
    again = tiles[:, half:] == tiles[:, :1]
    found: list[list[int]] = []
    latest: dict[int, list[int]] = {}
    for tile in np.flatnonzero(again.any(axis=1)).tolist():
        for q, start, end in solve_tile(words, first + tile * width, half, (np.flatnonzero(again[tile]) + half).tolist()):
            if q in latest and start <= latest[q][2]:
                latest[q][2] = max(end, latest[q][2])
            else:
                latest[q] = [q, start, end]
                found.append(latest[q])
    return found


def octaves(n: int) -> Iterator[int]:
    """The shortest period of each octave that has runs in ``n`` words."""
    half = 1
    while LEAST_PERIODS * half <= n:
        yield half
        half *= 2


def hash_text(text: str | None) -> np.ndarray:
    """A hash of each word of ``text``."""
    codes = code_points(text).astype(np.uint64)
    return hash_runs(codes, *word_spans(codes))


def fragment_rows(batch: pa.RecordBatch, row: np.ndarray, found: np.ndarray, words: list[bytes] | None = None) -> pa.RecordBatch:
    """``found`` (period, start, end) with the ids of the ``batch`` rows it comes from."""
    keys = [batch[c].take(pa.array(row)) for c in ("doc_id", "text_hash")]
    return pa.RecordBatch.from_arrays([*keys, *map(pa.array, found.T), pa.array(words or [None] * len(found), pa.binary())], names=NAMES)


def solve_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Fragments of the runs of whole documents, all searched at once."""
    texts = [hash_text(t) for t in batch["text"].to_pylist()]
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    # a number of its own after each document keeps runs from reaching into the next
    words = np.concatenate([x for i, t in enumerate(texts) for x in (t, np.array([i], dtype=np.uint64))])
    found = np.array([f for half in octaves(max(map(len, texts))) for f in solve_octave(words, half)], dtype=np.int64).reshape(-1, 3)
    row = np.searchsorted(starts, found[:, 1], side="right") - 1
    found[:, 1:] -= starts[row][:, None]
    return fragment_rows(batch, row, found)


def cut_text(batch: pa.RecordBatch, part_words: int) -> Iterator[pa.RecordBatch]:
    """One very long document in parts, octave by octave, with the words that the tiles at their edges need.

    A part has the octave's shortest period and the first and last place of its tiles.
    """
    words = hash_text(batch["text"][0].as_py())
    for half in octaves(len(words)):
        step = max(1, part_words // (8 * half)) * 8 * half
        for first in range(0, len(words), step):
            part = words[max(0, first - 2 * half) : first + step + 6 * half].tobytes()
            yield fragment_rows(batch, np.zeros(1, dtype=np.int64), np.array([[half, first, first + step]]), [part])


def solve_part(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Fragments of the runs in one part that ``cut_text`` made."""
    half, first, last = (batch[c][0].as_py() for c in ("period", "start", "end"))
    begin = min(first, 2 * half)
    found = np.array(solve_octave(np.frombuffer(batch["words"][0].as_py(), dtype=np.uint64), half, begin, begin + last - first), dtype=np.int64).reshape(-1, 3)
    found[:, 1:] += first - begin
    return fragment_rows(batch, np.zeros(len(found), dtype=np.int64), found)


def find_fragments(docs: DataFrame, long_text: int, part_words: int) -> DataFrame:
    """Fragments of all runs of ``docs`` (doc_id, text_hash, text)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            long = pc.fill_null(pc.greater(pc.utf8_length(batch["text"]), long_text), False)
            short = batch.filter(pc.invert(long))
            for at in range(0, short.num_rows, ROWS_AT_ONCE):
                yield solve_texts(short.slice(at, ROWS_AT_ONCE))
            for row in np.flatnonzero(long.to_numpy(zero_copy_only=False)).tolist():
                yield from cut_text(batch.slice(row, 1), part_words)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["words"].is_null())
            for row in np.flatnonzero(batch["words"].is_valid().to_numpy(zero_copy_only=False)).tolist():
                yield solve_part(batch.slice(row, 1))

    return docs.mapInArrow(search, FRAGMENTS).repartition("doc_id", "period", "start").mapInArrow(finish, FRAGMENTS).drop("words")


def stitch(fragments: DataFrame) -> DataFrame:
    """Whole runs from fragments: those of one document and period that overlap or touch are one."""
    keys = ["doc_id", "text_hash", "period"]
    in_order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begun = fragments.withColumn("begins", F.coalesce(F.col("start") > reached, F.lit(True)).cast("long"))
    whole = begun.withColumn("run", F.sum("begins").over(in_order)).groupBy(*keys, "run")
    runs = whole.agg(F.min("start").alias("start"), (F.max("end") - F.min("start") + F.col("period")).alias("length"))
    return runs.where(F.col("length") >= F.greatest(LEAST_PERIODS * F.col("period"), F.lit(LEAST_WORDS))).drop("run")


def find_runs(docs: DataFrame, long_text: int = LONG_TEXT, part_words: int = PART_WORDS) -> DataFrame:
    """Every run of ``docs`` (doc_id, text): doc_id, text_hash, period, start and length, in words.

    A run is a stretch of at least four periods and six words in which each word equals the one a
    period earlier, as long as it can be and with the shortest period that it has.  Null and empty
    texts have none, and repeated rows give their runs once.  Documents of more than ``long_text``
    characters are shared out among tasks in parts of about ``part_words`` words.
    """
    return stitch(find_fragments(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), long_text, part_words))


def with_runs(docs: DataFrame) -> DataFrame:
    """doc_id and text of every row of ``docs`` with ``runs``, an array by start and then period."""
    listed = F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs")
    runs = find_runs(docs).groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("hash")).agg(listed)
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("hash"))
    return docs.select("doc_id", "text").join(runs, same, "left").select("doc_id", "text", F.coalesce("runs", F.array().cast(f"array<{RUN}>")).alias("runs"))


def collapse(text: str | None, runs: list[dict]) -> str:
    """The words of ``text``, joined by single spaces, without what each run repeats."""
    words = (text or "").encode().split()
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for run in runs:
            kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words).decode()


def collapse_runs(text: Column | str, runs: Column | str) -> Column:
    """``text`` with each of its runs cut to one period; an empty text for null."""

    @F.arrow_udf("string")
    def collapsed(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array((collapse(t.as_py(), r.as_py()) for t, r in zip(texts, found, strict=True)), pa.string())

    return collapsed(text, runs)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one with the shorter period.
    """
    most = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("periods"), -r["start"], -r["period"], r.alias("run"))))["run"]
    written = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = with_runs(docs).withColumn("most", most)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col("most")[c].alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(written, 256).alias("runs_sha256"),
        F.sha2(collapse_runs("text", "runs"), 256).alias("collapsed_sha256"),
    )
