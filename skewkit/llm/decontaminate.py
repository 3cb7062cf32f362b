"""Find passages of benchmark items in documents, by SimHash fingerprints of item-sized windows.

A fingerprint of 64 bits sums up the weighted word shingles of a benchmark item or of a window
as long as the item.  An index over four blocks of 16 bits finds every item whose fingerprint is
within the radius of a window's: of at most 15 differing bits, one block has three or fewer.  The
weighted similarity of the full shingle sets then decides.  Windows without a single shingle of
the benchmark have similarity 0 and no fingerprint.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.llm.hashing import hash_shingles, hash_words, stir
from skewkit.llm.shared import read

BLOCKS, BLOCK_BITS, BLOCK_ERRORS = 4, 16, 3
RADIUS = BLOCKS * (BLOCK_ERRORS + 1) - 1
ITEMS_AT_ONCE = 10_000
MATCHES = "array<struct<item_id:long,start:int,words:int,distance:int,similarity:double>>"


@dataclass
class Item:
    """A benchmark item: its number of words and its shingles in order."""

    item_id: int | None
    words: int
    shingles: np.ndarray


class Benchmark:
    """Benchmark items that share a shingle size, indexed by fingerprint."""

    def __init__(self, items: list[Item], size: int):
        self.items, self.size = items, size
        found = Counter(h for item in items for h in set(item.shingles.tolist()))
        self.known = np.array(sorted(found), dtype=np.uint64)
        self.weights = np.array([self.weight(found[h]) for h in self.known.tolist()])
        self.lengths: list[set[int]] = [set() for _ in found]
        for item in items:
            for at in np.searchsorted(self.known, item.shingles).tolist():
                self.lengths[at].add(item.words)
        self.prints = np.array([self.fingerprints(item.shingles, np.zeros(1, dtype=int), len(item.shingles))[0] for item in items], dtype=np.uint64)
        self.index = [self.block_index(block) for block in range(BLOCKS)]

    def weight(self, holders: int) -> int:
        """The weight of a shingle that so many items hold: the fewer, down to one, the more, in thousandths."""
        return round(1000 * (1 + log(len(self.items) / max(1, holders))))

    def weigh(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weight of each shingle, and which of them the benchmark holds."""
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        held = self.known[at] == shingles
        return np.where(held, self.weights[at], self.weight(0)), held

    def fingerprints(self, shingles: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
        """The fingerprint of ``shingles[start:start + n]`` for each start: a bit per majority by weight."""
        bits = np.unpackbits(stir(shingles)[:, None].view(np.uint8), axis=1).astype(np.int64)
        sums = np.zeros((len(shingles) + 1, 64), dtype=np.int64)
        np.cumsum((2 * bits - 1) * self.weigh(shingles)[0][:, None], axis=0, out=sums[1:])
        return np.packbits(sums[starts + n] > sums[starts], axis=1).view(np.uint64)[:, 0]

    def block_index(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """For one block of bits, where each value's items begin, and the items in that order."""
        flips = np.array([sum(1 << b for b in bits) for n in range(BLOCK_ERRORS + 1) for bits in combinations(range(BLOCK_BITS), n)], dtype=np.int64)
        values = (self.prints >> np.uint64(block * BLOCK_BITS) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)
        near = (values[:, None] ^ flips).ravel()
        order = np.argsort(near, kind="stable")
        return np.searchsorted(near[order], np.arange((1 << BLOCK_BITS) + 1)), order // len(flips)

    def near(self, prints: np.ndarray) -> np.ndarray:
        """(window, item, distance) of all fingerprints within the radius of each other."""
        found = []
        for block, (starts, items) in enumerate(self.index):
            values = (prints >> np.uint64(block * BLOCK_BITS) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)
            counts = starts[values + 1] - starts[values]
            windows = np.repeat(np.arange(len(prints)), counts)
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            found.append(np.stack([windows, items[starts[values][windows] + within]]))
        windows, items = np.unique(np.concatenate(found, axis=1), axis=1)
        distance = np.bitwise_count(prints[windows] ^ self.prints[items]).astype(int)
        return np.stack([windows, items, distance])[:, distance <= RADIUS]

    def similarity(self, shingles: np.ndarray, item: Item) -> float:
        """Weight of the common shingles over the weight of all."""
        common = self.weigh(np.intersect1d(shingles, item.shingles))[0].sum()
        return float(common / self.weigh(np.union1d(shingles, item.shingles))[0].sum())

    def matches(self, words: np.ndarray, least: float) -> dict[int, tuple]:
        """The best window of each item whose similarity is ``least`` or more."""
        if len(words) < self.size:
            return {}
        shingles = hash_shingles(words, self.size)
        hits = np.flatnonzero(self.weigh(shingles)[1])
        places: dict[int, list[int]] = {}
        for hit, at in zip(hits.tolist(), np.searchsorted(self.known, shingles[hits]).tolist(), strict=True):
            for length in self.lengths[at]:
                places.setdefault(length, []).append(hit)
        best: dict[int, tuple] = {}
        for length, at in places.items():
            n = min(length - self.size + 1, len(shingles))
            starts = np.unique(np.clip(np.array(at)[:, None] - np.arange(n), 0, len(shingles) - n))
            low, high = int(starts[0]), int(starts[-1]) + n
            for window, i, distance in self.near(self.fingerprints(shingles[low:high], starts - low, n)).T.tolist():
                item, start = self.items[i], int(starts[window])
                if item.words == length and (i not in best or best[i][4] < 1):
                    similarity = self.similarity(shingles[start : start + n], item)
                    if similarity >= least and (i not in best or similarity > best[i][4]):
                        best[i] = (item.item_id, start, n + self.size - 1, distance, similarity)
        return best


def find_benchmark(text: Column | str, benchmark: list[tuple[int | None, str | None]], size: int = 5, least: float = 0.8) -> Column:
    """The items of ``benchmark`` (id, text) that ``text`` holds, each with its best window.

    A window starts at word ``start`` and has as many words as the item.  Items without words
    match nothing; an item of fewer than ``size`` words is one shingle and matches word for word.
    """
    groups: dict[int, list[Item]] = {}
    for item_id, item in benchmark:
        words = hash_words(item)
        if len(words):
            groups.setdefault(min(size, len(words)), []).append(Item(item_id, len(words), hash_shingles(words, size)))
    indexes = SparkSession.active().sparkContext.broadcast([Benchmark(items, own) for own, items in groups.items()])
    names = ("item_id", "start", "words", "distance", "similarity")

    @F.pandas_udf(MATCHES)
    def find(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            words = hash_words(text)
            found.append([dict(zip(names, m, strict=True)) for index in indexes.value for m in index.matches(words, least).values()])
        return pd.Series(found)

    return find(text)


def benchmark_blocks(benchmark: DataFrame) -> list[list[tuple[int | None, str | None]]]:
    """The items (item_id, text) in blocks of about ``ITEMS_AT_ONCE``, so that no task holds more."""
    blocks = -(-benchmark.count() // ITEMS_AT_ONCE)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    return [[tuple(r) for r in benchmark.where(part == i).select(F.col("item_id").cast("long"), "text").collect()] for i in range(blocks)]


def find_all(text: Column | str, benchmark: DataFrame) -> Column:
    """The items of the whole ``benchmark`` (item_id, text) that ``text`` holds."""
    return F.flatten(F.array(*[find_benchmark(text, block) for block in benchmark_blocks(benchmark)], F.array().cast(MATCHES)))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item that it holds; none for clean documents."""
    return docs.select("doc_id", find_all("text", benchmark).alias("found")).select("doc_id", F.inline("found"))


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``benchmark``, with their columns."""
    return docs.where(F.size(find_all("text", benchmark)) == 0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Search all documents for the items of the benchmark."""
    return contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
