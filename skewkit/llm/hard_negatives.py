"""Mine hard negatives: vectors of another label that score just below an anchor's positives.

Each vector is written as a few one-bit codes: the signs of the rotated vector, then those of what
the codes before leave over, rotated once more.  With every code is stored how well it aligns with what it
stands for, and with the last how much is left.  The product of an anchor with what a row's codes
stand for is an estimate of their score, and the Cauchy-Schwarz inequality gives an interval that
surely holds the score.  Only rows whose interval may matter are scored exactly.

Anchors meet all rows in cells of bounded size, a block of anchors and a block of rows each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skewkit.llm.shared import checkpoint

#: A component x is scored as floor(SCALE * x).
SCALE = 256
CODES = 10
#: Most rows and anchors of a cell, and anchors compared with all rows of a cell at once.
CELL, ANCHORS_AT_ONCE = 8_192, 32
ENCODED = "vec_id long, label int, embedding array<float>, anchor boolean, code binary, fit binary"


@lru_cache(maxsize=2)
def rotation(width: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0]


def matrix(vectors: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """The scaled vectors as rows; shorter ones end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False) if isinstance(vectors, pa.Array) else pc.list_value_length(vectors).to_numpy()
    filled = np.zeros((len(vectors), width))
    filled[np.arange(width) < lengths[:, None]] = np.floor(SCALE * pc.list_flatten(vectors).to_numpy().astype(np.float64))
    return filled


def pack(bits: np.ndarray) -> np.ndarray:
    """The last axis of ``bits`` as 64-bit numbers."""
    spare = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    return np.packbits(np.pad(bits, spare), axis=-1).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each row, and its alignment with each code followed by the length of what is left."""
    left, root = vectors, np.sqrt(vectors.shape[1])
    codes, fits = [], []
    for _ in range(CODES):
        left = left @ rotation(left.shape[1])
        signs = left > 0
        fit = np.abs(left).sum(axis=1) / root
        left = left - np.where(signs, 1, -1) * (fit / root)[:, None]
        codes.append(pack(signs))
        fits.append(fit)
    return np.stack(codes, axis=1), np.stack([*fits, np.linalg.norm(left, axis=1)], axis=1)


class Rows:
    """The rows of a cell, with intervals for their scores."""

    def __init__(self, table: pa.Table, width: int):
        self.ids, self.labels = (table[c].to_numpy() for c in ("vec_id", "label"))
        self.vectors = matrix(table["embedding"], width)
        fits = np.frombuffer(b"".join(table["fit"].to_pylist())).reshape(len(table), CODES + 1)
        codes = np.frombuffer(b"".join(table["code"].to_pylist()), dtype=np.uint8).reshape(len(table), CODES, -1)
        #: What the codes stand for, and how far the vector is from it at most.
        self.coded = np.zeros((len(table), width))
        for k in reversed(range(CODES)):
            signs = np.unpackbits(codes[:, k], axis=1, count=width)
            self.coded += np.where(signs, 1, -1) * (fits[:, k] / np.sqrt(width))[:, None]
            self.coded = self.coded @ rotation(width).T
        self.off = fits[:, -1] + 1e-9 * fits[:, 0]

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that each row can have with each anchor."""
        estimate = anchors @ self.coded.T
        slack = np.linalg.norm(anchors, axis=1, keepdims=True) * self.off + 1e-3
        return estimate - slack, estimate + slack

    def best(self, anchors: np.ndarray, may: np.ndarray, sure: np.ndarray, low: np.ndarray, high: np.ndarray, most: int, fits: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, row, score) of the ``most`` best rows of each anchor among those that ``may`` count and whose score ``fits``.

        Rows that ``sure`` marks count whatever their score within the interval, so none below the
        least scores of the best of them is looked at.
        """
        floor = np.where(sure, low, -np.inf)
        for _ in range(most - 1):  # much faster than a partial sort where few rows count
            floor[np.arange(len(floor)), floor.argmax(axis=1)] = -np.inf
        anchor, row = np.nonzero(may & (high >= floor.max(axis=1, keepdims=True)))
        score = np.einsum("ij,ij->i", anchors[anchor], self.vectors[row]).astype(np.int64)
        kept = fits(anchor, score)
        anchor, row, score = anchor[kept], row[kept], score[kept]
        order = np.lexsort((self.ids[row], -score, anchor))
        anchor, row, score = anchor[order], row[order], score[order]
        first = np.searchsorted(anchor, anchor)
        kept = np.arange(len(anchor)) - first < most
        return anchor[kept], row[kept], score[kept]


def in_cells(rows: DataFrame, anchors: DataFrame, blocks: int, groups: int, solve: Callable[[Rows, pa.Table], Iterator[pa.Table]], width: int, schema: str) -> DataFrame:
    """``solve`` for every block of anchors with every group of rows, each cell in one task."""
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    placed = rows.withColumn("anchor", F.lit(False)).withColumn("group", group).withColumn("block", every(blocks))
    asked = anchors.withColumn("anchor", F.lit(True)).withColumn("block", block).withColumn("group", every(groups))

    def cell(table: pa.Table) -> pa.Table:
        searched, asking = table.filter(pc.invert(table["anchor"])), table.filter(table["anchor"])
        found = [pa.table({n: pa.array([], t) for n, t in zip(names, kinds, strict=True)})]
        if len(searched) and len(asking):
            held = Rows(searched, width)
            found += [solve(held, asking.slice(at, ANCHORS_AT_ONCE)) for at in range(0, len(asking), ANCHORS_AT_ONCE)]
        return pa.concat_tables(found)

    names = [c.split()[0] for c in schema.split(", ")]
    kinds = [pa.int64()] * len(names)
    return placed.unionByName(asked, allowMissingColumns=True).groupBy("group", "block").applyInArrow(cell, schema)


def first_of_each(found: DataFrame, keys: list[str], score: str, row: str, most: int) -> DataFrame:
    """The ``most`` rows of each key with the highest scores, ties by smaller id, with their ``rank``."""
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), row)))
    return ranked.where(F.col("rank") <= most)


def mine_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """For every anchor and each of its best positives, the best rows of other labels in a band of scores.

    ``vectors`` has vec_id, label and embedding; ``anchor`` tells which of its rows are anchors.  A
    score is the inner product of vectors scaled to integers.  Positives are the other rows of the
    anchor's label with the highest scores.  Negatives score from ``least`` to ``most`` percent of
    the positive, the highest first.  Ties go to the smaller id.

    Rows with a null id or label, or a null or non-finite component, take no part; of rows with the same id one does,
    that with the smallest label and then vector.  Short vectors count as ending in zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    one = usable.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("int").alias("label"), F.col("embedding").cast("array<float>").alias("embedding"), anchor.alias("anchor"))).alias("row"))
    one = one.select("vec_id", "row.*")
    n, n_anchors, width = one.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("embedding"))).head()
    width = max(width or 0, 1)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, fits = encode(matrix(batch["embedding"], width))
            for name, values in (("code", codes), ("fit", fits)):
                batch = batch.append_column(name, pa.array([v.tobytes() for v in values], pa.binary()))
            yield batch

    rows = checkpoint(one.mapInArrow(encoded, ENCODED))
    anchors = rows.where("anchor").select("vec_id", "label", "embedding")
    groups, blocks = -(-max(n, 1) // CELL), -(-max(n_anchors, 1) // CELL)

    def closest(held: Rows, asked: pa.Table) -> pa.Table:
        ids, labels = (asked[c].to_numpy()[:, None] for c in ("vec_id", "label"))
        own = matrix(asked["embedding"], width)
        same = (held.labels == labels) & (held.ids != ids)
        anchor, row, score = held.best(own, same, same, *held.intervals(own), positives, lambda a, s: np.ones(len(s), dtype=bool))
        return pa.table({"anchor_id": ids[anchor, 0], "positive_id": held.ids[row], "positive_score": score})

    def just_below(held: Rows, asked: pa.Table) -> pa.Table:
        own = matrix(asked["embedding"], width)
        low, high = held.intervals(own)
        other = held.labels != asked["label"].to_numpy()[:, None]
        ids, pairs, found = asked["vec_id"].to_numpy(), asked["positives"].to_pylist(), []
        for place in range(positives):
            given = [p[place] if place < len(p) else None for p in pairs]
            positive = np.array([p["positive_id"] if p else -1 for p in given])
            limit = np.array([p["positive_score"] if p else -1 for p in given])  # no score fits a band below zero
            under, over = (limit[:, None] * share / 100 for share in (least, most))
            may, sure = other & (high >= under) & (low <= over), other & (low >= under) & (high <= over)
            fits = lambda a, s, limit=limit: (least * limit[a] <= 100 * s) & (100 * s <= most * limit[a])
            anchor, row, score = held.best(own, may, sure, low, high, negatives, fits)
            found.append(pa.table({"anchor_id": ids[anchor], "positive_id": positive[anchor], "positive_score": limit[anchor], "negative_id": held.ids[row], "negative_score": score}))
        return pa.concat_tables(found)

    near = in_cells(rows, anchors, blocks, groups, closest, width, "anchor_id long, positive_id long, positive_score long")
    near = first_of_each(near, ["anchor_id"], "positive_score", "positive_id", positives)
    listed = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    below = in_cells(rows, anchors.join(listed, "vec_id"), blocks, groups, just_below, width, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranked = first_of_each(below, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
