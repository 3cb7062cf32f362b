"""Mined negatives and score intervals against exact scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skewkit.llm import hard_negatives
from skewkit.llm.hard_negatives import Rows, encode, matrix, mine_negatives

COLUMNS = "vec_id long, label int, embedding array<float>"


def brute_negatives(rows: list[tuple], every: int) -> list[tuple]:
    """All scores of every anchor, sorted."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.floor(256 * np.array([r[2] for r in rows], dtype=np.float32).astype(float)).astype(int)
    found = []
    for i in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            below = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            found += [(ids[i], ids[p], k + 1, ids[j], scores[p], scores[j]) for k, j in enumerate(below[:3])]
    return sorted(found)


def clustered(count: int, width: int) -> list[tuple]:
    """Vectors around a few centres, some of them copies, with labels that do not follow the centres."""
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((5, width))
    vectors = np.round(centres[draw.integers(0, 5, count)] + 0.3 * draw.standard_normal((count, width)), 1) / 8
    return [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(draw.integers(0, 3, count), vectors, strict=True))]


@pytest.mark.parametrize("width", [3, 64, 100])
def test_intervals_hold_the_exact_score(width):
    rows = clustered(300, width)
    vectors = matrix(pa.array([r[2] for r in rows], pa.list_(pa.float32())), width)
    codes, fits = encode(vectors)
    table = pa.table({"vec_id": [r[0] for r in rows], "label": [r[1] for r in rows], "embedding": pa.array([r[2] for r in rows], pa.list_(pa.float32()))})
    table = table.append_column("code", pa.array([c.tobytes() for c in codes])).append_column("fit", pa.array([f.tobytes() for f in fits]))
    low, high = Rows(table, width).intervals(vectors[:50])
    exact = vectors[:50] @ vectors.T
    assert ((low <= exact) & (exact <= high)).all()
    lengths = np.linalg.norm(vectors, axis=1)
    assert np.median((high - low) / (lengths[:50, None] * lengths)) < 0.4


@pytest.mark.parametrize("cell", [8_192, 150])
def test_negatives_equal_brute_force_however_rows_are_dealt(spark, monkeypatch, cell):
    monkeypatch.setattr(hard_negatives, "CELL", cell)
    rows = clustered(700, 16)
    found = mine_negatives(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 10 == 0)
    expected = brute_negatives(rows, 10)
    assert len(expected) > 300
    assert sorted(map(tuple, found.collect())) == expected


def test_odd_rows_take_no_part(spark):
    rows = clustered(120, 8)
    odd = [(1000, None, [1.0] * 8), (1010, 1, None), (1020, 1, [1.0, None] * 4), (1030, 2, [float("nan")] * 8), (1040, 2, [float("inf")] * 8), (None, 1, [1.0] * 8), rows[0], rows[7]]
    vectors = spark.createDataFrame(rows + odd, COLUMNS)
    for name in ("anchor", "row", "rank", "code", "group"):
        vectors = vectors.withColumn(name, F.lit("clash"))
    anchor = F.col("vec_id") % 10 == 0
    assert sorted(map(tuple, mine_negatives(vectors, anchor).collect())) == brute_negatives(rows, 10)
    assert mine_negatives(vectors.limit(0), anchor).count() == 0
    short = spark.createDataFrame([(0, 1, [1.0, 1.0]), (1, 1, [1.0]), (2, 2, [0.7]), (3, 2, []), (4, 2, [0.1])], COLUMNS)
    assert mine_negatives(short, F.col("vec_id") == 0).select("positive_id", "negative_id").collect() == [(1, 2)]


def test_intervals_are_narrow_enough_to_drop_most_rows():
    vectors = np.floor(256 * np.random.default_rng(5).standard_normal((400, 64)))
    codes, fits = encode(vectors)
    columns = {"vec_id": range(400), "label": [0] * 400, "embedding": pa.array(list(vectors / 256), pa.list_(pa.float32()))}
    table = pa.table(columns | {"code": [c.tobytes() for c in codes], "fit": [f.tobytes() for f in fits]})
    low, high = Rows(table, 64).intervals(vectors[:50])
    lengths = np.linalg.norm(vectors, axis=1)
    assert np.median((high - low) / (lengths[:50, None] * lengths)) < 0.05
