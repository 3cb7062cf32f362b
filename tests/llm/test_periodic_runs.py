"""Runs of repeated words against a brute-force search, in whole documents and in parts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from skewkit.llm.periodic_runs import collapse, find_runs, run_report, with_runs


def brute_runs(text: str | None) -> list[tuple[int, int, int]]:
    """(start, period, length) of every run, by comparing all places for each period."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, q, length) for (start, length), q in found.items())


def repetitive_texts(count: int) -> list[str | None]:
    draw = random.Random(5)
    texts = [None, "", " \n", "word", "a " * 700, "a b " * 300 + "c " * 300, "é\xa0x " * 9, "a b c d e f " * 4]
    for _ in range(count):
        words: list[str] = []
        while len(words) < draw.randint(0, 150):
            words += draw.choices("ab", k=draw.randint(1, 9)) * draw.randint(1, 9) + draw.choices("abc", k=draw.randint(0, 5))
        texts.append(" ".join(words))
    return texts


def test_runs_equal_brute_force_however_documents_are_cut(spark):
    texts = repetitive_texts(150)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = sorted((i, *r) for i, t in enumerate(texts) for r in brute_runs(t))
    columns = ("doc_id", "start", "period", "length")
    assert len(expected) > 300
    assert sorted(map(tuple, find_runs(docs).select(*columns).collect())) == expected
    assert sorted(map(tuple, find_runs(docs, long_text=40, part_words=16).select(*columns).collect())) == expected


def test_collapsed_text_keeps_one_period():
    runs = [{"start": 1, "period": 2, "length": 9}]
    assert collapse("x a b\na b  a b a b a y", runs) == "x a b y"
    assert collapse(None, []) == collapse(" \n", []) == ""


def test_report_takes_odd_rows(spark):
    repeated = "so it goes on " * 5
    rows = [(1, None), (2, ""), (3, repeated), (3, repeated), (3, "other words"), (None, repeated), (4, "a " * 8 + "b " * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for name in ("runs", "of", "hash", "start", "text_hash"):
        docs = docs.withColumn(name, F.lit("clash"))
    found = run_report(docs).collect()
    assert sorted(((r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in found), key=str) == sorted(
        [(1, 0, *[None] * 4), (2, 0, *[None] * 4), (3, 1, 0, 20, 4, 5000), (3, 1, 0, 20, 4, 5000), (3, 0, *[None] * 4), (None, 1, 0, 20, 4, 5000), (4, 2, 0, 8, 1, 8000)], key=str
    )
    assert run_report(docs.limit(0)).count() == 0
    assert with_runs(docs).where("doc_id = 4").head().runs == [(0, 1, 8), (8, 1, 8)]
