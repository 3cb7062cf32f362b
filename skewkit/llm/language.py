"""Tell a text's language by comparing ranks of its most frequent letter groups.

A profile lists the most frequent groups of one to three letters, word ends included, most
frequent first.  A document is compared with each language's profile: every group counts the
places by which its two ranks differ, a group the language lacks counts the most, and the
language with the smallest sum wins.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.llm.shared import read, uniform

UNDETERMINED = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), dtype=bool)


def letter_groups(text: str | None) -> np.ndarray:
    """A number for each group of one to three characters in the lower-cased words of ``text``.

    Anything but a letter is a word end.  A group holds at least one letter, and three
    characters have a letter in the middle.
    """
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    codes *= letters()[codes]
    first, middle, last = codes[:-2], codes[1:-1], codes[2:]
    pairs = codes[:-1] << 21 | codes[1:]
    return np.concatenate([codes[codes > 0], (pairs | 1 << 62)[pairs > 0], (first << 42 | middle << 21 | last)[middle > 0]])


def profile(text: str | None, size: int) -> np.ndarray:
    """The ``size`` most frequent letter groups of ``text``, most frequent first, ties by number."""
    groups, counts = np.unique(letter_groups(text), return_counts=True)
    return groups[np.argsort(-counts, kind="stable")[:size]]


def train_profiles(labelled: DataFrame, size: int = 400, max_documents: int = 2000) -> dict[str, list[int]]:
    """A profile per language from ``labelled`` (doc_id, text, lang).

    About ``max_documents`` documents of each language are used, chosen by a hash of their id;
    a language with fewer is used whole.  One share and one finished profile of ``size`` groups per
    language are all that leaves the tasks.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    share = labelled.groupBy("lang").agg((F.lit(float(max_documents)) / F.count("*")).alias("share"))
    chosen = labelled.join(F.broadcast(share), "lang").where(uniform("doc_id") < F.col("share"))

    def counted(batches):
        for batch in batches:
            for at in range(0, len(batch), 200):
                for lang, texts in batch[at : at + 200].groupby("lang")["text"]:
                    groups, n = np.unique(np.concatenate([letter_groups(t) for t in texts]), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "letters": groups, "n": n})

    counts = chosen.select("lang", "text").mapInPandas(counted, "lang string, letters long, n long")
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "letters")))
    top = counts.groupBy("lang", "letters").agg(F.sum("n").alias("n")).groupBy("lang").agg(F.slice(ranked, 1, size)["letters"].alias("profile"))
    return {row["lang"]: row["profile"] for row in top.orderBy("lang").collect()}


def detect_language(text: Column | str, profiles: dict[str, list[int]]) -> Column:
    """(lang, score) of ``text``: the language of the nearest profile, ties by name.

    The score is 1 for a text ranked exactly as the profile and 0 for one that shares nothing
    with it.  A text without letters, and any text when there are no profiles, is ``und`` with
    score 0.
    """
    langs = sorted(profiles)
    size = max(map(len, profiles.values()), default=0)
    known = np.unique(np.array([g for p in profiles.values() for g in p], dtype=np.int64))
    ranks = np.full((len(langs), len(known) + 1), size, dtype=np.int64)
    for i, lang in enumerate(langs):
        ranks[i, np.searchsorted(known, profiles[lang])] = range(len(profiles[lang]))

    def nearest(text: str | None) -> tuple[str, float]:
        own = profile(text, size)
        if not len(own):
            return UNDETERMINED, 0.0
        at = np.searchsorted(known, own)
        at[known[np.minimum(at, len(known) - 1)] != own] = len(known)
        theirs = ranks[:, at]
        away = np.where(theirs < size, np.abs(theirs - np.arange(len(own))), size).sum(axis=1)
        return langs[best := int(away.argmin())], 1.0 - float(away[best]) / (size * len(own))

    @F.pandas_udf("lang string, score double")
    def detect(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang", "score"])

    return detect(text)


def held_out(doc_id: Column) -> Column:
    """The third of the documents that training never sees, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from profiles of the labelled documents not held out."""
    docs = read(spark, folder, "documents")
    profiles = train_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), detect_language("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
