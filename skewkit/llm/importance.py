"""Select documents that resemble good text, by importance resampling.

Two generative models give the probability of hashed words and word pairs: one of text that
reviewers marked good, one of all raw text.  A document's weight is the logarithm of the ratio
of its probabilities.  A second ratio, of toxic against other labelled documents, finds the words
that tell of toxic text.  These count in full, however long the document and ordinary its rest.

Adding Gumbel noise to the weights and keeping the k largest draws k documents without
replacement, each in proportion to its ratio.  Labelled documents that the models have not seen
tell how many to draw.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.llm.hashing import BASE, hash_tokens, stir
from skewkit.llm.shared import checkpoint, read, uniform

BINS = 1000
#: Occurrences by which both models are drawn together, so that rare words say little.
CAUTION = 20.0
#: Words and pairs that a document's weight stands for at most; else errors would add up with its length.
LONGEST = 300
#: Buckets of single words and stems for the toxic ratio; many, so that a telling word has one to itself.
WORD_BUCKETS = 1 << 18
#: Characters of a word's stem.
STEM = 5
#: A word tells of toxic text if it is so many times as frequent there, with a likelihood ratio
#: statistic that one word in 10,000 reaches by chance.
TELLING, CERTAIN = 4.0, 15.0
#: The limit is -DOUBT where no labels tell good documents from bad ones.
DOUBT = 40.0
#: What labels say of a document; the worst counts if they differ.
GOOD, POOR, TOXIC = 0, 1, 2


@dataclass
class Models:
    """Log ratios of good to raw text per bucket of words and pairs, and of toxic to other text per bucket of words."""

    good: np.ndarray
    toxic: np.ndarray

    def weight(self, text: str | None) -> float:
        """The log ratio of a text, with a long text's sum scaled to ``LONGEST`` words and pairs.

        Words that tell of toxic text are not scaled, and good prose around them does not make up for them.
        """
        words = hash_tokens(text)
        found = features(words, len(self.good))
        weight = float(self.good[found].sum()) * min(1.0, LONGEST / max(1, len(found)))
        toxic = float(self.toxic[distinct_words(words, text)].sum())
        return min(weight, 0.0) - toxic if toxic else weight


def features(words: np.ndarray, buckets: int) -> np.ndarray:
    """The buckets of a text's words and word pairs; all words said twice in a row share one pair."""
    pairs = stir(words[:-1] * np.uint64(BASE) + words[1:])
    pairs[words[:-1] == words[1:]] = 0
    return (np.concatenate([words, pairs]) % np.uint64(buckets)).astype(np.int64)


def distinct_words(words: np.ndarray, text: str | None) -> np.ndarray:
    """The buckets of a text's words and of their stems, each once; a stem shows what inflected and compound words share."""
    return np.unique(np.concatenate([words, hash_tokens(text, STEM)]) % np.uint64(WORD_BUCKETS)).astype(np.int64)


def label_kinds(labels: DataFrame, most: int = 10_000) -> DataFrame:
    """(doc_id, kind, held) of labelled documents, about ``most`` of each kind at most, chosen by a hash of the id.

    A quarter is ``held`` back from training, to set the limit by.
    """
    kind = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, POOR).when(F.col("quality") == 1, GOOD)
    kinds = checkpoint(labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(kind).alias("kind")).where("kind IS NOT NULL"))
    share = F.lit(0.0)
    for row in kinds.groupBy("kind").count().collect():
        share = F.when(F.col("kind") == row["kind"], most / row["count"]).otherwise(share)
    return kinds.where(uniform("doc_id", F.lit("chosen")) < share).withColumn("held", uniform("doc_id", F.lit("held")) < 0.25)


def telling_words(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> np.ndarray:
    """The log ratio of toxic to other documents per bucket, from how many of each have it; 0 where it tells little."""
    if not n_toxic or not n_other:
        return np.zeros(len(toxic))
    both = toxic + other
    expected = both * n_toxic / (n_toxic + n_other)
    surprise = sum(2 * n * np.log(np.maximum(n, 1) / np.where(n > 0, e, 1)) for n, e in ((toxic, expected), (other, both - expected)))
    ratio = np.log((toxic + 0.5) / n_toxic) - np.log((other + 0.5) / n_other)
    return np.where((surprise >= CERTAIN) & (ratio >= np.log(TELLING)), ratio, 0.0)


def train(docs: DataFrame, kinds: DataFrame, buckets: int = 1 << 14) -> Models:
    """The models of ``docs`` with the labels ``kinds`` (doc_id, kind).

    The raw model counts every document, the others count labelled ones.  Without any good
    document all ratios of good text are zero.
    """
    marked = docs.select("doc_id", "text").join(F.broadcast(kinds.select("doc_id", "kind")), "doc_id", "left")

    def counted(batches):
        counts = np.zeros((2, buckets), dtype=np.int64)
        having = np.zeros((2, WORD_BUCKETS + 1), dtype=np.int64)
        for batch in batches:
            for text, kind in zip(batch["text"], batch["kind"], strict=True):
                words = hash_tokens(text)
                found = np.bincount(features(words, buckets), minlength=buckets)
                counts[0] += found
                if kind == GOOD:
                    counts[1] += found
                if kind >= GOOD:
                    having[int(kind == TOXIC), distinct_words(words, text)] += 1
                    having[int(kind == TOXIC), WORD_BUCKETS] += 1
        for model, (first, second) in enumerate((counts, having)):
            at = np.flatnonzero(first + second)
            for part in np.array_split(at, 1 + len(at) // 10_000):
                yield pd.DataFrame({"model": model, "bucket": part, "first": first[part], "second": second[part]})

    totals = marked.select("text", F.coalesce("kind", F.lit(-1)).alias("kind")).mapInPandas(counted, "model long, bucket long, first long, second long")
    rows = totals.groupBy("model", "bucket").agg(F.sum("first").alias("first"), F.sum("second").alias("second")).toPandas()
    raw, target, other, toxic = np.zeros(buckets), np.zeros(buckets), np.zeros(WORD_BUCKETS + 1), np.zeros(WORD_BUCKETS + 1)
    for model, (first, second) in enumerate(((raw, target), (other, toxic))):
        own = rows[rows["model"] == model]
        first[own["bucket"]], second[own["bucket"]] = own["first"], own["second"]
    expected = raw * target.sum() / max(1.0, raw.sum())
    good = np.log((target + CAUTION) / (expected + CAUTION)) if target.sum() else np.zeros(buckets)
    return Models(good, telling_words(toxic[:-1], other[:-1], int(toxic[-1]), int(other[-1])))


def log_weight(text: Column | str, models: Models) -> Column:
    """The log ratio of a text's probability as good text to that as raw text; 0 for no text."""
    shared = SparkSession.active().sparkContext.broadcast(models)

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        return pa.array((shared.value.weight(t.as_py()) for t in texts), pa.float64())

    return weigh(text)


def best_limit(good: np.ndarray, bad: np.ndarray) -> float:
    """The weight that parts ``good`` from ``bad`` with the fewest errors.

    Below zero the middle of the gap between two weights is taken on a logarithmic scale, as bad
    documents spread over several orders of magnitude and good ones do not.
    """
    if not len(good) or not len(bad):
        return -DOUBT
    values = np.unique(np.concatenate([good, bad]))
    lost = np.searchsorted(np.sort(good), values)
    passed = len(bad) - np.searchsorted(np.sort(bad), values)
    at = int(np.argmin(lost + passed))
    low, high = values[max(0, at - 1)], values[at]
    return float(1 - np.sqrt((1 - low) * (1 - high)) if high < 0 else (low + high) / 2 if low > 0 else 1 - np.sqrt(1 - low))


def learn(docs: DataFrame, labels: DataFrame) -> tuple[Models, float]:
    """The models, and the weight that a document needs to count among those to draw."""
    kinds = checkpoint(label_kinds(labels))
    models = train(docs, kinds.where("NOT held"))
    held = docs.select("doc_id", "text").join(F.broadcast(kinds.where("held")), "doc_id")
    weights = held.select("kind", log_weight("text", models).alias("log_weight")).toPandas()
    good = weights["kind"] == GOOD
    return models, best_limit(weights["log_weight"][good].to_numpy(), weights["log_weight"][~good].to_numpy())


def gumbel(*keys: Column) -> Column:
    """Gumbel noise that depends on ``keys`` alone."""
    return -F.log(-F.log(uniform(*keys)))


def kth_largest(values: DataFrame, k: int, few: int = 10_000) -> float:
    """The k-th largest of the one column ``value``.

    Counts per bin narrow the range until the bin that holds it has ``few`` values or one value
    only; only counts and that bin reach the caller.
    """
    if k <= 0:
        return float("inf")
    low, high, n = values.agg(F.min("value"), F.max("value"), F.count("value")).first()
    if k >= n:
        return float("-inf")
    while n > few and high > low:
        width = (high - low) / BINS
        if low + width == low:
            break
        place = F.least(F.floor((F.col("value") - low) / width), F.lit(BINS - 1)).alias("place")
        inside = values.where(F.col("value").between(low, high))
        for row in inside.groupBy(place).agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).orderBy(F.desc("place")).collect():
            if k <= row["n"]:
                low, high, n = row["low"], row["high"], row["n"]
                break
            k -= row["n"]
    if high == low:
        return float(low)
    return float(values.where(F.col("value").between(low, high)).orderBy(F.desc("value")).limit(k).agg(F.min("value")).first()[0])


def draw(weighted: DataFrame, limit: float) -> float:
    """The least noisy weight among the documents of ``weighted`` (doc_id, log_weight) that Gumbel top-k draws.

    As many are drawn as have a weight of ``limit`` or more.
    """
    noisy = checkpoint(weighted.select("log_weight", (F.col("log_weight") + gumbel("doc_id")).alias("value")))
    return kth_largest(noisy.select("value"), noisy.where(F.col("log_weight") >= limit).count())


def weigh_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, weight and whether importance resampling keeps it, for every row of ``docs``.

    Repeated rows share their noise, so ties at the limit are all kept.  An empty or null text
    has weight 0.  Without labels every weight is 0 and every document is kept.
    """
    models, limit = learn(docs, labels)
    weighted = checkpoint(docs.select("doc_id", log_weight("text", models).alias("log_weight")))
    return weighted.withColumn("kept", F.col("log_weight") + gumbel("doc_id") >= draw(weighted, limit))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that importance resampling keeps, with their columns."""
    models, limit = learn(docs, labels)
    weight = log_weight("text", models)
    least = draw(docs.select("doc_id", weight.alias("log_weight")), limit)
    return docs.where(weight + gumbel("doc_id") >= least)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Resample all documents towards those that reviewers marked good."""
    return weigh_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))
