"""Remove long byte strings that an earlier document already has, by prefix-free parsing.

A rolling hash cuts the corpus into overlapping phrases: the least hash of the short strings
inside a window of ``length`` bytes is its trigger, and neighbouring windows with one trigger
form a phrase.  Every window lies whole in one phrase, and equal windows have equal triggers.
Strings that are common in the corpus are triggers only of windows that have no other, or else all
text around a common string would meet in one place.

The corpus is then a parse (which phrase stands where) over a dictionary of distinct phrases,
so repeated text is kept once.  The dictionary is dealt out by trigger, and each part sorts the
suffixes of its phrases.  Equal windows are neighbours in that order, whatever phrases they come
from, and the parse tells in which documents they start.

Text is grouped by document and the dictionary by trigger, both in groups of bounded size.  A
phrase that many documents share counts once for each group of documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.llm.hashing import STIR
from skewkit.llm.shared import read, uniform

TRIGGER = 8
#: Bytes of text in a group of documents; a part of the dictionary has about three times as many.
GROUP_BYTES = 6 << 20
#: Bytes of text, about, in which common strings are counted; a miscount changes the size of groups only.
SAMPLE_BYTES = 4 << 20
#: Leading bits of a string's hash by which it counts as common.
COMMON_BITS = 22
DICTIONARY = "shard long, part long, sizes binary, owners binary, n_bytes long, phrases binary"
REPEATS = "part long, shard long, repeats binary, n long"
CLEANED = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"


def hash_strings(data: np.ndarray) -> np.ndarray:
    """A hash of the TRIGGER bytes from each place on."""
    strings = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, TRIGGER)).view("<u8")[:, 0]
    return (strings * STIR >> np.uint64(32)).astype(np.uint32)


def common_strings(docs: DataFrame, total: int, most: float) -> np.ndarray | None:
    """Which leading bits of hashes have more than ``most`` strings in ``docs`` of ``total`` bytes; None if none have."""
    share = min(1.0, SAMPLE_BYTES / max(1, total))
    sample = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull() & (uniform("doc_id", F.lit("sample")) < share))

    def counted(batches):
        for batch in batches:
            data = np.frombuffer(b"\n".join(batch["text"].to_pylist()), dtype=np.uint8)
            if len(data) >= TRIGGER:
                found, n = np.unique(hash_strings(data) >> np.uint32(32 - COMMON_BITS), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64))], names=["bits", "n"])

    counts = sample.select(F.encode("text", "UTF-8").alias("text")).mapInArrow(counted, "bits long, n long")
    found = counts.groupBy("bits").agg(F.sum("n").alias("n")).where(F.col("n") > most * share).toPandas()["bits"]
    if not len(found):
        return None
    common = np.zeros(1 << COMMON_BITS, dtype=bool)
    common[found] = True
    return common


def triggers(data: np.ndarray, length: int, common: np.ndarray | None = None) -> np.ndarray:
    """For each window of ``length`` bytes, the least hash of the strings of TRIGGER bytes inside it, common ones last."""
    least = hash_strings(data)
    if common is not None:
        least = least >> np.uint32(1) | common[least >> np.uint32(32 - COMMON_BITS)].astype(np.uint32) << np.uint32(31)
    width, goal = 1, length - TRIGGER + 1
    while width < goal:
        step = min(width, goal - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


@dataclass
class Parse:
    """The phrases of a group of documents and where they stand in its joined text."""

    data: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    docs: np.ndarray
    entries: np.ndarray
    phrases: list[bytes]
    first: np.ndarray
    shards: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], length: int, shards: int, common: np.ndarray | None = None) -> Parse:
        """Parse ``texts``, which stand in the order of their ids.  Each phrase's ``first`` is its first use."""
        joined = b"".join(texts)
        data = np.frombuffer(joined, dtype=np.uint8)
        edges = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        none = np.zeros(0, dtype=np.int64)
        if len(data) < length:
            return cls(data, edges, none, none, none, none, [], none, none)
        least = triggers(data, length, common)
        whole = np.ones(len(least), dtype=bool)
        for edge in edges[1:-1].tolist():
            whole[max(0, edge - length + 1) : edge] = False
        new = np.ones(len(least), dtype=bool)
        new[1:] = (least[1:] != least[:-1]) | ~whole[:-1]
        starts = np.flatnonzero(new & whole)
        last = np.ones(len(least), dtype=bool)
        last[:-1] = new[1:] | ~whole[1:]
        ends = np.flatnonzero(last & whole) + length
        index: dict[bytes, int] = {}
        entries = np.fromiter((index.setdefault(joined[a:b], len(index)) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)), dtype=np.int64, count=len(starts))
        first = np.full(len(index), len(starts))
        np.minimum.at(first, entries, np.arange(len(starts)))
        docs = np.searchsorted(edges, starts, side="right") - 1
        return cls(data, edges, starts, ends - starts, docs, entries, list(index), first, least[starts[first]].astype(np.int64) % shards)


def equal_windows(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions ``at`` whose next ``length`` bytes occur at several of them, in suffix order, and their classes.

    Sorts the suffixes eight bytes at a time and drops those that have no equal so far.
    """
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    classes = None
    for offset in [*range(0, length - 8, 8), length - 8]:
        keys = np.ascontiguousarray(words[at + offset]).view(">u8")[:, 0].astype(np.uint64)
        order = np.argsort(keys) if classes is None else np.lexsort((keys, classes))
        # One array after another, as each may be several times as large as the text.
        at = at[order]
        keys = keys[order]
        new = np.ones(len(at) + 1, dtype=bool)
        new[1:-1] = keys[1:] != keys[:-1]
        if classes is not None:
            classes = classes[order]
            new[1:-1] |= classes[1:] != classes[:-1]
        del order, keys
        twin = ~(new[:-1] & new[1:])
        at, classes = at[twin], np.cumsum(new[:-1])[twin]
    return at, classes


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, ``count`` numbers long, one after another."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def repeats_in(sizes: np.ndarray, owners: np.ndarray, text: bytes, length: int) -> np.ndarray:
    """(phrase, first window, last window) of windows that start in a document before the phrase's owner."""
    edges = np.concatenate([[0], np.cumsum(sizes)])
    index: dict[bytes, int] = {}
    entries = np.fromiter((index.setdefault(text[a:b], len(index)) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)), dtype=np.int64, count=len(sizes))
    least = np.full(len(index), np.iinfo(np.int64).max)
    np.minimum.at(least, entries, owners)
    chosen = np.full(len(index), len(sizes))
    np.minimum.at(chosen, entries, np.arange(len(sizes)))

    windows = sizes[chosen] - length + 1
    data = np.frombuffer(text, dtype=np.uint8)
    at, classes = equal_windows(data, ranges(edges[chosen], windows), length)
    holder = np.full(len(sizes), -1)
    holder[chosen] = np.arange(len(chosen))
    phrase = holder[np.searchsorted(edges, at, side="right") - 1]
    found = [np.zeros((3, 0), dtype=np.int64)]
    if len(at):
        begins = np.flatnonzero(np.diff(classes, prepend=-1))
        earliest = np.repeat(np.minimum.reduceat(least[phrase], begins), np.diff(begins, append=len(at)))
        early = earliest < least[phrase]
        places = np.sort(at[early])
        if len(places):
            of = holder[np.searchsorted(edges, places, side="right") - 1]
            breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(of) != 0))
            heads, tails = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(places) - 1]])
            base = edges[chosen[of[heads]]]
            runs = np.stack([of[heads], places[heads] - base, places[tails] - base])
            same = np.argsort(entries, kind="stable")
            users = np.searchsorted(entries[same], [runs[0], runs[0] + 1])
            members = same[ranges(users[0], users[1] - users[0])]
            spread = np.repeat(runs, users[1] - users[0], axis=1)
            first = owners[members] == least[spread[0]]
            found.append(np.stack([members, spread[1], spread[2]])[:, first])
    later = np.flatnonzero(owners > least[entries])
    found.append(np.stack([later, np.zeros_like(later), sizes[later] - length]))
    return np.concatenate(found, axis=1)


def remove_repeats(docs: DataFrame, length: int = 50, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Each document's bytes without those that lie in a string of ``length`` bytes found earlier.

    Earlier means: the same string starts in a document of ``docs`` (doc_id, text) with a smaller
    id.  Gives the number of bytes, the removed spans and the remaining bytes of every row.  A
    null text is empty.  Rows that share an id are not earlier than one another, and a row
    without an id neither loses bytes nor makes others lose any.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, shards = 1 + total // group_bytes, 1 + total // group_bytes
    # A string is in as many windows as it has places there; those of one string may fill a quarter of a group.
    common = docs.sparkSession.sparkContext.broadcast(common_strings(docs, total, group_bytes / 4 / (length - TRIGGER + 1)) if shards > 1 else None)
    part = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(parts))
    grouped = docs.select(part.alias("part"), "doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))

    def parsed(table: pa.Table) -> tuple[pa.Table, np.ndarray, Parse]:
        table = table.filter(table["doc_id"].is_valid()).sort_by("doc_id")
        return table, table["doc_id"].to_numpy(), Parse.of(table["text"].to_pylist(), length, shards, common.value)

    def dictionary(table: pa.Table) -> pa.Table:
        number = table["part"][0].as_py()
        _, ids, parse = parsed(table)
        order = np.argsort(parse.shards, kind="stable")
        bounds = np.searchsorted(parse.shards[order], np.arange(shards + 1))
        rows = []
        for shard in range(shards):
            mine = order[bounds[shard] : bounds[shard + 1]]
            if len(mine):
                uses = parse.first[mine]
                text = b"".join(parse.phrases[i] for i in mine.tolist())
                rows.append((shard, number, parse.sizes[uses].astype("<i8").tobytes(), ids[parse.docs[uses]].astype("<i8").tobytes(), len(text), pa.compress(text, "zstd", asbytes=True)))
        names = [c.split()[0] for c in DICTIONARY.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.binary()]
        return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)

    def search(table: pa.Table) -> pa.Table:
        rows = table.sort_by("part").to_pylist()
        sizes = [np.frombuffer(r["sizes"], dtype="<i8") for r in rows]
        owners = np.concatenate([np.frombuffer(r["owners"], dtype="<i8") for r in rows])
        text = b"".join(pa.decompress(r["phrases"], r["n_bytes"], "zstd", asbytes=True) for r in rows)
        found = repeats_in(np.concatenate(sizes), owners, text, length)
        found = found[:, np.argsort(found[0], kind="stable")]
        first = np.concatenate([[0], np.cumsum([len(s) for s in sizes])])
        bounds = np.searchsorted(found[0], first)
        out = []
        for i, row in enumerate(rows):
            own = found[:, bounds[i] : bounds[i + 1]]
            if own.size:
                own = own - np.array([[first[i]], [0], [0]])
                out.append((row["part"], row["shard"], pa.compress(own.astype("<i4").tobytes(), "zstd", asbytes=True), own.size))
        return pa.table([pa.array([r[i] for r in out], k) for i, k in enumerate((pa.int64(), pa.int64(), pa.binary(), pa.int64()))], names=["part", "shard", "repeats", "n"])

    def clean(table: pa.Table, repeats: pa.Table) -> pa.Table:
        rest = table.filter(table["doc_id"].is_null())
        table, _, parse = parsed(table)
        order = np.argsort(parse.shards, kind="stable")
        bounds = np.searchsorted(parse.shards[order], np.arange(shards + 1))
        change = np.zeros(len(parse.data) + 1, dtype=np.int32)

        def cover(starts: np.ndarray, ends: np.ndarray) -> None:
            np.add.at(change, starts, 1)
            np.add.at(change, ends, -1)

        by_entry = np.argsort(parse.entries, kind="stable")
        owners = table["doc_id"].to_numpy()
        later = owners[parse.docs] > owners[parse.docs[parse.first[parse.entries]]]
        cover(parse.starts[later], (parse.starts + parse.sizes)[later])
        for row in repeats.to_pylist():
            mine, low, high = np.frombuffer(pa.decompress(row["repeats"], row["n"] * 4, "zstd", asbytes=True), dtype="<i4").reshape(3, -1).astype(np.int64)
            entry = order[bounds[row["shard"]] + mine]
            users = np.searchsorted(parse.entries[by_entry], [entry, entry + 1])
            starts = parse.starts[by_entry[ranges(users[0], users[1] - users[0])]]
            cover(starts + np.repeat(low, users[1] - users[0]), starts + np.repeat(high, users[1] - users[0]) + length)
        removed = np.cumsum(change[:-1]) > 0

        ids, sizes, spans, kept = [], [], [], []
        for doc_id, a, b in zip(table["doc_id"].to_pylist(), parse.edges[:-1].tolist(), parse.edges[1:].tolist(), strict=True):
            own = removed[a:b]
            turns = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
            ids.append(doc_id)
            sizes.append(b - a)
            spans.append([{"start": s, "end": e} for s, e in zip(turns[::2], turns[1::2], strict=True)])
            kept.append(parse.data[a:b][~own].tobytes())
        for text in rest["text"].to_pylist():
            ids.append(None)
            sizes.append(len(text))
            spans.append([])
            kept.append(text)
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    found = grouped.groupBy("part").applyInArrow(dictionary, DICTIONARY).groupBy("shard").applyInArrow(search, REPEATS)
    return grouped.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(clean, CLEANED)


def removal_report(docs: DataFrame) -> DataFrame:
    """Per document the number of bytes, of those removed and of removed spans, and a digest of the rest."""
    cleaned = remove_repeats(docs)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from all documents the strings of 50 bytes that earlier documents have."""
    return removal_report(read(spark, folder, "documents"))
