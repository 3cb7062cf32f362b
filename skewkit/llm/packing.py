"""Pack tokenised documents into fixed windows by the sum-of-squares rule.

Each task keeps an array that counts its open windows by fill level.  A document goes to the
level whose choice leaves the smallest sum of squared counts, which spreads the levels and so
keeps partners for later documents.  Documents longer than a window first fill windows of
their own.  When many windows stay open, and at the end, the contents of the open windows are
joined and cut into full ones.  What is left at the end is cut at powers of two, the lengths
that need no padding.

Nothing is shuffled: each task packs the documents it reads, and its number starts its
sequence numbers, so a retried task gives the same rows.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from skewkit.llm.shared import WORD, read

TOKEN_BYTES = 4
END_OF_DOCUMENT = 2
WORD_END = "</w>"
#: Letters and then ASCII punctuation other than an apostrophe, which could begin a contraction.
CLOSED = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]+)")
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
find_words = re.compile(WORD).findall
ROWS_AT_ONCE = 20_000
TEXTS_AT_ONCE = 1_000


def split_words(text: str) -> list[str]:
    """The words of ``text``; four control characters belong to words, though ``str.split`` parts at them."""
    return find_words(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()


class WordTokenizer:
    """Token ids of texts as little-endian bytes, each distinct word encoded once.

    Up to about ``keep`` words are kept from one call to the next, in two generations: when the newer
    is full, the older goes, but for the words that have come again since.

    Right for tokenizers that drop white space and never join characters across it.  Where a
    vocabulary marks its word ends, words of letters are encoded many at a time.
    """

    def __init__(self, path: str, keep: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.batch = tokenizer.encode_batch_fast
        self.ends = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
        self.ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.keep = keep

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text; few at a time, as the library's own results are large."""
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            for coded in self.batch(texts[at : at + TEXTS_AT_ONCE], add_special_tokens=False):
                yield np.array(coded.ids, dtype="<u4")

    def learn(self, words: set[str]) -> None:
        """Encode ``words``; a word with closing punctuation is made of its two parts."""
        parts = {w: m.groups() for w in words if not w.isalpha() and (m := CLOSED.fullmatch(w)) and m[1].isalpha()}
        single = words.difference(parts).union(*parts.values()).difference(self.known)
        letters = [w for w in single if w.isalpha()]
        groups = [letters[i : i + 500] for i in range(0, len(letters), 500)]
        for group, ids in zip(groups, self.encode([" ".join(g) for g in groups]), strict=True):
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(group) and ends[-1] == len(ids):
                cuts, coded = [0, *(ends * TOKEN_BYTES).tolist()], ids.tobytes()
                self.known.update(zip(group, map(coded.__getitem__, map(slice, cuts, cuts[1:])), strict=True))
        rest = [w for w in single if w not in self.known]
        self.known.update(zip(rest, (ids.tobytes() for ids in self.encode(rest)), strict=True))
        for word, (letters, closing) in parts.items():
            self.known[word] = self.known[letters] + self.known[closing]

    def __call__(self, texts: list[str | None]) -> Iterator[bytes]:
        split = [split_words(t or "") for t in texts]
        if len(self.known) > self.keep // 2:
            self.known, self.older = {}, self.known
        missing = set().union(*split).difference(self.known)
        self.known.update((w, self.older[w]) for w in missing.intersection(self.older))
        self.learn(missing.difference(self.known))
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process, which keeps the words of its earlier tasks."""
    return WordTokenizer(path)


@dataclass
class Piece:
    """A run of one document's tokens; ``total`` counts the whole document's."""

    doc_id: int | None
    start: int
    total: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // TOKEN_BYTES

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return Piece(self.doc_id, self.start, self.total, self.ids[: at * TOKEN_BYTES]), Piece(self.doc_id, self.start + at, self.total, self.ids[at * TOKEN_BYTES :])


@dataclass
class Packer:
    """Windows of ``size`` tokens, at most ``most_open`` of them partly filled at a time."""

    size: int
    most_open: int
    open: dict[int, list[list[Piece]]] = field(default_factory=lambda: defaultdict(list))

    def __post_init__(self) -> None:
        self.levels = np.zeros(self.size + 1, dtype=np.int64)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a document; gives the windows that this fills."""
        while len(piece) > self.size:
            full, piece = piece.cut(self.size)
            yield [full]
        n = len(piece)
        before, after = self.levels[: self.size - n + 1], self.levels[n:]
        growth = 2 * after + 1 - np.where(before > 0, 2 * before - 1, 0)
        growth[-1] -= 1  # a full window leaves the count
        growth[1:][before[1:] == 0] = np.iinfo(np.int64).max
        level = int(growth.argmin())
        window = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        window.append(piece)
        if level + n == self.size:
            yield window
            return
        self.open[level + n].append(window)
        self.levels[level + n] += 1
        if self.levels.sum() > self.most_open:
            yield from self.drain()

    def drain(self) -> Iterator[list[Piece]]:
        """Join the open windows and cut them into full ones; one stays open at most."""
        window, room = [], self.size
        for level in sorted(self.open, reverse=True):
            for piece in (p for w in self.open[level] for p in w):
                while len(piece) >= room:
                    head, piece = piece.cut(room)
                    yield [*window, head]
                    window, room = [], self.size
                if len(piece):
                    window.append(piece)
                    room -= len(piece)
        self.open.clear()
        self.levels[:] = 0
        if window:
            self.open[self.size - room].append(window)
            self.levels[self.size - room] = 1

    def finish(self) -> Iterator[list[Piece]]:
        """All that is still open, as full windows and then windows with lengths of powers of two."""
        yield from self.drain()
        rest = [p for windows in self.open.values() for w in windows for p in w]
        left = sum(map(len, rest))
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            window = []
            while room:
                piece = rest.pop(0)
                if len(piece) > room:
                    piece, tail = piece.cut(room)
                    rest.insert(0, tail)
                window.append(piece)
                room -= len(piece)
            yield window


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 4096, most_open: int = 1024) -> DataFrame:
    """Every piece of every document of ``docs`` (doc_id, text) with its place in a sequence.

    A document's tokens end with the end-of-document id, so a null or empty text has that one
    token.  Repeated rows are packed as often as they occur.  A task holds the tokens of at most
    ``most_open`` windows.
    """

    def packed(batches):
        encode, packer, rows = word_tokenizer(tokenizer), Packer(size, most_open), []
        number = TaskContext.get().partitionId() << 40

        def place(windows):
            nonlocal number
            for window in windows:
                offset = 0
                for p in window:
                    rows.append((p.doc_id, p.start, len(p), zlib.crc32(p.ids), p.total, number, offset))
                    offset += len(p)
                number += 1

        def written():
            columns = zip(*rows, strict=True)
            batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)
            rows.clear()
            return batch

        names = [c.split()[0] for c in PIECES.split(", ")]
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(part["text"].to_pylist()), strict=True):
                    ids += end
                    place(packer.add(Piece(doc_id, 0, len(ids) // TOKEN_BYTES, ids)))
                if len(rows) >= ROWS_AT_ONCE:
                    yield written()
        place(packer.finish())
        if rows:
            yield written()

    return docs.select("doc_id", "text").mapInArrow(packed, PIECES)


def word_vocabulary() -> str:
    """The vocabulary file that packing uses, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into sequences of 4,096 tokens."""
    return pack_documents(read(spark, folder, "documents"), word_vocabulary())
