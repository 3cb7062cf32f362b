"""Encode texts with a SentencePiece BPE model and keep where each piece lies in the text.

A text is normalised first: at every character that begins an entry of the model's compiled
character map, the longest entry that fits is replaced.  Each character of the result records the
place in the text that it came from, so every piece can be traced back to a span of the text's
UTF-8 bytes.  Pieces never join across the start of a word, which lets a worker encode each
distinct word once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewkit.llm.hashing import code_points
from skewkit.llm.shared import read

SPACE = "▁"
ENCODED = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
#: Kinds of pieces as the model file numbers them.
UNKNOWN, CONTROL, USER_DEFINED, BYTE = 2, 3, 4, 6
BPE = 2
#: Where a node of the compiled map keeps its flags: whether an entry ends there, and its label.
ENDS, LABEL = 1 << 8, 0x800000FF
#: Texts encoded at once, and distinct words a worker keeps, but for those that come again.
ROWS_AT_ONCE, WORDS_KEPT = 500, 300_000


class CharacterMap:
    """The replacements of a compiled character map, found by longest prefix."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.nodes = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").tolist()
        self.replacements = compiled[4 + size :]
        self.seen: set[str] = set()
        self.first: set[str] = set()
        self.starts: re.Pattern | None = None

    def below(self, node: int) -> int:
        """Where the children of ``node`` are counted from."""
        unit = self.nodes[node]
        return node ^ (unit >> 10 << (8 if unit & 512 else 0))

    def follow(self, base: int, char: str) -> tuple[int, int] | None:
        """From the children at ``base`` along the bytes of ``char``: the node reached and its children."""
        node = 0
        for byte in char.encode():
            node = base ^ byte
            if self.nodes[node] & LABEL != byte:
                return None
            base = self.below(node)
        return node, base

    def longest(self, text: str, at: int) -> tuple[int, str] | None:
        """The end of the longest entry that ``text`` has at ``at``, and what replaces it."""
        found, base = None, self.below(0)
        for end in range(at, len(text)):
            step = self.follow(base, text[end])
            if step is None:
                break
            node, base = step
            if self.nodes[node] & ENDS:
                found = end + 1, self.nodes[base] & 0x7FFFFFFF
        if found is None:
            return None
        end, begin = found
        return end, self.replacements[begin : self.replacements.index(0, begin)].decode()

    def apply(self, text: str) -> tuple[str, np.ndarray]:
        """``text`` with its entries replaced, and for each character the index of its source."""
        new = set(text) - self.seen
        if new:
            self.seen |= new
            self.first |= {c for c in new if self.follow(self.below(0), c)}
            self.starts = re.compile("[" + re.escape("".join(sorted(self.first))) + "]") if self.first else None
        parts, sources, done, at = [], [], 0, 0
        while self.starts and (m := self.starts.search(text, at)):
            entry = self.longest(text, m.start())
            at = entry[0] if entry else m.end()
            if entry:
                parts += [text[done : m.start()], entry[1]]
                sources += [np.arange(done, m.start()), np.full(len(entry[1]), m.start())]
                done = at
        return "".join([*parts, text[done:]]), np.concatenate([*sources, np.arange(done, len(text) + 1)])


class Model:
    """A SentencePiece BPE model that normalises texts itself and encodes each distinct word once.

    Models with user-defined symbols, without byte pieces, or with pieces that reach from one word
    into the next are refused.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        trainer, kinds = model.trainer_spec, [p.type for p in model.pieces]
        if trainer.model_type != BPE or trainer.treat_whitespace_as_suffix or USER_DEFINED in kinds or BYTE not in kinds or any(SPACE in p.piece.lstrip(SPACE) for p in model.pieces):
            raise ValueError("only BPE models with byte pieces, whose pieces begin words, and without user-defined symbols are supported")
        self.begin, self.end = np.array([[trainer.bos_id], [trainer.eos_id]], dtype=np.int32)
        written = {BYTE: lambda p: bytes([int(p[1:-1], 16)]), CONTROL: lambda p: b"", UNKNOWN: lambda p: trainer.unk_surface.encode()}
        self.surfaces = [written.get(p.type, lambda p: p.replace(SPACE, " ").encode())(p.piece) for p in model.pieces]
        self.chars = np.array([1 if p.type == BYTE else len(p.piece) for p in model.pieces])
        self.continues = np.array([p.type == BYTE and 0x80 <= s[0] < 0xC0 for p, s in zip(model.pieces, self.surfaces, strict=True)])
        self.rules = type(model.normalizer_spec).FromString(model.normalizer_spec.SerializeToString())
        self.map = CharacterMap(self.rules.precompiled_charsmap) if self.rules.precompiled_charsmap else None
        model.normalizer_spec.precompiled_charsmap = b""
        model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.remove_extra_whitespaces = False
        self.pieces = SentencePieceProcessor(model_proto=model.SerializeToString()).encode
        self.known: dict[str, bytes] = {}
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text to encode, and for each of its characters, and its end, the byte of ``text`` it came from."""
        codes = code_points(text)
        offsets = np.zeros(len(codes) + 1, dtype=np.int32)
        np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), out=offsets[1:])
        if self.map:
            text, sources = self.map.apply(text)
            offsets = offsets[sources]
        if self.rules.remove_extra_whitespaces:
            blank = np.append(code_points(text) == 32, True)
            keep = ~blank
            keep[1:] |= ~blank[:-1]  # the first blank after a word
            kept = np.flatnonzero(keep)
            text = "".join(map(text.__getitem__, kept[kept < len(text)])).rstrip(" " + SPACE)
            offsets = offsets[np.append(kept, len(blank) - 1)[: len(text) + 1]]
        if text and self.rules.add_dummy_prefix:
            text, offsets = " " + text, np.insert(offsets, 0, offsets[0])
        return text.replace(" ", SPACE) if self.rules.escape_whitespaces else text, offsets

    def learn(self, words: set[str]) -> None:
        """Keep the ids of ``words``, as bytes."""
        if len(self.known) > WORDS_KEPT:
            self.known = {w: self.known[w] for w in words.intersection(self.known)}
        new = list(words.difference(self.known))
        self.known.update(zip(new, (array("i", ids).tobytes() for ids in self.pieces(new, num_threads=1)), strict=True))

    def lengths(self, ids: np.ndarray) -> np.ndarray:
        """How many characters of the normalised text each piece ends.

        A character without a piece is written as its bytes, the last of which stands for it.
        """
        more = np.append(self.continues[ids[1:]], False)
        return np.where(more, 0, self.chars[ids])

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text its ids with the begin and end ids, and where each begins and ends in the text."""
        normal = [(self.words(text), offsets) for text, offsets in map(self.normalise, texts)]
        self.learn(set().union(*(words for words, _ in normal)))
        for words, offsets in normal:
            ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.int32)
            edges = offsets[np.append(0, np.cumsum(self.lengths(ids)))] if len(ids) else offsets[:1]
            last = offsets[-1:]
            yield np.concatenate([self.begin, ids, self.end]), np.concatenate([[0], edges[:-1], last]), np.concatenate([[0], edges[1:], last])

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for, without the space put before the first word."""
        parts = list(map(self.surfaces.__getitem__, ids.tolist()))
        if self.rules.add_dummy_prefix or self.rules.remove_extra_whitespaces:
            for i, part in enumerate(parts):
                parts[i] = part.removeprefix(b" ")
                if parts[i] or (part and not self.rules.remove_extra_whitespaces):
                    break
        return b"".join(parts).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def load_model(path: str) -> Model:
    """The model of this worker process, which keeps the words of its earlier tasks."""
    return Model(path)


def lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """One list a row."""
    offsets = np.append(0, np.cumsum([len(a) for a in arrays])).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(arrays), pa.int32()))


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Ids of every document of ``docs`` (doc_id, text), with the bytes of the text each one covers.

    Begin and end ids are included and cover nothing.  ``starts`` and ``ends`` count UTF-8 bytes,
    end exclusive.  A null text is taken as an empty one, and repeated rows give repeated rows.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_model(model).encode
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                found = encode([t or "" for t in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), *map(lists, zip(*found, strict=True))], names=["doc_id", "ids", "starts", "ends"])

    return docs.select("doc_id", "text").mapInArrow(encoded, ENCODED)


def decode_pieces(ids: Column | str, model: str) -> Column:
    """The text of each list of ids; null for null."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        decode = load_model(model).decode
        return pa.array((decode(r.values.to_numpy()) if r.is_valid else None for r in rows), pa.string())

    return decode(ids)


def digest_ids(ids: Column | str) -> Column:
    """SHA-256, as lowercase hex, of each list of ids written as little-endian 32-bit numbers."""

    @F.arrow_udf("binary")
    def raw(rows: pa.Array) -> pa.Array:
        return pa.array((r.values.to_numpy().astype("<u4").tobytes() if r.is_valid else None for r in rows), pa.binary())

    return F.sha2(raw(ids), 256)


def piece_model() -> str:
    """The model file of the round trip, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; gives digests of both, to compare tokenised copies of a corpus."""
    model = piece_model()
    pieces = encode_documents(read(spark, folder, "documents"), model)
    return pieces.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        digest_ids("ids").alias("ids_sha256"),
        F.sha2(decode_pieces("ids", model), 256).alias("decoded_sha256"),
        F.element_at("ends", -1).cast("long").alias("n_bytes"),
    )
