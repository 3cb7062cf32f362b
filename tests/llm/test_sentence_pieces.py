"""Encoding with spans, compared with the sentencepiece library under several normalisation rules."""

from __future__ import annotations

import hashlib
import random
from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from skewkit.llm import sentence_pieces
from skewkit.llm.sentence_pieces import Model, decode_pieces, digest_ids, encode_documents, piece_model

ODD_TEXTS = ["", " ", "  ", "a", " a ", "<s> </s> <0x41> ▁ ▁▁a", "a" * 5_000, "\x00\r\n\t", "é ß 中 😀" * 9, " x", "a b" * 50_000]
#: Letters, blanks, characters that the map changes, alone or together, and some without a piece.
CHARACTERS = [*"abc the and 12.,  \n\t\r", *"éﬁ①Å한中😀ſ½㍿ｶﾞ▁", "é", "́", "ᄒ", "ᅡ", "ᆫ", "　", "\xa0", "\x00", "​", ""]


@pytest.mark.parametrize("blanks", [False, True])
@pytest.mark.parametrize("mapped", [False, True])
def test_pieces_and_spans_equal_the_library(tmp_path, mapped, blanks):
    with open(piece_model(), "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    if mapped:
        model.normalizer_spec.precompiled_charsmap = (files("sentencepiece") / "package_data/nfkc.bin").read_bytes()
    model.normalizer_spec.remove_extra_whitespaces = blanks
    path = tmp_path / "test.model"
    path.write_bytes(model.SerializeToString())
    library, own = SentencePieceProcessor(model_file=str(path)), Model(str(path))
    draw = random.Random(7)
    texts = ODD_TEXTS + ["".join(draw.choices(CHARACTERS, k=draw.randint(1, 60))) for _ in range(1_000)]
    for text, (ids, starts, ends) in zip(texts, own.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert own.decode(ids) == library.decode(ids.tolist())
        spans = [(p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
        assert list(zip(starts[1:-1].tolist(), ends[1:-1].tolist(), strict=True)) == spans


def test_model_keeps_the_words_that_come_again(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "WORDS_KEPT", 2)
    model = Model(piece_model())
    first = [ids.tolist() for ids, _, _ in model.encode(["one two three", "four"])]
    encoded, pieces = [], model.pieces
    model.pieces = lambda words, **more: (encoded.extend(words), pieces(words, **more))[1]
    assert [ids.tolist() for ids, _, _ in model.encode(["one two three", "five"])][0] == first[0]
    assert [w.strip("▁") for w in encoded] == ["five"]
    assert {w.strip("▁") for w in model.known} == {"one", "two", "three", "five"}


def test_other_kinds_of_models_are_refused(tmp_path):
    with open(piece_model(), "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    model.pieces[500].type = 4
    path = tmp_path / "test.model"
    path.write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="user-defined"):
        Model(str(path))


def test_documents_keep_every_row(spark):
    rows = [(i, t) for i, t in enumerate([None, *ODD_TEXTS, "again", "again"])] + [(13, "again"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash"))
    pieces = encode_documents(docs, piece_model())
    found = pieces.select("doc_id", decode_pieces("ids", piece_model()).alias("text"), digest_ids("ids").alias("digest"), "ends")
    library = SentencePieceProcessor(model_file=piece_model())
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected.append((doc_id, library.decode(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), len((text or "").encode())))
    assert sorted(((r.doc_id, r.text, r.digest, r.ends[-1]) for r in found.collect()), key=str) == sorted(expected, key=str)
    assert encode_documents(docs.limit(0), piece_model()).count() == 0
    assert spark.range(1).select(decode_pieces(F.lit(None).cast("array<int>"), piece_model()).alias("t")).head().t is None
