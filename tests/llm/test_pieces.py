"""Piece ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from cardwatch.llm.jobs import PIECES, read
from cardwatch.llm.pieces import PieceEncoder, encode_pieces

ODD = [
    None, "", " ", "  \n\t ", "<s> </s> <unk> <0x0A>", "▁a ▁▁b", "a\x00b\x85\xa0 ﻿", "12345 ٣٤٥ ½", "한국어 日本語 漢", "👩‍👩‍👧 ⁇ ",
    "don't naïve café ﬁ É é", "a" * 50_000, " " * 5_000 + "the", "x=1;\r\n\t\treturn  --y;//", "the the\n\n\nthe",
]


def definition() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as file:
        return file.read()


def check(docs) -> None:
    library = sentencepiece.SentencePieceProcessor(model_proto=definition())
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    rows = encode_pieces(docs, definition()).collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = library.encode(texts[row.doc_id])
        assert row.ids == ids, repr(texts[row.doc_id][:80])
        assert (row.n_tokens, row.decoded) == (len(ids), library.decode(ids))


def test_odd_texts(spark):
    draw = random.Random(1)
    alphabets = ["the in er", "aeiou nrst ,.", "한é漢\n▁x ", "=-_#/* \t\n01"]
    mixed = ["".join(draw.choice(a) for _ in range(draw.randrange(60))) for a in alphabets for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD + mixed)], "doc_id long, text string, ids string")
    check(docs)
    hashed = encode_pieces(docs, definition()).where(F.sha2(F.array_join("ids", ","), 256) != F.col("ids_sha256"))
    assert hashed.count() == 0
    assert encode_pieces(docs.union(docs), definition()).count() == 2 * docs.count()
    assert encode_pieces(docs.where("false"), definition()).count() == 0


def test_whole_table(spark, sf_small):
    check(read(spark, sf_small, "documents"))


def test_other_models_are_refused():
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto.FromString(definition())
    model.normalizer_spec.add_dummy_prefix = False
    with pytest.raises(ValueError, match="leading space"):
        PieceEncoder(model.SerializeToString())
