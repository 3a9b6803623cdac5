"""Token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm.bpe import encode_documents
from cardwatch.llm.jobs import read, vocabulary

ODD = [
    None, "", " \n\t ", "<|endoftext|>", "a<|startoftext|>b <|endoftext", "it's WE'LL 'ſ don''t", "x" * 3000, "12345 ٣٤٥ ½",
    "É é ǅ İstanbul ẞ ς Σ", "한국어 텍스트 日本語", "🙂🙃 👩‍👩‍👧", "\x00\x1f\x7f\x85\xa0 ﻿", "a_b-c...!!! $5.00", "́́", "naïve café ﬁ",
]


def check(docs) -> None:
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    rows = encode_documents(docs, vocabulary()).collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids == ids, repr(texts[row.doc_id][:80])
        assert row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_odd_texts(spark):
    draw = random.Random(1)
    letters = "abcdefghijé'ß 1.-́Ωж中\n"
    mixed = ["".join(draw.choice(letters) for _ in range(draw.randrange(60))) for _ in range(500)]
    rows = [(i, t, "x") for i, t in enumerate(ODD + mixed)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    check(docs)
    hashed = encode_documents(docs, vocabulary()).where(F.sha2(F.array_join("ids", " "), 256) != F.col("ids_sha256"))
    assert hashed.count() == 0
    assert encode_documents(docs.where("false"), vocabulary()).count() == 0


def test_whole_table(spark, sf_mid):
    check(read(spark, sf_mid, "documents"))
