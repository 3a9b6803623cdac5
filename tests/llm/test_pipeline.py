"""Stages of the corpus pipeline on rows with repeated and missing ids."""

from __future__ import annotations

import pytest

import corpus_pipeline
from corpus_pipeline import cut_repeated_passages, drop_near_duplicates, encode, keep_good, mix_sources

# Invented texts that share no run of words.
A = "the small boat left the harbour before the storm came over the hills"
B = "nobody in town remembers who first painted every door of that street blue"
C = "seven clocks on one wall show seven times and none of them is right"


def test_one_row_of_each_group_stays(spark):
    rows = [(1, A), (3, A), (3, B), (7, B), (None, B), (None, C), (None, C), (9, None), (9, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, number string")
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.schema == docs.schema
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(
        f"Row(doc_id={k}, text={t!r})" for k, t in [(1, A), (3, B), (None, C), (9, None)]
    )
    assert drop_near_duplicates(spark, docs.where("false"), "").count() == 0


def test_other_stages_on_odd_rows(spark, sf_small):
    passage = " ".join(f"p{i}" for i in range(20))
    long = " ".join(f"n{i * i % 9973}" for i in range(30_000))
    rows = [(1, passage), (2, f"own text  {passage}"), (2, "again\n"), (3, passage), (None, ""), (4, None), (5, long), (6, f" {C} ")]
    docs = spark.createDataFrame([(k, t, "en", "s", len(t or ""), "x") for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long, n_words string")
    cut = cut_repeated_passages(spark, docs, sf_small)
    assert cut.schema.names == docs.schema.names
    got = {(r.doc_id, r.text, r.n_chars) for r in cut.collect()}
    assert got == {(k, t, len(t or "")) for k, t in rows if k != 3 and t != rows[1][1]} | {(2, "own text", 8)}
    for stage in (keep_good, mix_sources):
        kept = stage(spark, docs, sf_small)
        assert kept.schema.names == docs.schema.names and kept.exceptAll(docs).count() == 0
        assert stage(spark, docs.where("false"), sf_small).count() == 0
    assert encode(spark, docs, sf_small).count() == len(rows)


@pytest.mark.slow
def test_all_stages(spark, sf_small):
    found = corpus_pipeline.run(spark, sf_small)
    texts = corpus_pipeline.read(spark, sf_small, "documents")
    assert 0 < found.count() < texts.count() and found.where("n_tokens <> size(ids)").count() == 0
