"""Raked weights meet their targets; every row comes back with its chance."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardwatch.llm.jobs import read
from cardwatch.llm.mixing import DIMENSIONS, mixed_documents, raked_cells


def test_raked_cells_meet_all_targets(spark):
    cells = [(s, g, t, 1000 * (1 + i)) for i, (s, g, t) in enumerate((s, g, t) for s in "ab" for g in "xy" for t in "pq")]
    table = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    shares = {("source", "a"): 1.0, ("source", "b"): 2.0, ("lang", "x"): 0.5, ("lang", "y"): 0.5, ("topic", "p"): 3.0, ("topic", "q"): 5.0}
    targets = spark.createDataFrame([(*k, v) for k, v in shares.items()], "dimension string, value string, share double")
    rows = raked_cells(table, targets, DIMENSIONS, keep=0.4, rounds=20).collect()
    drawn = 0.4 * sum(c[3] for c in cells)
    for (name, value), share in shares.items():
        of_name = sum(v for k, v in shares.items() if k[0] == name)
        met = sum(r.chance * r.tokens for r in rows if r[name] == value)
        assert met == pytest.approx(drawn * share / of_name, rel=0.02)
    assert all(0 <= r.chance <= 1 for r in rows)


def test_correlated_cells_are_fitted_until_they_settle(spark):
    cells = [("a", "x", "p", 100_000), ("a", "y", "p", 6_000), ("b", "x", "p", 6_000), ("b", "y", "p", 100_000)]
    table = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    shares = {("source", "a"): 0.55, ("source", "b"): 0.45, ("lang", "x"): 0.45, ("lang", "y"): 0.55, ("topic", "p"): 1.0}
    targets = spark.createDataFrame([(*k, v) for k, v in shares.items()], "dimension string, value string, share double")
    rows = raked_cells(table, targets, DIMENSIONS, keep=0.2).collect()
    for (name, value), share in shares.items():
        met = sum(r.chance * r.tokens for r in rows if r[name] == value)
        assert met == pytest.approx(0.2 * 212_000 * share, rel=0.005)
    with pytest.warns(RuntimeWarning, match="still change"):
        raked_cells(table, targets, DIMENSIONS, keep=0.2, rounds=1)


def test_odd_rows_and_clashing_columns(spark):
    rows = [(None, "a b", None, None), (1, None, "s", "en"), (1, "", "s", "en"), (2, "licensed under x", "s", None), (2, "licensed under x", "s", None)]
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows], "doc_id long, text string, source string, lang string, tokens string, draw int")
    found = mixed_documents(docs)
    assert found.select("row.*").exceptAll(docs).count() == 0
    got = found.collect()
    assert len(got) == len(rows)
    assert sorted(r.tokens for r in got) == [0, 0, 2, 3, 3]
    assert len({r.drawn for r in got if r.row.doc_id == 2}) == 1
    assert mixed_documents(docs.where("false")).count() == 0


def test_drawn_tokens_follow_the_chances(spark):
    # Invented texts of one to twelve words.
    rows = [(i, "word " * (1 + i % 12), "big" if i % 10 else "small", "en") for i in range(20_000)]
    found = mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")).toPandas()
    for _, part in found.groupby("chance"):
        assert part.tokens[part.drawn].sum() / part.tokens.sum() == pytest.approx(part.chance.iloc[0], abs=0.04)
    source = found["row"].map(lambda r: r["source"])
    drawn = found.tokens.where(found.drawn, 0)
    assert drawn[source == "small"].sum() / drawn.sum() > found.tokens[source == "small"].sum() / found.tokens.sum()


def test_targets_beyond_what_is_there_are_shared_out(spark):
    cells = [("a", "x", "p", 100), ("b", "x", "p", 300), ("c", "x", "p", 1000), ("d", "x", "p", 600)]
    table = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    shares = [("source", "a", 0.4), ("source", "b", 0.3), ("source", "c", 0.2), ("source", "d", 0.1), ("source", "gone", 5.0), ("lang", "x", 1.0), ("topic", "p", 1.0)]
    targets = spark.createDataFrame(shares, "dimension string, value string, share double")
    with pytest.warns(RuntimeWarning, match="source 'a'$"):
        rows = raked_cells(table, targets, DIMENSIONS, keep=0.5).collect()
    # Of 1,000 wanted tokens all 400 of a and b are taken (b has just what it should); c and d share the rest two to one.
    assert {r.source: round(r.chance * r.tokens) for r in rows} == {"a": 100, "b": 300, "c": 400, "d": 200}


def test_default_targets_are_met(spark, sf_mid):
    docs = read(spark, sf_mid, "documents")
    found = mixed_documents(docs, carry=["source"]).groupBy("row.source").agg(F.sum("tokens").alias("there"), F.sum(F.col("tokens") * F.col("chance")).alias("drawn")).collect()
    total = sum(r.there for r in found)
    assert sum(r.drawn for r in found) == pytest.approx(0.6 * total, rel=0.01)
    shares = {r.source: r.there**0.7 for r in found}
    for r in found:
        assert r.drawn == pytest.approx(0.6 * total * shares[r.source] / sum(shares.values()), rel=0.01) or r.drawn > 0.99 * r.there
