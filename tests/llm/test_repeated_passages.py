"""Passage removal against a comparison of all windows."""

from __future__ import annotations

import random

from cardwatch.llm.substring_dedup import remove_repeats
from tests.llm.brute import without_repeats


def check(spark, texts: dict[int, str | None], window: int = 13) -> None:
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in texts.items()], "doc_id long, text string, _id string, seed int")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs, window=window).collect()}
    assert got == without_repeats(texts, window)


def test_random_texts_with_shared_passages(spark):
    draw = random.Random(3)
    passages = [[f"w{draw.randrange(40)}" for _ in range(draw.randrange(10, 40))] for _ in range(8)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n ", 3: "few words only", 4: "a " * 50, 5: "a " * 40, 6: "é\xa0ü " * 20, 7: "é\xa0ü " * 20}
    for key in range(10, 90):
        words = []
        for _ in range(draw.randrange(5)):
            words += draw.choice(passages)
            words += [f"w{draw.randrange(40)}" for _ in range(draw.randrange(12))]
        texts[key] = " ".join(words)
    check(spark, texts)
    check(spark, texts, window=4)


def test_copies_and_long_texts(spark):
    long = " ".join(f"n{i * i % 9973}" for i in range(60_000))
    texts = {k: "one two three four five six seven eight nine ten eleven twelve thirteen fourteen" for k in range(300)}
    check(spark, texts | {500: long, 501: long[: len(long) // 2] + " end"})


def test_rows_without_key_repeated_keys_and_carried_columns(spark):
    text = " ".join(f"t{i}" for i in range(20))
    docs = spark.createDataFrame([(5, text, "a"), (5, text, "b"), (None, text, "c"), (None, text, "d")], "doc_id long, text string, n_words string")
    rows = {r.carried.n_words: (r.doc_id, r.n_removed) for r in remove_repeats(docs, carry=["n_words"]).collect()}
    assert rows == {"a": (5, 0), "b": (5, 0), "c": (None, 20), "d": (None, 20)}
    assert remove_repeats(docs.where("false")).count() == 0


def test_texts_without_repeats_as_they_are(spark):
    passage = " ".join(f"t{i}" for i in range(20))
    rows = [(1, f" {passage}\n"), (2, "two\t words "), (3, None), (4, ""), (5, f"own  words {passage}")]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), as_they_are=True).collect()
    assert {r.doc_id: r.kept_text for r in found} == dict(rows) | {5: "own words"}
