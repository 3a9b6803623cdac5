"""Near-duplicate vectors and exact search against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from cardwatch.llm.embedding_dedup import linked_vectors
from cardwatch.llm.topk import top_matches
from tests.llm.brute import close_pairs, components

SCHEMA = "vec_id long, embedding array<float>, label string, node string, id int"
ODD = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15]


def table(spark, seed: int = 0):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(30, 16))
    rows = []
    for i in range(700):
        vector = centres[i % 30] + draw.normal(size=16) * 0.12 * (i % 4)
        rows.append((i, vector.astype(np.float32).tolist(), [None, "a", "b", "a"][i % 4 if i % 9 == 0 else 1 + i % 2]))
    rows += [(1000 + i, rows[1][1], "b") for i in range(600)]
    rows += [(2000 + i, v, "a") for i, v in enumerate(ODD)]
    return rows, spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)


def is_sound(vector) -> bool:
    return bool(vector) and None not in vector and bool(np.isfinite(vector).all())


def test_links_equal_those_of_all_pairs(spark):
    rows, vectors = table(spark)
    usable = {k: (np.array(v, dtype=float), label) for k, v, label in rows if is_sound(v) and any(v) and label is not None}

    def close(a, b):
        return a[1] == b[1] and a[0] @ b[0] >= 0.98 * np.linalg.norm(a[0]) * np.linalg.norm(b[0])

    links = close_pairs(usable, close)
    roots = components([r[0] for r in rows], links)
    counts = dict.fromkeys(roots, 0)
    for pair in links:
        for end in pair:
            counts[end] += 1
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_vectors(vectors).collect()}
    assert got == {k: (counts[k], roots[k], roots[k] == k) for k in roots}
    assert linked_vectors(vectors.where("false")).count() == 0


def test_best_matches_equal_those_of_all_pairs(spark):
    rows, vectors = table(spark, 1)
    whole = {k: np.floor(np.array(v, dtype=float) * 1024).astype(int) for k, v, _ in rows if is_sound(v)}
    want = []
    for query in (k for k in whole if k % 100 == 0):
        found = sorted((-int(v @ whole[query]), k) for k, v in whole.items() if k != query)[:10]
        want += [(query, rank, k, -score) for rank, (score, k) in enumerate(found, 1)]
    got = top_matches(vectors, vectors.where("vec_id % 100 = 0")).select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_few_and_no_vectors(spark):
    _, vectors = table(spark)
    few = vectors.where("vec_id < 4")
    assert top_matches(few, few.where("vec_id = 0")).count() == 3
    assert top_matches(vectors.where("false"), few).count() == 0
    assert top_matches(few, vectors.where("false")).count() == 0


def test_large_components_count_in_full(spark):
    rows = [(0, [1.0, 0.0]), (1, [200_000.0, 0.0]), (2, [300_000.0, 1.0]), (3, [5_000_000.0, -1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_matches(vectors, vectors.where("vec_id < 2"), k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [
        (q, k, int(rows[q][1][0] * rows[k][1][0]) << 20) for q, k in [(0, 3), (0, 2), (0, 1), (1, 3), (1, 2), (1, 0)]
    ]
    huge = spark.createDataFrame([(0, [1e12]), (1, [1e12])], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="too large"):
        top_matches(huge, huge)
