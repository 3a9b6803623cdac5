"""Hard negatives against scores of all pairs, and score bounds against the scores themselves."""

from __future__ import annotations

import numpy as np
import pytest

from cardwatch.llm import hard_negatives as module
from cardwatch.llm.hard_negatives import angles, directions, hard_negatives, score_bounds

SCHEMA = "vec_id long, embedding array<float>, label string, shard string, number int"


def plain(rows: list[tuple], asked: set[int], dims: int) -> list[tuple]:
    usable = [(k, np.floor(np.pad(np.array(v, dtype=np.float32).astype(float), (0, dims - len(v))) * 256).astype(int), label) for k, v, label in rows
              if k is not None and v and label is not None and None not in v and np.isfinite(v).all()]
    out = []
    for key, vector, label in usable:
        if key not in asked:
            continue
        scores = sorted((-int(v @ vector), k, name) for k, v, name in usable if k != key)
        positives = [(k, -s) for s, k, name in scores if name == label][:5]
        for positive, top in positives:
            near = [(k, -s) for s, k, name in scores if name != label and 50 * top <= -100 * s <= 95 * top][:3]
            out += [(key, positive, rank, k, top, score) for rank, (k, score) in enumerate(near, 1)]
    return sorted(out)


def found(result) -> list[tuple]:
    columns = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    return sorted(tuple(r) for r in result.select(*columns).collect())


@pytest.mark.parametrize("dims", [3, 24])
def test_equals_all_pairs(spark, monkeypatch, dims):
    monkeypatch.setattr(module, "SHARD_ROWS", 100)
    monkeypatch.setattr(module, "ANCHOR_ROWS", 7)
    monkeypatch.setattr(module, "GROUPED_SHARDS", 2)
    draw = np.random.default_rng(dims)
    centres = draw.normal(size=(6, dims))
    rows = [(i, (centres[i % 6] + draw.normal(size=dims)).round(2).tolist(), [None, "a", "b", "c"][min(i % 7, 3)]) for i in range(900)]
    # One vector makes up a third of the table, in two labels.
    rows += [(1000 + i, rows[1][1], "ab"[i % 2]) for i in range(500)]
    odd = [None, [], [0.0] * dims, [None] + [1.0] * (dims - 1), [float("nan")] * dims, [float("inf")] * dims, [1.0]]
    rows += [(2000 + 50 * i, v, "a") for i, v in enumerate(odd)] + [(None, rows[1][1], "a"), (5000, rows[2][1], "alone")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    want = plain(rows, {k for k, *_ in rows if k is not None and k % 50 == 0}, dims)
    assert len(want) > 100
    assert found(hard_negatives(table, table.where("vec_id % 50 = 0"))) == want


def test_bounds_hold_and_tell_far_rows_apart():
    draw = np.random.default_rng(1)
    rows = np.floor(256 * np.concatenate([draw.normal(size=(300, 8)) + 5 * np.eye(8)[i] for i in range(3)]))
    references = directions(rows)
    turned, lengths = angles(rows, references)
    for i in range(0, 900, 50):
        low, high = score_bounds(turned[i], lengths[i], turned, lengths)
        scores = rows @ rows[i]
        assert (low <= scores).all() and (scores <= high).all()
        assert (high < 0.95 * scores[i]).mean() > 0.3


def test_few_and_no_rows(spark):
    rows = [(0, [1.0], "a"), (1, [1.0], "a"), (2, [0.5], "b"), (3, [-1.0], "a")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    assert found(hard_negatives(table, table.where("vec_id = 0"))) == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives(table.where("false"), table).count() == 0
    assert hard_negatives(table, table.where("false")).count() == 0
    huge = spark.createDataFrame([(0, [1e9], "a")], "vec_id long, embedding array<double>, label string")
    with pytest.raises(ValueError, match="too long"):
        hard_negatives(huge, huge)
