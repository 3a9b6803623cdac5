"""Digests, proofs and roots against a tree built by plain loops."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cardwatch.llm import manifest


def hashed(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The top of a tree and, for each leaf, all digests beside its way up in one string."""
    beside, owners = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, above_owners = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for i in range(len(run)):
                for owner in owners[at + i]:
                    beside[owner] += "".join(run[:i] + run[i + 1 :])
            above.append(hashed("".join(run)))
            above_owners.append([o for some in owners[at : at + 16] for o in some])
        nodes, owners = above, above_owners
    return nodes[0], beside


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    order = sorted(rows, key=lambda r: ((r[1] is not None, r[1] or ""), (r[0] is not None, r[0] or 0), r[2]))
    groups = [list(some) for _, some in groupby(order, key=lambda r: r[1])]
    tops = [tree([r[2] for r in some]) for some in groups]
    root, above = tree([top for top, _ in tops])
    return [
        (row[0], row[2], top, root, hashed(own + above[g]))
        for g, (some, (top, beside)) in enumerate(zip(groups, tops)) for row, own in zip(some, beside)
    ]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, None: 17, "é": 1}, {"a": 256, "b": 257, "c": 5000} | {f"s{i}": i % 3 + 1 for i in range(40)}])
def test_equals_a_plain_tree(spark, sizes):
    rows = [(i * 7 % n if n > 300 else i, source, hashed(f"{source} {i}")) for source, n in sizes.items() for i in range(n)]
    # Some rows without a key, and whole repeats.
    rows += [(None, "a", hashed("none")), (0, "a", hashed("again")), (0, "a", hashed("again"))] if len(sizes) > 1 else []
    leaves = spark.createDataFrame([(*r, "x", 5) for r in rows], "doc_id long, source string, leaf string, place string, size int")
    found = manifest.with_proofs(leaves)
    assert found.columns == [*leaves.columns, "subroot", "root", "proof"]
    checked = found.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(), manifest.folded(F.col("leaf")).alias("led"))
    got = checked.collect()
    assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, plain_manifest(rows)))
    assert all(r.led == r.root for r in got)
    other = found.select(manifest.folded(F.lit(hashed("other"))).alias("led"), "root")
    assert other.where("led = root").count() == 0


def test_leaves_and_empty_tables(spark):
    rows = spark.createDataFrame([(12, "é", None), (None, "", "x" * 100_000)], "a long, b string, c string")
    got = [r[0] for r in rows.select(manifest.leaf(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [hashed("2:122:é-"), hashed("-0:100000:" + "x" * 100_000)]
    nothing = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert manifest.with_proofs(nothing).count() == 0
