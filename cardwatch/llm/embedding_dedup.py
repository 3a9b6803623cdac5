"""Near-duplicate vectors by cosine, within equal labels.

Candidates come from cross-polytope hashing: a vector is turned by fast Hadamard
rotations, and the axis it then lies nearest to is its hash.  Several hashes make
up a bucket, and a vector is put into its nearest buckets of every table
(multiprobe).  Vectors that share a bucket are compared exactly.

Equal vectors are compared once.  A crowded bucket is split into blocks, and each
pair of blocks is a task of its own.  Links are counted where they are found, at
the first bucket two vectors share, so that large groups never become lists of pairs.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.vectors import as_matrix, finite
from cardwatch.operators.components import connected_components
from cardwatch.session import materialized

LEAST_COSINE = 0.98
# Pairs at that cosine share a bucket with a chance above 0.9999.
TABLES, HASHES, PROBES = 4, 3, 4
BLOCK_ROWS = 512


def rotated(rows: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform; the width is a power of 2."""
    width = rows.shape[1]
    for flips in signs:
        rows = rows * flips
        step = 1
        while step < width:
            pairs = rows.reshape(len(rows), -1, 2, step)
            rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), width)
            step *= 2
        rows = rows / np.sqrt(width)
    return rows


def buckets(rows: np.ndarray) -> np.ndarray:
    """The nearest buckets of unit vectors: an array of (row, table, probe)."""
    width = max(8, 1 << (rows.shape[1] - 1).bit_length())
    rows = np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
    ways = np.array(list(product(range(PROBES), repeat=HASHES)))
    out = np.zeros((len(rows), TABLES, PROBES), dtype=np.int64)
    random = np.random.default_rng(width)
    for table in range(TABLES):
        loss, code = 0.0, np.int64(table)
        for part in range(HASHES):
            turned = rotated(rows, random.choice([-1.0, 1.0], (3, width)))
            near = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :PROBES]
            value = np.take_along_axis(turned, near, axis=1)
            axis = near * 2 + (value > 0)
            loss = loss + (np.abs(value[:, :1]) - np.abs(value))[:, ways[:, part]] ** 2
            code = code * (2 * width) + axis[:, ways[:, part]]
        best = np.argsort(loss, axis=1, kind="stable")[:, :PROBES]
        out[:, table] = np.take_along_axis(code, best, axis=1)
    return out


def _roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``count`` positions reaches over the links."""
    root = np.arange(count)
    while True:
        before = root.copy()
        np.minimum.at(root, left, root[right])
        np.minimum.at(root, right, root[left])
        root = root[root]
        if (root == before).all():
            return root


def linked_vectors(
    table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least_cosine: float = LEAST_COSINE
) -> DataFrame:
    """Each vector's number of near duplicates and the group it belongs to.

    Two vectors are linked if their labels are equal, they have the same length and
    their cosine is at least ``least_cosine``.  Returns one row per row of ``table``: ``key``,
    ``n_links`` (rows linked with it directly), ``component_id`` (the smallest key it
    reaches over links, its own included) and ``kept`` (whether that is its own).

    Vectors that are null, empty, zero or hold null or non-finite components, and
    those without a label, have no links.  Rows that repeat a key are vectors of
    their own.  An empty table gives an empty result; other columns are not looked at.
    """
    source = table.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    sound = F.coalesce(finite("vector") & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull()
    kind = source.schema["id"].dataType.simpleString()
    classes = materialized(
        source.where(sound).groupBy("label", "vector").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("low"))
        .withColumn("node", F.xxhash64("label", "vector")), "vectors"
    )

    def hash_rows(batches):
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                rows = as_matrix(part.column("vector"))
                rows /= np.abs(rows).max(axis=1, keepdims=True)
                found = buckets(rows / np.linalg.norm(rows, axis=1, keepdims=True))
                flat = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * (TABLES * PROBES), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("node", "label", "vector", "copies")), flat], ["node", "label", "vector", "copies", "places"]
                )

    plain = source.schema["label"].dataType.simpleString()
    values = source.schema["vector"].dataType.simpleString()
    hashed = materialized(
        classes.select("node", "label", "vector", "copies").mapInArrow(
            hash_rows, f"node long, label {plain}, vector {values}, copies long, places array<long>"
        ), "vector-buckets",
    )
    bucket = ["label", "size", "place"]
    counts = (
        hashed.select("label", F.size("vector").alias("size"), F.explode("places").alias("place")).groupBy(*bucket)
        .agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").withColumn("blocks", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int"))
    )
    entries = (
        hashed.withColumn("size", F.size("vector")).withColumn("place", F.explode("places")).join(counts.drop("rows"), bucket)
        .withColumn("block", F.pmod("node", "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
    )

    def compare(group: pa.Table) -> pa.Table:
        """Links between two blocks of a bucket, or within one."""
        place, first, second = (group.column(c)[0].as_py() for c in ("place", "first", "second"))
        block = group.column("block").to_numpy()
        rows = as_matrix(group.column("vector"))
        norms = np.sqrt((rows * rows).sum(axis=1))
        places = np.stack(group.column("places").to_numpy()).reshape(-1, TABLES, PROBES)
        left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
        a, b = np.nonzero(rows[left] @ rows[right].T >= least_cosine * np.outer(norms[left], norms[right]))
        a, b = left[a], right[b]
        if first == second:
            a, b = a[a < b], b[a < b]
        table = int(np.argmax((places[0] == place).any(axis=1)))
        earlier = np.zeros(len(a), dtype=bool)
        for start in range(0, len(a), 1 << 16):
            part = slice(start, start + (1 << 16))
            mine, theirs = places[a[part], : table + 1], places[b[part], : table + 1]
            common = (mine[:, :, :, None] == theirs[:, :, None, :]).any(axis=3)
            common[:, table] &= mine[:, table] < place
            earlier[part] = common.any(axis=(1, 2))
        a, b = a[~earlier], b[~earlier]
        copies = group.column("copies").to_numpy()
        links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        some = np.flatnonzero(links)
        node = group.column("node").to_numpy()
        return pa.table({"node": node[some], "links": links[some].astype(np.int64), "root": node[_roots(len(rows), a, b)[some]]})

    found = materialized(
        entries.select("node", "vector", "copies", "places", "label", "size", "place", "block", "first", "second")
        .groupBy("label", "size", "place", "first", "second").applyInArrow(compare, "node long, links long, root long"),
        "vector-links",
    )
    groups = connected_components(found, "node", "root").select("node", F.col("component_id").alias("root"))
    rooted = (
        classes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
        .select("label", "vector", "copies", "low", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "node").alias("root"))
    )
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component"))
    known = rooted.join(lowest, "root").select("label", "vector", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component")
    members = source.where(sound).join(known, ["label", "vector"]).select("id", "n_links", "component")
    alone = source.where(~sound).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").cast(kind).alias("component"))
    return members.unionByName(alone).select(
        F.col("id").alias(key), "n_links", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept")
    )
