"""Exact search for the vectors with the highest inner products.

The table is dealt into shards, each with a KD-tree: median splits along the
widest dimension and a tight box around every node.  A query walks a tree best
box first and stops when no box can reach its k-th best score.  Blocks of queries
first search one shard each and take the k-th score found there to all others.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwatch.llm.vectors import as_matrix, finite
from cardwatch.session import materialized

SCALE = 1024
# Vectors in a shard, in a leaf of its tree and in a block of queries.
SHARD_ROWS, LEAF_ROWS, QUERY_ROWS = 16_384, 256, 512


@dataclass
class Tree:
    """Rows in tree order; node i has the children 2i+1 and 2i+2 and rows from ``first`` to ``last``."""

    ids: np.ndarray
    rows: np.ndarray
    first: np.ndarray
    last: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, rows: np.ndarray) -> Tree:
        levels = max(0, math.ceil(math.log2(max(1, len(rows)) / LEAF_ROWS)))
        nodes = 2 ** (levels + 1) - 1
        order = np.arange(len(rows))
        first, last = np.zeros(nodes, dtype=np.int64), np.zeros(nodes, dtype=np.int64)
        low, high = np.zeros((nodes, rows.shape[1])), np.zeros((nodes, rows.shape[1]))
        last[0] = len(rows)
        for node in range(nodes):
            part = order[first[node] : last[node]]
            if len(part):
                low[node], high[node] = rows[part].min(axis=0), rows[part].max(axis=0)
            if 2 * node + 2 < nodes:
                half = len(part) // 2
                if half:
                    widest = int(np.argmax(high[node] - low[node]))
                    order[first[node] : last[node]] = part[np.argpartition(rows[part, widest], half)]
                middle = first[node] + half
                first[2 * node + 1], last[2 * node + 1] = first[node], middle
                first[2 * node + 2], last[2 * node + 2] = middle, last[node]
        return cls(ids[order], rows[order], first, last, low, high)

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, least: list[float]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query up to ``k`` ids and scores of at least ``least``, ties to smaller ids."""
        # Doubles hold the sums exactly unless components are huge; whole numbers then take over.
        size = max(np.abs(self.rows).max(initial=0), np.abs(queries).max(initial=0))
        exact = size * size * queries.shape[1] < 2.0**53
        rows = self.rows if exact else self.rows.astype(np.int64)
        asked = queries if exact else queries.astype(np.int64)
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        bounds = up @ self.high.T + down @ self.low.T
        if not exact:
            bounds += np.abs(queries) @ np.maximum(np.abs(self.high), np.abs(self.low)).T * 1e-9
        found = []
        for query, self_id, bound, reach in zip(asked, own, bounds, least, strict=True):
            ids, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
            heap = [(-bound[0], 0)]
            while heap and -heap[0][0] >= reach:
                _, node = heapq.heappop(heap)
                if 2 * node + 2 < len(self.first):
                    for child in (2 * node + 1, 2 * node + 2):
                        if bound[child] >= reach and self.last[child] > self.first[child]:
                            heapq.heappush(heap, (-bound[child], child))
                    continue
                part = slice(self.first[node], self.last[node])
                score = rows[part] @ query
                good = np.flatnonzero((score >= reach) & (self.ids[part] != self_id))
                if len(good):
                    ids = np.concatenate([ids, self.ids[part][good]])
                    scores = np.concatenate([scores, score[good].astype(np.int64)])
                    best = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[best], scores[best]
                    if len(ids) == k:
                        reach = max(reach, int(scores[-1]))
            found.append((ids, scores))
        return found


def _whole(column: pa.Array, dims: int) -> np.ndarray:
    return np.floor(as_matrix(column, dims) * SCALE)


def top_matches(table: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``table`` with the highest scores for each row of ``queries``.

    Components x count as floor(1024 x); a score is the inner product of two such
    vectors.  A query never finds rows with its own key.  Returns ``query_id``, ``rank``
    from 1, ``key`` and ``score``, with ties to smaller keys, and fewer than ``k`` rows
    where the table has fewer.

    Keys are whole numbers.  Vectors that are null, empty or hold null or non-finite
    components take no part; shorter vectors are filled with zeros.  Components so
    large that a score might not fit 64 bits raise a ValueError.  Of queries that repeat a
    key only the smallest vector counts, while rows of ``table`` that repeat a key are found each.
    Empty tables give an empty result; other columns are not looked at.
    """
    rows = table.where(finite(vector)).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    asked = (
        queries.where(finite(vector)).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
        .groupBy("id").agg(F.min("vector").alias("vector"))
    )
    largest = F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")).cast("double"))
    count, dims, size = rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), largest).first()
    query_count, query_dims, query_size = asked.agg(F.count(F.lit(1)), F.max(F.size("vector")), largest).first()
    dims = max(dims or 1, query_dims or 1)
    size, query_size = (size or 0.0) * SCALE + 1, (query_size or 0.0) * SCALE + 1
    if max(size * query_size * dims, size, query_size) >= 2.0**63:
        raise ValueError(f"components up to {max(size, query_size) / SCALE:.6g} in size are too large for scores of 64 bits")
    whole = np.int32 if max(size, query_size) < 2.0**31 else np.int64
    shards, blocks = max(1, math.ceil(count / SHARD_ROWS)), max(1, math.ceil(query_count / QUERY_ROWS))

    def pack(pdf: pa.Table) -> pa.Table:
        """All vectors of a group as whole numbers in one row."""
        data = _whole(pdf.column("vector"), dims).astype(whole)
        ids = pdf.column("id").to_numpy()
        return pa.table({"part": pdf.column("part").slice(0, 1), "ids": [ids.tobytes()], "data": [data.tobytes()]})

    def packed(df: DataFrame, parts: int) -> DataFrame:
        # A random share of the rows, however often one vector comes.
        dealt = df.withColumn("part", F.pmod(F.xxhash64("id", "vector", F.monotonically_increasing_id()), F.lit(parts)).cast("int"))
        return materialized(dealt.groupBy("part").applyInArrow(pack, "part int, ids binary, data binary"), "vectors")

    trees = packed(rows, shards).select(F.col("part").alias("shard"), F.col("ids").alias("row_ids"), F.col("data").alias("rows"))
    asked = packed(asked, blocks).select(F.col("part").alias("block"), "ids", "data")

    def search(batches):
        tree, shard = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    data = np.frombuffer(row["rows"], dtype=whole).reshape(-1, dims).astype(np.float64)
                    tree, shard = Tree.build(np.frombuffer(row["row_ids"], dtype=np.int64), data), row["shard"]
                own = np.frombuffer(row["ids"], dtype=np.int64)
                data = np.frombuffer(row["data"], dtype=whole).reshape(-1, dims).astype(np.float64)
                # Whole numbers, which doubles would round where scores are huge.
                known = {r["query_id"]: r["score"] for r in row["reach"] or []}
                reach = [known.get(i, -math.inf) for i in own.tolist()]
                found = tree.search(own, data, k, reach)
                sizes = [len(ids) for ids, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(own, sizes)),
                        pa.array(np.concatenate([ids for ids, _ in found])),
                        pa.array(np.concatenate([scores for _, scores in found])),
                        pa.array(np.full(sum(sizes), row["block"], dtype=np.int32)),
                    ],
                    ["query_id", "id", "score", "block"],
                )

    def searched(pairs: DataFrame) -> DataFrame:
        """Search the named (block, shard) pairs, those of a shard after one another."""
        work = pairs.join(trees, "shard").join(asked, "block").repartition(F.col("shard"), F.col("block") % 16)
        return work.sortWithinPartitions("shard").select("shard", "row_ids", "rows", "block", "ids", "data", "reach").mapInArrow(
            search, "query_id long, id long, score long, block int"
        )

    nothing = F.lit(None).cast("array<struct<query_id: long, score: long>>")
    home = (F.col("block") % shards).cast("int")
    first = materialized(searched(asked.select("block", home.alias("shard"), nothing.alias("reach"))), "first-matches")
    # A query's k-th score in its first shard; a block has at most QUERY_ROWS of them, give or take.
    kth = first.groupBy("block", "query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("score")).where(F.col("n") >= k)
    reach = kth.groupBy("block").agg(F.collect_list(F.struct("query_id", "score")).alias("reach"))
    others = (
        asked.select("block", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
        .where(F.col("shard") != home).join(reach, "block", "left")
    )
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        first.unionByName(searched(others)).withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )
