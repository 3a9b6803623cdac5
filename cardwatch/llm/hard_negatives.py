"""Hard negatives: rows of another label that are nearly as close to an anchor as its own label's best.

Every vector keeps its angles to a few reference directions.  By the triangle inequality
on the sphere, the difference and the sum of two vectors' angles to one reference bound the
angle between the two, so its cosine lies in an interval; times both lengths, and widened by
more than any rounding error, that bounds their score.  Exact scores are worked out only for
rows whose interval reaches into a range of scores that is still asked for.

Vectors lie in shards sorted by label.  A shard is shuffled once, and blocks of anchors are
sent to it one after another, unless labels or angles already tell that nothing there counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.vectors import as_matrix, finite
from cardwatch.session import materialized

# Components x count as floor(SCALE * x).
SCALE = 256
REFERENCES = 16
# Rows that reference directions are chosen from; more would not change any result.
SAMPLE_ROWS = 2048
SHARD_ROWS, ANCHOR_ROWS = 8192, 256
# Far above the rounding error of an angle from an inner product in double precision.
ANGLE_SLACK = 1e-6
# Shards for each of the groups that blocks of anchors are compared with by their angles alone.
GROUPED_SHARDS = 64

PACKED = (
    "labels array<string>, starts array<int>, ids binary, data binary, angles binary, lengths binary, "
    "near array<double>, far array<double>, longest double"
)
RANGES = "array<struct<anchor_id:bigint,place:int,low:bigint,high:bigint>>"


def directions(rows: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Up to ``count`` unit vectors: the middles of groups of similar rows."""
    lengths = np.linalg.norm(rows, axis=1)
    rows = rows[lengths > 0] / lengths[lengths > 0, None]
    if not len(rows):
        return np.zeros((0, rows.shape[1]))
    chosen = [rows[0]]
    nearest = rows @ chosen[0]
    while len(chosen) < count and nearest.min() < 0.999:
        chosen.append(rows[int(nearest.argmin())])
        nearest = np.maximum(nearest, rows @ chosen[-1])
    middles = np.array(chosen)
    for _ in range(8):
        group = (rows @ middles.T).argmax(axis=1)
        sums = np.array([rows[group == g].sum(axis=0) for g in range(len(middles))])
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        middles = np.where(sizes > 1e-9, sums / np.maximum(sizes, 1e-9), middles)
    return middles


def angles(rows: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Angles between rows and references (a column each), and the rows' lengths."""
    lengths = np.linalg.norm(rows, axis=1)
    cosines = rows @ references.T / np.maximum(lengths, 1e-300)[:, None]
    return np.arccos(np.clip(cosines, -1, 1)), lengths


def score_bounds(own: np.ndarray, length: float, others: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible inner product of one vector with each of some others."""
    products = length * lengths
    if not len(own):
        return -products - 1, products + 1
    sums = others + own
    least = np.abs(others - own).max(axis=1) - ANGLE_SLACK
    most = np.minimum(sums, 2 * math.pi - sums).min(axis=1) + ANGLE_SLACK
    # One more on each side covers the rounding of the product itself.
    slack = products * 1e-9 + 1
    return products * np.cos(np.minimum(most, math.pi)) - slack, products * np.cos(np.maximum(least, 0)) + slack


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller id."""
    left = np.arange(len(ids))
    if len(ids) > count:
        left = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return left[np.lexsort((ids[left], -scores[left]))[:count]]


def closest(anchor: dict, shard: dict, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` best other rows of the anchor's own label in a shard: ids and scores."""
    rows = slice(*shard["spans"].get(anchor["label"], (0, 0)))
    ids = shard["ids"][rows]
    usable = ids != anchor["id"]
    if not usable.any():
        return ids[:0], ids[:0]
    _, most = score_bounds(anchor["angles"], anchor["length"], shard["angles"][rows], shard["lengths"][rows])
    most[~usable] = -np.inf
    data = shard["data"][rows]
    # The scores of the most promising rows tell which of the others can still count.
    first = np.argpartition(-most, count - 1)[:count] if len(ids) > count else np.arange(len(ids))
    first = first[usable[first]]
    enough = (data[first] @ anchor["data"]).min() if usable.sum() >= count else -np.inf
    left = np.flatnonzero(usable & (most >= enough))
    scores = data[left] @ anchor["data"]
    top = best(ids[left], scores, count)
    return ids[left][top], scores[top]


def between(anchor: dict, shard: dict, count: int, ranges: list[dict]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each range, the ``count`` best rows of other labels in a shard with a score in it: place, ids and scores."""
    least, most = score_bounds(anchor["angles"], anchor["length"], shard["angles"], shard["lengths"])
    wanted = np.zeros(len(most), dtype=bool)
    for r in ranges:
        wanted |= (most >= r["low"]) & (least <= r["high"])
    wanted[slice(*shard["spans"].get(anchor["label"], (0, 0)))] = False
    left = np.flatnonzero(wanted)
    scores = shard["data"][left] @ anchor["data"]
    near = scores >= min((r["low"] for r in ranges), default=0)
    ids, scores = shard["ids"][left[near]], scores[near]
    for r in ranges:
        inside = np.flatnonzero((scores >= r["low"]) & (scores <= r["high"]))
        top = inside[best(ids[inside], scores[inside], count)]
        yield r["place"], ids[top], scores[top]


def regrouped(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Consecutive rows in tables of ``size``, the last one smaller."""
    waiting, count = [], 0
    for batch in batches:
        while count + batch.num_rows >= size:
            yield pa.Table.from_batches([*waiting, batch.slice(0, size - count)])
            batch = batch.slice(size - count)
            waiting, count = [], 0
        if batch.num_rows:
            waiting.append(batch)
            count += batch.num_rows
    if waiting:
        yield pa.Table.from_batches(waiting)


def packer(size: int, dims: int, references: np.ndarray) -> Callable:
    """Packs consecutive rows (id, label, vector), sorted by label, into one row of arrays for each ``size``."""

    def run(batches):
        for some in regrouped(batches, size):
            names = np.array(some.column("label").to_pylist(), dtype=object)
            starts = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
            whole = np.floor(as_matrix(some.column("vector"), dims) * SCALE)
            turned, lengths = angles(whole, references)
            yield pa.RecordBatch.from_arrays([
                pa.array([names[starts].tolist()]), pa.array([starts.tolist()], pa.list_(pa.int32())),
                *[pa.array([a.tobytes()]) for a in (some.column("id").to_numpy(), whole, turned, lengths)],
                pa.array([turned.min(axis=0)], pa.list_(pa.float64())), pa.array([turned.max(axis=0)], pa.list_(pa.float64())),
                pa.array([float(lengths.max())]),
            ], ["labels", "starts", "ids", "data", "angles", "lengths", "near", "far", "longest"])

    return run


def unpacked(row: dict) -> dict:
    """The arrays of a packed row; ``spans`` tells where each label's rows lie."""
    ids = np.frombuffer(row["ids"], dtype=np.int64)
    ends = [*row["starts"][1:], len(ids)]
    return {
        "ids": ids, "lengths": np.frombuffer(row["lengths"]),
        "data": np.frombuffer(row["data"]).reshape(len(ids), -1), "angles": np.frombuffer(row["angles"]).reshape(len(ids), -1),
        "spans": {name: span for name, *span in zip(row["labels"], row["starts"], ends, strict=True)},
    }


def searcher(look: Callable) -> Callable:
    """Goes through shards, each followed by the anchors sent to it, and returns what ``look`` finds for an anchor."""

    def run(batches):
        shard = None
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            if row["ranges"] is None:
                shard = unpacked(row)
                continue
            block, ranges, out = unpacked(row), {}, []
            for asked in row["ranges"]:
                ranges.setdefault(asked["anchor_id"], []).append(asked)
            for label, (start, end) in block["spans"].items():
                for i in range(start, end):
                    anchor = {"id": int(block["ids"][i]), "label": label, "length": block["lengths"][i]}
                    anchor |= {"data": block["data"][i], "angles": block["angles"][i]}
                    out += [(anchor["id"], *found) for found in look(anchor, shard, ranges.get(anchor["id"], []))]
            if out:
                anchors, places, ids, scores = zip(*out, strict=True)
                sizes = [len(i) for i in ids]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(sum(sizes), row["block"], dtype=np.int64)), pa.array(np.repeat(np.array(anchors, dtype=np.int64), sizes)),
                    pa.array(np.repeat(np.array(places, dtype=np.int32), sizes)), pa.array(np.concatenate(ids)),
                    pa.array(np.concatenate(scores).astype(np.int64)),
                ], ["block", "anchor_id", "place", "id", "score"])

    return run


def hard_negatives(
    table: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least_percent: int = 50,
    most_percent: int = 95, key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """For every anchor and each of its best ``positives``, the best ``negatives`` of other labels.

    Components x count as floor(256 x), and a score is the inner product of two such vectors.
    Positives are the rows of ``table`` with the anchor's label and the highest scores, the
    anchor's own key left out.  Negatives have another label and a score from ``least_percent``
    to ``most_percent`` of the positive's.  Ties go to smaller keys.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (of the negative, from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without negatives has no rows.

    Keys are whole numbers.  Rows with a null label or key, and vectors that are null, empty or hold
    null or non-finite components, take no part; shorter vectors are filled with zeros.  Of anchors
    that repeat a key only the smallest (label, vector) counts; rows of ``table`` that repeat a key are
    found each.  Vectors too long for exact scores in double precision raise a ValueError.
    Empty tables give an empty result, and other columns are not looked at.
    """
    def usable(df: DataFrame) -> DataFrame:
        sound = finite(vector) & F.col(label).isNotNull() & F.col(key).isNotNull()
        return df.where(sound).select(
            F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector")
        )

    rows = usable(table)
    asked = usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("one")).select("id", "one.*")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x * SCALE).cast("double"), 2))
    dims, longest = rows.select(F.size("vector").alias("n"), square.alias("s")).agg(F.max("n"), F.max("s")).first()
    query_dims, query_longest = asked.select(F.size("vector").alias("n"), square.alias("s")).agg(F.max("n"), F.max("s")).first()
    dims = max(dims or 1, query_dims or 1)
    # No partial sum of a product is greater than the product of the lengths.
    if math.sqrt(longest or 0) * math.sqrt(query_longest or 0) >= 2.0**52:
        raise ValueError("vectors are too long for exact scores")
    sample = rows.select("vector", F.xxhash64("id", "vector").alias("h")).orderBy("h", "vector").limit(SAMPLE_ROWS).select("vector")
    references = directions(np.floor(as_matrix(sample.toArrow().column("vector"), dims) * SCALE))

    def place(batches):
        # Similar rows of a label end up together, as they are nearest to the same reference.
        for batch in batches:
            turned, _ = angles(np.floor(as_matrix(batch.column("vector"), dims) * SCALE), references)
            nearest = turned.argmin(axis=1) if len(references) else np.zeros(batch.num_rows)
            yield batch.append_column("near", pa.array(nearest.astype(np.int32)))

    def packed(df: DataFrame, size: int, name: str) -> DataFrame:
        order = ["label", "near", "id"]
        placed = df.mapInArrow(place, "id long, label string, vector array<double>, near int")
        ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "label", "vector")
        return materialized(ordered.mapInArrow(packer(size, dims, references), PACKED).withColumn("number", F.monotonically_increasing_id()), name)

    shards, blocks = packed(rows, SHARD_ROWS, "shards"), packed(asked, ANCHOR_ROWS, "anchors")

    def searched(visits: DataFrame, look: Callable) -> DataFrame:
        """``visits`` tells which block goes to which shard and what it asks for (shard, block, ranges)."""
        content = [c for c in shards.columns if c != "number"]
        sent = visits.join(blocks, visits["block"] == blocks["number"]).select("shard", "block", "ranges", *content)
        stay = shards.select(F.col("number").alias("shard"), F.lit(-1).cast("long").alias("block"), F.lit(None).cast(RANGES).alias("ranges"), *content)
        in_order = stay.unionByName(sent).repartition("shard").sortWithinPartitions("shard", "block")
        return in_order.mapInArrow(searcher(look), "block long, anchor_id long, place int, id long, score long")

    def ranked(found: DataFrame, by: list[str], count: int) -> DataFrame:
        ranks = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", ranks).where(F.col("rank") <= count)

    def names(packs: DataFrame, name: str) -> DataFrame:
        return packs.select(F.col("number").alias(name), F.explode("labels").alias("label"))

    same = names(blocks, "block").join(names(shards, "shard"), "label").select("shard", "block").distinct()
    found = searched(same.withColumn("ranges", F.array().cast(RANGES)), lambda anchor, shard, _: [(0, *closest(anchor, shard, positives))])
    best_ones = materialized(ranked(found.drop("place"), ["anchor_id"], positives).withColumnRenamed("rank", "place"), "positives")

    # A range of scores is empty for positives below zero.
    low, high = F.expr(f"(score * {least_percent} + 99) div 100"), F.expr(f"score * {most_percent} div 100")
    ranges = best_ones.where("score >= 0").groupBy("block").agg(
        F.collect_list(F.struct("anchor_id", "place", low.alias("low"), high.alias("high"))).alias("ranges")
    )
    groups = -(-shards.count() // GROUPED_SHARDS)
    outlines = [F.col(c).alias(f"shard_{c}") for c in ("near", "far", "longest")]
    grouped = shards.select(F.pmod(F.xxhash64("number"), F.lit(max(groups, 1))).alias("group"), F.col("number").alias("shard"), *outlines)
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(groups, 1) - 1).cast("long")))
    # The least angle between any two vectors of a block and a shard, from the spans of their angles.
    gaps = F.zip_with(
        F.zip_with("near", "shard_far", lambda x, y: x - y), F.zip_with("shard_near", "far", lambda x, y: x - y), lambda x, y: F.greatest(x, y)
    )
    reach = F.cos(F.greatest(F.array_max(gaps) - ANGLE_SLACK, F.lit(0.0)))
    most = F.greatest(F.coalesce(reach, F.lit(1.0)), F.lit(0.0)) * F.col("longest") * F.col("shard_longest") * (1 + 1e-9) + 1
    others = (
        blocks.select(F.col("number").alias("block"), "near", "far", "longest").join(ranges, "block")
        .select("*", every.alias("group")).join(grouped, "group")
        .where(most >= F.array_min("ranges.low")).select("shard", "block", "ranges")
    )

    found = searched(others, lambda anchor, shard, ranges: between(anchor, shard, negatives, ranges) if ranges else [])
    near = ranked(found, ["anchor_id", "place"], negatives)
    known = best_ones.select("anchor_id", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return near.join(known, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
