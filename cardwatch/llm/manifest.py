"""A hash tree over the rows of a table, with a proof for every row.

Digests are SHA-256 as lowercase hex text.  Rows are the leaves; 16 neighbours are
joined and hashed to their parent, level by level, first within each group (such as
a source), then over the groups.  Whoever holds the root can check a row with nothing
but the row and its proof, the digests beside it on every level.

Neighbours are found by aligned blocks of 256 leaves.  A block keeps each of its levels
as one hex string: fixed-width substrings of it hash to the parents, and what flanks a
node in its run of 16 is its part of a proof.  The blocks' own digests are the leaves of
the next pass, which is 256 times smaller.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import materialized

# Letters of a digest, children of a node, leaves in a block (two levels of nodes).
WIDTH, RUN, BLOCK = 64, 16, 256
# More levels than any table needs.
LEVELS = 15


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf(*values: Column) -> Column:
    """The digest of some values: each ``-`` if null, else its length in UTF-8 bytes, ``:`` and its text."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def places(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place``, the position from 0 of every row in its group, and ``size``, the group's rows.

    Rows are sorted over all tasks at once, so a group of any size is spread over them.
    """
    by_range = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # Its upper bits are the task's number, the lower 33 the row's position there.
    numbered = materialized(by_range.withColumn("_number", F.monotonically_increasing_id()), "sorted-leaves")
    task = F.shiftright("_number", 33)
    within = numbered.groupBy(F.col(group).alias("_group"), task.alias("_task")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_number").alias("_first")
    )
    all_tasks = Window.partitionBy("_group")
    before = all_tasks.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = within.select(
        "_group", "_task", F.sum("_rows").over(all_tasks).alias("size"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    same = numbered[group].eqNullSafe(starts["_group"]) & (task == starts["_task"])
    return numbered.join(starts, same).withColumn("place", F.col("_number") + F.col("_shift")).drop("_number", "_group", "_task", "_shift")


def _parents(level: Column) -> Column:
    """The next level of a block: each run of nodes, hashed."""
    starts = F.sequence(F.lit(1), F.length(level), F.lit(RUN * WIDTH))
    return F.array_join(F.transform(starts, lambda s: F.sha2(F.substr(level, s, F.lit(RUN * WIDTH)), 256)), "")


def _beside(level: Column, place: Column) -> Column:
    """What lies left and right of a node in its run."""
    place = place.cast("int")
    first = F.floor(place / RUN) * RUN
    left = F.substr(level, first * WIDTH + 1, (place - first) * WIDTH)
    right = F.substr(level, (place + 1) * WIDTH + 1, (first + RUN - 1 - place) * WIDTH)
    return F.array(F.struct(left.alias("left"), right.alias("right")))


def climb(nodes: DataFrame, group: str, carry: list[str], depth: int) -> DataFrame:
    """Hash the nodes of every group up to one.

    ``nodes`` has ``group``, ``place``, ``levels`` (those still above the node), ``node`` and
    ``carry``; ``depth`` is the greatest value of ``levels``.  Returns ``group`` and
    ``carry`` with ``top``, the group's last digest, and ``path``, the pairs (left, right)
    of what lies beside the node on each level, lowest first.
    """
    member = F.struct(F.pmod("place", F.lit(BLOCK)).cast("int").alias("at"), "node", *carry)
    blocks = nodes.groupBy(group, F.floor(F.col("place") / BLOCK).alias("place")).agg(
        F.first("levels").alias("levels"), F.array_sort(F.collect_list(member)).alias("members")
    )
    levels = F.col("levels")
    blocks = (
        blocks.withColumn("level0", F.array_join("members.node", ""))
        .withColumn("level1", F.when(levels >= 1, _parents(F.col("level0"))))
        .withColumn("level2", F.when(levels >= 2, _parents(F.col("level1"))))
        .withColumn("node", F.coalesce("level2", "level1", "level0"))
        .drop("level2")
    )
    empty = F.array().cast("array<struct<left:string,right:string>>")
    if depth > 2:
        blocks = materialized(blocks, "hashed-blocks")
        above = climb(
            blocks.select(group, "place", F.greatest(levels - 2, F.lit(0)).alias("levels"), "node"), group, ["place"], depth - 2
        ).select(F.col(group).alias("_group"), F.col("place").alias("_place"), "top", F.col("path").alias("_above"))
        blocks = blocks.join(above, blocks[group].eqNullSafe(above["_group"]) & (blocks["place"] == above["_place"]))
    else:
        blocks = blocks.withColumn("top", F.col("node")).withColumn("_above", empty)
    at = F.col("member.at")
    path = F.concat(
        F.when(levels >= 1, _beside(F.col("level0"), at)).otherwise(empty),
        F.when(levels >= 2, _beside(F.col("level1"), F.floor(at / RUN))).otherwise(empty),
        F.col("_above"),
    )
    members = blocks.select(group, "levels", "level0", "level1", "top", "_above", F.explode("members").alias("member"))
    return members.select(group, *[F.col(f"member.{c}").alias(c) for c in carry], "top", path.alias("path"))


def _with_levels(placed: DataFrame) -> tuple[DataFrame, int]:
    """Add ``levels``, how often runs of 16 must be hashed until a group is one node, and its maximum."""
    levels = reduce(Column.__add__, [(F.col("size") > RUN**i).cast("int") for i in range(LEVELS)])
    most = placed.agg(F.max("size")).first()[0] or 0
    return placed.withColumn("levels", levels), sum(most > RUN**i for i in range(LEVELS))


def with_proofs(leaves: DataFrame, group: str = "source", key: str = "doc_id", node: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to a table of leaf digests.

    Leaves ascend by ``key`` within their ``group``, groups by ``group``, nulls first each
    time.  ``subroot`` is the digest of the row's group, ``root`` that of the table, and
    ``proof`` an array of (left, right), the digests beside the row's own way up, lowest
    first.  A lone leaf is its group's subroot, a lone subroot the root.

    Rows that repeat a key come in the order of their digests, and each gets its own
    proof.  An empty table gives an empty result.  Columns may have any names.
    """
    rows = leaves.select(
        F.col(f"`{group}`").alias("group"), F.col(f"`{key}`").alias("key"), F.col(f"`{node}`").alias("node"),
        F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row"),
    )
    # The leaves are written first, so that sorting them doesn't hash the texts again.
    rows = materialized(rows, "leaves")
    placed, depth = _with_levels(places(rows, "group", ["key", "node"]))
    below = materialized(climb(placed, "group", ["row"], depth), "proofs-of-rows")
    groups = below.groupBy("group").agg(F.first("top").alias("node")).withColumn("all", F.lit(0))
    groups, depth = _with_levels(places(groups, "all", ["group"]))
    above = climb(groups, "all", ["group"], depth).select(F.col("group").alias("_group"), F.col("top").alias("root"), F.col("path").alias("_path"))
    return below.join(above, below["group"].eqNullSafe(above["_group"])).select(
        "row.*", F.col("top").alias("subroot"), "root", F.concat("path", "_path").alias("proof")
    )


def proof_digest(proof: str = "proof") -> Column:
    """One digest of all digests of a proof, from the lowest level up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(leaf: Column, proof: str = "proof") -> Column:
    """The root that a leaf leads to by its proof; another leaf than the table's leads elsewhere."""
    return F.aggregate(proof, leaf, lambda node, s: digest(s["left"], node, s["right"]))
