"""Mixing documents to target shares of their sources, languages and topics.

Iterative proportional fitting: the token weights of all (source, language,
topic) cells are scaled to the targets of one dimension after the other until
they meet all.  A cell never weighs more than the tokens it has, so its weight
over its tokens is the chance with which each of its documents is drawn.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import materialized

# Topics by what a text mentions; the first pattern that occurs counts.
TOPICS = {
    "law": r"(?i)\b(?:licen[cs]ed?|copyright|rights reserved)\b",
    "contact": r"[\w.]@\w|\+?\d{3}[ -]\d{3,}",
    "figures": r"\d \| |\d[.,]\d\d\b| \| ",
}
OTHER = "other"
DIMENSIONS = ["source", "lang", "topic"]
# Share of all tokens that is drawn.
KEEP = 0.6
# Targets are shares to this power, made to sum to one: below 1, small groups gain.
EVENNESS = 0.7
# Weights have settled when none changes by this share in a round; far more rounds than that takes are a fault.
TOLERANCE = 0.01
MOST_ROUNDS = 500
# Values that a warning about unreachable targets names at most.
NAMED_VALUES = 20


def topic_of(text: str, topics: dict[str, str]) -> Column:
    """The first topic whose pattern occurs in a text, else ``other``."""
    found = F.lit(OTHER)
    for name, pattern in reversed(topics.items()):
        found = F.when(F.col(text).rlike(pattern), F.lit(name)).otherwise(found)
    return found


def evened_targets(cells: DataFrame, dimensions: list[str], evenness: float = EVENNESS) -> DataFrame:
    """Targets (``dimension``, ``value``, ``share``) that bring the groups' shares closer together."""
    return reduce(
        DataFrame.unionByName,
        [
            cells.groupBy(F.lit(d).alias("dimension"), F.col(d).alias("value"))
            .agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
            .select("dimension", "value", F.pow("tokens", F.lit(evenness)).alias("share"))
            for d in dimensions
        ],
    )


def reachable_goals(cells: DataFrame, targets: DataFrame, dimensions: list[str], wanted: float) -> DataFrame:
    """Tokens to draw (``goal``) of each ``value`` of a ``dimension``, ``wanted`` of them in all.

    Goals are in proportion to the targets' shares.  Where that is more than a value has,
    all of it is taken and the rest is shared out among the other values, so each
    dimension's goals add up to what is wanted as long as its targets have that much.  A
    warning names values that fall short of their targets.
    """
    there = reduce(DataFrame.unionByName, [
        cells.groupBy(F.lit(d).alias("dimension"), F.col(d).alias("value")).agg(F.sum("tokens").cast("double").alias("there")) for d in dimensions
    ])
    known = materialized(targets.where("share > 0").join(there, ["dimension", "value"]).select("dimension", "value", "share", "there"), "mixing-targets")
    scales = {r.dimension: wanted / r.all for r in known.groupBy("dimension").agg(F.sum("share").alias("all")).collect()}
    first = dict(scales)

    def scale(by_dimension: dict[str, float]) -> Column:
        return reduce(lambda other, d: F.when(F.col("dimension") == d, by_dimension[d]).otherwise(other), by_dimension, F.lit(0.0))

    # Each round finds more values that are used up; it ends when the set stays the same.
    full = F.col("share") * scale(scales) >= F.col("there")
    used_up = -1
    while True:
        sums = known.groupBy("dimension").agg(
            F.count_if(full).alias("count"), F.sum(F.when(full, F.col("there")).otherwise(0.0)).alias("taken"),
            F.sum(F.when(full, 0.0).otherwise(F.col("share"))).alias("left"),
        ).collect()
        scales = {r.dimension: (wanted - r.taken) / r.left if r.left > 0 else first[r.dimension] for r in sums}
        if sum(r["count"] for r in sums) == used_up:
            break
        used_up = sum(r["count"] for r in sums)
        full = full | (F.col("share") * scale(scales) >= F.col("there"))
    short = known.where(F.col("there") < 0.99 * F.col("share") * scale(first)).orderBy("dimension", "value").limit(NAMED_VALUES).collect()
    if short:
        names = ", ".join(f"{r.dimension} {r.value!r}" for r in short)
        warnings.warn(f"fewer tokens than their targets ask for: {names}", RuntimeWarning, stacklevel=3)
    goal = F.when(full, F.col("there")).otherwise(F.col("share") * scale(scales))
    return known.select("dimension", "value", goal.alias("goal"))


def raked_cells(
    cells: DataFrame, targets: DataFrame, dimensions: list[str], keep: float = KEEP, rounds: int = MOST_ROUNDS
) -> DataFrame:
    """``cells`` with ``chance``, the share of each cell's tokens to draw.

    ``cells`` has one row of ``tokens`` per combination of ``dimensions`` (no nulls).
    The shares of ``targets`` are taken in proportion within each dimension
    (:func:`reachable_goals`); a value without a target is not drawn.  Rounds end when all
    weights change by less than ``TOLERANCE``; a warning tells the largest change if that takes
    more than ``rounds``.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    goals = materialized(reachable_goals(cells, targets, dimensions, keep * total), "mixing-goals")
    current = cells.withColumn("weight", F.col("tokens") * F.lit(float(keep)))
    for name in dimensions:
        goal = goals.where(F.col("dimension") == name).select(F.col("value").alias(name), F.col("goal").alias(f"_{name}"))
        current = current.join(goal, name, "left")
    current = materialized(current, "mixing")
    moved = None
    for _ in range(rounds):
        scaled = current.withColumn("_before", F.col("weight"))
        # Cells are few, so their sums come from windows: joins would send a table to all tasks each time.
        for name in dimensions:
            there = F.sum("weight").over(Window.partitionBy(name))
            factor = F.when(there > 0, F.coalesce(f"_{name}", F.lit(0.0)) / there).otherwise(0.0)
            scaled = scaled.withColumn("weight", F.least(F.col("weight") * factor, F.col("tokens").cast("double")))
        current = materialized(scaled, "mixing")
        moved = current.agg(F.max(F.abs(F.col("weight") - F.col("_before")) / F.greatest("weight", F.lit(1.0)))).first()[0]
        current = current.drop("_before")
        if (moved or 0) < TOLERANCE:
            break
    else:
        warnings.warn(f"weights still change by up to {moved or 0:.1%} after {rounds} rounds of mixing", RuntimeWarning, stacklevel=2)
    current = current.drop(*[f"_{name}" for name in dimensions])
    return current.withColumn("chance", F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(F.lit(float(keep))))


def mixed_documents(
    docs: DataFrame, targets: DataFrame | None = None, key: str = "doc_id", text: str = "text", source: str = "source",
    lang: str = "lang", topics: dict[str, str] | None = None, keep: float = KEEP, seed: int = 3, carry: list[str] | None = None,
) -> DataFrame:
    """Each row of ``docs`` with the chance it is drawn with, and whether it is.

    ``targets`` gives shares by ``dimension`` (source, lang or topic) and ``value``;
    without it, groups are evened out (:func:`evened_targets`).  Returns ``row`` (a struct
    of the columns in ``carry``, by default all of ``docs``, whatever their names), ``topic``, ``tokens`` (words),
    ``chance`` and ``drawn``.

    A null source or language is a group of its own, named by an empty string.  Null
    and blank texts have no tokens and share the chance of their group.  The draw
    hangs on key and seed alone, so rows that repeat a key within a group are drawn
    together; a null key is a key like any other.  An empty table gives an empty result.
    """
    plain = F.trim(F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     "))
    # Written once, so that topics and words are looked for only once.
    marked = materialized(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in (docs.columns if carry is None else carry)]).alias("row"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"),
        topic_of(text, TOPICS if topics is None else topics).alias("topic"),
        F.when(plain == "", 0).otherwise(F.size(F.split(plain, " +"))).cast("long").alias("tokens"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("draw"),
    ), "marked-documents")
    cells = materialized(marked.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "mixing-cells")
    raked = raked_cells(cells, evened_targets(cells, DIMENSIONS) if targets is None else targets, DIMENSIONS, keep)
    draw = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    return marked.join(raked.select(*DIMENSIONS, "chance"), DIMENSIONS).select(
        "row", "topic", "tokens", "chance", (draw < F.col("chance")).alias("drawn")
    )
