"""Merging redelivered payment records into one record per payment id.

Most payments are delivered once.  Their records go through as they are, so only the
others are shuffled and sorted in full width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Repeated ids that are sent to all tasks; with more of them, all rows are shuffled.
MOST_REPEATED = 2_000_000


def apart(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose trx_id occurs once, and all others.  Counts the repeated ids first, from this one column."""
    key = F.xxhash64("trx_id")
    # Two ids of one hash count as repeated, which does no harm.
    ids = rows.groupBy(key.alias("_repeated")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_repeated")
    count = ids.count()
    if not count or count > MOST_REPEATED:
        none = rows.where(F.lit(False))
        return (none, rows) if count else (rows, none)
    return tuple(rows.join(F.broadcast(ids), key == F.col("_repeated"), how) for how in ("left_anti", "left_semi"))


def load_order(cols: list[str]) -> list[Column]:
    """Load time first, then the other columns in table order as tie breakers."""
    return [F.col(c) for c in sorted(cols, key=lambda c: c != "_loaded_at")]


def one_per_id(rows: DataFrame, columns: list[str], best: Column) -> DataFrame:
    """``columns`` of one row per trx_id; ``best`` chooses a struct of them, and maybe more, from an id's rows."""
    once, repeated = apart(rows)
    chosen = repeated.groupBy("trx_id").agg(best.alias("_r"))
    return once.select(*columns).unionByName(chosen.select(*[F.col("trx_id" if c == "trx_id" else f"_r.{c}") for c in columns]))


def latest_per_id(raw_trx: DataFrame) -> DataFrame:
    """One row per non-NULL trx_id: the row of its latest load.

    An aggregate, so the result does not depend on the order
    or grouping in which loads are merged.  Rows tied on id and load time are
    normally exact copies; if they differ, the greatest row by its columns in
    table order (NULL lowest) wins, so the choice is still repeatable.
    """
    order = load_order([c for c in raw_trx.columns if c != "trx_id"])
    return one_per_id(raw_trx.where(F.col("trx_id").isNotNull()), raw_trx.columns, F.max(F.struct(*order)))


def first_per_id(raw_trx: DataFrame) -> DataFrame:
    """One row per non-NULL trx_id: the row of its first load; later corrections ignored."""
    order = load_order([c for c in raw_trx.columns if c != "trx_id"])
    return one_per_id(raw_trx.where(F.col("trx_id").isNotNull()), raw_trx.columns, F.min(F.struct(*order)))
