"""Histories of users, cards or merchants that one task can sort.

Nearly every key has so few rows that one task takes its whole history.  One with very many,
such as a corporate account, is cut into days.  What a day needs to know of earlier ones is
carried in by rows of its own, and only keys that are cut need such rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of one key beyond which its history is cut into days.
MOST_ROWS = 500_000


def with_span(rows: DataFrame, key: str, time: str, most: int | None = None) -> DataFrame:
    """Add ``_span``: the UTC day for keys with more than ``most`` rows, NULL for all others."""
    counts = rows.groupBy(F.xxhash64(key).alias("_busy")).agg(F.count(F.lit(1)).alias("_n"))
    # There can't be many keys with that many rows.  Two keys of one hash are both cut, which does no harm.
    busy = F.broadcast(counts.where(F.col("_n") > F.lit(MOST_ROWS if most is None else most)).select("_busy"))
    joined = rows.join(busy, F.xxhash64(key) == F.col("_busy"), "left")
    return joined.withColumn("_span", F.when(F.col("_busy").isNotNull(), F.to_date(time))).drop("_busy")


def with_totals_before(rows: DataFrame, key: str, time: str, totals: dict[tuple[str, ...], list[str]]) -> DataFrame:
    """Add ``<name>_before`` for numeric columns: their sums over all strictly earlier rows of the key.

    ``totals`` names the columns to sum by what else must be equal, nothing or some more columns.
    All of them take one shuffle by ``key``.
    """
    spans = with_span(rows, key, time)
    cut, events = spans.where(F.col("_span").isNotNull()), spans.withColumn("_carried", F.lit(False))
    for also, names in totals.items():
        keys = [key, *also]
        by_day = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
        days = cut.groupBy(*keys, "_span").agg(*[F.sum(c).alias(c) for c in names])
        before = F.col("_span").cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND")
        carried = days.select(*keys, "_span", before.alias(time), F.lit(True).alias("_carried"), *[F.sum(c).over(by_day).alias(c) for c in names])
        events = events.unionByName(carried, allowMissingColumns=True)
    for also, names in totals.items():
        earlier = Window.partitionBy(key, "_span", *also).orderBy(F.unix_micros(time)).rangeBetween(Window.unboundedPreceding, -1)
        events = events.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in names})
    return events.where(~F.col("_carried")).drop("_carried", "_span")
