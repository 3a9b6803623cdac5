"""What the alert rules would catch with other limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPEED_LIMITS = (500.0, 750.0, 1000.0, 1500.0, 2000.0)
AMOUNT_LIMITS = (500_000.0, 1_300_000.0, 2_600_000.0, 5_000_000.0)


def _exceeded(value: Column, limits: list[float]) -> Column:
    """How many of the ascending limits lie below a value; none for an unknown one."""
    above = [F.when(~F.isnan(value) & (value > limit), 1).otherwise(0) for limit in limits]
    return sum(above[1:], above[0])


def _up_to(counts: DataFrame, cell: str, other: str, last: int) -> DataFrame:
    """Counts of each value of ``cell`` with those of all smaller ones added."""
    reached = counts.withColumn(cell, F.explode(F.sequence(F.col(cell), F.lit(last))))
    return reached.groupBy(cell, other).agg(F.sum("payments").alias("payments"), F.sum("reported").alias("reported"))


def threshold_backtest(
    payments: DataFrame,
    speed_limits: tuple[float, ...] = SPEED_LIMITS,
    amount_limits: tuple[float, ...] = AMOUNT_LIMITS,
) -> DataFrame:
    """Alerts, hits and misses for each pair of a speed limit and an amount limit.

    ``payments`` has ``speed_kmh``, ``amount_krw``, ``is_out_of_home_country`` and
    ``is_reported``.  A payment is an alert when it is faster than the speed limit, or abroad
    and larger than the amount limit.

    The payments are read once: they are counted by how many limits of each kind they
    exceed.  A payment raises no alert for a pair of limits if it exceeds fewer of
    both kinds than the limits' own places, so running sums over that small table
    give what each pair leaves out.
    """
    speeds, amounts = sorted(set(speed_limits)), sorted(set(amount_limits))
    large = F.when(F.col("is_out_of_home_country"), _exceeded(F.col("amount_krw"), amounts)).otherwise(0)
    cells = payments.groupBy(_exceeded(F.col("speed_kmh"), speeds).alias("speed"), large.alias("amount")).agg(
        F.count(F.lit(1)).alias("payments"), F.count_if("is_reported").alias("reported")
    )
    # An empty first cell gives every pair its row.
    nothing = payments.sparkSession.createDataFrame([(0, 0, 0, 0)], "speed int, amount int, payments long, reported long")
    quiet = _up_to(_up_to(cells.unionByName(nothing), "speed", "amount", len(speeds)), "amount", "speed", len(amounts))
    # The last cell, beyond all limits, holds all payments; the table has a row for each pair of limits only.
    everything = Window.partitionBy(F.lit(1))
    counted = quiet.select(
        "speed", "amount",
        (F.max("payments").over(everything) - F.col("payments")).alias("alerts"),
        (F.max("reported").over(everything) - F.col("reported")).alias("tp"),
        F.col("reported").alias("fn"),
    ).where((F.col("speed") < len(speeds)) & (F.col("amount") < len(amounts)))
    limit = [F.element_at(F.array(*map(F.lit, limits)), F.col(c) + 1) for c, limits in (("speed", speeds), ("amount", amounts))]
    return counted.select(
        limit[0].alias("max_kmh"), limit[1].alias("limit_krw"), "alerts", "tp", (F.col("alerts") - F.col("tp")).alias("fp"), "fn",
        F.when(F.col("alerts") > 0, F.col("tp") / F.col("alerts")).alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
    )
