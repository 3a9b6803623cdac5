"""Approximate distinct counts and quantiles for very large histories.

HyperLogLog++ and Greenwald-Khanna sketches merge partially on each task, so
neither a heavy user nor a large currency is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Size of the sketches per user, of which there are many: 2 to this power buckets at most, for an error near 0.8%.
SKETCH_BITS = 14
# Rank accuracy of the quantile sketches: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _few_distinct(column: str) -> Column:
    """Estimated distinct values by a sketch that stays as small as the few values it has seen."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)).cast("double")


def distinct_devices_per_user(raw_trx: DataFrame) -> DataFrame:
    return (
        raw_trx.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            _few_distinct("user_agent").alias("est_devices"),
            _few_distinct("ip_address").alias("est_ips"),
        )
    )


def amount_quantiles_by_currency(raw_trx: DataFrame) -> DataFrame:
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        raw_trx.where(F.col("amount").isNotNull())
        .groupBy(F.upper(F.trim("currency")).alias("currency"))
        .agg(F.count(F.lit(1)).alias("payments"), q.alias("_q"))
        .select("currency", "payments", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def distinct_users_per_country_day(staged: DataFrame) -> DataFrame:
    return (
        staged.where(F.col("user_id").isNotNull())
        .groupBy("merchant_country", F.to_date("trx_at_utc").alias("trx_date"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("est_users"),
        )
    )
