"""Risk reports by merchant, country and week, loss and address.

``payments`` are screened payments, one row for each payment id, with the alert flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def payment_merchants(raw_merchants: DataFrame) -> DataFrame:
    """The merchant of each payment id as the latest clearing file has it, NULL included."""
    return raw_merchants.where(F.col("trx_id").isNotNull()).groupBy("trx_id").agg(
        F.max(F.struct("_loaded_at", "merchant_id")).alias("_last")
    ).select("trx_id", "_last.merchant_id")


def week_of(time: str) -> Column:
    """The Monday of a time's week; the session zone must be UTC."""
    return F.to_date(F.date_trunc("week", time))


def merchant_risk(payments: DataFrame) -> DataFrame:
    """Suspected and reported payments of each merchant; payments without one are a group of their own."""
    counts = payments.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("user_id").alias("users"),
        F.count_if("is_fraud_suspected").alias("suspected"), F.count_if("is_reported").alias("reported"),
    )
    shares = [(F.col(c) / F.col("payments")).alias(f"{c}_share") for c in ("suspected", "reported")]
    return counts.select("*", *shares)


def fraud_loss(reported: DataFrame) -> DataFrame:
    """What reported payments cost per week and type of fraud, and how much of it was flagged.

    ``reported`` holds each reported payment once, with ``amount_krw`` and ``fraud_type``.
    Refunds reduce the sums; unknown amounts are left out and counted apart.
    """
    amount = F.when(~F.isnan("amount_krw"), F.col("amount_krw"))
    flagged = F.col("is_fraud_suspected")
    return reported.groupBy(week_of("trx_at_utc").alias("week_start"), "fraud_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("loss_krw"),
        F.count_if(flagged).alias("flagged"),
        F.coalesce(F.sum(F.when(flagged, amount)), F.lit(0.0)).alias("flagged_krw"),
        F.count_if(F.col("amount_krw").isNull()).alias("unconverted"),
    )


def country_trend(payments: DataFrame) -> DataFrame:
    """Weekly suspected rate of each merchant country and its change against the week before.

    The week before is found by its date, so it is unknown after a week without payments.
    """
    weekly = (
        payments.groupBy(F.upper(F.trim("merchant_country")).alias("merchant_country"), week_of("trx_at_utc").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("payments"), F.count_if("is_fraud_suspected").alias("suspected"))
        .withColumn("suspected_rate", F.col("suspected") / F.col("payments"))
    )
    week_before = Window.partitionBy("merchant_country").orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    return weekly.withColumn("previous_rate", F.max("suspected_rate").over(week_before)).withColumn(
        "rate_change", F.col("suspected_rate") - F.col("previous_rate")
    )


def shared_addresses(payments: DataFrame, least_users: int = 2) -> DataFrame:
    """IP addresses from which several users paid on one day."""
    known = payments.withColumn("ip_address", F.lower(F.trim("ip_address"))).where(F.col("ip_address") != "")
    return (
        known.groupBy("ip_address", F.to_date("trx_at_utc").alias("trx_date"))
        .agg(
            F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("payments"),
            F.array_sort(F.collect_set("user_home_country")).alias("home_countries"),
            F.count_if("is_fraud_suspected").alias("suspected"), F.count_if("is_impossible_travel").alias("impossible_travel"),
        )
        .where(F.col("users") >= least_users)
    )
