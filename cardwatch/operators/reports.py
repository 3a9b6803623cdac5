"""Aggregate reports over the alert fact, payments and conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.times import parse_utc


def _share(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def alerts_daily_summary(alerts: DataFrame) -> DataFrame:
    return (
        alerts.groupBy(F.to_date("trx_at_utc").alias("trx_date"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if("is_impossible_travel").alias("impossible_travel"),
            F.count_if("is_out_of_home_country").alias("out_of_home"),
            F.count_if("is_fraud_suspected").alias("suspected"),
        )
        .withColumn("suspected_share", _share("suspected", "payments"))
    )


def alerts_by_merchant_country(alerts: DataFrame) -> DataFrame:
    return (
        alerts.groupBy("merchant_country")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if("is_fraud_suspected").alias("suspected"),
            F.count_distinct("user_id").alias("users"),
        )
        .select("merchant_country", "payments", "suspected",
                _share("suspected", "payments").alias("suspected_share"), "users")
    )


def alert_rate_by_user_grade(alerts: DataFrame, user_dim: DataFrame) -> DataFrame:
    grades = user_dim.select("user_id", "user_grade")
    return (
        alerts.join(grades, "user_id", "left")
        .groupBy("user_grade")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if("is_fraud_suspected").alias("suspected"),
            F.count_distinct("user_id").alias("users"),
        )
        .select("user_grade", "payments", "suspected",
                _share("suspected", "payments").alias("suspected_rate"), "users")
    )


def top_suspected_users(alerts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the most suspected payments (a top-k report)."""
    per_user = (
        alerts.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_if("is_fraud_suspected").alias("suspected"),
            F.count(F.lit(1)).alias("payments"),
            F.max(F.when(F.col("is_fraud_suspected"), F.col("trx_at_utc"))).alias("last_suspected_at"),
        )
        .where(F.col("suspected") >= 1)
    )
    top = per_user.orderBy(F.col("suspected").desc(), F.col("user_id").asc()).limit(k)
    # The top-k has at most k rows, so ranking them in one partition is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("suspected").desc(), F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("user_rank"), "user_id", "suspected", "payments",
                      "last_suspected_at")


def late_arrivals(raw_trx: DataFrame, late_seconds: int = 86_400) -> DataFrame:
    rows = raw_trx.withColumn("_t", parse_utc("trx_at")).where(F.col("_t").isNotNull())
    delay = F.unix_seconds("_loaded_at") - F.unix_seconds("_t")
    return (
        rows.withColumn("_delay", delay)
        .groupBy(F.to_date("_loaded_at").alias("load_date"))
        .agg(
            F.count(F.lit(1)).alias("loaded_rows"),
            F.count_if(F.col("_delay") > late_seconds).alias("late_rows"),
            (F.max("_delay") / F.lit(3600.0)).alias("max_delay_hours"),
            F.count_if(F.col("_t") > F.col("_loaded_at")).alias("future_rows"),
        )
    )


def payment_validation(raw_trx: DataFrame) -> DataFrame:
    """Rows breaking each validation rule, each rule counted on its own.

    One aggregate by payment id gives both the per-rule counts and the rows of
    repeated ids; a second, global aggregate adds them up.
    """
    lat, lon = F.col("merchant_lat"), F.col("merchant_lon")
    bad_point = (
        lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
        | (F.abs(lat) > 90) | (F.abs(lon) > 180)
    )
    rules = {
        "null_trx_id": F.col("trx_id").isNull(),
        "null_user_id": F.col("user_id").isNull(),
        "bad_trx_at": parse_utc("trx_at").isNull(),
        "null_amount": F.col("amount").isNull(),
        "negative_amount": F.coalesce(F.col("amount") < 0, F.lit(False)),
        "bad_currency": ~F.coalesce(F.col("currency").rlike("^[A-Z]{3}$"), F.lit(False)),
        "bad_country": ~F.coalesce(F.col("merchant_country").rlike("^[A-Z]{2}$"), F.lit(False)),
        "bad_point": bad_point,
    }
    per_id = raw_trx.groupBy("trx_id").agg(
        F.count(F.lit(1)).alias("_k"), *[F.count_if(c).alias(n) for n, c in rules.items()]
    )
    repeated = F.when(F.col("trx_id").isNotNull() & (F.col("_k") > 1), F.col("_k")).otherwise(F.lit(0))
    counts = per_id.agg(
        F.sum("_k").alias("_total"),
        *[F.sum(n).alias(n) for n in rules],
        F.sum(repeated).alias("repeated_trx_id"),
    )
    names = list(rules) + ["repeated_trx_id"]
    stack = F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("rows_failed"))
        for n in names
    ]))
    return counts.select(stack.alias("_r"), "_total").select(
        "_r.rule", "_r.rows_failed",
        F.when(F.col("_total") > 0, F.col("_r.rows_failed") / F.col("_total")).alias("share"),
    )


def volume_by_currency_day(converted: DataFrame) -> DataFrame:
    return (
        converted.groupBy("currency", F.to_date("trx_at_utc").alias("trx_date"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").alias("amount"),
            F.sum("amount_krw").alias("amount_krw"),
            F.count_if(F.col("amount").isNotNull() & F.col("amount_krw").isNull()).alias("unconverted"),
        )
    )


def user_daily_spend(converted: DataFrame) -> DataFrame:
    return (
        converted.where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.to_date("trx_at_utc").alias("trx_date"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount_krw").alias("amount_krw"),
            F.count_if(F.col("amount_krw").isNull()).alias("unconverted"),
            F.count_distinct("merchant_country").alias("countries"),
        )
    )


def orphan_payments(raw_trx: DataFrame, raw_holders: DataFrame) -> DataFrame:
    """Payments whose user has no holder row (anti join on user_id)."""
    holders = raw_holders.select("user_id").distinct()
    return (
        raw_trx.where(F.col("user_id").isNotNull())
        .join(holders, "user_id", "left_anti")
        .withColumn("_t", parse_utc("trx_at"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.min("_t").alias("first_at"), F.max("_t").alias("last_at"))
    )


def amount_corrections(raw_trx: DataFrame) -> DataFrame:
    """Payment ids delivered again with a different amount: first and last amount."""
    rows = raw_trx.where(F.col("trx_id").isNotNull() & F.col("amount").isNotNull())
    per_load = rows.groupBy("trx_id", "_loaded_at").agg(F.max("amount").alias("_amount"))
    return (
        rows.groupBy("trx_id")
        .agg(F.count_distinct("amount").alias("distinct_amounts"))
        .where(F.col("distinct_amounts") >= 2)
        .join(per_load, "trx_id")
        .groupBy("trx_id", "distinct_amounts")
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.min("_loaded_at").alias("first_loaded_at"),
            F.max("_loaded_at").alias("last_loaded_at"),
            F.min_by("_amount", "_loaded_at").alias("first_amount"),
            F.max_by("_amount", "_loaded_at").alias("last_amount"),
        )
    )


def shared_cards(raw_trx: DataFrame) -> DataFrame:
    """Card numbers used by two or more distinct users."""
    return (
        raw_trx.where(F.col("card_number").isNotNull())
        .withColumn("_t", parse_utc("trx_at"))
        .groupBy("card_number")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count(F.lit(1)).alias("payments"),
            F.min("_t").alias("first_at"),
            F.max("_t").alias("last_at"),
            F.count_distinct("merchant_country").alias("countries"),
        )
        .where(F.col("users") >= 2)
    )


def holder_snapshot_checks(raw_holders: DataFrame) -> DataFrame:
    cols = raw_holders.columns
    copies = raw_holders.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
    conflicting = (
        copies.groupBy("user_id", "_loaded_at").agg(F.count(F.lit(1)).alias("_d"))
        .agg(F.count_if(F.col("_d") >= 2).alias("failures"))
    )
    repeats = copies.agg(F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("long").alias("failures"))
    singles = raw_holders.agg(
        F.count_if(F.col("base_country").isNull()).alias("null_base_country"),
        F.count_if(parse_utc("created_at").isNull()).alias("bad_created_at"),
    )
    out = (
        conflicting.select(F.lit("conflicting_snapshot").alias("check_name"), "failures")
        .unionByName(repeats.select(F.lit("exact_repeat").alias("check_name"), "failures"))
        .unionByName(singles.select(F.lit("null_base_country").alias("check_name"),
                                    F.col("null_base_country").alias("failures")))
        .unionByName(singles.select(F.lit("bad_created_at").alias("check_name"),
                                    F.col("bad_created_at").alias("failures")))
    )
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))

