"""Card-holder snapshots: current state, history, point-in-time lookup, validated load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import rules
from cardwatch.functions.times import parse_utc

VERSION_ATTRIBUTES = ["base_country", "user_grade", "is_active"]


def current_holders(raw_holders: DataFrame) -> DataFrame:
    """The raw snapshot with the greatest load time per user, all columns as stored."""
    cols = [c for c in raw_holders.columns if c != "user_id"]
    return (
        raw_holders.groupBy("user_id")
        .agg(F.max_by(F.struct(*cols), F.col("_loaded_at")).alias("_s"))
        .select("user_id", "_s.*")
    )


def holder_history(raw_holders: DataFrame) -> DataFrame:
    """Slowly changing history: one row per run of equal (country, grade, status).

    A user has a handful of snapshots, so windows by user stay small.
    """
    snaps = raw_holders.select("user_id", "_loaded_at", *VERSION_ATTRIBUTES).distinct()
    w = Window.partitionBy("user_id").orderBy("_loaded_at", *VERSION_ATTRIBUTES)
    prev = F.lag(F.struct(*VERSION_ATTRIBUTES)).over(w)
    same = F.lit(True)
    for c in VERSION_ATTRIBUTES:
        same = same & F.col(f"_p.{c}").eqNullSafe(F.col(c))
    starts = (
        snaps.withColumn("_p", prev)
        .where(F.col("_p").isNull() | ~same)
        .select("user_id", *VERSION_ATTRIBUTES, F.col("_loaded_at").alias("valid_from"))
    )
    wv = Window.partitionBy("user_id").orderBy("valid_from")
    return starts.withColumn("valid_to", F.lead("valid_from").over(wv)).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def snapshot_intervals(raw_holders: DataFrame) -> DataFrame:
    """Each user's snapshots with the interval during which each was the latest."""
    snaps = (
        raw_holders.groupBy("user_id", "_loaded_at")
        .agg(F.max(F.struct("base_country", "created_at")).alias("_s"))
        .select("user_id", "_loaded_at", "_s.base_country", parse_utc("_s.created_at").alias("_created"))
    )
    w = Window.partitionBy("user_id").orderBy("_loaded_at")
    return snaps.withColumn("_next_loaded_at", F.lead("_loaded_at").over(w))


def point_in_time_flags(alerts: DataFrame, raw_holders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Re-flag the fact with the holder's home country and age as they were at payment time.

    An interval join on user_id: each payment meets the one snapshot that was
    the latest at its time.  Adaptive execution splits a heavy user's partition.
    ``keep`` names further columns that come along.
    """
    snaps = snapshot_intervals(raw_holders).withColumnRenamed("user_id", "_uid")
    cond = (
        (F.col("user_id") == F.col("_uid"))
        & (F.col("_loaded_at") <= F.col("trx_at_utc"))
        & (F.col("_next_loaded_at").isNull() | (F.col("trx_at_utc") < F.col("_next_loaded_at")))
    )
    joined = alerts.drop("user_home_country").join(snaps, cond, "left")
    abroad = rules.out_of_home("merchant_country", "base_country")
    return joined.select(
        "trx_id",
        "user_id",
        "trx_at_utc",
        F.col("base_country").alias("user_home_country"),
        F.datediff(F.to_date("trx_at_utc"), F.to_date("_created")).cast("long").alias("account_age_days"),
        "is_impossible_travel",
        abroad.alias("is_out_of_home_country"),
        rules.suspected("is_impossible_travel", abroad, "amount").alias("is_fraud_suspected"),
        *keep,
    )


def validate_holders(raw_holders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split holder snapshots into normalized valid rows and a quarantine with a reason."""
    created = parse_utc("created_at")
    reason = F.when(F.col("user_id").isNull(), "null_user_id").when(created.isNull(), "bad_created_at")
    tagged = raw_holders.withColumn("reason", reason)
    quarantine = tagged.where(F.col("reason").isNotNull())
    grade = F.lower(F.col("user_grade"))
    valid = (
        tagged.where(F.col("reason").isNull())
        .select(
            "user_id",
            F.trim(F.regexp_replace("user_name", r"\s+", " ")).alias("user_name"),
            F.lower(F.trim("email")).alias("email"),
            F.upper(F.trim("base_country")).alias("base_country"),
            created.alias("created_at_utc"),
            "is_active",
            F.when(grade == "vip", "VIP").when(grade == "normal", "Normal")
            .otherwise(F.col("user_grade")).alias("user_grade"),
            "_loaded_at",
        )
        .distinct()
    )
    return valid, quarantine


def validate_payments(raw_trx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw payments into typed valid rows and a quarantine naming the first failed rule."""
    t = parse_utc("trx_at")
    reason = (
        F.when(F.col("trx_id").isNull(), "null_trx_id")
        .when(F.col("user_id").isNull(), "null_user_id")
        .when(t.isNull(), "bad_trx_at")
        .when(F.col("amount").isNull(), "null_amount")
    )
    tagged = raw_trx.withColumn("reason", reason)
    quarantine = tagged.where(F.col("reason").isNotNull())
    cols = [F.col(c) if c != "trx_at" else t.alias("trx_at_utc") for c in raw_trx.columns]
    valid = tagged.where(F.col("reason").isNull()).select(*cols)
    return valid, quarantine
