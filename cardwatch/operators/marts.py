"""The alert fact and the user dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import rules
from cardwatch.functions.times import days_between, utc_time
from cardwatch.operators.movement import with_movement, with_previous

ALERT_COLUMNS = [
    "trx_id",
    "user_id",
    "user_home_country",
    "merchant_country",
    "trx_at_utc",
    "amount",
    "currency",
    "time_diff_minutes",
    "distance_km",
    "speed_kmh",
    "is_impossible_travel",
    "is_out_of_home_country",
    "is_fraud_suspected",
]


def as_of_date(as_of=None) -> Column:
    """A date column from None (today), a date, a datetime or ISO text."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, dt.datetime):
        return F.lit(utc_time(as_of).date())
    if isinstance(as_of, dt.date):
        return F.lit(as_of)
    return F.to_date(F.lit(str(as_of)[:10]))


def latest_snapshot(staged_users: DataFrame, time_col: str = "extracted_at") -> DataFrame:
    """The snapshot with the greatest load time per user.

    An aggregate with ``max_by`` rather than a ranking window: partial
    aggregation keeps a heavy user from landing on one task in full.
    Rows tied on user and load time are copies, so any of them may win.
    """
    cols = [c for c in staged_users.columns if c != "user_id"]
    return (
        staged_users.groupBy("user_id")
        .agg(F.max_by(F.struct(*cols), F.col(time_col)).alias("_s"))
        .select("user_id", "_s.*")
    )


def user_dimension(staged_users: DataFrame, as_of=None) -> DataFrame:
    """Current state of each user: grade, home country, creation time, status, age in days."""
    needed = ["user_id", "user_grade", "base_country", "created_at_utc", "is_active", "extracted_at"]
    latest = latest_snapshot(staged_users.select(*needed))
    return latest.select(
        "user_id",
        "user_grade",
        "base_country",
        F.col("created_at_utc").alias("account_created_at"),
        "is_active",
        days_between("created_at_utc", as_of_date(as_of)).alias("days_since_creation"),
    )


def with_home_country(trx: DataFrame, user_dim: DataFrame) -> DataFrame:
    """Left join to the dimension for the home country; unknown users stay.

    No broadcast hint: the dimension grows with the user base.  Adaptive
    execution still broadcasts it at run time when its measured size is small.
    """
    dim = user_dim.select("user_id", F.col("base_country").alias("user_home_country"))
    return trx.join(dim, "user_id", "left")


def flag(df: DataFrame, amount_col: str = "amount", limit: float = rules.LARGE_AMOUNT,
         max_kmh: float = rules.MAX_KMH) -> DataFrame:
    """Add the three rule flags."""
    return (
        df.withColumn("is_impossible_travel", rules.impossible_travel("speed_kmh", max_kmh))
        .withColumn("is_out_of_home_country", rules.out_of_home("merchant_country", "user_home_country"))
        .withColumn(
            "is_fraud_suspected",
            rules.suspected("is_impossible_travel", "is_out_of_home_country", amount_col, limit),
        )
    )


def fraud_alerts(staged_trx: DataFrame, user_dim: DataFrame) -> DataFrame:
    """The alert fact: every staged payment with movement, home country and flags."""
    moves = with_movement(with_previous(staged_trx))
    return flag(with_home_country(moves, user_dim)).select(*ALERT_COLUMNS)


def newest_first(alerts: DataFrame) -> DataFrame:
    """Serving order of the fact: newest payment first."""
    return alerts.orderBy(F.col("trx_at_utc").desc(), F.col("trx_id").asc_nulls_first())


def suspected_only(alerts: DataFrame) -> DataFrame:
    """Only the payments flagged as suspected."""
    return alerts.where(F.col("is_fraud_suspected"))


def fraud_alerts_normalized(
    converted_trx: DataFrame,
    user_dim: DataFrame,
    limit_krw: float = rules.LARGE_AMOUNT_KRW,
) -> DataFrame:
    """The fact with the large-payment rule applied to the KRW amount.

    ``converted_trx`` is the staged payments with ``amount_krw`` added, one row
    per staged row, as :func:`cardwatch.operators.fx.convert_as_of` returns them.
    """
    moves = with_movement(with_previous(converted_trx))
    cols = ALERT_COLUMNS[:7] + ["amount_krw"] + ALERT_COLUMNS[7:]
    return flag(with_home_country(moves, user_dim), "amount_krw", limit_krw).select(*cols)


def new_account_share(alerts: DataFrame, user_dim: DataFrame, days: int = 3) -> DataFrame:
    """Share of suspected payments made from accounts at most ``days`` old."""
    ages = user_dim.select("user_id", "days_since_creation")
    sus = suspected_only(alerts).join(ages, "user_id", "left")
    return sus.agg(
        F.count(F.lit(1)).alias("suspected_payments"),
        F.count_if(F.col("days_since_creation") <= F.lit(days)).alias("from_new_accounts"),
    ).select(
        "suspected_payments",
        "from_new_accounts",
        F.when(F.col("suspected_payments") > 0,
               F.col("from_new_accounts") / F.col("suspected_payments")).alias("new_account_share"),
    )
