"""Staging: type the raw tables one row for one row, without cleaning values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.times import parse_quote_time, parse_utc

STAGED_PAYMENT_COLUMNS = [
    "trx_id",
    "user_id",
    "card_number",
    "trx_at_utc",
    "amount",
    "currency",
    "merchant_country",
    "merchant_lat",
    "merchant_lon",
    "ip_address",
    "user_agent",
]


def stage_transactions(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed payments: drop the expiry date and load time, parse the payment time.

    Rows whose time is not valid are left out; repeats are kept.  ``keep`` names
    further columns that come along.  ``raw`` may lack columns that nobody needs.
    """
    numbers = ("amount", "merchant_lat", "merchant_lon")
    typed = [c if c == "trx_at_utc" else F.col(c).cast("double" if c in numbers else "string")
             for c in STAGED_PAYMENT_COLUMNS if c == "trx_at_utc" or c in raw.columns]
    return (
        raw.withColumn("trx_at_utc", parse_utc("trx_at"))
        .where(F.col("trx_at_utc").isNotNull())
        .select(*typed, *keep)
    )


def stage_users(raw: DataFrame) -> DataFrame:
    """Typed holder snapshots: parse creation time, rename the load time, carry the grade."""
    grade = F.col("user_grade") if "user_grade" in raw.columns else F.lit(None).cast("string")
    return raw.select(
        "user_id",
        "user_name",
        "email",
        "base_country",
        parse_utc("created_at").alias("created_at_utc"),
        F.col("is_active").cast("boolean"),
        grade.alias("user_grade"),
        F.col("_loaded_at").alias("extracted_at"),
    )


def stage_rates(raw: DataFrame) -> DataFrame:
    """Typed quotes: rate as double, quote time as a UTC timestamp."""
    return raw.select(
        "currency_code",
        F.col("exchange_rate").cast("double"),
        parse_quote_time("base_date").alias("rate_at_utc"),
        "extracted_at",
    )


def _mask_tail(text):
    """First character kept, every other character replaced by '*'."""
    return F.concat(F.substring(text, 1, 1), F.repeat(F.lit("*"), F.greatest(F.length(text) - 1, F.lit(0))))


def mask_users(staged_users: DataFrame) -> DataFrame:
    """Mask name and e-mail of staged holder snapshots.

    The name is trimmed and keeps its first character.  The e-mail is trimmed and
    lower-cased; its local part keeps its first character and its domain stays.
    Text without '@' is masked in full.  No unmasked value is carried along.
    """
    name = F.trim("user_name")
    email = F.lower(F.trim("email"))
    at = F.length(email) - F.locate("@", F.reverse(email)) + 1
    local = F.substring(email, F.lit(1), at - 1)
    domain = F.substring(email, at, F.length(email))
    masked_email = (
        F.when(email.isNull(), None)
        .when(~email.contains("@"), F.repeat(F.lit("*"), F.length(email)))
        .otherwise(F.concat(_mask_tail(local), domain))
    )
    return staged_users.select(
        "user_id",
        F.when(name.isNotNull(), _mask_tail(name)).alias("masked_name"),
        masked_email.alias("masked_email"),
        "base_country",
        "created_at_utc",
        "is_active",
        "user_grade",
        "extracted_at",
    )
