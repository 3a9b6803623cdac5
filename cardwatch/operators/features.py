"""What was known about a payment when it was made, as features for fraud scoring."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.spans import with_totals_before
from cardwatch.session import materialized


def _with_events_before(payments: DataFrame, key: str, totals: dict[tuple[str, ...], list[str]], *events: DataFrame) -> DataFrame:
    """As :func:`with_totals_before`, with further events that count but are no payments."""
    rows = payments.withColumn("_paid", F.lit(True))
    for more in events:
        rows = rows.unionByName(more, allowMissingColumns=True)
    return with_totals_before(rows, key, "trx_at_utc", totals).where("_paid").drop("_paid")


def payment_risk_features(payments: DataFrame) -> DataFrame:
    """For each payment what its user, card, device and merchant had done strictly before it.

    ``payments`` has one row for each payment id, with ``trx_at_utc``, ``amount_krw``,
    ``user_id``, ``card_number``, ``merchant_country``, ``user_agent``, ``merchant_id`` and
    ``first_reported_at`` (NULL if the payment was never reported).  A report counts from the
    moment it was made, so no feature looks ahead.  What depends on an unknown user, country,
    device or merchant is NULL.

    Each payment travels once to its user's, its card's and its merchant's history.
    """
    rows = materialized(payments.select(
        "trx_id", "trx_at_utc", "amount_krw", "user_id", "merchant_country", "card_number", "merchant_id", "first_reported_at",
        # Device strings can be several KB long.
        F.unhex(F.sha2("user_agent", 256)).alias("device"),
    ), "payments-to-describe")
    amount = F.when(~F.isnan("amount_krw"), F.col("amount_krw"))

    def known(name: str, *needed: str) -> Column:
        """A total, NULL where one of the columns that it depends on is."""
        return F.when(reduce(and_, [F.col(c).isNotNull() for c in needed]), F.col(name))

    of_user = with_totals_before(
        rows.withColumns({"krw": F.coalesce(amount, F.lit(0.0)), "amounts": amount.isNotNull().cast("int"),
                          "user": F.lit(1), "country": F.lit(1), "with_device": F.lit(1)}),
        "user_id", "trx_at_utc", {(): ["user", "krw", "amounts"], ("merchant_country",): ["country"], ("device",): ["with_device"]},
    ).select(
        "trx_id", "trx_at_utc", "amount_krw", "card_number", "merchant_id",
        known("user_before", "user_id").alias("user_payments"),
        F.when(F.col("user_id").isNotNull() & (F.col("amounts_before") > 0), F.col("krw_before") / F.col("amounts_before")).alias("mean_krw"),
        known("country_before", "user_id", "merchant_country").alias("country_payments"),
        known("with_device_before", "user_id", "device").alias("device_payments"),
    )

    def reports(key: str) -> DataFrame:
        at = F.greatest("trx_at_utc", "first_reported_at").alias("trx_at_utc")
        return rows.where(F.col("first_reported_at").isNotNull()).select(key, at, F.lit(1).alias("reported"))

    users = rows.where("user_id IS NOT NULL").groupBy("card_number", "user_id").agg(F.min("trx_at_utc").alias("trx_at_utc"))
    users = users.select("card_number", "trx_at_utc", F.lit(1).alias("users"))
    of_card = _with_events_before(of_user, "card_number", {(): ["users", "reported"]}, reports("card_number"), users).select(
        *[c for c in of_user.columns if c != "card_number"],
        known("users_before", "card_number").alias("card_users"), known("reported_before", "card_number").alias("card_reported"),
    )
    of_merchant = _with_events_before(
        of_card.withColumn("merchant", F.lit(1)), "merchant_id", {(): ["merchant", "reported"]}, reports("merchant_id")
    )
    return of_merchant.select(
        "trx_id", "trx_at_utc", "amount_krw", "user_payments", "mean_krw", "country_payments", "device_payments", "card_users", "card_reported",
        known("merchant_before", "merchant_id").alias("merchant_payments"), known("reported_before", "merchant_id").alias("merchant_reported"),
    )
