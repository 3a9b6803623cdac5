"""Signs of stolen card data: cards being tried out, and merchants where misused cards had paid before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.sequences import with_run_start


def card_testing_bursts(
    payments: DataFrame,
    declined: DataFrame,
    small_krw: float = 10_000.0,
    gap_minutes: int = 5,
    least_attempts: int = 5,
    hours_after: int = 24,
) -> DataFrame:
    """Quick series of small attempts on one card, and the largest payment that followed.

    ``payments`` has ``card_number``, ``trx_at_utc`` and ``amount_krw``; ``declined`` has
    ``attempted_at`` instead of the payment's time.  Attempts above 0 and up to ``small_krw``
    form a burst while each comes at most ``gap_minutes`` after the one before.

    A card may hold a large share of all payments.  Attempts are counted per card and
    moment first and sorted within hours; later payments are looked up per card and day.
    """
    tried = payments.select("card_number", F.col("trx_at_utc").alias("at"), "amount_krw", F.lit(0).alias("refused")).unionByName(
        declined.select("card_number", F.col("attempted_at").alias("at"), "amount_krw", F.lit(1).alias("refused"))
    )
    amount = F.col("amount_krw")
    small = tried.where(F.col("card_number").isNotNull() & ~F.isnan(amount) & (amount > 0) & (amount <= small_krw))
    moments = small.groupBy("card_number", "at").agg(F.count(F.lit(1)).alias("attempts"), F.sum("refused").alias("declined"))
    bursts = (
        with_run_start(moments, "card_number", "at", gap_minutes * 60)
        .groupBy("card_number", F.col("run_start").alias("first_at"))
        .agg(F.max("at").alias("last_at"), F.sum("attempts").alias("attempts"), F.sum("declined").alias("declined"))
        .where(F.col("attempts") >= least_attempts)
    )
    until = F.timestamp_add("HOUR", F.lit(hours_after), "last_at")
    days = F.explode(F.sequence(F.to_date("last_at"), F.to_date(until)))
    later = payments.where(~F.isnan(amount)).groupBy("card_number", F.col("trx_at_utc").alias("_at")).agg(F.max("amount_krw").alias("_krw"))
    later = later.select(F.col("card_number").alias("_card"), F.to_date("_at").alias("_date"), "_at", "_krw")
    follows = (
        (F.col("card_number") == F.col("_card")) & (F.col("_day") == F.col("_date"))
        & (F.col("_at") > F.col("last_at")) & (F.col("_at") <= until)
    )
    return (
        bursts.withColumn("_day", days).join(later, follows, "left")
        .groupBy("card_number", "first_at", "last_at", "attempts", "declined")
        .agg(F.max("_krw").alias("largest_after_krw"))
    )


def compromised_merchants(payments: DataFrame) -> DataFrame:
    """Merchants where cards had paid before they were misused.

    ``payments`` has ``merchant_id``, ``card_number``, ``trx_at_utc`` and ``is_reported``.
    A card is misused from its first reported payment on.

    Each merchant's cards are first reduced to one row a card, so that a merchant with
    most of the cards is counted by many tasks.
    """
    known = payments.where(F.col("card_number").isNotNull())
    misused = known.where("is_reported").groupBy("card_number").agg(F.min("trx_at_utc").alias("_misused_at"))
    before = F.when(F.col("trx_at_utc") < F.col("_misused_at"), F.col("trx_at_utc"))
    cards = (
        known.where(F.col("merchant_id").isNotNull()).join(misused, "card_number", "left")
        .groupBy("merchant_id", "card_number").agg(F.min(before).alias("_first"), F.max(before).alias("_last"))
    )
    return (
        cards.groupBy("merchant_id")
        .agg(
            F.count(F.lit(1)).alias("cards"), F.count("_first").alias("misused_cards"),
            F.min("_first").alias("first_exposed_at"), F.max("_last").alias("last_exposed_at"),
        )
        .where(F.col("misused_cards") > 0)
        .select("merchant_id", "cards", "misused_cards", (F.col("misused_cards") / F.col("cards")).alias("misused_share"),
                "first_exposed_at", "last_exposed_at")
    )
