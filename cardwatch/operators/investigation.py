"""What investigators work on: cases of suspected payments, trips abroad, and cards that were not blocked.

``payments`` hold one row for each payment id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.components import connected_components
from cardwatch.operators.sequences import with_run_start
from cardwatch.operators.spans import with_span
from cardwatch.session import materialized


def _total(amount: Column) -> Column:
    """The sum of known amounts, 0 if there is none."""
    return F.coalesce(F.sum(F.when(~F.isnan(amount), amount)), F.lit(0.0))


def investigation_cases(suspected: DataFrame, hours: int = 24) -> DataFrame:
    """Suspected payments with the case that each belongs to and the case's totals.

    Payments of one user or one card belong together if they lie at most ``hours`` apart,
    directly or through others.  ``suspected`` has ``trx_id``, ``user_id``, ``card_number``,
    ``trx_at_utc`` and ``amount_krw``.  A case is named after its smallest payment id.

    Payments are never compared in pairs: each is linked to the smallest id of its run.
    """
    rows = materialized(suspected.select("trx_id", "user_id", "card_number", "trx_at_utc", "amount_krw"), "suspected-payments")
    runs = None
    for key in ("user_id", "card_number"):
        known = rows.where(F.col(key).isNotNull()).select("trx_id", key, "trx_at_utc")
        run = F.struct(F.lit(key).alias("by"), F.col(key).alias("who"), "run_start")
        found = with_run_start(known, key, "trx_at_utc", hours * 3600).select("trx_id", run.alias("run"))
        runs = found if runs is None else runs.unionByName(found)
    links = runs.join(runs.groupBy("run").agg(F.min("trx_id").alias("first_id")), "run")
    members = connected_components(links, "trx_id", "first_id").withColumnRenamed("node", "trx_id")
    cases = rows.join(members, "trx_id", "left").withColumn("case_id", F.coalesce("component_id", "trx_id"))
    totals = cases.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("user_id").alias("users"), F.count_distinct("card_number").alias("cards"),
        F.min("trx_at_utc").alias("first_at"), F.max("trx_at_utc").alias("last_at"), _total(F.col("amount_krw")).alias("case_krw"),
    )
    return cases.select("trx_id", "case_id").join(totals, "case_id").select("trx_id", *totals.columns)


def foreign_trips(payments: DataFrame) -> DataFrame:
    """Each holder's stays abroad: unbroken runs of payments outside the home country.

    ``payments`` are screened payments with ``amount_krw``; those without a user or one of the
    two countries are left out.  A trip is not plausible if a payment of it, or the one at home
    right after it, was impossible to travel to.

    All payments between two at home share the earlier of these, which tells trips apart.
    Of a holder with very many payments, no more than a day is sorted at once.
    """
    country, home = F.upper(F.trim("merchant_country")), F.upper(F.trim("user_home_country"))
    known = payments.where(F.col("user_id").isNotNull() & country.isNotNull() & home.isNotNull()).select(
        "user_id", "trx_at_utc", "trx_id", "amount_krw", "is_impossible_travel", country.alias("country"),
        (country != home).alias("abroad"),
    )
    known = with_span(known, "user_id", "trx_at_utc")
    place = F.struct("trx_at_utc", "trx_id")
    at_home = F.when(~F.col("abroad"), place)
    in_span = Window.partitionBy("user_id", "_span").orderBy("trx_at_utc", "trx_id").rowsBetween(Window.unboundedPreceding, -1)
    by_day = Window.partitionBy("user_id").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    days = known.where(F.col("_span").isNotNull()).groupBy("user_id", "_span").agg(F.max(at_home).alias("_last"))
    days = days.select("user_id", "_span", F.max("_last").over(by_day).alias("_earlier"))
    # One row for each day of the few holders whose history is cut.
    rows = known.withColumn("_in_span", F.max(at_home).over(in_span)).join(F.broadcast(days), ["user_id", "_span"], "left")

    def abroad(value: Column | str) -> Column:
        return F.when(F.col("abroad"), value if isinstance(value, Column) else F.col(value))

    return (
        rows.groupBy("user_id", F.coalesce("_in_span", "_earlier").alias("_left_home"))
        .agg(
            F.min(abroad(place)).alias("_first"), F.max(abroad("trx_at_utc")).alias("last_at"),
            F.min(F.when(~F.col("abroad"), F.col("trx_at_utc"))).alias("returned_at"),
            F.array_sort(F.collect_set(abroad("country"))).alias("countries"), F.count_if("abroad").alias("payments"),
            _total(abroad("amount_krw")).alias("amount_krw"),
            (F.count_if("is_impossible_travel") == 0).alias("is_plausible"),
        )
        .where(F.col("payments") > 0)
        .select(F.col("_first.trx_id").alias("first_trx_id"), "user_id", F.col("_first.trx_at_utc").alias("first_at"), "last_at",
                "returned_at", "countries", "payments", "amount_krw", "is_plausible")
    )


def card_use_after_report(payments: DataFrame) -> DataFrame:
    """Cards with payments after fraud on them was first reported, and what blocking them would have saved.

    ``payments`` has ``card_number``, ``trx_at_utc``, ``amount_krw`` and ``first_reported_at``
    (NULL if the payment was never reported).  Refunds reduce the sums.
    """
    blocked = payments.groupBy("card_number").agg(F.min("first_reported_at").alias("reported_at")).where(F.col("reported_at").isNotNull())
    reported = F.col("first_reported_at").isNotNull()
    return (
        payments.join(blocked, "card_number").where(F.col("trx_at_utc") > F.col("reported_at"))
        .groupBy("card_number", "reported_at")
        .agg(
            F.count(F.lit(1)).alias("payments"), _total(F.col("amount_krw")).alias("amount_krw"),
            F.count_if(reported).alias("fraud_payments"), _total(F.when(reported, F.col("amount_krw"))).alias("fraud_krw"),
            F.max("trx_at_utc").alias("last_at"),
        )
    )
