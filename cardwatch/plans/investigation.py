"""Jobs for investigators and for fraud scoring: cases, trips, unblocked cards and features without hindsight.

All of them count each payment id once, as its latest load has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import features, fx, investigation, labels, marts, risk
from cardwatch.plans import checks, core
from cardwatch.plans.risk import CURRENT_ALERTS_SQL, MERCHANTS_SQL, current_payments, screened
from cardwatch.sources import tables


def _in_krw(payments: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.convert_as_of(payments, core.staged_rates(spark, tables_dir), base_currency=fx.BASE_CURRENCY)


def _reported(payments: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with the time of their first fraud report, NULL without one."""
    reports = labels.normalized_reports(tables.read_raw(spark, tables_dir, "fraud_reports"))
    first = reports.groupBy(F.col("trx_id").alias("_id")).agg(F.min("reported_at").alias("first_reported_at"))
    # Reports are matched with bare ids first, so that whole payments needn't move to theirs.
    ids = tables.read_transactions(spark, tables_dir).select("trx_id").join(first, F.lower("trx_id") == F.col("_id"))
    return payments.join(ids.groupBy("trx_id").agg(F.min("first_reported_at").alias("first_reported_at")), "trx_id", "left")


def investigation_cases(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Suspected payments that belong together, with the amount at stake."""
    suspected = marts.suspected_only(screened(current_payments(spark, tables_dir), spark, tables_dir))
    return investigation.investigation_cases(_in_krw(suspected, spark, tables_dir), hours)


def foreign_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each holder's stays abroad, rebuilt from payments."""
    payments = _in_krw(current_payments(spark, tables_dir), spark, tables_dir)
    return investigation.foreign_trips(screened(payments, spark, tables_dir))


def card_use_after_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards that went on paying after fraud on them was reported."""
    payments = _in_krw(current_payments(spark, tables_dir), spark, tables_dir)
    return investigation.card_use_after_report(_reported(payments, spark, tables_dir))


def payment_risk_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known about each payment's user, card, device and merchant when it was made."""
    payments = _reported(_in_krw(current_payments(spark, tables_dir, devices=True), spark, tables_dir), spark, tables_dir)
    merchants = risk.payment_merchants(tables.read_raw(spark, tables_dir, "payment_merchants"))
    return features.payment_risk_features(payments.join(merchants, "trx_id", "left"))


# Reference SQL (DuckDB) for the jobs above; tests compare each job with it.

_PAID_SQL = f"""
SELECT a.* EXCLUDE (amount_krw), a.amount_krw, CASE WHEN NOT isnan(a.amount_krw) THEN a.amount_krw END AS krw,
       c.user_agent, m.merchant_id, r.since
FROM ({CURRENT_ALERTS_SQL}) a JOIN ({checks.DEDUPE_PAYMENTS_SQL}) c USING (trx_id) LEFT JOIN ({MERCHANTS_SQL}) m USING (trx_id)
LEFT JOIN (SELECT lower(trim(trx_id)) AS id, min(reported_at)::TIMESTAMP AS since FROM fraud_reports GROUP BY 1) r ON lower(a.trx_id) = r.id"""

CARD_USE_AFTER_REPORT_SQL = f"""
WITH paid AS MATERIALIZED ({_PAID_SQL}),
blocked AS (SELECT card_number, min(since) AS reported_at FROM paid GROUP BY 1)
SELECT card_number, reported_at, count(*) AS payments, coalesce(sum(krw), 0) AS amount_krw, count(since) AS fraud_payments,
       coalesce(sum(krw) FILTER (WHERE since IS NOT NULL), 0) AS fraud_krw, max(trx_at_utc) AS last_at
FROM paid JOIN blocked USING (card_number) WHERE trx_at_utc > reported_at GROUP BY 1, 2"""

FOREIGN_TRIPS_SQL = f"""
WITH paid AS (
  SELECT *, upper(trim(merchant_country)) AS country, upper(trim(merchant_country)) <> upper(trim(user_home_country)) AS abroad
  FROM ({_PAID_SQL}) WHERE user_id IS NOT NULL AND merchant_country IS NOT NULL AND user_home_country IS NOT NULL),
runs AS (
  SELECT *, coalesce(sum((NOT abroad)::INTEGER) OVER (
    PARTITION BY user_id ORDER BY trx_at_utc, trx_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM paid)
SELECT arg_min(trx_id, (trx_at_utc, trx_id)) FILTER (WHERE abroad) AS first_trx_id, user_id,
       min(trx_at_utc) FILTER (WHERE abroad) AS first_at, max(trx_at_utc) FILTER (WHERE abroad) AS last_at,
       min(trx_at_utc) FILTER (WHERE NOT abroad) AS returned_at, list_sort(list(DISTINCT country) FILTER (WHERE abroad)) AS countries,
       count_if(abroad)::BIGINT AS payments, coalesce(sum(krw) FILTER (WHERE abroad), 0) AS amount_krw,
       NOT bool_or(is_impossible_travel) AS is_plausible
FROM runs GROUP BY user_id, run HAVING count_if(abroad) > 0"""

_EARLIER = "ORDER BY trx_at_utc RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING"
PAYMENT_RISK_FEATURES_SQL = f"""
WITH paid AS MATERIALIZED ({_PAID_SQL}),
reported AS (
  SELECT p.trx_id, count(*) FILTER (WHERE e.card_number = p.card_number) AS by_card,
         count(*) FILTER (WHERE e.merchant_id = p.merchant_id) AS by_merchant
  FROM paid p JOIN (FROM paid WHERE since IS NOT NULL) e ON greatest(e.trx_at_utc, e.since) < p.trx_at_utc GROUP BY 1)
SELECT trx_id, trx_at_utc, amount_krw,
       CASE WHEN user_id IS NOT NULL THEN count(*) OVER (PARTITION BY user_id {_EARLIER}) END AS user_payments,
       CASE WHEN user_id IS NOT NULL THEN avg(krw) OVER (PARTITION BY user_id {_EARLIER}) END AS mean_krw,
       CASE WHEN user_id IS NOT NULL AND merchant_country IS NOT NULL
            THEN count(*) OVER (PARTITION BY user_id, merchant_country {_EARLIER}) END AS country_payments,
       CASE WHEN user_id IS NOT NULL AND user_agent IS NOT NULL
            THEN count(*) OVER (PARTITION BY user_id, user_agent {_EARLIER}) END AS device_payments,
       count(DISTINCT user_id) OVER (PARTITION BY card_number {_EARLIER}) AS card_users, coalesce(by_card, 0) AS card_reported,
       CASE WHEN merchant_id IS NOT NULL THEN count(*) OVER (PARTITION BY merchant_id {_EARLIER}) END AS merchant_payments,
       CASE WHEN merchant_id IS NOT NULL THEN coalesce(by_merchant, 0) END AS merchant_reported
FROM paid LEFT JOIN reported USING (trx_id)"""
