"""Jobs for the risk team: attack patterns, losses, trends and other limits for the rules.

All of them count each payment id once, as its latest load has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.rules import LARGE_AMOUNT, LARGE_AMOUNT_KRW
from cardwatch.operators import attacks, backtest, fx, labels, loads, marts, movement, risk, staging
from cardwatch.plans import checks, core
from cardwatch.plans.upkeep import INCREMENTAL_ALERTS_UPSERT_SQL
from cardwatch.session import use_utc
from cardwatch.sources import tables


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return tables.read_raw(spark, tables_dir, name)


def current_payments(spark: SparkSession, tables_dir: str, devices: bool = False) -> DataFrame:
    """Typed payments, one for each payment id; with address and device string only if ``devices``.

    These two are the widest columns and the last that decide between deliveries of one load
    time, so the others are the same without them.
    """
    raw = _raw(spark, tables_dir, "card_payments")
    return staging.stage_transactions(loads.latest_per_id(raw if devices else raw.drop("ip_address", "user_agent")))


def _in_krw(attempts: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.convert_as_of(attempts, core.staged_rates(spark, tables_dir), base_currency=fx.BASE_CURRENCY)


def screened(payments: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with movement, home country and flags; the amount in KRW counts where there is one."""
    moves = movement.with_movement(movement.with_previous(payments))
    amount = ("amount_krw", LARGE_AMOUNT_KRW) if "amount_krw" in payments.columns else ("amount", LARGE_AMOUNT)
    return marts.flag(marts.with_home_country(moves, core.user_dimension(spark, tables_dir)), *amount)


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.report_labels(_raw(spark, tables_dir, "fraud_reports"), _raw(spark, tables_dir, "card_payments"))


def _with_merchant(payments: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.join(risk.payment_merchants(_raw(spark, tables_dir, "payment_merchants")), "trx_id", "left")


def card_testing_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards tried out with many small payments, with the largest payment of the day after."""
    declined = _raw(spark, tables_dir, "declined_payments").distinct().withColumn("trx_at_utc", F.col("attempted_at"))
    return attacks.card_testing_bursts(
        _in_krw(current_payments(spark, tables_dir), spark, tables_dir), _in_krw(declined, spark, tables_dir)
    )


def compromised_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants where many cards had paid before they were misused."""
    payments = labels.with_label(current_payments(spark, tables_dir), _labels(spark, tables_dir))
    return attacks.compromised_merchants(_with_merchant(payments, spark, tables_dir))


def rule_threshold_backtest(
    spark: SparkSession, tables_dir: str, speed_limits: tuple[float, ...] = backtest.SPEED_LIMITS,
    amount_limits: tuple[float, ...] = backtest.AMOUNT_LIMITS,
) -> DataFrame:
    """Alerts and hits of the rules with other limits, against reported fraud."""
    payments = screened(_in_krw(current_payments(spark, tables_dir), spark, tables_dir), spark, tables_dir)
    return backtest.threshold_backtest(labels.with_label(payments, _labels(spark, tables_dir)), speed_limits, amount_limits)


def merchant_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspected and reported payments of each merchant."""
    payments = labels.with_label(screened(current_payments(spark, tables_dir), spark, tables_dir), _labels(spark, tables_dir))
    return risk.merchant_risk(_with_merchant(payments, spark, tables_dir))


def fraud_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What reported fraud cost per week and type, and how much of it was flagged."""
    payments = screened(_in_krw(current_payments(spark, tables_dir), spark, tables_dir), spark, tables_dir)
    types = _labels(spark, tables_dir).select(F.col("trx_id").alias("_id"), "fraud_type")
    return risk.fraud_loss(payments.join(types, F.lower("trx_id") == F.col("_id")))


def merchant_country_risk_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly suspected rate of each merchant country and its change."""
    return risk.country_trend(screened(current_payments(spark, tables_dir), spark, tables_dir))


def shared_ip_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IP addresses from which several users paid on one day."""
    return risk.shared_addresses(screened(current_payments(spark, tables_dir, devices=True), spark, tables_dir))


# Reference SQL (DuckDB) for the jobs above; tests compare each job with it.

CURRENT_KRW_SQL = f"""
SELECT trx_id, CASE WHEN currency = 'KRW' THEN amount ELSE amount_krw END AS amount_krw
FROM ({core.CONVERT_AS_OF_SQL.replace("FROM card_payments)", f"FROM ({checks.DEDUPE_PAYMENTS_SQL}))")})"""

# Current payments with flags, both by the amount as paid and by the amount in KRW.
CURRENT_ALERTS_SQL = f"""
SELECT a.*, k.amount_krw, c.card_number, c.ip_address,
       a.is_impossible_travel OR (a.is_out_of_home_country AND coalesce(k.amount_krw > 1300000, false)) AS is_suspected_krw
FROM ({INCREMENTAL_ALERTS_UPSERT_SQL}) a JOIN ({CURRENT_KRW_SQL}) k USING (trx_id)
JOIN ({checks.DEDUPE_PAYMENTS_SQL}) c USING (trx_id)"""

REPORTED_SQL = """
SELECT lower(trim(trx_id)) AS id, arg_min(fraud_type, (reported_at, report_id)) FILTER (WHERE fraud_type IS NOT NULL) AS fraud_type
FROM fraud_reports GROUP BY 1"""

MERCHANTS_SQL = """
SELECT trx_id, merchant_id FROM payment_merchants
QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY _loaded_at DESC) = 1"""

CARD_TESTING_BURSTS_SQL = f"""
WITH paid AS (
  SELECT card_number, trx_at_utc AS moment, amount_krw, 0 AS refused FROM ({CURRENT_ALERTS_SQL})),
quotes AS (
  SELECT currency_code, rate_at_utc, exchange_rate FROM ({core.STAGE_RATES_SQL})
  WHERE exchange_rate > 0 AND rate_at_utc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY currency_code, rate_at_utc ORDER BY extracted_at DESC) = 1),
refused AS (
  SELECT d.card_number, d.attempted_at::TIMESTAMP AS moment,
         CASE WHEN d.currency = 'KRW' THEN d.amount ELSE d.amount * r.exchange_rate END AS amount_krw, 1 AS refused
  FROM (SELECT DISTINCT * FROM declined_payments) d
  ASOF LEFT JOIN quotes r ON d.currency = r.currency_code AND d.attempted_at::TIMESTAMP >= r.rate_at_utc),
small AS (
  SELECT * FROM (SELECT * FROM paid UNION ALL SELECT * FROM refused) WHERE amount_krw > 0 AND amount_krw <= 10000),
marked AS (
  SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY card_number ORDER BY moment) > INTERVAL 5 MINUTE, true) AS opens FROM small),
numbered AS (
  SELECT *, sum(opens::INTEGER) OVER (PARTITION BY card_number ORDER BY moment ROWS UNBOUNDED PRECEDING) AS burst FROM marked),
bursts AS (
  SELECT card_number, min(moment) AS first_at, max(moment) AS last_at, count(*) AS attempts, sum(refused)::BIGINT AS declined
  FROM numbered GROUP BY card_number, burst HAVING count(*) >= 5)
SELECT *, (SELECT max(amount_krw) FROM paid p WHERE p.card_number = b.card_number
           AND p.moment > b.last_at AND p.moment <= b.last_at + INTERVAL 24 HOUR) AS largest_after_krw
FROM bursts b"""

COMPROMISED_MERCHANTS_SQL = f"""
WITH paid AS (
  SELECT a.card_number, a.trx_at_utc, m.merchant_id, r.id IS NOT NULL AS reported
  FROM ({CURRENT_ALERTS_SQL}) a LEFT JOIN ({MERCHANTS_SQL}) m USING (trx_id) LEFT JOIN ({REPORTED_SQL}) r ON lower(a.trx_id) = r.id),
misused AS (SELECT card_number, min(trx_at_utc) AS since FROM paid WHERE reported GROUP BY 1)
SELECT merchant_id, count(DISTINCT card_number) AS cards,
       count(DISTINCT card_number) FILTER (WHERE trx_at_utc < since) AS misused_cards,
       count(DISTINCT card_number) FILTER (WHERE trx_at_utc < since) / count(DISTINCT card_number) AS misused_share,
       min(trx_at_utc) FILTER (WHERE trx_at_utc < since) AS first_exposed_at,
       max(trx_at_utc) FILTER (WHERE trx_at_utc < since) AS last_exposed_at
FROM paid LEFT JOIN misused USING (card_number) WHERE merchant_id IS NOT NULL
GROUP BY 1 HAVING misused_cards > 0"""

RULE_THRESHOLD_BACKTEST_SQL = f"""
SELECT max_kmh::DOUBLE AS max_kmh, limit_krw::DOUBLE AS limit_krw, count_if(alert)::BIGINT AS alerts,
       count_if(alert AND reported)::BIGINT AS tp, count_if(alert AND NOT reported)::BIGINT AS fp,
       count_if(reported AND NOT alert)::BIGINT AS fn,
       CASE WHEN count_if(alert) > 0 THEN count_if(alert AND reported) / count_if(alert) END AS precision,
       CASE WHEN count_if(reported) > 0 THEN count_if(alert AND reported) / count_if(reported) END AS recall
FROM (SELECT max_kmh, limit_krw, r.id IS NOT NULL AS reported,
             coalesce(speed_kmh > max_kmh, false) OR (is_out_of_home_country AND coalesce(amount_krw > limit_krw, false)) AS alert
      FROM ({CURRENT_ALERTS_SQL}) a LEFT JOIN ({REPORTED_SQL}) r ON lower(a.trx_id) = r.id,
           unnest([500, 750, 1000, 1500, 2000]) s(max_kmh), unnest([500000, 1300000, 2600000, 5000000]) l(limit_krw))
GROUP BY ALL"""

MERCHANT_RISK_REPORT_SQL = f"""
SELECT merchant_id, count(*) AS payments, count(DISTINCT user_id) AS users,
       count_if(is_fraud_suspected)::BIGINT AS suspected, count(r.id) AS reported,
       count_if(is_fraud_suspected) / count(*) AS suspected_share, count(r.id) / count(*) AS reported_share
FROM ({CURRENT_ALERTS_SQL}) a LEFT JOIN ({MERCHANTS_SQL}) m USING (trx_id) LEFT JOIN ({REPORTED_SQL}) r ON lower(a.trx_id) = r.id
GROUP BY 1"""

FRAUD_LOSS_REPORT_SQL = f"""
SELECT date_trunc('week', trx_at_utc)::DATE AS week_start, fraud_type, count(*) AS payments,
       coalesce(sum(amount_krw), 0) AS loss_krw, count_if(is_suspected_krw)::BIGINT AS flagged,
       coalesce(sum(amount_krw) FILTER (WHERE is_suspected_krw), 0) AS flagged_krw,
       count_if(amount_krw IS NULL)::BIGINT AS unconverted
FROM ({CURRENT_ALERTS_SQL}) a JOIN ({REPORTED_SQL}) r ON lower(a.trx_id) = r.id GROUP BY 1, 2"""

MERCHANT_COUNTRY_RISK_TREND_SQL = f"""
WITH weekly AS (
  SELECT upper(trim(merchant_country)) AS merchant_country, date_trunc('week', trx_at_utc)::DATE AS week_start, count(*) AS payments,
         count_if(is_fraud_suspected)::BIGINT AS suspected, count_if(is_fraud_suspected) / count(*) AS suspected_rate
  FROM ({CURRENT_ALERTS_SQL}) GROUP BY 1, 2)
SELECT w.*, p.suspected_rate AS previous_rate, w.suspected_rate - p.suspected_rate AS rate_change
FROM weekly w LEFT JOIN weekly p
  ON w.merchant_country IS NOT DISTINCT FROM p.merchant_country AND p.week_start = w.week_start - 7"""

SHARED_IP_ADDRESSES_SQL = f"""
SELECT lower(trim(ip_address)) AS ip_address, trx_at_utc::DATE AS trx_date, count(DISTINCT user_id) AS users, count(*) AS payments,
       coalesce(list_sort(list(DISTINCT user_home_country) FILTER (WHERE user_home_country IS NOT NULL)), []) AS home_countries,
       count_if(is_fraud_suspected)::BIGINT AS suspected, count_if(is_impossible_travel)::BIGINT AS impossible_travel
FROM ({CURRENT_ALERTS_SQL}) WHERE trim(ip_address) <> ''
GROUP BY 1, 2 HAVING count(DISTINCT user_id) >= 2"""
