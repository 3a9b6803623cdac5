"""Jobs for reports, sequence features, holders, sketches, rings and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import rules
from cardwatch.operators import (
    approx,
    graph,
    holders,
    labels,
    loads,
    marts,
    movement,
    reports,
    scoring,
    sequences,
)
from cardwatch.plans import core
from cardwatch.session import use_utc
from cardwatch.sources import tables

# Payments before this time train the fraud score; later ones are scored.
SCORE_CUTOFF = dt.datetime(2026, 11, 24)


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return tables.read_raw(spark, tables_dir, name)


def alerts_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.alerts_daily_summary(core.alert_fact(spark, tables_dir))


def alerts_by_merchant_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.alerts_by_merchant_country(core.alert_fact(spark, tables_dir))


def alert_rate_by_user_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim = core.user_dimension(spark, tables_dir)
    return reports.alert_rate_by_user_grade(marts.fraud_alerts(core.staged_payments(spark, tables_dir), dim), dim)


def top_suspected_users(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return reports.top_suspected_users(core.alert_fact(spark, tables_dir), k)


def user_daily_spend_krw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_daily_spend(core.converted_krw(spark, tables_dir))


def krw_volume_by_currency_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.volume_by_currency_day(core.converted_krw(spark, tables_dir))


def shared_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.shared_cards(_raw(spark, tables_dir, "card_payments"))


def new_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    flagged = sequences.with_new_device(core.staged_payments(spark, tables_dir))
    return flagged.select("trx_id", "user_id", "trx_at_utc", "user_agent", "is_new_device")


def payment_velocity_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = sequences.velocity(core.staged_payments(spark, tables_dir), 3600)
    return v.select("trx_id", "user_id", "trx_at_utc", "payments_1h", "amount_1h")


def payment_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = sequences.sessions(core.staged_payments(spark, tables_dir), 1800)
    return s.select("user_id", "session_start", "session_end", "payments", "countries", "devices")


def country_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.country_transitions(core.country_hops(spark, tables_dir))


def travel_alert_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both payments of every impossible-travel alert, for investigators."""
    moves = movement.with_movement(movement.with_previous(core.staged_payments(spark, tables_dir)))
    return moves.where(rules.impossible_travel("speed_kmh")).select(
        "trx_id", "prev_trx_id", "user_id", "prev_trx_at", "trx_at_utc", "prev_country", "merchant_country",
        "distance_km", "speed_kmh",
    )


def user_risk_profile(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One profile per user from the alert fact, the staged rows and the dimension."""
    dim = core.user_dimension(spark, tables_dir, as_of)
    staged = core.staged_payments(spark, tables_dir)
    moves = marts.flag(marts.with_home_country(
        movement.with_movement(movement.with_previous(staged)), dim))
    per_user = (
        moves.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if("is_fraud_suspected").alias("suspected"),
            F.count_if("is_impossible_travel").alias("impossible_travel"),
            F.count_distinct("merchant_country").alias("countries"),
            F.count_distinct("user_agent").alias("devices"),
            F.min("trx_at_utc").alias("first_at"),
            F.max("trx_at_utc").alias("last_at"),
        )
    )
    facts = dim.select(
        "user_id", F.col("base_country").alias("user_home_country"), "user_grade", "days_since_creation"
    )
    return per_user.join(facts, "user_id", "left")


def fraud_alerts_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holders.point_in_time_flags(core.alert_fact(spark, tables_dir), _raw(spark, tables_dir, "card_holders"))


def approx_distinct_devices_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_devices_per_user(_raw(spark, tables_dir, "card_payments"))


def approx_amount_quantiles_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.amount_quantiles_by_currency(_raw(spark, tables_dir, "card_payments"))


def approx_distinct_users_per_country_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_users_per_country_day(core.staged_payments(spark, tables_dir))


def shared_card_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cardwatch.session import shared_dir

    shared_dir(spark)
    return graph.card_rings(_raw(spark, tables_dir, "card_payments"))


def fraud_report_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.report_labels(_raw(spark, tables_dir, "fraud_reports"), _raw(spark, tables_dir, "card_payments"))


def deduped_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert fact over one record per payment id, latest load winning."""
    from cardwatch.operators import staging

    latest = loads.latest_per_id(_raw(spark, tables_dir, "card_payments"))
    return marts.fraud_alerts(staging.stage_transactions(latest), core.user_dimension(spark, tables_dir))


def rule_recall_against_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = labels.with_label(deduped_alerts(spark, tables_dir), fraud_report_labels(spark, tables_dir))
    return labels.rule_recall(labelled)


def time_to_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cardwatch.operators import staging

    latest = staging.stage_transactions(loads.latest_per_id(_raw(spark, tables_dir, "card_payments")))
    return labels.time_to_report(_raw(spark, tables_dir, "fraud_reports"), latest)


def payment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deduplicated payment: movement, flags, device, velocity, KRW amount, age, label."""
    from cardwatch.operators import fx, staging

    raw = _raw(spark, tables_dir, "card_payments")
    staged = staging.stage_transactions(loads.latest_per_id(raw))
    converted = fx.convert_as_of(staged, core.staged_rates(spark, tables_dir), base_currency=fx.BASE_CURRENCY)
    # One row for each payment goes through all steps; nothing is joined back to it.
    moves = sequences.velocity(movement.with_movement(sequences.with_new_device(converted)), 3600).withColumns({
        "is_country_hop": rules.country_hop("prev_country", "merchant_country", "time_diff_minutes"),
        "is_foreign": F.coalesce(F.col("merchant_country") != F.lit("KR"), F.lit(False)),
        "hour_of_day": F.hour("trx_at_utc"),
    })
    kept = ("time_diff_minutes", "distance_km", "speed_kmh", "amount", "amount_krw", "is_country_hop", "is_foreign", "hour_of_day",
            "is_new_device", "payments_1h")
    flagged = holders.point_in_time_flags(
        marts.flag(marts.with_home_country(moves, core.user_dimension(spark, tables_dir))),
        _raw(spark, tables_dir, "card_holders"), keep=kept,
    )
    label_ids = fraud_report_labels(spark, tables_dir).select(F.col("trx_id").alias("_lid"))
    return (
        flagged.join(label_ids, F.lower(F.col("trx_id")) == F.col("_lid"), "left")
        .withColumn("label", F.when(F.col("_lid").isNotNull(), 1.0).otherwise(0.0))
        .drop("_lid")
    )


def fraud_report_classifier(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = SCORE_CUTOFF) -> DataFrame:
    return scoring.train_and_score(payment_features(spark, tables_dir), cutoff)


# Reference SQL (DuckDB) for the reports above; tests compare each job with it.

ALERTS_DAILY_SUMMARY_SQL = f"""
SELECT CAST(trx_at_utc AS DATE) AS trx_date, count(*) AS payments,
       count_if(is_impossible_travel) AS impossible_travel, count_if(is_out_of_home_country) AS out_of_home,
       count_if(is_fraud_suspected) AS suspected, count_if(is_fraud_suspected) / count(*) AS suspected_share
FROM ({core.FRAUD_ALERTS_SQL}) GROUP BY 1"""

ALERTS_BY_MERCHANT_COUNTRY_SQL = f"""
SELECT merchant_country, count(*) AS payments, count_if(is_fraud_suspected) AS suspected,
       count_if(is_fraud_suspected) / count(*) AS suspected_share, count(DISTINCT user_id) AS users
FROM ({core.FRAUD_ALERTS_SQL}) GROUP BY 1"""

ALERT_RATE_BY_USER_GRADE_SQL = f"""
SELECT d.user_grade, count(*) AS payments, count_if(a.is_fraud_suspected) AS suspected,
       count_if(a.is_fraud_suspected) / count(*) AS suspected_rate, count(DISTINCT a.user_id) AS users
FROM ({core.FRAUD_ALERTS_SQL}) a LEFT JOIN ({core.USER_DIMENSION_SQL}) d ON a.user_id = d.user_id
GROUP BY 1"""

TOP_SUSPECTED_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY suspected DESC, user_id) AS INTEGER) AS user_rank, *
FROM (SELECT user_id, count_if(is_fraud_suspected) AS suspected, count(*) AS payments,
             max(trx_at_utc) FILTER (WHERE is_fraud_suspected) AS last_suspected_at
      FROM ({core.FRAUD_ALERTS_SQL}) WHERE user_id IS NOT NULL GROUP BY 1 HAVING count_if(is_fraud_suspected) >= 1)
ORDER BY suspected DESC, user_id LIMIT 100"""

SHARED_CARDS_SQL = f"""
SELECT card_number, count(DISTINCT user_id) AS users, count(*) AS payments, min(t) AS first_at,
       max(t) AS last_at, count(DISTINCT merchant_country) AS countries
FROM (SELECT *, {core.PARSE_TRX_AT_SQL} AS t FROM card_payments) WHERE card_number IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT user_id) >= 2"""

NEW_DEVICE_SQL = f"""
SELECT trx_id, user_id, trx_at_utc, user_agent,
       coalesce(user_agent IS NOT NULL AND pos > 1
                AND pos = min(pos) OVER (PARTITION BY user_id, user_agent), false) AS is_new_device
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {core.PAYMENT_ORDER_SQL}) AS pos
      FROM ({core.STAGE_TRANSACTIONS_SQL}))"""

PAYMENT_VELOCITY_1H_SQL = f"""
SELECT trx_id, user_id, trx_at_utc,
       count(*) OVER w AS payments_1h, sum(amount) OVER w AS amount_1h
FROM ({core.STAGE_TRANSACTIONS_SQL})
WINDOW w AS (PARTITION BY user_id ORDER BY epoch(trx_at_utc) RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW)"""

PAYMENT_SESSIONS_SQL = f"""
WITH p AS (SELECT *, lag(trx_at_utc) OVER (PARTITION BY user_id ORDER BY {core.PAYMENT_ORDER_SQL}) AS prev_at
           FROM ({core.STAGE_TRANSACTIONS_SQL}) WHERE user_id IS NOT NULL),
s AS (SELECT *, max(CASE WHEN prev_at IS NULL OR epoch(trx_at_utc) - epoch(prev_at) > 1800 THEN trx_at_utc END)
                  OVER (PARTITION BY user_id ORDER BY {core.PAYMENT_ORDER_SQL}
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start FROM p)
SELECT user_id, session_start, max(trx_at_utc) AS session_end, count(*) AS payments,
       count(DISTINCT merchant_country) AS countries, count(DISTINCT user_agent) AS devices
FROM s GROUP BY 1, 2"""

COUNTRY_TRANSITIONS_SQL = f"""
SELECT prev_country, merchant_country, count(*) AS transitions, count(DISTINCT user_id) AS users,
       CAST(median(time_diff_minutes) AS DOUBLE) AS median_minutes
FROM ({core.PAYMENT_MOVEMENT_SQL})
WHERE prev_country IS NOT NULL AND merchant_country IS NOT NULL AND prev_country <> merchant_country
GROUP BY 1, 2"""

TRAVEL_ALERT_PAIRS_SQL = f"""
SELECT trx_id, prev_trx_id, user_id, prev_trx_at, trx_at_utc, prev_country, merchant_country,
       distance_km, speed_kmh
FROM ({core.PAYMENT_MOVEMENT_SQL}) WHERE speed_kmh > 1000 AND NOT isnan(speed_kmh)"""

FRAUD_REPORT_LABELS_SQL = """
WITH r AS (SELECT DISTINCT report_id, lower(trim(trx_id)) AS trx_id, reported_at, channel, fraud_type, note
           FROM fraud_reports)
SELECT trx_id, min(reported_at) AS first_reported_at, count(DISTINCT report_id) AS reports,
       count(DISTINCT channel) AS channels,
       arg_min(fraud_type, struct_pack(reported_at, report_id)) FILTER (WHERE fraud_type IS NOT NULL) AS fraud_type,
       trx_id IN (SELECT trx_id FROM card_payments WHERE trx_id IS NOT NULL) AS known_payment
FROM r GROUP BY trx_id"""
