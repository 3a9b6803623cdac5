"""Jobs for staging, movement, conversion and the two marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.geo import distance_sql_body
from cardwatch.functions.rules import country_hop as hop_flag
from cardwatch.functions.rules import impossible_travel
from cardwatch.operators import fx, marts, movement, staging
from cardwatch.session import use_utc
from cardwatch.sources import tables


def staged_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return staging.stage_transactions(tables.read_transactions(spark, tables_dir))


def staged_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return staging.stage_users(tables.read_users(spark, tables_dir))


def staged_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return staging.stage_rates(tables.read_rates(spark, tables_dir))


def masked_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.mask_users(staged_users(spark, tables_dir))


def previous_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    prev = movement.with_previous(staged_payments(spark, tables_dir))
    return prev.select(
        "trx_id", "user_id", "trx_at_utc", "merchant_country", "merchant_lat", "merchant_lon",
        "prev_trx_at", "prev_country", "prev_lat", "prev_lon",
    )


def payment_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    moves = movement.with_movement(movement.with_previous(staged_payments(spark, tables_dir)))
    return moves.select(
        "trx_id", "user_id", "trx_at_utc", "prev_trx_at", "time_diff_minutes", "distance_km", "speed_kmh"
    )


def payment_movement_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    moves = movement.with_movement(
        movement.with_previous(staged_payments(spark, tables_dir)), resolution="second"
    )
    return moves.select(
        "trx_id", "user_id", "trx_at_utc", "time_diff_seconds", "distance_km", "speed_kmh",
        impossible_travel("speed_kmh").alias("is_impossible_travel"),
    )


def country_hops(spark: SparkSession, tables_dir: str, within_minutes: int = 60) -> DataFrame:
    moves = movement.with_movement(movement.with_previous(staged_payments(spark, tables_dir)))
    return moves.select(
        "trx_id", "user_id", "trx_at_utc", "prev_country", "merchant_country", "time_diff_minutes",
        hop_flag("prev_country", "merchant_country", "time_diff_minutes", within_minutes).alias(
            "is_country_hop"
        ),
    )


def user_dimension(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return marts.user_dimension(staged_users(spark, tables_dir), as_of)


def fraud_alerts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The alert fact as served: newest payment first."""
    dim = user_dimension(spark, tables_dir, as_of)
    return marts.newest_first(marts.fraud_alerts(staged_payments(spark, tables_dir), dim))


def alert_fact(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The alert fact without the serving order, as other jobs consume it."""
    dim = user_dimension(spark, tables_dir, as_of)
    return marts.fraud_alerts(staged_payments(spark, tables_dir), dim)


def suspected_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.newest_first(marts.suspected_only(alert_fact(spark, tables_dir)))


def trx_converted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.convert_same_day(staged_payments(spark, tables_dir), staged_rates(spark, tables_dir))


def convert_same_day_one_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fx.convert_same_day(
        staged_payments(spark, tables_dir), staged_rates(spark, tables_dir), one_per_day=True
    )
    return out.select("trx_id", "user_id", "trx_at_utc", "amount", "currency", "exchange_rate", "amount_krw")


def convert_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fx.convert_as_of(staged_payments(spark, tables_dir), staged_rates(spark, tables_dir))
    return out.select(
        "trx_id", "user_id", "trx_at_utc", "amount", "currency", "rate_at_utc", "exchange_rate", "amount_krw"
    )


def converted_krw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged payments converted as of their time, KRW at rate 1."""
    return fx.convert_as_of(
        staged_payments(spark, tables_dir), staged_rates(spark, tables_dir), base_currency=fx.BASE_CURRENCY
    )


def fraud_alerts_normalized(spark: SparkSession, tables_dir: str, limit_krw: float = 1_300_000.0) -> DataFrame:
    dim = user_dimension(spark, tables_dir)
    return marts.fraud_alerts_normalized(converted_krw(spark, tables_dir), dim, limit_krw)


def new_account_share(spark: SparkSession, tables_dir: str, as_of=None, days: int = 3) -> DataFrame:
    dim = user_dimension(spark, tables_dir, as_of)
    alerts = marts.fraud_alerts(staged_payments(spark, tables_dir), dim)
    return marts.new_account_share(alerts, dim, days)


def fx_quote_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.fx_quote_latest(staged_rates(spark, tables_dir))


def fx_daily_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.fx_daily_rates(fx_quote_latest(spark, tables_dir))


def rate_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.rate_coverage(staged_payments(spark, tables_dir), staged_rates(spark, tables_dir))


# Name of the SQL distance function that analysts call from plain SQL.
DISTANCE_FUNCTION = "payment_distance_km"


def register_sql_functions(spark: SparkSession, name: str = DISTANCE_FUNCTION) -> None:
    """Register the payment distance as a SQL function of (lat1, lon1, lat2, lon2).

    A SQL function, not a Python one: its body is inlined into each plan and
    runs in generated code like any built-in expression.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}"
        "(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE) RETURNS DOUBLE "
        f"RETURN {distance_sql_body()}"
    )


def register_views(spark: SparkSession, tables_dir: str) -> None:
    """Expose the staged tables and the previous-payment relation as views for SQL users."""
    staged_payments(spark, tables_dir).createOrReplaceTempView("stg_card_transactions")
    staged_users(spark, tables_dir).createOrReplaceTempView("stg_users")
    staged_rates(spark, tables_dir).createOrReplaceTempView("stg_exchange_rate")
    movement.with_previous(staged_payments(spark, tables_dir)).createOrReplaceTempView("int_trx_with_previous")


def distance_sql_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance to the previous payment, computed in plain SQL with the registered function."""
    register_views(spark, tables_dir)
    register_sql_functions(spark)
    return spark.sql(
        f"SELECT trx_id, {DISTANCE_FUNCTION}(prev_lat, prev_lon, merchant_lat, merchant_lon) AS distance_km "
        "FROM int_trx_with_previous WHERE prev_trx_at IS NOT NULL"
    )


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views named
# card_payments, card_holders and fx_quotes.  Tests compare each job with it.

# Payment time text to a UTC timestamp: plain text as UTC, ISO text with an
# offset shifted to UTC, anything else NULL.
PARSE_TRX_AT_SQL = r"""
CASE
  WHEN regexp_full_match(trx_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    THEN try_strptime(trx_at, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(trx_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
    THEN try_strptime(substr(trx_at, 1, 19), '%Y-%m-%dT%H:%M:%S')
         - to_minutes((CASE WHEN substr(trx_at, 20, 1) = '-' THEN -1 ELSE 1 END)
                      * (CAST(substr(trx_at, 21, 2) AS INTEGER) * 60 + CAST(substr(trx_at, 24, 2) AS INTEGER)))
END"""

STAGE_TRANSACTIONS_SQL = f"""
SELECT trx_id, user_id, card_number, trx_at_utc, amount, currency, merchant_country,
       merchant_lat, merchant_lon, ip_address, user_agent
FROM (SELECT *, {PARSE_TRX_AT_SQL} AS trx_at_utc FROM card_payments)
WHERE trx_at_utc IS NOT NULL"""

STAGE_USERS_SQL = f"""
SELECT user_id, user_name, email, base_country,
       {PARSE_TRX_AT_SQL.replace('trx_at', 'created_at')} AS created_at_utc,
       is_active, user_grade, _loaded_at AS extracted_at
FROM card_holders"""

STAGE_RATES_SQL = r"""
SELECT currency_code, exchange_rate,
       CASE
         WHEN regexp_full_match(base_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(base_date, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(base_date, '\d{4}-\d{2}-\d{2}')
           THEN try_strptime(base_date, '%Y-%m-%d')
       END AS rate_at_utc,
       extracted_at
FROM fx_quotes"""

USER_DIMENSION_SQL = f"""
SELECT user_id, user_grade, base_country, created_at_utc AS account_created_at, is_active,
       date_diff('day', CAST(created_at_utc AS DATE), current_date) AS days_since_creation
FROM ({STAGE_USERS_SQL})
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY extracted_at DESC) = 1"""

# Order of one user's payments: time, id, then the remaining columns as tie breakers.
PAYMENT_ORDER_SQL = """trx_at_utc, trx_id NULLS FIRST, merchant_country NULLS FIRST,
  merchant_lat NULLS FIRST, merchant_lon NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST,
  card_number NULLS FIRST, ip_address NULLS FIRST, user_agent NULLS FIRST"""

PREVIOUS_ROWS_SQL = f"""
SELECT trx_id, user_id, trx_at_utc, merchant_country, merchant_lat, merchant_lon,
       lag(trx_at_utc) OVER w AS prev_trx_at, lag(merchant_country) OVER w AS prev_country,
       lag(merchant_lat) OVER w AS prev_lat, lag(merchant_lon) OVER w AS prev_lon,
       lag(trx_id) OVER w AS prev_trx_id,
       amount, currency, user_agent
FROM ({STAGE_TRANSACTIONS_SQL})
WINDOW w AS (PARTITION BY user_id ORDER BY {PAYMENT_ORDER_SQL})"""

# Great-circle km between (lat1, lon1) and (lat2, lon2); NULL for a missing or invalid point.
DISTANCE_SQL = """
CASE WHEN lat1 IS NOT NULL AND lon1 IS NOT NULL AND lat2 IS NOT NULL AND lon2 IS NOT NULL
      AND NOT isnan(lat1) AND NOT isnan(lon1) AND NOT isnan(lat2) AND NOT isnan(lon2)
      AND abs(lat1) <= 90 AND abs(lat2) <= 90
  THEN 2 * 6371.0088 * asin(sqrt(least(
         pow(sin(radians(lat2 - lat1) / 2), 2)
         + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2), 1.0)))
END"""

_MOVE_DISTANCE = (DISTANCE_SQL.replace("lat1", "prev_lat").replace("lon1", "prev_lon")
                  .replace("lat2", "merchant_lat").replace("lon2", "merchant_lon"))

PAYMENT_MOVEMENT_SQL = f"""
SELECT *, CASE WHEN time_diff_minutes > 0
               THEN distance_km / (CAST(time_diff_minutes AS DOUBLE) / 60.0::DOUBLE) END AS speed_kmh
FROM (SELECT *, date_sub('minute', prev_trx_at, trx_at_utc) AS time_diff_minutes,
             {_MOVE_DISTANCE} AS distance_km
      FROM ({PREVIOUS_ROWS_SQL}))"""

PREVIOUS_PAYMENT_SQL = f"""
SELECT trx_id, user_id, trx_at_utc, merchant_country, merchant_lat, merchant_lon,
       prev_trx_at, prev_country, prev_lat, prev_lon
FROM ({PREVIOUS_ROWS_SQL})"""

PAYMENT_MOVEMENT_OUTPUT_SQL = f"""
SELECT trx_id, user_id, trx_at_utc, prev_trx_at, time_diff_minutes, distance_km, speed_kmh
FROM ({PAYMENT_MOVEMENT_SQL})"""

FRAUD_ALERTS_SQL = f"""
SELECT trx_id, user_id, user_home_country, merchant_country, trx_at_utc, amount, currency,
       time_diff_minutes, distance_km, speed_kmh, is_impossible_travel, is_out_of_home_country,
       coalesce(is_impossible_travel OR (is_out_of_home_country AND amount > 1000 AND NOT isnan(amount)), false)
         AS is_fraud_suspected
FROM (
  SELECT m.*, d.base_country AS user_home_country,
         coalesce(m.speed_kmh > 1000 AND NOT isnan(m.speed_kmh), false) AS is_impossible_travel,
         coalesce(m.merchant_country <> d.base_country, false) AS is_out_of_home_country
  FROM ({PAYMENT_MOVEMENT_SQL}) m LEFT JOIN ({USER_DIMENSION_SQL}) d ON m.user_id = d.user_id)
ORDER BY trx_at_utc DESC, trx_id NULLS FIRST"""

SUSPECTED_ONLY_SQL = f"""
SELECT * FROM ({FRAUD_ALERTS_SQL}) WHERE is_fraud_suspected
ORDER BY trx_at_utc DESC, trx_id NULLS FIRST"""

COUNTRY_HOP_SQL = f"""
SELECT trx_id, user_id, trx_at_utc, prev_country, merchant_country, time_diff_minutes,
       coalesce(prev_country <> merchant_country AND time_diff_minutes < 60, false) AS is_country_hop
FROM ({PAYMENT_MOVEMENT_SQL})"""

TRX_CONVERTED_SQL = f"""
SELECT t.*, r.exchange_rate, t.amount * r.exchange_rate AS amount_krw
FROM ({STAGE_TRANSACTIONS_SQL}) t
LEFT JOIN ({STAGE_RATES_SQL}) r
  ON t.currency = r.currency_code AND CAST(t.trx_at_utc AS DATE) = CAST(r.rate_at_utc AS DATE)"""

CONVERT_SAME_DAY_ONE_PER_DAY_SQL = f"""
SELECT t.trx_id, t.user_id, t.trx_at_utc, t.amount, t.currency, r.exchange_rate,
       t.amount * r.exchange_rate AS amount_krw
FROM ({STAGE_TRANSACTIONS_SQL}) t
LEFT JOIN (SELECT currency_code, CAST(rate_at_utc AS DATE) AS rate_date, exchange_rate
           FROM ({STAGE_RATES_SQL}) WHERE rate_at_utc IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY currency_code, CAST(rate_at_utc AS DATE)
                                      ORDER BY rate_at_utc DESC, extracted_at DESC) = 1) r
  ON t.currency = r.currency_code AND CAST(t.trx_at_utc AS DATE) = r.rate_date"""

CONVERT_AS_OF_SQL = f"""
SELECT t.trx_id, t.user_id, t.trx_at_utc, t.amount, t.currency, r.rate_at_utc, r.exchange_rate,
       t.amount * r.exchange_rate AS amount_krw
FROM ({STAGE_TRANSACTIONS_SQL}) t
ASOF LEFT JOIN (SELECT currency_code, rate_at_utc, exchange_rate FROM ({STAGE_RATES_SQL})
                WHERE exchange_rate > 0 AND rate_at_utc IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY currency_code, rate_at_utc
                                           ORDER BY extracted_at DESC) = 1) r
  ON t.currency = r.currency_code AND t.trx_at_utc >= r.rate_at_utc"""

FX_QUOTE_LATEST_SQL = f"""
SELECT currency_code, rate_at_utc, exchange_rate, extracted_at
FROM (SELECT upper(trim(currency_code)) AS currency_code, rate_at_utc, exchange_rate, extracted_at
      FROM ({STAGE_RATES_SQL}) WHERE exchange_rate > 0)
QUALIFY row_number() OVER (PARTITION BY currency_code, rate_at_utc ORDER BY extracted_at DESC) = 1"""

RATE_COVERAGE_REPORT_SQL = f"""
SELECT t.currency, CAST(t.trx_at_utc AS DATE) AS trx_date, count(*) AS payments,
       CAST(count_if(q.code IS NOT NULL) AS BIGINT) AS with_rate,
       CAST(count(*) - count_if(q.code IS NOT NULL) AS BIGINT) AS without_rate
FROM ({STAGE_TRANSACTIONS_SQL}) t
LEFT JOIN (SELECT DISTINCT currency_code AS code, CAST(rate_at_utc AS DATE) AS day
           FROM ({STAGE_RATES_SQL})) q
  ON t.currency = q.code AND CAST(t.trx_at_utc AS DATE) = q.day
WHERE t.currency IS DISTINCT FROM 'KRW'
GROUP BY ALL"""
