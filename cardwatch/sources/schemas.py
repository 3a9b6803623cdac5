"""Declared schemas of the raw tables; raw data is never read with inferred types."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


CARD_PAYMENTS = _schema(
    ("trx_id", StringType()),
    ("user_id", StringType()),
    ("card_number", StringType()),
    ("card_expire_dt", StringType()),
    ("trx_at", StringType()),
    ("amount", DoubleType()),
    ("currency", StringType()),
    ("merchant_country", StringType()),
    ("merchant_lat", DoubleType()),
    ("merchant_lon", DoubleType()),
    ("ip_address", StringType()),
    ("user_agent", StringType()),
    ("_loaded_at", TimestampType()),
)

CARD_HOLDERS = _schema(
    ("user_id", StringType()),
    ("user_name", StringType()),
    ("email", StringType()),
    ("base_country", StringType()),
    ("created_at", StringType()),
    ("is_active", BooleanType()),
    ("user_grade", StringType()),
    ("_loaded_at", TimestampType()),
)

FX_QUOTES = _schema(
    ("currency_code", StringType()),
    ("exchange_rate", DoubleType()),
    ("base_date", StringType()),
    ("extracted_at", TimestampType()),
)

FRAUD_REPORTS = _schema(
    ("report_id", LongType()),
    ("trx_id", StringType()),
    ("reported_at", TimestampType()),
    ("channel", StringType()),
    ("fraud_type", StringType()),
    ("note", StringType()),
)

PAYMENT_MERCHANTS = _schema(
    ("trx_id", StringType()),
    ("merchant_id", LongType()),
    ("_loaded_at", TimestampType()),
)

DECLINED_PAYMENTS = _schema(
    ("attempt_id", LongType()),
    ("card_number", StringType()),
    ("merchant_id", LongType()),
    ("attempted_at", TimestampType()),
    ("amount", DoubleType()),
    ("currency", StringType()),
    ("decline_reason", StringType()),
)

# The written alert fact.
ALERT_FACT = _schema(
    ("trx_id", StringType()),
    ("user_id", StringType()),
    ("user_home_country", StringType()),
    ("merchant_country", StringType()),
    ("trx_at_utc", TimestampType()),
    ("amount", DoubleType()),
    ("currency", StringType()),
    ("time_diff_minutes", LongType()),
    ("distance_km", DoubleType()),
    ("speed_kmh", DoubleType()),
    ("is_impossible_travel", BooleanType()),
    ("is_out_of_home_country", BooleanType()),
    ("is_fraud_suspected", BooleanType()),
)

RAW = {
    "card_payments": CARD_PAYMENTS,
    "card_holders": CARD_HOLDERS,
    "fx_quotes": FX_QUOTES,
    "fraud_reports": FRAUD_REPORTS,
    "payment_merchants": PAYMENT_MERCHANTS,
    "declined_payments": DECLINED_PAYMENTS,
}
