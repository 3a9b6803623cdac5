"""Jobs for data checks, validated loads and source audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.times import parse_utc
from cardwatch.operators import fx, holders, loads, quality, reports
from cardwatch.plans import core
from cardwatch.session import scratch_path, use_utc
from cardwatch.sources import tables

REQUIRED_PAYMENT_COLUMNS = [
    "trx_id", "user_id", "trx_at", "amount", "currency", "merchant_country", "merchant_lat", "merchant_lon",
]
FACT_NOT_NULL = ["trx_id", "user_id", "amount", "is_impossible_travel"]


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return tables.read_raw(spark, tables_dir, name)


def raw_duplicate_trx_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_keys(_raw(spark, tables_dir, "card_payments"), "trx_id")


def raw_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_counts(_raw(spark, tables_dir, "card_payments"), REQUIRED_PAYMENT_COLUMNS)


def mart_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.declared_tests(core.alert_fact(spark, tables_dir), ["trx_id"], FACT_NOT_NULL)


def source_freshness(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    raw = _raw(spark, tables_dir, "card_payments")
    return quality.freshness(raw, parse_utc("trx_at"), as_of)


def load_freshness(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    raw = _raw(spark, tables_dir, "card_payments")
    return quality.freshness(raw, "_loaded_at", as_of, newest_name="newest_loaded_at")


def payment_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payment_validation(_raw(spark, tables_dir, "card_payments"))


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_arrivals(_raw(spark, tables_dir, "card_payments"))


def orphan_payments_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.orphan_payments(_raw(spark, tables_dir, "card_payments"), _raw(spark, tables_dir, "card_holders"))


def holder_snapshot_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.holder_snapshot_checks(_raw(spark, tables_dir, "card_holders"))


def payment_amount_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.amount_corrections(_raw(spark, tables_dir, "card_payments"))


def fx_quote_validation(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Bad quotes with their reason, written to a quarantine table and read back."""
    bad = fx.fx_quote_problems(_raw(spark, tables_dir, "fx_quotes"))
    path = quarantine_path or scratch_path(spark, "quarantine/fx_quotes")
    tables.write_table(bad, path)
    return spark.read.parquet(path)


def payment_log_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Typed valid payments written as a table; failing rows written to a quarantine."""
    valid, bad = holders.validate_payments(_raw(spark, tables_dir, "card_payments"))
    root = target or scratch_path(spark, "loads/card_payments")
    tables.write_table(bad, f"{root}/quarantine")
    tables.write_table(valid, f"{root}/valid")
    return spark.read.parquet(f"{root}/valid")


def card_holder_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Normalized valid holder snapshots; unusable rows written to a quarantine."""
    valid, bad = holders.validate_holders(_raw(spark, tables_dir, "card_holders"))
    root = target or scratch_path(spark, "loads/card_holders")
    tables.write_table(bad, f"{root}/quarantine")
    tables.write_table(valid, f"{root}/valid")
    return spark.read.parquet(f"{root}/valid")


def dedupe_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.latest_per_id(_raw(spark, tables_dir, "card_payments"))


def current_card_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holders.current_holders(_raw(spark, tables_dir, "card_holders"))


def card_holder_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holders.holder_history(_raw(spark, tables_dir, "card_holders"))


def mart_row_reconciliation(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Row counts from raw tables through staging to the marts, each table counted in one pass."""
    rows = F.count(F.lit(1))
    counted = [
        # Rows whose time does not parse are those that staging leaves out.
        (_raw(spark, tables_dir, "card_payments"), {"raw_payments": rows, "dropped_bad_time": F.count_if(parse_utc("trx_at").isNull())}),
        (core.staged_payments(spark, tables_dir), {"staged_payments": rows}),
        (core.alert_fact(spark, tables_dir, as_of), {"alert_fact": rows}),
        (core.trx_converted(spark, tables_dir), {"converted_payments": rows, "unconverted_payments": F.count_if(F.col("amount_krw").isNull())}),
        (_raw(spark, tables_dir, "card_holders"), {"raw_holders": rows}),
        (core.user_dimension(spark, tables_dir, as_of), {"user_dimension": rows}),
        (_raw(spark, tables_dir, "fx_quotes"), {"raw_quotes": rows}),
        (core.staged_rates(spark, tables_dir), {"staged_quotes": rows}),
    ]
    parts = [
        df.agg(*[count.alias(stage) for stage, count in counts.items()])
        .unpivot([], list(counts), "stage", "rows")
        for df, counts in counted
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) for the checks above; tests compare each job with it.

RAW_DUPLICATE_TRX_IDS_SQL = """
SELECT trx_id, count(*) AS occurrences FROM card_payments
WHERE trx_id IS NOT NULL GROUP BY trx_id HAVING count(*) > 1"""

RAW_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_count, "
    f"count(*) AS total_rows, CASE WHEN count_if({c} IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status "
    "FROM card_payments"
    for c in REQUIRED_PAYMENT_COLUMNS
)

MART_DATA_TESTS_SQL = f"""
WITH fact AS ({core.FRAUD_ALERTS_SQL})
SELECT test_name, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
  SELECT 'unique' AS test_name, 'trx_id' AS column_name,
         (SELECT count(*) FROM (SELECT trx_id FROM fact WHERE trx_id IS NOT NULL
                                GROUP BY trx_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null', 'trx_id', (SELECT count_if(trx_id IS NULL) FROM fact)
  UNION ALL SELECT 'not_null', 'user_id', (SELECT count_if(user_id IS NULL) FROM fact)
  UNION ALL SELECT 'not_null', 'amount', (SELECT count_if(amount IS NULL) FROM fact)
  UNION ALL SELECT 'not_null', 'is_impossible_travel', (SELECT count_if(is_impossible_travel IS NULL) FROM fact))"""

LATE_ARRIVALS_REPORT_SQL = f"""
SELECT CAST(_loaded_at AS DATE) AS load_date, count(*) AS loaded_rows,
       count_if(epoch(_loaded_at) - epoch(t) > 86400) AS late_rows,
       max(epoch(_loaded_at) - epoch(t)) / 3600.0 AS max_delay_hours,
       count_if(t > _loaded_at) AS future_rows
FROM (SELECT _loaded_at, {core.PARSE_TRX_AT_SQL} AS t FROM card_payments)
WHERE t IS NOT NULL GROUP BY 1"""

ORPHAN_PAYMENTS_CHECK_SQL = f"""
SELECT user_id, count(*) AS payments, min(t) AS first_at, max(t) AS last_at
FROM (SELECT user_id, {core.PARSE_TRX_AT_SQL} AS t FROM card_payments) p
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM card_holders h WHERE h.user_id = p.user_id)
GROUP BY user_id"""

HOLDER_SNAPSHOT_CHECK_SQL = f"""
SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
  SELECT 'conflicting_snapshot' AS check_name,
         (SELECT count(*) FROM (SELECT user_id, _loaded_at FROM (SELECT DISTINCT * FROM card_holders)
                                GROUP BY ALL HAVING count(*) >= 2)) AS failures
  UNION ALL SELECT 'exact_repeat', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_holders))
                                    FROM card_holders)
  UNION ALL SELECT 'null_base_country', (SELECT count_if(base_country IS NULL) FROM card_holders)
  UNION ALL SELECT 'bad_created_at',
            (SELECT count_if(({core.PARSE_TRX_AT_SQL.replace('trx_at', 'created_at')}) IS NULL) FROM card_holders))"""

PAYMENT_AMOUNT_CORRECTIONS_SQL = """
WITH r AS (SELECT trx_id, amount, _loaded_at FROM card_payments WHERE trx_id IS NOT NULL AND amount IS NOT NULL),
per_load AS (SELECT trx_id, _loaded_at, max(amount) AS amount FROM r GROUP BY ALL)
SELECT trx_id, (SELECT count(DISTINCT amount) FROM r WHERE r.trx_id = p.trx_id) AS distinct_amounts,
       count(*) AS loads, min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at,
       arg_min(amount, _loaded_at) AS first_amount, arg_max(amount, _loaded_at) AS last_amount
FROM per_load p
WHERE trx_id IN (SELECT trx_id FROM r GROUP BY trx_id HAVING count(DISTINCT amount) >= 2)
GROUP BY trx_id"""

DEDUPE_PAYMENTS_SQL = """
SELECT * FROM card_payments WHERE trx_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY trx_id
  ORDER BY _loaded_at DESC, user_id DESC NULLS LAST, card_number DESC NULLS LAST,
           card_expire_dt DESC NULLS LAST, trx_at DESC NULLS LAST, amount DESC NULLS LAST,
           currency DESC NULLS LAST, merchant_country DESC NULLS LAST, merchant_lat DESC NULLS LAST,
           merchant_lon DESC NULLS LAST, ip_address DESC NULLS LAST, user_agent DESC NULLS LAST) = 1"""

CURRENT_CARD_HOLDERS_SQL = """
SELECT * FROM card_holders
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _loaded_at DESC) = 1"""

CARD_HOLDER_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT user_id, _loaded_at, base_country, user_grade, is_active FROM card_holders),
m AS (SELECT *, lag(struct_pack(base_country, user_grade, is_active))
                  OVER (PARTITION BY user_id ORDER BY _loaded_at) AS p FROM s),
v AS (SELECT user_id, base_country, user_grade, is_active, _loaded_at AS valid_from FROM m
      WHERE p IS NULL OR p.base_country IS DISTINCT FROM base_country
         OR p.user_grade IS DISTINCT FROM user_grade OR p.is_active IS DISTINCT FROM is_active)
SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) IS NULL AS is_current
FROM v"""

PAYMENT_VALIDATION_REPORT_SQL = f"""
WITH p AS (SELECT *, {core.PARSE_TRX_AT_SQL} AS t,
                  count(*) OVER (PARTITION BY trx_id) AS k FROM card_payments),
c AS (SELECT count(*) AS total,
  count_if(trx_id IS NULL) AS null_trx_id, count_if(user_id IS NULL) AS null_user_id,
  count_if(t IS NULL) AS bad_trx_at, count_if(amount IS NULL) AS null_amount,
  count_if(amount < 0) AS negative_amount,
  count_if(currency IS NULL OR NOT regexp_full_match(currency, '[A-Z]{{3}}')) AS bad_currency,
  count_if(merchant_country IS NULL OR NOT regexp_full_match(merchant_country, '[A-Z]{{2}}')) AS bad_country,
  count_if(merchant_lat IS NULL OR merchant_lon IS NULL OR isnan(merchant_lat) OR isnan(merchant_lon)
           OR abs(merchant_lat) > 90 OR abs(merchant_lon) > 180) AS bad_point,
  count_if(trx_id IS NOT NULL AND k > 1) AS repeated_trx_id FROM p)
SELECT rule, CAST(n AS BIGINT) AS rows_failed, n / total AS share
FROM c UNPIVOT (n FOR rule IN (null_trx_id, null_user_id, bad_trx_at, null_amount, negative_amount,
                               bad_currency, bad_country, bad_point, repeated_trx_id))"""
