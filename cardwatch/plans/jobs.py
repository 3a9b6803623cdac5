"""Jobs that write: the daily mart build, the publish gate, backfills, the CSV export and case planting.

Every job writes below a folder it is given, or below a fresh folder in the
session's shared folder (``spark.checkpoint.dir``), so executors on any node
can read what another wrote and a lost executor only costs a task retry.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.times import parse_utc
from cardwatch.operators import marts, planting, publishing, quality
from cardwatch.plans import core
from cardwatch.plans.checks import FACT_NOT_NULL
from cardwatch.session import path_exists, scratch_path, use_utc
from cardwatch.sources import tables

DIM_USERS = "dim_users"
FCT_FRAUD_ALERTS = "fct_fraud_alerts"
STG_EXCHANGE_RATE = "stg_exchange_rate"


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return tables.read_raw(spark, tables_dir, name)


# ---------------------------------------------------------------- CSV export


def payment_log_csv_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the payment log as CSV, oldest first, and read it back with the raw schema."""
    out = path or scratch_path(spark, "exports/card_payments_csv")
    tables.write_log_csv(_raw(spark, tables_dir, "card_payments"), out)
    return tables.read_log_csv(spark, out)


# ---------------------------------------------------------------- daily marts


def freshness_check(raw_trx: DataFrame, as_of=None) -> DataFrame:
    """Freshness of payment times as a check row: failures 0 on pass, else 1."""
    fresh = quality.freshness(raw_trx, parse_utc("trx_at"), as_of)
    return fresh.select(
        F.lit("freshness").alias("check_name"),
        F.lit("trx_at").alias("column_name"),
        F.when(F.col("status") == "pass", 0).otherwise(1).cast("long").alias("failures"),
        "status",
    )


def fact_checks(fact: DataFrame) -> DataFrame:
    """The declared tests of the alert fact: unique trx_id and four NOT NULL columns."""
    return quality.declared_tests(fact, ["trx_id"], FACT_NOT_NULL, name_col="check_name")


def write_marts(spark: SparkSession, tables_dir: str, rates_path: str, dim_path: str, fact_path: str, as_of=None) -> None:
    """Write the typed quotes, the user dimension and the alert fact, each in full."""
    tables.write_table(core.staged_rates(spark, tables_dir), rates_path)
    tables.write_table(core.user_dimension(spark, tables_dir, as_of), dim_path)
    # The fact reads the written dimension, so both marts agree on home countries.
    fact = marts.fraud_alerts(core.staged_payments(spark, tables_dir), spark.read.parquet(dim_path))
    tables.write_table(fact, fact_path)


def build_marts(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    namespace: str = "dev",
    as_of=None,
) -> DataFrame:
    """Rebuild the typed quotes and both marts in full in ``root/namespace`` and report the checks.

    The checks read the written fact, not the plan that wrote it.  A rerun
    with the same inputs and ``as_of`` overwrites both tables with the same rows.
    """
    raw_trx = _raw(spark, tables_dir, "card_payments")
    rates_path, dim_path, fact_path = (
        tables.mart_path(root, namespace, m) for m in (STG_EXCHANGE_RATE, DIM_USERS, FCT_FRAUD_ALERTS)
    )
    write_marts(spark, tables_dir, rates_path, dim_path, fact_path, as_of)
    written = spark.read.parquet(fact_path)
    return fact_checks(written).unionByName(freshness_check(raw_trx, as_of))


def daily_fraud_marts(spark: SparkSession, tables_dir: str, root: str | None = None,
                      namespace: str = "dev", as_of=None) -> DataFrame:
    """The daily rebuild of the user dimension and alert fact, with its check report."""
    return build_marts(spark, tables_dir, root or scratch_path(spark, "marts"), namespace, as_of)


def daily_model_run(spark: SparkSession, tables_dir: str, root: str | None = None,
                    namespace: str = "dev", as_of=None) -> DataFrame:
    """The whole daily run: every model from the raw tables, then the checks on the marts.

    The staged models become views and the marts tables; intermediate ones are
    computed only.  The check report is written beside the marts as ``data_checks``.
    Returns the row count of each model and the total of its main figure.
    """
    root = root or scratch_path(spark, "marts")
    tables.write_table(build_marts(spark, tables_dir, root, namespace, as_of), tables.mart_path(root, namespace, "data_checks"))
    core.register_views(spark, tables_dir)
    models = [
        ("stg_card_transactions", "view", spark.table("stg_card_transactions"), "amount"),
        ("stg_users", "view", spark.table("stg_users"), None),
        (STG_EXCHANGE_RATE, "view", spark.table(STG_EXCHANGE_RATE), "exchange_rate"),
        ("int_trx_converted", "none", core.trx_converted(spark, tables_dir), "amount_krw"),
        ("int_trx_with_lag", "none", core.payment_movement(spark, tables_dir), "distance_km"),
        (DIM_USERS, "table", spark.read.parquet(tables.mart_path(root, namespace, DIM_USERS)), None),
        (FCT_FRAUD_ALERTS, "table", spark.read.parquet(tables.mart_path(root, namespace, FCT_FRAUD_ALERTS)), "amount"),
    ]
    parts = [
        model.agg(
            F.count(F.lit(1)).alias("rows"),
            (F.sum(F.when(~F.isnan(figure), F.col(figure))) if figure else F.lit(None).cast("double")).alias("total"),
        ).select(F.lit(name).alias("model"), F.lit(stored).alias("stored_as"), "rows", "total")
        for name, stored, model, figure in models
    ]
    return reduce(DataFrame.unionByName, parts)


def publish_checked_marts(spark: SparkSession, tables_dir: str, root: str | None = None,
                          namespace: str = "prod", as_of=None) -> DataFrame:
    """Build both marts as new versions and publish each only if its checks pass.

    The fact carries the declared tests; the dimension has none and is
    published once written.  A mart whose checks fail keeps its old version.
    """
    root = root or scratch_path(spark, "marts")
    rates_path, dim_path, fact_path = (
        publishing.new_version_path(root, namespace, m) for m in (STG_EXCHANGE_RATE, DIM_USERS, FCT_FRAUD_ALERTS)
    )
    write_marts(spark, tables_dir, rates_path, dim_path, fact_path, as_of)
    failed = fact_checks(spark.read.parquet(fact_path)).agg(
        F.count_if(F.col("status") != "pass").alias("n")
    ).first()["n"]
    results = [(DIM_USERS, dim_path, 0), (FCT_FRAUD_ALERTS, fact_path, int(failed))]
    for mart, path, n_failed in results:
        if n_failed == 0:
            publishing.publish(spark, root, namespace, mart, path)
    rows = [(mart, n_failed == 0, n_failed) for mart, _, n_failed in results]
    return spark.createDataFrame(rows, "mart_name string, published boolean, failed_checks bigint")


# ---------------------------------------------------------------- backfill


def backfill_days(alerts: DataFrame, target: str, first: dt.date, last: dt.date) -> None:
    """Overwrite only the payment-date partitions from ``first`` to ``last`` of ``target``.

    Movement is computed over the whole history before the date filter, so a
    payment's previous one may lie before the range.  A stored day that has no
    payments any more is overwritten by an empty one.
    """
    spark, day = alerts.sparkSession, F.col("trx_date")
    rows = alerts.withColumn("trx_date", F.to_date("trx_at_utc")).where(day.between(F.lit(first), F.lit(last)))
    stored = set()
    if path_exists(spark, target):
        known = spark.read.parquet(target).where(day.between(F.lit(first), F.lit(last)))
        stored = {r[0] for r in known.select("trx_date").distinct().collect()}
    # A date's rows go to as many tasks as their size asks for.
    (
        rows.hint("rebalance", day)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("trx_date")
        .parquet(target)
    )
    if stored:
        left = {r[0] for r in rows.select("trx_date").distinct().collect()}
        for gone in stored - left:
            rows.drop("trx_date").limit(0).write.mode("overwrite").parquet(f"{target}/trx_date={gone.isoformat()}")


def backfill_alert_days(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date | None = None,
    last: dt.date | None = None,
    target: str | None = None,
) -> DataFrame:
    """Rebuild the fact for payment days ``first`` to ``last`` (default: all days present)."""
    staged = core.staged_payments(spark, tables_dir)
    if first is None or last is None:
        bounds = staged.agg(F.min(F.to_date("trx_at_utc")), F.max(F.to_date("trx_at_utc"))).first()
        first, last = first or bounds[0], last or bounds[1]
    target = target or scratch_path(spark, "backfill/fct_fraud_alerts")
    backfill_days(core.alert_fact(spark, tables_dir), target, first, last)
    stored = spark.read.parquet(target).where(F.col("trx_date").between(F.lit(first), F.lit(last)))
    return stored.select(
        "trx_date", "trx_id", "user_id", "trx_at_utc", "time_diff_minutes", "distance_km", "speed_kmh",
        "is_impossible_travel", "is_out_of_home_country", "is_fraud_suspected",
    )


# ---------------------------------------------------------------- planting


def plant_travel_cases(spark: SparkSession, tables_dir: str, n: int = 5, seed: int = 0,
                       minutes: int = 30) -> DataFrame:
    """The payment table with ``n`` planted impossible-travel cases and an ``is_planted`` label."""
    return planting.plant_travel_cases(_raw(spark, tables_dir, "card_payments"), n, seed, minutes)
