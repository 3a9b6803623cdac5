"""Jobs that write: incremental upkeep, backfills, the publish gate, the CSV export, planting."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import marts, staging
from cardwatch.operators.publishing import served_version
from cardwatch.plans import checks, core, jobs
from cardwatch.sources import tables
from tests.builders import BUSAN, NEW_YORK, SEOUL, holder, payment, write_tables

ALERTS = marts.ALERT_COLUMNS


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def loads_folder(spark):
    rows = [
        # First load: two users.
        payment("a1", "u1", "2026-11-01 09:00:00", SEOUL, loaded="2026-11-02 00:10:00"),
        payment("a2", "u1", "2026-11-01 12:00:00", BUSAN, loaded="2026-11-02 00:10:00"),
        payment("b1", "u2", "2026-11-01 10:00:00", SEOUL, loaded="2026-11-02 00:10:00"),
        # Second load: a late payment of u1 between a1 and a2, a corrected amount, a bad time.
        payment("a3", "u1", "2026-11-01 10:00:00", NEW_YORK, amount=4000.0, currency="USD", country="US",
                loaded="2026-11-03 00:10:00"),
        payment("b1", "u2", "2026-11-01 10:00:00", SEOUL, amount=12345.0, loaded="2026-11-03 00:10:00"),
        payment("c1", "u3", "not a time", loaded="2026-11-03 00:10:00"),
        payment("b2", "u2", "2026-11-02 10:00:00", NEW_YORK, amount=2000.0, currency="USD", country="US",
                loaded="2026-11-03 00:10:00"),
        # Third load: a redelivered copy, and u2 moves home to the US.
        payment("b2", "u2", "2026-11-02 10:00:00", NEW_YORK, amount=2000.0, currency="USD", country="US",
                loaded="2026-11-04 00:10:00"),
    ]
    holders = [holder("u1"), holder("u2"), holder("u2", country="US", loaded="2026-11-04 00:05:00")]
    return write_tables(spark, rows, holders)


def test_backfill_replaces_only_its_days(spark, loads_folder):
    target = os.path.join(tempfile.mkdtemp(prefix="cardwatch-backfill-"), "fact")
    first, second = dt.date(2026, 11, 1), dt.date(2026, 11, 2)
    jobs.backfill_alert_days(spark, loads_folder, first, first, target)
    day_two = jobs.backfill_alert_days(spark, loads_folder, second, second, target)
    before = _rows(spark.read.parquet(target))
    jobs.backfill_alert_days(spark, loads_folder, first, first, target)
    after = spark.read.parquet(target)
    assert _rows(after) == before
    assert after.select("trx_date").distinct().count() == 2
    # Movement of day two still sees its predecessor on day one.
    assert day_two.where("trx_id = 'b2'").first()["time_diff_minutes"] == 24 * 60


def test_backfill_clears_a_day_without_payments(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="cardwatch-backfill-"), "fact")
    rows = [payment("a", "u1", "2026-11-01 09:00:00"), payment("b", "u1", "2026-11-02 09:00:00"), payment("c", "u1", "2026-11-03 09:00:00")]
    days = [dt.date(2026, 11, d) for d in (1, 2, 3)]
    jobs.backfill_alert_days(spark, write_tables(spark, rows), days[0], days[2], target)
    got = jobs.backfill_alert_days(spark, write_tables(spark, rows[::2]), days[0], days[1], target)
    assert [r["trx_id"] for r in got.collect()] == ["a"]
    assert sorted(r["trx_id"] for r in spark.read.parquet(target).collect()) == ["a", "c"]


def test_publish_gate_keeps_failed_fact_unserved(spark, sf_small):
    root = tempfile.mkdtemp(prefix="cardwatch-marts-")
    report = {r["mart_name"]: r for r in jobs.publish_checked_marts(spark, sf_small, root).collect()}
    assert report["dim_users"]["published"] is True
    assert report["fct_fraud_alerts"]["published"] is False
    assert report["fct_fraud_alerts"]["failed_checks"] >= 1
    assert served_version(spark, root, "prod", "fct_fraud_alerts") is None
    assert served_version(spark, root, "prod", "dim_users") is not None


def test_publish_gate_serves_clean_build(spark, loads_folder):
    root = tempfile.mkdtemp(prefix="cardwatch-marts-")
    clean = write_tables(
        spark,
        checks.dedupe_payments(spark, loads_folder).where(F.col("trx_at") != "not a time").collect(),
        tables.read_users(spark, loads_folder).collect(),
    )
    report = {r["mart_name"]: r for r in jobs.publish_checked_marts(spark, clean, root).collect()}
    assert report["fct_fraud_alerts"]["published"] is True
    served = served_version(spark, root, "prod", "fct_fraud_alerts")
    assert spark.read.parquet(served).count() == 5


def test_daily_marts_rerun_gives_same_tables(spark, sf_small):
    root = tempfile.mkdtemp(prefix="cardwatch-daily-")
    as_of = dt.datetime(2026, 12, 1, 6, 0, 0)
    first = _rows(jobs.daily_fraud_marts(spark, sf_small, root, as_of=as_of))
    fact1 = _rows(spark.read.parquet(f"{root}/dev/fct_fraud_alerts"))
    second = _rows(jobs.daily_fraud_marts(spark, sf_small, root, as_of=as_of))
    assert first == second
    assert fact1 == _rows(spark.read.parquet(f"{root}/dev/fct_fraud_alerts"))
    names = {(r[0], r[1]) for r in first}
    assert ("freshness", "trx_at") in names and ("unique", "trx_id") in names


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up agents with commas, quotes, line breaks and non-Latin text.
    rows = [
        payment("x1", "u1", "2026-11-01 09:00:00", agent='Mozilla/5.0 (X; "quoted", with, commas)'),
        payment("x2", "u1", "2026-11-01 08:00:00", agent="line one\nline two " + "z" * 5000),
        payment("x3", "u1", "2026-11-01 07:00:00", agent=""),
        payment("x4", "u1", "2026-11-01 06:00:00", agent=None, point=None),
        payment(" x6 ", "\tu1 ", "2026-11-01 05:30:00", agent="\\N", currency=" KRW"),
        payment("x7", "u1", "2026-11-01 05:20:00", agent="\\\\N \\", country="kr "),
        payment("x5", "사용자", "2026-11-01 05:00:00", agent="한글 에이전트", card="0000000000000007"),
    ]
    folder = write_tables(spark, rows)
    out = os.path.join(tempfile.mkdtemp(prefix="cardwatch-csv-"), "log")
    back = jobs.payment_log_csv_export(spark, folder, out)
    assert _rows(back) == _rows(tables.read_transactions(spark, folder))
    first_file = sorted(f for f in os.listdir(out) if f.endswith(".csv"))[0]
    with open(os.path.join(out, first_file), encoding="utf-8") as fh:
        header = fh.readline().strip()
    assert header.startswith("trx_id,user_id,card_number")
    assert [r["trx_id"] for r in back.collect()][0] == "x5"


@pytest.mark.parametrize("seed", [0, 1, 3])
def test_planting_keeps_rows_and_all_are_caught(spark, sf_mid, seed):
    raw = tables.read_transactions(spark, sf_mid)
    planted = jobs.plant_travel_cases(spark, sf_mid, n=20, seed=seed).persist()
    assert planted.count() == raw.count()
    marked = planted.where("is_planted").collect()
    assert 15 <= len(marked) <= 20
    assert all(r["merchant_country"] == "US" and r["amount"] == 4999.99 for r in marked)
    again = jobs.plant_travel_cases(spark, sf_mid, n=20, seed=seed).where("is_planted")
    assert _rows(again) == _rows(planted.where("is_planted"))
    alerts = marts.fraud_alerts(staging.stage_transactions(planted.drop("is_planted")), core.user_dimension(spark, sf_mid))
    times = [(r["user_id"], r["trx_at"]) for r in marked]
    found = alerts.where((F.col("amount") == 4999.99) & (F.col("merchant_country") == "US")).collect()
    found = [r for r in found if (r["user_id"], str(r["trx_at_utc"])) in times]
    assert len(found) == len(marked)
    # Without a distance, the anchor had no valid point.
    assert all(r["is_impossible_travel"] for r in found if r["distance_km"] is not None)
    planted.unpersist()


def test_planting_finds_anchors_among_busy_users(spark):
    rows = [payment(f"b{i}", "busy", f"2026-11-01 {9 + i // 60:02}:{i % 60:02}:00") for i in range(400)]
    rows += [payment(f"c{i}", f"calm{i}", f"2026-11-01 1{i}:00:30") for i in range(3)]
    planted = jobs.plant_travel_cases(spark, write_tables(spark, rows), n=2)
    assert planted.count() == len(rows)
    assert planted.where("is_planted").count() == 2


def test_planting_takes_the_next_row_in_any_later_hour_and_one_copy(spark):
    # Only the first payment has one after it; that one comes days later and twice.
    rows = [payment("a", "u1", "2026-11-01 09:00:00"), *[payment("b", "u2", "2026-11-05 10:00:00", NEW_YORK)] * 2, payment("c", "u3", "never")]
    planted = jobs.plant_travel_cases(spark, write_tables(spark, rows), n=1).collect()
    assert sorted((r["trx_id"], r["user_id"], r["trx_at"], r["is_planted"]) for r in planted) == [
        ("a", "u1", "2026-11-01 09:00:00", False), ("b", "u1", "2026-11-01 09:30:00", True),
        ("b", "u2", "2026-11-05 10:00:00", False), ("c", "u3", "never", False),
    ]
    assert jobs.plant_travel_cases(spark, write_tables(spark)).count() == 0


def test_daily_model_run_counts_every_model(spark, loads_folder):
    report = {r["model"]: (r["stored_as"], r["rows"], r["total"]) for r in jobs.daily_model_run(spark, loads_folder).collect()}
    amounts = 3 * 10000.0 + 4000.0 + 12345.0 + 2 * 2000.0
    assert report == {
        "stg_card_transactions": ("view", 7, amounts), "stg_users": ("view", 3, None), "stg_exchange_rate": ("view", 0, None),
        "int_trx_converted": ("none", 7, None), "int_trx_with_lag": ("none", 7, report["int_trx_with_lag"][2]),
        "dim_users": ("table", 2, None), "fct_fraud_alerts": ("table", 7, amounts),
    }
