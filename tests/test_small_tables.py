"""Reports, loads and conversions on a few payments, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest

from cardwatch.functions.geo import WAREHOUSE_RADIUS_KM
from cardwatch.plans import checks, core, insight, parity
from tests.builders import NEW_YORK, SEOUL, holder, payment, ts, write_tables

DAY = dt.date(2026, 11, 2)
LOADED = "2026-11-03 00:10:00"
SEOUL_NEW_YORK_KM = 11052.59
# All people, payments and reports are made up for the tests.
PAYMENTS = [
    payment("p1", "u1", "2026-11-02 09:00:00", SEOUL, loaded=LOADED),
    payment("p2", "u1", "2026-11-02 09:00:30", NEW_YORK, amount=2000.0, currency="USD", country="US", loaded=LOADED),
    payment("p3", "u2", "2026-11-02 12:00:00", SEOUL, amount=5000.0, loaded=LOADED),
    payment("p4", "stranger", "2026-11-02 13:00:00", None, amount=100.0, currency="EUR", country="DE", loaded=LOADED),
    payment("p5", "u1", "not a time", loaded=LOADED),
    payment("p6", None, "2026-11-02 14:00:00", amount=1.0, loaded=LOADED),
    payment("p7", "u2", "2026-11-02 15:00:00", SEOUL, amount=5000.0, country="US", agent="agent-b", loaded=LOADED),
]
HOLDERS = [
    holder("u1", created="2026-11-01 00:00:00", grade="normal", name="  Kim   Test ", email=" Some.One@Example.COM "),
    holder("u2", country="JP"),
    holder("u2", loaded="2026-11-03 00:05:00"),
    holder("u3", country=" jp", created="0000-00-00 00:00:00", name=None, email="nobody"),
]
FETCHED, LATER = ts("2026-11-03 01:00:00"), ts("2026-11-03 02:00:00")
QUOTES = [
    ("USD", 1300.0, "2026-11-02 08:00:00", FETCHED),
    ("USD", 1350.0, "2026-11-02 08:00:00", LATER),
    ("USD", 1400.0, "2026-11-02 10:00:00", FETCHED),
    ("usd", 1500.0, "2026-11-02 12:00:00", FETCHED),
    ("USD", None, "2026-11-03 08:00:00", FETCHED),
    ("USD", 0.0, "2026-11-03 09:00:00", FETCHED),
    ("USD", 1400.0, "soon", FETCHED),
]
REPORTS = {
    "report_id": [1, 1, 2, 3, 4],
    "trx_id": [" P2 ", " P2 ", "p1", "p2", "unknown"],
    "channel": ["app", "app", "app", "phone", "app"],
    "reported_at": [ts(t) for t in ["2026-11-02 19:00:30", "2026-11-02 19:00:30", "2026-11-12 09:00:00", "2026-11-03 09:00:30", "2026-11-03 00:00:00"]],
}


@pytest.fixture(scope="module")
def folder(spark):
    from cardwatch.sources.schemas import FRAUD_REPORTS

    reports = [tuple(REPORTS[f.name][i] if f.name in REPORTS else None for f in FRAUD_REPORTS.fields) for i in range(5)]
    return write_tables(spark, PAYMENTS, HOLDERS, QUOTES, reports)


def by(df, key: str, *columns: str) -> dict:
    rows = df.collect()
    found = {r[key]: tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def test_money_in_won(spark, folder):
    assert by(core.fx_daily_rates(spark, folder), "rate_date", "currency_code", "open_rate", "close_rate", "low_rate", "high_rate", "quotes") == {
        DAY: ("USD", 1350.0, 1500.0, 1350.0, 1500.0, 3)}
    assert by(insight.krw_volume_by_currency_day(spark, folder), "currency", "trx_date", "payments", "amount", "amount_krw", "unconverted") == {
        "KRW": (DAY, 4, 20001.0, 20001.0, 0), "USD": (DAY, 1, 2000.0, 2_700_000.0, 0), "EUR": (DAY, 1, 100.0, None, 1)}
    assert by(insight.user_daily_spend_krw(spark, folder), "user_id", "payments", "amount_krw", "unconverted", "countries") == {
        "u1": (2, 2_710_000.0, 0, 2), "u2": (2, 10000.0, 0, 2), "stranger": (1, None, 1, 1)}
    # Five thousand won spent abroad are not much, though the number is above the limit for other currencies.
    alerts = by(core.fraud_alerts_normalized(spark, folder), "trx_id", "amount_krw", "is_out_of_home_country", "is_fraud_suspected")
    assert alerts == {"p1": (10000.0, False, False), "p2": (2_700_000.0, True, True), "p3": (5000.0, False, False),
                      "p4": (None, False, False), "p6": (1.0, False, False), "p7": (5000.0, True, False)}


def test_quotes_that_break_a_rule(spark, folder):
    found = checks.fx_quote_validation(spark, folder).collect()
    assert sorted((r.reason, r.currency_code, r.exchange_rate) for r in found if r.exchange_rate) == [
        ("bad_code", "usd", 1500.0), ("bad_time", "USD", 1400.0), ("revised", "USD", 1300.0)]
    assert sorted(r.reason for r in found if not r.exchange_rate) == ["non_positive_rate", "null_rate"]


def test_users_as_they_were(spark, folder):
    old = (DAY - dt.date(2024, 1, 1)).days
    found = by(insight.fraud_alerts_point_in_time(spark, folder), "trx_id", "user_home_country", "account_age_days", "is_fraud_suspected")
    assert found == {"p1": ("KR", 1, False), "p2": ("KR", 1, True), "p3": ("JP", old, True), "p4": (None, None, False),
                     "p6": (None, None, False), "p7": ("JP", old, True)}
    as_of = dt.date(2026, 11, 3)
    assert tuple(core.new_account_share(spark, folder, as_of=as_of).first()) == (2, 1, 0.5)
    profile = by(insight.user_risk_profile(spark, folder, as_of=as_of), "user_id", "payments", "suspected", "countries", "devices", "days_since_creation")
    assert profile == {"u1": (2, 1, 2, 1, 2), "u2": (2, 1, 2, 2, old + 1), "stranger": (1, 0, 1, 1, None)}


def test_distances(spark, folder):
    near = pytest.approx(SEOUL_NEW_YORK_KM, abs=0.05)
    moves = by(core.payment_movement_seconds(spark, folder), "trx_id", "time_diff_seconds", "distance_km", "is_impossible_travel")
    assert moves["p2"] == (30, near, True) and moves["p7"] == (10800, 0.0, False) and moves["p3"] == (None, None, False)
    assert by(core.distance_sql_function(spark, folder), "trx_id", "distance_km") == {"p2": (near,), "p7": (0.0,)}
    # One degree along the equator is known for any sphere.
    rows = [payment("a", "u", "2026-11-02 09:00:00", (0.0, 10.0)), payment("b", "u", "2026-11-02 10:00:00", (0.0, 11.0))]
    found = parity.warehouse_distance_parity(spark, write_tables(spark, rows)).first()
    assert found.geography_km == found.geography_speed_kmh == pytest.approx(math.radians(WAREHOUSE_RADIUS_KM), rel=1e-12)
    assert found.distance_diff_km == pytest.approx(math.radians(0.0012), rel=1e-6)


def test_loads_and_their_quarantine(spark, folder):
    root = tempfile.mkdtemp(prefix="cardwatch-loads-")
    assert set(by(checks.payment_log_load(spark, folder, f"{root}/payments"), "trx_id")) == {"p1", "p2", "p3", "p4", "p7"}
    assert spark.read.parquet(f"{root}/payments/quarantine").count() == 2
    valid = checks.card_holder_load(spark, folder, f"{root}/holders").where("user_id = 'u1'").first()
    assert (valid.user_name, valid.email, valid.base_country, valid.user_grade) == ("Kim Test", "some.one@example.com", "KR", "Normal")
    assert [r.user_id for r in spark.read.parquet(f"{root}/holders/quarantine").collect()] == ["u3"]
    masked = {r.user_id: (r.masked_name, r.masked_email) for r in core.masked_users(spark, folder).where("user_id <> 'u2'").collect()}
    assert masked == {"u1": ("K" + "*" * 9, "s*******@example.com"), "u3": (None, "******")}


def test_freshness_and_row_counts(spark, folder):
    as_of = dt.datetime(2026, 11, 3, 12, 10)
    assert tuple(checks.load_freshness(spark, folder, as_of).first())[1:] == (43200, "pass")
    assert tuple(checks.source_freshness(spark, folder, as_of).first())[1:] == (76200, "warn")
    # A payment in dollars has three quotes on its day; no other currency has any.
    assert {k: v for k, (v,) in by(checks.mart_row_reconciliation(spark, folder), "stage", "rows").items()} == {
        "raw_payments": 7, "dropped_bad_time": 1, "staged_payments": 6, "alert_fact": 6, "converted_payments": 8,
        "unconverted_payments": 5, "raw_holders": 4, "user_dimension": 3, "raw_quotes": 7, "staged_quotes": 7}


def test_reported_fraud(spark, folder):
    assert by(insight.time_to_report(spark, folder), "channel", "reports", "median_delay_hours", "max_delay_hours", "within_7_days") == {
        "app": (2, 125.0, 240.0, 1), "phone": (1, 24.0, 24.0, 1)}
    # Reported: p1 and p2. Suspected: p2 and p7, both for the country alone.
    abroad = (1, 1, 1, 0.5, 0.5)
    assert by(insight.rule_recall_against_reports(spark, folder), "flag", "tp", "fp", "fn", "precision", "recall") == {
        "is_impossible_travel": (0, 0, 2, None, 0.0), "is_out_of_home_country": abroad, "is_fraud_suspected": abroad}
