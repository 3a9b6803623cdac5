"""Risk jobs against reference SQL over whole tables, and against cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cardwatch.operators import attacks, backtest, risk
from cardwatch.plans import risk as jobs
from tests.builders import ts
from tests.compare import assert_same_rows, duckdb_over

CASES = ["card_testing_bursts", "compromised_merchants", "rule_threshold_backtest", "merchant_risk_report",
         "fraud_loss_report", "merchant_country_risk_trend", "shared_ip_addresses"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    rows = assert_same_rows(getattr(jobs, name)(spark, tables_dir), duckdb_over(tables_dir), getattr(jobs, f"{name.upper()}_SQL"))
    assert rows > 0


def at(text: str) -> dt.datetime:
    return ts(f"2026-11-{text}")


def test_bursts_over_hours_and_what_follows(spark):
    paid = [("a", at(f"02 {t}"), krw) for t, krw in [
        ("09:55:00", 100.0), ("10:00:00", 100.0), ("10:00:00", 10_000.0), ("10:02:00", 10_001.0), ("10:05:00", 1.0),
        ("10:05:00.5", 0.0), ("10:20:00", 50.0), ("23:00:00", None), ("23:30:00", 700.0),
    ]]
    # Exactly a day after the burst's end, and a moment later.
    paid += [("a", at("03 10:10:00"), 900.0), ("a", at("03 10:10:01"), 5000.0), ("b", at("02 10:01:00"), 9e9)]
    refused = [("a", at("02 10:10:00"), 5.0), ("a", at("02 10:15:01"), 5.0), ("b", at("02 10:00:00"), 1.0)]
    found = attacks.card_testing_bursts(
        spark.createDataFrame(paid, "card_number string, trx_at_utc timestamp, amount_krw double"),
        spark.createDataFrame(refused, "card_number string, attempted_at timestamp, amount_krw double"),
    )
    assert [tuple(r) for r in found.collect()] == [("a", at("02 09:55:00"), at("02 10:10:00"), 5, 1, 900.0)]


def test_merchants_where_cards_paid_before_their_misuse(spark):
    rows = [
        (1, "a", at("01 10:00:00"), False), (1, "a", at("01 11:00:00"), False), (1, "b", at("02 10:00:00"), False),
        (1, "c", at("02 10:00:00"), False), (2, "a", at("03 10:00:00"), True), (2, "b", at("03 10:00:00"), True),
        # Not before the misuse, though it is a payment of a misused card.
        (3, "a", at("03 10:00:00"), False), (None, "a", at("01 09:00:00"), False), (1, "b", at("09 10:00:00"), True),
    ]
    found = attacks.compromised_merchants(
        spark.createDataFrame(rows, "merchant_id long, card_number string, trx_at_utc timestamp, is_reported boolean")
    )
    assert [tuple(r) for r in found.collect()] == [(1, 3, 2, 2 / 3, at("01 10:00:00"), at("02 10:00:00"))]


def test_backtest_of_two_limits_each(spark):
    schema = "speed_kmh double, amount_krw double, is_out_of_home_country boolean, is_reported boolean"
    rows = [(600.0, 10.0, False, True), (1001.0, None, True, True), (None, 60.0, True, False), (None, 60.0, False, True), (float("nan"), float("nan"), True, False)]
    found = backtest.threshold_backtest(spark.createDataFrame(rows, schema), (1000.0, 500.0), (50.0, 100.0)).collect()
    assert sorted(tuple(r) for r in found) == [
        (500.0, 50.0, 3, 2, 1, 1, 2 / 3, 2 / 3), (500.0, 100.0, 2, 2, 0, 1, 1.0, 2 / 3),
        (1000.0, 50.0, 2, 1, 1, 2, 0.5, 1 / 3), (1000.0, 100.0, 1, 1, 0, 2, 1.0, 1 / 3),
    ]
    empty = backtest.threshold_backtest(spark.createDataFrame([], schema), (1.0,), (2.0,)).collect()
    assert [tuple(r) for r in empty] == [(1.0, 2.0, 0, 0, 0, 0, None, None)]


def test_country_trend_after_a_gap(spark):
    rows = [(" us", at("02 00:00:00"), True), ("US", at("08 23:59:59"), False), ("US", at("09 00:00:00"), True), ("US ", at("23 10:00:00"), True), (None, at("23 10:00:00"), False)]
    found = risk.country_trend(spark.createDataFrame(rows, "merchant_country string, trx_at_utc timestamp, is_fraud_suspected boolean"))
    day = dt.date.fromisoformat
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        ("US", day("2026-11-02"), 2, 1, 0.5, None, None), ("US", day("2026-11-09"), 1, 1, 1.0, 0.5, 0.5),
        ("US", day("2026-11-23"), 1, 1, 1.0, None, None), (None, day("2026-11-23"), 1, 0, 0.0, None, None),
    ]))


def test_losses_with_refunds_and_unknown_amounts(spark):
    rows = [(at("02 10:00:00"), "stolen_card", 100.0, True), (at("08 10:00:00"), "stolen_card", -30.0, False),
            (at("03 10:00:00"), "stolen_card", None, True), (at("04 10:00:00"), None, None, False)]
    found = risk.fraud_loss(spark.createDataFrame(rows, "trx_at_utc timestamp, fraud_type string, amount_krw double, is_fraud_suspected boolean"))
    got = {r.fraud_type: tuple(r)[2:] for r in found.collect()}
    assert got == {"stolen_card": (3, 70.0, 2, 100.0, 1), None: (1, 0.0, 0, 0.0, 1)}
