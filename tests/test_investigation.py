"""Jobs for investigators against reference SQL over whole tables, and against cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from cardwatch.operators import features, investigation, spans
from cardwatch.plans import investigation as jobs
from cardwatch.plans.risk import CURRENT_ALERTS_SQL
from tests.builders import ts
from tests.compare import assert_same_rows, duckdb_over


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["card_use_after_report", "foreign_trips", "payment_risk_features"])
def test_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    assert assert_same_rows(getattr(jobs, name)(spark, tables_dir), duckdb_over(tables_dir), getattr(jobs, f"{name.upper()}_SQL")) > 0


def cases_by_hand(rows: list[tuple], hours: int) -> dict[str, str]:
    """Case ids of (trx_id, user_id, card_number, time) by merging neighbours in time, one after the other."""
    case, groups = {r[0]: {r[0]} for r in rows}, defaultdict(list)
    for trx_id, user, card, at in rows:
        for key in (("user", user), ("card", card)):
            if key[1] is not None:
                groups[key].append((at, trx_id))
    for found in groups.values():
        found.sort()
        for (a, one), (b, other) in zip(found, found[1:], strict=False):
            if b - a <= dt.timedelta(hours=hours) and case[one] is not case[other]:
                case[one] |= case[other]
                for member in case[other]:
                    case[member] = case[one]
    return {trx_id: min(members) for trx_id, members in case.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cases_hold_all_that_is_linked(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    rows = duckdb_over(tables_dir).execute(
        f"SELECT trx_id, user_id, card_number, trx_at_utc, amount_krw FROM ({CURRENT_ALERTS_SQL}) WHERE is_fraud_suspected"
    ).fetchall()
    want, found = cases_by_hand([r[:4] for r in rows], 24), jobs.investigation_cases(spark, tables_dir).collect()
    assert len(found) == len(rows) > 0 and {r.trx_id: r.case_id for r in found} == want
    known = {r[0]: r for r in rows}
    for row in found[:200]:
        members = [known[t] for t, case in want.items() if case == row.case_id]
        assert (row.payments, row.users, row.cards) == (len(members), len({m[1] for m in members} - {None}), len({m[2] for m in members}))
        assert (row.first_at, row.last_at) == (min(m[3] for m in members), max(m[3] for m in members))
        assert row.case_krw == pytest.approx(sum(m[4] or 0 for m in members))


def at(text: str) -> dt.datetime:
    return ts(f"2026-11-{text}")


def test_cases_join_over_users_and_cards(spark):
    rows = [
        # By user over exactly a day, then by card; a moment more than a day apart is another case.
        ("d", "u1", "c1", at("01 10:00:00"), 5.0), ("b", "u1", "c2", at("02 10:00:00"), float("nan")), ("c", "u2", "c2", at("03 09:00:00"), None),
        ("a", "u1", "c1", at("03 10:00:01"), 7.0), ("e", None, "c3", at("01 10:00:00"), None), ("f", None, "c4", at("01 10:00:00"), 1.0),
    ]
    schema = "trx_id string, user_id string, card_number string, trx_at_utc timestamp, amount_krw double"
    found = {r.trx_id: tuple(r)[1:] for r in investigation.investigation_cases(spark.createDataFrame(rows, schema)).collect()}
    whole = ("b", 3, 2, 2, at("01 10:00:00"), at("03 09:00:00"), 5.0)
    assert {k: found[k] for k in "bcd"} == dict.fromkeys("bcd", whole)
    assert found["a"][:4] == ("a", 1, 1, 1) and found["e"][:4] == ("e", 1, 0, 1) and found["e"][-1] == 0.0 and found["f"][0] == "f"
    assert investigation.investigation_cases(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("most", [spans.MOST_ROWS, 1])
def test_trips_over_days_and_home_again(spark, monkeypatch, most):
    monkeypatch.setattr(spans, "MOST_ROWS", most)
    rows = [
        ("u", at("01 09:00:00"), "a", "US", 1.0, False), ("u", at("01 10:00:00"), "b", "KR ", 9.0, False),
        ("u", at("02 10:00:00"), "d", " us", 2.0, False), ("u", at("02 10:00:00"), "c", "JP", None, False),
        ("u", at("05 10:00:00"), "e", "US", -1.0, False), ("u", at("06 10:00:00"), "f", "kr", 9.0, True),
        ("u", at("07 10:00:00"), "g", "KR", 9.0, False), ("u", at("08 10:00:00"), "h", "FR", None, False),
        ("u", at("03 10:00:00"), "i", None, 9.0, False), (None, at("03 10:00:00"), "j", "US", 9.0, False),
    ]
    schema = "user_id string, trx_at_utc timestamp, trx_id string, merchant_country string, amount_krw double, is_impossible_travel boolean"
    found = investigation.foreign_trips(spark.createDataFrame(rows, schema).selectExpr("*", "'KR' AS user_home_country")).orderBy("first_at").collect()
    assert [tuple(r) for r in found] == [
        ("a", "u", at("01 09:00:00"), at("01 09:00:00"), at("01 10:00:00"), ["US"], 1, 1.0, True),
        ("c", "u", at("02 10:00:00"), at("05 10:00:00"), at("06 10:00:00"), ["JP", "US"], 3, 1.0, False),
        ("h", "u", at("08 10:00:00"), at("08 10:00:00"), None, ["FR"], 1, 0.0, True),
    ]


FEATURES = ("trx_id string, trx_at_utc timestamp, amount_krw double, user_id string, card_number string, merchant_country string,"
            " user_agent string, merchant_id long, first_reported_at timestamp")


@pytest.mark.parametrize("most", [spans.MOST_ROWS, 1])
def test_features_know_nothing_of_later_payments_and_reports(spark, monkeypatch, most):
    # The same whether or not long histories are cut into days.
    monkeypatch.setattr(spans, "MOST_ROWS", most)
    rows = [
        ("a", at("01 10:00:00"), 10.0, "u", "c", "KR", "x", 1, at("03 10:00:00")),
        ("b", at("01 10:00:00"), None, "u", "c", "US", None, None, None),
        ("c", at("01 11:00:00"), 20.0, "v", "c", "KR", "x", 1, at("01 12:00:00")),
        ("d", at("02 10:00:00"), 30.0, "u", "c", "KR", "x", 1, None),
        # At the very moment of the first report on payment a, and after it.
        ("e", at("03 10:00:00"), 1.0, None, "c", None, "x", 1, None),
        ("f", at("03 10:00:01"), float("nan"), "u", "c", "KR", "y", 1, None),
    ]
    found = {r.trx_id: tuple(r)[3:] for r in features.payment_risk_features(spark.createDataFrame(rows, FEATURES)).collect()}
    assert found == {
        "a": (0, None, 0, 0, 0, 0, 0, 0), "b": (0, None, 0, None, 0, 0, None, None), "c": (0, None, 0, 0, 1, 0, 1, 0),
        "d": (2, 10.0, 1, 1, 2, 1, 2, 1), "e": (None, None, None, None, 2, 1, 3, 1), "f": (3, 20.0, 2, 0, 2, 2, 4, 2),
    }
    earlier = [r[:-1] + (r[-1] if r[-1] and r[-1] < at("02 12:00:00") else None,) for r in rows[:4]]
    again = features.payment_risk_features(spark.createDataFrame(earlier, FEATURES)).collect()
    assert {r.trx_id: tuple(r)[3:] for r in again} == {k: found[k] for k in "abcd"}


def test_describing_payments_multiplies_none(spark):
    plan = features.payment_risk_features(spark.createDataFrame([], FEATURES))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "Generate" not in plan


def test_cards_that_were_not_blocked(spark):
    rows = [
        ("a", at("01 10:00:00"), 10.0, at("02 10:00:00")), ("a", at("02 10:00:00"), 10.0, None), ("a", at("02 10:00:01"), -3.0, None),
        ("a", at("03 10:00:00"), 50.0, at("09 10:00:00")), ("a", at("04 10:00:00"), None, None), ("b", at("04 10:00:00"), 5.0, at("05 10:00:00")),
        ("c", at("04 10:00:00"), 5.0, None),
    ]
    found = investigation.card_use_after_report(
        spark.createDataFrame(rows, "card_number string, trx_at_utc timestamp, amount_krw double, first_reported_at timestamp")
    )
    assert [tuple(r) for r in found.collect()] == [("a", at("02 10:00:00"), 3, 47.0, 1, 50.0, at("04 10:00:00"))]
