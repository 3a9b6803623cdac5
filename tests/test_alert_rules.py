"""The alert fact on hand-built payments whose gaps, distances and flags are known."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cardwatch.functions.geo import distance_km
from cardwatch.plans import core
from tests.builders import BUSAN, NEW_YORK, SEOUL, holder, payment, write_tables


@pytest.fixture(scope="module")
def alerts(spark):
    rows = [
        payment("t01", "u1", "2026-11-05 10:00:00", SEOUL),
        payment("t02", "u1", "2026-11-05 10:30:00", NEW_YORK, amount=1500.0, currency="USD", country="US"),
        payment("t03", "u1", "2026-11-05 10:30:30", BUSAN),
        payment("t04", "u1", "2026-11-05 11:00:00", None),
        payment("t05", "u1", "2026-11-05 12:00:00", (126.978, 37.5665)),
        payment("t06", "u2", "2026-11-05T19:00:00+09:00", SEOUL),
        payment("t07", "u2", "2026-11-05 10:06:59", SEOUL, amount=900.0, currency="USD", country="US"),
        payment("t08", "u2", "2026-11-05 10:06:59", SEOUL, amount=900.0, currency="USD", country="US"),
        payment("t09", "u3", "garbage"),
        payment("t10", "u3", ""),
        payment("t11", "u3", None),
        payment("t12", "u3", "2026-02-30 10:00:00"),
        payment("t13", None, "2026-11-06 10:00:00", SEOUL),
        payment("t14", None, "2026-11-06 11:00:00", NEW_YORK),
        payment("t15", "u4", "2026-11-06 11:00:00", NEW_YORK, amount=float("nan"), currency="USD", country="us"),
    ]
    folder = write_tables(spark, rows, [holder("u1"), holder("u2"), holder("u4")])
    return {r["trx_id"]: r for r in core.fraud_alerts(spark, folder).collect()}


def test_invalid_times_are_left_out(alerts):
    assert {"t09", "t10", "t11", "t12"}.isdisjoint(alerts)
    assert len(alerts) == 11


def test_iso_offset_is_converted_to_utc(alerts):
    assert str(alerts["t06"]["trx_at_utc"]) == "2026-11-05 10:00:00"


def test_impossible_travel_seoul_to_new_york(alerts):
    row = alerts["t02"]
    assert row["time_diff_minutes"] == 30
    assert row["distance_km"] == pytest.approx(11052.59, abs=0.05)
    assert row["speed_kmh"] == pytest.approx(row["distance_km"] * 2)
    assert row["is_impossible_travel"] and row["is_out_of_home_country"] and row["is_fraud_suspected"]


def test_sub_minute_gap_has_no_speed(alerts):
    row = alerts["t03"]
    assert row["time_diff_minutes"] == 0 and row["speed_kmh"] is None
    assert row["is_impossible_travel"] is False


def test_missing_or_swapped_point_has_no_distance(alerts):
    assert alerts["t04"]["distance_km"] is None
    assert alerts["t05"]["distance_km"] is None
    assert alerts["t05"]["is_impossible_travel"] is False


def test_truncated_minutes_and_small_amount_abroad(alerts):
    assert alerts["t07"]["time_diff_minutes"] == 6
    assert alerts["t07"]["is_out_of_home_country"] and not alerts["t07"]["is_fraud_suspected"]


def test_equal_times_are_ordered_by_id(alerts):
    assert alerts["t08"]["time_diff_minutes"] == 0
    assert alerts["t08"]["distance_km"] == 0.0 and alerts["t08"]["speed_kmh"] is None


def test_null_users_form_one_group(alerts):
    assert alerts["t14"]["time_diff_minutes"] == 60
    assert alerts["t14"]["user_home_country"] is None
    assert alerts["t14"]["is_out_of_home_country"] is False


def test_nan_amount_and_case_of_country(alerts):
    row = alerts["t15"]
    assert row["is_out_of_home_country"] is True
    assert row["is_fraud_suspected"] is False


def test_flags_never_null(alerts):
    for row in alerts.values():
        for flag in ("is_impossible_travel", "is_out_of_home_country", "is_fraud_suspected"):
            assert row[flag] in (True, False)
        if row["is_impossible_travel"]:
            assert row["is_fraud_suspected"]


def test_distance_symmetric_and_zero(spark):
    df = spark.createDataFrame([(37.5665, 126.978, 40.7128, -74.006)], "a double, b double, c double, d double")
    out = df.select(
        distance_km("a", "b", "c", "d").alias("ab"),
        distance_km("c", "d", "a", "b").alias("ba"),
        distance_km("a", "b", "a", "b").alias("zero"),
        distance_km(F.lit(None).cast("double"), "b", "c", "d").alias("null"),
    ).first()
    assert out["ab"] == pytest.approx(out["ba"]) and out["zero"] == 0.0 and out["null"] is None
    assert math.isclose(out["ab"], 11052.59, abs_tol=0.05)
