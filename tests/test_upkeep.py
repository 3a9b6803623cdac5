"""Incremental upkeep against full rebuilds, and comparisons of stored versions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from pathlib import Path

import pytest

from cardwatch.operators import loads
from cardwatch.sources.schemas import  CARD_PAYMENTS
from tests.builders import BUSAN, NEW_YORK, SEOUL, holder, payment, ts

FIRST, SECOND, THIRD = (f"2026-11-0{d} 00:10:00" for d in (2, 3, 4))
ABROAD = {"amount": 2000.0, "currency": "USD", "country": "US"}
PAYMENTS = [
    payment("a1", "u1", "2026-11-01 09:00:00", SEOUL, loaded=FIRST),
    payment("a2", "u1", "2026-11-01 12:00:00", BUSAN, loaded=FIRST),
    payment("b1", "u2", "2026-11-01 10:00:00", SEOUL, loaded=FIRST),
    payment("d1", "u4", "2026-10-31 10:00:00", SEOUL, loaded=FIRST),
    # A late payment between a1 and a2, a corrected amount, one without a valid time or an id.
    payment("a3", "u1", "2026-11-01 10:00:00", NEW_YORK, **ABROAD, loaded=SECOND),
    payment("b1", "u2", "2026-11-01 10:00:00", SEOUL, amount=12345.0, loaded=SECOND),
    payment("c1", "u3", "not a time", loaded=SECOND),
    payment(None, "u1", "2026-11-01 10:30:00", loaded=SECOND),
    payment("b2", "u2", "2026-11-02 10:00:00", NEW_YORK, **ABROAD, loaded=SECOND),
    # The same again, one that loses its time, and one that moves to another user.
    payment("b2", "u2", "2026-11-02 10:00:00", NEW_YORK, **ABROAD, loaded=THIRD),
    payment("a3", "u1", "", NEW_YORK, **ABROAD, loaded=THIRD),
]
HOLDERS = [holder("u1"), holder("u2"), holder("u2", country="US", loaded="2026-11-05 00:05:00")]


def loaded_by(rows: list, day: str) -> list:
    return [r for r in rows if r[-1] < ts(f"{day} 23:59:59")]


def test_only_repeated_payments_are_shuffled(spark, monkeypatch, tmp_path):
    rows = [payment(f"p{i}", "u1", "2026-11-01 09:00:00", loaded=FIRST) for i in range(20)]
    spark.createDataFrame(rows, CARD_PAYMENTS).write.parquet(f"{tmp_path}/once")
    once = loads.latest_per_id(spark.read.parquet(f"{tmp_path}/once"))
    assert "Exchange" not in once._jdf.queryExecution().executedPlan().toString()
    again = spark.createDataFrame([*rows, payment("p3", "u1", "2026-11-01 09:00:00", amount=7.0, loaded=SECOND)], CARD_PAYMENTS)
    for most in (loads.MOST_REPEATED, 0):
        monkeypatch.setattr(loads, "MOST_REPEATED", most)
        latest = {r.trx_id: r.amount for r in loads.latest_per_id(again).collect()}
        assert len(latest) == 20 and latest["p3"] == 7.0
        assert {r.trx_id: r.amount for r in loads.first_per_id(again).collect()}["p3"] != 7.0
