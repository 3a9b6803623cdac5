"""Late and redelivered payments against what had arrived before them."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import arrivals, spans
from cardwatch.sources.schemas import CARD_PAYMENTS
from cardwatch.streaming import payments
from tests.builders import payment, ts


@pytest.mark.parametrize("most", [0, spans.MOST_ROWS])
@pytest.mark.parametrize("rows_at_once", [3, 10_000])
def test_previous_known_payment_equals_a_search_of_all_pairs(spark, monkeypatch, most, rows_at_once):
    monkeypatch.setattr(spans, "MOST_ROWS", most)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_at_once)
    pick = random.Random(5)
    rows = [
        (f"t{n:03}", f"u{pick.randrange(4)}", ts("2026-11-01 00:00:00") + dt.timedelta(hours=pick.randrange(200)), float(n),
         dt.date(2026, 11, 1) + dt.timedelta(days=pick.randrange(12)))
        for n in range(300)
    ]
    schema = "trx_id string, user_id string, trx_at_utc timestamp, merchant_lat double, arrival_date date"
    staged = spark.createDataFrame(rows, schema).withColumn("merchant_lon", F.lit(1.0))
    try:
        got = {r["trx_id"]: r["prev_lat"] for r in arrivals.with_previous_known(staged).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {}
    for trx_id, user, at, _, arrival in rows:
        known = [r for r in rows if r[1] == user and r[4] <= arrival and (r[2], r[0]) < (at, trx_id)]
        want[trx_id] = max(known, key=lambda r: (r[2], r[0]))[3] if known else None
    assert got == want


def test_many_load_dates_are_screened_in_one_pass(spark, monkeypatch):
    written = []
    write = payments._overwrite_partitions
    monkeypatch.setattr(payments, "_overwrite_partitions", lambda df, path, *parts: written.append(path) or write(df, path, *parts))
    rows = [payment(f"t{day}", "u1", f"2026-11-0{day} 09:00:00", loaded=f"2026-11-0{day + 1} 00:10:00") for day in range(1, 8)]
    state = tempfile.mkdtemp(prefix="cardwatch-stream-")
    payments.screen_arrivals(spark, spark.createDataFrame(rows, CARD_PAYMENTS), 0, state)
    assert written.count(f"{state}/alerts") == 1
    gaps = {r["trx_id"]: r["time_diff_minutes"] for r in payments.read_travel_alerts(spark, state).collect()}
    assert gaps == {"t1": None} | {f"t{day}": 1440 for day in range(2, 8)}
