"""One account with most payments, loads in several files, far-off times and the machine's own time zone change no result."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardwatch.operators import fx, movement, quality, scoring, sequences, spans, staging
from cardwatch.plans import core, insight
from cardwatch.sources import tables
from cardwatch.sources.schemas import CARD_PAYMENTS
from cardwatch.streaming import payments
from tests.builders import NEW_YORK, SEOUL, payment, ts, write_tables


@pytest.mark.parametrize("most", [0, 100, spans.MOST_ROWS])
def test_previous_payment_of_a_dominant_user_equals_the_plain_window(spark, sf_small, monkeypatch, most):
    monkeypatch.setattr(spans, "MOST_ROWS", most)
    one_user = F.when(F.pmod(F.xxhash64("trx_id"), F.lit(3)) > 0, F.lit("u")).otherwise(F.col("user_id"))
    staged = core.staged_payments(spark, sf_small).withColumn("user_id", one_user)
    order = [F.col(c).asc_nulls_first() for c in movement.order_columns(staged)]
    plain = staged.withColumn("prev_trx_at", F.lag("trx_at_utc").over(Window.partitionBy("user_id").orderBy(*order)))
    cols = ["user_id", "trx_id", "trx_at_utc", "prev_trx_at"]
    got, want = movement.with_previous(staged).select(*cols), plain.select(*cols)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


@pytest.mark.parametrize("most", [0, spans.MOST_ROWS])
def test_new_devices_of_one_user_over_days(spark, monkeypatch, most):
    monkeypatch.setattr(spans, "MOST_ROWS", most)
    rows = [("01 09", "a"), ("01 10", "b"), ("01 11", "a"), ("02 09", "b"), ("02 10", None), ("03 09", "c"), ("03 09", "c"), ("04 09", "c")]
    staged = staging.stage_transactions(spark.createDataFrame(
        [payment(at, "u1", f"2026-11-{at}:00:00", agent=agent) for at, agent in rows], CARD_PAYMENTS))
    flagged = sequences.with_new_device(staged)
    assert sorted((r["trx_id"], r["is_new_device"]) for r in flagged.collect()) == [
        ("01 09", False), ("01 10", True), ("01 11", False), ("02 09", False), ("02 10", False), ("03 09", False), ("03 09", True), ("04 09", False)]
    # Device strings are wide: nothing is joined back by them.
    assert "SortMergeJoin" not in flagged._jdf.queryExecution().executedPlan().toString()


def test_scoring_works_its_features_out_once(spark, sf_small):
    features, calls = insight.payment_features(spark, sf_small), spark.sparkContext.accumulator(0)
    counted = F.udf(lambda x: calls.add(1) or x, "string")
    scored = scoring.train_and_score(features.withColumn("trx_id", counted("trx_id")), insight.SCORE_CUTOFF)
    assert scored.count() > 0 and calls.value == features.count()


def test_alert_fact_reads_only_what_it_needs(spark, sf_small, capsys):
    core.fraud_alerts(spark, sf_small).explain("formatted")
    schemas = [line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema")]
    assert schemas
    for name in ("user_agent", "ip_address", "card_number", "user_name", "email"):
        assert not any(name in line for line in schemas)


def test_closing_rate_holds_for_ever(spark):
    rows = [payment(f"t{i}", "u1", at, currency="USD", amount=2.0) for i, at in enumerate(
        ["2026-11-01 00:00:00", "2026-11-02 10:00:00", "2026-11-03 10:00:00", "9999-12-31 00:00:00"])]
    quotes = [("USD", 1300.0, "2026-11-02 09:00:00", ts("2026-11-02 09:01:00")), ("USD", 1400.0, "2026-11-03 10:00:00", ts("2026-11-03 10:01:00"))]
    folder = write_tables(spark, rows, quotes=quotes)
    staged = staging.stage_rates(tables.read_rates(spark, folder))
    got = {r["trx_id"]: r["amount_krw"] for r in fx.convert_as_of(core.staged_payments(spark, folder), staged).collect()}
    assert got == {"t0": None, "t1": 2600.0, "t2": 2800.0, "t3": 2800.0}


@pytest.fixture
def seoul_machine():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Seoul"
    time.tzset()
    yield
    if before is None:
        del os.environ["TZ"]
    else:
        os.environ["TZ"] = before
    time.tzset()


@pytest.mark.parametrize(("hours", "seconds", "status"), [(12, 0, "pass"), (12, 1, "warn"), (24, 0, "warn"), (24, 1, "error")])
def test_freshness_limits_in_utc_on_any_machine(spark, seoul_machine, hours, seconds, status):
    raw = spark.createDataFrame([("2026-11-30 10:00:00",)], "trx_at string")
    as_of = dt.datetime(2026, 11, 30, 10) + dt.timedelta(hours=hours, seconds=seconds)
    row = quality.freshness(raw, staging.parse_utc("trx_at"), as_of).first()
    assert (row["age_seconds"], row["status"]) == (hours * 3600 + seconds, status)


@pytest.mark.parametrize("screen", [True, False])
def test_a_load_in_three_files_with_restarts(spark, screen):
    # Two load dates; the second lands in three files, each read after a restart.
    day = "2026-11-03 00:10:00"
    loads = [
        [payment("a", "u1", "2026-11-01 09:00:00", SEOUL), payment("old", "u2", "2026-10-30 10:00:00", SEOUL)],
        [payment("b", "u1", "2026-11-02 10:00:00", NEW_YORK, loaded=day)],
        [payment("c", "u1", "2026-11-02 09:30:00", SEOUL, loaded=day), payment("late", "u2", "2026-10-30 08:00:00", loaded=day)],
        [payment("d", "u1", "2026-11-02 11:00:00", SEOUL, loaded=day)],
    ]
    root = tempfile.mkdtemp(prefix="cardwatch-stream-")
    for rows in loads:
        spark.createDataFrame(rows, CARD_PAYMENTS).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = payments.read_payment_stream(spark, f"{root}/landing")
        start = payments.start_travel_screen if screen else payments.start_hourly_counts
        start(stream, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    if screen:
        got = {r["trx_id"]: r["time_diff_minutes"] for r in payments.read_travel_alerts(spark, f"{root}/out").collect()}
        assert got == {"a": None, "old": None, "b": 30, "c": 1470, "d": 60, "late": None}
    else:
        # The watermark of the second load is 2026-10-30 09:00, from the first load alone.
        assert payments.read_hourly_counts(spark, f"{root}/out").agg(F.sum("payments")).first()[0] == 5
        assert [(r["dropped_rows"]) for r in payments.read_late_rows(spark, f"{root}/out").collect()] == [1]


def test_a_load_is_screened_without_reading_untouched_days(spark):
    root = tempfile.mkdtemp(prefix="cardwatch-stream-")

    def land(*rows):
        spark.createDataFrame(rows, CARD_PAYMENTS).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = payments.read_payment_stream(spark, f"{root}/landing")
        payments.start_travel_screen(stream, f"{root}/out", f"{root}/checkpoint").awaitTermination()

    land(payment("no user", None, "2026-11-01 09:00:00"))
    assert payments.read_travel_alerts(spark, f"{root}/out").count() == 0
    land(payment("a", "u1", "2026-11-01 09:00:00"), payment("b", "u1", "2026-11-01 23:00:00"), payment("c", "u1", "2026-10-01 23:00:00"))
    # The test makes these days unreadable: the next load must do without them.
    stored = [os.path.join(folder, name) for folder, _, names in os.walk(f"{root}/out/history") for name in names if name.endswith(".parquet")]
    for path in stored:
        with open(path, "wb") as file:
            file.write(b"unreadable")
    land(payment("d", "u1", "2026-11-02 01:00:00", NEW_YORK, loaded="2026-11-03 00:10:00"))
    got = {r["trx_id"]: (r["time_diff_minutes"], r["is_impossible_travel"]) for r in payments.read_travel_alerts(spark, f"{root}/out").collect()}
    assert stored and got == {"a": (43800, False), "b": (840, False), "c": (None, False), "d": (120, True)}
