"""Sketches against exact counts, card rings against a union-find, the learned score's accuracy."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cardwatch.plans import core, insight
from cardwatch.sources import tables
from tests.builders import holder, payment, write_tables


def _close(estimate: float, exact: int) -> bool:
    return abs(estimate - exact) <= 1 if exact < 20 else abs(estimate - exact) <= 0.05 * exact


def test_distinct_devices_within_error(spark, sf_mid):
    raw = tables.read_transactions(spark, sf_mid).where(F.col("user_id").isNotNull())
    exact = raw.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("user_agent").alias("d"),
        F.count_distinct("ip_address").alias("i"),
    )
    got = insight.approx_distinct_devices_per_user(spark, sf_mid).join(exact, "user_id").collect()
    assert got and all(r["payments"] == r["n"] for r in got)
    assert all(_close(r["est_devices"], r["d"]) and _close(r["est_ips"], r["i"]) for r in got)


def test_distinct_users_per_country_day_within_error(spark, sf_mid):
    staged = core.staged_payments(spark, sf_mid).where(F.col("user_id").isNotNull())
    exact = staged.groupBy("merchant_country", F.to_date("trx_at_utc").alias("trx_date")).agg(
        F.count_distinct("user_id").alias("d"))
    got = insight.approx_distinct_users_per_country_day(spark, sf_mid)
    joined = got.join(exact, [got["merchant_country"].eqNullSafe(exact["merchant_country"]),
                              got["trx_date"] == exact["trx_date"]]).collect()
    assert len(joined) == got.count()
    assert all(_close(r["est_users"], r["d"]) for r in joined)


def test_amount_quantiles_within_rank_error(spark, sf_mid):
    raw = tables.read_transactions(spark, sf_mid).where(F.col("amount").isNotNull())
    amounts = {}
    for r in raw.select(F.upper(F.trim("currency")).alias("c"), "amount").collect():
        amounts.setdefault(r["c"], []).append(r["amount"])
    for row in insight.approx_amount_quantiles_by_currency(spark, sf_mid).collect():
        values = sorted(amounts[row["currency"]])
        n = len(values)
        assert row["payments"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_card = {}
    for card, user in pairs:
        by_card.setdefault(card, set()).add(user)
    for users in by_card.values():
        if len(users) > 1:
            first, *rest = sorted(users)
            for u in rest:
                parent[find(u)] = find(first)
    groups = {}
    for card, users in by_card.items():
        if len(users) > 1:
            for u in users:
                groups.setdefault(find(u), set()).add(u)
    return {u: min(g) for g in groups.values() for u in g}


def test_card_rings_match_union_find(spark):
    # Made-up cards: a chain u1-u2-u3 over two cards, a pair u4-u5, and a loner.
    rows = [
        payment("r1", "u1", "2026-11-01 01:00:00", card="1111"),
        payment("r2", "u2", "2026-11-01 02:00:00", card="1111"),
        payment("r3", "u2", "2026-11-01 03:00:00", card="2222"),
        payment("r4", "u3", "2026-11-01 04:00:00", card="2222"),
        payment("r5", "u4", "2026-11-01 05:00:00", card="3333"),
        payment("r6", "u5", "2026-11-01 06:00:00", card="3333"),
        payment("r7", "u6", "2026-11-01 07:00:00", card="4444"),
        payment("r8", None, "2026-11-01 08:00:00", card="4444"),
    ]
    folder = write_tables(spark, rows, [holder("u1")])
    got = {r["user_id"]: r for r in insight.shared_card_rings(spark, folder).collect()}
    assert {u: r["component_id"] for u, r in got.items()} == _components(
        [(r[2], r[1]) for r in rows if r[1] is not None])
    assert got["u3"]["component_size"] == 3 and got["u3"]["shared_cards"] == 2
    assert got["u4"]["component_size"] == 2 and "u6" not in got


def test_card_rings_on_tables_match_union_find(spark, sf_mid):
    pairs = [
        (r[0], r[1]) for r in tables.read_transactions(spark, sf_mid)
        .where(F.col("card_number").isNotNull() & F.col("user_id").isNotNull())
        .select("card_number", "user_id").distinct().collect()
    ]
    got = {r["user_id"]: r["component_id"] for r in insight.shared_card_rings(spark, sf_mid).collect()}
    assert got == _components(pairs)


@pytest.mark.slow
def test_fraud_score_ranks_reported_payments(spark, sf_mid):
    scores = insight.fraud_report_classifier(spark, sf_mid)
    labels = insight.payment_features(spark, sf_mid).select("trx_id", "label")
    scored = scores.join(labels, "trx_id")
    assert scored.count() == scores.count()
    assert scores.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label").evaluate(scored)
    assert auc >= 0.85
