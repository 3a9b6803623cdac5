"""Small raw tables built in tests, written as Parquet with the declared schemas.

All ids, names, cards and addresses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from cardwatch.sources.schemas import CARD_HOLDERS, CARD_PAYMENTS, FRAUD_REPORTS, FX_QUOTES

PAYMENT_FIELDS = [f.name for f in CARD_PAYMENTS.fields]
HOLDER_FIELDS = [f.name for f in CARD_HOLDERS.fields]

SEOUL = (37.5665, 126.978)
BUSAN = (35.1796, 129.0756)
NEW_YORK = (40.7128, -74.006)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def payment(trx_id, user_id, trx_at, point=SEOUL, amount=10000.0, currency="KRW", country="KR",
            agent="agent-a", loaded="2026-11-02 00:10:00", card="4000000000000001", ip="10.0.0.1"):
    lat, lon = point if point is not None else (None, None)
    return (trx_id, user_id, card, "12/29", trx_at, amount, currency, country, lat, lon, ip, agent, ts(loaded))


def holder(user_id, country="KR", created="2024-01-01 00:00:00", grade="Normal", active=True,
           loaded="2026-10-31 00:05:00", name="Test User", email="user@example.com"):
    return (user_id, name, email, country, created, active, grade, ts(loaded))


def write_tables(spark, payments=(), holders=(), quotes=(), reports=(), folder: str | None = None) -> str:
    """Write the given rows as the four raw tables; returns the folder."""
    folder = folder or tempfile.mkdtemp(prefix="cardwatch-tables-")
    for name, schema, rows in [
        ("card_payments", CARD_PAYMENTS, payments),
        ("card_holders", CARD_HOLDERS, holders),
        ("fx_quotes", FX_QUOTES, quotes),
        ("fraud_reports", FRAUD_REPORTS, reports),
    ]:
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
