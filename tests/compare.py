"""Result comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ["card_payments", "card_holders", "fx_quotes", "fraud_reports", "payment_merchants", "declined_payments"]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if value is None:
        return "<null>"
    if isinstance(value, float):
        if math.isnan(value):
            return "<nan>"
        # Moved by far less than the last digit, so that values halfway between two roundings go the same way.
        return f"{value * (1 + 1e-12):.{digits}g}"
    if isinstance(value, (pd.Timestamp, dt.date)):
        return pd.Timestamp(value).tz_localize(None).isoformat()
    if isinstance(value, (list, np.ndarray)):
        return str([_norm(v, digits) for v in value])
    return str(value)


def rows_of(frame: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    frame = frame[columns].astype(object).where(frame[columns].notna(), None)
    return sorted(tuple(_norm(v, digits) for v in row) for row in frame.itertuples(index=False))


def assert_same_rows(spark_df, con, sql: str, digits: int = 9) -> int:
    """The Spark result and the SQL result hold the same rows, as multisets."""
    columns = spark_df.columns
    # As objects, so that a missing whole number doesn't turn the others into fractions.
    got = pd.DataFrame([tuple(r) for r in spark_df.collect()], columns=columns, dtype=object)
    found = con.execute(sql)
    want = pd.DataFrame(found.fetchall(), columns=[c[0] for c in found.description], dtype=object)
    got_rows, want_rows = rows_of(got, columns, digits), rows_of(want, columns, digits)
    if got_rows != want_rows:
        extra = [r for r in got_rows if r not in set(want_rows)][:5]
        missing = [r for r in want_rows if r not in set(got_rows)][:5]
        raise AssertionError(
            f"{len(got_rows)} rows vs {len(want_rows)} expected\nonly in Spark: {extra}\nonly in SQL: {missing}"
        )
    return len(got_rows)
