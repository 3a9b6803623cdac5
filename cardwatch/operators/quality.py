"""Data checks.  Each returns a small report table; only that report is collected.

Checks run as Spark aggregates: one pass for all NULL counts, one keyed
aggregate for uniqueness, one ``max`` for freshness.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.times import utc_time, whole_seconds

# Freshness limits in hours: above WARN_HOURS warns, above ERROR_HOURS is an error.
WARN_HOURS = 12
ERROR_HOURS = 24


def duplicate_keys(df: DataFrame, col: str, count_name: str = "occurrences") -> DataFrame:
    """Each non-NULL key occurring more than once, with its count; empty means pass."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def null_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: its NULL count and the total row count, in one pass."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stack = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                  for i, c in enumerate(cols)])
    )
    return agg.select(stack.alias("_r"), "_total").select(
        "_r.column_name",
        "_r.null_count",
        F.col("_total").alias("total_rows"),
        F.when(F.col("_r.null_count") == 0, "pass").otherwise("fail").alias("status"),
    )


def _status(failures: Column) -> Column:
    return F.when(failures == 0, "pass").otherwise("fail")


def declared_tests(alerts: DataFrame, unique: list[str], not_null: list[str],
                   name_col: str = "test_name") -> DataFrame:
    """Uniqueness and NULL tests over one table as a report of (name, column, failures, status)."""
    parts = []
    for c in unique:
        dup = duplicate_keys(alerts, c).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(dup.select(F.lit("unique").alias(name_col), F.lit(c).alias("column_name"), "failures"))
    nulls = null_counts(alerts, not_null).select(
        F.lit("not_null").alias(name_col), "column_name", F.col("null_count").alias("failures")
    )
    out = nulls
    for p in reversed(parts):
        out = p.unionByName(out)
    return out.withColumn("status", _status(F.col("failures")))


def _as_of_ts(as_of) -> Column:
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, dt.datetime):
        return F.lit(utc_time(as_of))
    if isinstance(as_of, dt.date):
        return F.lit(as_of).cast("timestamp")
    return F.to_timestamp(F.lit(str(as_of)))


def freshness(df: DataFrame, time_col, as_of=None, warn_hours: int = WARN_HOURS,
              error_hours: int = ERROR_HOURS, newest_name: str = "newest_at") -> DataFrame:
    """Age of the newest time; pass up to ``warn_hours``, warn up to ``error_hours``, else error.

    An empty table or one without any valid time is an error.
    """
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    newest = df.agg(F.max(t).alias(newest_name))
    age = whole_seconds(F.col(newest_name), _as_of_ts(as_of))
    status = (
        F.when(F.col(newest_name).isNull(), "error")
        .when(F.col("age_seconds") <= warn_hours * 3600, "pass")
        .when(F.col("age_seconds") <= error_hours * 3600, "warn")
        .otherwise("error")
    )
    return newest.withColumn("age_seconds", age).withColumn("status", status)
