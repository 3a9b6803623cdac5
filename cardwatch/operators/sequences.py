"""Per-user sequence features: new devices, hourly velocity, sessions, transitions.

All of them order a user's payments as :mod:`cardwatch.operators.movement`
does and work on stretches of time of a user, so one account with a large share
of the payments never lands on one task in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.movement import order_columns, with_previous

# What tells a user's payments apart that are equal in time, id, place and amount.
DEVICE_ORDER = ("card_number", "ip_address", "user_agent")


def with_new_device(staged: DataFrame) -> DataFrame:
    """Flag a user's first payment from a device string not seen before.

    Not on a user's first payment; NULL agents are never new and never seen.
    Of exact copies only the first is new, which is the one whose previous payment
    is not a copy.  The previous payment comes along, found in the same shuffle.
    """
    order = [F.col(c).asc_nulls_first() for c in [*order_columns(staged), *DEVICE_ORDER, "prev_trx_at"]]
    of_device = Window.partitionBy("user_id", "_span", "user_agent").orderBy(*order)
    rows = with_previous(staged, tie_break=DEVICE_ORDER, keep_span=True).withColumn("_first", F.row_number().over(of_device) == 1)
    # Where a history is cut into days, a device may have been seen on an earlier one.
    daily = F.col("_span").isNotNull() & F.col("_first") & F.col("user_agent").isNotNull()
    by_day = Window.partitionBy("user_id", "user_agent").orderBy("_span")
    rows = rows.where(~daily).unionByName(rows.where(daily).withColumn("_first", F.row_number().over(by_day) == 1))
    is_new = F.col("_first") & F.col("user_agent").isNotNull() & F.col("prev_trx_at").isNotNull()
    return rows.withColumn("is_new_device", is_new).drop("_first", "_span")


def velocity(staged: DataFrame, seconds: int = 3600) -> DataFrame:
    """Payments and amount of the same user in the ``seconds`` up to each payment.

    Rows at equal time see each other.  Payments are first summed per user and
    second, so that no window frame holds more than ``seconds`` + 1 sums.  Time is
    cut into stretches of that length; each sum is also copied into the next
    stretch, so every frame is complete inside one.
    """
    timed = staged.withColumn("_ts", F.unix_seconds("trx_at_utc"))
    sums = timed.groupBy(F.col("user_id").alias("_uid"), F.col("_ts").alias("_at")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount")
    )
    own = F.floor(F.col("_at") / seconds)
    frame = Window.partitionBy("_uid", "_stretch").orderBy("_at").rangeBetween(-seconds, 0)
    totals = (
        sums.withColumn("_stretch", F.explode(F.array(own, own + 1)))
        .withColumn("payments_1h", F.sum("_n").over(frame))
        .withColumn("amount_1h", F.sum("_amount").over(frame))
        .where(F.col("_stretch") == own)
        .select("_uid", "_at", "payments_1h", "amount_1h")
    )
    same = timed["user_id"].eqNullSafe(totals["_uid"]) & (timed["_ts"] == totals["_at"])
    return timed.join(totals, same).drop("_uid", "_at", "_ts")


def with_run_start(df: DataFrame, key: str, time: str, gap_seconds: int) -> DataFrame:
    """Add ``run_start``, the first time of the run that a row belongs to.

    Rows of one ``key`` are in one run while each comes at most ``gap_seconds`` after the one
    before; rows at equal times always are.  Rows are sorted within each hour of a key only.
    What an hour needs to know of earlier ones comes from a row for each hour.
    """

    def apart(earlier: Column, later: Column) -> Column:
        return F.unix_micros(later) - F.unix_micros(earlier) > gap_seconds * 1_000_000

    in_hour = Window.partitionBy(key, "_hour").orderBy(time)
    rows = df.withColumn("_hour", F.date_trunc("hour", time)).withColumn("_before", F.lag(time).over(in_hour))
    rows = rows.withColumn("_start", F.when(apart(F.col("_before"), F.col(time)), F.col(time)))
    by_hour = Window.partitionBy(key).orderBy("_hour")
    hours = (
        rows.groupBy(key, "_hour").agg(F.min(time).alias("_first"), F.max(time).alias("_last"), F.max("_start").alias("_inner"))
        .withColumn("_before", F.lag("_last").over(by_hour))
        .withColumn("_opens", F.when(F.col("_before").isNull() | apart(F.col("_before"), F.col("_first")), F.col("_first")))
        .withColumn("_earlier", F.last(F.coalesce("_inner", "_opens"), ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1)))
        .select(key, "_hour", F.coalesce("_opens", "_earlier").alias("_carried"))
    )
    return (
        rows.withColumn("_latest", F.max("_start").over(in_hour)).join(hours, [key, "_hour"])
        .select(*df.columns, F.coalesce("_latest", "_carried").alias("run_start"))
    )


def sessions(staged: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each user's payments in sessions split by gaps over ``gap_seconds``."""
    known = staged.where(F.col("user_id").isNotNull()).select("user_id", "trx_at_utc", "merchant_country", "user_agent")
    runs = with_run_start(known, "user_id", "trx_at_utc", gap_seconds).withColumnRenamed("run_start", "session_start")
    return runs.groupBy("user_id", "session_start").agg(
        F.max("trx_at_utc").alias("session_end"),
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("merchant_country").alias("countries"),
        F.count_distinct("user_agent").alias("devices"),
    )


def country_transitions(hops: DataFrame) -> DataFrame:
    """Counts and median gap of each move from one merchant country to another."""
    moved = hops.where(
        F.col("prev_country").isNotNull()
        & F.col("merchant_country").isNotNull()
        & (F.col("prev_country") != F.col("merchant_country"))
    )
    return moved.groupBy("prev_country", "merchant_country").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("user_id").alias("users"),
        F.median("time_diff_minutes").cast("double").alias("median_minutes"),
    )
