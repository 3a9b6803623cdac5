"""Plant known impossible-travel cases into a payment table, with a label.

Rows with a valid time are put in one global order.  ``n`` anchors are picked
by a seeded hash, and each anchor's next row in that order is overwritten with
a payment by the anchor's user ``minutes`` later in New York, for a large USD
amount from a new device.  The row count stays; ``is_planted`` marks the
overwritten rows, so what the rules catch can be measured.

Nothing here sorts or shuffles the whole table.  Anchors are the first rows by
hash.  An anchor's successor is the next row of its hour, or else the first row
of the next hour that has any, so each row is compared with the anchors of its
own hour only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import rules
from cardwatch.functions.geo import distance_km
from cardwatch.functions.times import parse_utc
from cardwatch.session import materialized

# The planted payment: where, in which currency and for how much.
PLANTED_COUNTRY = "US"
PLANTED_CURRENCY = "USD"
PLANTED_AMOUNT = 4999.99
PLANTED_LAT = 40.7128
PLANTED_LON = -74.0060
# Rows looked at first for each anchor needed, and how many times more if they are too few.
SPARE_ANCHORS = 10
PLANTED_AGENT = "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 planted-case"


def _successors(valid: DataFrame, anchors: DataFrame) -> DataFrame:
    """``anchors`` with ``_next``, the key of the next row in the order; the last row has none and drops out."""
    slot = F.date_trunc("hour", "_t")
    anchors = F.broadcast(anchors.withColumn("_slot", F.date_trunc("hour", "_at")))
    same = valid.select(slot.alias("_slot"), "_key").join(anchors, "_slot").where(F.col("_key") > F.col("_akey"))
    # One row for each hour that has payments.
    firsts = valid.groupBy(slot.alias("_later")).agg(F.min("_key").alias("_key"))
    later = firsts.join(anchors, F.col("_later") > F.col("_slot"))
    found = reduce(DataFrame.unionByName, [df.select("_key", *[c for c in anchors.columns if c != "_slot"]) for df in (same, later)])
    return found.groupBy(*[c for c in found.columns if c != "_key"]).agg(F.min("_key").alias("_next"))


def plant_travel_cases(raw: DataFrame, n: int = 5, seed: int = 0, minutes: int = 30) -> DataFrame:
    """Every input row, with ``n`` anchors' successors overwritten and ``is_planted`` added.

    Rows are ordered by time and id, then by a hash of all columns.  Exact copies stand next to
    each other: the last one is the anchor, and only one is overwritten.  Fewer cases are planted
    where too few rows can be anchors, or where one anchor would be overwritten for another.
    """
    cols = raw.columns
    rows = raw.withColumn("_t", parse_utc("trx_at")).withColumn("_key", F.struct("_t", "trx_id", F.xxhash64(*cols).alias("row")))
    valid = rows.where(F.col("_t").isNotNull())

    # An anchor's user must not pay again before the planted time, and the anchor must be
    # too far off to travel, or the planted row would be compared with another payment.
    planted_at = F.col("_at") + F.make_dt_interval(mins=F.lit(minutes))
    away = distance_km("merchant_lat", "merchant_lon", F.lit(PLANTED_LAT), F.lit(PLANTED_LON))
    far = valid.where(F.coalesce(away > rules.MAX_KMH * minutes / 60, F.lit(True))).select(
        F.col("_key").alias("_akey"), F.xxhash64(F.lit(seed), "_key.row").alias("_h"), F.col("user_id").alias("_auser"),
        F.col("_t").alias("_at"), F.col("user_agent").alias("_aagent"),
    )
    share = SPARE_ANCHORS * (n + 1) / max(valid.count(), 1)
    while True:
        # Hashes are spread evenly, so the rows below a bound are a share of all, found without sorting.
        likely = far if share >= 1 else far.where(F.col("_h") < F.lit(int((share - 0.5) * 2**64)))
        busy = (
            valid.join(likely, F.col("user_id").eqNullSafe(F.col("_auser")) & (F.col("_key") > F.col("_akey")) & (F.col("_t") <= planted_at))
            .select("_akey").distinct()
        )
        # The n + 1 rows first by seeded hash; one may be the last row.
        free = likely.join(busy, "_akey", "left_anti").distinct()
        candidates = materialized(free.orderBy("_h", "_akey").limit(n + 1), "anchors")
        # Where users are so busy that too few are left, more rows are looked at, up to all.
        if candidates.count() > n or share >= 1:
            break
        share *= SPARE_ANCHORS
    anchors = materialized(_successors(valid, candidates).orderBy("_h", "_akey").limit(n), "successors")
    # An anchor that is itself overwritten by another anchor is dropped.
    anchors = anchors.join(anchors.select(F.col("_next").alias("_akey")), "_akey", "left_anti")
    agent = F.when(
        F.coalesce(F.col("_aagent") == F.lit(PLANTED_AGENT), F.lit(False)),
        F.concat(F.lit(PLANTED_AGENT), F.lit(" 2")),
    ).otherwise(F.lit(PLANTED_AGENT))
    plants = F.broadcast(anchors.select(
        F.col("_next").alias("_pkey"),
        F.col("_auser").alias("_puser"),
        F.date_format(F.col("_at") + F.make_dt_interval(mins=F.lit(minutes)), "yyyy-MM-dd HH:mm:ss").alias("_ptime"),
        agent.alias("_pagent"),
    ))
    # Few rows have a planted key; only these are shuffled, to take one of equal copies.
    joined = rows.join(plants, F.col("_key") == F.col("_pkey"), "left")
    copy = F.row_number().over(Window.partitionBy("_pkey").orderBy("_key"))
    planted = joined.where(F.col("_pkey").isNotNull()).withColumn("is_planted", copy == 1)
    replaced = {
        "user_id": F.col("_puser"),
        "trx_at": F.col("_ptime"),
        "merchant_country": F.lit(PLANTED_COUNTRY),
        "currency": F.lit(PLANTED_CURRENCY),
        "amount": F.lit(PLANTED_AMOUNT),
        "merchant_lat": F.lit(PLANTED_LAT),
        "merchant_lon": F.lit(PLANTED_LON),
        "user_agent": F.col("_pagent"),
    }
    out = [F.when(F.col("is_planted"), replaced[c]).otherwise(F.col(c)).alias(c) if c in replaced else F.col(c) for c in cols]
    untouched = joined.where(F.col("_pkey").isNull()).select(*cols, F.lit(False).alias("is_planted"))
    return untouched.unionByName(planted.select(*out, "is_planted"))
