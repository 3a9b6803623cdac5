"""Each payment against the same user's previous one: gap, distance, speed.

Payments of one user are ordered by time, then payment id (NULL first); rows
with NULL user_id form one group.  The remaining columns only break ties
between rows that share time and id, so results do not depend on input order.

Skew: one account can hold a large share of all payments, so the history of a
user with very many is cut into UTC days (see :mod:`cardwatch.operators.spans`).
Each of these days gets one carried row, the user's last payment of an earlier
day, so that its first payment still sees its true predecessor.  Carried rows
go after the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.geo import distance_km, speed_kmh, speed_kmh_seconds
from cardwatch.functions.times import whole_minutes, whole_seconds
from cardwatch.operators.spans import with_span

ORDER_COLUMNS = ["trx_at_utc", "trx_id"]
TIE_COLUMNS = ["merchant_country", "merchant_lat", "merchant_lon", "amount", "currency"]
PREVIOUS = {
    "trx_at_utc": "prev_trx_at",
    "merchant_country": "prev_country",
    "merchant_lat": "prev_lat",
    "merchant_lon": "prev_lon",
    "trx_id": "prev_trx_id",
}


def order_columns(df: DataFrame) -> list[str]:
    """Ordering of a user's payments: time, id, then tie breakers that are present."""
    return ORDER_COLUMNS + [c for c in TIE_COLUMNS if c in df.columns]


def _carried_rows(cut: DataFrame, key: str, cols: list[str], order: list[str]) -> DataFrame:
    """For every day of a key but its first, the key's last row of an earlier day."""
    last = cut.groupBy(key, "_span").agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_last"))
    by_day = Window.partitionBy(key).orderBy("_span")
    return (
        last.select(key, "_span", F.lag("_last").over(by_day).alias("_last"))
        .where(F.col("_last").isNotNull())
        .select(key, "_span", *[F.col(f"_last.{c}").alias(c) for c in cols], F.lit(True).alias("_carried"))
    )


def with_previous(staged: DataFrame, key: str = "user_id", tie_break: tuple[str, ...] = (), keep_span: bool = False) -> DataFrame:
    """Add the previous payment's time, country, point and id.

    All NULL on a user's first payment.  NULLs in the previous row are taken as
    they are.  An exact repeat follows its twin, so its previous values are its own.
    ``tie_break`` names extra columns that order rows equal in the usual ones,
    such as the arrival of a redelivered copy.  ``keep_span`` keeps the column
    ``_span``, by which further windows can go on without another shuffle.
    """
    order = order_columns(staged) + list(tie_break)
    carried = list(dict.fromkeys(order + list(PREVIOUS)))
    spans = with_span(staged, key, "trx_at_utc")
    rows = spans.withColumn("_carried", F.lit(False)).unionByName(
        _carried_rows(spans.where(F.col("_span").isNotNull()), key, carried, order), allowMissingColumns=True
    )
    in_order = Window.partitionBy(key, "_span").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    prev = F.lag(F.struct(*[F.col(c).alias(p) for c, p in PREVIOUS.items()])).over(in_order)
    return (
        rows.withColumn("_prev", prev)
        .where(~F.col("_carried"))
        .select(*staged.columns, *["_span"] * keep_span, *[F.col(f"_prev.{p}").alias(p) for p in PREVIOUS.values()])
    )


def with_movement(prev: DataFrame, resolution: str = "minute") -> DataFrame:
    """Add gap, distance and speed to the output of :func:`with_previous`.

    ``minute``: whole minutes, truncated; a gap under one minute has no speed.
    ``second``: whole seconds, a gap under one second counting as one.
    """
    km = distance_km("prev_lat", "prev_lon", "merchant_lat", "merchant_lon")
    if resolution == "minute":
        gap = whole_minutes("prev_trx_at", "trx_at_utc")
        return (
            prev.withColumn("time_diff_minutes", gap)
            .withColumn("distance_km", km)
            .withColumn("speed_kmh", speed_kmh("distance_km", "time_diff_minutes"))
        )
    if resolution == "second":
        gap = whole_seconds("prev_trx_at", "trx_at_utc")
        return (
            prev.withColumn("time_diff_seconds", gap)
            .withColumn("distance_km", km)
            .withColumn("speed_kmh", speed_kmh_seconds("distance_km", "time_diff_seconds"))
        )
    raise ValueError(f"resolution must be 'minute' or 'second', not {resolution!r}")
