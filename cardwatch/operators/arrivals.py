"""Each payment against what was known of its user when it arrived.

Payments arrive late and are delivered again, so the one right before another in time may
have come after it.  All load dates are looked at in one pass: a user's payments are read in
order of time, and an earlier one is forgotten as soon as one follows that arrived before it,
since from then on that one is both nearer and known to everyone who could know the other.
What is remembered is at most one payment for each load date.

The history of a user with very many payments is cut into UTC days (see
:mod:`cardwatch.operators.spans`), each with carried rows for what is known from earlier days.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cardwatch.operators.movement import order_columns
from cardwatch.operators.spans import with_span

KNOWN = {"trx_at_utc": "prev_trx_at", "merchant_lat": "prev_lat", "merchant_lon": "prev_lon"}


def _look_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the values of the last row before each that had arrived by then; rows come sorted by user, span and time."""
    key, known, kept = None, [], None  # ``known``: load dates, ascending, with the place of the last row of each
    for batch in batches:
        rows = batch if kept is None else pa.Table.from_batches([kept, batch]).combine_chunks().to_batches()[0]
        users, spans, arrivals = batch["user_id"], batch["_span"].cast(pa.int32()), batch["arrival_date"].cast(pa.int32())
        places = []
        for place, (user, span, arrival) in enumerate(
            zip(users.to_pylist(), spans.to_pylist(), arrivals.to_pylist()), rows.num_rows - batch.num_rows
        ):
            if (user, span) != key:
                key, known = (user, span), []
            while known and known[-1][0] > arrival:
                known.pop()
            places.append(known[-1][1] if known else None)
            if known and known[-1][0] == arrival:
                known.pop()
            known.append((arrival, place))
        at = pa.array(places, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *[rows[c].take(at) for c in KNOWN]], names=[*batch.schema.names, *KNOWN.values()]
        )
        kept = rows.take(pa.array([place for _, place in known], pa.int64()))
        known = [(arrival, place) for place, (arrival, _) in enumerate(known)]


def _carried_rows(cut: DataFrame, order: list[str]) -> DataFrame:
    """For every day of a user, the last payments of earlier days that its own ones may have known."""
    last = cut.groupBy("user_id", "_span", "arrival_date").agg(F.max(F.struct(*order)).alias("_last"))
    days = cut.groupBy("user_id", F.col("_span").alias("_day")).agg(F.min("arrival_date").alias("_from"))
    # All of a day's payments know what arrived up to the first of them, so one row is enough for that.
    return (
        last.join(days, "user_id").where(F.col("_span") < F.col("_day"))
        .groupBy("user_id", "_day", F.greatest("arrival_date", "_from").alias("_by")).agg(F.max("_last").alias("_last"))
        .select("user_id", F.col("_day").alias("_span"), "_last.*", F.lit(True).alias("_carried"))
    )


def with_previous_known(payments: DataFrame) -> DataFrame:
    """Add time and point of the user's previous payment among those that arrived on the same or an earlier date.

    ``payments`` have a user, a time and an ``arrival_date``.  A redelivered exact copy
    follows its stored twin: of equal rows, earlier arrivals sort first.
    """
    order = [*order_columns(payments), "arrival_date"]
    spans = with_span(payments.select("user_id", *order), "user_id", "trx_at_utc")
    rows = spans.withColumn("_carried", F.lit(False)).unionByName(_carried_rows(spans.where(F.col("_span").isNotNull()), order))
    in_order = (
        rows.repartition("user_id", "_span")
        .sortWithinPartitions("user_id", "_span", *[F.col(c).asc_nulls_first() for c in order])
        .select("trx_id", "user_id", "trx_at_utc", "merchant_lat", "merchant_lon", "arrival_date", "_span", "_carried")
    )
    schema = StructType([*in_order.schema, *[StructField(p, in_order.schema[c].dataType) for c, p in KNOWN.items()]])
    return in_order.mapInArrow(_look_back, schema).where(~F.col("_carried")).drop("_span", "_carried")
