"""Structured Streaming jobs over the payment stream.

The stream is the raw payment log landing as files.  The rows of one UTC load
date are one arrival batch, in however many files and micro-batches they land.
Each job takes the streaming DataFrame from :func:`read_payment_stream`, an
output folder and a checkpoint folder, and runs until the files available are
processed.  Restarting with the same checkpoint resumes after the last committed
micro-batch: nothing is repeated or lost.

* :func:`start_travel_screen` compares each payment with the latest earlier
  payment of the same user seen so far.  Per-user state lives in two tables
  written by the job, so it survives restarts and executor loss and is never
  held whole by one task: each user's last payment on each day, and all others
  by payment day.
* :func:`start_hourly_counts` counts payments per hour and country with a
  48-hour watermark on payment time; late rows are counted apart.
* :func:`start_first_arrival` keeps the first arrival of every payment id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions import rules
from cardwatch.functions.times import parse_utc
from cardwatch.operators import arrivals, loads, movement, staging
from cardwatch.session import path_exists
from cardwatch.sources.schemas import CARD_PAYMENTS

# Rows whose payment time is more than this before the newest time seen on
# earlier load dates are dropped from the hourly counts.
LATE_HOURS = 48

# What is kept of the rows seen so far, with the load date they came with; the tables
# of the travel screen add the payment day and the micro-batch.
HISTORY_COLUMNS = [
    "trx_id", "user_id", "trx_at_utc", "amount", "currency", "merchant_country", "merchant_lat", "merchant_lon", "arrival_date",
]
HISTORY_SCHEMA = (
    "trx_id string, user_id string, trx_at_utc timestamp, amount double, currency string, merchant_country string,"
    " merchant_lat double, merchant_lon double, arrival_date date, trx_day date, batch_id long"
)
HISTORY_PARTS = ["arrival_date", "trx_day", "batch_id"]
LAST_PARTS = ["arrival_date", "batch_id"]

# Payments of one day and load date that go to one file.
MOST_IN_FILE = 1_000_000

# Users of a load that are sent to all tasks, to leave out the stored payments of others.
MOST_USERS = 2_000_000

COUNTS_SCHEMA = (
    "window_start timestamp, merchant_country string, arrival_date date, late boolean, payments long,"
    " newest timestamp, batch_id long"
)

TRAVEL_COLUMNS = [
    "trx_id", "user_id", "trx_at_utc", "arrival_date", "prev_trx_at",
    "time_diff_minutes", "distance_km", "speed_kmh", "is_impossible_travel",
]
TRAVEL_SCHEMA = (
    "trx_id string, user_id string, trx_at_utc timestamp, arrival_date date, prev_trx_at timestamp,"
    " time_diff_minutes long, distance_km double, speed_kmh double, is_impossible_travel boolean"
)


def read_payment_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw payment log landing in ``landing`` as a stream, with its declared schema."""
    reader = spark.readStream.schema(CARD_PAYMENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def store_arrivals(staged: DataFrame, history_path: str, lasts_path: str) -> None:
    """Store payments by payment day, and each user's last one of a day and load date apart from the others."""
    largest = staged.groupBy("arrival_date", "trx_day").count().agg(F.max("count")).first()[0] or 0
    # A day's rows go to as many tasks as their number asks for, not to a file from every task.
    piece = F.pmod(F.xxhash64("user_id"), F.lit(1 + largest // MOST_IN_FILE))
    dealt = staged.withColumn("_piece", piece).repartition("arrival_date", "trx_day", "_piece")
    in_day = Window.partitionBy("arrival_date", "trx_day", "_piece", "user_id").orderBy(
        *[F.col(c).asc_nulls_first() for c in movement.order_columns(staged)]
    )
    marked = dealt.withColumn("_is_last", F.lead(F.lit(True)).over(in_day).isNull()).drop("_piece")
    _overwrite_partitions(marked.where(~F.col("_is_last")).drop("_is_last"), history_path, *HISTORY_PARTS)
    _overwrite_partitions(marked.where(F.col("_is_last")).drop("_is_last"), lasts_path, *LAST_PARTS)


def screen_arrivals(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Add one micro-batch to the stored payments and screen the load dates it concerns.

    These are its own dates and any later ones already screened, which happens
    only if files come out of order.  A date is screened from all of its stored
    rows, whichever micro-batch brought them, so its results are always whole.
    A replayed micro-batch writes the same partitions again.
    """
    arrived = batch.where(F.col("user_id").isNotNull()).withColumn("arrival_date", F.to_date("_loaded_at"))
    staged = (
        staging.stage_transactions(arrived, keep=("arrival_date",)).select(*HISTORY_COLUMNS)
        .withColumn("trx_day", F.to_date("trx_at_utc")).withColumn("batch_id", F.lit(batch_id).cast("long"))
    )
    paths = f"{state_dir}/history", f"{state_dir}/last_payments"
    store_arrivals(staged, *paths)
    history, lasts = (spark.read.schema(HISTORY_SCHEMA).parquet(path) for path in paths)
    # Every load date has last payments.
    first = lasts.where(F.col("batch_id") == batch_id).agg(F.min("arrival_date")).first()[0]
    if first is not None:
        _overwrite_partitions(screen_from(history, lasts, first), f"{state_dir}/alerts", "arrival_date")


def screen_from(history: DataFrame, lasts: DataFrame, first: dt.date) -> DataFrame:
    """The rows of all load dates from ``first`` on with the movement since each user's previous payment.

    Of the payments that arrived before, those made on the same days as the new ones
    are read, and of all other days only the last one of each user.
    """
    is_new = F.col("arrival_date") >= F.lit(first)
    days = [r[0] for r in lasts.where(is_new).select("trx_day").distinct().collect()]
    new = history.where(is_new).unionByName(lasts.where(is_new))
    before = history.where(~is_new & F.col("trx_day").isin(days)).unionByName(lasts.where(~is_new))
    users = lasts.where(is_new).select(F.xxhash64("user_id").alias("_user")).distinct()
    # With more users than can be sent to all tasks, a load concerns most of them anyway.
    if users.count() <= MOST_USERS:
        before = before.join(F.broadcast(users), F.xxhash64("user_id") == F.col("_user"), "left_semi")
    rows = new.select(*HISTORY_COLUMNS).unionByName(before.select(*HISTORY_COLUMNS))
    moves = movement.with_movement(arrivals.with_previous_known(rows).where(is_new))
    return moves.select(*TRAVEL_COLUMNS[:-1], rules.impossible_travel("speed_kmh").alias("is_impossible_travel"))


def start_travel_screen(stream: DataFrame, state_dir: str, checkpoint: str) -> StreamingQuery:
    """Run the travel screen over the available files; results go to ``state_dir/alerts``."""
    spark = stream.sparkSession
    return (
        stream.writeStream.foreachBatch(lambda batch, batch_id: screen_arrivals(spark, batch, batch_id, state_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_travel_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """All screened payments; none if no valid payment has arrived yet."""
    path = f"{state_dir}/alerts"
    if not path_exists(spark, path):
        return spark.createDataFrame([], TRAVEL_SCHEMA)
    return spark.read.schema(TRAVEL_SCHEMA).parquet(path).select(*TRAVEL_COLUMNS)


def _batch_groups(batch: DataFrame, watermark_before) -> DataFrame:
    """Rows of one micro-batch counted per hour, country, arrival date and lateness.

    ``watermark_before`` maps each arrival date to the newest payment time seen
    before that date's rows arrived.  A row is late when its payment time is
    more than 48 hours before that.
    """
    rows = (
        batch.withColumn("trx_at_utc", parse_utc("trx_at"))
        .where(F.col("trx_at_utc").isNotNull())
        .withColumn("arrival_date", F.to_date("_loaded_at"))
    )
    mark = F.element_at(watermark_before, F.col("arrival_date")) - F.expr(f"INTERVAL {LATE_HOURS} HOURS")
    late = F.coalesce(F.col("trx_at_utc") < mark, F.lit(False))
    return rows.groupBy(
        F.date_trunc("hour", "trx_at_utc").alias("window_start"),
        F.col("merchant_country").cast("string").alias("merchant_country"),
        "arrival_date",
        late.alias("late"),
    ).agg(F.count(F.lit(1)).alias("payments"), F.max("trx_at_utc").alias("newest"))


def count_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Count one micro-batch into partition ``batch_id`` of ``out``.

    The watermark of a load date comes from the dates before it, so rows of one
    date share it, in however many micro-batches they land; load dates land in
    order.  The newest payment time of each date is read back from ``out`` (one
    small row per group), so the watermark survives restarts.  A replayed batch
    overwrites its own partition: nothing is counted twice.
    """
    spark = batch.sparkSession
    tops = batch.groupBy(F.to_date("_loaded_at").alias("arrival_date")).agg(F.max(parse_utc("trx_at")).alias("newest"))
    if path_exists(spark, out):
        stored = spark.read.schema(COUNTS_SCHEMA).parquet(out).where(F.col("batch_id") < batch_id)
        tops = tops.unionByName(stored.select("arrival_date", "newest"))
    by_date = (
        tops.where(F.col("newest").isNotNull())
        .groupBy("arrival_date").agg(F.unix_seconds(F.max("newest")).alias("newest")).orderBy("arrival_date").collect()
    )
    marks, newest = [], None
    for day, top in by_date:
        if newest is not None:
            marks += [F.lit(day), F.timestamp_seconds(F.lit(newest))]
        newest = top if newest is None else max(newest, top)
    watermark_before = F.create_map(*marks) if marks else F.create_map().cast("map<date,timestamp>")
    groups = _batch_groups(batch, watermark_before).withColumn("batch_id", F.lit(batch_id))
    _overwrite_partitions(groups, out, "batch_id")


def start_hourly_counts(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Count the available files batch by batch into ``out``, one partition per batch id.

    Spark's own watermark filter for a stateful aggregation uses the watermark
    of the batch before, so a row up to one batch behind the watermark would
    still be counted.  This job applies the watermark of the current batch
    itself inside ``foreachBatch``; its only state is the small table of
    per-batch group counts, and each batch is a distributed partial
    aggregation whose output is bounded by hours times countries.
    """
    return (
        stream.writeStream.foreachBatch(lambda batch, batch_id: count_batch(batch, batch_id, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """Payments per hour window and merchant country over all batches, late rows left out."""
    return (
        spark.read.schema(COUNTS_SCHEMA).parquet(out).where(~F.col("late"))
        .groupBy("window_start", "merchant_country")
        .agg(F.sum("payments").cast("long").alias("payments"))
    )


def read_late_rows(spark: SparkSession, out: str) -> DataFrame:
    """Rows dropped as late, per arrival date."""
    return (
        spark.read.schema(COUNTS_SCHEMA).parquet(out).where(F.col("late"))
        .groupBy("arrival_date").agg(F.sum("payments").cast("long").alias("dropped_rows"))
    )


def start_first_arrival(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep the first arrival within each micro-batch of every non-NULL payment id, one partition per batch id."""

    def keep_first(batch: DataFrame, batch_id: int) -> None:
        _overwrite_partitions(loads.first_per_id(batch).withColumn("batch_id", F.lit(batch_id)), out, "batch_id")

    return (
        stream.writeStream.foreachBatch(keep_first)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_first_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """The first arrival of every payment id over all micro-batches; later deliveries are left out."""
    return loads.first_per_id(spark.read.schema(CARD_PAYMENTS).parquet(out).drop("batch_id"))
