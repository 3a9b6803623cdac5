"""Holder snapshots as a stream, upserted into the current-holder table by user_id.

Each micro-batch keeps the latest snapshot per user of the batch and merges it
with the stored table: the snapshot with the greatest ``_loaded_at`` wins, so
the result does not depend on arrival order.  Each merge is written as a new
version named by its batch id, and a version is committed by appending it to
the version log, so a replayed batch rewrites its own version from the same
base and readers only ever see committed versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cardwatch.session import path_exists
from cardwatch.sources.schemas import CARD_HOLDERS

HOLDER_COLUMNS = ["user_id", "base_country", "created_at", "is_active", "user_grade", "_loaded_at"]

LOG_SCHEMA = StructType([
    StructField("batch_id", LongType(), False),
    StructField("version_path", StringType(), False),
])


def read_holder_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CARD_HOLDERS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def latest_per_user(snapshots: DataFrame) -> DataFrame:
    """The snapshot with the greatest load time per user; ties are copies."""
    rest = [c for c in HOLDER_COLUMNS if c != "user_id"]
    return (
        snapshots.groupBy("user_id")
        .agg(F.max_by(F.struct(*rest), F.col("_loaded_at")).alias("_s"))
        .select("user_id", *[F.col(f"_s.{c}").alias(c) for c in rest])
    )


def _committed(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    log_path = f"{table}/_versions"
    if not path_exists(spark, log_path):
        return None
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
    if before is not None:
        log = log.where(F.col("batch_id") < F.lit(before))
    row = log.agg(F.max_by("version_path", "batch_id").alias("v")).first()
    return row["v"] if row else None


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str) -> None:
    """Merge one micro-batch of snapshots into ``table`` as version ``batch_id``."""
    base = _committed(spark, table, before=batch_id)
    incoming = batch.where(F.col("user_id").isNotNull()).select(*HOLDER_COLUMNS)
    merged = incoming if base is None else spark.read.parquet(base).unionByName(incoming)
    version = f"{table}/v={batch_id}"
    latest_per_user(merged).write.mode("overwrite").parquet(version)
    spark.createDataFrame([(batch_id, version)], LOG_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(f"{table}/_versions")


def start_holder_upsert(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    spark = stream.sparkSession
    return (
        stream.writeStream.foreachBatch(lambda batch, batch_id: upsert_batch(spark, batch, batch_id, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_current_holders(spark: SparkSession, table: str) -> DataFrame:
    """The latest committed version of the holder table."""
    version = _committed(spark, table)
    if version is None:
        return spark.createDataFrame([], CARD_HOLDERS).select(*HOLDER_COLUMNS)
    return spark.read.parquet(version).select(*HOLDER_COLUMNS)
