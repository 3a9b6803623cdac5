"""Versioned mart tables with a served pointer.

Each build is written to a new version folder; it becomes the served version
only when a row naming it is appended to the mart's pointer log.  Appending a
file is the switch, so readers see either the old or the new version, never a
half-written one, and a failed check simply leaves the old pointer in place.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from cardwatch.session import path_exists

POINTER_SCHEMA = StructType([
    StructField("mart_name", StringType(), False),
    StructField("version_path", StringType(), False),
    StructField("published_at", TimestampType(), False),
])


def new_version_path(root: str, namespace: str, mart: str) -> str:
    """A fresh folder for one build of ``mart``; never reused."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root.rstrip('/')}/{namespace}/{mart}/v={stamp}-{uuid.uuid4().hex[:8]}"


def pointer_path(root: str, namespace: str) -> str:
    return f"{root.rstrip('/')}/{namespace}/_served"


def publish(spark: SparkSession, root: str, namespace: str, mart: str, version_path: str) -> None:
    """Make ``version_path`` the served version of ``mart`` by appending one pointer row."""
    row = spark.createDataFrame(
        [(mart, version_path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], POINTER_SCHEMA
    )
    row.coalesce(1).write.mode("append").parquet(pointer_path(root, namespace))


def served_version(spark: SparkSession, root: str, namespace: str, mart: str) -> str | None:
    """The version folder currently served for ``mart``, or None if none was published."""
    if not path_exists(spark, pointer_path(root, namespace)):
        return None
    log = spark.read.schema(POINTER_SCHEMA).parquet(pointer_path(root, namespace))
    latest = (
        log.where(F.col("mart_name") == F.lit(mart))
        .agg(F.max_by("version_path", "published_at").alias("v"))
        .first()
    )
    return latest["v"] if latest else None


def read_served(spark: SparkSession, root: str, namespace: str, mart: str) -> DataFrame | None:
    path = served_version(spark, root, namespace, mart)
    return spark.read.parquet(path) if path else None
