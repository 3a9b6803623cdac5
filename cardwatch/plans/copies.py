"""Copies of the raw tables for development, without personal data."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import publishing
from cardwatch.operators.pseudonyms import pseudonymized
from cardwatch.session import scratch_path, use_utc
from cardwatch.sources import tables
from cardwatch.sources.schemas import RAW


def pseudonymized_dev_copy(
    spark: SparkSession, tables_dir: str, root: str | None = None, secret: str | None = None, namespace: str = "dev",
) -> DataFrame:
    """Copy all raw tables with pseudonyms for personal data; returns the copy of the payments.

    Joins and alert rules work on the copies as on the originals.  Copies are served in place of
    earlier ones only once all of them are written, so readers never see tables of two secrets for
    long or half a table; ``publishing.read_served`` reads them.  Without ``secret`` a new one is
    drawn and forgotten, and copies of different runs can't be joined.
    """
    use_utc(spark)
    root, secret = root or scratch_path(spark, "copies"), secret or secrets.token_hex(32)
    paths = {name: publishing.new_version_path(root, namespace, name) for name in RAW}
    for name, path in paths.items():
        pseudonymized(tables.read_raw(spark, tables_dir, name), secret).write.parquet(path)
    for name, path in paths.items():
        publishing.publish(spark, root, namespace, name, path)
    return publishing.read_served(spark, root, namespace, "card_payments")
