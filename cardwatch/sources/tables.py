"""Reading raw tables and writing logs and marts.

Raw tables are read with their declared schema, so a card number never turns
into a number and a malformed file fails instead of silently changing type.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardwatch.sources.schemas import RAW

# CSV options that keep long user agents with commas, quotes and line breaks
# intact, and the spaces around values.  NULL is written as \N and empty text as
# "", so the two stay apart when read back.  Text that begins with a backslash
# gets a second one in the file, so a text value of \N is not taken for NULL.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\\N",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": ""}


def read_raw(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw table ``name`` from ``tables_dir`` with its declared schema."""
    schema = RAW[name]
    path = f"{tables_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    return spark.read.schema(schema).format(fmt).load(path)


def read_transactions(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_raw(spark, tables_dir, "card_payments", fmt)


def read_users(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_raw(spark, tables_dir, "card_holders", fmt)


def read_rates(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_raw(spark, tables_dir, "fx_quotes", fmt)


def read_reports(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_raw(spark, tables_dir, "fraud_reports", fmt)


def chronological(raw: DataFrame) -> DataFrame:
    """Order a raw payment log oldest first, by its time text and then its id."""
    return raw.orderBy(F.col("trx_at").asc_nulls_first(), F.col("trx_id").asc_nulls_first())


def _change_text(df: DataFrame, start: str, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` made to all text that begins with ``start``."""
    texts = [f.name for f in df.schema.fields if f.dataType == StringType()]
    return df.withColumns({c: F.when(F.col(c).startswith(start), change(F.col(c))).otherwise(F.col(c)) for c in texts})


def write_log_csv(raw: DataFrame, path: str) -> None:
    """Write a payment log as CSV with a header and no index column, oldest first.

    The global sort is a range exchange, so the part files hold consecutive,
    ordered ranges and the written files read back oldest first.
    """
    escaped = _change_text(chronological(raw), "\\", lambda text: F.concat(F.lit("\\"), text))
    writer = escaped.write.mode("overwrite")
    for key, value in CSV_WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_log_csv(spark: SparkSession, path: str, name: str = "card_payments") -> DataFrame:
    """Read a CSV log written by :func:`write_log_csv` with the declared raw schema."""
    reader = spark.read.schema(RAW[name])
    for key, value in CSV_READ_OPTIONS.items():
        reader = reader.option(key, value)
    return _change_text(reader.csv(path), "\\\\", lambda text: text.substr(F.lit(2), F.length(text)))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a Parquet table in full."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def mart_path(root: str, namespace: str, name: str) -> str:
    """Location of mart ``name`` in namespace ``namespace`` (such as dev or prod)."""
    return f"{root.rstrip('/')}/{namespace}/{name}"
