"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int, most_bytes: int | None = None
) -> DataFrame:
    """At most ``rows`` labelled documents as ``_text`` and ``_label``, chosen by a hash of their key.

    Rows without a key or a label are passed over.  Only the chosen keys, whose
    number is bounded, are sent to all tasks.

    With ``most_bytes``, a document is passed over if its text would bring the sample
    above that size; no text is cut.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    chosen = known.select(F.col(key).alias("_key"), F.col(label).alias("_label")).orderBy(F.xxhash64("_key"), "_key").limit(rows)
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    if most_bytes is not None:
        sizes = texts.join(F.broadcast(chosen.select("_key").distinct()), "_key").groupBy("_key").agg(
            F.sum(F.coalesce(F.octet_length("_text"), F.lit(0))).alias("size")
        )
        left, too_much = most_bytes, []
        for chosen_key, size in sizes.orderBy(F.xxhash64("_key"), "_key").collect():
            if size <= left:
                left -= size
            else:
                too_much.append((chosen_key,))
        if too_much:
            passed_over = docs.sparkSession.createDataFrame(too_much, sizes.select("_key").schema)
            chosen = chosen.join(F.broadcast(passed_over), "_key", "left_anti")
    return texts.join(F.broadcast(chosen), "_key").select("_text", "_label")
