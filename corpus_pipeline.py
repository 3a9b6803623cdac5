"""Raw documents to training tokens: filter, remove duplicates and repeats, mix, encode.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the raw tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.bpe import encode_documents
from cardwatch.llm.jobs import LEAST_QUALITY, quality_model, read, vocabulary
from cardwatch.llm.mixing import mixed_documents
from cardwatch.llm.quality import good_documents
from cardwatch.llm.simhash import near_duplicates
from cardwatch.llm.substring_dedup import remove_repeats
from cardwatch.session import materialized


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return good_documents(docs, quality_model(docs, read(spark, sf_dir, "labels")), LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each SimHash group, the one with the smallest id.

    Every row counts by itself, also where rows repeat an id; a row without an id
    is kept only if no row of its group has one.
    """
    # Numbers are written down, so that they stay the same in both uses.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.monotonically_increasing_id().alias("number"))
    rows = materialized(rows, "numbered-documents")
    order = F.struct(F.col("row.doc_id").isNull().alias("missing"), F.col("row.doc_id").alias("id"), "number")
    found = near_duplicates(rows.select(order.alias("place"), F.col("row.text").alias("text")), key="place")
    dropped = found.where("place.number <> component_id.number").select("place.number")
    return rows.join(dropped, "number", "left_anti").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those with nothing left go.

    A text with repeats becomes its kept words joined by one space; others stay as they are.
    """
    found = remove_repeats(docs, carry=[c for c in docs.columns if c != "text"], as_they_are=True)
    length = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("carried.n_chars"))
    new = {"text": F.col("kept_text"), "n_chars": length}
    return found.where("n_removed < n_words OR n_words = 0").select(
        *[new.get(c, F.col(f"carried.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns]
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics get evener shares of the tokens."""
    return mixed_documents(docs).where("drawn").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text decoded from them."""
    return encode_documents(docs, vocabulary())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each is written to the shared folder and read by the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), name)
    return docs
