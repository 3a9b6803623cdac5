"""Named jobs over a folder of tables: each takes the session and the folder and returns a DataFrame.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding, label), each as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.bpe import encode_documents
from cardwatch.llm.embedding_dedup import linked_vectors
from cardwatch.llm.hard_negatives import hard_negatives
from cardwatch.llm.language import learn_languages, predict_languages
from cardwatch.llm.licenses import find_licenses
from cardwatch.llm.manifest import folded, leaf, proof_digest, with_proofs
from cardwatch.llm.mixing import mixed_documents
from cardwatch.llm.pieces import encode_pieces
from cardwatch.llm.quality import AttentionModel, learn_quality, score_quality
from cardwatch.llm.simhash import near_duplicates
from cardwatch.llm.substring_dedup import remove_repeats
from cardwatch.llm.topk import top_matches
from cardwatch.llm.toxicity import learn_toxicity, score_toxicity

VOCABULARY = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
# Documents that score below it are of poor quality.
LEAST_QUALITY = 0.3
LEAST_TOXICITY = 0.5


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(key: str, folds: int, number: int) -> Column:
    """Whether a row is in one of ``folds`` fixed parts of a table, by its key."""
    return F.crc32(F.col(key).cast("string")) % folds == number


def vocabulary(folder: str | None = None) -> str:
    """The text of the vocabulary file in ``folder`` or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def _judged(scores: DataFrame, least: float) -> DataFrame:
    return scores.select(
        "doc_id", fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out for measuring."""
    docs = read(spark, folder, "documents")
    model = learn_toxicity(docs, read(spark, folder, "labels").where(~fold("doc_id", 5, 0)))
    return _judged(score_toxicity(docs, model), LEAST_TOXICITY)


def quality_model(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """The model learned from all labels but the held-out fifth."""
    return learn_quality(docs, labels.where(~fold("doc_id", 5, 0)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out for measuring."""
    docs = read(spark, folder, "documents")
    return _judged(score_quality(docs, quality_model(docs, read(spark, folder, "labels"))), LEAST_QUALITY)


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of what is left."""
    found = remove_repeats(read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to draw so that sources, languages and topics get evener shares."""
    found = mixed_documents(read(spark, folder, "documents"), carry=["doc_id", "source", "lang"])
    return found.select("row.*", "topic", "tokens", "chance", "drawn")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents are or name."""
    return find_licenses(read(spark, folder, "documents"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of embeddings with equal labels."""
    return linked_vectors(read(spark, folder, "embeddings"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded texts."""
    return encode_documents(read(spark, folder, "documents"), vocabulary(), with_ids=False)


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    table = read(spark, folder, "embeddings")
    return top_matches(table, table.where("vec_id % 100 = 0"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of the documents is held out for measuring."""
    docs = read(spark, folder, "documents")
    found = predict_languages(docs, learn_languages(docs.where(~fold("doc_id", 3, 1))))
    return found.select("doc_id", fold("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents by SimHash."""
    return near_duplicates(read(spark, folder, "documents"))


def negatives_of_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, where every seventh has moved to the next of ten labels."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    table = read(spark, folder, "embeddings").withColumn("label", moved)
    return hard_negatives(table, table.where("vec_id % 50 = 0"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A digest and a proof for every document below one root, and whether the document at hand leads to it.

    For a fifth of the documents the text at hand is in lower case, so that proofs of
    changed documents are seen to fail.
    """
    docs = read(spark, folder, "documents")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    at_hand = F.when(fold("doc_id", 5, 0), leaf(*fields, F.translate("text", upper, upper.lower())))
    leaves = docs.select("doc_id", "source", leaf(*fields, F.col("text")).alias("leaf"), at_hand.alias("at_hand"))
    root = folded(F.coalesce("at_hand", "leaf"))
    found = with_proofs(leaves).select("doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), root.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Piece counts of all documents, with digests of their ids and of the decoded texts."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as file:
        return encode_pieces(read(spark, folder, "documents"), file.read(), with_ids=False)
