"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Candidates come from meet-in-the-middle ball hashing: every distinct
fingerprint emits all variants within half the allowed distance, and two
fingerprints within the whole distance always have a variant in common.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh64_intdigest

from cardwatch.llm.text import batch_chunks, use_small_batches
from cardwatch.operators.components import connected_components
from cardwatch.session import materialized

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; zero for a text without words.

    A-Z are lower-cased.  A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, repeated shingles counting each time.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words)), strict=False))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones, total = np.zeros(64, dtype=np.int64), 0
    while len(part := np.fromiter(islice(hashes, 1 << 14), dtype="<u8")):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and the fingerprint of each whole text, as a signed long."""
    use_small_batches(docs.sparkSession)

    def run(batches):
        for batch in batches:
            for ids, texts in batch_chunks(batch, "_id", "_text"):
                values = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, batch.schema.field("_id").type), pa.array(values.view(np.int64))],
                    ["_id", "_bits"],
                )

    source = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    return source.mapInArrow(run, f"_id {source.schema['_id'].dataType.simpleString()}, _bits long")


def _ball(radius: int) -> list[int]:
    """All signed 64-bit masks with at most ``radius`` bits set."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Groups of documents linked by fingerprints at most ``max_bits`` bits apart.

    Returns one row per document: ``key``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest key that can be reached over links.  Documents
    with equal fingerprints are one node, so thousands of copies cost no pairs.
    Null, empty and blank texts have fingerprint zero and link like any other.
    Rows with a repeated key are kept, each with its own fingerprint's group.
    An empty table gives an empty result; other columns are not looked at.
    """
    marked = materialized(fingerprints(docs, key, text, shingle_words), "fingerprints")
    nodes = marked.groupBy("_bits").agg(F.min("_id").alias("_node"))
    radius = (max_bits + 1) // 2
    ball = F.array(*[F.lit(m).cast("long") for m in _ball(radius)])
    variants = nodes.select(
        "_bits", F.explode(ball).alias("_mask")
    ).select("_bits", F.col("_bits").bitwiseXOR(F.col("_mask")).alias("_variant"))
    # A bucket holds at most the fingerprints of one ball, so its window stays small.
    bucket = Window.partitionBy("_variant")
    if 2 * radius == max_bits:
        # Any two members of a ball are within the distance: a star links them all.
        pairs = variants.withColumn("_other", F.min("_bits").over(bucket))
    else:
        pairs = variants.withColumn("_others", F.collect_list("_bits").over(bucket)).select(
            "_bits", F.explode("_others").alias("_other")
        )
    links = (
        pairs.where((F.col("_other") < F.col("_bits")))
        .select("_bits", "_other")
        .distinct()
        .where(F.bit_count(F.col("_bits").bitwiseXOR(F.col("_other"))) <= max_bits)
    )
    groups = connected_components(links, "_bits", "_other")
    rooted = nodes.join(groups, nodes["_bits"] == groups["node"], "left").select(
        "_bits", "_node", F.coalesce("component_id", "_bits").alias("_root")
    )
    smallest = rooted.groupBy("_root").agg(F.min("_node").alias("component_id"))
    classes = rooted.join(smallest, "_root").select("_bits", "component_id")
    return marked.join(classes, "_bits").select(
        F.col("_id").alias(key),
        F.lower(F.lpad(F.hex("_bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
