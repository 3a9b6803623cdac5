"""Removal of passages that an earlier document already holds.

A passage is found by seed and extend.  Of every window of ``window`` words the
run of ``SEED_WORDS`` words with the smallest hash is the window's seed
(winnowing), so equal windows always have equal seeds, and only about one word
in five starts a seed.  Documents meet on seeds; where a seed is shared, the
match is extended to the left and right over all windows that have this seed,
and each window is compared as a whole.  Adjoining windows make up the maximal
repeat, whose words are removed.

Both comparisons are sums by key that Spark combines before the shuffle, so a
passage that a third of all documents hold costs no more than a rare one.  What
travels back to a document is not the list of its repeats but of what is its
own: seeds that no other document has, and windows it is the first to have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.text import (
    CHUNK_BYTES,
    batch_chunks,
    chunks,
    sequence_hashes,
    use_small_batches,
    word_hashes,
)

WINDOW = 13
SEED_WORDS = 5
# Stands for a missing key: the largest long.
NO_KEY = (1 << 63) - 1


def _windows(docs: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Words, word bounds of documents, and each window's first word, document and seed."""
    words, bounds = word_hashes(docs)
    count = max(0, len(words) - window + 1)
    doc_of_word = np.repeat(np.arange(len(docs)), np.diff(bounds))
    starts = np.flatnonzero(doc_of_word[:count] == doc_of_word[len(words) - count :])
    size = min(SEED_WORDS, window)
    seeds = sequence_hashes(words, size, 11)
    lowest = seeds[starts]
    for offset in range(1, window - size + 1):
        lowest = np.minimum(lowest, seeds[starts + offset])
    return words, bounds, starts, doc_of_word[starts], lowest


def _distinct(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.lexsort(columns[::-1])
    columns = tuple(c[order] for c in columns)
    if len(order) < 2:
        return columns
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return tuple(c[new] for c in columns)


def _shared(docs_of: np.ndarray, hashes: np.ndarray, own: pa.ListArray, rows: list[int]) -> np.ndarray:
    """Which hashes are absent from the list ``own`` of their document."""
    shared = np.ones(len(hashes), dtype=bool)
    bounds = np.searchsorted(docs_of, np.arange(len(rows) + 1))
    for doc, row in enumerate(rows):
        known = own[row].values
        if known is not None and len(known):
            part = slice(bounds[doc], bounds[doc + 1])
            shared[part] = ~np.isin(hashes[part], known.to_numpy(zero_copy_only=False).view(np.uint64))
    return shared


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[bytes]]]:
    """Chunks of (row numbers, texts) of a batch with packed texts."""
    rows, sizes = list(range(batch.num_rows)), batch.column("_size").to_pylist()
    packed = batch.column("_packed")
    start = 0
    while start < len(rows):
        end, total = start, 0
        while end < len(rows) and (end == start or total + sizes[end] <= CHUNK_BYTES):
            total += sizes[end]
            end += 1
        texts = [
            pa.decompress(packed[r].as_py(), decompressed_size=sizes[r], codec="zstd", asbytes=True) if sizes[r] else b""
            for r in rows[start:end]
        ]
        yield rows[start:end], texts
        start = end


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, carry: list[str] | None = None,
    as_they_are: bool = False,
) -> DataFrame:
    """Every document's text without the passages that a document with a smaller key holds.

    A word goes if it lies in a window of ``window`` consecutive words whose word
    sequence also starts in a document with a smaller key.  Windows are those of
    the whole input, not of what is left.  Of a passage that several documents
    share, the document with the smallest key keeps it.

    Returns ``key``, ``kept_text`` (the kept words joined by one space),
    ``n_words``, ``n_removed`` and ``repeats``, the removed stretches as an array
    of (first word, number of words).  Null, empty and blank texts have no words
    and give an empty text.  Texts with fewer words than ``window`` stay whole.
    ``key`` must be an integer.  Rows that repeat a key are one document, so they
    remove nothing from each other; rows without a key are one document after all
    others.  An empty table gives an empty result.  With ``as_they_are``, texts without
    repeats keep their white space, and null ones stay null.  Columns named in ``carry`` come
    along as the fields of a last column ``carried``, whatever their names; other
    columns are not looked at.
    """
    use_small_batches(docs.sparkSession)
    rest = F.struct(*[F.col(f"`{c}`") for c in carry]) if carry else F.lit(True)
    source = docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("_id"), F.col(text).alias("_text"), rest.alias("_rest")
    )
    rest_type = source.schema["_rest"].dataType.simpleString()

    def seeds(batches):
        for batch in batches:
            for ids, texts in batch_chunks(batch, "_id", "_text"):
                _, _, _, doc, seed = _windows(texts, window)
                doc, seed = _distinct(doc, seed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seed.view(np.int64)), pa.array(np.array(ids, dtype=np.int64)[doc])], ["seed", "_id"]
                )

    def pack(batches):
        for batch in batches:
            ids, at = batch.column("_id").to_pylist(), 0
            for some, texts in chunks(ids, batch.column("_text").to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(some, pa.int64()),
                        pa.array(
                            [
                                pa.compress(t, codec="zstd", asbytes=True) if known else None
                                for t, known in zip(texts, batch.column("_text").slice(at, len(some)).is_valid().to_pylist(), strict=True)
                            ],
                            pa.binary(),
                        ),
                        pa.array([len(t) for t in texts], pa.int64()),
                        batch.column("_rest").slice(at, len(some)),
                    ],
                    ["_id", "_packed", "_size", "_rest"],
                )
                at += len(some)

    def repeated(batch, rows, texts):
        """The windows of a chunk whose seed another document has, too."""
        words, bounds, starts, doc, seed = _windows(texts, window)
        shared = _shared(doc, seed, batch.column("_seeds"), rows)
        starts, doc = starts[shared], doc[shared]
        total = sequence_hashes(words, window, 13)
        return words, bounds, starts, doc, total[starts]

    def extend(batches):
        for batch in batches:
            ids = batch.column("_id").to_numpy()
            for rows, texts in _unpacked(batch):
                words, _, starts, doc, first = repeated(batch, rows, texts)
                # A second hash, so that unequal windows do not meet even in a very large corpus.
                second = sequence_hashes(words, window, 17)[starts] >> np.uint64(33)
                doc, first, second = _distinct(doc, first, second)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(first.view(np.int64)),
                        pa.array(second.astype(np.int32)),
                        pa.array(ids[np.array(rows)[doc]]),
                    ],
                    ["w1", "w2", "_id"],
                )

    def cut(batches):
        for batch in batches:
            ids = batch.column("_id")
            for rows, texts in _unpacked(batch):
                words, bounds, starts, doc, hashes = repeated(batch, rows, texts)
                again = starts[_shared(doc, hashes, batch.column("_firsts"), rows)]
                edge = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edge, again, 1)
                np.add.at(edge, again + window, -1)
                gone = np.cumsum(edge[:-1]) > 0
                out = {"id": [], "kept": [], "words": [], "removed": [], "repeats": []}
                for i, (row, data) in enumerate(zip(rows, texts, strict=True)):
                    mask = gone[bounds[i] : bounds[i + 1]]
                    if mask.any():
                        kept = data.split()
                        kept = b" ".join([kept[j] for j in np.flatnonzero(~mask)])
                    elif as_they_are:
                        kept = data if batch.column("_packed")[row].is_valid else None
                    else:
                        kept = b" ".join(data.split())
                    turns = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
                    out["id"].append(ids[row].as_py())
                    out["kept"].append(None if kept is None else kept.decode("utf-8", "surrogatepass"))
                    out["words"].append(len(mask))
                    out["removed"].append(int(mask.sum()))
                    out["repeats"].append(
                        [{"start": int(a), "words": int(b - a)} for a, b in zip(turns[::2], turns[1::2], strict=True)]
                    )
                span = pa.struct([("start", pa.int64()), ("words", pa.int64())])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(out["id"], pa.int64()),
                        pa.array(out["kept"], pa.string()),
                        pa.array(out["words"], pa.int64()),
                        pa.array(out["removed"], pa.int64()),
                        pa.array(out["repeats"], pa.list_(span)),
                        batch.column("_rest").slice(rows[0], len(rows)),
                    ],
                    ["_id", "kept_text", "n_words", "n_removed", "repeats", "carried"],
                )

    own_seeds = (
        source.select("_id", "_text").mapInArrow(seeds, "seed long, _id long")
        .groupBy("seed")
        .agg(F.min("_id").alias("_id"), F.max("_id").alias("_last"))
        .where("_id = _last")
        .groupBy("_id")
        .agg(F.collect_list("seed").alias("_seeds"))
    )
    packed = source.mapInArrow(pack, f"_id long, _packed binary, _size long, _rest {rest_type}")
    seeded = packed.join(own_seeds, "_id", "left")
    firsts = (
        seeded.mapInArrow(extend, "w1 long, w2 int, _id long")
        .groupBy("w1", "w2")
        .agg(F.min("_id").alias("_id"))
        .groupBy("_id")
        .agg(F.collect_list("w1").alias("_firsts"))
    )
    found = (
        seeded.join(firsts, "_id", "left")
        .mapInArrow(
            cut,
            "_id long, kept_text string, n_words long, n_removed long,"
            f" repeats array<struct<start: long, words: long>>, carried {rest_type}",
        )
        .withColumn("_id", F.nullif("_id", F.lit(NO_KEY)))
        .withColumnRenamed("_id", key)
    )
    return found if carry else found.drop("carried")
