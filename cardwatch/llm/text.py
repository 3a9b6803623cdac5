"""Whole texts as arrays: words, word hashes and small chunks of an Arrow batch.

Words are the longest runs of characters other than space and the control
characters tab to carriage return.  In UTF-8 those six bytes occur only as
themselves, so texts are split as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Bytes of text turned into arrays at once, which take some fifty times as much memory;
# one longer text is a chunk of its own.
CHUNK_BYTES = 1 << 18


def use_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Bound the rows of an Arrow batch, so that long texts fit a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def chunks(ids: list, texts: list[str | None]) -> Iterator[tuple[list, list[bytes]]]:
    """Consecutive documents of about CHUNK_BYTES in UTF-8; a null text is empty."""
    some_ids, some, size = [], [], 0
    for key, text in zip(ids, texts, strict=True):
        data = (text or "").encode("utf-8", "surrogatepass")
        if some and size + len(data) > CHUNK_BYTES:
            yield some_ids, some
            some_ids, some, size = [], [], 0
        some_ids.append(key)
        some.append(data)
        size += len(data)
    if some:
        yield some_ids, some


def batch_chunks(batch: pa.RecordBatch, key: str, text: str) -> Iterator[tuple[list, list[bytes]]]:
    return chunks(batch.column(key).to_pylist(), batch.column(text).to_pylist())


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def multipliers(count: int, seed: int) -> np.ndarray:
    """Fixed odd 64-bit factors, equal on every machine."""
    steps = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


_BYTE_VALUES = multipliers(256, 1)
_PLACES = multipliers(64, 2)


def word_hashes(
    docs: list[bytes], between: np.ndarray = WHITE, first: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all ``docs``, and where each document's words start.

    ``between`` marks the bytes that separate words; a space must be one of them.
    With ``first``, only that many bytes at the beginning of a word count.
    The second array has one more entry than ``docs``; its last is the number of words.
    """
    data = np.frombuffer(b" " + b" ".join(docs) + b" ", dtype=np.uint8)
    white = between[data]
    starts = np.flatnonzero(white[:-1] & ~white[1:]) + 1
    ends = np.flatnonzero(~white[:-1] & white[1:]) + 1
    lengths = ends - starts
    doc_starts = np.cumsum([1] + [len(d) + 1 for d in docs])
    bounds = np.searchsorted(starts, doc_starts)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), bounds
    letters = np.flatnonzero(~white)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    longest = int(lengths.max())
    places = _PLACES if longest <= len(_PLACES) else multipliers(longest, 2)
    values = _BYTE_VALUES[data[letters]] * places[place]
    if first is not None:
        values[place >= first] = 0
        lengths = np.minimum(lengths, first)
    return mix(np.add.reduceat(values, firsts) + lengths.astype(np.uint64)), bounds


def sequence_hashes(words: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words, by the run's first word."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for offset, factor in enumerate(multipliers(length, seed)):
        total += words[offset : offset + count] * factor
    return mix(total)


def gram_frequencies(docs: list[bytes], bounds: np.ndarray | None, dims: int) -> np.ndarray:
    """A row of ``dims`` hashed frequencies of one to three bytes for each text.

    With ``bounds`` (increasing byte positions in the joined texts, each text
    followed by a space) a row stands for each stretch between two of them.  A row
    is the square root of shares, so that its length is 1, or 0 without any text.
    """
    data = np.frombuffer(b" ".join(docs) + b"  ", dtype=np.uint8)
    if bounds is None:
        bounds = np.cumsum([0] + [len(d) + 1 for d in docs])
    rows = len(bounds) - 1
    if rows <= 0:
        return np.zeros((0, dims), dtype=np.float32)
    codes = data.astype(np.uint32)
    one, two = codes[:-2], codes[:-2] * np.uint32(257) + codes[1:-1] + np.uint32(1000)
    three = two * np.uint32(263) + codes[2:]
    place = np.repeat(np.arange(rows, dtype=np.int64) * dims, np.diff(bounds))
    first, last = int(bounds[0]), int(min(bounds[-1], len(one)))
    counts = np.zeros(rows * dims)
    for grams in (one, two, three):
        slot = ((grams[first:last] * np.uint32(2654435761)) >> np.uint32(16)) % np.uint32(dims)
        counts += np.bincount(place[: last - first] + slot, minlength=rows * dims)
    counts = counts.reshape(rows, dims)
    total = counts.sum(axis=1, keepdims=True)
    return np.sqrt(counts / np.maximum(total, 1)).astype(np.float32)
