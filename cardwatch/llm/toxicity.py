"""Toxicity of whole texts by a factorization machine over hashed terms.

Every distinct term of a text that is not too rare to learn from has a weight and a
short vector; the products of the vectors score pairs of terms.  An insult beside the mention of a group then
counts for more than the two alone, which additive weights can't express.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.labelled import labelled_sample
from cardwatch.llm.text import batch_chunks, chunks, mix, use_small_batches, word_hashes

TERM_BITS = 18
FACTORS = 6
SAMPLE_ROWS = 12_000
SAMPLE_BYTES = 100_000_000
# Besides whole words, their beginnings of so many bytes are terms, which inflected forms share.
STEM_BYTES = (4, 5)
# Terms in fewer texts than this are not learned.
LEAST_TEXTS = 3

# Everything in ASCII but letters separates terms.
BETWEEN = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def text_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of each text, joined, and where each text's terms start."""
    lower, found = [t.lower() for t in texts], []
    for kind, first in enumerate((None, *STEM_BYTES)):
        words, bounds = word_hashes(lower, BETWEEN, first)
        text = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(bounds))
        terms = mix(words + np.uint64(kind)) >> np.uint64(64 - TERM_BITS)
        found.append((text << TERM_BITS) | terms.astype(np.int64))
    both = np.unique(np.concatenate(found))
    return both & ((1 << TERM_BITS) - 1), np.searchsorted(both >> TERM_BITS, np.arange(len(texts) + 1))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the rows between bounds; an empty stretch gives zero."""
    total = np.zeros((len(bounds) - 1, *values.shape[1:]))
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        total[full] = np.add.reduceat(values, bounds[:-1][full], axis=0)
    return total


@dataclass
class FactorizationMachine:
    """``place`` gives each hashed term its row in ``weights`` and ``factors``, or -1."""

    bias: float
    place: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def rows(self, terms: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The model's rows for the texts' terms, and where each text's rows start."""
        found = self.place[terms]
        known = found >= 0
        return found[known], np.concatenate([[0], np.cumsum(known)])[bounds]

    def parts(self, rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The log-odds of each text, its summed factors and the scale of its pairs."""
        scale = 1 / np.sqrt(np.maximum(np.diff(bounds), 1))
        own = self.factors[rows]
        joint = _sums(own, bounds)
        pairs = (joint**2 - _sums(own**2, bounds)).sum(axis=1) / 2
        return self.bias + _sums(self.weights[rows], bounds) + pairs * scale, joint, scale

    def scores(self, texts: list[bytes]) -> np.ndarray:
        odds, _, _ = self.parts(*self.rows(*text_terms(texts)))
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def fit(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 12, rate: float = 0.1, decay: float = 1e-3,
        sparsity: float = 3e-4, seed: int = 7) -> FactorizationMachine:
    """Learn weights and factors from term lists and labels 0 or 1 by adaptive gradient steps.

    Without both labels among the rows, every text gets the odds of an even chance
    (no rows) or of the smoothed share of the label (one label only).
    """
    random = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    place = np.full(1 << TERM_BITS, -1, dtype=np.int32)
    model = FactorizationMachine(float(np.log(share / (1 - share))), place, np.zeros(0), np.zeros((0, FACTORS)))
    if len(np.unique(labels)) < 2:
        return model
    kept = np.flatnonzero(np.bincount(np.concatenate(texts), minlength=1 << TERM_BITS) >= LEAST_TEXTS)
    place[kept] = np.arange(len(kept))
    size = len(kept)
    model.weights, model.factors = np.zeros(size), random.normal(0, 0.02, (size, FACTORS))
    seen_w, seen_f = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2)
    texts = [model.rows(t, np.array([0, len(t)]))[0] for t in texts]
    step, last = 0, np.zeros(size, dtype=np.int64)

    def shrink(some: np.ndarray) -> None:
        """Pull terms to zero for all steps since they last moved, so that rare ones need a strong tie to the label."""
        idle = step - last[some]
        pull = rate * sparsity * idle / np.sqrt(seen_w[some])
        model.weights[some] = np.sign(model.weights[some]) * np.maximum(np.abs(model.weights[some]) - pull, 0)
        model.factors[some] *= np.exp(-0.2 * rate * decay * idle[:, None] / np.sqrt(seen_f[some]))
        last[some] = step

    for _ in range(epochs):
        order = random.permutation(len(texts))
        for part in np.array_split(order, max(1, len(order) // 64)):
            rows = np.concatenate([texts[i] for i in part])
            bounds = np.cumsum([0] + [len(texts[i]) for i in part])
            # Only the terms of these texts move.
            used, at = np.unique(rows, return_inverse=True)
            step += 1
            shrink(used)
            odds, joint, scale = model.parts(rows, bounds)
            error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[part]
            model.bias -= 0.02 * float(error.mean())
            text = np.repeat(np.arange(len(part)), np.diff(bounds))
            by_weight = np.bincount(at, error[text], len(used)) / len(part)
            pull = (error * scale)[text, None] * (joint[text] - model.factors[rows])
            by_factor = np.stack([np.bincount(at, pull[:, k], len(used)) for k in range(FACTORS)], axis=1) / len(part)
            seen_w[used] += by_weight**2
            seen_f[used] += by_factor**2
            model.weights[used] -= rate * by_weight / np.sqrt(seen_w[used])
            model.factors[used] -= 0.2 * rate * by_factor / np.sqrt(seen_f[used])
    shrink(np.arange(size))
    return model


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    sample_rows: int = SAMPLE_ROWS, sample_bytes: int = SAMPLE_BYTES,
) -> FactorizationMachine:
    """A model learned from at most ``sample_rows`` of the documents that ``labels`` marks 0 or 1.

    Their texts have at most ``sample_bytes`` together: where documents are long, fewer of
    them are learned from, each as a whole.  Without any, every text gets an even chance.
    """
    use_small_batches(docs.sparkSession)

    def terms(batches):
        for batch in batches:
            for marks, texts in chunks(batch.column("_label").to_pylist(), batch.column("_text").to_pylist()):
                found, bounds = text_terms(texts)
                parts = [found[a:b].astype(np.int32).tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary()), pa.array(marks, pa.int32())], ["terms", "label"])

    sample = labelled_sample(docs, labels.withColumn(label, F.col(label).cast("int")), key, text, label, sample_rows, sample_bytes)
    rows = sorted(sample.mapInArrow(terms, "terms binary, label int").collect())
    return fit([np.frombuffer(r.terms, dtype=np.int32) for r in rows], np.array([r.label for r in rows], dtype=float))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score``, the probability that a whole text is toxic.

    Null, empty and blank texts have no terms and get the model's base rate.
    Repeated rows are scored each; other columns are not looked at.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            kind = batch.schema.field("_id").type
            for ids, texts in batch_chunks(batch, "_id", "_text"):
                score = shared.value.scores(texts)
                yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(score, pa.float64())], ["_id", "score"])

    source = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    return source.mapInArrow(run, f"_id {source.schema['_id'].dataType.simpleString()}, score double").withColumnRenamed("_id", key)
