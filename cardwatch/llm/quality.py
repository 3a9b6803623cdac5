"""Document quality by attention over passages, learned from labels of whole documents.

A document is a bag of passages.  Every passage is encoded; gated attention
learns which passages tell a document's label, and the classifier sees the
passages' mean under those weights.  No passage needs a label of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.labelled import labelled_sample
from cardwatch.llm.text import batch_chunks, chunks, gram_frequencies, use_small_batches

PASSAGE_BYTES = 600
DIMS = 256
HIDDEN = 24
SAMPLE_ROWS = 8_000
# Text to learn from; its encoded passages take 1.7 times as much memory in one process.
SAMPLE_BYTES = 100_000_000


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Encodable rows of all passages, and where each document's passages start.

    A document is divided evenly into passages of about PASSAGE_BYTES; one without
    any text has a single empty passage.
    """
    cuts, firsts, at = [], [0], 0
    for text in texts:
        parts = max(1, round(len(text) / PASSAGE_BYTES))
        cuts.append(at + (np.arange(parts) * (len(text) + 1)) // parts)
        firsts.append(firsts[-1] + parts)
        at += len(text) + 1
    return gram_frequencies(texts, np.concatenate([*cuts, [at]]), DIMS), np.array(firsts)


class AttentionModel:
    """Passage encoder, gated attention and classifier, with Adam steps on the log loss."""

    def __init__(self, share: float = 0.5, seed: int = 5):
        random = np.random.default_rng(seed)
        self.share = share
        shapes = {"encode": (DIMS, HIDDEN), "tanh": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "judge": (HIDDEN,)}
        self.weights = {k: random.normal(0, s[0] ** -0.5 * (4 if k == "encode" else 1), s) for k, s in shapes.items()}
        self.weights |= {"shift": np.zeros(HIDDEN), "bias": np.zeros(1)}
        self.learned = False

    def forward(self, rows: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
        w, bag = self.weights, np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        code = np.tanh(rows @ w["encode"] + w["shift"])
        tanh, gate = np.tanh(code @ w["tanh"]), 1 / (1 + np.exp(-(code @ w["gate"])))
        raw = (tanh * gate) @ w["attend"]
        raw = np.exp(raw - np.maximum.reduceat(raw, firsts[:-1])[bag])
        share = raw / np.add.reduceat(raw, firsts[:-1])[bag]
        mean = np.add.reduceat(code * share[:, None], firsts[:-1], axis=0)
        odds = mean @ w["judge"] + w["bias"]
        return {"bag": bag, "code": code, "tanh": tanh, "gate": gate, "share": share, "mean": mean, "odds": odds}

    def gradients(self, rows: np.ndarray, firsts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, x = self.weights, self.forward(rows, firsts)
        error = (1 / (1 + np.exp(-x["odds"])) - labels) / len(labels)
        by_mean = (error[:, None] * w["judge"])[x["bag"]]
        by_share = (by_mean * x["code"]).sum(axis=1)
        average = np.add.reduceat(by_share * x["share"], firsts[:-1])[x["bag"]]
        by_raw = x["share"] * (by_share - average)
        both = by_raw[:, None] * w["attend"]
        by_tanh = both * x["gate"] * (1 - x["tanh"] ** 2)
        by_gate = both * x["tanh"] * x["gate"] * (1 - x["gate"])
        by_code = by_mean * x["share"][:, None] + by_tanh @ w["tanh"].T + by_gate @ w["gate"].T
        by_code *= 1 - x["code"] ** 2
        return {
            "encode": rows.T @ by_code, "shift": by_code.sum(axis=0), "tanh": x["code"].T @ by_tanh,
            "gate": x["code"].T @ by_gate, "attend": (x["tanh"] * x["gate"]).T @ by_raw,
            "judge": x["mean"].T @ error, "bias": error.sum(keepdims=True),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 15, rate: float = 0.004) -> None:
        random = np.random.default_rng(1)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(bags))
            for part in np.array_split(order, max(1, len(order) // 64)):
                step += 1
                rows = np.concatenate([bags[i] for i in part])
                firsts = np.cumsum([0] + [len(bags[i]) for i in part])
                for k, g in self.gradients(rows, firsts, labels[part]).items():
                    g = g + 1e-4 * self.weights[k]
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    slope = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] = self.weights[k] - rate * slope
        self.learned = True

    def scores(self, texts: list[bytes]) -> np.ndarray:
        if not self.learned:
            return np.full(len(texts), self.share)
        return 1 / (1 + np.exp(-np.clip(self.forward(*passages(texts))["odds"], -50, 50)))


def learn_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    sample_rows: int = SAMPLE_ROWS, sample_bytes: int = SAMPLE_BYTES,
) -> AttentionModel:
    """A model learned from at most ``sample_rows`` of the documents that ``labels`` marks 0 or 1.

    Their texts have at most ``sample_bytes`` together: where documents are long, fewer
    are learned from, each as a whole.

    Without both labels among them, every text gets one score: the smoothed share
    of label 1, or an even chance if there are no labelled documents.
    """
    use_small_batches(docs.sparkSession)

    def encode(batches):
        for batch in batches:
            for marks, texts in chunks(batch.column("_label").to_pylist(), batch.column("_text").to_pylist()):
                rows, firsts = passages(texts)
                parts = [rows[a:b].tobytes() for a, b in zip(firsts, firsts[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary()), pa.array(marks, pa.int32())], ["bag", "label"])

    sample = labelled_sample(docs, labels.withColumn(label, F.col(label).cast("int")), key, text, label, sample_rows, sample_bytes)
    found = sorted(sample.mapInArrow(encode, "bag binary, label int").collect())
    marks = np.array([r.label for r in found], dtype=float)
    model = AttentionModel(float((marks.sum() + 1) / (len(marks) + 2)))
    if len(np.unique(marks)) == 2:
        model.fit([np.frombuffer(r.bag, dtype=np.float32).reshape(-1, DIMS) for r in found], marks)
    return model


def score_quality(docs: DataFrame, model: AttentionModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score``, the probability that a whole text is of good quality.

    Null and empty texts are one empty passage and get that passage's score.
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


def good_documents(docs: DataFrame, model: AttentionModel, least: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns."""
    spark = docs.sparkSession
    use_small_batches(spark)
    shared = spark.sparkContext.broadcast(model)
    place = docs.columns.index(text)

    def run(batches):
        for batch in batches:
            rows = range(batch.num_rows)
            good = [shared.value.scores(texts) >= least for _, texts in chunks(rows, batch.column(place).to_pylist())]
            if good:
                yield batch.filter(pa.array(np.concatenate(good)))

    return docs.mapInArrow(run, docs.schema)
