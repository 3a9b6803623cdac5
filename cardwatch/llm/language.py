"""Language of whole texts: the family first, then the language within it.

A linear support vector machine for every pair of families votes on the family.
Within it, one for every pair of its languages, learned from these two alone,
tells close relatives apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.text import batch_chunks, gram_frequencies, use_small_batches

# Languages that are not listed are families of their own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
UNDETERMINED = "und"
DIMS = 1024
# Texts of each language that are learned from; their features take 2 KB each.
SAMPLE_ROWS = 1500

# ASCII other than letters only separates words.
TO_SPACES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def features(texts: list[bytes]) -> np.ndarray:
    """Hashed frequencies of letter sequences, without regard to case."""
    lower = [t.decode("utf-8", "surrogatepass").lower().encode("utf-8", "surrogatepass") for t in texts]
    return gram_frequencies([b" ".join(t.translate(TO_SPACES).split()) for t in lower], None, DIMS)


def separate(rows: np.ndarray, signs: np.ndarray, decay: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights, the last one a bias, with the least squared hinge loss; both signs count alike."""
    rows = np.hstack([rows, np.ones((len(rows), 1), dtype=rows.dtype)])
    worth = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum()))
    weights = ahead = np.zeros(rows.shape[1], dtype=rows.dtype)
    for step in range(steps):
        short = np.maximum(0, 1 - signs * (rows @ ahead))
        slope = decay * ahead - 2 * rows.T @ (worth * signs * short).astype(rows.dtype)
        # Rows have a length of at most the root of 2, which bounds the curvature by 4.
        new = ahead - slope / (4 + decay)
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


@dataclass
class PairVotes:
    """A machine for every pair of classes; the class with most votes wins."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def learn(cls, rows: np.ndarray, classes: np.ndarray) -> PairVotes:
        names = sorted(set(classes.tolist()))
        weights = []
        for a, b in combinations(names, 2):
            of_pair = (classes == a) | (classes == b)
            weights.append(separate(rows[of_pair], np.where(classes[of_pair] == a, 1.0, -1.0)))
        return cls(names, np.array(weights).reshape(len(weights), rows.shape[1] + 1))

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each row and how sure its closest vote was, from 0 to 1."""
        margins = rows @ self.weights[:, :-1].T + self.weights[:, -1]
        votes = np.zeros((len(rows), len(self.classes)))
        sure = np.ones((len(rows), len(self.classes)))
        for i, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            chance = 1 / (1 + np.exp(-np.clip(3 * margins[:, i], -50, 50)))
            votes[:, a] += chance > 0.5
            votes[:, b] += chance <= 0.5
            sure[:, a] = np.minimum(sure[:, a], chance)
            sure[:, b] = np.minimum(sure[:, b], 1 - chance)
        # Equal numbers of votes are told apart by their margins.
        best = np.argmax(votes + sure / 2, axis=1)
        return np.array(self.classes, dtype=object)[best], sure[np.arange(len(rows)), best]


@dataclass
class LanguageModel:
    families: PairVotes | None = None
    languages: dict[str, PairVotes] = field(default_factory=dict)

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        lettered = np.array([any(map(str.isalpha, t.decode("utf-8", "surrogatepass"))) for t in texts], dtype=bool)
        names, sure = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        if self.families and lettered.any():
            rows = features(texts)
            family, chance = self.families.predict(rows)
            for name, votes in self.languages.items():
                here = np.flatnonzero(lettered & (family == name))
                if len(here):
                    names[here], within = votes.predict(rows[here])
                    sure[here] = chance[here] * within
        return names.tolist(), sure


def learn_languages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
    families: dict[str, list[str]] | None = None, sample_rows: int = SAMPLE_ROWS,
) -> LanguageModel:
    """A model learned from about ``sample_rows`` documents of each language, or all if there are fewer.

    Documents are chosen by a hash of their key.  Rows without a key, a language or
    text are passed over.  From an empty table comes a model that calls every text
    undetermined.
    """
    use_small_batches(docs.sparkSession)
    known = docs.where(F.col(key).isNotNull() & F.col(lang).isNotNull() & (F.length(text) > 0)).select(
        F.col(lang).alias("_lang"), F.xxhash64(F.col(key)).alias("_hash"), F.col(text).alias("_text")
    )
    # One row per language goes to all tasks, so the texts stay where they are.
    shares = known.groupBy("_lang").agg((F.lit(float(sample_rows)) / F.count(F.lit(1))).alias("_share"))
    place = F.shiftrightunsigned("_hash", 11) / F.lit(float(1 << 53))
    sample = known.join(F.broadcast(shares), "_lang").where(place < F.col("_share"))

    def encode(batches):
        for batch in batches:
            for langs, texts in batch_chunks(batch, "_lang", "_text"):
                rows = [r.astype(np.float16).tobytes() for r in features(texts)]
                yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(rows, pa.binary())], ["lang", "row"])

    found = sorted(sample.select("_lang", "_text").mapInArrow(encode, "lang string, row binary").collect())
    if not found:
        return LanguageModel()
    langs = np.array([r.lang for r in found], dtype=object)
    rows = np.frombuffer(b"".join(r.row for r in found), dtype=np.float16).reshape(-1, DIMS).astype(np.float32)
    of = {name: family for family, names in (FAMILIES if families is None else families).items() for name in names}
    family = np.array([of.get(name, name) for name in langs], dtype=object)
    within = {f: PairVotes.learn(rows[family == f], langs[family == f]) for f in sorted(set(family.tolist()))}
    return LanguageModel(PairVotes.learn(rows, family), within)


def predict_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    Null texts and texts without a letter are ``und`` with score 0.  Repeated rows
    are judged each; other columns are not looked at.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            kind = batch.schema.field("_id").type
            for ids, texts in batch_chunks(batch, "_id", "_text"):
                names, sure = shared.value.predict(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, kind), pa.array(names, pa.string()), pa.array(sure, pa.float64())],
                    ["_id", "lang_pred", "score"],
                )

    source = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    schema = f"_id {source.schema['_id'].dataType.simpleString()}, lang_pred string, score double"
    return source.mapInArrow(run, schema).withColumnRenamed("_id", key)
