"""Held-out accuracy of the learned scores, and their results for odd rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cardwatch.llm import jobs
from cardwatch.llm.labelled import labelled_sample
from cardwatch.llm.language import learn_languages, predict_languages
from cardwatch.llm.quality import good_documents, learn_quality, score_quality
from cardwatch.llm.toxicity import fit, learn_toxicity, score_toxicity, text_terms


def ranked_right(found: pd.DataFrame, label: str) -> float:
    """The chance that a row with label 1 scores higher than one with label 0 (area under the ROC curve)."""
    ranks, ones = found.score.rank(), found[label] == 1
    return (ranks[ones].sum() - ones.sum() * (ones.sum() + 1) / 2) / (ones.sum() * (~ones).sum())


@pytest.mark.parametrize(("job", "label", "least"), [(jobs.toxicity_scores, "toxic", 0.9), (jobs.quality_scores, "quality", 0.85)])
def test_held_out_labels(spark, sf_large, job, label, least):
    scores = job(spark, sf_large)
    assert scores.count() == jobs.read(spark, sf_large, "documents").count()
    labels = jobs.read(spark, sf_large, "labels").select("doc_id", label).dropna()
    found = scores.where("held_out").join(labels, "doc_id").toPandas()
    area = ranked_right(found, label)
    right = (found.predicted == found[label]).mean()
    print(label, "area", round(area, 4), "right", round(right, 4), len(found))
    assert found.score.between(0, 1).all()
    assert area > least


def test_held_out_languages(spark, sf_large):
    docs = jobs.read(spark, sf_large, "documents").select("doc_id", "lang").dropna()
    found = jobs.language_predictions(spark, sf_large).where("held_out").join(docs, "doc_id").toPandas()
    right = (found.lang == found.lang_pred).mean()
    print("languages right", round(right, 4), found[found.lang != found.lang_pred].groupby(["lang", "lang_pred"]).size().to_dict())
    assert right > 0.95


ROWS = [(1, None, 1), (2, "", 0), (3, "   ", None), (4, "word " * 100_000, 1), (4, "word", 0), (None, "no key", 1), (5, "123 !", 0)]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(k, t, "en", "x", 1) for k, t, _ in ROWS], "doc_id long, text string, lang string, _text string, score int")
    labels = spark.createDataFrame([(k, m, m) for k, _, m in ROWS], "doc_id long, quality int, toxic int")
    for some in (labels, labels.where("quality = 1"), labels.where("false")):
        for learn, score in ((learn_toxicity, score_toxicity), (learn_quality, score_quality)):
            model = learn(docs, some)
            rows = score(docs, model).collect()
            assert sorted(str(r.doc_id) for r in rows) == sorted(str(r[0]) for r in ROWS)
            assert all(0 <= r.score <= 1 for r in rows)
            assert score(docs.where("false"), model).count() == 0
    assert good_documents(docs, learn_quality(docs, labels), 0.0).exceptAll(docs).count() == 0
    found = [r.lang_pred for r in predict_languages(docs, learn_languages(docs)).orderBy("doc_id").collect()]
    assert found == ["en", "und", "und", "und", "en", "en", "und"]
    none = predict_languages(docs, learn_languages(docs.where("false"))).collect()
    assert {r.lang_pred for r in none} == {"und"}


def test_sample_is_bounded_by_text_size_without_cutting_texts(spark):
    docs = spark.createDataFrame([(i, "é" * 500 * (1 + i % 3)) for i in range(60)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS quality")
    texts = [r["_text"] for r in labelled_sample(docs, labels, "doc_id", "text", "quality", 50, 20_000).collect()]
    assert 17_000 < sum(len(t.encode()) for t in texts) <= 20_000
    assert {len(t) for t in texts} <= {500, 1000, 1500}
    assert labelled_sample(docs, labels, "doc_id", "text", "quality", 50, 10**9).count() == 50
    # Nothing fits, so nothing is learned and chances are even.
    assert learn_toxicity(docs, labels, label="quality", sample_bytes=100).bias == 0


def test_pairs_of_terms_are_learned_where_no_term_tells_the_label():
    # Made-up texts: each word is as common with label 1 as with label 0.
    texts = [f"{('lime', 'plum')[i % 2]} {('kite', 'drum')[i // 2 % 2]} {('sun', 'sea', 'hat')[i % 3]}".encode() for i in range(780)]
    labels = np.array([float(i % 2 == i // 2 % 2) for i in range(780)])
    model = fit([text_terms([t])[0] for t in texts], labels)
    assert ((model.scores(texts) > 0.5) == labels).mean() > 0.95
