"""A learned fraud score: gradient-boosted trees on payment features, in Spark ML.

Features come from the operators of this package -- movement, rule flags,
device novelty, hourly velocity, KRW amount and account age at payment time --
so training and scoring run distributed like every other job.  Training uses
only payments before a cut-off time and their labels; scored payments never
contribute a label.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.times import utc_time
from cardwatch.session import materialized

FEATURES = [
    "time_diff_minutes",
    "distance_km",
    "speed_kmh",
    "is_impossible_travel",
    "is_out_of_home_country",
    "is_foreign",
    "is_new_device",
    "is_country_hop",
    "payments_1h",
    "amount_krw",
    "amount",
    "account_age_days",
    "hour_of_day",
]


def feature_table(features: DataFrame) -> DataFrame:
    """Numeric, NULL-free feature columns; missing values become -1."""
    cols = []
    for c in FEATURES:
        v = F.col(c).cast("double")
        cols.append(F.coalesce(F.when(~F.isnan(v), v), F.lit(-1.0)).alias(c))
    return features.select("trx_id", "trx_at_utc", "label", *cols)


def train_and_score(features: DataFrame, cutoff: dt.datetime, seed: int = 7) -> DataFrame:
    """Fit on payments before ``cutoff``, score those at or after it.

    Returns (trx_id, fraud_score) with the score the predicted probability of fraud.
    """
    # Training reads its input several times.
    table = materialized(feature_table(features), "score-features")
    cut = F.lit(utc_time(cutoff))
    train = table.where(F.col("trx_at_utc") < cut)
    test = table.where(F.col("trx_at_utc") >= cut)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed),
    ]).fit(train)
    scored = model.transform(test)
    return scored.select("trx_id", vector_to_array("probability")[1].alias("fraud_score"))
