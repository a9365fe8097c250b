"""Ensemble arithmetic and metrics with exact answers; learner sanity checks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from tourneycast.models.metrics import rmse, weighted_f1


def test_rmse_and_weighted_f1(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 9.0)], "y long, p double")
    assert rmse(df, "y", ["p"])["p"] == 5.0
    cls = spark.createDataFrame(list(zip("aaabc", "aabbd")), "t string, p string")
    assert abs(weighted_f1(cls, "t", "p") - 0.613333) < 1e-6


def test_metrics_agree_with_mllib_evaluators(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
    rng = np.random.default_rng(11)
    y = rng.integers(0, 9, 400)
    p = y + rng.normal(0, 2.0, 400)
    reg = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, p)], "y long, p double")
    want = RegressionEvaluator(labelCol="y", predictionCol="p", metricName="rmse").evaluate(
        reg.withColumn("y", F.col("y").cast("double")))
    assert abs(rmse(reg, "y", ["p"])["p"] - want) < 1e-9
    t = rng.integers(0, 5, 400)
    guess = np.where(rng.random(400) < 0.6, t, rng.integers(0, 6, 400))   # class 5 never true
    cls = spark.createDataFrame([(float(a), float(b)) for a, b in zip(t, guess)], "t double, p double")
    want = MulticlassClassificationEvaluator(labelCol="t", predictionCol="p",
                                             metricName="f1").evaluate(cls)
    assert abs(weighted_f1(cls, "t", "p") - want) < 1e-9
