"""Accuracy measures as Spark aggregates (no rows leave the executors)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rmse(df: DataFrame, truth: str, preds: list[str]) -> dict[str, float]:
    """Root mean squared error of every prediction column, in one pass."""
    row = df.agg(*[F.sqrt(F.avg(F.pow(F.col(truth).cast("double") - F.col(p), 2))).alias(p)
                   for p in preds]).first()
    return {p: row[p] for p in preds}


def weighted_f1(df: DataFrame, truth: str, pred: str) -> float | None:
    """Per-class 2TP / (2TP + FP + FN), weighted by each class's true count.

    Computed from the (truth, prediction) confusion counts, which have at
    most classes^2 rows.
    """
    pairs = df.groupBy(F.col(truth).alias("t"), F.col(pred).alias("p")).count()
    tp = pairs.filter(F.col("t") == F.col("p")).select(F.col("t").alias("c"), F.col("count").alias("tp"))
    true_n = pairs.groupBy(F.col("t").alias("c")).agg(F.sum("count").alias("support"))
    pred_n = pairs.groupBy(F.col("p").alias("c")).agg(F.sum("count").alias("predicted"))
    per_class = (true_n.join(pred_n, "c", "full").join(tp, "c", "left")
                 .na.fill(0, subset=["support", "predicted", "tp"]))
    f1 = F.try_divide(2 * F.col("tp"), F.col("support") + F.col("predicted"))
    row = per_class.agg(F.sum(F.coalesce(f1, F.lit(0.0)) * F.col("support")).alias("num"),
                        F.sum("support").alias("den")).first()
    return float(row["num"]) / row["den"] if row["den"] else None
