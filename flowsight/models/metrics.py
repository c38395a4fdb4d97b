"""Binary classification metrics over scored DataFrames.

Counts (accuracy, true positive and true negative rates) are one aggregate.
The score-based ROC area uses Spark ML's ``BinaryClassificationEvaluator``
with ``numBins=0``: it sorts scores across the cluster and integrates the full
curve, so tied scores count one half and no down-sampling blurs the result.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, positives, negatives, true positives, true negatives, correct."""
    y = F.col(label)
    p = F.col(prediction)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == 1).alias("n_pos"),
        F.count_if(y == 0).alias("n_neg"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if(y == p).alias("n_correct"),
    )


def auc_hard_expr() -> Column:
    """(TPR + TNR) / 2 from confusion counts; null when a class is absent."""
    return F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                  (F.col("tp") / F.col("n_pos") + F.col("tn") / F.col("n_neg")) / 2)


def score_auc(scored: DataFrame, score: str, label: str = "label", n_pos: int | None = None,
              n_neg: int | None = None) -> float | None:
    """Area under the ROC curve of a numeric score (or probability vector); None when a class is absent."""
    if n_pos is None or n_neg is None:
        classes = scored.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("q")).first()
        n_pos, n_neg = classes["p"], classes["q"]
    if not n_pos or not n_neg:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(scored.select(F.col(score), F.col(label).cast("double").alias(label))))


def evaluation_row(scored: DataFrame, score: str, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, auc_hard, auc, accuracy.

    The scored rows are persisted for the two passes (counts, then the sorted
    ROC integration) and released once the scalars are known.
    """
    spark = scored.sparkSession
    kept = scored.select(score, label, prediction).persist()
    try:
        c = confusion_counts(kept, label, prediction).first()
        auc = score_auc(kept, score, label, c["n_pos"], c["n_neg"])
    finally:
        kept.unpersist()
    both = bool(c["n_pos"]) and bool(c["n_neg"])
    auc_hard = (c["tp"] / c["n_pos"] + c["tn"] / c["n_neg"]) / 2 if both else None
    accuracy = c["n_correct"] / c["n"] if c["n"] else None
    return spark.createDataFrame([(c["n"], auc_hard, auc, accuracy)],
                                 "n bigint, auc_hard double, auc double, accuracy double")
