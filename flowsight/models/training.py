"""Training, saving and reloading the tunnel classifier.

The saved model is one ``PipelineModel``: a ``SQLTransformer`` that parses
the 76 features to float and keeps usable flows, a ``VectorAssembler``, and a
binomial elastic-net ``LogisticRegression``.  Because preparation is inside
the model, a reloaded model scores raw flow rows (labelled or not) exactly as
the trainer did, and no label indexer is ever refitted on new data.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.functions.labels import tunnel_label
from flowsight.models.features import PREPARED, preparation_sql, usable_condition
from flowsight.models.metrics import auc_hard_expr, confusion_counts, evaluation_row
from flowsight.schema import FEATURES
from flowsight.session import new_run_path, work_path

SPLIT_SEED = 1337
TRAIN_FRACTION = 0.8
# Training rows per partition of the optimizer's cached instances (76 doubles
# each, about 60 MB per partition): enough work per task to outweigh the
# per-iteration scheduling of each partition, and partitions for all cores.
ROWS_PER_TRAINING_PARTITION = 100_000
#: Candidate settings fitted at the same time, and up to how many rows: more rows keep all
#: executors busy on their own, and fill the memory.
AT_ONCE, ROWS_AT_ONCE = 4, 2_000_000


@dataclass(frozen=True)
class TrainingParams:
    """Hyperparameters of the tunnel classifier."""

    max_iter: int = 100
    reg_param: float = 0.02
    elastic_net_param: float = 0.8
    threshold: float = 0.5
    standardization: bool = True
    fit_intercept: bool = True
    tol: float = 1e-6


def preparation() -> list[Transformer]:
    """The steps that every saved model starts with: parse the features, keep usable flows, assemble ``features``."""
    return [SQLTransformer(statement=preparation_sql()),
            VectorAssembler(inputCols=list(PREPARED), outputCol="features", handleInvalid="error")]


def build_pipeline(params: TrainingParams = TrainingParams()) -> Pipeline:
    classifier = LogisticRegression(
        featuresCol="features", labelCol="label", family="binomial", maxIter=params.max_iter,
        regParam=params.reg_param, elasticNetParam=params.elastic_net_param, threshold=params.threshold,
        standardization=params.standardization, fitIntercept=params.fit_intercept, tol=params.tol)
    return Pipeline(stages=[*preparation(), classifier])


def with_split(flows: DataFrame, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION, folds: int = 0) -> DataFrame:
    """Usable flows with ``part`` 'train' or 'test', as ``with_part`` draws it."""
    return with_part(flows, seed, fraction, folds).where(usable_condition())


def with_part(flows: DataFrame, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION, folds: int = 0) -> DataFrame:
    """All flows with ``part`` 'train' or 'test', drawn independently per row with ``seed``.

    For flows read from files the draw is a hash of the seed and the row's place
    in its file, so it doesn't depend on how the files are cut into partitions.
    Other flows draw from ``rand(seed)``, which does.  With ``folds``, training
    rows are also dealt over that many equal parts, numbered in column ``fold``.
    """
    try:
        place = flows.select(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index").alias("draw"), "*")
        placed = place.withColumn("draw", F.pmod("draw", F.lit(1 << 30)) / (1 << 30))
    except AnalysisException:
        placed = flows.withColumn("draw", F.rand(seed))
    part = F.when(F.col("draw") < fraction, "train").otherwise("test")
    if folds:
        placed = placed.withColumn("fold", F.when(F.col("draw") < fraction, F.floor(F.col("draw") / fraction * folds).cast("int")))
    return placed.withColumn("part", part).drop("draw")


def labelled(flows: DataFrame) -> DataFrame:
    return flows.withColumn("label", tunnel_label("label1").cast("double"))


def default_model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the trainer saves the model learned from ``data_dir``."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "models", f"tunnel_classifier-{tag}")


def prepared(flows: DataFrame) -> DataFrame:
    """Usable flows after the steps of ``preparation``: one vector ``features`` instead of 76 columns."""
    for step in preparation():
        flows = step.transform(flows)
    return flows.drop(*FEATURES, *PREPARED)


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` as files in the shared folder, computed once for the fits and evaluations that read them.

    They aren't cached: the optimizer caches its own form of them, and memory
    must hold that.  Files are small, so a task's share doesn't grow with the
    files that the rows came from.
    """
    path = new_run_path(rows.sparkSession, "training_rows")
    rows.write.option("maxRecordsPerFile", ROWS_PER_TRAINING_PARTITION).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def train(flows: DataFrame, params: TrainingParams = TrainingParams(), seed: int = SPLIT_SEED,
          fraction: float = TRAIN_FRACTION) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training part; return the model and the (labelled, prepared) split flows.

    Only the 76 features and the label are kept, so the scan reads just those
    columns; the split rows are stored prepared, so the fit and the hold-out
    evaluation read the source and parse its features once.
    """
    needed = with_part(flows, seed, fraction).select(*FEATURES, "label1", "part")
    split = stored(prepared(labelled(needed)))
    train_rows = split.where(F.col("part") == "train")
    n_train = train_rows.count()
    if n_train == 0:
        raise ValueError("no usable flows to train on: every flow has a null or non-finite feature")
    return fit(train_rows, params, n_train), split


def fit(rows: DataFrame, params: TrainingParams, n: int) -> PipelineModel:
    """Fit the classifier on ``n`` labelled, prepared rows, in partitions worth a task each.

    The optimizer reads its rows more than once before it caches them, so they
    come prepared.  The model holds the preparation all the same, and takes raw flows.
    """
    *steps, classifier = build_pipeline(params).getStages()
    # coalesce never adds partitions, so large inputs keep their parallelism.
    fitted = classifier.fit(rows.coalesce(max(1, math.ceil(n / ROWS_PER_TRAINING_PARTITION))))
    return PipelineModel([*steps, fitted])


def predicted(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Prepared rows with the predictions of the model's classifier."""
    return model.stages[-1].transform(rows)


def tune(flows: DataFrame, candidates: list[TrainingParams], seed: int = SPLIT_SEED,
         folds: int = 3) -> tuple[PipelineModel, list[tuple[TrainingParams, float | None, bool, float | None]]]:
    """Choose among candidate settings by cross-validation; the model of the best, and how each one did.

    Every training row is predicted once per candidate, by a model fitted on the
    other folds; preparation learns nothing from rows and is done once for all fits.  The candidate with the highest mean of
    both classes' hit rates wins, the stronger regularization among equals.  The
    winner is fitted again on all training rows and only then meets the held-out
    rows.  Returns per candidate: settings, score, chosen, score on held-out rows.
    """
    split = stored(prepared(labelled(with_part(flows, seed, folds=folds).select(*FEATURES, "label1", "part", "fold"))))
    training = split.where(F.col("part") == "train")
    sizes = {r["fold"]: r["count"] for r in training.groupBy("fold").count().collect()}
    n = sum(sizes.values())
    if len(sizes) < 2:
        raise ValueError("too few usable flows to compare settings on")

    def score(params: TrainingParams) -> float | None:
        judged = [predicted(fit(training.where(F.col("fold") != k), params, n - sizes[k]),
                            training.where(F.col("fold") == k)).select("label", "prediction") for k in sizes]
        return hit_rate(reduce(DataFrame.unionAll, judged))

    # a fit on few rows is many short jobs, which leave executors idle in between
    with ThreadPool(AT_ONCE if n <= ROWS_AT_ONCE else 1) as pool:
        scores = pool.map(score, candidates)
    best = max(range(len(candidates)), key=lambda i: (
        -1.0 if scores[i] is None else scores[i], candidates[i].reg_param, candidates[i].elastic_net_param))
    model = fit(training, candidates[best], n)
    final = hit_rate(predicted(model, split.where(F.col("part") == "test")))
    return model, [(p, s, i == best, final if i == best else None) for i, (p, s) in enumerate(zip(candidates, scores))]


def hit_rate(scored: DataFrame) -> float | None:
    """Mean of both classes' shares predicted correctly; None when a class is absent."""
    return confusion_counts(scored).select(auc_hard_expr().alias("rate")).first()["rate"]


def probability_of_tunnel(scored: DataFrame) -> DataFrame:
    return scored.withColumn("p_tunnel", vector_to_array("probability")[1])


def hold_out_metrics(model: PipelineModel, split: DataFrame) -> DataFrame:
    """One row on the hold-out part of prepared rows: n_train, n_test, auc_hard, auc, accuracy."""
    test = probability_of_tunnel(predicted(model, split.where(F.col("part") == "test")))
    metrics = evaluation_row(test, "p_tunnel")
    n_train = split.where(F.col("part") == "train").count()
    return metrics.select(F.lit(n_train).cast("bigint").alias("n_train"), F.col("n").alias("n_test"),
                          "auc_hard", "auc", "accuracy")


def save(model: PipelineModel, path: str) -> None:
    """Save the model, replacing any earlier one at ``path``."""
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def coefficients(model: PipelineModel) -> tuple[float, list[float]]:
    lr = model.stages[-1]
    return float(lr.intercept), [float(x) for x in lr.coefficients.toArray()]
