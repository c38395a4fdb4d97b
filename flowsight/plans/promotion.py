"""Retraining the tunnel classifier, and putting the new model into service only if it is better.

The newest labelled messages decide.  They take no part in fitting, so both models
meet them for the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.functions import json as J
from flowsight.models import training as TR
from flowsight.models.features import usable_condition
from flowsight.operators import messages as M
from flowsight.plans.models import model_exists, train_tunnel_classifier
from flowsight.schema import FEATURES, RATE_TEXT_FEATURES
from flowsight.session import new_run_path
from flowsight.sources.tables import read_flow_messages, read_flow_records
from flowsight.streaming.scoring import all_finite

NEWEST_DAYS = 7


def live_examples(messages: DataFrame) -> DataFrame:
    """Well-formed messages with a label and all features, shaped like flow records, with ``arrival_ts``.

    Copies of a message count once, at their earliest arrival.
    """
    read = M.evaluated_once(M.with_features(M.with_parsed(messages)), [
        M.is_well_formed().alias("_good"), F.sha2("value", 256).alias("message"), F.col("arrival_ts"),
        M.feature_array().cast("array<float>").alias("x"), J.json_string(M.parsed(), "Label1").alias("label1")])
    usable = read.where(F.col("_good") & F.col("label1").isNotNull() & all_finite(F.col("x"), len(FEATURES)))
    once = usable.groupBy("message").agg(F.min("arrival_ts").alias("arrival_ts"), F.first("x").alias("x"), F.first("label1").alias("label1"))
    return once.select("arrival_ts", "label1", *[
        F.col("x")[i].cast("string" if name in RATE_TEXT_FEATURES else "float").alias(name) for i, name in enumerate(FEATURES)])


def retrain_and_promote(spark: SparkSession, data_dir: str, model_path: str | None = None,
                        newest_days: float = NEWEST_DAYS) -> DataFrame:
    """Fit a candidate on the landed flows and older messages, and compare it with the model at ``model_path``.

    Returns a row per model: live examples it learned from, examples it was
    tested on, the mean of both classes' hit rates, and whether it is in service
    now.  A better candidate replaces the saved model; otherwise that stays as it
    is.  Without ``model_path``, a current model is first trained on the landed
    flows, in a folder of its own.
    """
    path = model_path or new_run_path(spark, "promotion") + "/model"
    stored = new_run_path(spark, "live_examples")
    live_examples(read_flow_messages(spark, data_dir)).write.parquet(stored)
    examples = spark.read.parquet(stored)
    last = F.lit(examples.agg(F.unix_micros(F.max("arrival_ts"))).first()[0])
    is_new = last - F.unix_micros("arrival_ts") < int(newest_days * 86_400_000_000)
    newest, older = TR.labelled(examples.where(is_new)), examples.where(~is_new)

    columns = [*FEATURES, "label1"]
    landed = read_flow_records(spark, data_dir).where(usable_condition()).select(*columns)
    rows = TR.stored(TR.prepared(TR.labelled(landed.unionByName(older.select(*columns)))))
    n, n_older, n_newest = rows.count(), older.count(), newest.count()
    if model_path is None and n > n_older:
        train_tunnel_classifier(spark, data_dir, path)
    current = TR.hit_rate(TR.load(path).transform(newest)) if (has_current := model_exists(spark, path)) else None
    candidate = TR.fit(rows, TR.TrainingParams(), n) if n else None
    score = TR.hit_rate(candidate.transform(newest)) if candidate else None
    better = candidate is not None and (not has_current or (score or 0.0) > (current or 0.0))
    if better:
        TR.save(candidate, path)
    result = [("current", 0, n_newest, current, not better)] * has_current + [
        ("candidate", n_older, n_newest, score, better)] * (candidate is not None)
    return spark.createDataFrame(result, "model string, n_live bigint, n_test bigint, auc_hard double, in_service boolean")
