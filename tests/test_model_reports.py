"""Feature correlations, application names and model promotion."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsight.models import training as TR
from flowsight.plans import applications, models, promotion
from flowsight.schema import FEATURES
from flowsight.sources.tables import read_flow_messages, read_flow_records
from helpers import data_root, duck_rows


def test_feature_correlations(spark, sf001):
    rows = duck_rows(f"SELECT features, label FROM ({models.ASSEMBLE_FEATURES_SQL})", sf001)
    x = np.array([[*features, label] for features, label in rows], dtype="float64")
    names = [*FEATURES, "label"]
    varied = x.min(axis=0) < x.max(axis=0)
    with np.errstate(all="ignore"):
        want = np.corrcoef(((x - x.mean(axis=0)) / x.std(axis=0)).T)
    got = models.feature_correlations(spark, sf001).collect()
    assert [(r.first, r.second) for r in got] == [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    for r in got:
        i, j = names.index(r["first"]), names.index(r["second"])
        assert (r.r is None) == (not (varied[i] and varied[j]))
        assert r.r is None or abs(r.r - want[i, j]) < 1e-9


def test_correlations_without_usable_flows(spark, tmp_path):
    read_flow_records(spark, os.path.join(data_root(), "sf0.001")).limit(0).write.parquet(f"{tmp_path}/flow_records.parquet")
    got = models.feature_correlations(spark, str(tmp_path))
    assert got.count() == 77 * 76 // 2 and got.where("r IS NOT NULL").count() == 0
    assert applications.classify_applications(spark, str(tmp_path)).count() == 0


def test_applications(spark, sf001, tmp_path):
    path = f"{tmp_path}/applications"
    named = applications.classify_applications(spark, sf001, path).persist()
    usable = models.score_fixed(read_flow_records(spark, sf001))
    assert named.count() == usable.where("trim(coalesce(label2, '')) = ''").count() > 0
    known = {r[0] for r in usable.select(applications.category()).distinct().collect()}
    assert {r.application for r in named.collect()} <= known - {None}
    assert named.where("probability <= 0 OR probability > 1").count() == 0

    report = spark.read.parquet(path + "/accuracy").collect()
    n = sum(r.n for r in report)
    assert sum(r.n * r.accuracy for r in report) / n >= max(r.n for r in report) / n - 0.05
    # Neither addresses nor labels play a part, and a reloaded model gives the same names.
    bare = read_flow_records(spark, sf001).where(applications.category().isNull()).select("flow_id", *FEATURES)
    again = applications.name_applications(TR.load(path), bare).select("flow_id", "application", "probability")
    assert again.exceptAll(named.select(again.columns)).count() == 0


def test_promotion(spark, sf001, tmp_path):
    got = {r.model: r for r in promotion.retrain_and_promote(spark, sf001).collect()}
    assert set(got) == {"current", "candidate"} and got["current"].n_live == 0 < got["candidate"].n_live
    assert all(r.auc_hard >= 0.8 for r in got.values())
    assert got["candidate"].in_service == (got["candidate"].auc_hard > got["current"].auc_hard) != got["current"].in_service
    examples = promotion.live_examples(read_flow_messages(spark, sf001))
    assert got["candidate"].n_live + got["candidate"].n_test == examples.count()

    # The first model at a path goes into service unopposed; one equally good does not replace it.
    path = f"{tmp_path}/model"
    first = promotion.retrain_and_promote(spark, sf001, path).collect()
    assert [(r.model, r.in_service) for r in first] == [("candidate", True)]
    saved = os.stat(path).st_ino
    second = {r.model: r.in_service for r in promotion.retrain_and_promote(spark, sf001, path).collect()}
    assert second == {"current": True, "candidate": False} and os.stat(path).st_ino == saved


def test_live_examples_count_copies_once(spark, sf001):
    messages = read_flow_messages(spark, sf001)
    doubled = messages.unionAll(messages.withColumn("arrival_ts", F.col("arrival_ts") + F.expr("INTERVAL 1 DAY")))
    once, twice = promotion.live_examples(messages), promotion.live_examples(doubled)
    assert once.count() == twice.count() and once.exceptAll(twice).count() == 0
