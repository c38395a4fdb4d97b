"""Training, saving and reloading the classifier; metric definitions on hand-made scores."""

import json
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsight.models import training as TR
from flowsight.models.linear import DEFAULT_MODEL, LinearModel
from flowsight.models.metrics import evaluation_row
from flowsight.plans import models
from flowsight.schema import FEATURES, RAW_FEATURES
from flowsight.sources.tables import read_flow_messages, read_flow_records
from flowsight.streaming import scoring
from helpers import assert_same


def test_metric_definitions(spark):
    # Made-up scores: positives .9 .6 .4, negatives .7 .3 .2 .1 .05, threshold .5.
    rows = [(1.0, s) for s in (0.9, 0.6, 0.4)] + [(0.0, s) for s in (0.7, 0.3, 0.2, 0.1, 0.05)]
    df = spark.createDataFrame(rows, "label double, probability double").withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
    r = evaluation_row(df, "probability").first()
    assert r.n == 8
    assert abs(r.auc_hard - 0.733333) < 1e-6 and abs(r.auc - 0.866667) < 1e-6 and r.accuracy == 0.75
    one_class = evaluation_row(df.where("label = 1"), "probability").first()
    assert one_class.auc is None and one_class.auc_hard is None


def test_linear_model_needs_76_weights():
    with pytest.raises(ValueError):
        LinearModel(0.0, (1.0,))
    assert len(DEFAULT_MODEL.weights) == len(FEATURES)


def test_train_save_reload(spark, sf001):
    path = tempfile.mkdtemp(prefix="flowsight-model-", dir="/tmp") + "/model"
    metrics = models.train_tunnel_classifier(spark, sf001, path).first()
    assert metrics.auc_hard >= 0.85 and metrics.auc >= 0.95 and metrics.accuracy >= 0.90
    usable = models.assemble_features(spark, sf001).count()
    assert metrics.n_train + metrics.n_test == usable

    # A reloaded model scores raw, unlabelled rows exactly as before saving.
    flows = read_flow_records(spark, sf001)
    model, _ = TR.train(flows)
    TR.save(model, path + "-again")
    reloaded = TR.load(path + "-again")
    raw = flows.drop("label1", "label2")
    before = TR.probability_of_tunnel(model.transform(raw)).select("flow_id", "p_tunnel", "prediction")
    after = TR.probability_of_tunnel(reloaded.transform(raw)).select("flow_id", "p_tunnel", "prediction")
    assert before.count() == usable
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0

    scored = models.reload_and_score(spark, sf001, path)
    assert scored.count() == usable
    labels = models.assemble_features(spark, sf001).select("flow_id", "label")
    acc = scored.join(labels.dropDuplicates(["flow_id"]), "flow_id").agg(
        F.avg(F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0))).first()[0]
    assert acc >= 0.90

    coef = models.fit_logistic_coefficients(spark, sf001)
    assert coef.count() == 77


def test_usable_rows_drop_non_finite(spark):
    # One made-up flow per kind of bad feature value, plus a clean one.
    base = {c: 1.0 for c in FEATURES}
    rows = []
    for i, bad in enumerate([None, float("nan"), float("inf"), 1.0]):
        r = dict(base)
        r["flow_duration"] = bad
        r["flow_bytes_s"] = "10.5"
        r["flow_packets_s"] = "2"
        rows.append((f"f{i}", "10.0.0.1", "VPN", *[r[c] for c in FEATURES]))
    for j, text in enumerate(["NaN", "Infinity", "n/a", None, " 3.5"]):
        r = dict(base)
        r["flow_bytes_s"] = text
        r["flow_packets_s"] = "1"
        rows.append((f"t{j}", "10.0.0.1", "Tor", *[r[c] for c in FEATURES]))
    schema = "flow_id string, src_ip string, label1 string, " + ", ".join(
        f"{c} {'string' if c in ('flow_bytes_s', 'flow_packets_s') else 'float'}" for c in FEATURES)
    df = spark.createDataFrame(rows, schema).withColumn("ts", F.current_timestamp())
    from flowsight.models.features import assemble_features

    kept = sorted(r.flow_id for r in assemble_features(df).collect())
    assert kept == ["f3", "t4"]


def test_training_without_usable_flows_says_so(spark):
    # A made-up flow whose first feature is missing, so nothing is usable.
    schema = "flow_id string, label1 string, " + ", ".join(
        f"{c} {'string' if c in ('flow_bytes_s', 'flow_packets_s') else 'float'}" for c in FEATURES)
    row = ("f0", "VPN", None, *[1.0 if c not in ("flow_bytes_s", "flow_packets_s") else "1" for c in FEATURES[1:]])
    flows = spark.createDataFrame([row], schema)
    with pytest.raises(ValueError, match="no usable flows"):
        TR.train(flows)


def test_training_leaves_memory_to_the_optimizer(spark, sf0001):
    _, split = TR.train(read_flow_records(spark, sf0001), TR.TrainingParams(max_iter=1))
    assert not split.storageLevel.useMemory and split.inputFiles()


def test_features_are_parsed_once_for_all_fits(spark, sf0001):
    flows = read_flow_records(spark, sf0001)
    model, split = TR.train(flows, TR.TrainingParams(max_iter=1))
    assert set(split.columns) == {"features", "label", "label1", "part"}
    raw, prepared = model.transform(flows), TR.predicted(model, split)
    assert sorted(r.probability[1] for r in raw.select("probability").collect()) == sorted(
        r.probability[1] for r in prepared.select("probability").collect())


def test_preparation_alone_drops_unusable_flows(spark, sf001):
    flows = read_flow_records(spark, sf001)
    drawn = TR.with_part(flows)
    assert drawn.count() == flows.count()
    counts = [sorted(x.groupBy("part").count().collect()) for x in (TR.prepared(drawn), TR.with_split(flows))]
    assert counts[0] == counts[1]


def test_split_does_not_depend_on_partitions(spark, sf001):
    from flowsight.models.training import with_split
    from flowsight.sources.tables import read_flow_records

    def split(partition_bytes):
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", partition_bytes)
        try:
            rows = with_split(read_flow_records(spark, sf001)).select("flow_id", "ts", "src_port", "part").collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        return sorted(map(str, rows))

    whole = split("1g")
    assert whole == split("100k")
    assert 0.7 < sum("train" in r for r in whole) / len(whole) < 0.9


def test_tuning_reports_and_saves_the_chosen_setting(spark, sf0001):
    path = tempfile.mkdtemp(prefix="flowsight-tuned-", dir="/tmp")
    rows = models.tune_tunnel_classifier(spark, sf0001, [(0.02, 0.8), (0.5, 1.0), (0.02, 0.8)], path).collect()
    assert [(r.reg, r.mixing) for r in rows] == [(0.02, 0.8), (0.5, 1.0)]
    (chosen,) = [r for r in rows if r.chosen]
    assert chosen.auc_hard == max(r.auc_hard for r in rows) and chosen.test_auc_hard is not None
    assert all(r.test_auc_hard is None for r in rows if not r.chosen)
    saved = TR.load(path)
    assert saved.stages[-1].getRegParam() == chosen.reg
    test = TR.labelled(TR.with_split(read_flow_records(spark, sf0001))).where("part = 'test'")
    assert TR.hit_rate(saved.transform(test)) == pytest.approx(chosen.test_auc_hard)


def test_folds_cover_the_training_part_only(spark, sf0001):
    split = TR.with_split(read_flow_records(spark, sf0001), folds=3)
    parts = {(r.part, r.fold) for r in split.select("part", "fold").distinct().collect()}
    assert parts == {("train", 0), ("train", 1), ("train", 2), ("test", None)}


def test_feature_shift_equals_plain_python(spark, sf0001):
    """Moments of both sides computed row by row, with messages read by Python's JSON parser."""
    landed = [r.features for r in read_flow_records(spark, sf0001).select(
        F.array(*models.feature_values()).alias("features")).collect()]
    live = []
    for r in spark.read.parquet(f"{sf0001}/flow_messages.parquet").select("value").collect():
        try:
            m = json.loads(r.value)
        except (TypeError, ValueError):
            continue
        if isinstance(m, dict) and isinstance(m.get("Src IP"), str) and type(m.get("Timestamp")) is int:
            live.append([m.get(f) if type(m.get(f)) in (int, float) else None for f in RAW_FEATURES])

    def moments(rows, i):
        x = np.array([r[i] for r in rows if r[i] is not None], np.float32).astype(float)
        x = x[np.isfinite(x)]
        return (len(x), x.mean(), x.std()) if len(x) else (0, None, None)

    got = {r.feature: r for r in models.feature_shift_report(spark, sf0001).collect()}
    assert len(got) == 76
    for i, name in enumerate(FEATURES):
        r = got[name]
        for side, rows in (("landed", landed), ("live", live)):
            assert (r[f"n_{side}"], r[f"mean_{side}"], r[f"std_{side}"]) == pytest.approx(moments(rows, i), rel=1e-6, abs=1e-9), name
        if r.std_landed:
            assert r.shift == pytest.approx((r.mean_live - r.mean_landed) / r.std_landed)
        else:
            assert r.shift is None


def test_tunnel_share_drift_equals_sql(spark, sf0001):
    assert_same(models.tunnel_share_drift(spark, sf0001), models.TUNNEL_SHARE_DRIFT_SQL, sf0001)


def test_tunnel_users_need_no_labels(spark, sf0001):
    model, split = TR.train(read_flow_records(spark, sf0001))
    split.unpersist()
    messages = read_flow_messages(spark, sf0001)
    hidden = messages.withColumn("value", F.regexp_replace("value", '"Label1"', '"Other"'))
    users = sorted(scoring.tunnel_users(messages, model).collect())
    assert users == sorted(scoring.tunnel_users(hidden, model).collect())
    assert len({u.src_ip for u in users}) == len(users)
    scorable = scoring.message_features(messages).count()
    assert sum(u.n for u in users) == scorable and all(u.share == u.n_tunnel / u.n for u in users)
