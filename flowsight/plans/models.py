"""Model jobs: feature preparation, label indexing, splitting, training, scoring, evaluation.

Fixed-model jobs score with the deployed linear model as column expressions;
the training jobs fit, save and reload the full ``PipelineModel``.
"""

from __future__ import annotations

from itertools import combinations

from pyspark import StorageLevel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsight.functions.dates import utc_day
from flowsight.functions.labels import tunnel_label
from flowsight.functions.numbers import is_finite
from flowsight.models import training as TR
from flowsight.models.features import assemble_features as _assemble, feature_values, usable_condition
from flowsight.models.linear import DEFAULT_MODEL, LinearModel, prediction_from_probability
from flowsight.models.metrics import evaluation_row
from flowsight.operators.messages import classify, evaluated_once, feature_array, with_features
from flowsight.schema import FEATURES, RATE_TEXT_FEATURES
from flowsight.sources.tables import read_flow_messages, read_flow_records


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable flows with their 76 features as one float vector and the binary label."""
    return _assemble(read_flow_records(spark, data_dir))


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary label values of usable flows numbered by descending frequency (ties by text)."""
    counts = (read_flow_records(spark, data_dir).where(usable_condition())
              .groupBy(tunnel_label("label1").alias("label")).agg(F.count(F.lit(1)).alias("n")))
    # At most two label values reach this window.
    w = Window.orderBy(F.col("n").desc(), F.col("label").cast("string"))
    return counts.select("label", "n", (F.row_number().over(w) - 1).cast("double").alias("index"))


def train_test_split(spark: SparkSession, data_dir: str, seed: int = TR.SPLIT_SEED) -> DataFrame:
    """Sizes of the seeded 80/20 split of usable flows: (part, n)."""
    split = TR.with_split(read_flow_records(spark, data_dir), seed)
    return split.groupBy("part").agg(F.count(F.lit(1)).alias("n"))


def score_fixed(flows: DataFrame, model: LinearModel = DEFAULT_MODEL) -> DataFrame:
    """Usable flows scored by a fixed linear model: label, probability and prediction added."""
    usable = flows.where(usable_condition())
    p = model.probability(feature_values())
    return (usable.withColumn("label", tunnel_label("label1").cast("double"))
            .withColumn("probability", p)
            .withColumn("prediction", prediction_from_probability(F.col("probability"))))


def predict_fixed_model(spark: SparkSession, data_dir: str, model: LinearModel = DEFAULT_MODEL) -> DataFrame:
    """Every usable flow scored: flow_id, src_ip, ts, label, probability, prediction."""
    scored = score_fixed(read_flow_records(spark, data_dir), model)
    return scored.select("flow_id", "src_ip", "ts", "label", "probability", "prediction")


def evaluate_fixed_model(spark: SparkSession, data_dir: str, model: LinearModel = DEFAULT_MODEL) -> DataFrame:
    """One row over all usable flows: n, auc_hard, auc (from probability), accuracy."""
    scored = score_fixed(read_flow_records(spark, data_dir), model)
    return evaluation_row(scored.select("label", "probability", "prediction"), "probability")


def filter_correct_fixed_model(spark: SparkSession, data_dir: str, model: LinearModel = DEFAULT_MODEL) -> DataFrame:
    """Per true label: usable flows and those the model classifies correctly."""
    scored = score_fixed(read_flow_records(spark, data_dir), model)
    return (scored.groupBy(F.col("label").cast("int").alias("label"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("prediction") == F.col("label")).alias("n_correct")))


def fixed_model_accuracy_by_category(spark: SparkSession, data_dir: str,
                                     model: LinearModel = DEFAULT_MODEL) -> DataFrame:
    """Per application category: usable flows, tunnelled flows and the model's accuracy."""
    scored = score_fixed(read_flow_records(spark, data_dir), model)
    return (scored.groupBy("label2")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_positive"),
                 F.avg(F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0)).alias("accuracy")))


def daily_accuracy_fixed_model(spark: SparkSession, data_dir: str, model: LinearModel = DEFAULT_MODEL) -> DataFrame:
    """Per UTC day of flow time: usable flows, accuracy and share of tunnelled flows."""
    scored = score_fixed(read_flow_records(spark, data_dir).where(F.col("ts").isNotNull()), model)
    return (scored.groupBy(utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0)).alias("accuracy"),
                 F.avg(F.col("label")).alias("positive_rate")))


def train_tunnel_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None,
                            params: TR.TrainingParams = TR.TrainingParams()) -> DataFrame:
    """Train on 80% of usable flows, save the model with its preparation, report hold-out quality."""
    path = model_path or TR.default_model_path(spark, data_dir)
    model, split = TR.train(read_flow_records(spark, data_dir), params)
    TR.save(model, path)
    return TR.hold_out_metrics(model, split)


#: Regularization and mixing compared by default: the deployed pair, weaker and stronger ones, and no selection of features.
CANDIDATES = [(0.02, 0.8), (0.002, 0.8), (0.02, 0.0)]


def tune_tunnel_classifier(spark: SparkSession, data_dir: str, candidates: list[tuple[float, float]] = CANDIDATES,
                           model_path: str | None = None) -> DataFrame:
    """Compare settings of the tunnel classifier, save the best one's model, and report how each did.

    ``candidates`` are pairs of regularization and elastic-net mixing; repeated
    pairs count once.  The model replaces an earlier one at ``model_path``.
    """
    params = [TR.TrainingParams(reg_param=r, elastic_net_param=m) for r, m in dict.fromkeys(candidates)]
    model, results = TR.tune(read_flow_records(spark, data_dir), params)
    TR.save(model, model_path or TR.default_model_path(spark, data_dir) + "-tuned")
    return spark.createDataFrame(
        [(p.reg_param, p.elastic_net_param, score, chosen, final) for p, score, chosen, final in results],
        "reg double, mixing double, auc_hard double, chosen boolean, test_auc_hard double")


def tunnel_share_drift(spark: SparkSession, data_dir: str, model: LinearModel = DEFAULT_MODEL) -> DataFrame:
    """Per UTC day, the share of tunnelled flows by label next to the share a fixed model predicts.

    Labels that drift while predictions stay point at labelling, both together
    at the traffic, predictions alone at the model.  The model's share covers
    the day's usable flows, and so does ``scored_tunnel_share`` beside it.
    """
    flows = read_flow_records(spark, data_dir).where(F.col("ts").isNotNull())
    read = evaluated_once(flows, [utc_day("ts").alias("day"), tunnel_label("label1").alias("label"),
                                  usable_condition().alias("usable"), model.probability(feature_values()).alias("p")])
    usable = F.col("usable")
    return (read.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("tunnel_share"), F.count_if(usable).alias("n_scored"),
        F.avg(F.when(usable, F.col("label"))).alias("scored_tunnel_share"),
        F.avg(F.when(usable, prediction_from_probability(F.col("p")))).alias("predicted_share")))


def feature_moments(rows: DataFrame, features: Column, side: str) -> DataFrame:
    """Per position in an array of features: count, mean and deviation of its finite values as 32-bit floats.

    Each task merges its rows into 76 running moments, so only those are shuffled.
    """
    values = rows.select(F.posexplode(features).alias("position", "x")).select("position", F.col("x").cast("float").alias("x"))
    x = F.col("x").cast("double")
    return (values.where(is_finite("x")).groupBy("position")
            .agg(F.count("x").alias(f"n_{side}"), F.avg(x).alias(f"mean_{side}"), F.stddev_pop(x).alias(f"std_{side}")))


def feature_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model feature, how far live traffic has moved from the landed flows, in landed deviations.

    Missing, unreadable and non-finite values are left out one by one.
    """
    live = with_features(classify(read_flow_messages(spark, data_dir)).where(F.col("_good")))
    names = spark.createDataFrame(list(enumerate(FEATURES)), "position int, feature string")
    both = (names.join(feature_moments(read_flow_records(spark, data_dir), F.array(*feature_values()), "landed"), "position", "left")
            .join(feature_moments(live, feature_array(), "live"), "position", "left").fillna(0, ["n_landed", "n_live"]))
    shift = F.when(F.col("std_landed") > 0, (F.col("mean_live") - F.col("mean_landed")) / F.col("std_landed"))
    return both.select("feature", "n_landed", "mean_landed", "std_landed", "n_live", "mean_live", "std_live", shift.alias("shift"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of model features, and of each feature with the tunnel label.

    Over usable flows; null where a feature has a single value.  Features are
    standardized first, so very small ones count as much as large ones.  Only
    the matrix of 77 x 77 figures reaches the Spark driver.
    """
    names = [*FEATURES, "label"]
    values = F.array_append(F.col("features").cast("array<double>"), F.col("label").cast("double"))
    rows = assemble_features(spark, data_dir).select(array_to_vector(values).alias("values")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        matrix = None
        if rows.count() > 1:
            scaler = StandardScaler(withMean=True, withStd=True, inputCol="values", outputCol="scaled").fit(rows)
            matrix = Correlation.corr(scaler.transform(rows), "scaled").first()[0].toArray()
            matrix[scaler.std.toArray() == 0, :] = matrix[:, scaler.std.toArray() == 0] = float("nan")
    finally:
        rows.unpersist()
    pairs = [(names[i], names[j], None if matrix is None or matrix[i, j] != matrix[i, j] else float(matrix[i, j]))
             for i, j in combinations(range(len(names)), 2)]
    return spark.createDataFrame(pairs, "first string, second string, r double")


def model_exists(spark: SparkSession, path: str) -> bool:
    """Whether a saved model lies at ``path``."""
    metadata = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + "/metadata")
    return metadata.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(metadata)


def ensure_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> str:
    """Path of the saved classifier for ``data_dir``, training and saving one first if none exists."""
    path = model_path or TR.default_model_path(spark, data_dir)
    if not model_exists(spark, path):
        model, _ = TR.train(read_flow_records(spark, data_dir))
        TR.save(model, path)
    return path


def reload_and_score(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Load the saved classifier once and score raw flow rows (no labels needed)."""
    model = TR.load(ensure_model(spark, data_dir, model_path))
    raw = read_flow_records(spark, data_dir).drop("label1", "label2")
    scored = TR.probability_of_tunnel(model.transform(raw))
    return scored.select("flow_id", "src_ip", "ts", F.col("p_tunnel").alias("probability"), "prediction")


def fit_logistic_coefficients(spark: SparkSession, data_dir: str,
                              params: TR.TrainingParams = TR.TrainingParams()) -> DataFrame:
    """Fit the elastic-net logistic regression; one row per feature weight plus the intercept."""
    model, _ = TR.train(read_flow_records(spark, data_dir), params)
    intercept, weights = TR.coefficients(model)
    rows = [(i, name, w) for i, (name, w) in enumerate(zip(FEATURES, weights))] + [(len(FEATURES), "intercept", intercept)]
    return spark.createDataFrame(rows, "position int, term string, coefficient double")


# --- DuckDB statements of the fixed-model jobs ---------------------------------

_DEC = r"'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def _duck_feature(c: str) -> str:
    if c not in RATE_TEXT_FEATURES:
        return c
    t = f"trim({c})"
    return (f"(CASE WHEN regexp_full_match({t}, {_DEC}) THEN TRY_CAST({t} AS FLOAT) "
            f"WHEN {t} = 'NaN' THEN 'NaN'::FLOAT WHEN {t} = 'Infinity' THEN 'Infinity'::FLOAT "
            f"WHEN {t} = '-Infinity' THEN '-Infinity'::FLOAT END)")


_DUCK_FEATURES = [_duck_feature(c) for c in FEATURES]
_DUCK_USABLE = " AND ".join(f"coalesce(isfinite({x}), false)" for x in _DUCK_FEATURES)
_DUCK_SCORED = f"""
WITH scored AS (
  SELECT *, CAST(CASE WHEN label1 IN ('VPN', 'Tor') THEN 1 ELSE 0 END AS DOUBLE) AS label,
         1.0 / (1.0 + exp(-({DEFAULT_MODEL.margin_sql(_DUCK_FEATURES)}))) AS probability
  FROM flow_records WHERE {_DUCK_USABLE}),
predicted AS (SELECT *, CASE WHEN probability > 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM scored)
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT flow_id, src_ip, ts, [{", ".join(f"CAST({x} AS FLOAT)" for x in _DUCK_FEATURES)}] AS features,
       CASE WHEN label1 IN ('VPN', 'Tor') THEN 1 ELSE 0 END AS label
FROM flow_records WHERE {_DUCK_USABLE}
"""

INDEX_LABEL_SQL = f"""
SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, CAST(label AS VARCHAR)) - 1 AS DOUBLE) AS index FROM (
  SELECT CASE WHEN label1 IN ('VPN', 'Tor') THEN 1 ELSE 0 END AS label, count(*) AS n
  FROM flow_records WHERE {_DUCK_USABLE} GROUP BY 1)
"""

PREDICT_FIXED_MODEL_SQL = _DUCK_SCORED + "SELECT flow_id, src_ip, ts, label, probability, prediction FROM predicted"

FILTER_CORRECT_FIXED_MODEL_SQL = _DUCK_SCORED + """
SELECT CAST(label AS INTEGER) AS label, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS n_correct
FROM predicted GROUP BY 1
"""

FIXED_MODEL_ACCURACY_BY_CATEGORY_SQL = _DUCK_SCORED + """
SELECT label2, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_positive,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM predicted GROUP BY label2
"""

DAILY_ACCURACY_FIXED_MODEL_SQL = _DUCK_SCORED + """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy, avg(label) AS positive_rate
FROM predicted WHERE ts IS NOT NULL GROUP BY 1
"""

TUNNEL_SHARE_DRIFT_SQL = f"""
WITH read AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, CASE WHEN label1 IN ('VPN', 'Tor') THEN 1.0 ELSE 0.0 END AS label,
         {_DUCK_USABLE} AS usable,
         CASE WHEN {_DUCK_USABLE} THEN CASE WHEN 1.0 / (1.0 + exp(-({DEFAULT_MODEL.margin_sql(_DUCK_FEATURES)}))) > 0.5
              THEN 1.0 ELSE 0.0 END END AS prediction
  FROM flow_records WHERE ts IS NOT NULL)
SELECT day, count(*) AS n, avg(label) AS tunnel_share, count(*) FILTER (WHERE usable) AS n_scored,
       avg(label) FILTER (WHERE usable) AS scored_tunnel_share, avg(prediction) AS predicted_share
FROM read GROUP BY day
"""

EVALUATE_FIXED_MODEL_SQL = _DUCK_SCORED + """
, ranked AS (
  SELECT label, prediction,
         rank() OVER (ORDER BY probability) + (count(*) OVER (PARTITION BY probability) - 1) / 2.0 AS r
  FROM predicted),
c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS q,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = prediction) AS ok,
         sum(CASE WHEN label = 1 THEN r ELSE 0 END) AS rank_sum
  FROM ranked)
SELECT n,
       CASE WHEN p > 0 AND q > 0 THEN (tp / p + tn / q) / 2 END AS auc_hard,
       CASE WHEN p > 0 AND q > 0 THEN (rank_sum - p * (p + 1) / 2.0) / (p * q) END AS auc,
       CASE WHEN n > 0 THEN ok / n END AS accuracy
FROM c
"""
