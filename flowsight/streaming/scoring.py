"""Scoring arriving flow messages and tracking accuracy per arrival interval.

A message is scored when it is a JSON object whose 76 feature fields are all
present as finite JSON numbers; its label is 1 when 'Label1' is exactly 'VPN'
or 'Tor' (absent counts as 0).  The saved classifier is loaded once when the
job starts and applied to every batch: its preparation stage parses the
features, so no label indexer or preprocessing is refitted per batch.  Messages that cannot be scored are skipped without failing the
batch, and an interval with nothing scorable produces no accuracy row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsight.functions import json as J
from flowsight.functions.labels import tunnel_label
from flowsight.models import training as TR
from flowsight.models.linear import DEFAULT_MODEL, LinearModel, prediction_from_probability
from flowsight.operators import messages as M
from flowsight.operators.intervals import interval_start
from flowsight.schema import DEFAULT_INTERVAL_SECONDS, FEATURES, RATE_TEXT_FEATURES, RAW_FEATURES
from flowsight.sources.messages import read_topic_table_stream
from flowsight.sources.tables import read_flow_messages
from flowsight.streaming.jobs import new_run, run_keyed
from flowsight.streaming.runner import run_file_sink, start_foreach_batch
from flowsight.streaming.sinks import SumTable


def message_features(messages: DataFrame) -> DataFrame:
    """Messages that can be scored, with their 76 features (double) and label.

    Adds ``x`` (array of the 76 JSON numbers) and ``label``; keeps partition,
    offset and arrival_ts.
    """
    cols = [F.col("partition"), F.col("offset"), F.col("arrival_ts"), M.is_object().alias("_object"),
            M.feature_array().alias("x"),
            tunnel_label(J.json_string(M.parsed(), "Label1")).cast("double").alias("label")]
    return (M.evaluated_once(M.with_features(M.with_parsed(messages)), cols)
            .where(F.col("_object") & all_finite(F.col("x"), len(RAW_FEATURES))).drop("_object"))


def all_finite(x: Column, size: int) -> Column:
    """True when an array of ``size`` numbers holds no null, NaN or infinity.

    Built from plain array functions (no lambda), so it stays in generated
    code: ascending ``sort_array`` puts nulls first and NaN last (Spark orders
    NaN above every number), so the two ends decide the whole array.
    """
    ordered = F.sort_array(x, asc=True)
    first, last = F.element_at(ordered, 1), F.element_at(ordered, size)
    inf = F.lit(float("inf"))
    return F.coalesce((F.size(x) == size) & first.isNotNull() & (first > -inf) & (last < inf), F.lit(False))


def score_messages(messages: DataFrame, model: LinearModel = DEFAULT_MODEL) -> DataFrame:
    """Scorable messages with probability and prediction of a fixed linear model."""
    feats = message_features(messages)
    xs = [F.col("x")[i] for i in range(len(FEATURES))]
    p = model.probability(xs)
    return (feats.withColumn("probability", p)
            .withColumn("prediction", prediction_from_probability(F.col("probability"))))


def message_flow_rows(messages: DataFrame) -> DataFrame:
    """Messages that are JSON objects shaped like flow records, for a saved classifier.

    Float features arrive as 32-bit floats and the two rate features as the
    text of their number, exactly the column types the model was trained on;
    the label comes from 'Label1'.  ``src_ip`` is null and ``well_formed``
    false where the message lacks what every flow must have.
    """
    read = M.with_features(M.with_parsed(messages))
    cols = [F.col(M.FEATURES_READ).getField(raw).cast("string" if name in RATE_TEXT_FEATURES else "float").alias(name)
            for raw, name in zip(RAW_FEATURES, FEATURES)]
    rows = M.evaluated_once(read, [F.col("partition"), F.col("offset"), F.col("arrival_ts"),
                                   M.is_object().alias("_object"), M.is_well_formed().alias("well_formed"), *cols,
                                   J.json_string(M.parsed(), "Src IP").alias("src_ip"),
                                   tunnel_label(J.json_string(M.parsed(), "Label1")).cast("double").alias("label")])
    return rows.where(F.col("_object")).drop("_object")


def accuracy_per_interval(scored: DataFrame, seconds: int, watermark: str | None = None) -> DataFrame:
    """Per arrival interval with scored messages: n and the percentage predicted correctly.

    A ``watermark`` bounds the stream's state, but drops messages that come later than it allows.
    """
    if scored.isStreaming and watermark:
        scored = scored.withWatermark("arrival_ts", watermark)
    return (scored.groupBy(F.window("arrival_ts", f"{seconds} seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("ok"))
            .select(F.col("w.start").alias("interval_start"), "n",
                    (F.lit(100.0) * F.col("ok") / F.col("n")).alias("accuracy_pct")))


_ACCURACY_COLUMNS = (("interval_start", "TIMESTAMP"), ("n", "BIGINT"), ("accuracy_pct", "DOUBLE"))


def stream_score_fixed_model(spark: SparkSession, data_dir: str, model: LinearModel = DEFAULT_MODEL) -> DataFrame:
    """One prediction per scorable message, written with the exactly-once file sink."""
    scored = score_messages(read_topic_table_stream(spark, data_dir), model).select(
        "partition", "offset", "probability", "prediction", "label")
    run = new_run(spark, "stream_score_fixed_model")
    out = f"{run.root}/tables/scores"
    run_file_sink(scored, out, run.checkpoint("scores"))
    return spark.read.parquet(out)


def stream_accuracy_fixed_model(spark: SparkSession, data_dir: str, model: LinearModel = DEFAULT_MODEL,
                                seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Per arrival interval: scorable messages and the fixed model's accuracy in percent."""
    scored = score_messages(read_topic_table_stream(spark, data_dir), model)
    return run_keyed(spark, "stream_accuracy_fixed_model", accuracy_per_interval(scored, seconds), _ACCURACY_COLUMNS)


@dataclass(frozen=True)
class AccuracyTable(SumTable):
    """Scored and correctly predicted messages per interval, read as the number scored and the accuracy in percent."""

    def read(self, spark: SparkSession) -> DataFrame:
        return self.stored(spark).select("interval_start", "n", (F.lit(100.0) * F.col("ok") / F.col("n")).alias("accuracy_pct"))


def accuracy_table(namespace: str, root: str) -> AccuracyTable:
    """The classifier's accuracy per interval, in ``namespace``, stored under ``root``."""
    return AccuracyTable(f"{namespace}.accuracy", f"{root}/accuracy",
                         (("interval_start", "TIMESTAMP"), ("n", "BIGINT"), ("ok", "BIGINT")))


@dataclass
class AccuracyWriter:
    """``foreachBatch`` writer: scores a batch and adds its results per arrival interval to the accuracy table."""

    model: PipelineModel
    table: AccuracyTable
    seconds: int = DEFAULT_INTERVAL_SECONDS

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        scored = self.model.transform(message_flow_rows(batch))
        rows = (scored.groupBy(interval_start("arrival_ts", self.seconds).alias("interval_start"))
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("ok"))).persist()
        try:
            count = rows.count()
            if count:
                self.table.write_batch(rows, batch_id, count)
        finally:
            rows.unpersist()


def start_classifier(messages: DataFrame, model: PipelineModel, table: AccuracyTable, checkpoint: str,
                     seconds: int = DEFAULT_INTERVAL_SECONDS, processing_time: str | None = None) -> StreamingQuery:
    """Score a message stream with a loaded classifier, keeping its accuracy per arrival interval in ``table``.

    ``processing_time`` (e.g. '2 seconds') keeps it running until stopped;
    without it the query processes everything available and stops.  Started
    again with the same table and checkpoint, it goes on where it was.  The
    stream keeps no state, and a message counts however late it comes.
    """
    table.ensure(messages.sparkSession)
    return start_foreach_batch(messages, AccuracyWriter(model, table, seconds), checkpoint, "append", processing_time)


def classification_accuracy(spark: SparkSession, messages: DataFrame, model: PipelineModel,
                            seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Per arrival interval accuracy of a loaded classifier over all available messages."""
    run = new_run(spark, "classification_accuracy")
    table = accuracy_table(run.namespace, f"{run.root}/tables")
    start_classifier(messages, model, table, run.checkpoint("accuracy"), seconds).awaitTermination()
    return table.read(spark)


def stream_classification_accuracy(spark: SparkSession, data_dir: str, model_path: str | None = None,
                                   seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Score arriving messages with the saved classifier (loaded once); accuracy per interval.

    Without ``model_path`` the classifier saved for this data folder is used,
    and trained first when none has been saved yet.
    """
    from flowsight.plans.models import ensure_model

    model = TR.load(ensure_model(spark, data_dir, model_path))
    return classification_accuracy(spark, read_topic_table_stream(spark, data_dir), model, seconds)


def tunnel_users(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Per sender with scored messages: n, n_tunnel (taken for VPN or Tor) and their share.  No label is read."""
    scored = model.transform(message_flow_rows(messages).where("well_formed").drop("label"))
    return (scored.groupBy("src_ip").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == 1).alias("n_tunnel"))
            .withColumn("share", F.col("n_tunnel") / F.col("n")))


def tunnel_users_report(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The senders of the live topic, and how many of their flows the saved classifier takes for tunnelled."""
    from flowsight.plans.models import ensure_model

    return tunnel_users(read_flow_messages(spark, data_dir), TR.load(ensure_model(spark, data_dir, model_path)))


def train_and_monitor(spark: SparkSession, data_dir: str, seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Train the classifier on the landed flows, save it, then track its accuracy on the topic."""
    from flowsight.plans.models import train_tunnel_classifier

    path = TR.default_model_path(spark, data_dir)
    train_tunnel_classifier(spark, data_dir, path)
    return classification_accuracy(spark, read_topic_table_stream(spark, data_dir), TR.load(path), seconds)


# --- DuckDB statements of the fixed-model stream jobs -----------------------------

def _duck_features() -> list[str]:
    from flowsight.plans.messages import duck_number

    return [duck_number(f) for f in RAW_FEATURES]


def _scored_sql() -> str:
    from flowsight.plans.messages import DUCK_CLASSIFIED, duck_string

    xs = _duck_features()
    usable = " AND ".join(f"coalesce(isfinite({x}), false)" for x in xs)
    return DUCK_CLASSIFIED + f""",
scored AS (
  SELECT "partition", "offset", arrival_ts,
         1.0 / (1.0 + exp(-({DEFAULT_MODEL.margin_sql(xs)}))) AS probability,
         CAST(CASE WHEN {duck_string('Label1')} IN ('VPN', 'Tor') THEN 1 ELSE 0 END AS DOUBLE) AS label
  FROM classified WHERE is_obj AND {usable}),
predicted AS (SELECT *, CASE WHEN probability > 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM scored)
"""


STREAM_SCORE_FIXED_MODEL_SQL = _scored_sql() + """
SELECT "partition", "offset", probability, prediction, label FROM predicted
"""

STREAM_ACCURACY_FIXED_MODEL_SQL = _scored_sql() + """
SELECT to_timestamp(floor(epoch_us(arrival_ts) / 2000000) * 2) AS interval_start, count(*) AS n,
       100.0 * count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy_pct
FROM predicted GROUP BY floor(epoch_us(arrival_ts) / 2000000)
"""
