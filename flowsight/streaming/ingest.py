"""Ingesting the flow topic into a typed flow table, with a quarantine for bad messages.

Each micro-batch is parsed once with the declared message schema (no per-batch
inference).  Good messages go to the flow table and malformed ones, with their
partition, offset and reason, to the quarantine table.  Both writes overwrite
the batch's own partition (``batch_id``), so a batch replayed after a failure
replaces its earlier output and a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.functions import json as J
from flowsight.operators import messages as M
from flowsight.plans.messages import DUCK_CLASSIFIED, duck_number, duck_string
from flowsight.schema import RAW_FEATURES
from flowsight.sources.messages import read_topic_table_stream
from flowsight.streaming.jobs import new_run
from flowsight.streaming.runner import run_available


def typed_flows(classified: DataFrame) -> DataFrame:
    """Good messages as typed flow rows with the 76 features as doubles."""
    v = M.parsed()
    return M.with_features(classified.where(F.col("_good"))).select(
        "partition", "offset", "arrival_ts",
        J.json_string(v, "Src IP").alias("src_ip"), J.json_string(v, "Dst IP").alias("dst_ip"),
        F.timestamp_seconds(J.json_integer(v, "Timestamp")).alias("ts"),
        M.feature_array().alias("features"),
        J.json_string(v, "Label1").alias("label1"), J.json_string(v, "Label2").alias("label2"))


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("_good")).select(
        "partition", "offset", "arrival_ts", "value", M.reason().alias("reason"))


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


@dataclass
class IngestWriter:
    """``foreachBatch`` writer of the flow and quarantine tables."""

    flows_path: str
    quarantine_path: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        classified = M.classify(batch).persist()
        try:
            _write_batch_partition(typed_flows(classified), self.flows_path, batch_id)
            _write_batch_partition(quarantined(classified), self.quarantine_path, batch_id)
        finally:
            classified.unpersist()


def start_ingest(messages: DataFrame, flows_path: str, quarantine_path: str, checkpoint: str):
    """Run the ingest over a message stream until all available input is in the tables."""
    run_available(messages, IngestWriter(flows_path, quarantine_path), checkpoint, output_mode="append")


def ingest_flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a typed flow table (bad messages to a quarantine table); return the flows."""
    run = new_run(spark, "ingest_flow_messages")
    flows_path = f"{run.root}/tables/flows"
    quarantine_path = f"{run.root}/tables/quarantine"
    start_ingest(read_topic_table_stream(spark, data_dir), flows_path, quarantine_path, run.checkpoint("ingest"))
    return spark.read.parquet(flows_path).drop("batch_id")


INGEST_FLOW_MESSAGES_SQL = DUCK_CLASSIFIED + f"""
SELECT "partition", "offset", arrival_ts, {duck_string('Src IP')} AS src_ip, {duck_string('Dst IP')} AS dst_ip,
       to_timestamp(CAST(json_extract(jv, '$."Timestamp"') AS BIGINT)) AS ts,
       [{", ".join(duck_number(f) for f in RAW_FEATURES)}] AS features,
       {duck_string('Label1')} AS label1, {duck_string('Label2')} AS label2
FROM classified WHERE good
"""
