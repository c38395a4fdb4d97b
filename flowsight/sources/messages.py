"""Flow messages: publishing flows as JSON and reading the flow topic.

A publisher sends one flat JSON object per flow, without a message key,
under the raw capture names.  Readers deliver the topic as rows of
(partition, offset, arrival_ts, value) whether it comes from a Kafka topic or
from landed Parquet files, so every job downstream is source-agnostic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.functions import json as J
from flowsight.functions.numbers import is_finite, rate_text_value
from flowsight.operators import messages as M
from flowsight.schema import FLOW_MESSAGES_SCHEMA, RATE_TEXT_FEATURES, RAW_CAPTURE_FIELDS, RAW_TO_COLUMN


def flow_message_values(flows: DataFrame) -> DataFrame:
    """One JSON message per flow row: column ``value``.

    Every capture field is present under its raw name, null fields as JSON
    null.  'Timestamp' is ts in whole epoch seconds.  Features are JSON
    numbers; rate texts become their numeric value, and non-finite values or
    unreadable text become null.  Strings keep their exact text.
    """
    fields = []
    for raw in RAW_CAPTURE_FIELDS:
        col = RAW_TO_COLUMN[raw]
        if col == "ts":
            value = F.unix_seconds(F.col("ts"))
        elif col in RATE_TEXT_FEATURES:
            number = rate_text_value(col, "double")
            value = F.when(is_finite(number), number)
        elif col in ("flow_id", "src_ip", "dst_ip", "label1", "label2", "src_port", "dst_port", "protocol"):
            value = F.col(col)
        else:
            number = F.col(col).cast("double")
            value = F.when(is_finite(number), number)
        fields.append(value.alias(raw))
    payload = F.struct(*fields)
    return flows.select(F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


def publish_messages(messages: DataFrame, target: str, fmt: str = "text", **options: str) -> None:
    """Write a ``value`` column to a topic (``fmt='kafka'``) or a folder of text files.

    Messages carry no key.  For Kafka, pass ``kafka.bootstrap.servers`` and
    ``topic`` as options; for files, ``target`` is the folder.
    """
    writer = messages.select("value").write.options(**options)
    if fmt == "kafka":
        writer.format("kafka").save()
    else:
        writer.mode("errorifexists").format(fmt).save(target)


def read_message_stream(spark: SparkSession, source: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The flow topic as a streaming DataFrame of (partition, offset, arrival_ts, value).

    ``fmt='kafka'`` subscribes to a topic (pass ``kafka.bootstrap.servers`` and
    ``subscribe``; offsets start at ``latest`` unless ``startingOffsets`` is
    given and then resume from the checkpoint); the broker time becomes
    ``arrival_ts``.  A file format (Parquet, ORC, JSON lines) reads landed
    topic files holding the same four columns from the folder ``source``;
    ``pathGlobFilter`` selects files.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "latest", **options}
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(
            F.col("partition").cast("int").alias("partition"),
            F.col("offset").cast("bigint").alias("offset"),
            F.col("timestamp").alias("arrival_ts"),
            F.col("value").cast("string").alias("value"),
        )
    return spark.readStream.format(fmt).schema(FLOW_MESSAGES_SCHEMA).options(**options).load(source)


def read_published_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream messages that ``publish_messages`` wrote to a folder of Parquet files.

    No broker has stamped them, so a message arrives at its own 'Timestamp', and
    without a time if it has none.  File and row stand for partition and offset.
    """
    raw = spark.readStream.schema("value string").parquet(folder).select(
        F.hash("_metadata.file_name").alias("partition"),
        F.col("_metadata.row_index").alias("offset"), "value")
    at = F.timestamp_seconds(J.json_integer(M.parsed(), "Timestamp"))
    return M.with_parsed(raw).select("partition", "offset", at.alias("arrival_ts"), "value")


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it lives."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_topic_table_stream(spark: SparkSession, data_dir: str, name: str = "flow_messages", **options: str) -> DataFrame:
    """Stream a landed topic table ``<data_dir>/<name>.parquet`` (a file or a folder of files)."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        return read_message_stream(spark, path, "parquet", **options)
    return read_message_stream(spark, data_dir, "parquet", pathGlobFilter=f"{name}.parquet", **options)
