"""The capture CSV: scanning it as text and landing it as a typed table.

The capture file is a headered CSV with raw capture names.  Scanning declares
an all-text schema for every capture field, so nothing is cast and no value is
lost; names are normalized to snake_case.  Landing types the text once and
writes a Parquet table to cluster storage, skipping the write when a finished
landing already exists.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsight.functions.numbers import decimal_text_to_double, rate_text_value
from flowsight.schema import CAPTURE_TEXT_SCHEMA, FEATURES, FLOW_RECORDS_SCHEMA, RAW_CAPTURE_FIELDS
from flowsight.session import table_path

CSV_OPTIONS = {
    "header": "true",
    # Refuse a file whose header names other columns, or the same in another order.
    "enforceSchema": "false",
    # Keep field text exactly as written: no trimming of either side.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "multiLine": "false",
}


def read_capture_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan headered capture CSV files as text, with normalized column names.

    The header must name the capture fields in their order.  Field text is kept exactly (spaces and case); an empty
    field, quoted or not, becomes null.
    """
    header = T.StructType([T.StructField(raw, T.StringType()) for raw in RAW_CAPTURE_FIELDS])
    text = spark.read.options(**CSV_OPTIONS).schema(header).csv(path).toDF(*CAPTURE_TEXT_SCHEMA.names)
    return text.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) for f in CAPTURE_TEXT_SCHEMA.fields])


def _int_text(c: str):
    t = F.trim(F.col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def type_capture(text: DataFrame) -> DataFrame:
    """Type a text capture: ports and protocol int, ts from epoch seconds, features as float[76].

    Feature text that is not a number after trimming spaces becomes null;
    'NaN' and 'Infinity' stay non-finite.  Addresses and labels keep their text.
    """
    features = F.array(*[rate_text_value(c, "float") for c in FEATURES])
    epoch = decimal_text_to_double(F.trim(F.col("timestamp")))
    return text.select(
        F.col("flow_id"), F.col("src_ip"), _int_text("src_port").alias("src_port"),
        F.col("dst_ip"), _int_text("dst_port").alias("dst_port"), _int_text("protocol").alias("protocol"),
        F.timestamp_seconds(F.floor(epoch).cast("bigint")).alias("ts"),
        features.alias("features"), F.col("label1"), F.col("label2"),
    )


def flow_record_rows(text: DataFrame) -> DataFrame:
    """Type a text capture in the layout of the flow table: one column per capture field.

    The two rate features stay text, as in the flow table; the other features become 32-bit floats.
    """
    def typed(field: T.StructField) -> Column:
        if field.name == "ts":
            epoch = decimal_text_to_double(F.trim(F.col("timestamp")))
            return F.timestamp_seconds(F.floor(epoch).cast("bigint"))
        if isinstance(field.dataType, T.IntegerType):
            return _int_text(field.name)
        if isinstance(field.dataType, T.FloatType):
            return rate_text_value(field.name, "float")
        return F.col(field.name)

    return text.select(*[typed(f).alias(f.name) for f in FLOW_RECORDS_SCHEMA.fields])


def _land(rows: DataFrame, dest: str) -> DataFrame:
    """Write ``rows`` at ``dest`` unless a finished landing is there; return what is there.

    The rows are written beside ``dest`` and moved in when complete, so a failed
    write never passes for a landing.
    """
    spark = rows.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target, aside = path(dest), f"{dest.rstrip('/')}.landing-{uuid.uuid4().hex[:12]}"
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(target):
        rows.write.parquet(aside)
        if not fs.rename(path(aside), target):
            raise RuntimeError(f"could not move the landing from {aside} to {dest}")
    elif not fs.exists(path(target, "_SUCCESS")):
        raise RuntimeError(f"{dest} exists but is not a finished landing")
    return spark.read.parquet(dest)


def land_flow_dataset(spark: SparkSession, csv_path: str, dest: str) -> DataFrame:
    """Land the capture CSV at ``dest`` as typed Parquet with the features in one array, once."""
    return _land(type_capture(read_capture_csv(spark, csv_path)), dest)


def land_flow_records(spark: SparkSession, csv_path: str, data_dir: str) -> DataFrame:
    """Land the capture CSV as the flow table of ``data_dir``, which the reports and the trainer read, once."""
    return _land(flow_record_rows(read_capture_csv(spark, csv_path)), table_path(data_dir, "flow_records"))


def write_capture_csv(flows_text: DataFrame, path: str) -> None:
    """Write text capture rows (normalized names, capture order) as headered CSV with raw names.

    Text is written exactly, spaces included; nulls become empty fields.
    """
    renamed = flows_text.select(*[F.col(f.name).alias(raw) for f, raw in zip(CAPTURE_TEXT_SCHEMA.fields, RAW_CAPTURE_FIELDS)])
    (renamed.write.mode("errorifexists").option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
