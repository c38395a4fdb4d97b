"""Decoding flow messages with a declared schema, and setting bad ones aside.

A message is well-formed when its value is one JSON object whose 'Src IP' is a
JSON string and whose 'Timestamp' is a JSON integer (epoch seconds).  Other
fields are taken by name when present with the right JSON kind and are null
otherwise, so a missing feature or label never fails a job.  Malformed
messages keep their partition, offset and value and get a reason instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsight.functions import json as J
from flowsight.schema import RAW_FEATURES, RAW_MEASURE

PARSED, FEATURES_READ = "_msg", "_features"
REASON_NOT_JSON = "not_json"
REASON_MISSING_FIELD = "missing_field"


def with_parsed(messages: DataFrame) -> DataFrame:
    """Add the parsed VARIANT of ``value`` as column ``_msg`` (null when not JSON)."""
    read = messages.select("*", F.inline(F.array(F.struct(J.enclosed_json("value").alias("_enclosed")))))
    return read.select(*[F.col(c) for c in messages.columns],
                       F.inline(F.array(F.struct(J.sole_value("_enclosed").alias(PARSED)))))


def parsed() -> Column:
    return F.col(PARSED)


def is_object() -> Column:
    return J.is_json_object(F.col("value"), parsed())


def is_well_formed() -> Column:
    """Well-formed: a JSON object with string 'Src IP' and integer 'Timestamp' (never null)."""
    v = parsed()
    return is_object() & (J.json_kind(v, "Src IP") == J.STRING) & (J.json_kind(v, "Timestamp") == J.INTEGER)


def reason() -> Column:
    """Why a message is set aside; null for a well-formed message."""
    return (F.when(~is_object(), F.lit(REASON_NOT_JSON))
            .when(~is_well_formed(), F.lit(REASON_MISSING_FIELD)))


def classify(messages: DataFrame) -> DataFrame:
    """Parse once and add ``_good`` (well-formed flag)."""
    return with_parsed(messages).withColumn("_good", is_well_formed())


def decoded_columns() -> list[Column]:
    """Typed fields of a well-formed message (parsed column must be present)."""
    v = parsed()
    return [
        J.json_string(v, "Src IP").alias("src_ip"),
        J.json_string(v, "Dst IP").alias("dst_ip"),
        F.timestamp_seconds(J.json_integer(v, "Timestamp")).alias("ts"),
        J.json_number(v, RAW_MEASURE).alias("total_fwd_packet"),
        J.json_number(v, "Flow Bytes/s").alias("flow_bytes_s"),
        J.json_string(v, "Label1").alias("label1"),
        J.json_string(v, "Label2").alias("label2"),
    ]


def evaluated_once(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Project ``columns`` so that later filters see their values, not their formulas.

    The row is emitted by a one-row generator; Spark never pushes a filter on a
    generator's output beneath it, so each message is parsed and each field
    read once per row however many conditions refer to the results.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def decode_flow_messages(messages: DataFrame) -> DataFrame:
    """Well-formed messages as typed rows, keyed by (partition, offset); copies kept."""
    cols = [F.col("partition"), F.col("offset"), F.col("arrival_ts"), is_well_formed().alias("_good"),
            *decoded_columns()]
    return evaluated_once(with_parsed(messages), cols).where(F.col("_good")).drop("_good")


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that are not well-formed, unchanged, with a reason."""
    return (with_parsed(messages).where(~is_well_formed())
            .select("partition", "offset", "arrival_ts", "value", reason().alias("reason")))


#: Declared types of the model's features in a message.
FEATURE_SCHEMA = T.StructType([T.StructField(raw, T.DoubleType()) for raw in RAW_FEATURES])


def with_features(read: DataFrame) -> DataFrame:
    """Add ``_features``: all 76 features of a message, read in one typed parse of its ``value``.

    The parser takes only JSON numbers for numbers; any other value gives null.
    """
    typed = F.from_json("value", FEATURE_SCHEMA, {"allowNonNumericNumbers": "false"})
    return read.select("*", F.inline(F.array(F.struct(typed.alias(FEATURES_READ)))))


def feature_array() -> Column:
    """The 76 features of ``with_features`` in model order; null where absent or not a number."""
    return F.array(*[F.col(FEATURES_READ).getField(raw) for raw in RAW_FEATURES])


def measure_kind() -> Column:
    return J.json_kind(parsed(), RAW_MEASURE)
