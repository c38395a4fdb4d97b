"""Batch jobs over the flow topic as landed (partition, offset, arrival_ts, value).

Each message is parsed once into a VARIANT; kinds and typed fields are read
from it.  Per-field counts are one wide aggregate in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsight.functions import json as J
from flowsight.functions.dates import utc_day
from flowsight.operators import messages as M
from flowsight.operators.intervals import fill_intervals, interval_start
from flowsight.schema import (DEFAULT_INTERVAL_SECONDS, RAW_FEATURES, RAW_IDS, RAW_LABELS, RAW_MEASURE)
from flowsight.session import new_run_path
from flowsight.sources.messages import flow_message_values, publish_messages
from flowsight.sources.tables import read_flow_messages, read_flow_records

# JSON kind each expected message field should have.
EXPECTED_KINDS: dict[str, str] = {
    **{f: "string" for f in ("Flow ID", "Src IP", "Dst IP", "Label1", "Label2")},
    **{f: "integer" for f in ("Src Port", "Dst Port", "Protocol", "Timestamp")},
    **{f: "number" for f in RAW_FEATURES},
}
EXPECTED_FIELDS: tuple[str, ...] = RAW_IDS + RAW_FEATURES + RAW_LABELS


def decode_flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed messages as typed rows with a declared schema; others left out."""
    return M.decode_flow_messages(read_flow_messages(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set messages that cannot be decoded aside in a table of their own, and return that table.

    They are unchanged, with the reason not_json or missing_field.
    """
    path = new_run_path(spark, "quarantine")
    M.quarantine(read_flow_messages(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def cast_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well-formed message: the JSON kind of the forward-packet field and its numeric value.

    A JSON number is taken as is; a JSON string counts when it is decimal text
    ("12" gives 12, "abc" gives null).
    """
    msgs = M.with_parsed(read_flow_messages(spark, data_dir)).where(M.is_well_formed())
    kind = M.measure_kind()
    raw_kind = F.when(J.is_numeric_kind(kind), F.lit("number")).when(kind == J.STRING, F.lit("string")) \
        .when(kind == J.ABSENT, F.lit("absent")).when(kind == J.NULL, F.lit("null")).otherwise(F.lit("other"))
    return msgs.select("partition", "offset", raw_kind.alias("raw_kind"),
                       J.json_number_or_numeric_text(M.parsed(), RAW_MEASURE).alias("measure"))


def infer_message_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level field seen in object messages, how many carry it, and its widest JSON type.

    Each message's fields are exploded from its VARIANT and counted with a
    partial aggregate per task, so the schema is inferred in one distributed
    pass without collecting messages.  Type order: integer < number < string;
    booleans, objects and arrays count as string; null when every value is null.
    """
    objects = M.evaluated_once(M.with_parsed(read_flow_messages(spark, data_dir)),
                               [M.is_object().alias("obj"), M.parsed().alias("v")]).where(F.col("obj"))
    t = F.schema_of_variant(F.col("value"))
    type_rank = (F.when(t == "VOID", 0).when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), 1)
                 .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), 2).otherwise(3))
    fields = (objects.select("v").lateralJoin(spark.tvf.variant_explode(F.col("v").outer()))
              .select(F.col("key").alias("field"), type_rank.alias("type_rank")))
    names = F.array(F.lit(None).cast("string"), F.lit("integer"), F.lit("number"), F.lit("string"))
    return (fields.groupBy("field")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.max("type_rank").alias("r"))
            .select("field", "n_messages", F.get(names, F.col("r")).alias("json_type")))


def message_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per expected field (85 rows): well-formed messages lacking it, holding null, or of the wrong type.

    Each well-formed message's fields are exploded from its VARIANT and
    matched to the 85 expected fields (a fixed, broadcast list); the kind test
    is one small expression per field occurrence, and counts are aggregated
    per field, partially on each task.  Every well-formed message carries
    'Timestamp', so its count is the number of well-formed messages, from
    which the missing counts follow.
    """
    msgs = M.evaluated_once(M.with_parsed(read_flow_messages(spark, data_dir)),
                            [M.is_well_formed().alias("good"), M.parsed().alias("v")])
    occurrences = (msgs.where(F.col("good")).select("v")
                   .lateralJoin(spark.tvf.variant_explode(F.col("v").outer()))
                   .select(F.col("key").alias("field"), F.schema_of_variant(F.col("value")).alias("t")))
    expected = spark.createDataFrame(list(EXPECTED_KINDS.items()), "field string, want string")
    t = F.col("t")
    kind = (F.when(t == "VOID", F.lit("null"))
            .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
            .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("number"))
            .when(t == "STRING", F.lit("string")).otherwise(F.lit("other")))
    want = F.col("want")
    ok = (kind == want) | ((want == "number") & (kind == "integer"))
    per_field = (occurrences.join(F.broadcast(expected), "field")
                 .select("field", kind.alias("kind"), ok.alias("ok"))
                 .groupBy("field")
                 .agg(F.count(F.lit(1)).alias("n_present"), F.count_if(F.col("kind") == "null").alias("n_null"),
                      F.count_if((F.col("kind") != "null") & ~F.col("ok")).alias("n_wrong_type")))
    # Expected fields never seen get zero counts; the window spans those 85 rows only.
    n_good = F.max(F.when(F.col("field") == "Timestamp", F.col("n_present"))).over(Window.partitionBy())
    return (expected.select("field").join(per_field, "field", "left")
            .select("field", F.coalesce("n_present", F.lit(0)).alias("n_present"),
                    F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"),
                    F.coalesce("n_wrong_type", F.lit(0)).cast("bigint").alias("n_wrong_type"))
            .withColumn("n_good", F.coalesce(n_good, F.lit(0)))
            .select("field", (F.col("n_good") - F.col("n_present")).cast("bigint").alias("n_missing"),
                    "n_null", "n_wrong_type"))


def dedup_flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct well-formed message text: its first delivery and the number of copies.

    First means smallest arrival_ts, then partition, then offset; ``min`` of a
    struct picks it inside the aggregate, so copies are combined map-side.
    Texts are grouped by their 256-bit digest, which sorts faster than they do.
    """
    msgs = M.with_parsed(read_flow_messages(spark, data_dir)).where(M.is_well_formed())
    first = F.min(F.struct("arrival_ts", "partition", "offset"))
    return (msgs.groupBy(F.unhex(F.sha2("value", 256)).alias("digest"))
            .agg(first.alias("f"), F.any_value("value").alias("value"), F.count(F.lit(1)).alias("copies"))
            .select("f.partition", "f.offset", "f.arrival_ts", "value", "copies"))


def late_message_report(spark: SparkSession, data_dir: str, threshold_s: float = 3600.0) -> DataFrame:
    """Per UTC day of event time: messages, late messages and the largest lateness in seconds."""
    decoded = M.decode_flow_messages(read_flow_messages(spark, data_dir))
    lateness = (F.unix_micros("arrival_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return (decoded.select(utc_day("ts").alias("day"), lateness.alias("lateness"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("lateness") > F.lit(threshold_s)).alias("n_late"),
                 F.max("lateness").alias("max_lateness_s")))


def fill_idle_intervals(spark: SparkSession, data_dir: str, seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Every arrival interval from the first to the last, with its message count; idle ones flagged."""
    msgs = read_flow_messages(spark, data_dir)
    counts = (msgs.groupBy(interval_start("arrival_ts", seconds).alias("interval_start"))
              .agg(F.count(F.lit(1)).alias("n_messages")))
    filled = fill_intervals(spark, counts, seconds)
    return filled.select("interval_start", F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages")) \
        .withColumn("idle", F.col("n_messages") == 0)


def publish_flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every flow record as one keyless JSON message to a folder of text files, and return them.

    The fields have the raw capture names.  The files are compressed, as the names
    repeat in every message, and small enough to be read side by side.
    """
    path = new_run_path(spark, "published")
    publish_messages(flow_message_values(read_flow_records(spark, data_dir)), path, "text",
                     compression="gzip", maxRecordsPerFile="200000")
    return spark.read.text(path)


def json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish flow records as messages and decode them again with the declared schema."""
    flows = read_flow_records(spark, data_dir).where(F.col("ts").isNotNull())
    msgs = flow_message_values(flows).select(
        F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.current_timestamp().alias("arrival_ts"), "value")
    return (M.decode_flow_messages(msgs)
            .select("src_ip", "dst_ip", "ts", "total_fwd_packet", "flow_bytes_s", "label1", "label2"))


# DuckDB: the expected round trip, straight from the flow table.
JSON_ROUND_TRIP_SQL = r"""
SELECT src_ip, dst_ip, ts, CAST(total_fwd_packet AS DOUBLE) AS total_fwd_packet,
       CASE WHEN regexp_full_match(trim(flow_bytes_s), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                 AND isfinite(TRY_CAST(trim(flow_bytes_s) AS DOUBLE))
            THEN TRY_CAST(trim(flow_bytes_s) AS DOUBLE) END AS flow_bytes_s,
       label1, label2
FROM flow_records WHERE ts IS NOT NULL
"""



# --- DuckDB statements of the message jobs -------------------------------------

def duck_path(name: str) -> str:
    return "'$.\"" + name + "\"'"


def duck_kind(name: str) -> str:
    t = f"json_type(jv, {duck_path(name)})"
    return (f"(CASE WHEN NOT is_obj THEN NULL WHEN {t} IS NULL THEN 'absent' WHEN {t} = 'NULL' THEN 'null' "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN {t} IN ('DOUBLE', 'HUGEINT') THEN 'number' "
            f"WHEN {t} = 'VARCHAR' THEN 'string' ELSE lower({t}) END)")


def duck_string(name: str) -> str:
    return f"(CASE WHEN {duck_kind(name)} = 'string' THEN json_extract_string(jv, {duck_path(name)}) END)"


def duck_number(name: str) -> str:
    return (f"(CASE WHEN {duck_kind(name)} IN ('integer', 'number') "
            f"THEN CAST(json_extract(jv, {duck_path(name)}) AS DOUBLE) END)")


DUCK_CLASSIFIED = f"""
WITH valid AS (
  SELECT "partition", "offset", arrival_ts, value,
         CASE WHEN coalesce(json_valid(value), false) THEN value ELSE '{{}}' END AS jv,
         coalesce(json_valid(value), false) AS is_valid
  FROM flow_messages),
parsed AS (SELECT *, is_valid AND json_type(jv) = 'OBJECT' AS is_obj FROM valid),
classified AS (
  SELECT *, coalesce(is_obj AND {duck_kind('Src IP')} = 'string' AND {duck_kind('Timestamp')} = 'integer', false) AS good
  FROM parsed)
"""

DECODE_FLOW_MESSAGES_SQL = DUCK_CLASSIFIED + f"""
SELECT "partition", "offset", arrival_ts, {duck_string('Src IP')} AS src_ip, {duck_string('Dst IP')} AS dst_ip,
       to_timestamp(CAST(json_extract(jv, '$."Timestamp"') AS BIGINT)) AS ts,
       {duck_number(RAW_MEASURE)} AS total_fwd_packet, {duck_number('Flow Bytes/s')} AS flow_bytes_s,
       {duck_string('Label1')} AS label1, {duck_string('Label2')} AS label2
FROM classified WHERE good
"""

QUARANTINE_BAD_MESSAGES_SQL = DUCK_CLASSIFIED + """
SELECT "partition", "offset", arrival_ts, value,
       CASE WHEN NOT is_obj THEN 'not_json' ELSE 'missing_field' END AS reason
FROM classified WHERE NOT good
"""

CAST_MEASURE_SQL = DUCK_CLASSIFIED + rf"""
SELECT "partition", "offset",
       CASE WHEN {duck_kind(RAW_MEASURE)} IN ('integer', 'number') THEN 'number' ELSE {duck_kind(RAW_MEASURE)} END
         AS raw_kind,
       CASE WHEN {duck_kind(RAW_MEASURE)} IN ('integer', 'number') THEN {duck_number(RAW_MEASURE)}
            WHEN {duck_kind(RAW_MEASURE)} = 'string'
                 AND regexp_full_match({duck_string(RAW_MEASURE)}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
            THEN CAST({duck_string(RAW_MEASURE)} AS DOUBLE) END AS measure
FROM classified WHERE good
"""

DEDUP_FLOW_MESSAGES_SQL = DUCK_CLASSIFIED + """
SELECT f."partition" AS "partition", f."offset" AS "offset", f.arrival_ts AS arrival_ts, value, copies FROM (
  SELECT value, min({'arrival_ts': arrival_ts, 'partition': "partition", 'offset': "offset"}) AS f,
         count(*) AS copies
  FROM classified WHERE good GROUP BY value)
"""

LATE_MESSAGE_REPORT_SQL = DUCK_CLASSIFIED + """
SELECT day, count(*) AS n, count(*) FILTER (WHERE lateness > 3600) AS n_late, max(lateness) AS max_lateness_s FROM (
  SELECT CAST(timezone('UTC', to_timestamp(CAST(json_extract(jv, '$."Timestamp"') AS BIGINT))) AS DATE) AS day,
         (epoch_us(arrival_ts) - CAST(json_extract(jv, '$."Timestamp"') AS BIGINT) * 1000000) / 1000000.0
           AS lateness
  FROM classified WHERE good)
GROUP BY day
"""

FILL_IDLE_INTERVALS_SQL = """
WITH counts AS (
  SELECT floor(epoch_us(arrival_ts) / 2000000)::BIGINT AS i, count(*) AS n FROM flow_messages GROUP BY 1),
every AS (SELECT unnest(range((SELECT min(i) FROM counts), (SELECT max(i) FROM counts) + 1)) AS i)
SELECT to_timestamp(every.i * 2) AS interval_start, coalesce(counts.n, 0) AS n_messages,
       coalesce(counts.n, 0) = 0 AS idle
FROM every LEFT JOIN counts USING (i)
"""

MESSAGE_FIELD_COMPLETENESS_SQL = DUCK_CLASSIFIED + "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS field, count(*) FILTER (WHERE {duck_kind(name)} = 'absent') AS n_missing,
       count(*) FILTER (WHERE {duck_kind(name)} = 'null') AS n_null,
       count(*) FILTER (WHERE {duck_kind(name)} NOT IN ('absent', 'null') AND NOT ({duck_kind(name)} IN
         {"('integer', 'number')" if EXPECTED_KINDS[name] == 'number' else "('" + EXPECTED_KINDS[name] + "')"}))
         AS n_wrong_type
FROM classified WHERE good""" for name in EXPECTED_FIELDS)


def schema_from_inference(inferred: DataFrame) -> "StructType":
    """A declared message schema from ``infer_message_schema`` output (one small row per field).

    integer -> bigint, number -> double, string or mixed -> string; fields
    that were always null are kept as string.  The result can be handed to
    ``from_json`` so later batches decode without inferring again.
    """
    from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

    types = {"integer": LongType(), "number": DoubleType()}
    rows = inferred.select("field", "json_type").orderBy("field").collect()
    return StructType([StructField(r.field, types.get(r.json_type, StringType())) for r in rows])
