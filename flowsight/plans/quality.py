"""Data-quality reports over the flow table.

Per-feature counts are wide aggregates, each over a part of the features and
their columns alone, and only the one-row results are turned into rows;
unpivoting first would multiply the scanned rows by 76.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.functions.numbers import is_infinite, is_nan, rate_text_value
from flowsight.models.features import usable_condition
from flowsight.schema import FEATURES, FLOW_RECORDS_SCHEMA, RATE_TEXT_FEATURES
from flowsight.sources.tables import read_flow_records

_TUNNEL = "CASE WHEN label1 IN ('VPN', 'Tor') THEN 1 ELSE 0 END"
# DuckDB: strict decimal text, the same pattern the jobs use.
_DEC = r"'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def duplicate_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of flow rows equal in every column, with more than one row.

    Rows are grouped on two 64-bit hashes of all columns (nulls equal to nulls,
    text exact), so the shuffle carries the hashes and the three columns
    reported, not all 85.  In 10^11 rows, two different ones share both hashes
    with a probability below 10^-16.  Output per group: flow_id, src_ip, ts and ``copies``.
    """
    flows = read_flow_records(spark, data_dir)
    names = [f.name for f in FLOW_RECORDS_SCHEMA.fields]
    # A null leaves a hash as it was, so which columns are null is hashed as well.
    content = [*names, *[F.col(c).isNull() for c in names]]
    return (flows.groupBy(*[F.xxhash64(F.lit(seed), *content).alias(f"hash{seed}") for seed in (1, 2)])
            .agg(*[F.any_value(c).alias(c) for c in ("flow_id", "src_ip", "ts")], F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("flow_id", "src_ip", "ts", "copies"))


DUPLICATE_FLOW_REPORT_SQL = """
SELECT flow_id, src_ip, ts, copies FROM (
  SELECT *, count(*) AS copies FROM flow_records GROUP BY ALL) WHERE copies > 1
"""


def feature_validity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tunnel label: rows, rows usable for the model and rows dropped."""
    flows = read_flow_records(spark, data_dir)
    usable = F.when(usable_condition(), 1).otherwise(0)
    return (flows.groupBy("label1")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(usable).cast("bigint").alias("n_usable"))
            .withColumn("n_dropped", F.col("n") - F.col("n_usable")))


def _finite_duck(expr: str) -> str:
    return f"coalesce(NOT isnan({expr}) AND abs({expr}) < 'Infinity'::FLOAT, false)"


def _rate_duck(expr: str) -> str:
    t = f"trim({expr})"
    return (f"(CASE WHEN regexp_full_match({t}, {_DEC}) THEN TRY_CAST({t} AS FLOAT) "
            f"WHEN {t} = 'NaN' THEN 'NaN'::FLOAT WHEN {t} = 'Infinity' THEN 'Infinity'::FLOAT "
            f"WHEN {t} = '-Infinity' THEN '-Infinity'::FLOAT END)")


def _feature_duck(c: str) -> str:
    return _rate_duck(c) if c in RATE_TEXT_FEATURES else c


USABLE_DUCK = " AND ".join(_finite_duck(_feature_duck(c)) for c in FEATURES)

FEATURE_VALIDITY_COUNTS_SQL = f"""
SELECT label1, n, n_usable, n - n_usable AS n_dropped FROM (
  SELECT label1, count(*) AS n, CAST(sum(CASE WHEN {USABLE_DUCK} THEN 1 ELSE 0 END) AS BIGINT) AS n_usable
  FROM flow_records GROUP BY label1)
"""


def non_finite_feature_counts(spark: SparkSession, data_dir: str, features_per_scan: int = 19) -> DataFrame:
    """Per feature (76 rows): null, NaN, infinite and unreadable-text counts.

    Each aggregate covers ``features_per_scan`` features and scans only their
    columns, which keeps it small enough for generated code.
    """
    flows = read_flow_records(spark, data_dir)

    def counts(c: str) -> Column:
        value = rate_text_value(c, "double") if c in RATE_TEXT_FEATURES else F.col(c)
        unreadable = F.count_if(F.col(c).isNotNull() & value.isNull()) if c in RATE_TEXT_FEATURES else F.lit(0)
        return F.struct(F.lit(c).alias("feature"), F.count_if(F.col(c).isNull()).alias("n_null"),
                        F.count_if(is_nan(value)).alias("n_nan"), F.count_if(is_infinite(value)).alias("n_inf"),
                        unreadable.cast("bigint").alias("n_unreadable"))

    parts = [flows.agg(F.array(*[counts(c) for c in FEATURES[i:i + features_per_scan]]).alias("features"))
             for i in range(0, len(FEATURES), features_per_scan)]
    return reduce(DataFrame.union, parts).select(F.inline("features"))


def _nonfinite_duck(c: str) -> str:
    if c in RATE_TEXT_FEATURES:
        v = _feature_duck(c)
        unread = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {v} IS NULL)"
    else:
        v = c
        unread = "0"
    return (f"SELECT '{c}' AS feature, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
            f"count(*) FILTER (WHERE isnan({v})) AS n_nan, count(*) FILTER (WHERE isinf({v})) AS n_inf, "
            f"CAST({unread} AS BIGINT) AS n_unreadable FROM flow_records")


NON_FINITE_FEATURE_COUNTS_SQL = "\nUNION ALL\n".join(_nonfinite_duck(c) for c in FEATURES)


def cast_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct text of the two rate features with the float it becomes and its row count."""
    flows = read_flow_records(spark, data_dir)
    per_column = [
        flows.groupBy(F.col(c).alias("raw_text")).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(c).alias("column_name"), "raw_text", rate_text_value("raw_text", "float").alias("value"), "n")
        for c in RATE_TEXT_FEATURES
    ]
    return per_column[0].unionByName(per_column[1])


CAST_RATE_FEATURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, raw_text, "
    f"{_rate_duck('raw_text')} AS value, n "
    f"FROM (SELECT {c} AS raw_text, count(*) AS n FROM flow_records GROUP BY {c})"
    for c in RATE_TEXT_FEATURES)
