"""Readers of the landed flow tables, each with a declared schema.

Declaring the schema skips inference, keeps the column types stable across
files, and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.schema import FLOW_MESSAGES_SCHEMA, FLOW_RECORDS_SCHEMA, TRACKED_ADDRESSES_SCHEMA
from flowsight.session import table_path


def read_flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed flow table: one row per captured flow."""
    return spark.read.schema(FLOW_RECORDS_SCHEMA).parquet(table_path(data_dir, "flow_records"))


def read_flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow topic as landed: partition, offset, arrival time and message text."""
    return spark.read.schema(FLOW_MESSAGES_SCHEMA).parquet(table_path(data_dir, "flow_messages"))


def read_tracked_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hand-entered watch list."""
    return spark.read.schema(TRACKED_ADDRESSES_SCHEMA).parquet(table_path(data_dir, "tracked_addresses"))


def watched_addresses(tracked: DataFrame) -> DataFrame:
    """Distinct watched addresses, with surrounding spaces trimmed: one column ``address``."""
    return (tracked.select(F.trim("address").alias("address"))
            .where(F.col("address").isNotNull() & (F.col("address") != ""))
            .distinct())
