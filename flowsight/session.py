"""Spark session and shared storage helpers.

Jobs keep intermediate and result tables, stream checkpoints and saved models
under one shared folder: the cluster's ``spark.checkpoint.dir``.  The package
reads that setting from the session and never falls back to a machine-local
folder; deployments and tests set it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "flowsight", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the flow jobs expect.

    Times are interpreted in UTC, AQE re-plans shuffles at run time and skewed
    partitions are split, and streaming state (the monitor's per-interval,
    per-sender aggregates) lives in RocksDB, off the JVM heap, with
    incremental checkpoints.  Extra ``conf`` entries override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: flow jobs keep their tables and checkpoints "
            "in the cluster's shared checkpoint folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, 'monitor', 'ip_tracker')``."""
    return "/".join([shared_dir(spark), "flowsight", *parts])


def new_run_path(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return work_path(spark, "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
