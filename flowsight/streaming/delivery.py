"""Delivering the monitor's results to an outside store, in any format that Spark can write.

A store is a folder of files, or a keyed table behind a connector (Cassandra, for
example), which replaces rows of equal key itself.  In a folder, rows lie in one
partition per day.  A delivery rewrites only the days it holds rows of: what was
there and is not delivered anew stays, so each time has one row however often it
is delivered.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.session import new_run_path
from flowsight.sources.messages import is_directory, read_topic_table_stream
from flowsight.streaming.jobs import new_run
from flowsight.streaming.monitor import start_monitor
from flowsight.streaming.sinks import MonitorTables, monitor_tables

POPULARITY = ("time timestamp, address1 string, address2 string, address3 string, value1 int, value2 int, value3 int")
TRACKER = "time timestamp, ip_address string, max float, min float, avg float, std float"


@dataclass(frozen=True)
class Store:
    """Where and how to write: a folder in a file format, or with ``keyed`` what a connector's options name."""

    target: str
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    keyed: bool = False


def delivered(spark: SparkSession, store: Store, schema: str) -> DataFrame:
    """The rows in a store.  Empty texts come back as such, also from formats that cannot tell them from null."""
    rows = spark.read.format(store.fmt).options(**store.options)
    rows = rows.load() if store.keyed else rows.schema(f"{schema}, day date").load(store.target)
    columns = [c.split()[0] for c in schema.split(", ")]
    return rows.select(*columns).fillna("", [c for c in columns if c.startswith("address")])


def deliver(rows: DataFrame, store: Store, schema: str) -> None:
    """Write ``rows`` (of ``schema``, one row per time) to a store, in place of its rows of equal time."""
    spark = rows.sparkSession
    rows = rows.selectExpr(*[f"cast({c.split()[0]} AS {c.split()[1]}) AS {c.split()[0]}" for c in schema.split(", ")])
    writer = lambda frame: frame.write.format(store.fmt).options(**store.options)
    if store.keyed:
        writer(rows).mode("append").save()
        return
    rows = rows.withColumn("day", F.to_date("time"))
    if is_directory(spark, store.target):
        # written aside first, as the days are replaced while the rest of them is still to be read
        days = rows.select("day").distinct()
        old = delivered(spark, store, schema).withColumn("day", F.to_date("time"))
        aside = new_run_path(spark, "delivery")
        old.join(days, "day", "left_semi").join(rows.select("time"), "time", "left_anti").unionByName(rows).write.parquet(aside)
        rows = spark.read.parquet(aside)
    (writer(rows.repartition("day")).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").save(store.target))


def deliver_monitor(spark: SparkSession, tables: MonitorTables, popularity: Store, tracker: Store) -> None:
    """Deliver both result tables as they are now."""
    deliver(tables.popularity.read(spark).withColumnRenamed("interval_start", "time"), popularity, POPULARITY)
    deliver(tables.ip_tracker.read(spark).withColumnRenamed("interval_start", "time"), tracker, TRACKER)


def export_monitor_results(spark: SparkSession, data_dir: str, target: str | None = None, fmt: str = "parquet",
                           **options: str) -> DataFrame:
    """Monitor the topic and deliver both tables to folders under ``target``; the popularity table read back.

    ``fmt`` and ``options`` are those of Spark's writers.  Without ``target`` a new
    folder in the shared storage is used.
    """
    run = new_run(spark, "export_monitor_results")
    tables = monitor_tables(run.namespace, f"{run.root}/tables")
    start_monitor(read_topic_table_stream(spark, data_dir), tables, run.checkpoint("monitor")).awaitTermination()
    target = target or f"{run.root}/delivered"
    popularity = Store(f"{target}/popularity", fmt, options)
    deliver_monitor(spark, tables, popularity, Store(f"{target}/ip_tracker", fmt, options))
    return delivered(spark, popularity, POPULARITY)
