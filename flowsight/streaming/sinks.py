"""Result tables keyed by interval start, written one batch at a time.

A batch writes its rows into a folder of its own and touches no other, so its
cost follows the batch, not the table, and a crash cannot harm earlier results.
A batch replayed after a failure replaces its own folder.  Reading merges the rows
of each key, in one of two ways:

* ``ResultTable`` keeps the row of the latest batch, for streams that give
  complete results anew;
* ``SumTable`` and ``TrackerTable`` add up partial results, each of one batch's
  messages alone.  Their streams need no state, however long they run, and a
  message counts however late it comes.

``compact`` merges the batches so far into few files.  Its result counts from the
moment a mark file is made, after all data are written.  A compaction that breaks
off leaves no mark and changes nothing, and readers that already listed the old
files go on with them, as no file is removed.  A table belongs to one stream
checkpoint, whose batch numbers it carries.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.operators.intervals import interval_range
from flowsight.operators.ranking import top_k_per_group, widen_top_k
from flowsight.operators.stats import merged_moments
from flowsight.schema import DEFAULT_INTERVAL_SECONDS

BATCH = "batch_id"
ROWS_PER_FILE = 1_000_000


def _path(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder, fetched as one text, as there may be many thousands."""
    path, fs = _path(spark, folder)
    if not fs.exists(path):
        return []
    jvm = spark.sparkContext._jvm
    paths = jvm.org.apache.commons.lang3.ArrayUtils.toString(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path)))
    return [p.rsplit("/", 1)[-1] for p in paths[1:-1].split(",") if p]


@dataclass(frozen=True)
class ResultTable:
    """A keyed result table: catalog name, storage location, columns and key."""

    name: str
    location: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...] = ("interval_start",)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema_ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns) + f", {BATCH} BIGINT"

    def ensure(self, spark: SparkSession) -> None:
        """Create the namespace and the table when absent; an existing table is left intact."""
        db = self.name.split(".")[0] if "." in self.name else None
        if db:
            # The namespace lives beside its tables on the shared storage.
            parent = self.location.rstrip("/").rsplit("/", 1)[0]
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{parent}'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema_ddl}) USING parquet "
                  f"PARTITIONED BY ({BATCH}) LOCATION '{self.location}'")

    def write_batch(self, rows: DataFrame, batch_id: int, count: int | None = None) -> None:
        """Write ``rows`` as the whole content of one batch; ``count``, when known, sizes the files."""
        rows = rows.select(*self.column_names)
        if count is not None:
            rows = rows.coalesce(count // ROWS_PER_FILE + 1)
        (rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(self.location))

    # --- which files count ------------------------------------------------------

    @property
    def _merged(self) -> str:
        return self.location.rstrip("/") + "_merged"

    def _newest_merge(self, spark: SparkSession) -> tuple[int, str | None]:
        """The last batch that compaction has merged, and the folder of the result."""
        marks = [n.removesuffix(".done") for n in _names(spark, self._merged) if n.endswith(".done")]
        newest = max(marks, default=None)
        return (int(newest.split("-")[0]), f"{self._merged}/{newest}") if newest else (-1, None)

    def _batches(self, spark: SparkSession) -> list[int]:
        """The numbers of all batches written so far, in order."""
        return sorted(int(n.split("=")[1]) for n in _names(spark, self.location) if n.startswith(BATCH + "="))

    def next_batch(self, spark: SparkSession) -> int:
        """A free batch number, for tables that are filled by single loads instead of a stream."""
        return max(self._batches(spark), default=-1) + 1

    def live_folders(self, spark: SparkSession, before_batch: int | None = None) -> list[str]:
        """The folders that hold the table's rows now: the newest merge and the batches after it."""
        done, merged = self._newest_merge(spark)
        live = [b for b in self._batches(spark) if b > done and (before_batch is None or b < before_batch)]
        return [merged] * bool(merged) + [f"{self.location.rstrip('/')}/{BATCH}={b}" for b in live]

    def live_files(self, spark: SparkSession) -> int:
        """How many data files a reader opens."""
        return sum(n.endswith(".parquet") for folder in self.live_folders(spark) for n in _names(spark, folder))

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        """The stored rows of some folders, with the batch that each belongs to."""
        rows = spark.createDataFrame([], self.schema_ddl)
        merged = [f for f in folders if f.startswith(self._merged + "/")]
        batches = [f for f in folders if f not in merged]
        if merged:
            rows = spark.read.schema(self.schema_ddl).parquet(*merged)
        if batches:
            found = spark.read.schema(self.schema_ddl).option("basePath", self.location).parquet(*batches)
            rows = rows.unionByName(found) if merged else found
        return rows

    def compact(self, spark: SparkSession, last_batch: int | None = None) -> None:
        """Merge all batches up to ``last_batch`` into few files, while the stream and readers go on.

        ``last_batch`` must not run again.  By default it is the one before the
        newest, since a stream repeats at most its newest batch after a failure.
        """
        done, _ = self._newest_merge(spark)
        batches = self._batches(spark)
        last = last_batch if last_batch is not None else max(batches[:-1], default=-1)
        last = max((b for b in batches if b <= last), default=-1)
        if last <= done:
            return
        folder = f"{self._merged}/{last:018d}-{uuid.uuid4().hex}"
        rows = self._rows(spark, self.live_folders(spark, last + 1))
        self.merged(rows).coalesce(rows.count() // ROWS_PER_FILE + 1).write.parquet(folder)
        path, fs = _path(spark, folder + ".done")
        fs.createNewFile(path)

    # --- reading ----------------------------------------------------------------

    def merged(self, rows: DataFrame) -> DataFrame:
        """One stored row per key out of the rows of several batches: that of the latest batch."""
        values = [c for c in [*self.column_names, BATCH] if c not in self.key]
        latest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*values), BATCH).alias("latest"))
        return latest.select(*self.key, "latest.*").select(*self.column_names, BATCH)

    def stored(self, spark: SparkSession) -> DataFrame:
        """One stored row per key."""
        return self.merged(self._rows(spark, self.live_folders(spark)))

    def read(self, spark: SparkSession) -> DataFrame:
        """The table's current rows."""
        return self.stored(spark).select(*self.column_names)


@dataclass(frozen=True)
class SumTable(ResultTable):
    """Partial sums per key: whole numbers are added up, of times the latest stays."""

    def merged(self, rows: DataFrame) -> DataFrame:
        values = [(c, F.max if t == "TIMESTAMP" else F.sum) for c, t in self.columns if c not in self.key]
        return rows.groupBy(*self.key).agg(*[f(c).alias(c) for c, f in values], F.max(BATCH).alias(BATCH)).select(
            *self.column_names, BATCH)


@dataclass(frozen=True)
class TrackerTable(ResultTable):
    """Partial packet statistics of tracked senders, read as count, max, min, mean and population deviation."""

    def merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.key).agg(
            F.sum("n").alias("n"), merged_moments().alias("moments"), F.max("max").alias("max"), F.min("min").alias("min"),
            F.max("written_at").alias("written_at"), F.max(BATCH).alias(BATCH)).select(
            "*", "moments.*").select(*self.column_names, BATCH)

    def read(self, spark: SparkSession) -> DataFrame:
        some = F.col("measured") > 0
        return self.stored(spark).select(
            *self.key, "n", "max", "min", F.when(some, F.col("mean")).alias("avg"),
            F.when(some, F.sqrt(F.col("squares") / F.col("measured"))).alias("std"), "written_at")


@dataclass(frozen=True)
class PopularityTable(SumTable):
    """Messages per interval and sender, read as the top three senders of every interval.

    A null sender stands for malformed messages: their interval exists, but they
    rank nowhere.
    """

    seconds: int = DEFAULT_INTERVAL_SECONDS

    def read(self, spark: SparkSession, idle: bool = True) -> DataFrame:
        """One row per interval from first to last; ``idle`` ones, without any message, can be left out.

        An idle interval's written_at is that of the table's newest row.
        """
        counts = self.stored(spark)
        ranked = top_k_per_group(counts.where("src_ip IS NOT NULL"), ["interval_start"], "src_ip", 3)
        top = widen_top_k(ranked, ["interval_start"], "src_ip", 3)
        intervals = counts.groupBy("interval_start").agg(F.max("written_at").alias("written_at"))
        if idle:
            start = F.unix_seconds("interval_start")
            first, last, newest = self._rows(spark, self.live_folders(spark)).agg(
                F.min(start), F.max(start), F.max("written_at")).first()
            if first is not None:
                every = interval_range(spark, first // self.seconds, last // self.seconds, self.seconds)
                intervals = every.join(intervals, "interval_start", "left").withColumn(
                    "written_at", F.coalesce("written_at", F.lit(newest)))
        pads = {f"address{i}": "" for i in (1, 2, 3)} | {f"value{i}": 0 for i in (1, 2, 3)}
        return intervals.join(top, "interval_start", "left").fillna(pads).select(
            "interval_start", *pads, "written_at")


# --- the monitor's result tables ------------------------------------------------

IP_TRACKER_COLUMNS = (
    ("interval_start", "TIMESTAMP"), ("ip_address", "STRING"), ("n", "BIGINT"), ("measured", "BIGINT"), ("mean", "DOUBLE"),
    ("squares", "DOUBLE"), ("max", "DOUBLE"), ("min", "DOUBLE"), ("written_at", "TIMESTAMP"),
)
POPULARITY_COLUMNS = (("interval_start", "TIMESTAMP"), ("src_ip", "STRING"), ("n", "BIGINT"), ("written_at", "TIMESTAMP"))
MALFORMED_COLUMNS = (("partition", "INT"), ("offset", "BIGINT"), ("arrival_ts", "TIMESTAMP"), ("value", "STRING"),
                     ("reason", "STRING"))


@dataclass(frozen=True)
class MonitorTables:
    ip_tracker: TrackerTable
    popularity: PopularityTable
    malformed: ResultTable

    def all(self) -> tuple[ResultTable, ...]:
        return self.ip_tracker, self.popularity, self.malformed

    def ensure(self, spark: SparkSession) -> None:
        for table in self.all():
            table.ensure(spark)

    def compact(self, spark: SparkSession, last_batch: int | None = None) -> None:
        """Merge the small files of all tables; see ``ResultTable.compact``."""
        for table in self.all():
            table.compact(spark, last_batch)


def monitor_tables(namespace: str, root: str, seconds: int = DEFAULT_INTERVAL_SECONDS) -> MonitorTables:
    """The monitor's tables in ``namespace``, stored under ``root``, for intervals of so many seconds."""
    return MonitorTables(
        ip_tracker=TrackerTable(f"{namespace}.ip_tracker", f"{root}/ip_tracker", IP_TRACKER_COLUMNS,
                                ("interval_start", "ip_address")),
        popularity=PopularityTable(f"{namespace}.popularity", f"{root}/popularity", POPULARITY_COLUMNS,
                                   ("interval_start", "src_ip"), seconds),
        malformed=ResultTable(f"{namespace}.malformed_messages", f"{root}/malformed_messages", MALFORMED_COLUMNS,
                              ("partition", "offset")),
    )


def ensure_result_tables(spark: SparkSession, namespace: str, root: str) -> MonitorTables:
    """Create the result namespace and the monitor's tables when absent."""
    tables = monitor_tables(namespace, root)
    tables.ensure(spark)
    return tables
