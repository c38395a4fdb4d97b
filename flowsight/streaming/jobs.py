"""Streaming jobs over the flow topic, as runnable functions of (spark, data folder).

Each job reads ``flow_messages`` as a stream, keeps its state and progress in
a checkpoint under the cluster's shared folder, writes its results to keyed
result tables batch by batch, and returns the result table.  Called
this way a job processes everything available and stops; the same building
blocks run continuously with a processing-time trigger (see ``cli``).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.functions import json as J
from flowsight.operators import messages as M
from flowsight.operators.intervals import interval_start
from flowsight.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from flowsight.operators.ranking import top_k_per_group, widen_top_k
from flowsight.operators.stats import measure_exprs
from flowsight.plans.messages import DUCK_CLASSIFIED, duck_number, duck_string
from flowsight.schema import DEFAULT_ADDRESS, DEFAULT_INTERVAL_SECONDS, RAW_MEASURE
from flowsight.session import new_run_path
from flowsight.sources.messages import flow_message_values, publish_messages, read_published_stream, read_topic_table_stream
from flowsight.sources.tables import read_flow_records, read_tracked_addresses, watched_addresses
from flowsight.streaming.monitor import monitor_view, start_monitor
from flowsight.streaming.runner import run_available
from flowsight.streaming.sinks import ResultTable, SumTable, monitor_tables


@dataclass(frozen=True)
class RunSpace:
    """Where one run keeps its tables and checkpoints, and its catalog namespace."""

    root: str
    namespace: str

    def table(self, name: str, columns, key=("interval_start",)) -> ResultTable:
        return ResultTable(f"{self.namespace}.{name}", f"{self.root}/tables/{name}", tuple(columns), tuple(key))

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def new_run(spark: SparkSession, job: str) -> RunSpace:
    tag = uuid.uuid4().hex[:10]
    return RunSpace(new_run_path(spark, job), f"flowsight_{job}_{tag}")


@dataclass
class KeyedWriter:
    """``foreachBatch`` writer of one result table."""

    table: ResultTable
    stamp: bool = False

    def rows(self, batch: DataFrame) -> DataFrame:
        return batch.withColumn("written_at", F.current_timestamp()) if self.stamp else batch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.rows(batch).persist()
        try:
            count = rows.count()
            if count:
                self.table.write_batch(rows, batch_id, count)
        finally:
            rows.unpersist()


def decoded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic stream with the parsed message and the well-formed flag."""
    return M.classify(read_topic_table_stream(spark, data_dir))


def arrival_interval(seconds: int):
    return F.window("arrival_ts", f"{seconds} seconds")


def event_window(seconds: int):
    return F.window("ts", f"{seconds} seconds")


def run_keyed(spark: SparkSession, job: str, aggregated: DataFrame, columns, key=("interval_start",),
              stamp: bool = False) -> DataFrame:
    """Run a streaming aggregate into a new keyed result table until the input is used up; return the table."""
    run = new_run(spark, job)
    table = run.table(job, columns, key)
    table.ensure(spark)
    run_available(aggregated, KeyedWriter(table, stamp), run.checkpoint(job))
    return table.read(spark)


@dataclass
class CountWriter:
    """``foreachBatch`` writer that adds a batch's rows per key to a table of sums; the stream needs no state."""

    table: SumTable

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy(*self.table.key).agg(F.count(F.lit(1)).alias("n")).persist()
        try:
            count = rows.count()
            if count:
                self.table.write_batch(rows, batch_id, count)
        finally:
            rows.unpersist()


def run_top(spark: SparkSession, job: str, rows: DataFrame, start: str, k: int) -> DataFrame:
    """Rank the senders in a stream of (``start``, src_ip) rows: the first k per window."""
    run = new_run(spark, job)
    table = SumTable(f"{run.namespace}.{job}", f"{run.root}/tables/{job}",
                     ((start, "TIMESTAMP"), ("src_ip", "STRING"), ("n", "BIGINT")), (start, "src_ip"))
    table.ensure(spark)
    run_available(rows, CountWriter(table), run.checkpoint(job), "append")
    return top_k_per_group(table.read(spark), [start], "src_ip", k)


_STATS_COLUMNS = (("n", "BIGINT"), ("max", "DOUBLE"), ("min", "DOUBLE"), ("avg", "DOUBLE"), ("std", "DOUBLE"))


# --- the monitor ----------------------------------------------------------------

def traffic_monitor(spark: SparkSession, data_dir: str, address: str = DEFAULT_ADDRESS,
                    seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Run the stream monitor over the topic; one row per interval, idle ones included."""
    run = new_run(spark, "traffic_monitor")
    tables = monitor_tables(run.namespace, f"{run.root}/tables", seconds)
    start_monitor(read_topic_table_stream(spark, data_dir), tables, run.checkpoint("monitor"), address).awaitTermination()
    return monitor_view(tables, spark)


def replay_capture(spark: SparkSession, data_dir: str, address: str = DEFAULT_ADDRESS,
                   seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Publish the landed capture as messages and monitor these; one row per interval with well-formed messages.

    A message arrives at the time of its flow.  Idle intervals are left out, as
    stray clocks spread the times over a century.
    """
    run = new_run(spark, "replay_capture")
    publish_messages(flow_message_values(read_flow_records(spark, data_dir)), f"{run.root}/topic", "parquet")
    tables = monitor_tables(run.namespace, f"{run.root}/tables", seconds)
    start_monitor(read_published_stream(spark, f"{run.root}/topic"), tables, run.checkpoint("monitor"), address).awaitTermination()
    return monitor_view(tables, spark, idle=False).where("value1 > 0")


def arrival_tracked_stats(spark: SparkSession, data_dir: str, address: str = DEFAULT_ADDRESS,
                          seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Per arrival interval with traffic from ``address``: count and forward-packet statistics."""
    s = decoded_stream(spark, data_dir)
    v = M.parsed()
    tracked = (s.where(F.col("_good") & (J.json_string(v, "Src IP") == F.lit(address)))
               .select("arrival_ts", J.json_number(v, RAW_MEASURE).alias("measure"))
               .groupBy(arrival_interval(seconds).alias("w"))
               .agg(F.count(F.lit(1)).alias("n"), *measure_exprs("measure", suffix=""))
               .select(F.col("w.start").alias("interval_start"), F.lit(address).alias("ip_address"),
                       "n", "max", "min", "avg", "std"))
    columns = (("interval_start", "TIMESTAMP"), ("ip_address", "STRING"), *_STATS_COLUMNS)
    return run_keyed(spark, "arrival_tracked_stats", tracked, columns)


def arrival_top_sources(spark: SparkSession, data_dir: str, seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Per arrival interval holding well-formed messages: the top three senders, padded."""
    s = decoded_stream(spark, data_dir)
    rows = s.where(F.col("_good")).select(interval_start("arrival_ts", seconds).alias("interval_start"),
                                          J.json_string(M.parsed(), "Src IP").alias("src_ip"))
    ranked = run_top(spark, "arrival_top_sources", rows, "interval_start", 3)
    return widen_top_k(ranked, ["interval_start"], "src_ip", 3)


def stream_message_counts(spark: SparkSession, data_dir: str, seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Per arrival interval: messages, well-formed ones and malformed ones."""
    s = decoded_stream(spark, data_dir)
    counts = (s.groupBy(arrival_interval(seconds).alias("w"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_good")).alias("n_good"))
              .select(F.col("w.start").alias("interval_start"), "n", "n_good",
                      (F.col("n") - F.col("n_good")).alias("n_bad")))
    columns = (("interval_start", "TIMESTAMP"), ("n", "BIGINT"), ("n_good", "BIGINT"), ("n_bad", "BIGINT"))
    return run_keyed(spark, "stream_message_counts", counts, columns)


def stamp_results(spark: SparkSession, data_dir: str, seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Per arrival interval with any message: its message count and the time the row was written."""
    s = read_topic_table_stream(spark, data_dir)
    counts = (s.groupBy(arrival_interval(seconds).alias("w"))
              .agg(F.count(F.lit(1)).alias("n")).select(F.col("w.start").alias("interval_start"), "n"))
    columns = (("interval_start", "TIMESTAMP"), ("n", "BIGINT"), ("written_at", "TIMESTAMP"))
    return run_keyed(spark, "stamp_results", counts, columns, stamp=True)


@dataclass
class WatchListWriter(KeyedWriter):
    """Writes per-(interval, address) rows, keeping only watched addresses.

    Used when the watch list is too large to broadcast: the stream aggregates
    every sender first, so the join here meets one row per (interval,
    sender) and a hot sender cannot skew it.
    """

    watch: DataFrame | None = None

    def rows(self, batch: DataFrame) -> DataFrame:
        return batch.join(self.watch, "address", "left_semi")


def stream_watch_list_stats(spark: SparkSession, data_dir: str, seconds: int = DEFAULT_INTERVAL_SECONDS,
                            max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per arrival interval and watched address: message count and forward-packet statistics.

    A watch list within the broadcast bound filters the stream before the
    aggregation; a larger one is applied to the aggregated rows instead.
    """
    watch = watched_addresses(read_tracked_addresses(spark, data_dir))
    small, is_small = bounded_broadcast(watch, max_broadcast_rows)
    s = decoded_stream(spark, data_dir)
    v = M.parsed()
    rows = (s.where(F.col("_good"))
            .select("arrival_ts", J.json_string(v, "Src IP").alias("address"),
                    J.json_number(v, RAW_MEASURE).alias("measure")))
    if is_small:
        rows = rows.join(small, "address", "left_semi")
    stats = (rows
             .groupBy(arrival_interval(seconds).alias("w"), "address")
             .agg(F.count(F.lit(1)).alias("n"), *measure_exprs("measure", suffix=""))
             .select(F.col("w.start").alias("interval_start"), "address", "n", "max", "min", "avg", "std"))
    columns = (("interval_start", "TIMESTAMP"), ("address", "STRING"), *_STATS_COLUMNS)
    if is_small:
        return run_keyed(spark, "stream_watch_list_stats", stats, columns, key=("interval_start", "address"))
    run = new_run(spark, "stream_watch_list_stats")
    table = run.table("stream_watch_list_stats", columns, ("interval_start", "address"))
    table.ensure(spark)
    run_available(stats, WatchListWriter(table, watch=watch), run.checkpoint("watch_list"))
    return table.read(spark)


# --- event-time jobs ----------------------------------------------------------------
# Every well-formed message counts in the window of its own flow time however
# late it arrives, so by default these aggregations hold their state without a
# watermark.  A deployment that may drop very late flows passes ``watermark``
# (e.g. '3 days') to let Spark discard the state of windows older than that.

def _event_rows(spark: SparkSession, data_dir: str, watermark: str | None = None) -> DataFrame:
    s = decoded_stream(spark, data_dir)
    v = M.parsed()
    rows = s.where(F.col("_good")).select(
        F.timestamp_seconds(J.json_integer(v, "Timestamp")).alias("ts"),
        J.json_string(v, "Src IP").alias("src_ip"),
        J.json_number(v, RAW_MEASURE).alias("measure"))
    return rows.withWatermark("ts", watermark) if watermark else rows


def stream_tracked_stats(spark: SparkSession, data_dir: str, address: str = DEFAULT_ADDRESS,
                         seconds: int = DEFAULT_INTERVAL_SECONDS, watermark: str | None = None) -> DataFrame:
    """Per event-time window with messages from ``address``: count and forward-packet statistics."""
    rows = _event_rows(spark, data_dir, watermark).where(F.col("src_ip") == F.lit(address))
    stats = (rows.groupBy(event_window(seconds).alias("w"))
             .agg(F.count(F.lit(1)).alias("n"), *measure_exprs("measure"))
             .select(F.col("w.start").alias("window_start"), "n", "max_fwd", "min_fwd", "avg_fwd", "std_fwd"))
    columns = (("window_start", "TIMESTAMP"), ("n", "BIGINT"), ("max_fwd", "DOUBLE"), ("min_fwd", "DOUBLE"),
               ("avg_fwd", "DOUBLE"), ("std_fwd", "DOUBLE"))
    return run_keyed(spark, "stream_tracked_stats", stats, columns, key=("window_start",))


def stream_approx_distinct_sources(spark: SparkSession, data_dir: str, seconds: int = 3600,
                                   rsd: float = 0.01, watermark: str | None = None) -> DataFrame:
    """Per event-time window (default one hour): HyperLogLog++ estimate of distinct senders."""
    rows = _event_rows(spark, data_dir, watermark)
    est = (rows.groupBy(event_window(seconds).alias("w"))
           .agg(F.approx_count_distinct("src_ip", rsd).cast("double").alias("approx_sources"))
           .select(F.col("w.start").alias("window_start"), "approx_sources"))
    columns = (("window_start", "TIMESTAMP"), ("approx_sources", "DOUBLE"))
    return run_keyed(spark, "stream_approx_distinct_sources", est, columns, key=("window_start",))


def stream_top_sources(spark: SparkSession, data_dir: str, seconds: int = DEFAULT_INTERVAL_SECONDS,
                       k: int = 3) -> DataFrame:
    """Per event-time window: the k senders with the most messages, as (window_start, rank, src_ip, n).

    Counts are added up in a table, not in streaming state, so late flows count and no watermark is needed.
    """
    rows = _event_rows(spark, data_dir).select(interval_start("ts", seconds).alias("window_start"), "src_ip")
    ranked = run_top(spark, "stream_top_sources", rows, "window_start", k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def monitor_late_arrivals(spark: SparkSession, data_dir: str, seconds: int = DEFAULT_INTERVAL_SECONDS,
                          delay_seconds: float = 600) -> DataFrame:
    """Per arrival interval: well-formed messages, those later than a watermark delay, and the greatest lateness.

    Lateness is arrival time minus flow time.  The counts tell what a watermark of that delay would drop.
    """
    s = decoded_stream(spark, data_dir)
    flow_micros = J.json_integer(M.parsed(), "Timestamp") * F.lit(1_000_000)
    late = (s.where(F.col("_good"))
            .select("arrival_ts", ((F.unix_micros("arrival_ts") - flow_micros) / F.lit(1e6)).alias("lateness"))
            .groupBy(arrival_interval(seconds).alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("lateness") > F.lit(float(delay_seconds))).alias("n_late"),
                 F.max("lateness").alias("max_lateness_s"))
            .select(F.col("w.start").alias("interval_start"), "n", "n_late", "max_lateness_s"))
    columns = (("interval_start", "TIMESTAMP"), ("n", "BIGINT"), ("n_late", "BIGINT"), ("max_lateness_s", "DOUBLE"))
    return run_keyed(spark, "monitor_late_arrivals", late, columns)


def watermarked_window_counts(spark: SparkSession, data_dir: str, seconds: int = 3600,
                              delay: str = "1 hour") -> DataFrame:
    """Event-time window counts closed by a watermark; flows arriving after it are dropped.

    Append mode emits each window once, when the watermark (largest event time
    seen minus ``delay``) passes its end; the file sink makes the output
    exactly-once.  Windows still open when the input ends are not emitted.
    """
    from flowsight.streaming.runner import run_file_sink

    rows = _event_rows(spark, data_dir, delay)
    counts = (rows.groupBy(event_window(seconds).alias("w"))
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))
    run = new_run(spark, "watermarked_window_counts")
    out = f"{run.root}/tables/window_counts"
    run_file_sink(counts, out, run.checkpoint("window_counts"))
    return spark.read.parquet(out)


# --- DuckDB statements of the stream jobs (over the topic as a table) ---------------

_GOOD = DUCK_CLASSIFIED + f""",
msgs AS (
  SELECT floor(epoch_us(arrival_ts) / 2000000)::BIGINT AS i, good,
         CASE WHEN good THEN {duck_string('Src IP')} END AS src_ip,
         CASE WHEN good THEN {duck_number(RAW_MEASURE)} END AS measure,
         CASE WHEN good THEN CAST(json_extract(jv, '$."Timestamp"') AS BIGINT) END AS epoch
  FROM classified)
"""
MONITOR_LATE_ARRIVALS_SQL = DUCK_CLASSIFIED + """
SELECT to_timestamp(floor(epoch_us(arrival_ts) / 2000000) * 2) AS interval_start, count(*) AS n,
       count(*) FILTER (WHERE lateness > 600) AS n_late, max(lateness) AS max_lateness_s
FROM (SELECT arrival_ts, epoch_us(arrival_ts) / 1e6 - CAST(json_extract(jv, '$."Timestamp"') AS BIGINT) AS lateness
      FROM classified WHERE good)
GROUP BY 1
"""
_STATS_SQL = "count(*) AS n, max(measure) AS max, min(measure) AS min, avg(measure) AS avg, stddev_pop(measure) AS std"

ARRIVAL_TRACKED_STATS_SQL = _GOOD + f"""
SELECT to_timestamp(i * 2) AS interval_start, '{DEFAULT_ADDRESS}' AS ip_address, {_STATS_SQL}
FROM msgs WHERE good AND src_ip = '{DEFAULT_ADDRESS}' GROUP BY i
"""

STREAM_MESSAGE_COUNTS_SQL = _GOOD + """
SELECT to_timestamp(i * 2) AS interval_start, count(*) AS n, count(*) FILTER (WHERE good) AS n_good,
       count(*) FILTER (WHERE NOT good) AS n_bad
FROM msgs GROUP BY i
"""

STREAM_WATCH_LIST_STATS_SQL = _GOOD + f"""
SELECT to_timestamp(i * 2) AS interval_start, src_ip AS address, {_STATS_SQL}
FROM msgs WHERE good AND src_ip IN (SELECT trim(address) FROM tracked_addresses) GROUP BY i, src_ip
"""

STREAM_TRACKED_STATS_SQL = _GOOD + f"""
SELECT to_timestamp(floor(epoch / 2) * 2) AS window_start, count(*) AS n, max(measure) AS max_fwd,
       min(measure) AS min_fwd, avg(measure) AS avg_fwd, stddev_pop(measure) AS std_fwd
FROM msgs WHERE good AND src_ip = '{DEFAULT_ADDRESS}' GROUP BY floor(epoch / 2)
"""

STREAM_TOP_SOURCES_SQL = _GOOD + """
SELECT to_timestamp(w * 2) AS window_start, CAST(rk AS INTEGER) AS rank, src_ip, n FROM (
  SELECT w, src_ip, n, row_number() OVER (PARTITION BY w ORDER BY n DESC, src_ip) AS rk FROM (
    SELECT floor(epoch / 2)::BIGINT AS w, src_ip, count(*) AS n FROM msgs WHERE good GROUP BY 1, 2))
WHERE rk <= 3
"""

_WIDE = """
ranked AS (
  SELECT i, src_ip, n, row_number() OVER (PARTITION BY i ORDER BY n DESC, src_ip) AS rk FROM (
    SELECT i, src_ip, count(*) AS n FROM msgs WHERE good GROUP BY 1, 2)),
wide AS (
  SELECT i, coalesce(max(src_ip) FILTER (WHERE rk = 1), '') AS address1,
         coalesce(max(src_ip) FILTER (WHERE rk = 2), '') AS address2,
         coalesce(max(src_ip) FILTER (WHERE rk = 3), '') AS address3,
         coalesce(max(n) FILTER (WHERE rk = 1), 0) AS value1, coalesce(max(n) FILTER (WHERE rk = 2), 0) AS value2,
         coalesce(max(n) FILTER (WHERE rk = 3), 0) AS value3
  FROM ranked GROUP BY i)
"""

ARRIVAL_TOP_SOURCES_SQL = _GOOD + "," + _WIDE + """
SELECT to_timestamp(i * 2) AS interval_start, address1, address2, address3, value1, value2, value3 FROM wide
"""

TRAFFIC_MONITOR_SQL = _GOOD + "," + _WIDE + f""",
every AS (SELECT unnest(range((SELECT min(i) FROM msgs), (SELECT max(i) FROM msgs) + 1)) AS i),
tracked AS (SELECT i, {_STATS_SQL} FROM msgs WHERE good AND src_ip = '{DEFAULT_ADDRESS}' GROUP BY i)
SELECT to_timestamp(every.i * 2) AS interval_start, coalesce(tracked.n, 0) AS tracked_n,
       tracked.max AS tracked_max, tracked.min AS tracked_min, tracked.avg AS tracked_avg, tracked.std AS tracked_std,
       coalesce(address1, '') AS address1, coalesce(address2, '') AS address2, coalesce(address3, '') AS address3,
       coalesce(value1, 0) AS value1, coalesce(value2, 0) AS value2, coalesce(value3, 0) AS value3
FROM every LEFT JOIN tracked USING (i) LEFT JOIN wide USING (i)
"""


# The replayed monitor's figures, straight from the capture.
REPLAY_CAPTURE_SQL = f"""
WITH msgs AS (
  SELECT floor(epoch(ts) / 2)::BIGINT AS i, src_ip, CAST(total_fwd_packet AS DOUBLE) AS measure
  FROM flow_records WHERE ts IS NOT NULL),
ranked AS (
  SELECT i, src_ip, n, row_number() OVER (PARTITION BY i ORDER BY n DESC, src_ip) AS rk
  FROM (SELECT i, src_ip, count(*) AS n FROM msgs GROUP BY 1, 2)),
tracked AS (SELECT i, {_STATS_SQL} FROM msgs WHERE src_ip = '{DEFAULT_ADDRESS}' GROUP BY i)
SELECT to_timestamp(i * 2) AS interval_start, coalesce(any_value(tracked.n), 0) AS tracked_n, any_value(tracked.max) AS tracked_max,
       any_value(tracked.min) AS tracked_min, any_value(tracked.avg) AS tracked_avg, any_value(tracked.std) AS tracked_std,
       coalesce(max(src_ip) FILTER (WHERE rk = 1), '') AS address1, coalesce(max(src_ip) FILTER (WHERE rk = 2), '') AS address2,
       coalesce(max(src_ip) FILTER (WHERE rk = 3), '') AS address3, coalesce(max(ranked.n) FILTER (WHERE rk = 1), 0) AS value1,
       coalesce(max(ranked.n) FILTER (WHERE rk = 2), 0) AS value2, coalesce(max(ranked.n) FILTER (WHERE rk = 3), 0) AS value3
FROM ranked LEFT JOIN tracked USING (i) GROUP BY i
"""


def monitor_backfill(spark: SparkSession, data_dir: str, address: str = DEFAULT_ADDRESS,
                     seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Rebuild the monitor's result tables from the landed topic in one batch job.

    For backfills and audits: the same writer as the stream, applied once to the
    whole topic table, so the tables equal those of a stream that read every message.
    """
    from flowsight.sources.tables import read_flow_messages
    from flowsight.streaming.monitor import MonitorWriter

    run = new_run(spark, "monitor_backfill")
    tables = monitor_tables(run.namespace, f"{run.root}/tables", seconds)
    tables.ensure(spark)
    MonitorWriter(tables, address, seconds)(read_flow_messages(spark, data_dir), 0)
    return monitor_view(tables, spark)
