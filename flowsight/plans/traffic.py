"""Batch reports over the flow table.

Every job takes a data folder holding ``flow_records.parquet`` (and, where
noted, ``tracked_addresses.parquet``) and returns a DataFrame; nothing is
collected.  Each ``*_SQL`` constant states the same result in DuckDB SQL over
views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.functions.dates import utc_day
from flowsight.functions.labels import tunnel_label
from flowsight.operators.filters import filter_category, filter_source, filter_time_range, project_flows
from flowsight.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from flowsight.operators.ranking import top_k, top_k_per_group, widen_top_k
from flowsight.operators.stats import count_by_key, packet_stats
from flowsight.schema import DEFAULT_ADDRESS, DEFAULT_CATEGORY, DEFAULT_END, DEFAULT_START
from flowsight.sources.tables import read_flow_records, read_tracked_addresses, watched_addresses

# DuckDB: the UTC calendar day of a timestamp column.
_DAY = "CAST(timezone('UTC', ts) AS DATE)"
_TUNNEL = "CASE WHEN label1 IN ('VPN', 'Tor') THEN 1 ELSE 0 END"
_STATS = """CAST(max(total_fwd_packet) AS DOUBLE) AS max_fwd, CAST(min(total_fwd_packet) AS DOUBLE) AS min_fwd,
       avg(CAST(total_fwd_packet AS DOUBLE)) AS avg_fwd, stddev_pop(CAST(total_fwd_packet AS DOUBLE)) AS std_fwd"""


def _selection(spark: SparkSession, data_dir: str, address: str, category: str, start: str, end: str) -> DataFrame:
    flows = project_flows(read_flow_records(spark, data_dir))
    return filter_time_range(filter_category(filter_source(flows, address), category), start, end)


# --- the address report and its parts ---------------------------------------

def address_report(spark: SparkSession, data_dir: str, address: str = DEFAULT_ADDRESS,
                   category: str = DEFAULT_CATEGORY, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """One sender's flows of one category in a date range: count and packet statistics.

    One row (src_ip, n, max_fwd, min_fwd, avg_fwd, std_fwd), or none when no
    flow matches.  The three filters reach the Parquet scan and the statistics
    come from a single aggregate, so the table is scanned once.
    """
    return packet_stats(_selection(spark, data_dir, address, category, start, end), ["src_ip"])


ADDRESS_REPORT_SQL = f"""
SELECT src_ip, count(*) AS n, {_STATS}
FROM flow_records
WHERE src_ip = '{DEFAULT_ADDRESS}' AND label2 = '{DEFAULT_CATEGORY}'
  AND ts >= TIMESTAMPTZ '2016-02-23 00:00:00+00' AND ts <= TIMESTAMPTZ '2016-02-24 00:00:00+00'
GROUP BY src_ip
"""


def preview_flows(spark: SparkSession, data_dir: str, n: int = 20, address: str = DEFAULT_ADDRESS,
                  category: str = DEFAULT_CATEGORY, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Up to ``n`` of the rows the address report keeps, in no defined order."""
    return _selection(spark, data_dir, address, category, start, end).limit(n)


def project_flow_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flow with the six report columns, unchanged."""
    return project_flows(read_flow_records(spark, data_dir))


PROJECT_FLOW_COLUMNS_SQL = "SELECT src_ip, dst_ip, ts, total_fwd_packet, label1, label2 FROM flow_records"


def filter_category_flows(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Flows of one application category by exact label text."""
    flows = read_flow_records(spark, data_dir).select("src_ip", "ts", "total_fwd_packet", "label2")
    return filter_category(flows, category)


FILTER_CATEGORY_SQL = f"SELECT src_ip, ts, total_fwd_packet, label2 FROM flow_records WHERE label2 = '{DEFAULT_CATEGORY}'"


def filter_source_flows(spark: SparkSession, data_dir: str, address: str = DEFAULT_ADDRESS) -> DataFrame:
    """Flows sent by one address, by exact address text."""
    flows = read_flow_records(spark, data_dir).select("src_ip", "dst_ip", "ts", "total_fwd_packet")
    return filter_source(flows, address)


FILTER_SOURCE_SQL = f"SELECT src_ip, dst_ip, ts, total_fwd_packet FROM flow_records WHERE src_ip = '{DEFAULT_ADDRESS}'"


def filter_time_range_flows(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                            end: str = DEFAULT_END) -> DataFrame:
    """Flows between two d/m/yyyy dates, both ends inclusive at midnight UTC."""
    flows = read_flow_records(spark, data_dir).select("src_ip", "ts", "total_fwd_packet")
    return filter_time_range(flows, start, end)


FILTER_TIME_RANGE_SQL = """
SELECT src_ip, ts, total_fwd_packet FROM flow_records
WHERE ts >= TIMESTAMPTZ '2016-02-23 00:00:00+00' AND ts <= TIMESTAMPTZ '2016-02-24 00:00:00+00'
"""


def watch_list_report(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY,
                      start: str = DEFAULT_START, end: str = DEFAULT_END,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The address report for every watched address at once.

    The watch list (trimmed, deduplicated) is broadcast as a semi-join filter
    when its size is within the broadcast bound, which drops unwatched senders
    before the aggregate.  Beyond the bound the report aggregates first and
    then joins the aggregate, which has one row per sender and so cannot skew.
    """
    flows = read_flow_records(spark, data_dir).select("src_ip", "ts", "total_fwd_packet", "label2")
    flows = filter_time_range(filter_category(flows, category), start, end)
    watch = watched_addresses(read_tracked_addresses(spark, data_dir)).withColumnRenamed("address", "src_ip")
    side, small = bounded_broadcast(watch, max_broadcast_rows)
    if small:
        return packet_stats(flows.join(side, "src_ip", "left_semi"), ["src_ip"])
    return packet_stats(flows, ["src_ip"]).join(watch, "src_ip", "left_semi")


WATCH_LIST_REPORT_SQL = f"""
SELECT src_ip, count(*) AS n, {_STATS}
FROM flow_records
WHERE label2 = '{DEFAULT_CATEGORY}'
  AND ts >= TIMESTAMPTZ '2016-02-23 00:00:00+00' AND ts <= TIMESTAMPTZ '2016-02-24 00:00:00+00'
  AND src_ip IN (SELECT trim(address) FROM tracked_addresses)
GROUP BY src_ip
"""


# --- per-sender and per-label summaries ---------------------------------------

def flows_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows per sending address (exact text), repeats counted."""
    return count_by_key(read_flow_records(spark, data_dir).select("src_ip"), ["src_ip"])


FLOWS_PER_SOURCE_SQL = "SELECT src_ip, count(*) AS n FROM flow_records GROUP BY src_ip"


def source_packet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending address: flow count and forward-packet statistics."""
    return packet_stats(read_flow_records(spark, data_dir), ["src_ip"])


SOURCE_PACKET_STATS_SQL = f"SELECT src_ip, count(*) AS n, {_STATS} FROM flow_records GROUP BY src_ip"


def category_packet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application category label (exact text, null its own row): count and statistics."""
    return packet_stats(read_flow_records(spark, data_dir), ["label2"])


CATEGORY_PACKET_STATS_SQL = f"SELECT label2, count(*) AS n, {_STATS} FROM flow_records GROUP BY label2"


def top_sources(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k busiest senders as (rank, src_ip, n): count descending, then address ascending."""
    counts = count_by_key(read_flow_records(spark, data_dir).select("src_ip"), ["src_ip"])
    return top_k(counts, "src_ip", k).select(F.col("rank").cast("int"), "src_ip", "n")


TOP_SOURCES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, src_ip) AS INTEGER) AS rank, src_ip, n
FROM (SELECT src_ip, count(*) AS n FROM flow_records GROUP BY src_ip)
ORDER BY n DESC, src_ip LIMIT 3
"""


def top_sources_wide(spark: SparkSession, data_dir: str, address: str | None = None) -> DataFrame:
    """The top three senders as one padded row: address1..3, value1..3.

    ``address`` optionally restricts the flows to one sender first.
    """
    flows = read_flow_records(spark, data_dir).select("src_ip")
    if address is not None:
        flows = filter_source(flows, address)
    ranked = top_k(count_by_key(flows, ["src_ip"]), "src_ip", 3)
    return widen_top_k(ranked, [], "src_ip", 3)


TOP_SOURCES_WIDE_SQL = """
WITH r AS (
  SELECT row_number() OVER (ORDER BY n DESC, src_ip) AS rk, src_ip, n
  FROM (SELECT src_ip, count(*) AS n FROM flow_records GROUP BY src_ip))
SELECT coalesce(max(CASE WHEN rk = 1 THEN src_ip END), '') AS address1,
       coalesce(max(CASE WHEN rk = 2 THEN src_ip END), '') AS address2,
       coalesce(max(CASE WHEN rk = 3 THEN src_ip END), '') AS address3,
       coalesce(max(CASE WHEN rk = 1 THEN n END), 0) AS value1,
       coalesce(max(CASE WHEN rk = 2 THEN n END), 0) AS value2,
       coalesce(max(CASE WHEN rk = 3 THEN n END), 0) AS value3
FROM r
"""


def daily_top_sources(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per UTC day of flow time, the k busiest senders: (day, rank, src_ip, n)."""
    flows = read_flow_records(spark, data_dir).where(F.col("ts").isNotNull())
    counts = count_by_key(flows.select(utc_day("ts").alias("day"), "src_ip"), ["day", "src_ip"])
    return top_k_per_group(counts, ["day"], "src_ip", k).select("day", F.col("rank").cast("int"), "src_ip", "n")


DAILY_TOP_SOURCES_SQL = f"""
SELECT day, CAST(rk AS INTEGER) AS rank, src_ip, n FROM (
  SELECT day, src_ip, n, row_number() OVER (PARTITION BY day ORDER BY n DESC, src_ip) AS rk
  FROM (SELECT {_DAY} AS day, src_ip, count(*) AS n FROM flow_records WHERE ts IS NOT NULL GROUP BY 1, 2))
WHERE rk <= 3
"""


def daily_tracked_stats(spark: SparkSession, data_dir: str, address: str = DEFAULT_ADDRESS) -> DataFrame:
    """Per UTC day, one address's flow count and forward-packet statistics."""
    flows = filter_source(read_flow_records(spark, data_dir), address).where(F.col("ts").isNotNull())
    return packet_stats(flows.withColumn("day", utc_day("ts")), ["day"])


DAILY_TRACKED_STATS_SQL = f"""
SELECT {_DAY} AS day, count(*) AS n, {_STATS}
FROM flow_records WHERE src_ip = '{DEFAULT_ADDRESS}' AND ts IS NOT NULL GROUP BY 1
"""


def tunnel_category_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows per (tunnel label, application category) pair, exact text, nulls as values."""
    return count_by_key(read_flow_records(spark, data_dir).select("label1", "label2"), ["label1", "label2"])


TUNNEL_CATEGORY_CROSSTAB_SQL = "SELECT label1, label2, count(*) AS n FROM flow_records GROUP BY label1, label2"


def daily_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and category: flows and tunnelled (VPN or Tor) flows."""
    flows = read_flow_records(spark, data_dir).where(F.col("ts").isNotNull())
    return (flows.groupBy(utc_day("ts").alias("day"), "label2")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(tunnel_label("label1")).cast("bigint").alias("n_tunnel")))


DAILY_CATEGORY_COUNTS_SQL = f"""
SELECT {_DAY} AS day, label2, count(*) AS n, CAST(sum({_TUNNEL}) AS BIGINT) AS n_tunnel
FROM flow_records WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def tracked_traffic_share_daily(spark: SparkSession, data_dir: str, address: str = DEFAULT_ADDRESS) -> DataFrame:
    """Per UTC day: all flows, the tracked address's flows and its share."""
    flows = read_flow_records(spark, data_dir).where(F.col("ts").isNotNull())
    tracked = F.when(F.col("src_ip") == F.lit(address), 1).otherwise(0)
    return (flows.groupBy(utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_all"), F.sum(tracked).cast("bigint").alias("n_tracked"))
            .withColumn("share", F.col("n_tracked") / F.col("n_all")))


TRACKED_TRAFFIC_SHARE_DAILY_SQL = f"""
SELECT day, n_all, n_tracked, n_tracked / n_all AS share FROM (
  SELECT {_DAY} AS day, count(*) AS n_all,
         CAST(sum(CASE WHEN src_ip = '{DEFAULT_ADDRESS}' THEN 1 ELSE 0 END) AS BIGINT) AS n_tracked
  FROM flow_records WHERE ts IS NOT NULL GROUP BY 1)
"""


def tunnel_share_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: flows, tunnelled flows and the tunnelled share."""
    flows = read_flow_records(spark, data_dir).select("src_ip", "label1")
    return (flows.groupBy("src_ip")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(tunnel_label("label1")).cast("bigint").alias("n_tunnel"))
            .withColumn("share", F.col("n_tunnel") / F.col("n")))


TUNNEL_SHARE_BY_SOURCE_SQL = f"""
SELECT src_ip, n, n_tunnel, n_tunnel / n AS share FROM (
  SELECT src_ip, count(*) AS n, CAST(sum({_TUNNEL}) AS BIGINT) AS n_tunnel FROM flow_records GROUP BY src_ip)
"""


def tunnel_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct tunnel label with its binary training label and row count."""
    flows = read_flow_records(spark, data_dir).select("label1")
    return flows.groupBy("label1").agg(F.count(F.lit(1)).alias("n")).select(
        "label1", tunnel_label("label1").alias("label"), "n")


TUNNEL_LABEL_SQL = f"SELECT label1, {_TUNNEL} AS label, count(*) AS n FROM flow_records GROUP BY label1"


# --- approximate summaries -----------------------------------------------------

def approx_distinct_sources_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of distinct senders (relative error ``rsd``).

    The sketch is merged across tasks, so no task holds a day's senders.
    """
    flows = read_flow_records(spark, data_dir).where(F.col("ts").isNotNull())
    return (flows.groupBy(utc_day("ts").alias("day"))
            .agg(F.approx_count_distinct("src_ip", rsd).cast("double").alias("approx_sources")))


def approx_measure_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per tunnel label: exact measure count and approximate p50, p90 and p99.

    ``percentile_approx`` keeps a mergeable summary per task with rank error
    about 1/``accuracy``.
    """
    m = F.col("total_fwd_packet").cast("double")
    q = F.percentile_approx(m, [0.5, 0.9, 0.99], accuracy)
    return (read_flow_records(spark, data_dir).groupBy("label1")
            .agg(F.count(m).alias("n"), q.alias("q"))
            .where(F.col("n") > 0)
            .select("label1", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_top_sources(spark: SparkSession, data_dir: str, k: int = 10, tracked: int = 50_000) -> DataFrame:
    """The k heaviest senders with estimated flow counts, in one pass over the flow table.

    Every task keeps a frequent-items sketch of at most ``tracked`` senders, and
    the sketches are merged, so memory and shuffle stay fixed however many
    senders there are.  An estimate is off by a few rows in ``tracked`` at most
    (under 0.01% of the table by default), and exact while the senders fit.
    """
    heaviest = read_flow_records(spark, data_dir).agg(F.expr(f"approx_top_k(src_ip, {int(k)}, {int(tracked)})").alias("top"))
    counts = heaviest.select(F.inline("top")).toDF("src_ip", "n_est")
    return top_k(counts, "src_ip", k, count="n_est").select(F.col("rank").cast("int"), "src_ip", "n_est")


# --- fan-out -------------------------------------------------------------------

def sender_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: flows, distinct destination addresses and distinct destination ports.

    A sender reaching many addresses or ports with few flows each is the
    typical scanner in darknet captures.  Distinct counts are exact: Spark
    first deduplicates (sender, destination) pairs, shuffled on the pair, so a
    hot sender's pairs spread over many tasks before the per-sender count.
    """
    flows = read_flow_records(spark, data_dir).select("src_ip", "dst_ip", "dst_port")
    return flows.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("dst_ip").alias("n_dst_ips"),
        F.count_distinct("dst_port").alias("n_dst_ports"))


SENDER_FANOUT_SQL = """
SELECT src_ip, count(*) AS n, count(DISTINCT dst_ip) AS n_dst_ips, count(DISTINCT dst_port) AS n_dst_ports
FROM flow_records GROUP BY src_ip
"""


def sender_interval_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender and UTC hour of day, flows and forward packets: periodic senders stand out.

    Flows without a time are left out; all days count together.
    """
    hour = F.pmod(F.floor(F.unix_seconds("ts") / 3600), F.lit(24)).cast("int")
    return (read_flow_records(spark, data_dir).where(F.col("ts").isNotNull())
            .groupBy("src_ip", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("total_fwd_packet").cast("double")).alias("fwd_packets")))


SENDER_INTERVAL_HEATMAP_SQL = """
SELECT src_ip, CAST(extract(hour FROM ts) AS INTEGER) AS hour, count(*) AS n,
       sum(CAST(total_fwd_packet AS DOUBLE)) AS fwd_packets
FROM flow_records WHERE ts IS NOT NULL GROUP BY ALL
"""
