"""Reports on how senders behave over time, and which networks talk to each other.

A single sender may hold a large part of all flows.  Every report therefore
first combines its rows on each task, per sender and short time span, and only
orders those few rows per sender.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsight.functions.dates import utc_day
from flowsight.functions.networks import network
from flowsight.functions.numbers import is_finite
from flowsight.sources.tables import read_flow_records

SESSION_GAP_SECONDS = 1800
BASELINE_DAYS = 7


def sender_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each sender's sessions of continuous activity, with flows and distinct peers.

    A flow joins the session of the sender's previous one when it starts at most
    ``gap_seconds`` later.  Flows without a time are left out.  Flows of one time
    slot as long as the gap always share a session, so only slots are put in order:
    a sender has at most 48 a day by default, however many flows it sends.
    """
    if gap_seconds < 0:
        raise ValueError("the gap between flows of a session can't be negative")
    gap = gap_seconds * 1_000_000
    at = F.unix_micros("ts")
    flows = read_flow_records(spark, data_dir).where(F.col("ts").isNotNull()).select(
        "src_ip", "dst_ip", "ts", (at - F.pmod(at, F.lit(max(gap, 1)))).alias("slot"))

    slots = flows.groupBy("src_ip", "slot").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    in_order = Window.partitionBy("src_ip").orderBy("slot")
    opens = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) > gap
    numbered = slots.withColumn("opened", F.when(F.coalesce(opens, F.lit(True)), F.col("first")))
    sessions = numbered.withColumn("session_start", F.last("opened", ignorenulls=True).over(in_order))

    peers = flows.groupBy("src_ip", "slot", "dst_ip").agg(F.count(F.lit(1)).alias("n")).alias("p")
    same = F.col("p.src_ip").eqNullSafe(F.col("s.src_ip")) & (F.col("p.slot") == F.col("s.slot"))
    return (peers.join(sessions.alias("s"), same)
            .groupBy("s.src_ip", "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("n").alias("n"), F.count_distinct("dst_ip").alias("n_peers")))


SENDER_SESSIONS_SQL = f"""
WITH marked AS (
  SELECT src_ip, dst_ip, ts, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) > {SESSION_GAP_SECONDS * 1_000_000}, true) AS opens
  FROM flow_records WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY src_ip ORDER BY ts)),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY src_ip ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM marked)
SELECT src_ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n, count(DISTINCT dst_ip) AS n_peers
FROM numbered GROUP BY src_ip, session
"""


def sender_surge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender and UTC day: flows, the level of the seven days before, and whether the day far exceeds it.

    Days without flows count as 0 in the level.  A surge is more than three
    deviations above the mean, over a week with at least one flow.  Sums are
    exact decimals, so a tie is never taken for a surge.
    """
    days = (read_flow_records(spark, data_dir).where(F.col("ts").isNotNull())
            .groupBy("src_ip", utc_day("ts").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    week = Window.partitionBy("src_ip").orderBy(F.unix_date("day")).rangeBetween(-BASELINE_DAYS, -1)
    exact = F.col("n").cast("decimal(16,0)")
    sums = days.select("*", *[F.coalesce(F.sum(x).over(week), F.lit(0)).cast("decimal(32,0)").alias(name)
                              for name, x in (("total", exact), ("squares", exact * exact))])
    spread = sums.select("*", F.expr(f"{BASELINE_DAYS} * squares - total * total").alias("spread"),
                         F.expr(f"{BASELINE_DAYS} * n - total").alias("above"))
    return spread.select(
        "src_ip", "day", "n", (F.col("total").cast("double") / BASELINE_DAYS).alias("baseline_avg"),
        (F.sqrt(F.col("spread").cast("double")) / BASELINE_DAYS).alias("baseline_std"),
        F.expr("total > 0 AND above > 0 AND above * above > 9 * spread").alias("surge"))


SENDER_SURGE_REPORT_SQL = f"""
WITH days AS (
  SELECT src_ip, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n FROM flow_records WHERE ts IS NOT NULL GROUP BY ALL),
sums AS (
  SELECT *, coalesce(sum(n) OVER week, 0) AS total, coalesce(sum(n * n) OVER week, 0) AS squares FROM days
  WINDOW week AS (PARTITION BY src_ip ORDER BY day - DATE '1970-01-01' RANGE BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING))
SELECT src_ip, day, n, total / 7 AS baseline_avg, sqrt(7 * squares - total * total) / 7 AS baseline_std,
       total > 0 AND 7 * n > total AND (7 * n - total) * (7 * n - total) > 9 * (7 * squares - total * total) AS surge
FROM sums
"""


def network_traffic_matrix(spark: SparkSession, data_dir: str, ipv4_length: int = 24, ipv6_length: int = 64) -> DataFrame:
    """Flows and bytes, both directions together, per pair of sending and receiving network.

    Text that is no address forms a group of its own, a null network.
    """
    def size(name: str):
        return F.when(is_finite(name), F.col(name).cast("double")).otherwise(0.0)

    flows = read_flow_records(spark, data_dir).select(
        network("src_ip", ipv4_length, ipv6_length).alias("src_net"), network("dst_ip", ipv4_length, ipv6_length).alias("dst_net"),
        (size("total_length_of_fwd_packet") + size("total_length_of_bwd_packet")).alias("bytes"))
    return flows.groupBy("src_net", "dst_net").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
