"""One history of flows from the landed capture and the live topic.

Both sources may hold the same flow, and either may be loaded again, in part or
in another order.  The history therefore stores, for each load, one row per flow
with the smallest value of every field, and merges the loads by the same rule when
read.  That makes repeated loads harmless and lets one source fill the other's gaps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.functions import json as J
from flowsight.functions.numbers import is_finite
from flowsight.operators import messages as M
from flowsight.plans.messages import DUCK_CLASSIFIED, duck_number, duck_string
from flowsight.schema import RAW_MEASURE
from flowsight.session import new_run_path
from flowsight.sources.tables import read_flow_messages, read_flow_records
from flowsight.streaming.sinks import BATCH, ResultTable

HISTORY_COLUMNS = (("flow_id", "STRING"), ("ts", "TIMESTAMP"), ("landed", "BOOLEAN"), ("live", "BOOLEAN"), ("src_ip", "STRING"),
                   ("dst_ip", "STRING"), ("total_fwd_packet", "DOUBLE"), ("label1", "STRING"), ("label2", "STRING"))


@dataclass(frozen=True)
class HistoryTable(ResultTable):
    """One row per flow: whether each source holds it, and the smallest known value of every other field."""

    def merged(self, rows: DataFrame) -> DataFrame:
        values = [(F.max if t == "BOOLEAN" else F.min)(c).alias(c) for c, t in self.columns if c not in self.key]
        return rows.groupBy(*self.key).agg(*values, F.max(BATCH).alias(BATCH)).select(*self.column_names, BATCH)


@dataclass(frozen=True)
class RejectedTable(ResultTable):
    """Records as they came; equal ones count once, so a repeated load adds none."""

    def merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.column_names).agg(F.max(BATCH).alias(BATCH))


@dataclass(frozen=True)
class FlowHistory:
    """The stored history and, apart from it, the records without a flow ID or a start.

    Loads are numbered one after another, so only one may run at a time.
    """

    root: str

    @property
    def flows(self) -> HistoryTable:
        return HistoryTable("flow_history", f"{self.root}/flows", HISTORY_COLUMNS, ("flow_id", "ts"))

    @property
    def rejected(self) -> RejectedTable:
        return RejectedTable("rejected_flows", f"{self.root}/rejected", HISTORY_COLUMNS)

    def add(self, records: DataFrame) -> None:
        """Load records (of ``landed_records`` or ``live_records``) into the history."""
        spark = records.sparkSession
        load = max(self.flows.next_batch(spark), self.rejected.next_batch(spark))
        known = F.col("flow_id").isNotNull() & F.col("ts").isNotNull()
        records = records.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.rejected.write_batch(records.where(~known), load)
            self.flows.write_batch(self.flows.merged(records.where(known).withColumn(BATCH, F.lit(load))), load)
        finally:
            records.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        return self.flows.read(spark)


def _finite(measure: Column) -> Column:
    return F.when(is_finite(measure), measure.cast("double"))


def landed_records(flows: DataFrame) -> DataFrame:
    """Rows of the flow table as history records; starts are cut to whole seconds."""
    return flows.select("flow_id", F.timestamp_seconds(F.unix_seconds("ts")).alias("ts"), F.lit(True).alias("landed"),
                        F.lit(False).alias("live"), "src_ip", "dst_ip", _finite(F.col("total_fwd_packet")).alias("total_fwd_packet"),
                        "label1", "label2")


def live_records(messages: DataFrame) -> DataFrame:
    """Well-formed flow messages as history records."""
    flow_id = J.json_string(M.parsed(), "Flow ID").alias("flow_id")
    read = M.evaluated_once(M.with_parsed(messages), [M.is_well_formed().alias("_good"), flow_id, *M.decoded_columns()])
    return read.where("_good").select(
        "flow_id", "ts", F.lit(False).alias("landed"), F.lit(True).alias("live"), "src_ip", "dst_ip",
        _finite(F.col("total_fwd_packet")).alias("total_fwd_packet"), "label1", "label2")


def merge_flow_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the landed capture and the live topic into the history stored at ``root``, and return it.

    Without ``root`` a new history is begun under the shared folder.
    """
    history = FlowHistory(root or new_run_path(spark, "flow_history"))
    history.add(landed_records(read_flow_records(spark, data_dir)))
    history.add(live_records(read_flow_messages(spark, data_dir)))
    return history.read(spark)


MERGE_FLOW_HISTORY_SQL = DUCK_CLASSIFIED + f""",
records AS (
  SELECT flow_id, date_trunc('second', ts) AS ts, true AS landed, false AS live, src_ip, dst_ip,
         CAST(total_fwd_packet AS DOUBLE) AS packets, label1, label2
  FROM flow_records
  UNION ALL
  SELECT {duck_string('Flow ID')}, to_timestamp(CAST(json_extract(jv, '$."Timestamp"') AS BIGINT)), false, true,
         {duck_string('Src IP')}, {duck_string('Dst IP')}, {duck_number(RAW_MEASURE)}, {duck_string('Label1')}, {duck_string('Label2')}
  FROM classified WHERE good)
SELECT flow_id, ts, bool_or(landed) AS landed, bool_or(live) AS live, min(src_ip) AS src_ip, min(dst_ip) AS dst_ip,
       min(packets) FILTER (WHERE isfinite(packets)) AS total_fwd_packet, min(label1) AS label1, min(label2) AS label2
FROM records WHERE flow_id IS NOT NULL AND ts IS NOT NULL GROUP BY flow_id, ts
"""
