"""Projections and filters of the flow report.

Each filter compares with a literal (or a constant-folded expression), so
Catalyst pushes it into the Parquet scan as a ``PushedFilters`` entry and
skips row groups whose statistics cannot match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.functions.dates import date_to_timestamp

# The six columns the flow report shows.
REPORT_COLUMNS = ("src_ip", "dst_ip", "ts", "total_fwd_packet", "label1", "label2")


def project_flows(flows: DataFrame, columns: tuple[str, ...] = REPORT_COLUMNS) -> DataFrame:
    """Keep the report columns, unchanged."""
    return flows.select(*columns)


def filter_category(flows: DataFrame, category: str, column: str = "label2") -> DataFrame:
    """Flows whose application category equals ``category`` exactly (case and spaces matter)."""
    return flows.where(F.col(column) == F.lit(category))


def filter_source(flows: DataFrame, address: str, column: str = "src_ip") -> DataFrame:
    """Flows sent by ``address``, compared as exact text."""
    return flows.where(F.col(column) == F.lit(address))


def filter_time_range(flows: DataFrame, start: str, end: str, column: str = "ts") -> DataFrame:
    """Flows with start <= ts <= end, both d/m/yyyy dates meaning 00:00:00 UTC.

    The end day counts only at its first second.  An impossible date makes the
    bound null, so nothing matches.
    """
    ts = F.col(column)
    return flows.where((ts >= date_to_timestamp(start)) & (ts <= date_to_timestamp(end)))
