"""Column names, orders and declared schemas of network-flow data.

A flow is described by 85 capture fields: seven identifying fields, 76 numeric
features and two labels.  The capture CSV and the flow messages use the raw
capture names (with spaces, slashes and irregular casing); tables use the
normalized snake_case names.  Every reader in the package declares its schema
from these lists instead of inferring one.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Raw capture names of the 76 flow features, in model vector order.
RAW_FEATURES: tuple[str, ...] = (
    "Flow Duration", "Total Fwd Packet", "Total Bwd packets",
    "Total Length of Fwd Packet", "Total Length of Bwd Packet",
    "Fwd Packet Length Max", "Fwd Packet Length Min", "Fwd Packet Length Mean", "Fwd Packet Length Std",
    "Bwd Packet Length Max", "Bwd Packet Length Min", "Bwd Packet Length Mean", "Bwd Packet Length Std",
    "Flow Bytes/s", "Flow Packets/s",
    "Flow IAT Mean", "Flow IAT Std", "Flow IAT Max", "Flow IAT Min",
    "Fwd IAT Total", "Fwd IAT Mean", "Fwd IAT Std", "Fwd IAT Max", "Fwd IAT Min",
    "Bwd IAT Total", "Bwd IAT Mean", "Bwd IAT Std", "Bwd IAT Max", "Bwd IAT Min",
    "Fwd PSH Flags", "Bwd PSH Flags", "Fwd URG Flags", "Bwd URG Flags",
    "Fwd Header Length", "Bwd Header Length", "Fwd Packets/s", "Bwd Packets/s",
    "Packet Length Min", "Packet Length Max", "Packet Length Mean", "Packet Length Std",
    "Packet Length Variance",
    "FIN Flag Count", "SYN Flag Count", "RST Flag Count", "PSH Flag Count",
    "ACK Flag Count", "URG Flag Count", "CWE Flag Count", "ECE Flag Count",
    "Down/Up Ratio", "Average Packet Size", "Fwd Segment Size Avg", "Bwd Segment Size Avg",
    "Fwd Bytes/Bulk Avg", "Fwd Packet/Bulk Avg", "Fwd Bulk Rate Avg",
    "Bwd Bytes/Bulk Avg", "Bwd Packet/Bulk Avg", "Bwd Bulk Rate Avg",
    "Subflow Fwd Packets", "Subflow Fwd Bytes", "Subflow Bwd Packets", "Subflow Bwd Bytes",
    "FWD Init Win Bytes", "Bwd Init Win Bytes", "Fwd Act Data Pkts", "Fwd Seg Size Min",
    "Active Mean", "Active Std", "Active Max", "Active Min",
    "Idle Mean", "Idle Std", "Idle Max", "Idle Min",
)

# Raw capture names of the identifying fields and the two labels.
RAW_IDS: tuple[str, ...] = ("Flow ID", "Src IP", "Src Port", "Dst IP", "Dst Port", "Protocol", "Timestamp")
RAW_LABELS: tuple[str, ...] = ("Label1", "Label2")

# Field order of a capture record (CSV header order and message key order).
RAW_CAPTURE_FIELDS: tuple[str, ...] = RAW_IDS + RAW_FEATURES + RAW_LABELS


def normalize_name(raw: str) -> str:
    """Lowercase a capture name and replace each run of other characters by '_'."""
    return re.sub(r"[^a-z0-9]+", "_", raw.lower())


FEATURES: tuple[str, ...] = tuple(normalize_name(c) for c in RAW_FEATURES)

# The two rate features arrive as CSV text; all others are 32-bit floats.
RATE_TEXT_FEATURES: tuple[str, ...] = ("flow_bytes_s", "flow_packets_s")
FLOAT_FEATURES: tuple[str, ...] = tuple(c for c in FEATURES if c not in RATE_TEXT_FEATURES)

# The forward-packet count is the measure of all packet statistics.
MEASURE = "total_fwd_packet"
RAW_MEASURE = "Total Fwd Packet"

# Tunnel classes that form the positive class of the classifier.
TUNNEL_CLASSES: tuple[str, ...] = ("VPN", "Tor")

# Capture field -> table column.  'Timestamp' becomes the timestamp column ts.
RAW_TO_COLUMN: dict[str, str] = {raw: normalize_name(raw) for raw in RAW_CAPTURE_FIELDS}
RAW_TO_COLUMN["Timestamp"] = "ts"


def _flow_field(name: str) -> T.StructField:
    if name in ("src_port", "dst_port", "protocol"):
        return T.StructField(name, T.IntegerType())
    if name == "ts":
        return T.StructField(name, T.TimestampType())
    if name in FLOAT_FEATURES:
        return T.StructField(name, T.FloatType())
    return T.StructField(name, T.StringType())


# Typed flow table, as landed from the capture.
FLOW_RECORDS_SCHEMA = T.StructType([_flow_field(RAW_TO_COLUMN[r]) for r in RAW_CAPTURE_FIELDS])

# Flow topic as a message source delivers it.
FLOW_MESSAGES_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

TRACKED_ADDRESSES_SCHEMA = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("added_ts", T.TimestampType()),
])

# The capture CSV read as text: every capture field, normalized, as a string.
# 'Timestamp' keeps the name timestamp here; it is typed into ts on landing.
CAPTURE_TEXT_SCHEMA = T.StructType([T.StructField(normalize_name(r), T.StringType()) for r in RAW_CAPTURE_FIELDS])

# Default parameters of the flow reports.
DEFAULT_ADDRESS = "10.152.152.11"
DEFAULT_CATEGORY = "P2P"
DEFAULT_START = "23/02/2016"
DEFAULT_END = "24/02/2016"
DEFAULT_INTERVAL_SECONDS = 2
