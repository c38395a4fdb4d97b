"""Sender reports compared with DuckDB statements, and networks with Python's own address parser."""

import ipaddress
import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from flowsight.functions.networks import network
from flowsight.plans import senders
from helpers import assert_same, data_root, duck_rows


def expected_network(text, ipv4_length=24, ipv6_length=64):
    try:
        address = ipaddress.ip_address(text or "")
    except ValueError:
        return None
    return str(ipaddress.ip_network((address, ipv4_length if address.version == 4 else ipv6_length), strict=False))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(senders.sender_sessions, senders.SENDER_SESSIONS_SQL),
                                     (senders.sender_surge_report, senders.SENDER_SURGE_REPORT_SQL)])
def test_report_matches_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder under TEST_DATA_DIR")
    assert_same(job(spark, data_dir), sql, data_dir)


@pytest.fixture
def made_flows(spark, tmp_path):
    """Writes made-up flows (sender, receiver, seconds since a fixed noon) as a flow table."""
    def write(rows):
        noon = datetime(2016, 2, 20, 12, tzinfo=timezone.utc)
        timed = [(a, b, None if s is None else noon + timedelta(seconds=s)) for a, b, s in rows]
        spark.createDataFrame(timed, "src_ip string, dst_ip string, ts timestamp").write.parquet(f"{tmp_path}/flow_records.parquet")
        return str(tmp_path)
    return write


def test_sessions_at_the_gap(spark, made_flows):
    data = made_flows([("a", "x", 0), ("a", "y", 1800), ("a", "x", 3600.5), ("a", None, 3600.5), (None, "x", 5), (None, "x", 5),
                       ("a", "z", None)])
    got = {(r.src_ip, r.n, r.n_peers, (r.session_end - r.session_start).total_seconds())
           for r in senders.sender_sessions(spark, data).collect()}
    assert got == {("a", 2, 2, 1800), ("a", 2, 1, 0), (None, 2, 1, 0)}
    assert senders.sender_sessions(spark, data, gap_seconds=0).count() == 4
    assert senders.sender_sessions(spark, data, gap_seconds=1801).count() == 2


def test_a_tie_is_no_surge(spark, made_flows):
    # Seven days with 1, 0, 0, 0, 0, 0, 0 flows: mean 1/7, deviation sqrt(6)/7.
    day = 86400
    data = made_flows([("a", "x", 0)] + [("a", "x", 6 * day)] * 2 + [("b", "x", i * day) for i in range(8)])
    got = {(r.src_ip, r.n, r.surge) for r in senders.sender_surge_report(spark, data).collect()}
    assert got == {("a", 1, False), ("a", 2, True), ("b", 1, False)}


def test_networks_of_addresses(spark):
    texts = ["10.152.152.11", "255.255.255.255", "0.0.0.0", "01.2.3.4", "1.2.3", "1.2.3.4 ", " 1.2.3.4", "256.1.1.1", "1.2.3.4\n",
             "::", "::1", "FD00:05E1:00AB::5", "fd00:5e1:ab:0:0:0:0:5", "1:0:0:2:0:0:3:4", "0:0:1:0:0:0:2:3", "1:2:3:4:5:6:7::",
             "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8::", "1::2::3", "1:::2", ":1:2:3:4:5:6:7", "12345::", "g::1", "1:2", "",
             "64:ff9b::1.2.3.4", "64:ff9b::1.2.3.400", "1:0:2:0:3:0:4:0", "::2:0:0:0:0:0:0", ":", "a:b:c:d:e:f:1.2.3.4", "text", None]
    addresses = spark.createDataFrame([(t,) for t in texts], "a string")
    for lengths in [(24, 64), (32, 128), (13, 45), (0, 0)]:
        got = {r.a: r.net for r in addresses.select("a", network("a", *lengths).alias("net")).collect()}
        assert got == {t: expected_network(t, *lengths) for t in texts}
    with pytest.raises(ValueError):
        network("a", 33)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_traffic_matrix(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder under TEST_DATA_DIR")
    sizes = [f"CASE WHEN isfinite({c}) THEN {c}::DOUBLE ELSE 0 END" for c in ("total_length_of_fwd_packet", "total_length_of_bwd_packet")]
    n, size = Counter(), Counter()
    for src, dst, b in duck_rows(f"SELECT src_ip, dst_ip, {sizes[0]} + {sizes[1]} FROM flow_records", data_dir):
        pair = expected_network(src), expected_network(dst)
        n[pair] += 1
        size[pair] += b
    got = senders.network_traffic_matrix(spark, data_dir).collect()
    assert {(r.src_net, r.dst_net): r.n for r in got} == n
    assert all(r.bytes == pytest.approx(size[r.src_net, r.dst_net]) for r in got)
