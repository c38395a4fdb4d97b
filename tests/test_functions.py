"""Scalar functions and small operators on hand-built rows, odd rows included."""

import math

from pyspark.sql import functions as F

from flowsight.functions import json as J
from flowsight.operators import messages as M
from flowsight.functions.dates import date_to_epoch, date_to_timestamp, utc_day
from flowsight.functions.labels import tunnel_label
from flowsight.functions.numbers import decimal_text_to_double, is_finite, rate_text_value
from flowsight.operators.filters import filter_time_range
from flowsight.operators.stats import packet_stats
from flowsight.schema import FEATURES, RAW_FEATURES, normalize_name


def test_normalize_names():
    assert normalize_name("Flow Bytes/s") == "flow_bytes_s"
    assert normalize_name("FWD Init Win Bytes") == "fwd_init_win_bytes"
    assert normalize_name("Fwd Packet/Bulk Avg") == "fwd_packet_bulk_avg"
    assert len(FEATURES) == 76 and len(set(FEATURES)) == 76
    assert FEATURES[0] == "flow_duration" and FEATURES[-1] == "idle_min"
    assert RAW_FEATURES[13] == "Flow Bytes/s"


def test_date_to_epoch(spark):
    rows = spark.createDataFrame(
        [("23/02/2016",), ("3/2/2016",), ("31/02/2016",), ("23-02-2016",), ("",), (None,), ("1/1/1970",)], "t string")
    got = dict(rows.select("t", date_to_epoch(F.col("t")).alias("e")).collect())
    assert got["23/02/2016"] == 1456185600
    assert got["3/2/2016"] == 1454457600
    assert got["1/1/1970"] == 0
    for bad in ("31/02/2016", "23-02-2016", "", None):
        assert got[bad] is None


def test_time_range_is_inclusive_at_midnight(spark):
    # Epochs around the two bounds of 23/02/2016 .. 24/02/2016.
    rows = spark.createDataFrame([(1456185599,), (1456185600,), (1456272000,), (1456272001,), (None,)], "e long")
    flows = rows.select(F.timestamp_seconds("e").alias("ts"), "e")
    kept = sorted(r.e for r in filter_time_range(flows, "23/02/2016", "24/02/2016").collect())
    assert kept == [1456185600, 1456272000]
    assert filter_time_range(flows, "31/02/2016", "24/02/2016").count() == 0


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.createDataFrame([(1456185600,)], "e long").select(
            utc_day(F.timestamp_seconds("e")).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(row.d) == "2016-02-23"


def test_rate_text_value(spark):
    texts = ["x", "", "NaN", "Infinity", "16777217", " 12.5", "1,204.7", "n/a", "-", "1e3", "1.5d", "0x10", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(rows.select("t", rate_text_value("t", "float").alias("v")).collect())
    assert got["x"] is None and got[""] is None and got["1,204.7"] is None and got["n/a"] is None
    assert got["-"] is None and got["1.5d"] is None and got["0x10"] is None and got[None] is None
    assert math.isnan(got["NaN"]) and got["Infinity"] == float("inf")
    assert got["16777217"] == 16777216.0  # rounded to the nearest 32-bit float
    assert got[" 12.5"] == 12.5 and got["1e3"] == 1000.0


def test_decimal_text_and_finite(spark):
    rows = spark.createDataFrame([("12",), ("7.0",), ("abc",), ("",), (" 3",)], "t string")
    got = dict(rows.select("t", decimal_text_to_double("t").alias("v")).collect())
    assert got == {"12": 12.0, "7.0": 7.0, "abc": None, "": None, " 3": None}
    nums = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (float("inf"),), (float("-inf"),)], "x double")
    assert [r[0] for r in nums.select(is_finite("x")).collect()] == [True, False, False, False, False]


def test_tunnel_label(spark):
    rows = spark.createDataFrame([("VPN",), ("Tor",), ("vpn",), ("Non-VPN",), (" VPN",), ("TOR",), (None,)], "l string")
    assert [r[0] for r in rows.select(tunnel_label("l")).collect()] == [1, 1, 0, 0, 0, 0, 0]


def test_json_kinds(spark):
    # Made-up messages covering each JSON kind and malformed text.
    values = ['{"Src IP":"a","Timestamp":12,"x":1.5,"y":"12","z":null,"Flow Bytes\\/s":3}',
              '{bad', '', 'keepalive 7', '12', '{"Src IP":5,"Timestamp":1.0}']
    df = M.with_parsed(spark.createDataFrame([(v,) for v in values], "value string")).withColumnRenamed(M.PARSED, "p")
    rows = df.select(J.is_json_object("value", F.col("p")).alias("obj"),
                     J.json_kind(F.col("p"), "Src IP").alias("src"), J.json_kind(F.col("p"), "Timestamp").alias("ts"),
                     J.json_kind(F.col("p"), "y").alias("y"), J.json_kind(F.col("p"), "z").alias("z"),
                     J.json_kind(F.col("p"), "missing").alias("m"),
                     J.json_number(F.col("p"), "y").alias("y_num"),
                     J.json_number(F.col("p"), "Flow Bytes/s").alias("fb"),
                     J.json_number_or_numeric_text(F.col("p"), "y").alias("y_text")).collect()
    first = rows[0]
    assert first.obj and first.src == "string" and first.ts == "integer"
    assert first.y == "string" and first.z == "null" and first.m == "absent"
    assert first.y_num is None and first.fb == 3.0 and first.y_text == 12.0
    assert [r.obj for r in rows[1:5]] == [False, False, False, False]
    assert rows[5].src == "integer" and rows[5].ts == "number"


def test_population_deviation(spark):
    # Made-up senders and packet counts for the test.
    rows = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 6.0), ("b", 5.0), ("c", None)],
                                 "src_ip string, total_fwd_packet float")
    got = {r.src_ip: r for r in packet_stats(rows, ["src_ip"]).collect()}
    a = got["a"]
    assert (a.n, a.max_fwd, a.min_fwd, a.avg_fwd) == (4, 6.0, 1.0, 3.0)
    assert abs(a.std_fwd - 1.870829) < 1e-6  # population form, not the sample form 2.160247
    assert got["b"].std_fwd == 0.0
    assert got["c"].n == 1 and got["c"].max_fwd is None and got["c"].std_fwd is None


def test_date_to_timestamp_folds_to_literal(spark):
    rows = spark.range(1).select(date_to_timestamp("23/02/2016").alias("t"))
    assert "2016-02-23" in rows._jdf.queryExecution().optimizedPlan().toString()


def test_text_after_the_object_is_not_json(spark):
    good = '{"Src IP": "10.0.0.1", "Timestamp": 5}'
    values = [good, " " + good + "\n", good + " trailing", good + '{"x":1}', good + "}", good + ',"~end"', f"[{good}]", "", None, good + ',"~end"]']
    rows = [(0, i, None, v) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "partition int, offset bigint, arrival_ts timestamp, value string")
    assert {r.offset for r in M.decode_flow_messages(messages).collect()} == {0, 1}
    assert {(r.offset, r.reason) for r in M.quarantine(messages).collect()} == {(i, "not_json") for i in range(2, 10)}


def test_features_are_json_numbers_only(spark):
    from flowsight.operators import messages as M
    from flowsight.schema import RAW_FEATURES

    values = ["1", "-2.5e3", '"12"', '"NaN"', "null", "true", "[1]", "1e999"]
    texts = ['{"%s": %s, "%s": 7, "other": 1}' % (RAW_FEATURES[0].replace("/", "\\/"), v, RAW_FEATURES[1]) for v in values] + ["{}"]
    rows = M.with_features(spark.createDataFrame([(t,) for t in texts], "value string")).select(M.feature_array().alias("x")).collect()
    assert [r.x[0] for r in rows] == [1.0, -2500.0, None, None, None, None, None, float("inf"), None]
    assert [r.x[1] for r in rows] == [7.0] * len(values) + [None] and all(len(r.x) == 76 for r in rows)
