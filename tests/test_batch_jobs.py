"""Batch jobs compared with their DuckDB statements, on sf0.01 and on the odd-rows copy."""

import json
import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, data_root, duck_rows
from flowsight.plans import messages, models, quality, traffic

CASES = [
    (traffic.address_report, traffic.ADDRESS_REPORT_SQL),
    (traffic.project_flow_columns, traffic.PROJECT_FLOW_COLUMNS_SQL),
    (traffic.filter_category_flows, traffic.FILTER_CATEGORY_SQL),
    (traffic.filter_source_flows, traffic.FILTER_SOURCE_SQL),
    (traffic.filter_time_range_flows, traffic.FILTER_TIME_RANGE_SQL),
    (traffic.watch_list_report, traffic.WATCH_LIST_REPORT_SQL),
    (traffic.flows_per_source, traffic.FLOWS_PER_SOURCE_SQL),
    (traffic.source_packet_stats, traffic.SOURCE_PACKET_STATS_SQL),
    (traffic.category_packet_stats, traffic.CATEGORY_PACKET_STATS_SQL),
    (traffic.top_sources, traffic.TOP_SOURCES_SQL),
    (traffic.top_sources_wide, traffic.TOP_SOURCES_WIDE_SQL),
    (traffic.daily_top_sources, traffic.DAILY_TOP_SOURCES_SQL),
    (traffic.daily_tracked_stats, traffic.DAILY_TRACKED_STATS_SQL),
    (traffic.tunnel_category_crosstab, traffic.TUNNEL_CATEGORY_CROSSTAB_SQL),
    (traffic.daily_category_counts, traffic.DAILY_CATEGORY_COUNTS_SQL),
    (traffic.tracked_traffic_share_daily, traffic.TRACKED_TRAFFIC_SHARE_DAILY_SQL),
    (traffic.tunnel_share_by_source, traffic.TUNNEL_SHARE_BY_SOURCE_SQL),
    (traffic.tunnel_label_counts, traffic.TUNNEL_LABEL_SQL),
    (traffic.sender_fanout, traffic.SENDER_FANOUT_SQL),
    (quality.duplicate_flow_report, quality.DUPLICATE_FLOW_REPORT_SQL),
    (quality.feature_validity_counts, quality.FEATURE_VALIDITY_COUNTS_SQL),
    (quality.non_finite_feature_counts, quality.NON_FINITE_FEATURE_COUNTS_SQL),
    (quality.cast_rate_features, quality.CAST_RATE_FEATURES_SQL),
    (messages.decode_flow_messages, messages.DECODE_FLOW_MESSAGES_SQL),
    (messages.quarantine_bad_messages, messages.QUARANTINE_BAD_MESSAGES_SQL),
    (messages.cast_measure, messages.CAST_MEASURE_SQL),
    (messages.message_field_completeness, messages.MESSAGE_FIELD_COMPLETENESS_SQL),
    (messages.dedup_flow_messages, messages.DEDUP_FLOW_MESSAGES_SQL),
    (messages.late_message_report, messages.LATE_MESSAGE_REPORT_SQL),
    (messages.json_round_trip, messages.JSON_ROUND_TRIP_SQL),
    (models.assemble_features, models.ASSEMBLE_FEATURES_SQL),
    (models.index_label, models.INDEX_LABEL_SQL),
    (models.predict_fixed_model, models.PREDICT_FIXED_MODEL_SQL),
    (models.evaluate_fixed_model, models.EVALUATE_FIXED_MODEL_SQL),
    (models.filter_correct_fixed_model, models.FILTER_CORRECT_FIXED_MODEL_SQL),
    (models.fixed_model_accuracy_by_category, models.FIXED_MODEL_ACCURACY_BY_CATEGORY_SQL),
    (models.daily_accuracy_fixed_model, models.DAILY_ACCURACY_FIXED_MODEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder under TEST_DATA_DIR")
    assert_same(job(spark, data_dir), sql, data_dir)


def test_fill_idle_intervals(spark, sf0001):
    got = messages.fill_idle_intervals(spark, sf0001)
    summary = got.agg(F.count(F.lit(1)), F.sum("n_messages"), F.count_if("idle"),
                      F.min("interval_start"), F.max("interval_start")).first()
    want = duck_rows("SELECT count(*), sum(n_messages), count(*) FILTER (WHERE idle), min(interval_start), "
                     "max(interval_start) FROM (" + messages.FILL_IDLE_INTERVALS_SQL + ")", sf0001)[0]
    assert summary[0] == want[0] and summary[1] == want[1] and summary[2] == want[2]
    busy = got.where(~F.col("idle"))
    assert_same(busy, "SELECT * FROM (" + messages.FILL_IDLE_INTERVALS_SQL + ") WHERE NOT idle", sf0001)
    assert got.select("interval_start").distinct().count() == summary[0]


def test_infer_message_schema_brute_force(spark, sf001):
    got = {r.field: (r.n_messages, r.json_type) for r in messages.infer_message_schema(spark, sf001).collect()}
    values = [r[0] for r in duck_rows("SELECT value FROM flow_messages", sf001)]
    want_n, want_rank = {}, {}
    rank = {"integer": 1, "number": 2, "string": 3}
    for v in values:
        try:
            obj = json.loads(v)
        except (ValueError, TypeError):
            continue
        if not isinstance(obj, dict):
            continue
        for k, x in obj.items():
            want_n[k] = want_n.get(k, 0) + 1
            if x is None:
                r = 0
            elif isinstance(x, bool) or isinstance(x, (str, dict, list)):
                r = 3
            elif isinstance(x, int):
                r = 1
            else:
                r = 2
            want_rank[k] = max(want_rank.get(k, 0), r)
    names = {0: None, **{v: k for k, v in rank.items()}}
    assert got == {k: (want_n[k], names[want_rank[k]]) for k in want_n}


def test_publish_flow_messages_law(spark, sf001):
    published = messages.publish_flow_messages(spark, sf001)
    assert published.count() == duck_rows("SELECT count(*) FROM flow_records", sf001)[0][0]
    first = json.loads(published.first().value)
    assert "Flow Bytes/s" in first and "Timestamp" in first and len(first) == 85


def test_published_files_are_compressed(spark, sf001):
    published = messages.publish_flow_messages(spark, sf001)
    assert all(name.endswith(".txt.gz") for name in published.inputFiles())


def test_approximate_summaries(spark, sf001):
    approx = {r.day: r.approx_sources for r in traffic.approx_distinct_sources_per_day(spark, sf001).collect()}
    exact = dict(duck_rows("SELECT CAST(timezone('UTC', ts) AS DATE), count(DISTINCT src_ip) FROM flow_records "
                           "WHERE ts IS NOT NULL GROUP BY 1", sf001))
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    q = {r.label1: r for r in traffic.approx_measure_quantiles(spark, sf001).collect()}
    values = {}
    for label, m in duck_rows("SELECT label1, total_fwd_packet FROM flow_records WHERE total_fwd_packet IS NOT NULL",
                              sf001):
        values.setdefault(label, []).append(m)
    for label, ms in values.items():
        ms.sort()
        assert q[label].n == len(ms)
        for target, got in ((0.5, q[label].p50), (0.9, q[label].p90), (0.99, q[label].p99)):
            below_or_equal = sum(1 for m in ms if m <= got) / len(ms)
            below = sum(1 for m in ms if m < got) / len(ms)
            assert below_or_equal >= target - 0.01 and below <= target + 0.01

    top = traffic.approx_top_sources(spark, sf001).collect()
    exact_counts = dict(duck_rows("SELECT src_ip, count(*) FROM flow_records GROUP BY 1", sf001))
    assert top[0].src_ip == "10.152.152.11" and len(top) == 10
    assert all(r.n_est == exact_counts[r.src_ip] for r in top)
    # fewer senders tracked than there are: estimates within a few table shares of 1/tracked
    total, tracked = sum(exact_counts.values()), 128
    assert tracked < len(exact_counts)
    rough = traffic.approx_top_sources(spark, sf001, tracked=tracked).collect()
    assert all(abs(r.n_est - exact_counts[r.src_ip]) <= 4 * total / tracked for r in rough)


def test_train_test_split_is_seeded(spark, sf001):
    a = {r.part: r.n for r in models.train_test_split(spark, sf001).collect()}
    b = {r.part: r.n for r in models.train_test_split(spark, sf001).collect()}
    usable = duck_rows("SELECT count(*) FROM flow_records WHERE " + quality.USABLE_DUCK, sf001)[0][0]
    assert a == b and a["train"] + a["test"] == usable
    total = usable
    assert abs(a["train"] / total - 0.8) <= 4 * (0.16 / total) ** 0.5


def test_watch_list_report_without_broadcast(spark, sf001):
    got = traffic.watch_list_report(spark, sf001, max_broadcast_rows=0)
    assert_same(got, traffic.WATCH_LIST_REPORT_SQL, sf001)


def test_schema_from_inference_feeds_decoding(spark, sf001):
    schema = messages.schema_from_inference(messages.infer_message_schema(spark, sf001))
    assert schema["Timestamp"].dataType.simpleString() == "bigint"
    assert schema["Src IP"].dataType.simpleString() == "string"
    from flowsight.sources.tables import read_flow_messages

    decoded = read_flow_messages(spark, sf001).select(F.from_json("value", schema).alias("m"))
    assert decoded.where(F.col("m.`Src IP`").isNotNull()).count() > 0


def test_preview_is_a_subset_of_the_selection(spark, sf001):
    selection = duck_rows("SELECT src_ip, dst_ip, ts, total_fwd_packet, label1, label2 FROM flow_records "
                          "WHERE src_ip = '10.152.152.11' AND label2 = 'P2P' "
                          "AND ts >= TIMESTAMPTZ '2016-02-23 00:00:00+00' AND ts <= TIMESTAMPTZ '2016-02-24 00:00:00+00'",
                          sf001)
    from helpers import normalize_rows

    pool = normalize_rows(selection)
    for n in (3, 20):
        got = normalize_rows(traffic.preview_flows(spark, sf001, n).collect())
        assert len(got) == min(n, len(pool))
        remaining = list(pool)
        for row in got:
            assert row in remaining
            remaining.remove(row)


def test_cli_runs_a_job(spark, sf0001, capsys):
    from flowsight import cli

    cli.main(["job", "top_sources", "--data", sf0001, "--show"])
    assert "10.152.152.11" in capsys.readouterr().out


def test_published_messages_decode_back(spark, sf0001):
    from flowsight.operators.messages import decode_flow_messages
    from flowsight.session import new_run_path
    from flowsight.sources.messages import publish_messages

    target = new_run_path(spark, "test_publish") + "/topic"
    publish_messages(messages.publish_flow_messages(spark, sf0001), target)
    texts = spark.read.text(target)
    landed = texts.select(F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                          F.current_timestamp().alias("arrival_ts"), F.col("value"))
    decoded = decode_flow_messages(landed).select("src_ip", "dst_ip", "ts", "total_fwd_packet", "flow_bytes_s",
                                                  "label1", "label2")
    assert_same(decoded, messages.JSON_ROUND_TRIP_SQL, sf0001)


def test_sender_interval_heatmap(spark, sf001):
    assert_same(traffic.sender_interval_heatmap(spark, sf001), traffic.SENDER_INTERVAL_HEATMAP_SQL, sf001)


def test_reports_from_a_landed_capture(spark, sf001):
    """The flow table written as a capture CSV and landed again gives the same flows and report."""
    from flowsight.schema import CAPTURE_TEXT_SCHEMA
    from flowsight.session import new_run_path
    from flowsight.sources import capture_csv
    from flowsight.sources.tables import read_flow_records

    root = new_run_path(spark, "test_landing")
    flows = read_flow_records(spark, sf001)
    text = flows.withColumn("timestamp", F.unix_seconds("ts")).select(
        *[F.col(f.name).cast("string").alias(f.name) for f in CAPTURE_TEXT_SCHEMA.fields])
    capture_csv.write_capture_csv(text, f"{root}/capture")
    capture_csv.land_flow_records(spark, f"{root}/capture", f"{root}/data")
    capture_csv.land_flow_records(spark, f"{root}/capture", f"{root}/data")  # landed already: nothing is written
    assert sorted(traffic.address_report(spark, f"{root}/data").collect()) == \
        sorted(traffic.address_report(spark, sf001).collect())
    landed = read_flow_records(spark, f"{root}/data")
    assert landed.schema == flows.schema and landed.count() == flows.count()
    # A capture has whole seconds, and no text that is empty rather than absent.
    columns = ["flow_id", "src_port", "total_fwd_packet", F.unix_seconds("ts"), F.nullif("flow_bytes_s", F.lit(""))]
    assert landed.select(columns).exceptAll(flows.select(columns)).count() == 0


def test_capture_with_other_columns_is_refused(spark, tmp_path):
    """A made-up capture whose first two header fields are swapped."""
    from flowsight.schema import RAW_CAPTURE_FIELDS
    from flowsight.sources.capture_csv import read_capture_csv

    first, second, *rest = RAW_CAPTURE_FIELDS
    path = tmp_path / "capture.csv"
    path.write_text(",".join([first, second, *rest]) + "\n" + ",".join("1" for _ in RAW_CAPTURE_FIELDS) + "\n")
    assert read_capture_csv(spark, str(path)).count() == 1
    path = tmp_path / "swapped.csv"
    path.write_text(",".join([second, first, *rest]) + "\n" + ",".join("1" for _ in RAW_CAPTURE_FIELDS) + "\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_capture_csv(spark, str(path)).collect()
