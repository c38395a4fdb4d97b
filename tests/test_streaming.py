"""Stream jobs against their DuckDB statements, and the keyed result-table sink."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck_rows
from flowsight.schema import FLOW_MESSAGES_SCHEMA
from flowsight.session import new_run_path
from flowsight.streaming import delivery, ingest, jobs, scoring
from flowsight.streaming.sinks import ResultTable, ensure_result_tables
from flowsight.plans.messages import DUCK_CLASSIFIED

# Texts of the well-formed messages.
DECODE_VALUES = DUCK_CLASSIFIED + "SELECT value FROM classified WHERE good"

CASES = [
    (jobs.arrival_tracked_stats, jobs.ARRIVAL_TRACKED_STATS_SQL),
    (jobs.stream_message_counts, jobs.STREAM_MESSAGE_COUNTS_SQL),
    (jobs.stream_watch_list_stats, jobs.STREAM_WATCH_LIST_STATS_SQL),
    (jobs.stream_tracked_stats, jobs.STREAM_TRACKED_STATS_SQL),
    (jobs.stream_top_sources, jobs.STREAM_TOP_SOURCES_SQL),
    (jobs.arrival_top_sources, jobs.ARRIVAL_TOP_SOURCES_SQL),
    (jobs.monitor_late_arrivals, jobs.MONITOR_LATE_ARRIVALS_SQL),
    (jobs.replay_capture, jobs.REPLAY_CAPTURE_SQL),
    (ingest.ingest_flow_messages, ingest.INGEST_FLOW_MESSAGES_SQL),
    (scoring.stream_score_fixed_model, scoring.STREAM_SCORE_FIXED_MODEL_SQL),
    (scoring.stream_accuracy_fixed_model, scoring.STREAM_ACCURACY_FIXED_MODEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_traffic_monitor(spark, sf001):
    got = jobs.traffic_monitor(spark, sf001).persist()
    want_total = duck_rows("SELECT count(*), count(*) FILTER (WHERE value1 = 0 AND tracked_n = 0) FROM ("
                           + jobs.TRAFFIC_MONITOR_SQL + ")", sf001)[0]
    assert got.count() == want_total[0]
    assert got.where((F.col("value1") == 0) & (F.col("tracked_n") == 0)).count() == want_total[1]
    assert got.select("interval_start").distinct().count() == want_total[0]
    busy = got.where((F.col("value1") > 0) | (F.col("tracked_n") > 0))
    assert_same(busy, "SELECT * FROM (" + jobs.TRAFFIC_MONITOR_SQL + ") WHERE value1 > 0 OR tracked_n > 0", sf001)


def test_stamp_results(spark, sf001):
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    got = jobs.stamp_results(spark, sf001)
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    assert_same(got.drop("written_at"), "SELECT to_timestamp(i * 2), count(*) FROM (SELECT floor(epoch_us(arrival_ts) "
                "/ 2000000)::BIGINT AS i FROM flow_messages) GROUP BY i", sf001)
    bounds = got.agg(F.min("written_at"), F.max("written_at")).first()
    assert start <= bounds[0] and bounds[1] <= end


def test_approx_and_watermark_streams(spark, sf001):
    est = {r.window_start: r.approx_sources for r in jobs.stream_approx_distinct_sources(spark, sf001).collect()}
    assert est
    counts = jobs.watermarked_window_counts(spark, sf001)
    assert counts.count() > 0 and counts.where(F.col("n") <= 0).count() == 0


def test_stream_classification_accuracy(spark, sf001):
    rows = scoring.stream_classification_accuracy(spark, sf001).collect()
    n = sum(r.n for r in rows)
    correct = sum(r.n * r.accuracy_pct / 100 for r in rows)
    assert n > 0 and correct / n * 100 >= 88


def test_result_table_keeps_the_latest_row_of_each_key(spark):
    root = new_run_path(spark, "test_sink")
    ns = f"flowsight_test_{uuid.uuid4().hex[:8]}"
    table = ResultTable(f"{ns}.t", f"{root}/t", (("interval_start", "TIMESTAMP"), ("v", "BIGINT")))
    table.ensure(spark)
    table.ensure(spark)  # a second call leaves the table intact
    assert table.read(spark).count() == 0
    # Made-up intervals and values for the test.
    rows = spark.createDataFrame([(0, 1), (2, 2), (7200, 3)], "s long, v long").select(
        F.timestamp_seconds("s").alias("interval_start"), "v")
    table.write_batch(rows, 0)
    table.write_batch(rows.where("v = 3"), 1)
    table.write_batch(rows.where("v = 2").withColumn("v", F.lit(20)), 1)  # the batch replayed, with other rows
    got = sorted((r.interval_start, r.v) for r in table.read(spark).collect())
    assert [v for _, v in got] == [1, 20, 3]
    table.compact(spark)  # the newest batch may run again, so it stays apart
    assert table.live_files(spark) == 2
    table.write_batch(rows.where("v = 2").withColumn("v", F.lit(30)), 1)
    assert sorted(r.v for r in table.read(spark).collect()) == [1, 3, 30]


def made_up_messages(spark, *senders):
    """One invented message per sender, all of one interval; None makes a malformed one."""
    rows = [(0, i, dt.datetime(2016, 2, 20), '{"Src IP": "%s", "Timestamp": 5, "Total Fwd Packet": %d}' % (s, i) if s else "{bad")
            for i, s in enumerate(senders)]
    return spark.createDataFrame(rows, FLOW_MESSAGES_SCHEMA)


@pytest.mark.parametrize("fmt,options", [("parquet", {}), ("csv", {"header": "true"}), ("json", {"compression": "gzip"})])
def test_export_monitor_results(spark, sf0001, fmt, options):
    """The format changes no row, and a second delivery replaces rows of equal time."""
    target = new_run_path(spark, "test_export")
    got = delivery.export_monitor_results(spark, sf0001, target, fmt, **options)
    want = ("SELECT interval_start, address1, address2, address3, value1, value2, value3 FROM (" + jobs.TRAFFIC_MONITOR_SQL + ")")
    assert_same(got.where("value1 > 0"), want + " WHERE value1 > 0", sf0001)
    assert got.count() == got.select("time").distinct().count() == duck_rows(f"SELECT count(*) FROM ({want})", sf0001)[0][0]
    tracker = delivery.Store(f"{target}/ip_tracker", fmt, options)
    stats = delivery.delivered(spark, tracker, delivery.TRACKER)
    assert_same(stats, "SELECT interval_start, ip_address, max, min, avg::FLOAT, std::FLOAT FROM ("
                + jobs.ARRIVAL_TRACKED_STATS_SQL + ")", sf0001)
    again, count = stats.limit(3).collect(), stats.count()
    delivery.deliver(spark.createDataFrame(again, delivery.TRACKER).withColumn("max", F.lit(-1.0)), tracker, delivery.TRACKER)
    after = delivery.delivered(spark, tracker, delivery.TRACKER)
    assert after.count() == count and {r.time for r in after.where("max = -1").collect()} == {r.time for r in again}


def test_ensure_result_tables_is_idempotent(spark):
    root = new_run_path(spark, "test_tables")
    ns = f"flowsight_test_{uuid.uuid4().hex[:8]}"
    tables = ensure_result_tables(spark, ns, root)
    # A made-up tracker row for the test.
    tables.ip_tracker.write_batch(spark.createDataFrame(
        [(dt.datetime(2016, 2, 23), "10.152.152.11", 1, 1, 2.0, 0.0, 2.0, 2.0, dt.datetime(2016, 2, 23))],
        tables.ip_tracker.schema_ddl.removesuffix(", batch_id BIGINT")), 0)
    ensure_result_tables(spark, ns, root)
    assert tables.ip_tracker.read(spark).count() == 1
    names = {r.tableName for r in spark.sql(f"SHOW TABLES IN {ns}").collect()}
    assert {"ip_tracker", "popularity"} <= names


def test_watch_list_without_broadcast(spark, sf001):
    got = jobs.stream_watch_list_stats(spark, sf001, max_broadcast_rows=0)
    assert_same(got, jobs.STREAM_WATCH_LIST_STATS_SQL, sf001)


def test_stream_approx_distinct_within_bound(spark, sf001):
    est = {r.window_start: r.approx_sources for r in jobs.stream_approx_distinct_sources(spark, sf001).collect()}
    exact = dict(duck_rows(
        "SELECT to_timestamp(floor(epoch / 3600) * 3600), count(DISTINCT src_ip) FROM ("
        "SELECT CAST(json_extract(value, '$.\"Timestamp\"') AS BIGINT) AS epoch, "
        "json_extract_string(value, '$.\"Src IP\"') AS src_ip FROM (" + DECODE_VALUES + ")) GROUP BY 1", sf001))
    exact = {k.astimezone(dt.timezone.utc).replace(tzinfo=None) if k.tzinfo else k: v for k, v in exact.items()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_watermarked_windows_match_brute_force(spark, sf001):
    # One micro-batch reads the whole topic, so nothing is late within it; the
    # windows emitted are those the final watermark (latest flow time minus
    # one hour) has closed, each with its full count.
    got = {r.window_start: r.n for r in jobs.watermarked_window_counts(spark, sf001).collect()}
    rows = duck_rows("SELECT CAST(json_extract(value, '$.\"Timestamp\"') AS BIGINT) FROM (" + DECODE_VALUES + ")",
                     sf001)
    epochs = [r[0] for r in rows]
    watermark = max(epochs) - 3600
    want = {}
    for e in epochs:
        start = e // 3600 * 3600
        if start + 3600 <= watermark:
            key = dt.datetime.fromtimestamp(start, dt.timezone.utc).replace(tzinfo=None)
            want[key] = want.get(key, 0) + 1
    assert got == want


def test_train_and_monitor(spark, sf001):
    rows = scoring.train_and_monitor(spark, sf001).collect()
    n = sum(r.n for r in rows)
    assert n > 0 and sum(r.n * r.accuracy_pct / 100 for r in rows) / n * 100 >= 88


def test_tables_as_folders(spark, sf0001):
    # The same tables written as folders of Parquet files, as a cluster lands them.
    folder = new_run_path(spark, "test_folders")
    for name in ("flow_records", "flow_messages", "tracked_addresses"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    from flowsight.plans import traffic

    a = sorted(traffic.watch_list_report(spark, folder).collect())
    b = sorted(traffic.watch_list_report(spark, sf0001).collect())
    assert a == b
    x = sorted(tuple(r) for r in jobs.stream_message_counts(spark, folder).collect())
    y = sorted(tuple(r) for r in jobs.stream_message_counts(spark, sf0001).collect())
    assert x == y and len(x) > 0


def test_stream_equals_batch_backfill(spark, sf0001):
    streamed = jobs.traffic_monitor(spark, sf0001)
    backfilled = jobs.monitor_backfill(spark, sf0001)
    assert streamed.count() == backfilled.count()
    assert streamed.exceptAll(backfilled).count() == 0 and backfilled.exceptAll(streamed).count() == 0


def test_ingest_batch_replay_is_idempotent(spark, sf0001):
    from flowsight.sources.tables import read_flow_messages

    root = new_run_path(spark, "test_ingest_replay")
    writer = ingest.IngestWriter(f"{root}/flows", f"{root}/quarantine")
    batch = read_flow_messages(spark, sf0001)
    writer(batch, 0)
    writer(batch, 0)  # the same batch replayed after a failure
    writer(batch.limit(5), 1)
    flows = spark.read.parquet(f"{root}/flows")
    quarantine = spark.read.parquet(f"{root}/quarantine")
    total = batch.count()
    assert flows.where("batch_id = 0").count() + quarantine.where("batch_id = 0").count() == total
    assert flows.where("batch_id = 0").select("partition", "offset").distinct().count() == \
        flows.where("batch_id = 0").count()
    assert flows.where("batch_id = 1").count() + quarantine.where("batch_id = 1").count() == 5
