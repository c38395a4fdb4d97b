"""Command line: run a flow job on a data folder, or the live monitor on a topic.

Examples::

    python -m flowsight.cli report --data /data/flows --address 10.152.152.11
    python -m flowsight.cli job source_packet_stats --data /data/flows --out /data/reports/sources
    python -m flowsight.cli monitor --topic-dir /data/topic --tables /data/monitor --interval 2
    python -m flowsight.cli land --csv /data/capture.csv --data /data/flows
    python -m flowsight.cli train --data /data/flows --model /data/models/tunnel
    python -m flowsight.cli classify --topic-dir /data/topic --model /data/models/tunnel --tables /data/accuracy

Outputs are written as Parquet, or shown with ``--show``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from flowsight.models import training
from flowsight.plans import applications, history, messages, models, promotion, quality, senders, traffic
from flowsight.schema import DEFAULT_ADDRESS, DEFAULT_CATEGORY, DEFAULT_END, DEFAULT_START
from flowsight.session import build_session, work_path
from flowsight.sources.capture_csv import land_flow_records
from flowsight.sources.messages import read_message_stream
from flowsight.streaming import scoring
from flowsight.streaming.monitor import start_monitor
from flowsight.streaming.sinks import monitor_tables

JOB_MODULES = (traffic, senders, quality, messages, history, models, applications, promotion)


def _job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def _topic(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.kafka_servers:
        return read_message_stream(spark, "", "kafka", **{"kafka.bootstrap.servers": args.kafka_servers,
                                                          "subscribe": args.topic})
    return read_message_stream(spark, args.topic_dir, "parquet")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flowsight")
    sub = parser.add_subparsers(dest="command", required=True)

    report = sub.add_parser("report", help="address report with a preview of matching flows")
    report.add_argument("--data", required=True)
    report.add_argument("--address", default=DEFAULT_ADDRESS)
    report.add_argument("--category", default=DEFAULT_CATEGORY)
    report.add_argument("--start", default=DEFAULT_START)
    report.add_argument("--end", default=DEFAULT_END)

    job = sub.add_parser("job", help="run a batch job by name")
    job.add_argument("name")
    job.add_argument("--data", required=True)
    job.add_argument("--out")
    job.add_argument("--show", action="store_true")

    monitor = sub.add_parser("monitor", help="run the traffic monitor continuously")
    monitor.add_argument("--address", default=DEFAULT_ADDRESS)
    classify = sub.add_parser("classify", help="score the topic with a saved classifier continuously")
    classify.add_argument("--model", required=True)
    for live, namespace in ((monitor, "flow_monitor"), (classify, "flow_classifier")):
        live.add_argument("--topic-dir", help="folder of landed topic files")
        live.add_argument("--kafka-servers")
        live.add_argument("--topic", default="flows")
        live.add_argument("--tables", required=True, help="storage folder of the result tables")
        live.add_argument("--namespace", default=namespace)
        live.add_argument("--interval", type=int, default=2)

    land = sub.add_parser("land", help="land a capture CSV as the flow table that reports and trainer read")
    land.add_argument("--csv", required=True)
    land.add_argument("--data", required=True)

    train = sub.add_parser("train", help="train, evaluate and save the tunnel classifier")
    train.add_argument("--data", required=True)
    train.add_argument("--model", required=True)

    args = parser.parse_args(argv)
    spark = build_session()

    if args.command == "report":
        preview = traffic.preview_flows(spark, args.data, 20, args.address, args.category, args.start, args.end)
        preview.show(truncate=False)
        traffic.address_report(spark, args.data, args.address, args.category, args.start, args.end).show(truncate=False)
    elif args.command == "job":
        result = _job(args.name)(spark, args.data)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        if args.show or not args.out:
            result.show(50, truncate=False)
    elif args.command == "monitor":
        tables = monitor_tables(args.namespace, args.tables, args.interval)
        start_monitor(_topic(spark, args), tables, work_path(spark, "checkpoints", args.namespace), args.address,
                      processing_time=f"{args.interval} seconds").awaitTermination()
    elif args.command == "classify":
        table = scoring.accuracy_table(args.namespace, args.tables)
        scoring.start_classifier(_topic(spark, args), training.load(args.model), table,
                                 work_path(spark, "checkpoints", args.namespace), args.interval,
                                 processing_time=f"{args.interval} seconds").awaitTermination()
    elif args.command == "land":
        land_flow_records(spark, args.csv, args.data)
    elif args.command == "train":
        models.train_tunnel_classifier(spark, args.data, args.model).show(truncate=False)


if __name__ == "__main__":
    main()
