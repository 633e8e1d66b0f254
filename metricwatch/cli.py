"""Command-line entry points.

``python -m metricwatch.cli detect SERVERS PREFIX CHECKPOINT METRIC`` runs the
streaming detector against a live Kafka cluster: it subscribes to every topic
matching ``PREFIX.*``, starts at the latest offsets (at-least-once delivery),
scores each micro-batch against the running median and MAD of ``METRIC``
and appends alert messages to topic ``alert`` until it is stopped. Offsets
and baseline state are kept under ``CHECKPOINT``.

``python -m metricwatch.cli detect-files RECORDS PREFIX CHECKPOINT METRIC
ALERTS`` does the same on a folder of Parquet record files, writing alerts
to the ``ALERTS`` folder.

``python -m metricwatch.cli batch TABLES ALERTS [--cpu]`` runs the batch
detector over a folder of record tables and writes the alert records
(topic, key, value) to ``ALERTS``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from metricwatch.operators.parsing import parse_cpu_samples, parse_metric_samples
from metricwatch.plans.detectors import CPU, SampleShape
from metricwatch.settings import CPU_THRESHOLD, GENERIC_THRESHOLD
from metricwatch.sinks.alerts import FolderAlertSink, KafkaAlertSink, publish_alerts, start_alert_index
from metricwatch.sinks.archive import start_archive
from metricwatch.sources.records import alert_stream, check_prefix, file_stream, kafka_stream
from metricwatch.streaming.running import RunningDetector, start_detector

# Live queries look for new records as soon as a batch is done.
LIVE = {"processingTime": "0 seconds"}


def metric_shape(metric: str) -> SampleShape:
    """Sample shape of a generic metric field (the alert keeps the field's own name)."""
    column = "".join(ch if ch.isalnum() or ch == "_" else "_" for ch in metric)
    return SampleShape(time="event_time", metric=column, source="interface",
                       metric_key=metric, time_key="timestamp")


def build_detector(prefix: str, checkpoint: str, metric: str, sink, cpu: bool = False,
                   mad_mode: str = "accumulated") -> RunningDetector:
    check_prefix(prefix)

    def parse(batch):
        if cpu:
            return parse_cpu_samples(batch, prefix)
        return parse_metric_samples(batch, metric, prefix)

    shape, threshold = (CPU, CPU_THRESHOLD) if cpu else (metric_shape(metric), GENERIC_THRESHOLD)
    return RunningDetector(parse=parse, shape=shape, threshold=threshold,
                           state_dir=f"{checkpoint.rstrip('/')}/state", sink=sink,
                           mad_mode=mad_mode, snapshot="metricwatch_baseline")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="metricwatch")
    sub = parser.add_subparsers(dest="command", required=True)

    live = sub.add_parser("detect", help="streaming detector on Kafka")
    live.add_argument("servers")
    live.add_argument("prefix")
    live.add_argument("checkpoint")
    live.add_argument("metric")
    live.add_argument("--cpu", action="store_true", help="CPU preset (usage, threshold 3.2)")
    live.add_argument("--mad-mode", default="accumulated", choices=["accumulated", "exact"])

    files = sub.add_parser("detect-files", help="streaming detector on a folder of record files")
    files.add_argument("records")
    files.add_argument("prefix")
    files.add_argument("checkpoint")
    files.add_argument("metric")
    files.add_argument("alerts")
    files.add_argument("--cpu", action="store_true")

    archive = sub.add_parser("archive", help="copy live topics into the master dataset")
    archive.add_argument("servers")
    archive.add_argument("prefix")
    archive.add_argument("archive")
    archive.add_argument("checkpoint")

    index = sub.add_parser("index", help="add new messages of the alert topic to the alert store")
    index.add_argument("servers")
    index.add_argument("store")
    index.add_argument("checkpoint")

    batch = sub.add_parser("batch", help="batch detector over a folder of record tables")
    batch.add_argument("tables")
    batch.add_argument("alerts")
    batch.add_argument("--cpu", action="store_true")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("metricwatch").getOrCreate()

    if args.command == "detect":
        detector = build_detector(args.prefix, args.checkpoint, args.metric,
                                  KafkaAlertSink(args.servers), args.cpu, args.mad_mode)
        stream = kafka_stream(spark, args.servers, args.prefix)
        query = start_detector(stream, detector, f"{args.checkpoint.rstrip('/')}/offsets",
                               trigger=LIVE, name="metricwatch-detector")
        query.awaitTermination()
    elif args.command == "detect-files":
        detector = build_detector(args.prefix, args.checkpoint, args.metric,
                                  FolderAlertSink(args.alerts), args.cpu)
        stream = file_stream(spark, args.records, prefix=args.prefix)
        start_detector(stream, detector, f"{args.checkpoint.rstrip('/')}/offsets").awaitTermination()
    elif args.command == "archive":
        stream = kafka_stream(spark, args.servers, args.prefix, startingOffsets="earliest")
        start_archive(stream, args.archive, args.checkpoint, trigger=LIVE).awaitTermination()
    elif args.command == "index":
        start_alert_index(alert_stream(spark, args.servers), args.store, args.checkpoint, trigger=LIVE).awaitTermination()
    else:
        from metricwatch.plans import jobs

        alerts = (jobs.cpu_outlier_alerts if args.cpu else jobs.packet_outlier_alerts)(spark, args.tables)
        publish_alerts(alerts, args.alerts)


if __name__ == "__main__":
    main()
