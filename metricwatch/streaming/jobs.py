"""Streaming jobs replayed over a folder of record tables.

Each job replays a record table as a stream of one-day micro-batches (see
:mod:`metricwatch.streaming.replay`), runs the streaming query to the end of
the replay, and returns what its sink holds. Checkpoints, state and sinks
live in a fresh folder below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.operators.baselines import attach_current_level, current_levels
from metricwatch.operators.quality import reconcile_alerts
from metricwatch.operators.parsing import parse_cpu_samples, parse_metric_samples
from metricwatch.plans.detectors import BYTES, CPU, PACKETS, SampleShape, packet_alerts
from metricwatch.plans.jobs import records, table_path
from metricwatch.settings import CPU_THRESHOLD, GENERIC_THRESHOLD, fresh_folder
from metricwatch.sinks.alerts import INDEXED_ALERT, FolderAlertSink, publish_alerts, start_alert_index
from metricwatch.sinks.archive import RECORD_KEY, read_archive, start_archive
from metricwatch.sinks.files import write_once
from metricwatch.sources.baselines import read_interface_baselines
from metricwatch.functions.times import utc_date
from metricwatch.sources.records import ALERT_SCHEMA, check_prefix
from metricwatch.streaming.replay import daily_stream, record_days, stage_days
from metricwatch.streaming.running import RunningDetector, start_detector
from metricwatch.streaming.sketched import SketchedDetector
from metricwatch.streaming.window_state import WindowOutlierDetector, start_window_detector


def replay(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> DataFrame:
    """The tables' records as a stream of one-day micro-batches, each day dealt over all task slots.

    The tables are staged anew for every run, so a run sees them as they are now.
    """
    folder = fresh_folder(spark, "replay")
    slots = spark.sparkContext.defaultParallelism
    merged = reduce(DataFrame.unionByName, [records(spark, data_dir, t) for t in tables])
    stage_days(merged, folder, files_per_day=slots)
    return daily_stream(spark, folder, files_per_day=slots)


def packet_parser(prefix: str = "ifpkts", metric: str = "pkts") -> Callable[[DataFrame], DataFrame]:
    check_prefix(prefix)
    return lambda batch: parse_metric_samples(batch, metric, prefix)


def cpu_parser(prefix: str = "hostcpu") -> Callable[[DataFrame], DataFrame]:
    check_prefix(prefix)
    return lambda batch: parse_cpu_samples(batch, prefix)


def alert_columns(shape: SampleShape) -> list[str]:
    return ["batch_day", "topic", "partition", "offset", shape.time, shape.metric,
            shape.source, "score", "value"]


def run_detector(spark: SparkSession, data_dir: str, table: str, parse, shape: SampleShape,
                 threshold: float, keys: Sequence[str] = (), mad_mode: str = "accumulated",
                 snapshot: str | None = None, console: bool = False,
                 columns: list[str] | None = None,
                 after_state=None, stream: DataFrame | None = None) -> tuple[RunningDetector, str]:
    """Replay ``table``, or a ``stream`` already made of it, through a running detector; returns it and its alert folder."""
    run = fresh_folder(spark, "detector")
    detector = RunningDetector(
        parse=parse, shape=shape, threshold=threshold, state_dir=f"{run}/checkpoint/state",
        sink=FolderAlertSink(f"{run}/alerts", topic_path=f"{run}/alert-topic"), keys=keys, mad_mode=mad_mode,
        snapshot=snapshot, console=console, after_state=after_state,
        alert_columns=columns or alert_columns(shape),
    )
    stream = replay(spark, data_dir, [table]) if stream is None else stream
    start_detector(stream, detector, f"{run}/checkpoint/offsets").awaitTermination()
    return detector, f"{run}/alerts"


def _alerts(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(folder).select(*columns)


def packet_outlier_stream(spark: SparkSession, data_dir: str, mad_mode: str = "accumulated",
                          stream: DataFrame | None = None) -> DataFrame:
    """Streaming flagship detector: running pooled median and MAD, alerts at 3.12."""
    _, folder = run_detector(spark, data_dir, "metric_records", packet_parser(), PACKETS,
                             GENERIC_THRESHOLD, mad_mode=mad_mode, stream=stream)
    return _alerts(spark, folder, alert_columns(PACKETS))


def packet_outlier_stream_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming flagship detector whose MAD is recomputed from all values so far."""
    return packet_outlier_stream(spark, data_dir, mad_mode="exact")


def approx_outlier_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming packet detector on an approximate running median and MAD, with state of bounded size."""
    run = fresh_folder(spark, "sketched-detector")
    columns = ["batch_day", "topic", "partition", "offset", "event_time", "pkts", "interface",
               "median_used", "mad_used", "score", "value"]
    detector = SketchedDetector(
        parse=packet_parser(), shape=PACKETS, threshold=GENERIC_THRESHOLD, state_dir=f"{run}/checkpoint/state",
        sink=FolderAlertSink(f"{run}/alerts", topic_path=f"{run}/alert-topic"), alert_columns=columns,
    )
    stream = replay(spark, data_dir, ["metric_records"])
    start_detector(stream, detector, f"{run}/checkpoint/offsets").awaitTermination()
    return _alerts(spark, f"{run}/alerts", columns)


def byte_outlier_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming detector on received bytes (prefix ``ifbytes``, field ``rx-bytes``)."""
    _, folder = run_detector(spark, data_dir, "metric_records", packet_parser("ifbytes", "rx-bytes"),
                             BYTES, GENERIC_THRESHOLD)
    return _alerts(spark, folder, alert_columns(BYTES))


def cpu_outlier_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming CPU detector: running median and accumulated MAD of usage, alerts at 3.2."""
    _, folder = run_detector(spark, data_dir, "cpu_records", cpu_parser(), CPU, CPU_THRESHOLD)
    return _alerts(spark, folder, alert_columns(CPU))


def source_outlier_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming detector with one running baseline per interface."""
    _, folder = run_detector(spark, data_dir, "metric_records", packet_parser(), PACKETS,
                             GENERIC_THRESHOLD, keys=["interface"])
    return _alerts(spark, folder, alert_columns(PACKETS))


def console_alert_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming detector printing each batch's alerts with their working columns."""
    columns = ["batch_day", "topic", "partition", "offset", "event_time", "pkts", "interface",
               "median", "mad", "deviation", "score", "value"]
    _, folder = run_detector(spark, data_dir, "metric_records", packet_parser(), PACKETS,
                             GENERIC_THRESHOLD, console=True, columns=columns)
    return _alerts(spark, folder, columns)


def _snapshots(spark: SparkSession, detector: RunningDetector, columns: list[str]) -> DataFrame:
    return spark.read.parquet(detector.stats_path()).select(*columns)


def running_median_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch snapshots of the exact median of all packet counts so far."""
    detector, _ = run_detector(spark, data_dir, "metric_records", packet_parser(), PACKETS,
                               GENERIC_THRESHOLD, snapshot="packet_running_median")
    return _snapshots(spark, detector, ["batch_day", "samples", "median"])


def running_mad_stream(spark: SparkSession, data_dir: str, mad_mode: str = "accumulated") -> DataFrame:
    """Per-batch snapshots of the running median and MAD of packet counts."""
    detector, _ = run_detector(spark, data_dir, "metric_records", packet_parser(), PACKETS,
                               GENERIC_THRESHOLD, mad_mode=mad_mode, snapshot="packet_running_mad")
    return _snapshots(spark, detector, ["batch_day", "samples", "median", "mad"])


def running_mad_exact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch snapshots of the exact MAD of all packet counts so far."""
    return running_mad_stream(spark, data_dir, mad_mode="exact")


def source_running_median_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch, per-interface snapshots of the exact median packet count so far."""
    detector, _ = run_detector(spark, data_dir, "metric_records", packet_parser(), PACKETS,
                               GENERIC_THRESHOLD, keys=["interface"],
                               snapshot="interface_running_median")
    return _snapshots(spark, detector, ["batch_day", "interface", "samples", "median"])


def combined_detectors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packet and CPU detectors in one application, separate state, one alert folder."""
    run = fresh_folder(spark, "combined")
    alerts = f"{run}/alerts"
    queries = []
    for label, table, parse, shape, threshold in [
        ("packets", "metric_records", packet_parser(), PACKETS, GENERIC_THRESHOLD),
        ("cpu", "cpu_records", cpu_parser(), CPU, CPU_THRESHOLD),
    ]:
        detector = RunningDetector(
            parse=parse, shape=shape, threshold=threshold,
            state_dir=f"{run}/{label}/checkpoint/state",
            sink=FolderAlertSink(f"{alerts}/detector={label}", columns=["batch_day", "value"]),
        )
        stream = replay(spark, data_dir, [table])
        queries.append(start_detector(stream, detector, f"{run}/{label}/checkpoint/offsets"))
    for query in queries:
        query.awaitTermination()
    return spark.read.parquet(alerts).select("detector", "batch_day", "value")


# Row capture, baseline refresh and archive ---------------------------------


def capture_samples(stream: DataFrame, parse, table: str, path: str, checkpoint: str,
                    trigger: dict | None = None):
    """Append parsed samples of a stream to the named table ``table`` stored at ``path``.

    The table's file sink commits each micro-batch in its own log, so a
    restart from the checkpoint resumes after the last committed batch:
    every record lands exactly once, copies included.
    """
    return (
        parse(stream).writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
        .trigger(**(trigger or {"availableNow": True}))
        .toTable(table)
    )


def stream_row_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed packet samples of the replayed stream, appended to a named table."""
    run = fresh_folder(spark, "capture")
    table = "captured_packet_samples_" + run.rsplit("-", 1)[-1]
    stream = replay(spark, data_dir, ["metric_records"])
    capture_samples(stream, packet_parser(), table, f"{run}/samples", f"{run}/checkpoint").awaitTermination()
    return spark.table(table)


def stream_row_capture_restart(spark: SparkSession, data_dir: str, stop_after: dt.date = dt.date(2025, 6, 4)) -> DataFrame:
    """Typed packet samples captured by two runs of one stream, with the ``run`` that wrote each.

    The first run ends with the records appended on ``stop_after``. Later ones arrive
    while the capture is down; the second run takes them up from the checkpoint.
    """
    folder = fresh_folder(spark, "capture-runs")
    table = "captured_in_runs_" + folder.rsplit("-", 1)[-1]
    arriving, slots = records(spark, data_dir), spark.sparkContext.defaultParallelism
    days = record_days(arriving)
    for run, part in enumerate(([d for d in days if d <= stop_after], [d for d in days if d > stop_after]), 1):
        stage_days(arriving, f"{folder}/records", part, slots)
        stream = daily_stream(spark, f"{folder}/records", files_per_day=slots)
        rows = packet_parser()(stream).select(F.lit(run).alias("run"), "*")
        capture_samples(rows, lambda parsed: parsed, table, f"{folder}/samples", f"{folder}/checkpoint").awaitTermination()
    return spark.table(table)


class BaselineRefresher:
    """Per micro-batch: re-read the baseline edits and enrich the batch with current levels.

    Only edits made before the end of the batch's day count, so the
    enrichment of a replayed day sees the table as it was then; a live
    stream simply sees every edit made so far. Nothing is cached between
    batches, so edits are picked up without a restart.
    """

    def __init__(self, baselines_path: str, target: str, parse):
        self.baselines_path = baselines_path
        self.target = target
        self.parse = parse

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = batch.agg(F.max(utc_date(F.col("timestamp"))).alias("d")).first()["d"]
        edits = read_interface_baselines(spark, self.baselines_path)
        if day is not None:
            cutoff = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
            edits = edits.where(F.col("edited_at") < F.lit(cutoff))
        samples = self.parse(batch)
        enriched = attach_current_level(samples, current_levels(edits), "interface", "pkts")
        write_once(enriched.select(
            F.lit(day).cast("date").alias("batch_day"),
            "topic", "partition", "offset", "event_time", "interface", "pkts", "base", "excess",
        ), f"{self.target}/batch_id={batch_id}")


def baseline_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayed packet samples enriched with the baseline table as of each batch's day."""
    run = fresh_folder(spark, "refresh")
    refresher = BaselineRefresher(table_path(data_dir, "interface_baselines"), f"{run}/rows", packet_parser())
    stream = replay(spark, data_dir, ["metric_records"])
    (
        stream.writeStream.foreachBatch(refresher.process)
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.parquet(f"{run}/rows").drop("batch_id")


def raw_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three record tables copied by a checkpointed stream into a topic/date-partitioned archive."""
    run = fresh_folder(spark, "archive")
    tables = ["metric_records", "cpu_records", "plugin_records"]
    stream = replay(spark, data_dir, tables)
    start_archive(stream, f"{run}/archive", f"{run}/checkpoint").awaitTermination()
    return read_archive(spark, f"{run}/archive")


def alert_serving_view(spark: SparkSession, data_dir: str, batch_run: dt.date = dt.date(2025, 6, 8)) -> DataFrame:
    """All packet alerts as known now: the batch layer's up to its last run, the stream's since.

    The batch layer is computed anew from the archive of all records, which has each
    once, over those appended before the UTC day ``batch_run``. It replaces what the
    streaming detector said about them; of the stream, only later days are shown.
    """
    run = fresh_folder(spark, "serving")
    # The archive and the detector follow the same stream side by side.
    stream = replay(spark, data_dir, ["metric_records"])
    archive = start_archive(stream, f"{run}/archive", f"{run}/checkpoint")
    speed = packet_outlier_stream(spark, data_dir, stream=stream).where(F.col("batch_day") >= F.lit(batch_run))
    archive.awaitTermination()
    master = read_archive(spark, f"{run}/archive").where(F.col("date") < F.lit(batch_run))
    batch = packet_alerts(packet_parser()(master)).withColumn("layer", F.lit("batch"))
    speed = speed.dropDuplicates(RECORD_KEY).withColumn("layer", F.lit("speed"))
    shown = ["layer", *RECORD_KEY, "event_time", "pkts", "interface", "score", "value"]
    return batch.select(*shown).unionByName(speed.select(*shown))


def alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that alert in the stream, in a batch run over the same records, or in both, with the verdict."""
    shown = [*RECORD_KEY, "batch_day", "event_time", "pkts", "interface", "score"]
    samples = parse_metric_samples(records(spark, data_dir), keep=["timestamp"])
    batch = packet_alerts(samples).withColumn("batch_day", utc_date(F.col("timestamp")))
    return reconcile_alerts(packet_outlier_stream(spark, data_dir).select(*shown), batch.select(*shown))


def live_alert_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packet and CPU alerts in the queryable store, which follows the alert topic as it grows day by day.

    The index is stopped halfway and goes on from its checkpoint.
    """
    run = fresh_folder(spark, "live-index")
    alerts = combined_detectors_stream(spark, data_dir)
    days = sorted(row[0] for row in alerts.select("batch_day").distinct().collect() if row[0]) or [None]
    for number, day in enumerate(days, 1):
        publish_alerts(alerts.where(F.col("batch_day").eqNullSafe(F.lit(day).cast("date"))), f"{run}/topic")
        if number in (len(days) // 2, len(days)):
            topic = spark.readStream.schema(ALERT_SCHEMA).parquet(f"{run}/topic")
            start_alert_index(topic, f"{run}/store", f"{run}/checkpoint").awaitTermination()
    return spark.read.schema(INDEXED_ALERT).parquet(f"{run}/store")


CPU_WINDOW_COLUMNS = ["topic", "partition", "offset", "created_at", "usage", "source_computer"]


def cpu_window_outlier_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-host sliding-window k-MAD detector over the replayed CPU stream, 10-minute lateness.

    Late (row, window) pairs are dropped by the watermark of earlier batches;
    each window's outliers are written once when the window closes, and the
    windows still open when the replay ends are closed by a final flush.
    """
    run = fresh_folder(spark, "window-detector")
    detector = WindowOutlierDetector(
        parse=cpu_parser(), time="created_at", value="usage", keys=["source_computer"],
        columns=CPU_WINDOW_COLUMNS, state_dir=f"{run}/checkpoint/state",
        sink=FolderAlertSink(f"{run}/alerts"),
    )
    stream = replay(spark, data_dir, ["cpu_records"])
    start_window_detector(stream, detector, f"{run}/checkpoint/offsets").awaitTermination()
    detector.flush(spark)
    return spark.read.parquet(f"{run}/alerts").select(
        "window_start", "window_end", "source_computer", "topic", "partition", "offset",
        "created_at", "usage", "median", "mad",
    )
