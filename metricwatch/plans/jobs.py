"""Batch jobs over a folder of record tables.

Each job takes a SparkSession and the folder holding the Parquet tables
(``metric_records``, ``cpu_records``, ``plugin_records``,
``interface_baselines``, ``host_baselines``) and returns a DataFrame. Jobs
that rank values (medians, MADs) write their value histogram below the
session's checkpoint root while the plan is built, one Spark job; the rest
of the plan runs when the result is read. Sink jobs write their output and
return what was written.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.times import utc_date
from metricwatch.operators.baselines import (
    attach_current_level,
    attach_host_level,
    current_levels,
    host_levels,
    merge_current_levels,
    trim_space,
)
from metricwatch.operators.incidents import coverage, incidents, sample_spans
from metricwatch.operators.medians import approx_median, as_double, exact_median, median_and_mad
from metricwatch.operators.quality import (
    alert_rate,
    alert_summary,
    lateness_by_topic,
    redelivery_by_topic,
)
from metricwatch.operators.windows import (
    level_shifts,
    volatile_sources,
    window_counts,
    window_median,
    window_outliers,
    window_stddev,
    with_window_median,
)
from metricwatch.operators.parsing import (
    parse_cpu_samples,
    parse_metric_samples,
    parse_plugin_samples,
    quarantine,
)
from metricwatch.operators.scoring import attach_stats, filter_excess, filter_k_mad, modified_z
from metricwatch.plans.detectors import (
    BYTES,
    cpu_alerts,
    detect_outliers,
    packet_alerts,
    scored_samples,
)
from metricwatch.settings import CPU_THRESHOLD, GENERIC_THRESHOLD, fresh_folder, histogram_store
from metricwatch.sinks.alerts import index_alerts, publish_alerts
from metricwatch.sources.baselines import read_host_baselines, read_interface_baselines
from metricwatch.sources.records import check_prefix, read_records, subscribe

RECORD_TABLES = ("metric_records", "cpu_records", "plugin_records")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def records(spark: SparkSession, data_dir: str, name: str = "metric_records") -> DataFrame:
    return read_records(spark, table_path(data_dir, name))


def packet_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed packet-count samples of every ``ifpkts.*`` topic."""
    check_prefix("ifpkts")
    return parse_metric_samples(records(spark, data_dir), "pkts", "ifpkts")


def byte_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed received-byte samples of every ``ifbytes.*`` topic."""
    check_prefix("ifbytes")
    return parse_metric_samples(records(spark, data_dir), "rx-bytes", "ifbytes")


def cpu_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed CPU samples of every ``hostcpu.*`` topic."""
    check_prefix("hostcpu")
    return parse_cpu_samples(records(spark, data_dir, "cpu_records"), "hostcpu")


def plugin_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per sample of the plugin envelopes on topic ``input``."""
    return parse_plugin_samples(records(spark, data_dir, "plugin_records"), "input")


def topic_subscription(spark: SparkSession, data_dir: str, prefix: str = "ifpkts") -> DataFrame:
    """Records of all three record tables whose topic matches ``prefix.*``."""
    check_prefix(prefix)
    frames = [records(spark, data_dir, name) for name in RECORD_TABLES]
    return subscribe(frames, prefix)


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packet-topic records that give no scorable packet count, with the reason."""
    return quarantine(records(spark, data_dir), "pkts", "ifpkts")


# Pooled statistics -------------------------------------------------------


def global_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """``samples, median`` of all packet counts, pooled."""
    return exact_median(packet_samples(spark, data_dir), "pkts", store=histogram_store(spark))


def global_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """``samples, median, mad`` of all packet counts, pooled; the MAD is unscaled."""
    return median_and_mad(packet_samples(spark, data_dir), "pkts", store=histogram_store(spark))


def robust_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every packet sample with its deviation from the pooled median and its score."""
    scored = scored_samples(packet_samples(spark, data_dir), "pkts")
    return scored.select(
        "topic", "partition", "offset", "pkts", "interface", "median", "deviation", "mad", "score"
    )


def packet_outlier_alerts(spark: SparkSession, data_dir: str,
                          threshold: float = GENERIC_THRESHOLD) -> DataFrame:
    """The flagship detector: pooled median and MAD of packet counts, alerts at 3.12."""
    alerts = packet_alerts(packet_samples(spark, data_dir), threshold)
    return alerts.select(
        "topic", "partition", "offset", "event_time", "pkts", "interface", "score", "value"
    )


def byte_outlier_alerts(spark: SparkSession, data_dir: str,
                        threshold: float = GENERIC_THRESHOLD) -> DataFrame:
    """The flagship detector on received bytes (field ``rx-bytes``)."""
    alerts = detect_outliers(byte_samples(spark, data_dir), BYTES, threshold)
    return alerts.select(
        "topic", "partition", "offset", "event_time", "rx_bytes", "interface", "score", "value"
    )


def cpu_outlier_alerts(spark: SparkSession, data_dir: str,
                       threshold: float = CPU_THRESHOLD) -> DataFrame:
    """The CPU detector preset: pooled median and MAD of usage, alerts at 3.2."""
    alerts = cpu_alerts(cpu_samples(spark, data_dir), threshold)
    return alerts.select(
        "topic", "partition", "offset", "created_at", "usage", "source_computer", "score", "value"
    )


def excess_over_median(spark: SparkSession, data_dir: str, margin: float = 3.12) -> DataFrame:
    """Packet samples at least ``margin`` raw units above the pooled median."""
    samples = packet_samples(spark, data_dir).where(F.col("pkts").isNotNull())
    stats = exact_median(samples, "pkts", store=histogram_store(spark), exact=True).select("median")
    above = filter_excess(attach_stats(samples, stats), "pkts", margin)
    return as_double(above, ["median"]).select("topic", "partition", "offset", "pkts", "interface", "median", "excess")


def threshold_sweep(spark: SparkSession, data_dir: str,
                    thresholds: tuple[float, ...] = (3.0, 3.12, 3.2, 3.5)) -> DataFrame:
    """Alert counts of the pooled packet detector at several thresholds.

    One pass over the scored samples: every threshold is a conditional count.
    """
    scored = scored_samples(packet_samples(spark, data_dir), "pkts")
    counts = scored.agg(
        *[F.count(F.when(F.col("score") >= F.lit(t), 1)).alias(f"a{i}") for i, t in enumerate(thresholds)],
        *[
            F.count(F.when((F.col("deviation") >= F.lit(t) * F.col("mad")) & (F.col("mad") > 0), 1)).alias(f"k{i}")
            for i, t in enumerate(thresholds)
        ],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(t).cast("double").alias("threshold"),
                F.col(f"a{i}").cast("bigint").alias("alerts"),
                F.col(f"k{i}").cast("bigint").alias("k_mad_rows"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return counts.select(F.inline(rows))


# Per-source statistics ----------------------------------------------------


def source_median_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and MAD of the packet count per interface (exact string)."""
    samples = packet_samples(spark, data_dir).where(F.col("interface").isNotNull())
    return median_and_mad(samples, "pkts", ["interface"], store=histogram_store(spark)).select(
        "interface", "samples", "median", "mad"
    )


def source_outlier_alerts(spark: SparkSession, data_dir: str,
                          threshold: float = GENERIC_THRESHOLD) -> DataFrame:
    """Detector with one baseline per interface instead of a pooled one."""
    alerts = packet_alerts(packet_samples(spark, data_dir), threshold, keys=["interface"])
    return alerts.select(
        "topic", "partition", "offset", "event_time", "pkts", "interface", "median", "mad", "score", "value"
    )


def source_k_mad_outliers(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Rows at least ``k`` unscaled MADs from their interface's median (MAD > 0)."""
    scored = scored_samples(packet_samples(spark, data_dir), "pkts", ["interface"])
    return filter_k_mad(scored, k).select(
        "topic", "partition", "offset", "pkts", "interface", "median", "mad", "deviation"
    )


def cpu_source_outlier_alerts(spark: SparkSession, data_dir: str,
                              threshold: float = CPU_THRESHOLD) -> DataFrame:
    """CPU detector with one baseline per host."""
    alerts = cpu_alerts(cpu_samples(spark, data_dir), threshold, keys=["source_computer"])
    return alerts.select(
        "topic", "partition", "offset", "created_at", "usage", "source_computer",
        "median", "mad", "score", "value",
    )


def plugin_outlier_alerts(spark: SparkSession, data_dir: str,
                          threshold: float = GENERIC_THRESHOLD) -> DataFrame:
    """Detector on plugin samples with one baseline per (host, plugin)."""
    scored = scored_samples(plugin_samples(spark, data_dir), "values", ["interface", "plugin"])
    return scored.where(F.col("score") >= F.lit(threshold)).select(
        "topic", "partition", "offset", "pos", "event_time", "interface", "plugin", "values",
        "median", "mad", "score",
    )


# Approximate statistics ---------------------------------------------------


def approx_pooled_median(spark: SparkSession, data_dir: str, rank_error: float = 0.25) -> DataFrame:
    """Pooled packet-count median with a rank error of at most ``rank_error * samples``."""
    return approx_median(packet_samples(spark, data_dir), "pkts", rank_error=rank_error).select(
        F.col("samples").cast("bigint").alias("samples"),
        F.col("approx_median").cast("bigint").alias("approx_median"),
    )


def approx_source_median(spark: SparkSession, data_dir: str, rank_error: float = 0.01) -> DataFrame:
    """Per-interface packet-count median with a rank error of at most 1% of its samples."""
    samples = packet_samples(spark, data_dir).where(F.col("interface").isNotNull())
    return approx_median(samples, "pkts", ["interface"], rank_error).select(
        "interface",
        F.col("samples").cast("bigint").alias("samples"),
        F.col("approx_median").cast("bigint").alias("approx_median"),
    )


def approx_outlier_alerts(spark: SparkSession, data_dir: str, rank_error: float = 0.005,
                          threshold: float = GENERIC_THRESHOLD) -> DataFrame:
    """Pooled detector on sketch-based median and MAD, for inputs too large for exact ranks.

    Two bounded-memory passes: the approximate median, then the approximate
    median of the deviations from it.
    """
    samples = packet_samples(spark, data_dir).where(F.col("pkts").isNotNull())
    median = approx_median(samples, "pkts", rank_error=rank_error).select(
        F.col("approx_median").cast("double").alias("median_used")
    )
    with_median = attach_stats(samples, median)
    deviations = with_median.withColumn("_dev", F.abs(F.col("pkts") - F.col("median_used")))
    mad = approx_median(deviations, "_dev", rank_error=rank_error).select(
        F.col("approx_median").cast("double").alias("mad_used")
    )
    scored = attach_stats(with_median, mad).withColumn(
        "score", modified_z(F.col("pkts"), F.col("median_used"), F.col("mad_used"))
    )
    return scored.where(F.col("score") >= F.lit(threshold)).select(
        "topic", "partition", "offset", "pkts", "interface", "median_used", "mad_used", "score"
    )


# Windows ------------------------------------------------------------------

CPU_WINDOW = ("2 minutes", "1 minute")


def tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU samples per five-minute tumbling window of creation time."""
    return window_counts(cpu_samples(spark, data_dir), "created_at", "5 minutes")


def sample_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packet samples per five-minute tumbling window of event time."""
    return window_counts(packet_samples(spark, data_dir), "event_time", "5 minutes")


def cpu_window_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of CPU usage per host and sliding two-minute window."""
    samples = cpu_samples(spark, data_dir).where(F.col("source_computer").isNotNull())
    return window_stddev(samples, "created_at", "usage", ["source_computer"], *CPU_WINDOW).select(
        "source_computer", "window_start", "window_end",
        F.col("samples").cast("bigint").alias("samples"), "stddev",
    )


def cpu_volatile_sources(spark: SparkSession, data_dir: str, threshold: float = 3.1) -> DataFrame:
    """Hosts whose window standard deviations vary by more than ``threshold``."""
    spread = volatile_sources(cpu_window_stddev(spark, data_dir), ["source_computer"], threshold)
    return spread.select(
        "source_computer", F.col("windows").cast("bigint").alias("windows"), "volatility"
    )


def cpu_sliding_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median CPU usage per host and sliding two-minute window."""
    samples = cpu_samples(spark, data_dir).where(F.col("source_computer").isNotNull())
    return window_median(samples, "created_at", "usage", ["source_computer"], *CPU_WINDOW,
                         store=histogram_store(spark)).select(
        "source_computer", "window_start", "window_end", "samples", "median"
    )


def window_median_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CPU sample with the median usage of each of its windows (all hosts) and its deviation."""
    rows = with_window_median(cpu_samples(spark, data_dir), "created_at", "usage", *CPU_WINDOW,
                              store=histogram_store(spark))
    return rows.select(
        "window_start", "window_end", "topic", "partition", "offset", "created_at", "usage",
        "source_computer", "window_median", "deviation",
    )


def cpu_window_outliers(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Per-host sliding-window detector: rows at least ``k`` MADs from the window median."""
    rows = window_outliers(cpu_samples(spark, data_dir), "created_at", "usage",
                           ["source_computer"], *CPU_WINDOW, k=k, store=histogram_store(spark))
    return rows.select(
        "window_start", "window_end", "source_computer", "topic", "partition", "offset",
        "created_at", "usage", "median", "mad",
    )


def packet_window_outliers(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """The sliding-window k-MAD detector on packet counts per interface."""
    rows = window_outliers(packet_samples(spark, data_dir), "event_time", "pkts",
                           ["interface"], *CPU_WINDOW, k=k, store=histogram_store(spark))
    return rows.select(
        "window_start", "window_end", "interface", "topic", "partition", "offset",
        "event_time", "pkts", "median", "mad",
    )


def plugin_window_outliers(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """The sliding-window k-MAD detector on plugin samples per host and plugin."""
    rows = window_outliers(plugin_samples(spark, data_dir), "event_time", "values",
                           ["interface", "plugin"], *CPU_WINDOW, k=k, store=histogram_store(spark))
    return rows.select(
        "window_start", "window_end", "interface", "plugin", "topic", "partition", "offset",
        "pos", "event_time", "values", "median", "mad",
    )


# Baselines -----------------------------------------------------------------


def host_baseline_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide host baseline table as one level per host and plugin."""
    return host_levels(read_host_baselines(spark, table_path(data_dir, "host_baselines")))


def current_interface_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current expected level per interface, merged from the edit history."""
    return current_levels(read_interface_baselines(spark, table_path(data_dir, "interface_baselines")))


def upsert_current_baselines(spark: SparkSession, edits: DataFrame, table: str) -> DataFrame:
    """Upsert the current levels of new ``edits`` into the current-baseline table at ``table``.

    The table is append-only: each upsert adds a complete snapshot under a
    new ``version=<microseconds>`` folder, and readers take the highest
    version (see :func:`read_current_baselines`). Nothing is rewritten or
    deleted, so a failed upsert leaves the previous snapshot in force.
    """
    updates = current_levels(edits)
    previous = read_current_baselines(spark, table)
    merged = updates if previous is None else merge_current_levels(previous, updates)
    version = int(time.time() * 1_000_000)
    merged.write.parquet(f"{table.rstrip('/')}/version={version}")
    return read_current_baselines(spark, table)


def current_interface_baselines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edit history upserted into a fresh current-baseline table, read back."""
    edits = read_interface_baselines(spark, table_path(data_dir, "interface_baselines"))
    return upsert_current_baselines(spark, edits, fresh_folder(spark, "current-baselines"))


def read_current_baselines(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest snapshot of a current-baseline table, or None when there is no table yet."""
    try:
        snapshots = spark.read.parquet(table)
    except AnalysisException as error:
        # Any other failure must not pass for an empty table, or an upsert would drop all levels.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    latest = snapshots.agg(F.max("version")).first()[0]
    if latest is None:
        return None
    return snapshots.where(F.col("version") == F.lit(latest)).drop("version")


def interface_baseline_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each packet sample with its interface's current level and its excess over it."""
    enriched = attach_current_level(
        packet_samples(spark, data_dir), current_interface_baselines(spark, data_dir),
        "interface", "pkts",
    )
    return enriched.select(
        "topic", "partition", "offset", "event_time", "interface", "pkts", "base", "excess"
    )


def envelope_baseline_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plugin samples with the configured level of their exact host and plugin."""
    enriched = attach_host_level(plugin_samples(spark, data_dir), host_baseline_levels(spark, data_dir))
    return enriched.select(
        "topic", "partition", "offset", "pos", "event_time", "interface", "plugin", "values",
        F.col("base").cast("int").alias("base"), "excess",
    )


def configured_vs_observed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed median packet count per (trimmed) interface next to its configured level."""
    samples = packet_samples(spark, data_dir).where(F.col("interface").isNotNull())
    trimmed = samples.withColumn("interface", trim_space(F.col("interface")))
    observed = exact_median(trimmed, "pkts", ["interface"], store=histogram_store(spark))
    current = current_interface_baselines(spark, data_dir).select(
        F.col("name").alias("interface"), F.col("base").alias("configured_base")
    )
    joined = observed.join(current, "interface", "left")
    return joined.select(
        "interface",
        "samples",
        F.col("median").alias("observed_median"),
        "configured_base",
        (F.col("median") - F.col("configured_base")).alias("difference"),
    )


# Delivery quality and alert reports -----------------------------------------


def late_sample_counts(spark: SparkSession, data_dir: str, lateness_seconds: float = 300.0) -> DataFrame:
    """Per topic: samples, those later than the 5-minute watermark delay, and the worst delay."""
    samples = parse_metric_samples(records(spark, data_dir), "pkts", "ifpkts", keep=["timestamp"])
    return lateness_by_topic(samples, lateness_seconds).select(
        "topic", F.col("samples").cast("bigint").alias("samples"),
        F.col("late").cast("bigint").alias("late"), "max_delay_seconds",
    )


def redelivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: rows, records, distinct payloads and payloads delivered at several offsets."""
    frames = [records(spark, data_dir, name) for name in RECORD_TABLES]
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame)
    return redelivery_by_topic(merged)


def _packet_alert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return packet_alerts(packet_samples(spark, data_dir))


def alert_counts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship alerts per interface and five-minute window of event time."""
    rate = alert_rate(_packet_alert_rows(spark, data_dir), "interface", "event_time")
    return rate.select("interface", "window_start", "window_end",
                       F.col("alerts").cast("bigint").alias("alerts"), "max_score")


def source_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per interface: alert count, strongest score, first and last event, spikes."""
    summary = alert_summary(_packet_alert_rows(spark, data_dir), "interface", "event_time", "pkts")
    return summary.select(
        "interface", F.col("alerts").cast("bigint").alias("alerts"), "max_score",
        "first_event", "last_event", F.col("spikes").cast("bigint").alias("spikes"),
    )


def source_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the packet, CPU and plugin detectors, each source against its own baseline, as incidents."""
    packets = source_outlier_alerts(spark, data_dir).select(
        F.col("interface").alias("source"), F.lit("pkts").alias("metric"), F.col("event_time").alias("time"),
        F.col("pkts").alias("value"), "score",
    )
    usage = cpu_source_outlier_alerts(spark, data_dir).select(
        F.col("source_computer").alias("source"), F.lit("usage").alias("metric"), F.col("created_at").alias("time"),
        F.col("usage").cast("long").alias("value"), "score",
    )
    plugins = plugin_outlier_alerts(spark, data_dir).select(
        F.col("interface").alias("source"), F.col("plugin").alias("metric"), F.col("event_time").alias("time"),
        F.col("values").alias("value"), "score",
    )
    return incidents(packets.unionByName(usage).unionByName(plugins))


def interface_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured interfaces next to those that send samples: silent, retired and unconfigured ones show."""
    folder = fresh_folder(spark, "sample-spans")
    sample_spans(packet_samples(spark, data_dir)).write.parquet(folder)
    baselines = read_interface_baselines(spark, table_path(data_dir, "interface_baselines"))
    return coverage(spark.read.parquet(folder), baselines)


# Sinks -----------------------------------------------------------------------


def alert_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship alerts written as unkeyed records of topic ``alert`` to an alert folder."""
    folder = fresh_folder(spark, "alert-topic")
    publish_alerts(packet_outlier_alerts(spark, data_dir), folder)
    return spark.read.parquet(folder).select("topic", "key", "value")


def alert_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship alert messages copied into a store partitioned by alert date."""
    store = fresh_folder(spark, "alert-store")
    index_alerts(packet_outlier_alerts(spark, data_dir), store)
    return spark.read.schema("alert_date DATE, timestamp TIMESTAMP, pkts BIGINT, interface STRING").parquet(store)


def interface_level_shifts(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Per interface and UTC day of event time: daily median packet count against the
    interface's overall median and MAD, flagging days whose level moved by ``k`` MADs."""
    shifts = level_shifts(packet_samples(spark, data_dir), "event_time", "pkts", ["interface"], "1 day", k,
                          (histogram_store(spark), histogram_store(spark)))
    return shifts.select(
        "interface",
        utc_date(F.col("window_start")).alias("day"),
        F.col("samples").cast("bigint").alias("samples"),
        "period_median", "overall_median", "overall_mad", "shift", "shifted",
    )
