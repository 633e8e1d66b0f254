"""Batch jobs against the DuckDB statements that state their results."""

import collections
import datetime as dt
import decimal

import duckdb
import pytest

from metricwatch.plans import jobs
from metricwatch.plans.oracles import ORACLES

JOBS = {
    "parse_packet_samples": jobs.packet_samples,
    "parse_cpu_samples": jobs.cpu_samples,
    "global_median": jobs.global_median,
    "global_mad": jobs.global_mad,
    "robust_scores": jobs.robust_scores,
    "packet_outlier_alerts": jobs.packet_outlier_alerts,
    "byte_outlier_alerts": jobs.byte_outlier_alerts,
    "cpu_outlier_alerts": jobs.cpu_outlier_alerts,
    "threshold_sweep": jobs.threshold_sweep,
    "excess_over_median": jobs.excess_over_median,
    "source_median_mad": jobs.source_median_mad,
    "source_outlier_alerts": jobs.source_outlier_alerts,
    "sample_time_windows": jobs.sample_time_windows,
    "tumbling_count": jobs.tumbling_count,
    "sliding_median": jobs.cpu_sliding_median,
    "host_baseline_levels": jobs.host_baseline_levels,
    "current_interface_baselines": jobs.current_interface_baselines,
    "redelivery_counts": jobs.redelivery_counts,
    "topic_subscription": jobs.topic_subscription,
    "parse_plugin_samples": jobs.plugin_samples,
    "plugin_outlier_alerts": jobs.plugin_outlier_alerts,
    "envelope_baseline_check": jobs.envelope_baseline_check,
    "interface_baseline_lookup": jobs.interface_baseline_lookup,
    "configured_vs_observed_baseline": jobs.configured_vs_observed_baseline,
    "cpu_source_outlier_alerts": jobs.cpu_source_outlier_alerts,
    "source_k_mad_outliers": jobs.source_k_mad_outliers,
    "cpu_window_outliers": jobs.cpu_window_outliers,
    "packet_window_outliers": jobs.packet_window_outliers,
    "window_stddev": jobs.cpu_window_stddev,
    "volatile_sources": jobs.cpu_volatile_sources,
    "window_median_deviation": jobs.window_median_deviation,
    "late_sample_counts": jobs.late_sample_counts,
    "alert_counts_per_window": jobs.alert_counts_per_window,
    "source_alert_summary": jobs.source_alert_summary,
    "payload_quarantine": jobs.payload_quarantine,
    "interface_level_shifts": jobs.interface_level_shifts,
}

TABLES = ["metric_records", "cpu_records", "plugin_records", "interface_baselines", "host_baselines"]


def normal(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def bag(rows):
    return collections.Counter(tuple(normal(v) for v in row) for row in rows)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_root}/sf0.001/{table}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_statement(spark, duck, data_root, name):
    expected = bag(duck.execute(ORACLES[name]).fetchall())
    got = bag(JOBS[name](spark, f"{data_root}/sf0.001").collect())
    assert got == expected
