"""Sinks and copies: exact round trips against the jobs they copy."""

import collections

import pyarrow.parquet as pq
import pytest

from metricwatch.plans import jobs
from metricwatch.settings import fresh_folder
from metricwatch.sinks.alerts import alert_records, index_alerts
from metricwatch.streaming import jobs as streams


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_alert_store_round_trip_and_rerun(spark, folder):
    alerts = jobs.packet_outlier_alerts(spark, folder)
    expected = collections.Counter(
        (r["event_time"], r["pkts"], r["interface"]) for r in alerts.collect()
    )
    store = fresh_folder(spark, "test-store")
    index_alerts(alerts, store)
    first = spark.read.parquet(store).collect()
    got = collections.Counter((r["timestamp"], r["pkts"], r["interface"]) for r in first)
    assert got == expected
    assert all(r["alert_date"] == r["timestamp"].date() for r in first if r["timestamp"])
    index_alerts(alerts, store)
    again = collections.Counter(tuple(r) for r in spark.read.parquet(store).collect())
    assert again == collections.Counter(tuple(r) for r in first)


def test_alert_records_carry_the_message(spark, folder):
    alerts = jobs.packet_outlier_alerts(spark, folder)
    messages = collections.Counter(r["value"] for r in alerts.collect())
    records = alert_records(alerts).collect()
    assert {r["topic"] for r in records} == {"alert"} and all(r["key"] is None for r in records)
    assert collections.Counter(bytes(r["value"]).decode("utf-8") for r in records) == messages


def test_archive_keeps_one_row_per_record(spark, folder):
    keys = set()
    for table in ["metric_records", "cpu_records", "plugin_records"]:
        for r in pq.read_table(f"{folder}/{table}.parquet", columns=["topic", "partition", "offset"]).to_pylist():
            keys.add((r["topic"], r["partition"], r["offset"]))
    archived = streams.raw_topic_archive(spark, folder).collect()
    got = [(r["topic"], r["partition"], r["offset"]) for r in archived]
    assert len(got) == len(set(got)) and set(got) == keys
    assert all(r["date"] == r["timestamp"].date() for r in archived)


def test_capture_holds_every_sample_once(spark, folder):
    expected = collections.Counter(tuple(r) for r in jobs.packet_samples(spark, folder).collect())
    got = collections.Counter(tuple(r) for r in streams.stream_row_capture(spark, folder).collect())
    assert got == expected


def test_capture_survives_a_restart(spark, folder):
    from metricwatch.streaming.replay import daily_stream, record_days, stage_days

    run = fresh_folder(spark, "test-capture-restart")
    table_name = "captured_restart_" + run.rsplit("-", 1)[-1]
    records = jobs.records(spark, folder)
    days = record_days(records)
    stage = f"{run}/replay"
    for part in (days[: len(days) // 2], days[len(days) // 2:]):
        stage_days(records, stage, part)
        query = streams.capture_samples(daily_stream(spark, stage), streams.packet_parser(), table_name,
                                        f"{run}/samples", f"{run}/checkpoint")
        query.awaitTermination()
    expected = collections.Counter(tuple(r) for r in jobs.packet_samples(spark, folder).collect())
    got = collections.Counter(tuple(r) for r in spark.table(table_name).collect())
    assert got == expected


def test_write_once_keeps_a_committed_output(spark):
    from metricwatch.sinks.files import committed, write_once

    path = fresh_folder(spark, "test-write-once")
    assert not committed(spark, path)
    assert write_once(spark.range(3), path)
    assert committed(spark, path)
    assert not write_once(spark.range(10), path)
    assert spark.read.parquet(path).count() == 3


def test_excess_beyond_64_bits_is_null(spark):
    from metricwatch.operators.baselines import attach_current_level

    samples = spark.createDataFrame([("a", -(2**63)), ("a", 7)], "interface string, pkts long")
    levels = spark.createDataFrame([("a", 5)], "name string, base int")
    found = attach_current_level(samples, levels, "interface", "pkts").collect()
    assert sorted((r["pkts"], r["excess"]) for r in found) == [(-(2**63), None), (7, 2)]


def test_only_a_missing_baseline_table_counts_as_empty(spark):
    run = fresh_folder(spark, "test-baselines")
    assert jobs.read_current_baselines(spark, f"{run}/none") is None
    spark.createDataFrame([("x",)], "a string").write.text(f"{run}/broken")
    with pytest.raises(Exception):
        jobs.read_current_baselines(spark, f"{run}/broken").collect()
