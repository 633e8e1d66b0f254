"""Incidents, coverage, the alert index and exact scores on small tables made up here."""

import datetime as dt
import json

from conftest import records_frame

from metricwatch.operators.incidents import coverage, incidents, sample_spans
from metricwatch.operators.parsing import parse_metric_samples, quarantine
from metricwatch.operators.windows import window_outliers
from metricwatch.plans.detectors import packet_alerts
from metricwatch.plans.trial import compare_detectors
from metricwatch.settings import fresh_folder
from metricwatch.sinks.alerts import INDEXED_ALERT, publish_alerts, start_alert_index
from metricwatch.sources.records import ALERT_SCHEMA

START = dt.datetime(2025, 6, 2, 10)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def plain_incidents(alerts):
    best = {}
    for source, metric, time, value, score in alerts:
        if time is not None:
            key = source.strip().lower(), metric.strip().lower(), time, value
            best[key] = max(score, best.get(key, 0))
    found = []
    for (source, metric, time, _), score in sorted(best.items(), key=lambda item: (item[0][0], item[0][2])):
        if found and found[-1][0] == source and time - found[-1][2] < dt.timedelta(minutes=5):
            last = found[-1]
            found[-1] = (source, last[1], time, last[3] + 1, last[4] | {metric}, max(last[5], score))
        else:
            found.append((source, time, time, 1, {metric}, score))
    return [(*row[:4], sorted(row[4]), row[5]) for row in found]


def test_incidents_match_a_plain_walk(spark):
    # A gap of exactly five minutes parts incidents; one source alerts far more than others.
    alerts = [(" Edge1\t", "pkts", at(s), 7, 4.0) for s in (0, 299, 599, 898, 1199, 86_400)]
    alerts += [("edge1", "CPU ", at(0), 7, 5.0), ("edge1", "pkts", at(299), 7, 9.0), ("edge1", "pkts", None, 7, 99.0)]
    alerts += [("busy", "ram", at(i * 7 + (i // 100) * 400), i % 3, float(i)) for i in range(1500)]
    frame = spark.createDataFrame(alerts, "source string, metric string, time timestamp, value long, score double")
    assert sorted(map(tuple, incidents(frame).collect())) == sorted(plain_incidents(alerts))
    assert incidents(frame.where("score < 0")).count() == 0


def test_coverage_shows_silent_retired_and_unconfigured_interfaces(spark):
    samples = [("eth0", at(0)), (" ETH0", at(60)), ("eth1", at(10)), ("eth2", None), (" ", at(900)), (None, at(900))]
    spans = sample_spans(spark.createDataFrame(samples, "interface string, event_time timestamp"))
    baselines = spark.createDataFrame([("Eth0 ",), ("eth0",), ("gone",), (None,), ("",)], "name string")
    assert sorted(map(tuple, coverage(spans, baselines).collect())) == [
        ("eth0", True, 2, at(0), at(60), 0.0),
        ("eth1", False, 1, at(10), at(10), 50.0),
        ("eth2", False, 1, None, None, None),
        ("gone", True, 0, None, None, None),
    ]


def test_alert_index_takes_each_message_once(spark):
    run = fresh_folder(spark, "test-index")
    packet = {"timestamp": "2025-06-02T10:00:00.000Z", "pkts": 7, "interface": " eth0 "}
    usage = {"created_at": "2025-06-03T00:00:00.000Z", "usage": 99}

    def arrive_and_index(*messages):
        publish_alerts(spark.createDataFrame([(json.dumps(m),) for m in messages], "value string"), f"{run}/topic")
        for _ in range(2):
            topic = spark.readStream.schema(ALERT_SCHEMA).parquet(f"{run}/topic")
            start_alert_index(topic, f"{run}/store", f"{run}/checkpoint").awaitTermination()
        return sorted(map(tuple, spark.read.schema(INDEXED_ALERT).parquet(f"{run}/store").collect()), key=str)

    first = (dt.date(2025, 6, 2), at(0), 7, " eth0 ", None, None, None)
    assert arrive_and_index(packet, packet) == [first, first]
    second = (dt.date(2025, 6, 3), None, None, None, dt.datetime(2025, 6, 3), 99, None)
    nothing = (None,) * 7
    assert arrive_and_index(packet, usage, {}) == sorted([first, first, first, second, nothing], key=str)


def test_scores_keep_every_digit_of_large_values(spark):
    values = [(1 << 60) + x for x in (0, 1, 2, 3, 4, 5, 6, 60)]
    samples = spark.createDataFrame([(at(0), v, "eth0") for v in values], "event_time timestamp, pkts long, interface string")
    [alert] = packet_alerts(samples).collect()
    assert alert["pkts"] == values[-1] and abs(alert["score"] - 56.5 / (2 * 1.4826)) < 1e-9
    assert [r["pkts"] for r in window_outliers(samples, "event_time", "pkts", ["interface"], "2 minutes").collect()] == values[-1:]


def test_trial_counts_known_spikes(spark):
    rows = [(at(i), 10 + i % 3, "eth0", False) for i in range(60)] + [(at(60), 500, "eth0", True), (at(61), 400, "eth0", False)]
    rows += [(at(60), 500, "eth0", True), (at(9000), 11, "eth0", True)]
    samples = spark.createDataFrame(rows, "event_time timestamp, pkts long, interface string, planted boolean")
    found = {row["detector"]: tuple(row)[1:] for row in compare_detectors(samples).collect()}
    assert found == {name: (64, 3, 2, 1, 2 / 3) for name in ("pooled", "interface", "window")}
    assert {tuple(row)[1:] for row in compare_detectors(samples.where("pkts < 0")).collect()} == {(0, 0, 0, 0, None)}


def test_payloads_with_text_behind_them_are_not_json(spark):
    payloads = {
        '{"pkts":5},null]junk': None, '{"pkts":5}]': None, '{"pkts":6,"list":[1,[2]]}': 6, '{"pkts":7,"text":"]"}': 7,
        '{"a":1,"a":2}': None, '[{"pkts":8}]': None, "null": None,
    }
    records = records_frame(spark, [("ifpkts.eth0", i, 0, text) for i, text in enumerate(payloads)])
    samples = {r["offset"]: r["pkts"] for r in parse_metric_samples(records).select("offset", "pkts").collect()}
    assert [samples[i] for i in range(len(payloads))] == list(payloads.values())
    reasons = {r["payload"]: r["reason"] for r in quarantine(records).select("payload", "reason").collect()}
    assert reasons == {
        '{"pkts":5},null]junk': "not_json", '{"pkts":5}]': "not_json", '{"a":1,"a":2}': "no_metric",
        '[{"pkts":8}]': "not_object", "null": "not_object",
    }
