"""Rollups, renewed baselines, alert context and the sketched detector on small tables made up here."""

import datetime as dt
import json
import random

from conftest import records_frame

from metricwatch.operators.baselines import renewed_levels
from metricwatch.operators.latest import attach_latest
from metricwatch.operators.quality import reconcile_alerts
from metricwatch.operators.rollups import read_rollups, update_rollups
from metricwatch.plans.detectors import PACKETS
from metricwatch.settings import fresh_folder
from metricwatch.sinks.alerts import FolderAlertSink
from metricwatch.sources.baselines import read_baseline_csv, write_baseline_csv
from metricwatch.operators.parsing import parse_metric_samples
from metricwatch.streaming.sketched import SketchedDetector

START = dt.datetime(2025, 6, 2, 10)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_rollups_keep_old_hours_and_take_late_samples(spark):
    table = fresh_folder(spark, "test-rollups")

    def after(*samples):
        update_rollups(spark.createDataFrame(samples, "metric string, source string, time timestamp, value long"), table)
        return sorted(map(tuple, read_rollups(spark, table).collect()))

    assert after() == []
    big = (1 << 63) - 1
    first = [("pkts", "a", at(0), big), ("pkts", "a", at(1), big), ("pkts", "a", at(1), big), ("pkts", "a", at(3599), big - 9)]
    first_hour = ("pkts", "a", at(0), 3, big - 9, big, float(big), float(big))
    assert after(*first, (None, "a", at(0), 1), ("pkts", "a", None, 1)) == [first_hour]
    # The first hour's records are gone; another hour and a redelivered sample arrive.
    second_hour = ("pkts", "a", at(3600), 2, -4, 5, 0.5, 0.5)
    assert after(("pkts", "a", at(3600), 5), ("pkts", "a", at(3601), -4), first[0]) == [first_hour, second_hour]
    versions = spark.read.parquet(f"{table}/hours").select("version").distinct().count()
    assert after(*first) == [first_hour, second_hour]
    assert spark.read.parquet(f"{table}/hours").select("version").distinct().count() == versions
    late = ("pkts", "a", at(3602), 8)
    assert after(late)[1] == ("pkts", "a", at(3600), 3, -4, 8, 3.0, 5.0)


def test_latest_readings_match_a_plain_search(spark):
    chance = random.Random(5)
    readings = [
        (chance.choice([" Host1", "host1", "host2", None]), chance.choice(["cpu", " CPU", "ram", "other", None]),
         at(chance.choice([600, 3600, 9000]) * chance.randrange(12)), chance.choice([None, 1, 2, 3]))
        for _ in range(300)
    ] + [("host1", "cpu", None, 99)]
    alerts = [(i // 2, chance.choice(["host1", "HOST2 ", "host3"]), at(600 * chance.randrange(-2, 200))) for i in range(60)]
    alerts += [alerts[0], (99, "host1", None)]
    found = attach_latest(
        spark.createDataFrame(alerts, "offset long, host string, time timestamp"),
        spark.createDataFrame(readings, "interface string, plugin string, event_time timestamp, values long"),
        "host", "time", ["cpu", "ram"], fresh_folder(spark, "test-latest"),
    )

    def latest(host, time, kind):
        own = [
            (t, v) for h, p, t, v in readings
            if None not in (h, p, t, v) and h.strip().lower() == host.strip().lower() and p.strip().lower() == kind and t <= time
        ]
        return max(own)[::-1] if own else (None, None)

    expected = [(*a, *latest(a[1], a[2], "cpu"), *latest(a[1], a[2], "ram")) for a in alerts if a[2]]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_baseline_file_keeps_every_name(spark):
    names = ["a,b", 'a"b', "a\\", '\\"', '"', '""', "line\nbreak", "cr\r\nlf", "#x", "null", "ünï", " x ", "name", "\\n"]
    levels = [(name, None if i % 3 == 0 else i) for i, name in enumerate(names)]
    folder = fresh_folder(spark, "test-csv")
    write_baseline_csv(spark.createDataFrame(levels, "name string, base int"), folder)
    assert sorted(map(tuple, read_baseline_csv(spark, folder).collect())) == sorted(levels)


def test_levels_are_renewed_from_a_full_day(spark):
    samples = [(at(i), 10 + i % 2, " eth0 ") for i in range(10)] + [(at(i), 7, "eth1") for i in range(9)]
    samples += [(at(i), 1 << 40, "eth2") for i in range(10)] + [(at(i), 1 << 40, "eth3") for i in range(10)]
    samples += [(at(86_400), 1, "eth1"), (at(0), None, "eth1"), (at(0), 5, " "), (None, 5, "eth1")]
    samples += [(at(i), -3 - i % 2, "eth4") for i in range(10)]
    current = spark.createDataFrame([("eth0", 3), ("eth1", 4), ("eth2", None), ("gone", 5)], "name string, base int")
    frame = spark.createDataFrame(samples, "event_time timestamp, pkts long, interface string")
    # 10.5 rounds to 11 and -3.5 to -3; medians beyond 32 bits change nothing.
    assert sorted(map(tuple, renewed_levels(frame, current, START.date()).collect())) == [
        ("eth0", 11), ("eth1", 4), ("eth2", None), ("eth4", -3), ("gone", 5)
    ]


def test_alerts_are_reconciled_by_record(spark):
    schema = "topic string, partition int, offset long, batch_day date, event_time timestamp, pkts long, interface string, score double"

    def side(*alerts):
        return spark.createDataFrame([("t", 0, o, START.date(), None, 5, None, s) for o, s in alerts], schema)

    found = reconcile_alerts(side((1, 4.0), (1, 4.0), (2, 5.0)), side((2, 6.0), (3, 7.0)))
    assert sorted((r["offset"], r["pkts"], r["verdict"], r["stream_score"], r["batch_score"]) for r in found.collect()) == [
        (1, 5, "withdrawn", 4.0, None), (2, 5, "confirmed", 5.0, 6.0), (3, 5, "missed", None, 7.0)
    ]


def test_sketched_baseline_is_close_and_its_state_small(spark):
    run = fresh_folder(spark, "test-sketched")
    columns = ["offset", "pkts", "median_used", "mad_used", "score", "value"]
    detector = SketchedDetector(
        parse=parse_metric_samples, shape=PACKETS, threshold=3.12, state_dir=f"{run}/state",
        sink=FolderAlertSink(f"{run}/alerts", topic_path=f"{run}/topic"), alert_columns=columns,
    )
    chance = random.Random(3)
    batches = [[], [5, 5, 7], [int(chance.gauss(1e6, 1e5)) for _ in range(40_000)], [], [int(chance.gauss(3e6, 2e5)) for _ in range(20_000)]]
    seen = []
    for number, batch in enumerate(batches):
        rows = [("ifpkts.eth0", i, 0, json.dumps({"pkts": pkts, "interface": "eth0"})) for i, pkts in enumerate(batch)]
        for _ in range(2):  # A retried batch counts once.
            detector.process(records_frame(spark, rows), number)
        seen += batch
        alerts = spark.read.parquet(f"{run}/alerts/batch_id={number}").collect()
        topic = spark.read.parquet(f"{run}/topic/batch_id={number}").collect()
        assert sorted(bytes(r["value"]).decode() for r in topic) == sorted(r["value"] for r in alerts)
        if len(batch) > 3:
            [(median, mad)] = {(r["median_used"], r["mad_used"]) for r in alerts}
            for middle, values in ((median, seen), (mad, [abs(x - median) for x in seen])):
                assert min(sum(x <= middle for x in values), sum(x >= middle for x in values)) >= 0.495 * len(seen)
            assert len(alerts) == sum(abs(x - median) / (1.4826 * mad) >= 3.12 for x in batch)
            state = spark.read.parquet(f"{run}/state/sketch/batch_id={number}").first()
            assert state["samples"] == len(seen) and len(state["sketch"]) < 400_000
