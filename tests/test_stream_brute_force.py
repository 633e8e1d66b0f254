"""Streaming detectors on the sample tables against a plain-Python replay of the daily batches."""

import collections
import datetime as dt
import os
import re
import statistics

import pyarrow.parquet as pq
import pytest

from metricwatch.streaming import jobs as streams
from test_tables_brute_force import decode, lenient


def daily_batches(folder):
    batches = {}
    for r in pq.read_table(f"{folder}/metric_records.parquet").to_pylist():
        if not re.fullmatch(r"ifpkts.*", r["topic"]):
            continue
        doc = decode(r["value"])
        token = doc.get("pkts") if isinstance(doc, dict) else None
        pkts = lenient(token) if isinstance(token, (tuple, str)) else None
        day = r["timestamp"].astimezone(dt.timezone.utc).date()
        batches.setdefault(day, [])
        if pkts is not None:
            batches[day].append((r["topic"], r["partition"], r["offset"], pkts))
    return [batches[d] for d in sorted(batches)]


def replay(batches, mode):
    values, deviations, alerts, stats = [], [], [], []
    for rows in batches:
        values.extend(r[3] for r in rows)
        if not values:
            stats.append((0, None, None))
            continue
        m = statistics.median(values)
        if mode == "accumulated":
            deviations.extend(abs(r[3] - m) for r in rows)
            d = statistics.median(deviations)
        else:
            d = statistics.median([abs(v - m) for v in values])
        stats.append((len(values), float(m), float(d)))
        for r in rows:
            if d > 0 and abs(r[3] - m) / (1.4826 * d) >= 3.12:
                alerts.append((r[0], r[1], r[2], round(abs(r[3] - m) / (1.4826 * d), 9)))
    return sorted(alerts), stats


SCALE = os.environ.get("CHECK_SCALE", "sf0.001")


@pytest.fixture(scope="module")
def batches(data_root):
    return daily_batches(f"{data_root}/{SCALE}")


@pytest.mark.parametrize("mode", ["accumulated", "exact"])
def test_stream_alerts_match_replay(spark, data_root, batches, mode):
    expected, _ = replay(batches, mode)
    got = streams.packet_outlier_stream(spark, f"{data_root}/{SCALE}", mad_mode=mode).collect()
    assert sorted((r["topic"], r["partition"], r["offset"], round(r["score"], 9)) for r in got) == expected


def test_running_mad_snapshots_match_replay(spark, data_root, batches):
    _, expected = replay(batches, "accumulated")
    got = streams.running_mad_stream(spark, f"{data_root}/{SCALE}").orderBy("batch_day").collect()
    assert [(r["samples"], r["median"], r["mad"]) for r in got] == expected


def test_baseline_refresh_matches_replay(spark, data_root):
    from metricwatch.plans import jobs

    folder = f"{data_root}/{SCALE}"
    edits = pq.read_table(f"{folder}/interface_baselines.parquet").to_pylist()
    days = {}
    for r in pq.read_table(f"{folder}/metric_records.parquet", columns=["topic", "partition", "offset", "timestamp"]).to_pylist():
        days[(r["topic"], r["partition"], r["offset"])] = r["timestamp"].astimezone(dt.timezone.utc).date()

    def current(day):
        cutoff = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        best = {}
        for e in edits:
            name = e["name"].strip() if e["name"] is not None else None
            if not name or e["edited_at"] >= cutoff:
                continue
            rank = (e["edited_at"], -1 if e["base"] is None else e["base"])
            if name not in best or rank > best[name][0]:
                best[name] = (rank, e["base"])
        return {k: v[1] for k, v in best.items()}

    levels = {}
    expected = collections.Counter()
    for s in jobs.packet_samples(spark, folder).collect():
        day = days[(s["topic"], s["partition"], s["offset"])]
        if day not in levels:
            levels[day] = current(day)
        name = s["interface"].strip() if s["interface"] is not None else None
        base = levels[day].get(name) if name is not None else None
        excess = s["pkts"] - base if s["pkts"] is not None and base is not None else None
        expected[(day, s["topic"], s["partition"], s["offset"], base, excess)] += 1
    got = collections.Counter(
        (r["batch_day"], r["topic"], r["partition"], r["offset"], r["base"], r["excess"])
        for r in streams.baseline_refresh_stream(spark, folder).collect()
    )
    assert got == expected


def keyed_batches(folder):
    batches = {}
    for r in pq.read_table(f"{folder}/metric_records.parquet").to_pylist():
        if not re.fullmatch(r"ifpkts.*", r["topic"]):
            continue
        doc = decode(r["value"])
        token = doc.get("pkts") if isinstance(doc, dict) else None
        pkts = lenient(token) if isinstance(token, (tuple, str)) else None
        source = doc.get("interface") if isinstance(doc, dict) and isinstance(doc.get("interface"), str) else None
        day = r["timestamp"].astimezone(dt.timezone.utc).date()
        batches.setdefault(day, [])
        if pkts is not None and source is not None:
            batches[day].append((r["topic"], r["partition"], r["offset"], pkts, source))
    return [(d, batches[d]) for d in sorted(batches)]


def test_per_interface_streams_match_replay(spark, data_root):
    folder = f"{data_root}/{SCALE}"
    values, deviations, alerts, snapshots = {}, {}, [], collections.Counter()
    for day, rows in keyed_batches(folder):
        for r in rows:
            values.setdefault(r[4], []).append(r[3])
        medians = {k: statistics.median(v) for k, v in values.items()}
        for r in rows:
            deviations.setdefault(r[4], []).append(abs(r[3] - medians[r[4]]))
        mads = {k: statistics.median(v) for k, v in deviations.items()}
        for r in rows:
            m, d = medians[r[4]], mads[r[4]]
            if d > 0 and abs(r[3] - m) / (1.4826 * d) >= 3.12:
                alerts.append((r[0], r[1], r[2], round(abs(r[3] - m) / (1.4826 * d), 9)))
        for k, v in values.items():
            snapshots[(day, k, len(v), float(medians[k]))] += 1
    got = streams.source_outlier_stream(spark, folder).collect()
    assert sorted((r["topic"], r["partition"], r["offset"], round(r["score"], 9)) for r in got) == sorted(alerts)
    got = streams.source_running_median_stream(spark, folder).collect()
    assert collections.Counter((r["batch_day"], r["interface"], r["samples"], r["median"]) for r in got) == snapshots


def test_combined_detectors_equal_the_separate_streams(spark, data_root):
    folder = f"{data_root}/{SCALE}"
    combined = collections.Counter(
        (r["detector"], r["batch_day"], r["value"]) for r in streams.combined_detectors_stream(spark, folder).collect()
    )
    separate = collections.Counter(
        ("packets", r["batch_day"], r["value"]) for r in streams.packet_outlier_stream(spark, folder).collect()
    ) + collections.Counter(
        ("cpu", r["batch_day"], r["value"]) for r in streams.cpu_outlier_stream(spark, folder).collect()
    )
    assert combined == separate
