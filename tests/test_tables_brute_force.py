"""Detectors on the sample tables against a plain-Python reading of the same records."""

import json
import re
import statistics

import pyarrow.parquet as pq
import pytest

from metricwatch.plans import jobs

WHOLE = re.compile(r"^\s*([+-]?)(\d+\.?\d*|\.\d*)\s*$")


def lenient(token):
    kind, text = token if isinstance(token, tuple) else ("S", token)
    if kind == "F" and re.search("[eE]", text):
        return None
    if not isinstance(text, str):
        return None
    m = WHOLE.match(text)
    if not m:
        return None
    whole = int(m.group(1) + (m.group(2).split(".")[0] or "0"))
    return whole if -(2**63) <= whole < 2**63 else None


def decode(value):
    if value is None or len(value) == 0:
        return None
    try:
        return json.loads(value.decode("utf-8"), parse_float=lambda x: ("F", x), parse_int=lambda x: ("I", x))
    except ValueError:
        return None


def packet_rows(folder):
    table = pq.read_table(f"{folder}/metric_records.parquet").to_pylist()
    out = []
    for r in table:
        if not re.fullmatch(r"ifpkts.*", r["topic"]):
            continue
        doc = decode(r["value"])
        pkts = None
        if isinstance(doc, dict) and "pkts" in doc:
            token = doc["pkts"]
            if isinstance(token, tuple) or isinstance(token, str):
                pkts = lenient(token)
        out.append((r["topic"], r["partition"], r["offset"], pkts))
    return out


def mad_stats(values):
    m = statistics.median(values)
    return m, statistics.median([abs(v - m) for v in values])


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_packet_alerts_match_brute_force(spark, folder):
    rows = [r for r in packet_rows(folder) if r[3] is not None]
    m, d = mad_stats([r[3] for r in rows])
    expected = sorted(r[:3] for r in rows if d > 0 and abs(r[3] - m) / (1.4826 * d) >= 3.12)
    got = sorted(tuple(r)[:3] for r in jobs.packet_outlier_alerts(spark, folder).collect())
    assert got == expected
    stats = jobs.global_mad(spark, folder).first()
    assert (stats["samples"], stats["median"], stats["mad"]) == (len(rows), m, d)


def test_alert_messages_are_compact_json(spark, folder):
    row = jobs.packet_outlier_alerts(spark, folder).first()
    message = json.loads(row["value"])
    assert list(message) == [k for k in ["timestamp", "pkts", "interface"] if k in message]
    if row["event_time"] is not None:
        assert message["timestamp"].endswith("Z") and len(message["timestamp"]) == 24


def test_source_stats_match_brute_force(spark, folder):
    table = pq.read_table(f"{folder}/metric_records.parquet").to_pylist()
    groups = {}
    for r in table:
        if not re.fullmatch(r"ifpkts.*", r["topic"]):
            continue
        doc = decode(r["value"])
        if not isinstance(doc, dict) or not isinstance(doc.get("interface"), str) or "pkts" not in doc:
            continue
        token = doc["pkts"]
        pkts = lenient(token) if isinstance(token, (tuple, str)) else None
        if pkts is not None:
            groups.setdefault(doc["interface"], []).append(pkts)
    expected = {k: (len(v), *mad_stats(v)) for k, v in groups.items()}
    got = {r["interface"]: (r["samples"], r["median"], r["mad"]) for r in jobs.source_median_mad(spark, folder).collect()}
    assert got == expected


def _positions(sorted_values, v):
    first = sorted_values.index(v) + 1
    last = len(sorted_values) - sorted_values[::-1].index(v)
    return first, last


def _within(sorted_values, v, bound):
    n = len(sorted_values)
    first, last = _positions(sorted_values, v)
    return first - bound <= n / 2 <= last + bound


def test_approximate_medians_respect_rank_bounds(spark, folder):
    import math

    rows = [r for r in packet_rows(folder) if r[3] is not None]
    values = sorted(r[3] for r in rows)
    pooled = jobs.approx_pooled_median(spark, folder).first()
    assert pooled["samples"] == len(values)
    assert _within(values, pooled["approx_median"], 0.25 * len(values))

    table = pq.read_table(f"{folder}/metric_records.parquet").to_pylist()
    groups = {}
    for r in table:
        if not re.fullmatch(r"ifpkts.*", r["topic"]):
            continue
        doc = decode(r["value"])
        if not isinstance(doc, dict) or not isinstance(doc.get("interface"), str) or "pkts" not in doc:
            continue
        token = doc["pkts"]
        pkts = lenient(token) if isinstance(token, (tuple, str)) else None
        if pkts is not None:
            groups.setdefault(doc["interface"], []).append(pkts)
    for r in jobs.approx_source_median(spark, folder).collect():
        xs = sorted(groups[r["interface"]])
        assert r["samples"] == len(xs)
        assert _within(xs, r["approx_median"], math.ceil(0.01 * len(xs)))

    alerts = jobs.approx_outlier_alerts(spark, folder).collect()
    if alerts:
        m, d = alerts[0]["median_used"], alerts[0]["mad_used"]
        assert _within(values, m, 0.005 * len(values))
        devs = sorted(abs(v - m) for v in values)
        assert _within(devs, d, 0.005 * len(devs))
        expected = sorted(r[:3] for r in rows if d > 0 and abs(r[3] - m) / (1.4826 * d) >= 3.12)
        assert sorted(tuple(r)[:3] for r in alerts) == expected
