import datetime as dt

from conftest import records_frame
from metricwatch.operators.parsing import (
    parse_cpu_samples,
    parse_metric_samples,
    parse_plugin_samples,
    quarantine,
)


def by_offset(frame):
    return {r["offset"]: r for r in frame.collect()}


def test_metric_samples_edge_cases(spark):
    recs = records_frame(spark, [
        ("ifpkts.a", 1, 0, '{"pkts": 57, "timestamp": 1748822400000, "interface": "eth0", "hello": "x"}'),
        ("ifpkts.a", 2, 0, '{"pkts": "57.9", "timestamp": "1748822400000", "interface": " eth0\\t"}'),
        ("ifpkts.a", 3, 0, '{"PKTS": 5, "timestamp": 1748822400123, "interface": "eth0"}'),
        ("ifpkts.a", 4, 0, '[{"pkts": 5}]'),
        ("ifpkts.a", 5, 0, '{"pkts": 2.40e2}'),
        ("ifpkts.a", 6, 0, '{"pkts": 9007199254740993.7}'),
        ("ifpkts.a", 7, 0, '{"pkts": 99999999999999999999}'),
        ("ifpkts.a", 8, 0, None),
        ("ifpkts.a", 9, 0, ""),
        ("ifpkts.a", 10, 0, '{"pkts": 5, "timestamp": 99999999999999999}'),
        ("ifpkts_replay", 11, 0, '{"pkts": -12.7}'),
        ("ifbytes.a", 12, 0, '{"rx-bytes": 5}'),
        ("alert", 13, 0, '{"pkts": 5}'),
    ])
    rows = by_offset(parse_metric_samples(recs))
    assert sorted(rows) == list(range(1, 12))
    assert rows[1]["pkts"] == 57 and rows[1]["event_time"] == dt.datetime(2025, 6, 2, 0, 0)
    assert rows[2]["pkts"] == 57 and rows[2]["event_time"] is None and rows[2]["interface"] == " eth0\t"
    assert rows[3]["pkts"] is None and rows[3]["event_time"] == dt.datetime(2025, 6, 2, 0, 0, 0, 123000)
    assert rows[4]["pkts"] is None and rows[4]["interface"] is None
    assert rows[5]["pkts"] is None
    assert rows[6]["pkts"] == 9007199254740993
    assert rows[7]["pkts"] is None
    assert rows[8]["pkts"] is None and rows[9]["pkts"] is None
    assert rows[10]["event_time"] is None and rows[10]["pkts"] == 5
    assert rows[11]["pkts"] == -12


def test_byte_metric_keeps_digits(spark):
    recs = records_frame(spark, [
        ("ifbytes.a", 1, 0, '{"rx-bytes": 9007199254740993, "timestamp": 1, "interface": "a"}'),
        ("ifbytes.a", 2, 0, '{"Rx-Bytes": 5}'),
    ])
    rows = by_offset(parse_metric_samples(recs, "rx-bytes", "ifbytes"))
    assert rows[1]["rx_bytes"] == 9007199254740993
    assert rows[2]["rx_bytes"] is None


def test_cpu_samples(spark):
    recs = records_frame(spark, [
        ("hostcpu.h", 1, 0, '{"created_at": 1700000000, "usage": 62, "source_computer": "H "}'),
        ("hostcpu.h", 2, 0, '{"created_at": "2023-11-14T22:13:20Z", "usage": 62.5}'),
        ("hostcpu.h", 3, 0, '{"created_at": "2023-11-14 22:13:20", "usage": "62"}'),
        ("hostcpu.h", 4, 0, '{"created_at": 1700000000000, "usage": 3000000000}'),
        ("hostcpu.h", 5, 0, '{"created_at": "2023-11-14T22:13:20.000+00:00", "usage": null}'),
    ])
    rows = by_offset(parse_cpu_samples(recs))
    t = dt.datetime(2023, 11, 14, 22, 13, 20)
    assert rows[1]["created_at"] == t and rows[1]["usage"] == 62 and rows[1]["source_computer"] == "H "
    assert rows[2]["created_at"] == t and rows[2]["usage"] is None
    assert rows[3]["created_at"] == t and rows[3]["usage"] is None
    assert rows[4]["created_at"] is None and rows[4]["usage"] is None
    assert rows[5]["created_at"] == t


def test_plugin_envelopes(spark):
    recs = records_frame(spark, [
        ("input", 1, 0, '[{"values": 55, "timestamp": 1748822435000, "interface": "h", "plugin": "cpu"},'
                        ' {"values": "56", "timestamp": 1748822435000, "interface": "h", "plugin": "ram"}]'),
        ("input", 2, 0, '{"values": 7, "interface": "h", "plugin": "disk"}'),
        ("input", 3, 0, '[]'),
        ("input", 4, 0, '[{"values": 1'),
        ("input", 5, 0, None),
    ])
    rows = parse_plugin_samples(recs).orderBy("offset", "pos").collect()
    assert [(r["offset"], r["pos"], r["values"], r["plugin"]) for r in rows] == [
        (1, 0, 55, "cpu"), (1, 1, None, "ram"), (2, 0, 7, "disk"),
    ]


def test_quarantine_reasons(spark):
    recs = records_frame(spark, [
        ("ifpkts.a", 1, 0, None),
        ("ifpkts.a", 2, 0, ""),
        ("ifpkts.a", 3, 0, '{"pkts": 5'),
        ("ifpkts.a", 4, 0, '[{"pkts": 5}]'),
        ("ifpkts.a", 5, 0, '{"Pkts": 5}'),
        ("ifpkts.a", 6, 0, '{"pkts": 5}'),
        ("ifpkts.a", 7, 0, '{"pkts": "n/a", "interface": null}'),
    ])
    reasons = {r["offset"]: r["reason"] for r in quarantine(recs).collect()}
    assert reasons == {1: "null_payload", 2: "empty", 3: "not_json", 4: "not_object",
                       5: "no_metric", 7: "no_metric"}


def test_only_one_whole_json_value_is_a_payload(spark):
    # Deliberately corrupted payloads, made up for the test; only the last one is JSON.
    payloads = ['{"pkts": 5}garbage', '{"pkts": 5} {"pkts": 6}', "{'pkts': 5}", '{"pkts": 5},{"pkts": 6}',
                '{"pkts": 5}] x', '{"pkts": NaN}', ' {"pkts": 5} ']
    records = records_frame(spark, [("ifpkts.a", i, 0, p) for i, p in enumerate(payloads)])
    parsed = {r["offset"]: r["pkts"] for r in parse_metric_samples(records).collect()}
    assert parsed == {i: None for i in range(6)} | {6: 5}
    reasons = {r["offset"]: r["reason"] for r in quarantine(records).collect()}
    assert reasons == {i: "not_json" for i in range(6)}


def test_only_one_whole_json_value_is_an_envelope(spark):
    # Deliberately corrupted payloads, made up for the test; the last two are envelopes.
    payloads = ['[{"values": 1}] x', '[{"values": 1}][]', '{"values": 1},{"values": 2}', "[]",
                '{"values": 3}', ' [{"values": 4}, {"values": 5}]']
    records = records_frame(spark, [("input", i, 0, p) for i, p in enumerate(payloads)])
    rows = parse_plugin_samples(records).orderBy("offset", "pos").collect()
    assert [(r["offset"], r["pos"], r["values"]) for r in rows] == [(4, 0, 3), (5, 0, 4), (5, 1, 5)]
