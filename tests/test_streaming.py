import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic import dataframe as frames

from conftest import records_frame
from metricwatch.plans.detectors import PACKETS
from metricwatch.settings import fresh_folder
from metricwatch.sinks.alerts import FolderAlertSink
from metricwatch.sources.records import file_stream
from metricwatch.streaming import jobs
from metricwatch.streaming.jobs import alert_columns, packet_parser
from metricwatch.streaming.running import RunningDetector, print_alerts, start_detector
from metricwatch.streaming.windowed import start_append, windowed_counts

# Drifting series: the two MAD modes must disagree on the last value.
DRIFT = [[10, 11, 12], [20, 21, 22, 23], [24, 30]]


def stage_batches(spark, folder, batches, first_offset=0):
    offset = first_offset
    for day, values in enumerate(batches):
        rows = []
        for v in values:
            payload = '{"pkts": %d, "timestamp": %d, "interface": "eth0"}' % (v, 1748822400000 + offset * 1000)
            rows.append(("ifpkts.eth0", offset, 1748822400 + day * 86400, payload))
            offset += 1
        records_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)
    return offset


def run(spark, mad_mode, batches=DRIFT, after_state=None, run_dir=None, stage=None):
    run_dir = run_dir or fresh_folder(spark, "test-drift")
    stage = stage or f"{run_dir}/in"
    if batches:
        stage_batches(spark, stage, batches)
    detector = RunningDetector(
        parse=packet_parser(), shape=PACKETS, threshold=3.12, state_dir=f"{run_dir}/ck/state",
        sink=FolderAlertSink(f"{run_dir}/alerts"), mad_mode=mad_mode, after_state=after_state,
        alert_columns=alert_columns(PACKETS), snapshot="test_snapshot",
    )
    stream = file_stream(spark, stage, max_files_per_trigger=1)
    start_detector(stream, detector, f"{run_dir}/ck/offsets").awaitTermination()
    return detector, run_dir


def stats(spark, detector):
    rows = spark.read.parquet(detector.stats_path()).orderBy("batch").collect()
    return [(r["median"], r["mad"]) for r in rows]


def alerts(spark, run_dir):
    try:
        return sorted((r["pkts"], round(r["score"], 3)) for r in spark.read.parquet(f"{run_dir}/alerts").collect())
    except Exception:
        return []


def test_accumulated_mad(spark):
    detector, run_dir = run(spark, "accumulated")
    assert stats(spark, detector) == [(11.0, 1.0), (20.0, 1.0), (21.0, 1.0)]
    assert alerts(spark, run_dir) == [(30, 6.070)]
    snapshot = spark.sql("SELECT median, mad FROM global_temp.test_snapshot").first()
    assert (snapshot["median"], snapshot["mad"]) == (21.0, 1.0)


def test_exact_mad(spark):
    detector, run_dir = run(spark, "exact")
    assert stats(spark, detector) == [(11.0, 1.0), (20.0, 3.0), (21.0, 3.0)]
    assert alerts(spark, run_dir) == []


def test_restart_keeps_baseline(spark):
    run_dir = fresh_folder(spark, "test-restart")
    stage = f"{run_dir}/in"
    first = stage_batches(spark, stage, DRIFT[:2])
    run(spark, "accumulated", batches=None, run_dir=run_dir, stage=stage)
    stage_batches(spark, stage, DRIFT[2:], first_offset=first)
    detector, _ = run(spark, "accumulated", batches=None, run_dir=run_dir, stage=stage)
    assert stats(spark, detector)[-1] == (21.0, 1.0)
    values = spark.read.parquet(f"{run_dir}/ck/state/values/batch_id=2")
    assert values.agg(F.sum("n")).first()[0] == 9
    assert alerts(spark, run_dir) == [(30, 6.070)]


def test_retried_batch_counts_once(spark):
    failed = []

    def fail_once(batch_id, day):
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("failure made up for the test, after the state is written")

    run_dir = fresh_folder(spark, "test-retry")
    with pytest.raises(Exception):
        run(spark, "accumulated", after_state=fail_once, run_dir=run_dir)
    detector, _ = run(spark, "accumulated", batches=None, after_state=fail_once, run_dir=run_dir,
                      stage=f"{run_dir}/in")
    assert stats(spark, detector) == [(11.0, 1.0), (20.0, 1.0), (21.0, 1.0)]
    values = spark.read.parquet(f"{run_dir}/ck/state/values/batch_id=2")
    assert values.agg(F.sum("n")).first()[0] == 9
    assert alerts(spark, run_dir) == [(30, 6.070)]


def test_late_row_dropped_by_tumbling_count(spark):
    # Four one-row batches at epoch seconds 10000, 20000, 30000 and 5.
    run_dir = fresh_folder(spark, "test-late")
    stage = f"{run_dir}/in"
    for i, secs in enumerate([10000, 20000, 30000, 5]):
        payload = '{"created_at": %d, "usage": 1, "source_computer": "h"}' % secs
        records_frame(spark, [("hostcpu.h", i, secs, payload)]).coalesce(1).write.mode("append").parquet(stage)
    from metricwatch.operators.parsing import parse_cpu_samples

    samples = parse_cpu_samples(file_stream(spark, stage, max_files_per_trigger=1))
    query = start_append(windowed_counts(samples, "created_at", "5 minutes", "5 minutes"),
                         f"{run_dir}/out", f"{run_dir}/ck")
    query.awaitTermination()
    starts = sorted(r["window_start"] for r in spark.read.parquet(f"{run_dir}/out").collect())
    assert starts == [dt.datetime(1970, 1, 1, 2, 45), dt.datetime(1970, 1, 1, 5, 30)]


def test_replay_keeps_one_day_per_batch_with_several_files(spark):
    from metricwatch.streaming.replay import daily_stream, stage_days

    run_dir = fresh_folder(spark, "test-replay")
    rows = [("ifpkts.a", day * 100 + i, 1748822400 + day * 86400 + i, '{"pkts": %d}' % i)
            for day in range(3) for i in range(7)]
    days = stage_days(records_frame(spark, rows), f"{run_dir}/in", files_per_day=3)
    assert len(days) == 3
    seen = []

    def remember(batch, batch_id):
        seen.append(sorted({r["d"] for r in batch.select(F.to_date("timestamp").alias("d")).collect()}))
        assert batch.count() == 7

    query = (daily_stream(spark, f"{run_dir}/in", files_per_day=3).writeStream.foreachBatch(remember)
             .option("checkpointLocation", f"{run_dir}/ck").trigger(availableNow=True).start())
    query.awaitTermination()
    assert seen == [[d] for d in days]


def test_window_detector_closes_drops_and_flushes(spark):
    from metricwatch.operators.parsing import parse_cpu_samples
    from metricwatch.streaming.window_state import WindowOutlierDetector, start_window_detector

    run_dir = fresh_folder(spark, "test-window-detector")
    stage = f"{run_dir}/in"
    batches = [
        [(0, 10), (10, 11), (20, 12), (30, 100)],
        [(3600, 50)],
        [(5, 500)],  # late: its windows closed before this batch
    ]
    offset = 0
    for day, rows in enumerate(batches):
        frame = records_frame(spark, [
            ("hostcpu.h", offset + i, day * 86400 + 100000,
             '{"created_at": %d, "usage": %d, "source_computer": "h"}' % (secs, usage))
            for i, (secs, usage) in enumerate(rows)
        ])
        frame.coalesce(1).write.mode("append").parquet(stage)
        offset += len(rows)
    columns = ["topic", "partition", "offset", "created_at", "usage", "source_computer"]
    detector = WindowOutlierDetector(
        parse=parse_cpu_samples, time="created_at", value="usage", keys=["source_computer"],
        columns=columns, state_dir=f"{run_dir}/ck/state", sink=FolderAlertSink(f"{run_dir}/alerts"),
    )
    start_window_detector(file_stream(spark, stage, max_files_per_trigger=1), detector,
                          f"{run_dir}/ck/offsets").awaitTermination()
    detector.flush(spark)
    rows = spark.read.parquet(f"{run_dir}/alerts").collect()
    epoch = dt.datetime(1970, 1, 1)
    assert sorted((r["window_start"], r["usage"], r["median"], r["mad"]) for r in rows) == [
        (epoch - dt.timedelta(minutes=1), 100, 11.5, 1.0),
        (epoch, 100, 11.5, 1.0),
    ]
    assert {r["batch_id"] for r in rows} == {1}


def test_accumulated_mad_keeps_quarter_units(spark):
    # Deviations fixed against medians 7 and 4.5 mix whole and half units: MAD (1 + 2.5) / 2.
    detector, _ = run(spark, "accumulated", batches=[[7, 8, 1], [2]])
    assert stats(spark, detector) == [(7.0, 1.0), (4.5, 1.75)]


def test_replay_fills_short_days(spark):
    from metricwatch.streaming.replay import daily_stream, stage_days

    run_dir = fresh_folder(spark, "test-short-days")
    rows = [("ifpkts.a", day, 1748822400 + day * 86400, '{"pkts": 1}') for day in range(3)]
    stage_days(records_frame(spark, rows), f"{run_dir}/in", files_per_day=3)
    seen = []
    (daily_stream(spark, f"{run_dir}/in", files_per_day=3)
     .writeStream.foreachBatch(lambda batch, _: seen.append([r["offset"] for r in batch.collect()]))
     .option("checkpointLocation", f"{run_dir}/ck").trigger(availableNow=True).start().awaitTermination())
    assert seen == [[0], [1], [2]]


def test_lost_state_is_an_error(spark):
    from pyspark.errors import AnalysisException

    run_dir = fresh_folder(spark, "test-lost")
    detector, _ = run(spark, "accumulated", batches=DRIFT[:1], run_dir=run_dir)
    detector.state_dir = f"{run_dir}/nothing-here"
    batch = records_frame(spark, [("ifpkts.a", 9, 1748822400, '{"pkts": 5}')])
    with pytest.raises(AnalysisException):
        detector.process(batch, 1)


def cpu_batch(spark, first, samples):
    return records_frame(spark, [
        ("hostcpu.h", first + i, 100000, '{"created_at": %d, "usage": %d, "source_computer": "h"}' % sample)
        for i, sample in enumerate(samples)
    ])


def test_window_detector_goes_on_after_a_flush(spark):
    from metricwatch.operators.parsing import parse_cpu_samples
    from metricwatch.streaming.window_state import WindowOutlierDetector

    run_dir = fresh_folder(spark, "test-flush")
    columns = ["topic", "partition", "offset", "created_at", "usage", "source_computer"]
    detector = WindowOutlierDetector(
        parse=parse_cpu_samples, time="created_at", value="usage", keys=["source_computer"],
        columns=columns, state_dir=f"{run_dir}/state", sink=FolderAlertSink(f"{run_dir}/alerts"),
    )
    burst = [(0, 10), (10, 11), (20, 12), (30, 100)]
    detector.process(cpu_batch(spark, 0, burst), 0)
    detector.flush(spark)
    detector.flush(spark)
    later = [(7200 + secs, usage) for secs, usage in burst]
    # The first row belongs to windows that the flush has closed.
    detector.process(cpu_batch(spark, 10, [(5, 500), *later]), 1)
    detector.process(cpu_batch(spark, 20, [(14400, 1)]), 2)
    found = spark.read.parquet(f"{run_dir}/alerts").collect()
    assert sorted((r["offset"], r["usage"]) for r in found) == [(3, 100), (3, 100), (14, 100), (14, 100)]


def test_rows_without_usage_move_the_watermark(spark):
    from metricwatch.operators.parsing import parse_cpu_samples
    from metricwatch.streaming.windowed import windowed_medians

    run_dir = fresh_folder(spark, "test-watermark")
    # The second record has no usage; its time alone closes the windows of the third.
    payloads = ['{"created_at": 10000, "usage": 1, "source_computer": "h"}',
                '{"created_at": 20000, "source_computer": "h"}',
                '{"created_at": 10001, "usage": 9, "source_computer": "h"}',
                '{"created_at": 90000, "usage": 2, "source_computer": "h"}']
    for i, payload in enumerate(payloads):
        records_frame(spark, [("hostcpu.h", i, i, payload)]).coalesce(1).write.mode("append").parquet(f"{run_dir}/in")
    samples = parse_cpu_samples(file_stream(spark, f"{run_dir}/in", max_files_per_trigger=1))
    start_append(windowed_medians(samples, "created_at", "usage", ["source_computer"]),
                 f"{run_dir}/out", f"{run_dir}/ck").awaitTermination()
    rows = spark.read.parquet(f"{run_dir}/out").collect()
    assert [(r["samples"], r["median"]) for r in rows] == [(1, 1.0), (1, 1.0)]


def test_printed_alerts_do_not_travel_to_the_driver(spark, monkeypatch, capsys):
    def refused(*_):
        raise AssertionError("alerts are fetched by the driver")

    monkeypatch.setattr(frames.DataFrame, "toLocalIterator", refused)
    message = '{"timestamp": "2025-06-02T00:00:00Z", "pkts": %d, "interface": "a"}'
    records = records_frame(spark, [("ifpkts.a", i, 60 * i, message % (i if i < 20 else 9000)) for i in range(21)])
    detector = RunningDetector(parse=packet_parser(), shape=PACKETS, threshold=3.12, console=True, state_dir=fresh_folder(spark, "test-console"))
    detector.process(records, 0)
    print_alerts(iter(["one", "two"]))
    assert capsys.readouterr().out == "one\ntwo\n"


def test_serving_view_replays_its_records_once(spark, monkeypatch, tmp_path):
    day = 1_748_822_400 + 86_400 * 5  # 2025-06-07, the day before the batch run
    message = '{"timestamp": "2025-06-07T00:00:00Z", "pkts": %d, "interface": "a"}'
    rows = [("ifpkts.a", i, day + 86_400 * (i // 20), message % (9000 if i % 20 == 19 else i % 20)) for i in range(40)]
    records_frame(spark, rows + rows[-1:]).write.parquet(f"{tmp_path}/metric_records.parquet")
    replays, replay = [], jobs.replay
    monkeypatch.setattr(jobs, "replay", lambda *args: replays.append(args) or replay(*args))
    shown = jobs.alert_serving_view(spark, str(tmp_path)).collect()
    assert sorted((row["layer"], row["offset"]) for row in shown) == [("batch", 19), ("speed", 39)]
    assert len(replays) == 1
