import os

import pytest

from metricwatch.settings import fresh_folder
from metricwatch.sources.baselines import read_baseline_csv
from metricwatch.sources.records import check_prefix, kafka_options, matches_topics


@pytest.mark.parametrize("prefix", ["", "a", "al", "ale", "alert", ".*", "[a-z]"])
def test_prefixes_matching_the_alert_topic_are_refused(prefix):
    with pytest.raises(ValueError):
        check_prefix(prefix)


@pytest.mark.parametrize("prefix", ["ifpkts", "hostcpu", "i", "ifbytes", "input"])
def test_prefixes_are_accepted(prefix):
    assert check_prefix(prefix) == prefix + ".*"


def test_kafka_options_subscribe_by_pattern():
    opts = kafka_options("broker:9092", "ifpkts", startingOffsets="earliest")
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribePattern": "ifpkts.*",
        "startingOffsets": "earliest",
    }


def test_topic_matching_is_a_full_unescaped_pattern(spark):
    df = spark.createDataFrame(
        [("ifpkts.eth0",), ("ifpkts_replay",), ("ifbytes.eth0",), ("input",), ("IFPKTS.x",), ("alert",)], "topic string"
    )
    assert sorted(r[0] for r in df.where(matches_topics("ifpkts")).collect()) == ["ifpkts.eth0", "ifpkts_replay"]
    assert sorted(r[0] for r in df.where(matches_topics("i")).collect()) == ["ifbytes.eth0", "ifpkts.eth0", "ifpkts_replay", "input"]
    assert sorted(r[0] for r in df.where(matches_topics("if.kts")).collect()) == ["ifpkts.eth0", "ifpkts_replay"]


def test_baseline_csv_is_read_by_position(spark):
    folder = fresh_folder(spark, "test-csv")
    os.makedirs(folder, exist_ok=True)
    # Made-up baseline file with a padded header, a trailing comma and a blank last line.
    with open(f"{folder}/base_data.csv", "w") as fh:
        fh.write("name,baseCPU,baseRAM, baseDisk,\ncom0,50,51,52\ncom1,60,,62\n\n")
    rows = read_baseline_csv(spark, f"{folder}/base_data.csv", wide=True).orderBy("name").collect()
    assert [tuple(r) for r in rows] == [("com0", 50, 51, 52), ("com1", 60, None, 62)]


def test_cli_batch_writes_alert_records(spark, data_root):
    from metricwatch import cli
    from metricwatch.plans import jobs

    out = fresh_folder(spark, "test-cli")
    cli.main(["batch", f"{data_root}/sf0.001", out])
    written = sorted(bytes(r["value"]).decode() for r in spark.read.parquet(out).collect())
    expected = sorted(r["value"] for r in jobs.packet_outlier_alerts(spark, f"{data_root}/sf0.001").collect())
    assert written == expected


def test_cli_detect_files_runs_the_streaming_detector(spark, data_root):
    from metricwatch import cli
    from metricwatch.plans import jobs

    run = fresh_folder(spark, "test-cli-stream")
    jobs.records(spark, f"{data_root}/sf0.001").write.parquet(f"{run}/records")
    cli.main(["detect-files", f"{run}/records", "ifpkts", f"{run}/checkpoint", "pkts", f"{run}/alerts"])
    streamed = sorted(r["value"] for r in spark.read.parquet(f"{run}/alerts").collect())
    batch = sorted(r["value"] for r in jobs.packet_outlier_alerts(spark, f"{data_root}/sf0.001").collect())
    assert streamed == batch
