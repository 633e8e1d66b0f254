import datetime as dt
import statistics

from pyspark.sql import functions as F

from metricwatch.operators.baselines import agreed_levels, current_levels, host_levels
from metricwatch.operators.quality import redelivery_by_topic
from metricwatch.operators.windows import window_counts, window_median, window_outliers, window_stddev
from conftest import records_frame


def samples(spark, rows):
    return spark.createDataFrame(rows, "h string, secs long, x long").withColumn(
        "t", F.timestamp_seconds("secs")
    )


def test_sliding_windows_count_each_row_twice(spark):
    df = samples(spark, [("a", 0, 1), ("a", 30, 2), ("a", 90, 10)])
    rows = {(r["window_start"], r["samples"]) for r in window_counts(df, "t", "2 minutes", ["h"], "1 minute").collect()}
    epoch = dt.datetime(1970, 1, 1)
    assert rows == {
        (epoch - dt.timedelta(minutes=1), 2),
        (epoch, 3),
        (epoch + dt.timedelta(minutes=1), 1),
    }


def test_window_median_and_stddev(spark):
    df = samples(spark, [("a", 0, 1), ("a", 10, 2), ("a", 20, 3), ("a", 30, 10), ("b", 0, 5)])
    med = {(r["h"], r["window_start"]): r["median"] for r in window_median(df, "t", "x", ["h"], "5 minutes").collect()}
    assert med == {("a", dt.datetime(1970, 1, 1)): 2.5, ("b", dt.datetime(1970, 1, 1)): 5.0}
    sd = {r["h"]: r["stddev"] for r in window_stddev(df, "t", "x", ["h"], "5 minutes").collect()}
    assert sd["b"] is None and abs(sd["a"] - statistics.stdev([1, 2, 3, 10])) < 1e-9


def test_window_outliers_need_positive_mad(spark):
    df = samples(spark, [("a", s, v) for s, v in [(0, 10), (5, 11), (10, 12), (15, 13), (20, 100)]]
                 + [("b", s, 50) for s in range(0, 25, 5)] + [("b", 26, 500)])
    rows = window_outliers(df, "t", "x", ["h"], "5 minutes").collect()
    assert [(r["h"], r["x"]) for r in rows] == [("a", 100)]


def test_current_levels(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    edits = spark.createDataFrame(
        [(" eth0", 10, t1), ("eth0\t", 20, t2), ("eth0", None, t2), ("eth0", 20, t2),
         ("ETH0", 5, t1), (None, 1, t1), ("  ", 1, t1)],
        "name string, base int, edited_at timestamp",
    )
    rows = {r["name"]: (r["base"], r["edited_at"], r["versions"]) for r in current_levels(edits).collect()}
    assert rows == {"eth0": (20, t2, 3), "ETH0": (5, t1, 1)}


def test_host_levels_and_agreement(spark):
    hosts = spark.createDataFrame(
        [("h1", 50, None, 70), ("h1", 50, None, 70), ("h2", 10, 20, 30), ("h2", 11, 20, 30)],
        "name string, cpu int, ram int, disk int",
    )
    levels = host_levels(hosts)
    assert levels.count() == 12
    agreed = {(r["name"], r["plugin"]): r["base"] for r in agreed_levels(levels, ["name", "plugin"]).collect()}
    assert agreed[("h1", "cpu")] == 50 and agreed[("h1", "ram")] is None
    assert agreed[("h2", "cpu")] is None and agreed[("h2", "disk")] == 30


def test_redelivery_counts(spark):
    recs = records_frame(spark, [
        ("t", 1, 0, "a"), ("t", 1, 0, "a"), ("t", 2, 0, "a"), ("t", 3, 0, "b"), ("t", 4, 0, None),
        ("u", 1, 0, "a"),
    ])
    rows = {r["topic"]: tuple(r)[1:] for r in redelivery_by_topic(recs).collect()}
    assert rows == {"t": (5, 4, 2, 1), "u": (1, 1, 1, 0)}


def test_upsert_current_baselines(spark):
    from metricwatch.plans.jobs import upsert_current_baselines
    from metricwatch.settings import fresh_folder

    table = fresh_folder(spark, "test-upsert")
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    first = spark.createDataFrame([("a", 1, t1), ("b", 2, t1)], "name string, base int, edited_at timestamp")
    upsert_current_baselines(spark, first, table)
    second = spark.createDataFrame([("a", 5, t2), ("c", 3, t2)], "name string, base int, edited_at timestamp")
    rows = {r["name"]: (r["base"], r["versions"]) for r in upsert_current_baselines(spark, second, table).collect()}
    assert rows == {"a": (5, 2), "b": (2, 1), "c": (3, 1)}


def test_level_shifts(spark):
    from metricwatch.operators.windows import level_shifts

    day = 86400
    rows = [("a", d * day + s, 100 + (s // 3) % 3) for d in range(3) for s in range(0, 30, 3)]
    rows += [("a", 3 * day + s, 400 + (s // 3) % 3) for s in range(0, 30, 3)]
    df = samples(spark, rows)
    got = {r["window_start"].date(): (r["period_median"], r["shifted"])
           for r in level_shifts(df, "t", "x", ["h"]).collect()}
    assert got[dt.date(1970, 1, 1)] == (101.0, False)
    assert got[dt.date(1970, 1, 4)] == (401.0, True)
