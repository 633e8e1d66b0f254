import datetime as dt

import pytest
from pyspark.sql import functions as F

from metricwatch.functions.fields import iso_instant, whole_number_text
from metricwatch.functions.times import utc_date, utc_iso_millis

WHOLE_NUMBER_CASES = [
    ("12", 12), (" 12 ", 12), ("+12", 12), ("12.", 12), ("12.7", 12),
    ("-12.7", -12), (".5", 0), ("-.5", 0), (".", 0), ("\t7\t", 7),
    ("9007199254740993", 9007199254740993), ("9223372036854775807", 9223372036854775807),
    ("1e3", None), ("1.0E3", None), ("abc", None), ("", None), ("+", None),
    ("9223372036854775808", None), ("+-1", None), ("n/a", None), (None, None),
]


@pytest.mark.parametrize("text,expected", WHOLE_NUMBER_CASES)
def test_whole_number_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(whole_number_text(F.col("t"))).first()[0] == expected


ISO_CASES = [
    ("2023-11-14T22:13:20Z", dt.datetime(2023, 11, 14, 22, 13, 20)),
    ("2023-11-14 22:13:20", dt.datetime(2023, 11, 14, 22, 13, 20)),
    ("2023-11-14T22:13:20.000+00:00", dt.datetime(2023, 11, 14, 22, 13, 20)),
    ("2023-11-14T22:13:20+02:00", dt.datetime(2023, 11, 14, 20, 13, 20)),
    ("2023-11-14", None),
    ("yesterday", None),
]


@pytest.mark.parametrize("text,expected", ISO_CASES)
def test_iso_instant(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(iso_instant(F.col("t"))).first()[0] == expected


def test_utc_helpers_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.range(1).select(
            utc_iso_millis(F.timestamp_millis(F.lit(1704067212000))).alias("iso"),
            utc_date(F.timestamp_seconds(F.lit(1704067199))).alias("d"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["iso"] == "2024-01-01T00:00:12.000Z"
    assert row["d"] == dt.date(2023, 12, 31)
