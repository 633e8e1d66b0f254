import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metricwatch.operators.medians import approx_median, median_and_mad
from metricwatch.plans.detectors import SampleShape, detect_outliers, scored_samples

SHAPE = SampleShape(time="t", metric="x", source="s")

# Small series with their median, MAD and the alerts at 3.12 and 3.2.
SCORING_CASES = [
    ("steady", [50, 51, 52, 53, 54, 55], 52.5, 1.5, [], []),
    ("spike", [50, 51, 52, 53, 54, 55, 100], 53, 2, [100], [100]),
    ("dip", [0, 50, 51, 52, 53, 54, 55], 52, 2, [0], [0]),
    ("even", [1, 2, 3, 10], 2.5, 1, [10], [10]),
    ("between", [90, 90, 100, 100, 110, 110, 147], 100, 10, [147], []),
    ("flat", [50, 50, 50, 50, 500], 50, 0, [], []),
]


def frame(spark, values, source="a"):
    return spark.createDataFrame(
        [(v, source, None) for v in values], "x long, s string, t timestamp"
    )


@pytest.mark.parametrize("name,values,median,mad,at312,at32", SCORING_CASES)
def test_scoring_cases(spark, name, values, median, mad, at312, at32):
    df = frame(spark, values + [None])
    stats = median_and_mad(df, "x").first()
    assert stats["samples"] == len(values)
    assert stats["median"] == median and stats["mad"] == mad
    got312 = sorted(r["x"] for r in detect_outliers(df, SHAPE, 3.12).collect())
    got32 = sorted(r["x"] for r in detect_outliers(df, SHAPE, 3.2).collect())
    assert got312 == at312 and got32 == at32


def test_empty_input(spark):
    df = frame(spark, [None])
    row = median_and_mad(df, "x").first()
    assert row["samples"] == 0 and row["median"] is None and row["mad"] is None
    assert detect_outliers(df, SHAPE, 3.12).count() == 0


def test_pooled_versus_per_source(spark):
    df = frame(spark, [10, 11, 12, 13, 100], "a").unionByName(frame(spark, [98, 99, 100, 101, 102], "b"))
    pooled = sorted(r["x"] for r in detect_outliers(df, SHAPE, 3.12).collect())
    keyed = [(r["s"], r["x"]) for r in detect_outliers(df, SHAPE, 3.12, keys=["s"]).collect()]
    assert pooled == [10, 11, 12, 13]
    assert keyed == [("a", 100)]


def test_scores_invariant_to_shift_and_scale(spark):
    values = [3, 7, 7, 8, 9, 10, 12, 40, -5, 7]
    base = sorted(r["score"] for r in scored_samples(frame(spark, values), "x").collect())
    moved = [v * 3 + 1000 for v in values]
    other = sorted(r["score"] for r in scored_samples(frame(spark, moved), "x").collect())
    assert base == pytest.approx(other)


def test_exact_for_large_values(spark):
    big = 2**62
    df = frame(spark, [big + 1, big + 2, big + 4, big + 8])
    row = median_and_mad(df, "x").first()
    assert row["median"] == float(big + 3)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-1000, 1000)),
        min_size=1, max_size=60,
    )
)
def test_grouped_median_and_mad_match_brute_force(spark, pairs):
    df = spark.createDataFrame(pairs, "s string, x long").repartition(3)
    got = {r["s"]: (r["samples"], r["median"], r["mad"]) for r in median_and_mad(df, "x", ["s"]).collect()}
    expected = {}
    for key in {k for k, _ in pairs}:
        xs = [x for k, x in pairs if k == key]
        m = statistics.median(xs)
        expected[key] = (len(xs), float(m), float(statistics.median([abs(x - m) for x in xs])))
    assert got == expected


def test_approx_median_rank_bound(spark):
    values = list(range(1000)) + [5] * 300
    df = frame(spark, values)
    row = approx_median(df, "x", rank_error=0.25).first()
    ordered = sorted(values)
    n = len(ordered)
    positions = [i + 1 for i, v in enumerate(ordered) if v == row["approx_median"]]
    assert any(abs(p - n / 2) <= 0.25 * n for p in positions)


def test_no_python_udf_in_detector_plan(spark):
    df = frame(spark, [1, 2, 3, 100])
    plan = detect_outliers(df, SHAPE, 3.12)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastHashJoin" in plan


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b"]), st.integers(-(2**40), 2**40)),
        min_size=1, max_size=50,
    ),
    st.booleans(),
)
def test_both_rank_paths_agree_with_brute_force(spark, pairs, walk):
    from metricwatch.operators.medians import middle_values, value_histogram

    df = spark.createDataFrame(pairs, "s string, x long")
    hist = value_histogram(df, "x", ["s"])
    got = {r["s"]: (r["samples"], r["low"], r["high"]) for r in middle_values(hist, "x", ["s"], walk).collect()}
    expected = {}
    for key in {k for k, _ in pairs}:
        xs = sorted(x for k, x in pairs if k == key)
        n = len(xs)
        expected[key] = (n, xs[(n + 1) // 2 - 1], xs[n // 2])
    assert got == expected
    pooled = middle_values(value_histogram(df, "x"), "x", (), walk).collect()
    xs = sorted(x for _, x in pairs)
    assert [(r["samples"], r["low"], r["high"]) for r in pooled] == [(len(xs), xs[(len(xs) + 1) // 2 - 1], xs[len(xs) // 2])]


def test_pooled_empty_is_one_null_row(spark):
    from metricwatch.operators.medians import middle_values, value_histogram

    df = spark.createDataFrame([(None,)], "x long")
    for walk in (False, True):
        rows = middle_values(value_histogram(df, "x"), "x", (), walk).collect()
        assert [(r["samples"], r["low"], r["high"]) for r in rows] == [(None, None, None)]

