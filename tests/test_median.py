"""Exact medians against a brute-force computation, including the histogram path."""

from __future__ import annotations

import random
import statistics

import pytest

from comarca.operators.median import (
    exact_global_median,
    exact_median,
    with_group_median,
)


def brute_median(values):
    present = [v for v in values if v is not None]
    return statistics.median(present) if present else None


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_grouped_median_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    for g in range(12):
        size = rng.choice([1, 2, 3, 7, 40])
        for _ in range(size):
            value = rng.choice([None, rng.randint(0, 5), round(rng.uniform(-100, 100), 3)])
            rows.append((f"g{g}", g % 3, None if value is None else float(value)))
    rows.append(("all-null", 0, None))
    df = spark.createDataFrame(rows, "k string, y int, v double")
    got = {(r["k"], r["y"]): r["median"] for r in exact_median(df, "v", ["k", "y"]).collect()}
    expected = {}
    for k, y, v in rows:
        expected.setdefault((k, y), []).append(v)
    assert set(got) == set(expected)
    for key, values in expected.items():
        want = brute_median(values)
        assert (got[key] is None and want is None) or got[key] == pytest.approx(want)


def test_median_counts(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 3.0), ("b", None)], "k string, v double")
    got = {r["k"]: (r["median"], r["n_rows"], r["n_values"]) for r in exact_median(df, "v", ["k"], with_counts=True).collect()}
    assert got == {"a": (2.0, 3, 2), "b": (None, 1, 0)}


@pytest.mark.parametrize("n", [1, 2, 5, 200, 201])
def test_global_median_histogram_path(spark, n):
    rng = random.Random(n)
    values = [float(rng.randint(0, 50)) if i % 3 else rng.uniform(0, 1e6) for i in range(n)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    got = exact_global_median(df, "v", max_slice=4, buckets=8)
    assert got == pytest.approx(statistics.median(values))


def test_global_median_of_nothing_is_none(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_global_median(df, "v") is None


def test_median_is_independent_of_partitioning(spark):
    rows = [(f"g{i % 5}", float(i * 7 % 13)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v double")
    one = sorted(tuple(r) for r in exact_median(df.coalesce(1), "v", ["k"]).collect())
    many = sorted(tuple(r) for r in exact_median(df.repartition(17), "v", ["k"]).collect())
    assert one == many


def test_window_median_matches_grouped_median(spark):
    rng = random.Random(7)
    rows = [(f"g{rng.randint(0, 6)}", rng.choice([None, float(rng.randint(0, 9))]), rng.randint(1, 4)) for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, v double, n int")
    windowed = {(r["k"], r["v"], r["n"]): r["m"] for r in with_group_median(df, "v", ["k"], "m", weight="n").collect()}
    expected = {}
    for k, v, n in rows:
        expected.setdefault(k, []).extend([v] * n)
    for (k, _, _), m in windowed.items():
        want = brute_median(expected[k])
        assert (m is None and want is None) or m == pytest.approx(want)


@pytest.mark.parametrize(
    "values",
    [
        [float("inf"), 1.0, 2.0, 3.0, 4.0, 5.0, 6.0],
        [float("-inf"), float("-inf"), 1.0, 2.0, 7.0, 8.0, float("inf")],
        [float("inf")] * 3 + [1.0],
        [-1e308, 1e308, -1e308, 1e308, 0.0, 5.0, 6.0, 7.0, 1e307],
        [5e-324, 1e-323, 0.0, 1.5e-323, 2e-323, -5e-324, 2.5e-323],
        [1.0, 1.0000000000000002, 1.0000000000000004, 1.0000000000000007, 1e300, -1e300],
    ],
)
def test_both_routes_of_the_overall_median_agree(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    want = statistics.median(values)
    assert exact_global_median(df, "v") == pytest.approx(want)
    assert exact_global_median(df, "v", max_slice=1, buckets=3) == pytest.approx(want)
