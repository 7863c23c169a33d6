"""Exact percentiles against a brute-force sort; approximate ones within their rank bound."""

from __future__ import annotations

import math
import random

import pytest

from reelstat.operators.quantiles import approx_percentile, exact_percentile


def brute(values, p):
    known = sorted(v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v)))
    if not known:
        return None
    return known[max(1, math.ceil(p * len(known))) - 1]


CASES = {
    "skewed": [5] * 300 + list(range(1000)) + [None] * 7,
    "one_value": [42],
    "two_values": [1, 2],
    "wide_range": [0, 10**9, 3, 3, 3, 999_999_999],
    "negative": [-5, -1, -3, 0, 2],
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("p", [0.5, 0.75, 0.01, 1.0])
def test_exact_percentile_matches_sorting(spark, name, p):
    values = CASES[name]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    assert exact_percentile(df, "v", p).first()[0] == brute(values, p)


def test_exact_percentile_random_doubles_with_nan(spark):
    rng = random.Random(7)
    values = [round(rng.gauss(0, 100), 1) for _ in range(3000)] + [float("nan")] * 5 + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    for p in (0.5, 0.75, 0.9):
        assert exact_percentile(df, "v", p).first()[0] == brute(values, p)


def test_exact_percentile_heavy_tail_and_ties(spark):
    rng = random.Random(5)
    values = [int(rng.paretovariate(0.8)) for _ in range(5000)] + [10**12] + [7] * 2000
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(7)
    for p in (0.5, 0.75, 0.99, 0.001):
        assert exact_percentile(df, "v", p).first()[0] == brute(values, p)


def test_exact_percentile_of_extreme_doubles(spark):
    close = [1.0 + i * 2.0**-52 for i in range(200)]
    values = [*close, -0.0, 0.0, 5e-324, -5e-324, 1.7e308, -1.7e308, math.inf, -math.inf]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(3)
    for p in (0.0, 0.01, 0.02, 0.3, 0.5, 0.97, 0.99, 1.0):
        assert exact_percentile(df, "v", p).first()[0] == brute(values, p)


def test_exact_percentile_of_huge_whole_numbers(spark):
    values = [2**62 + i for i in range(100)] + [-(2**62) - i for i in range(50)]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(3)
    for p in (0.1, 0.5, 0.9):
        assert exact_percentile(df, "v", p).first()[0] == brute(values, p)


def test_exact_percentile_reads_its_column_once(spark, sf001):
    films = spark.read.parquet(f"{sf001}/film_records.parquet")
    found = exact_percentile(films, "rating_count", 0.75)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert "approx" not in plan and "ReusedExchange" in final


def test_exact_percentile_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "v double")
    assert exact_percentile(df, "v", 0.5).first()[0] is None
    assert approx_percentile(df, "v", 0.5).first()[0] is None


def test_approx_percentile_within_rank_bound(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 50_000) for _ in range(20_000)]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(4)
    ordered = sorted(values)
    n = len(values)
    for p, acc in ((0.75, 10000), (0.5, 100)):
        got = approx_percentile(df, "v", p, acc).first()[0]
        assert got in set(values)
        target = math.ceil(p * n)
        lo = ordered.index(got) + 1
        hi = n - ordered[::-1].index(got)
        slack = math.ceil(n / acc)
        assert lo - slack <= target <= hi + slack
