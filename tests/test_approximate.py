"""Jobs whose result is open within a stated bound, checked by brute force on the tables."""

from __future__ import annotations

import math

from reelstat import jobs


def _rank_window(values, v):
    ordered = sorted(values)
    return ordered.index(v) + 1, len(ordered) - ordered[::-1].index(v)


def test_dedup_any_returns_whole_records(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/film_records.parquet")
    got = jobs.dedup_any_by_key(spark, sf001)
    by_order = {r.src_order: tuple(r) for r in raw.collect()}
    rows = [tuple(r) for r in got.collect()]

    def same(a, b):
        return all(x == y or (x != x and y != y) for x, y in zip(a, b))
    assert all(same(r, by_order[r[0]]) for r in rows)
    keys = [r[1] for r in rows]
    assert len(keys) == len(set(keys)) == len({r[1] for r in by_order.values()})


def test_median_year_approx_within_one_percent(spark, sf001):
    years = [r.year for r in spark.read.parquet(f"{sf001}/film_records.parquet").collect()
             if r.year is not None and not math.isnan(r.year)]
    got = jobs.median_year_approx(spark, sf001).first().median_year
    assert float(got) in set(years)
    lo, hi = _rank_window(years, float(got))
    target, slack = math.ceil(len(years) / 2), 0.01 * len(years)
    assert lo - slack <= target <= hi + slack


def test_vote_prior_approx_within_bound_and_used_by_weighted_rating(spark, sf001):
    strict = jobs.clean_strict(spark, sf001)
    votes = [r.rating_count for r in strict.collect() if r.rating_count and r.rating_count > 0]
    p75 = jobs.vote_percentile_approx(spark, sf001).first().p75
    lo, hi = _rank_window(votes, p75)
    target, slack = math.ceil(0.75 * len(votes)), math.ceil(len(votes) / 10000)
    assert lo - slack <= target <= hi + slack
    top = jobs.weighted_rating(spark, sf001).collect()
    assert len(top) == 15 and {r.prior_votes for r in top} == {p75}
    scores = [r.weighted_score for r in top]
    assert scores == sorted(scores, reverse=True)
