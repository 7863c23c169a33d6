"""Similar films and rating estimates, on films made up for these tests."""

from __future__ import annotations

import random
from statistics import pstdev

import pytest

from reelstat.plans import estimates, insights

SCHEMA = "movie_id bigint, title string, rating_count bigint, genres string, countries string, directors string"


@pytest.mark.parametrize("most_traits", [12, 3])
def test_similar_films_equal_brute_force(spark, monkeypatch, most_traits):
    monkeypatch.setattr(insights, "SUBSET_TRAITS", most_traits)
    draw = random.Random(4)

    def some(names, most):
        return "/".join(draw.choices(names, k=draw.randint(0, most)))

    rows = [(i, f"t{i}", draw.choice([None, 1, 5, 9]), some("abcde", 3), some("xy", 2), some("klmnopqr", 2)) for i in range(120)]
    got = {}
    for r in insights.similar_films(spark.createDataFrame(rows + [(None, "no key", 1, "a", "x", "k")], SCHEMA)).collect():
        got.setdefault(r.movie_id, {})[r.rank] = (r.similar_id, r.similar_title, r.similarity)
    traits = {r[0]: {(i, t) for i, names in enumerate(r[3:]) for t in names.split("/") if t} for r in rows}
    votes = {r[0]: -1 if r[2] is None else r[2] for r in rows}
    for a in traits:
        near = {b: len(traits[a] & traits[b]) / len(traits[a] | traits[b]) for b in traits if b != a and traits[a] & traits[b]}
        first = sorted(near, key=lambda b: (-near[b], -votes[b], b))[:10]
        assert got.get(a, {}) == {i: (b, f"t{b}", near[b]) for i, b in enumerate(first, 1)}


def test_similar_films_are_found_without_broadcasts(spark):
    # A kept table is small on disk, but the trait sets made from it are not: they would fill the driver's memory.
    rows = [(i, f"t{i}", i, "a/b/c", "x/y", f"k{i % 3}") for i in range(30)]
    found = insights.similar_films(spark.createDataFrame(rows, SCHEMA))
    assert len(found.collect()) == 300
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


RAW = ("src_order bigint, movie_id bigint, title string, year double, rating_score double, rating_count bigint, "
       "collect_count bigint, genres string, countries string, directors string")


def test_ratings_are_estimated_from_the_other_attributes(spark):
    draw = random.Random(8)
    worth = {name: draw.uniform(-1.5, 1.5) for name in "abcdefgh"}
    rows = []
    for i in range(1200):
        genres = draw.sample(sorted(worth), draw.randint(1, 3))
        rating = None if i % 10 == 0 else 5 + sum(worth[g] for g in genres)
        rows.append((i, i, f"t{i}", float(draw.randint(1950, 2020)), rating, draw.randint(0, 99), None, " / ".join(genres), "x", None))
    table = spark.createDataFrame(rows + [(5000, 1, "later", None, 0.0, 1, 1, "a", None, None)], RAW)
    got = {r.movie_id: r for r in estimates.rating_estimates(table).collect()}
    assert len(got) == 1200 and all(0 <= r.estimated_rating <= 10 for r in got.values())
    known = [r for r in got.values() if r.rating_score is not None]
    error = (sum((r.estimated_rating - r.rating_score) ** 2 for r in known) / len(known)) ** 0.5
    assert error < 0.3 * pstdev(r.rating_score for r in known)
    # A film's own rating changes nothing in its own estimate.
    changed = [r if r[1] != 7 else (*r[:4], 0.0, *r[5:]) for r in rows]
    again = {r.movie_id: r for r in estimates.rating_estimates(spark.createDataFrame(changed, RAW)).collect()}
    assert again[7].estimated_rating == pytest.approx(got[7].estimated_rating, abs=1e-9)


def test_estimates_of_very_few_ratings(spark):
    rows = [(i, i, "t", None, r, None, None, None, None, None) for i, r in enumerate([4.0, 8.0, None, float("nan")])]
    for n, want in ((1, 0), (2, 2), (4, 4)):
        got = estimates.rating_estimates(spark.createDataFrame(rows[:n], RAW)).collect()
        assert len(got) == n and sum(r.estimated_rating is not None for r in got) == want
    got = {r.movie_id: r.estimated_rating for r in got}
    assert got[0] == pytest.approx(8.0) and got[1] == pytest.approx(4.0)
    assert estimates.rating_estimates(spark.createDataFrame([], RAW)).count() == 0
