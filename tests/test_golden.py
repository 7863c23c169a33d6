"""Eight hand-checked film records that exercise the details that are easy to get wrong.

Film 1 has two copies (the first wins), film 2 repeats a padded genre, film 3
has no genres and no votes, film 4 no year, film 5 no rating, film 6 a
trailing separator and no countries, film 7 the junk genre.
"""

from __future__ import annotations

import pytest

from reelstat.plans import films, traffic
from reelstat.operators.profiling import missing_profile

SCHEMA = ("src_order bigint, movie_id bigint, title string, year double, rating_score double, "
          "rating_count bigint, collect_count bigint, genres string, countries string, "
          "directors string, summary string")
ROWS = [
    (1, 1, "A", 1994.0, 9.0, 100, 10, "Drama/Crime", "US", "Ann", "x"),
    (2, 1, "A2", 1994.0, 1.0, 5, 1, "Comedy", "US", "Ann", "dup"),
    (3, 2, "B", 1999.0, 8.0, 300, 30, "Drama / Drama", "US/FR", "Ann/ Bo", None),
    (4, 3, "C", 2001.0, 7.0, 0, None, None, "FR", None, "y"),
    (5, 4, "D", None, 6.0, 50, 5, "Crime", "FR", "Bo", "z"),
    (6, 5, "E", 2005.0, None, 20, 2, "Drama", "US", "Bo", "z"),
    (7, 6, "F", 2005.0, 6.0, 200, 20, "Comedy/", None, "Bo", " "),
    (8, 7, "G", 1975.0, 5.0, 400, 40, "????", "US", "Cy", "w"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def strict(raw):
    return films.clean_strict(raw)


@pytest.fixture(scope="module")
def imputed(raw):
    return films.clean_impute(raw, relative_error=0.0)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_strict_cleaning_keeps_first_copy_and_drops_incomplete(raw, strict):
    assert sorted(r.title for r in strict.collect()) == ["A", "B", "C", "F", "G"]
    audit = films.cleaning_audit_strict(raw).first()
    assert (audit.rows_before, audit.rows_after, audit.rows_removed) == (8, 5, 3)
    c = strict.where("title = 'C'").first()
    assert (c.genres, c.directors, c.collect_count) == ("未知类型", "未知导演", None)
    assert dict(strict.dtypes)["year"] == "int"


def test_impute_fills_median_and_drops_missing_genres(imputed):
    got = {r.title: r.year for r in imputed.collect()}
    assert len(got) == 7 and "C" not in got
    assert got["D"] == 1999


def test_missing_profile_modes_differ_on_a_single_space(raw):
    blank = {r.field: r.missing_count for r in missing_profile(raw, "blank").collect()}
    empty = {r.field: r.missing_count for r in missing_profile(raw, "empty").collect()}
    assert blank["summary"] == 2 and empty["summary"] == 1
    assert blank["year"] == 1 and blank["rating_score"] == 1


def test_genre_ratings(strict):
    got = rows(films.genre_ratings(films.movie_genres(strict), min_count=1))
    assert got == [("Crime", 1, 9.0, 100.0), ("Drama", 3, 8.33, 233.0), ("Comedy", 1, 6.0, 200.0)]


def test_top_directors(strict):
    got = rows(films.top_directors(films.movie_directors(strict), min_count=1))
    assert got == [("Ann", 2, 8.5, 400), ("Bo", 2, 7.0, 500), ("Cy", 1, 5.0, 400)]


def test_recent_year_trend(strict):
    got = rows(films.recent_year_trend(strict))
    assert got == [(2005, 1, 6.0, 200), (2001, 1, 7.0, 0), (1999, 1, 8.0, 300), (1994, 1, 9.0, 100)]


def test_decade_top_genres(strict):
    got = rows(films.decade_top_genres(films.movie_genres(strict)))
    assert got == [(2000, "Comedy", 1, 6.0, 1), (1990, "Drama", 3, 8.33, 1), (1990, "Crime", 1, 9.0, 2)]


@pytest.mark.parametrize("exact", [False, True])
def test_weighted_rating(strict, exact):
    got = {r.title: (r.weighted_score, r.prior_votes)
           for r in films.weighted_rating(strict, exact=exact).collect()}
    assert got == {"A": (7.5, 300), "B": (7.5, 300), "F": (6.6, 300), "G": (5.857, 300)}
    order = [r.title for r in films.weighted_rating(strict, exact=exact).collect()]
    assert order == ["A", "B", "F", "G"]


def test_weighted_scores_lie_between_rating_and_prior(strict):
    for r in films.weighted_scores_all(strict).collect():
        lo, hi = sorted([r.rating_score, r.prior_mean])
        assert lo - 1e-12 <= r.weighted_score <= hi + 1e-12
        assert r.prior_mean == 7.0


def test_country_genre_lift(strict):
    got = rows(films.country_genre_lift(strict, 1, 1, 1))
    assert got == [("未知国家", "Comedy", 1, 1.0, 0.2, 5.0), ("FR", "Drama", 1, 1.0, 0.6, 1.67),
                   ("US", "Crime", 1, 0.3333, 0.2, 1.67), ("US", "Drama", 2, 0.6667, 0.6, 1.11)]


def test_lift_totals_count_pairs_and_shares_sum_to_one(strict):
    cells = films.lift_marginal_totals(strict).collect()
    per_country = {}
    for r in cells:
        per_country[r.country] = per_country.get(r.country, 0.0) + r.country_share
        assert r.total_cnt == 5
    assert all(abs(v - 1.0) < 1e-12 for v in per_country.values())
    us = {r.genre: r.country_cnt for r in cells if r.country == "US"}
    assert us == {"Drama": 3, "Crime": 3}


def test_genre_distribution_keeps_raw_tokens(imputed):
    got = rows(films.genre_distribution(imputed))
    assert got == [("Comedy", 2, 3.5), ("Crime", 2, 7.5), ("Drama", 2, 9.0), ("", 1, 6.0),
                   (" Drama", 1, 8.0), ("????", 1, 5.0), ("Drama ", 1, 8.0)]


def test_top_rated(imputed):
    assert [r.title for r in films.top_rated(imputed).collect()] == ["A", "B", "F", "D", "G", "A2", "E"]


def test_year_trend(imputed):
    got = rows(films.year_trend(imputed))
    assert got == [(1975, 1, 5.0), (1994, 2, 5.0), (1999, 2, 7.0), (2005, 2, 6.0)]


def test_genre_top_films(imputed):
    got = {}
    for r in films.genre_top_films(imputed, k=3).collect():
        got.setdefault(r.genre, []).append(r.title)
    assert got["Comedy"] == ["F", "A2"]
    assert got["Crime"] == ["A", "D"]
    assert got["Drama"] == ["A", "E"]
    assert all(len(v) == 1 for k, v in got.items() if k not in ("Comedy", "Crime", "Drama"))


def test_nan_rating_is_kept_by_imputing_means(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1, 1, "N", 2000.0, nan, 5, 1, "X", "US", "a", "s"),
                                (2, 2, "M", 2000.0, 7.0, 5, 1, "X", "US", "a", "s")], SCHEMA)
    imputed = films.clean_impute(df, 0.0)
    dist = films.genre_distribution(imputed).first()
    assert dist.movie_count == 2 and dist.avg_rating != dist.avg_rating
    assert films.top_rated(imputed).first().title == "N"
    assert films.clean_strict(df).count() == 1


def test_sql_over_registered_views(spark, strict):
    from reelstat.sources.tables import run_sql
    films.register_film_views(strict)
    got = run_sql(spark, """
        WITH per_genre AS (SELECT genre, COUNT(*) AS n FROM movie_genres GROUP BY genre)
        SELECT genre, n FROM per_genre WHERE n >= 1 ORDER BY n DESC, genre""").collect()
    assert [tuple(r) for r in got] == [("Drama", 3), ("Comedy", 1), ("Crime", 1)]
    assert run_sql(spark, "SELECT COUNT(*) FROM movies").first()[0] == 5
    assert run_sql(spark, "SELECT COUNT(*) FROM movie_directors").first()[0] == 5


def test_director_ratings_beside_their_genres(strict):
    got = sorted(rows(films.director_genre_ratings(strict, min_count=1)))
    assert got == [("Ann", "Crime", 1, 9.0, 9.0, 0.0), ("Ann", "Drama", 2, 8.5, 8.5, 0.0),
                   ("Bo", "Comedy", 1, 6.0, 6.0, 0.0), ("Bo", "Drama", 1, 8.0, 8.5, -0.5)]


def test_string_counts_break_ties_by_value(strict):
    assert rows(films.genre_string_counts(strict)) == [
        ("????", 1), ("Comedy/", 1), ("Drama / Drama", 1), ("Drama/Crime", 1), ("未知类型", 1)]
    assert rows(films.country_string_counts(strict)) == [("US", 2), ("FR", 1), ("US/FR", 1), ("未知国家", 1)]


def test_numeric_summary_skips_missing_values(strict):
    got = {r[0]: tuple(r)[1:] for r in films.strict_numeric_summary(strict).collect()}
    assert got["mean"] == (1994.8, 7.0, 200.0, 25.0)
    assert got["stddev"] == pytest.approx((138.2**0.5, 2.5**0.5, 25000**0.5, (500 / 3)**0.5))
    assert (got["min"], got["max"]) == ((1975.0, 5.0, 0.0, 10.0), (2005.0, 9.0, 400.0, 40.0))


def test_wide_statistics_of_imputed_records(imputed):
    got = films.imputed_stats(imputed).first()
    assert got.asDict() == pytest.approx({
        "rating_score_mean": 35 / 6, "year_mean": 13971 / 7, "rating_score_std": (233 / 30)**0.5,
        "year_std": (4402 / 42)**0.5, "rating_score_min": 1.0, "year_min": 1975, "rating_score_max": 9.0,
        "year_max": 2005})


def test_daily_visits_and_arrival_lags(spark):
    # Request lines made up for this test: 2 is delivered twice, 3 arrives the next day, 4 failed.
    lines = [(1, "2025-06-01 10:00:00", "2025-06-01 10:00:00.5", "/api/counter", 200),
             (2, "2025-06-01 23:59:59", "2025-06-02 00:00:00", "/api/counter", 200),
             (2, "2025-06-01 23:59:59", "2025-06-02 09:00:00", "/api/counter", 200),
             (3, "2025-06-02 08:00:00", "2025-06-03 08:00:00", "/api/counter", 200),
             (4, "2025-06-02 08:00:00", "2025-06-02 08:00:00", "/api/counter", 500),
             (5, "2025-06-02 08:00:00", "2025-06-02 08:00:00", "/api/counter/", 200)]
    hits = spark.createDataFrame(lines, "hit_id bigint, hit_at string, received_at string, route string, status int")
    hits = hits.withColumns({c: hits[c].cast("timestamp_ntz") for c in ("hit_at", "received_at")})
    assert [(str(r.day), r.visits, r.running_visits) for r in traffic.visit_daily_counts(hits).collect()] == [
        ("2025-06-01", 2, 2), ("2025-06-02", 1, 3)]
    lags = traffic.arrival_lag_profile(hits).collect()
    assert sum(r.lines for r in lags) == 6 and lags[-1].max_lag_seconds == 86400.0
    assert (lags[0].lines, lags[0].share, lags[0].max_lag_seconds) == (3, 0.5, 0.5)
