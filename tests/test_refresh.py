"""Catalogue and exports together, on small files made up for these tests."""

from __future__ import annotations

from datetime import datetime

from reelstat import presets as P
from reelstat.plans import refresh

HEADER = "movie_id,title,year,rating_score,rating_count,collect_count,genres,countries,directors"
EARLY, LATE = datetime(2025, 6, 1), datetime(2025, 7, 1)


def _inputs(spark):
    files = "file_id bigint, dialect string, exported_at timestamp_ntz, body string"
    first = spark.createDataFrame([
        (1, "lines", EARLY, f"{HEADER}\n1,Old,1990,5.0,10,1,a,b,c\n3,New,2000,6.0,1,1,a,b,c\n"),
        (2, "lines", LATE, f"{HEADER}\n1,Tie,1991,7.5,20,,a,b,c\n1,Later,1992,1.0,1,1,a,b,c\n,Lost,,,,,,,\n"),
    ], files)
    second = spark.createDataFrame([
        (1, "multiline", LATE, f"{HEADER},summary\n1,Second source,1993,2.0,2,2,a,b,c,s\n2,Two,,NaN,7,1,,b,c,s\n"),
    ], files)
    films = spark.createDataFrame([
        (2, 1, "One again", 1980.0, 9.9, 99, 9, "g", "h", "i", "late copy"),
        (1, 1, "One", 1980.0, 7.0, 15, 9, "g", "h", "i", "text"),
        (3, 2, "Two", 1985.0, 8.0, None, 9, "g", "h", "i", None),
        (4, None, "Lost", 1985.0, 8.0, 1, 9, "g", "h", "i", None),
        (5, 4, "Four", float("nan"), None, 1, 9, "g", "h", "i", None),
    ], "src_order bigint, movie_id bigint, title string, year double, rating_score double, "
       "rating_count bigint, collect_count bigint, genres string, countries string, directors string, summary string")
    return films, [first, second]


def test_drift_compares_newest_export_with_first_record(spark):
    films, sources = _inputs(spark)
    rows = sorted(tuple(r) for r in refresh.catalog_drift(films, sources).collect())
    assert rows == [(1, "One", 7.0, 7.5, 0.5, 15, 20, 5), (2, "Two", 8.0, None, None, None, 7, None)]


def test_merged_catalog_prefers_exported_values(spark):
    films, sources = _inputs(spark)
    records = refresh.exported_records(sources)
    merged = {r.movie_id: r for r in refresh.merged_catalog(films, records).collect()}
    assert {k: r.source for k, r in merged.items()} == {1: "both", 2: "both", 3: "export", 4: "catalog"}
    assert (merged[1].title, merged[1].year, merged[1].collect_count, merged[1].summary) == ("Tie", 1991.0, 9, "text")
    assert (merged[2].year, merged[2].rating_score, merged[2].genres) == (1985.0, 8.0, "g")
    assert merged[4].year is None
    lost = refresh.without_key(films, records).collect()
    assert sorted((r.source, r[P.TITLE]) for r in lost) == [("catalog", "Lost"), ("export", "Lost")]


def test_genre_ratings_beside_the_catalog(spark):
    films, sources = _inputs(spark)
    got = sorted(tuple(r) for r in refresh.genre_ratings_beside_catalog(films, sources, min_count=1).collect())
    # Film 1 counts with its newest record, film 2 lacks a year there, film 3 is not in the catalogue.
    assert got == [("a", 2, 6.75, 11.0, 1, 7.5, 7.0)]


def test_lost_films_and_who_has_a_complete_record(spark):
    films, sources = _inputs(spark)
    more = spark.createDataFrame([
        (6, 3, "Three", None, 7.0, 1, 1, "g", "h", "i", None),
        (7, 5, "Five", None, None, 1, 1, "g", "h", "i", None),
        (8, 5, "Five again", 1999.9, float("nan"), 1, 1, "g", "h", "i", None),
        (10, 5, "Five last", 1950.0, 3.0, 1, 1, "g", "h", "i", None),
        (9, 5, "Five whole", 1999.9, 4.0, 1, 1, "g", "h", "i", None),
    ], films.schema)
    got = sorted(tuple(r) for r in refresh.lost_films(films.unionByName(more), sources).collect())
    assert got == [(3, "Three", True, False, "export", 2000, 6.0), (4, "Four", True, True, None, None, None),
                   (5, "Five", True, True, "catalog", 1999, 4.0)]
