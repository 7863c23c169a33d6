"""Cleaning laws: ordered deduplication, idempotence, casts and missing values."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelstat.operators.cleaning import cast_columns, dedup_by_key, drop_missing, fill_constants
from reelstat.plans import films
from tests.test_golden import ROWS, SCHEMA


def test_ordered_dedup_ignores_partitioning(spark):
    rows = [(i, i % 7 if i % 11 else None, f"t{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "o long, k long, t string")
    one = {r.k: r.o for r in dedup_by_key(df, ["k"], "o").collect()}
    shuffled = df.orderBy(F.rand(5)).repartition(13)
    two = {r.k: r.o for r in dedup_by_key(shuffled, ["k"], "o").collect()}
    assert one == two
    assert one[None] == 0 and one[3] == 3 and len(one) == 8


def test_dedup_keeps_whole_rows(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = dedup_by_key(df, ["movie_id"], "src_order")
    assert got.columns == df.columns
    first = got.where("movie_id = 1").first()
    assert tuple(first) == ROWS[0]
    again = dedup_by_key(got, ["movie_id"], "src_order")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))
    assert dedup_by_key(df, ["movie_id"]).count() == 7


def test_strict_cleaning_is_idempotent(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    once = films.clean_strict(df)
    readd = once.withColumn("src_order", F.monotonically_increasing_id()).select(
        "src_order", *once.columns).withColumn("year", F.col("year").cast("double"))
    twice = films.clean_strict(readd)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_first_copy_without_rating_drops_the_film(spark):
    rows = [(1, 9, "x", 2000.0, None, 1, 1, "g", "c", "d", "s"),
            (2, 9, "x", 2000.0, 8.0, 1, 1, "g", "c", "d", "s")]
    assert films.clean_strict(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_drop_fill_and_cast(spark):
    df = spark.createDataFrame([(1.9, "a", None), (float("nan"), None, "2.0"), (None, "", "x")],
                               "y double, g string, n string")
    assert drop_missing(df, ["y"]).count() == 1
    filled = fill_constants(df, {"g": "?"}).select("g").collect()
    assert [r.g for r in filled] == ["a", "?", ""]
    cast = cast_columns(df, {"y": "int", "n": "bigint"}).collect()
    assert [(r.y, r.n) for r in cast] == [(1, None), (None, 2), (None, None)]


def test_empty_input(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert films.clean_strict(empty).count() == 0
    assert films.median_year_exact(empty).first()[0] is None
    assert films.clean_impute(empty, 0.0).count() == 0
    prof = films.missing_blank(empty).collect()
    assert len(prof) == 11 and all(r.missing_ratio is None for r in prof)
    assert all(r.missing_pct is None for r in films.missing_empty(empty).collect())


def test_unknown_year_everywhere_stays_null(spark):
    rows = [(1, 1, "a", None, 5.0, 1, 1, "g", "c", "d", "s")]
    got = films.clean_impute(spark.createDataFrame(rows, SCHEMA), 0.01).first()
    assert got.year is None


def test_one_row_has_no_deviation(spark):
    rows = [(1, 1, "a", 2000.0, 5.0, 1, 1, "g", "c", "d", "s")]
    summary = {r.summary: r for r in films.strict_numeric_summary(
        films.clean_strict(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert summary["stddev"].year is None and summary["mean"].year == 2000.0
