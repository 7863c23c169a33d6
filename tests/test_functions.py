"""Scalar functions: splitting, trimming, exact rounding, percentages and number parsing."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelstat.functions import (
    exact_mean_rounded,
    floor_bucket,
    format_percent,
    parse_number,
    ratio,
    rounded_ratio,
    split_tokens,
    split_trimmed,
    trim_token,
)


def test_split_keeps_empty_tokens_and_null(spark):
    df = spark.createDataFrame([("a//b/",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(split_tokens("s")).collect()]
    assert got == [["a", "", "b", ""], [""], None]


def test_split_trimmed_equals_trimming_each_piece(spark):
    values = ["a / b", " / a", "a  ", "", "   ", "x /y/ z / ", "a\t/ b"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    fast = [r[0] for r in df.select(split_trimmed("s")).collect()]
    slow = [[p.strip(" ") for p in v.split("/")] for v in values]
    assert fast == slow


def test_trim_modes(spark):
    # U+00A0 and U+3000 padding, a tab and a line break.
    df = spark.createDataFrame([(" 剧情　",), ("\tx \n",), (" y ",)], "s string")
    space = [r[0] for r in df.select(trim_token("s", "space")).collect()]
    uni = [r[0] for r in df.select(trim_token("s", "unicode")).collect()]
    assert space == [" 剧情　", "\tx \n", "y"]
    assert uni == ["剧情", "x", "y"]


def test_rounded_ratio_rounds_exact_halves_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 200), (2, 3), (0, 5), (5, 0)], "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio("a", "b", 2)).collect()]
    assert got == [0.13, 0.01, 0.67, 0.0, None]


def test_exact_mean_of_one_decimal_values(spark):
    # One-decimal values whose mean lies exactly halfway: 1.025 and 1.05.
    df = spark.createDataFrame([(1.0,), (1.1,), (1.0,), (1.0,), (None,)], "x double")
    assert df.agg(exact_mean_rounded("x", 2)).first()[0] == 1.03
    halves = spark.createDataFrame([(1.0,), (1.1,)] * 4, "x double")
    assert halves.agg(exact_mean_rounded("x", 1)).first()[0] == 1.1
    empty = spark.createDataFrame([(None,)], "x double")
    assert empty.agg(exact_mean_rounded("x", 2)).first()[0] is None


def test_exact_mean_with_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    v = df.agg(exact_mean_rounded("x", 2, keep_nan=True)).first()[0]
    assert v != v


def test_format_percent(spark):
    df = spark.createDataFrame([(1, 8), (0, 3), (1, 3), (2, 3), (3, 3), (1, 0)], "a long, b long")
    got = [r[0] for r in df.select(format_percent("a", "b")).collect()]
    assert got == ["12.50%", "0.00%", "33.33%", "66.67%", "100.00%", None]


def test_ratio_and_buckets(spark):
    df = spark.createDataFrame([(5, 0, 1994), (1, 4, 2000)], "a long, b long, y int")
    got = df.select(ratio("a", "b"), floor_bucket("y")).collect()
    assert [tuple(r) for r in got] == [(None, 1990), (0.25, 2000)]


def test_parse_number(spark):
    texts = ["1994", "1994.0", " 1994", "1994.9", "NA", "未知", "", "NaN", "x", None, "-3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_number("t", "double").alias("d"), parse_number("t", "bigint").alias("b")).collect()
    doubles = [r.d for r in got]
    assert doubles[:4] == [1994.0, 1994.0, 1994.0, 1994.9]
    assert doubles[4:7] == [None, None, None] and doubles[7] != doubles[7]
    assert doubles[8:] == [None, None, -3.0]
    assert [r.b for r in got] == [1994, 1994, 1994, 1994, None, None, None, None, None, None, -3]


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("a / b",)], "s string")
    plan = df.select(split_trimmed("s"), trim_token("s", "unicode"), parse_number("s"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "Python" not in plan and F is not None


def test_format_percent_of_a_ratio(spark):
    df = spark.createDataFrame([(0.125,), (0.0,), (None,)], "r double")
    assert [r[0] for r in df.select(format_percent("r")).collect()] == ["12.50%", "0.00%", None]
