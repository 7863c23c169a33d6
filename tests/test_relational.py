"""Top-k operators and table helpers, on a small built table."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelstat.operators.relational import top_k, top_k_per_group
from reelstat.sources.tables import from_rows, literal_frame, preview, register_views, run_sql

ROWS = [("a", 1, 10.0), ("a", 2, None), ("b", 1, 5.0), ("b", 1, 7.0), (None, 3, 1.0), ("c", None, 2.0)]
COLS = ["g", "k", "x"]


def frame(spark):
    return from_rows(spark, ROWS, "g string, k long, x double")


def test_top_k(spark):
    df = frame(spark)
    assert [r.x for r in top_k(df, [F.desc_nulls_last("x")], 2).collect()] == [10.0, 7.0]
    best = top_k_per_group(df.where("x is not null"), ["g"], [F.desc("x")], 1).collect()
    assert sorted((r.g or "", r.x, r.rn) for r in best) == [("", 1.0, 1), ("a", 10.0, 1), ("b", 7.0, 1), ("c", 2.0, 1)]


def test_views_preview_and_literals(spark):
    df = frame(spark)
    register_views(small=df)
    assert run_sql(spark, "SELECT count(*) FROM small WHERE g IS NULL").first()[0] == 1
    assert [r.x for r in preview(df, ["x"], n=2, order_by=F.asc_nulls_last("x")).collect()] == [1.0, 2.0]
    assert literal_frame(spark, a=1, b="z").first().asDict() == {"a": 1, "b": "z"}
