"""Plan shape: the properties that keep the jobs fast on large inputs.

No Python runs per row, scans read only the columns a job needs, a
missing-value profile scans once, top-k per group limits before its
shuffle, deduplication aggregates instead of windowing over the key, and
lift counts cells without a distinct aggregation.
"""

from __future__ import annotations

import re

import pytest

from reelstat import jobs
from reelstat.plans import films
from reelstat.operators.profiling import missing_profile
from reelstat.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas")
JOB_NAMES = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
             and getattr(getattr(jobs, n), "__module__", "") == "reelstat.jobs"
             and n not in ("visit_counter_stream", "strict_report", "imputing_report",
                           "strict_report_csv", "imputing_report_csv")]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_in_plans(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES), name


def read_schemas(text: str) -> list[str]:
    """The column lists of the Parquet scans in a plan."""
    return re.findall(r"FileScan parquet \[([^\]]*)\]", text)


def test_scans_read_only_needed_columns(spark, sf0001):
    for job in (jobs.genre_ratings, jobs.country_genre_lift, jobs.top_directors,
                jobs.weighted_rating, jobs.year_trend, jobs.cleaning_audit_strict):
        schemas = read_schemas(plan(job(spark, sf0001)))
        assert schemas, job.__name__
        for s in schemas:
            assert "summary" not in s, (job.__name__, s)


def test_missing_profile_scans_once(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/film_records.parquet")
    text = plan(missing_profile(raw, "blank"))
    assert text.count("FileScan parquet") == 1


def test_top_k_per_group_limits_before_the_shuffle(spark, sf0001):
    text = plan(jobs.genre_top_films(spark, sf0001))
    assert "WindowGroupLimit" in text


def test_dedup_aggregates_rather_than_windows(spark, sf0001):
    text = plan(films.clean_strict(read_table(spark, sf0001, jobs.FILMS)))
    assert "Window" not in text and "Aggregate" in text


def test_lift_cells_without_distinct_aggregation(spark, sf0001):
    text = plan(jobs.country_genre_lift(spark, sf0001))
    assert "count(distinct" not in text.lower()
    raw = spark.read.parquet(f"{sf0001}/film_records.parquet")
    general = films.lift_totals(films.clean_strict(raw), unique_films=False)
    assert "count(distinct" in plan(general).lower() or "partial_count(distinct" in plan(general).lower()


def test_numeric_deduplication_never_sorts(spark, sf001):
    from reelstat import jobs

    for job in (jobs.cleaning_audit_strict, jobs.recent_year_trend):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "SortAggregate" not in plan
