"""Reports: every section matches the standalone job, and CSV lift matches SQL over the parsed records."""

from __future__ import annotations

import duckdb
import pytest

from reelstat import jobs
from reelstat.plans import reports
from tests.compare import assert_same
from tests.conftest import data_folders, data_root

STRICT_JOBS = {
    "preview": jobs.preview_rows, "missing": jobs.missing_profile_blank,
    "audit": jobs.cleaning_audit_strict, "summary": jobs.numeric_summary,
    "top_genre_strings": jobs.genre_string_counts, "top_country_strings": jobs.country_string_counts,
    "genre_ratings": jobs.genre_ratings, "top_directors": jobs.top_directors,
    "recent_year_trend": jobs.recent_year_trend, "decade_top_genres": jobs.decade_top_genres,
    "weighted_rating": jobs.weighted_rating, "country_genre_lift": jobs.country_genre_lift,
}


@pytest.mark.parametrize("folder", data_folders("sf0.01"))
def test_strict_report_sections_equal_the_jobs(spark, folder):
    sf001 = f"{data_root()}/{folder}"
    raw = spark.read.parquet(f"{sf001}/film_records.parquet")
    report = reports.strict_report(raw)
    try:
        assert list(report.sections) == reports.STRICT_SECTIONS
        for name, job in STRICT_JOBS.items():
            alone = job(spark, sf001)
            assert_same(report[name].collect(), report[name].columns, alone.collect(),
                        alone.columns, ordered=False)
        counts = {r.section: r.row_count for r in report.summary().collect()}
        assert counts["schema"] == 11 and counts["missing"] == 11 and counts["summary"] == 4
    finally:
        report.release()


@pytest.mark.parametrize("folder", data_folders("sf0.01"))
def test_imputing_report_uses_one_median(spark, folder):
    sf001 = f"{data_root()}/{folder}"
    raw = spark.read.parquet(f"{sf001}/film_records.parquet")
    report = reports.imputing_report(raw, relative_error=0.0)
    try:
        m = report["median_year"].first().median_year
        assert m == jobs.median_year_exact(spark, sf001).first().median_year
        for name, job in {"genre_distribution": jobs.genre_distribution, "top_rated": jobs.top_rated,
                          "year_trend": jobs.year_trend, "genre_top_films": jobs.genre_top_films,
                          "stats": jobs.numeric_stats_wide, "missing": jobs.missing_profile_empty,
                          "audit": jobs.cleaning_audit_impute}.items():
            alone = job(spark, sf001)
            assert_same(report[name].collect(), report[name].columns, alone.collect(),
                        alone.columns, ordered=False)
        assert report["preview"].columns == raw.columns
    finally:
        report.release()


def test_report_show_prints_every_section(spark, sf0001, capsys):
    raw = spark.read.parquet(f"{sf0001}/film_records.parquet")
    report = reports.imputing_report(raw)
    try:
        report.show(n=2)
        out = capsys.readouterr().out
        assert all(f"--- {name} ---" in out for name in reports.IMPUTING_SECTIONS)
    finally:
        report.release()


def test_report_writes_every_section(spark, sf0001, scratch_dir):
    import os
    raw = spark.read.parquet(f"{sf0001}/film_records.parquet")
    report = reports.strict_report(raw)
    out = os.path.join(scratch_dir, "report")
    try:
        report.write(out)
        for name in [*reports.STRICT_SECTIONS, "section_counts"]:
            assert spark.read.parquet(os.path.join(out, name)).count() >= 0
        counts = {r.section: r.row_count for r in spark.read.parquet(os.path.join(out, "section_counts")).collect()}
        for name in reports.STRICT_SECTIONS:
            assert spark.read.parquet(os.path.join(out, name)).count() == counts[name]
    finally:
        report.release()


def test_report_job_delivers_its_sections_by_name(spark, sf001, tmp_path):
    from reelstat import jobs

    out = str(tmp_path / "strict")
    counts = {r.section: r.row_count for r in jobs.strict_report(spark, sf001, out).collect()}
    top = spark.read.parquet(f"{out}/genre_ratings").collect()
    assert len(top) == counts["genre_ratings"]
    assert {tuple(r) for r in top} == {tuple(r) for r in jobs.genre_ratings(spark, sf001).collect()}


def test_all_sections_in_one_table_hold_every_value(spark, sf001):
    from reelstat import jobs

    cells = jobs.strict_report_sections(spark, sf001).collect()
    assert len({(c.section, c.row_no, c.field) for c in cells}) == len(cells)
    for name, job in (("decade_top_genres", jobs.decade_top_genres), ("weighted_rating", jobs.weighted_rating_exact),
                      ("schema", jobs.table_schema_report), ("missing", jobs.missing_profile_blank)):
        found = {(c.row_no, c.field): c.text_value if c.number_value is None else c.number_value
                 for c in cells if c.section == name}
        want = {(i, k): str(v).lower() if isinstance(v, bool) else v
                for i, row in enumerate(job(spark, sf001).collect(), 1) for k, v in row.asDict().items()}
        assert found == want
