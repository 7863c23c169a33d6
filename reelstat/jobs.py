"""Ready-to-run jobs: each takes a session and the folder holding the tables.

The folder holds ``film_records.parquet`` (raw catalogue records),
``catalog_exports.parquet`` (exported CSV files, one per row) and
``visit_hits.parquet`` (the web front end's request log). Every job reads
only the columns it needs and returns a lazy DataFrame.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat import presets as P
from reelstat.operators.cleaning import dedup_by_key
from reelstat.plans import estimates, films, insights, intake, refresh, reports, traffic
from reelstat.session import checkpoint_root, keep, scratch_path
from reelstat.sources.csv import LINES_COLUMNS, exported_csv_schema, exported_films
from reelstat.sources.tables import read_table, schema_report
from reelstat.streaming.visits import hourly_visit_counts, run_hourly_visits, run_visit_counter, visit_count

FILMS = "film_records"
EXPORTS = "catalog_exports"
RECRAWLS = "recrawl_exports"
HITS = "visit_hits"

# Records of the exported files are ordered by file, then position in the file.
CSV_ORDER = ["file_id", "record_no"]


def _raw(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, FILMS, list(columns) or None)


def _strict(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    raw = _raw(spark, folder, P.ORDER_COLUMN, P.KEY, P.YEAR, P.RATING, *columns)
    return films.clean_strict(raw, P.ORDER_COLUMN, columns=[P.KEY, *columns])


def _imputed(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    raw = _raw(spark, folder, P.ORDER_COLUMN, P.YEAR, P.GENRES, *columns)
    return films.clean_impute(raw, relative_error=0.0)


def _export_films(spark: SparkSession, folder: str, dialect: str) -> DataFrame:
    return exported_films(read_table(spark, folder, EXPORTS), dialect)


# ---------------------------------------------------------------- cleaning

def clean_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The strict film table: one row per film (first copy), year and rating known.

    Computed once and kept, so every analysis of it reads the result.
    """
    return keep(films.clean_strict(_raw(spark, folder)), "strict-films").df


def clean_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with genres; missing years filled with the exact lower median year.

    Computed once and kept, so every analysis of it reads the result.
    """
    return keep(films.clean_impute(_raw(spark, folder), relative_error=0.0), "imputed-films").df


def movie_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Film-to-genre bridge of the strict table."""
    return films.movie_genres(_strict(spark, folder, P.TITLE, P.VOTES, P.COLLECTS, P.GENRES))


def movie_directors(spark: SparkSession, folder: str) -> DataFrame:
    """Film-to-director bridge of the strict table."""
    return films.movie_directors(_strict(spark, folder, P.TITLE, P.VOTES, P.DIRECTORS))


def dedup_first_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest exported record of each film, whole and unchanged."""
    return dedup_by_key(_raw(spark, folder), [P.KEY], P.ORDER_COLUMN)


def dedup_any_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Any one whole record of each film."""
    return dedup_by_key(_raw(spark, folder), [P.KEY])


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five records in export order, with the columns the strict job shows."""
    return films.preview_rows(_raw(spark, folder, P.ORDER_COLUMN, *P.PREVIEW_COLUMNS))


def table_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the raw film table: position, name, type and nullability."""
    return schema_report(_raw(spark, folder))


def cleaning_audit_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Record counts before and after strict cleaning."""
    return films.cleaning_audit_strict(_raw(spark, folder, P.ORDER_COLUMN, P.KEY, P.YEAR, P.RATING))


def cleaning_audit_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Record counts before and after imputing cleaning."""
    return films.cleaning_audit_impute(_raw(spark, folder, P.GENRES))


# ------------------------------------------------------- imputing analyses

def genre_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean rating of every raw genre token of the imputing table."""
    return films.genre_distribution(_imputed(spark, folder, P.RATING))


def top_rated(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-rated records of the imputing table."""
    return films.top_rated(_imputed(spark, folder, P.TITLE, P.RATING))


def year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean rating of every year of the imputing table."""
    return films.year_trend(_imputed(spark, folder, P.RATING))


def genre_top_films(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-rated records of each raw genre token."""
    return films.genre_top_films(_imputed(spark, folder, P.TITLE, P.RATING))


def numeric_stats_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, deviation, minimum and maximum of rating and year after imputing."""
    return films.imputed_stats(_imputed(spark, folder, P.RATING))


def median_year_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median year of all records (rank error 1%)."""
    return films.median_year_approx(_raw(spark, folder, P.YEAR))


def median_year_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower median year of all records."""
    return films.median_year_exact(_raw(spark, folder, P.YEAR))


# ----------------------------------------------------------- profiling

def missing_profile_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per raw column, blanks included."""
    return films.missing_blank(_raw(spark, folder))


def missing_profile_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per raw column, NULL or empty only, as percentages."""
    return films.missing_empty(_raw(spark, folder))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, stddev, min and max of the four numbers of the strict table."""
    return films.strict_numeric_summary(_strict(spark, folder, P.VOTES, P.COLLECTS))


def genre_string_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most frequent whole genre strings of the strict table."""
    return films.genre_string_counts(_strict(spark, folder, P.GENRES))


def country_string_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most frequent whole country strings of the strict table."""
    return films.country_string_counts(_strict(spark, folder, P.COUNTRIES))


# ------------------------------------------------------- strict analyses

def genre_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Best-rated genres with at least 100 film rows."""
    return films.genre_ratings(films.movie_genres(_strict(spark, folder, P.VOTES, P.GENRES)))


def top_directors(spark: SparkSession, folder: str) -> DataFrame:
    """Best-rated directors with at least five film rows."""
    return films.top_directors(films.movie_directors(_strict(spark, folder, P.VOTES, P.DIRECTORS)))


def director_genre_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Which directors rate above or below the genres they work in."""
    return films.director_genre_ratings(_strict(spark, folder, P.GENRES, P.DIRECTORS))


def recent_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, mean rating and votes of the latest twenty years from 1980 on."""
    return films.recent_year_trend(_strict(spark, folder, P.VOTES))


def decade_top_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Three most frequent genres per decade."""
    return films.decade_top_genres(films.movie_genres(_strict(spark, folder, P.GENRES)))


def vote_percentile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 75th percentile of votes among rated strict films."""
    return films.vote_percentile(_strict(spark, folder, P.VOTES), exact=False)


def vote_percentile_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 75th percentile of votes among rated strict films."""
    return films.vote_percentile(_strict(spark, folder, P.VOTES), exact=True)


def weighted_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Top 15 films by vote-weighted rating, approximate prior."""
    return films.weighted_rating(_strict(spark, folder, P.TITLE, P.VOTES))


def weighted_rating_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Top 15 films by vote-weighted rating, exact prior."""
    return films.weighted_rating(_strict(spark, folder, P.TITLE, P.VOTES), exact=True)


def weighted_scores_all(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded vote-weighted score of every rated strict film."""
    return films.weighted_scores_all(_strict(spark, folder, P.TITLE, P.VOTES))


def country_genre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every country-genre pair listed by each strict film."""
    return films.country_genre_pairs(_strict(spark, folder, P.GENRES, P.COUNTRIES))


def lift_marginal_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every country-genre cell with totals, shares and lift, before thresholds."""
    return films.lift_marginal_totals(_strict(spark, folder, P.GENRES, P.COUNTRIES))


def country_genre_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 country-genre cells by rounded lift."""
    return films.country_genre_lift(_strict(spark, folder, P.GENRES, P.COUNTRIES))


def lift_unrounded(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 cells by unrounded lift with Unicode trimming and totals."""
    raw = _raw(spark, folder, P.ORDER_COLUMN, P.KEY, P.YEAR, P.RATING, P.GENRES, P.COUNTRIES)
    return films.lift_unrounded(raw)


def catalog_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Film counts, ratings and votes by country, genre and decade, with all subtotals."""
    return insights.catalog_cube(_strict(spark, folder, P.VOTES, P.GENRES, P.COUNTRIES))


def genre_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The terms most over-represented in the synopses of each genre."""
    return insights.genre_keywords(_strict(spark, folder, P.GENRES, P.SUMMARY))


def similar_films(spark: SparkSession, folder: str) -> DataFrame:
    """The ten films most like each film in genres, countries and directors."""
    return insights.similar_films(_strict(spark, folder, P.TITLE, P.VOTES, P.GENRES, P.COUNTRIES, P.DIRECTORS))


def rating_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Every film's rating as its other attributes suggest it, beside the known one."""
    return estimates.rating_estimates(_raw(spark, folder))


# ---------------------------------------------------------------- reports

def _delivered(report: reports.Report, out: str | None) -> DataFrame:
    """Write every section under its name in ``out`` and count the written rows.

    ``out`` defaults to a new folder under the session's checkpoint folder.
    """
    path = out or scratch_path(report["schema"].sparkSession, "report")
    counts = report.write(path)
    report.release()
    return counts


def strict_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Section row counts of the strict job on the raw film table."""
    return _delivered(reports.strict_report(_raw(spark, folder)), out)


def strict_report_sections(spark: SparkSession, folder: str) -> DataFrame:
    """All values of all sections of one strict report, to check a run in full; the vote prior is exact.

    The clean table stays kept, as the result reads it.
    """
    return reports.strict_report(_raw(spark, folder), exact_prior=True).rows()


def imputing_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Section row counts of the imputing job on the raw film table."""
    return _delivered(reports.imputing_report(_raw(spark, folder)), out)


# ----------------------------------------------------------- CSV exports

def read_csv_multiline(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of the exported multi-line CSV files."""
    return _export_films(spark, folder, "multiline")


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of the exported one-record-per-line CSV files."""
    return _export_films(spark, folder, "lines")


def csv_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Column types that inference gives the exported CSV files, per dialect."""
    return exported_csv_schema(read_table(spark, folder, EXPORTS))


def strict_report_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Section row counts of the strict job on the exported multi-line files."""
    raw = _export_films(spark, folder, "multiline")
    return _delivered(reports.strict_report(raw, CSV_ORDER, keep_raw=True), out)


def imputing_report_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Section row counts of the imputing job on the exported line-per-record files."""
    raw = _export_films(spark, folder, "lines").select(*CSV_ORDER, *LINES_COLUMNS)
    return _delivered(reports.imputing_report(raw, CSV_ORDER, keep_raw=True), out)


def lift_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark workload: exported multi-line files to the rounded lift ranking."""
    return films.lift_from_records(_export_films(spark, folder, "multiline"), CSV_ORDER)


def lift_unrounded_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Exported multi-line files to the unrounded lift ranking with totals."""
    return films.lift_unrounded(_export_films(spark, folder, "multiline"), CSV_ORDER)


def _sources(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [read_table(spark, folder, EXPORTS), read_table(spark, folder, RECRAWLS)]


def catalog_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How rating and votes of each film differ between the exported files and the catalogue."""
    return refresh.catalog_drift(_raw(spark, folder), _sources(spark, folder))


def genre_ratings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Genre ratings of the exported films beside the catalogue's ratings of the same films."""
    raw = _raw(spark, folder, P.ORDER_COLUMN, P.KEY, P.YEAR, P.RATING)
    return refresh.genre_ratings_beside_catalog(raw, _sources(spark, folder))


def catalog_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The catalogue brought up to date with all exported files: one merged record per film.

    Written as ``catalog`` in ``out`` (by default a new folder under the
    session's checkpoint folder), with the records that name no film beside
    it as ``without_key``.
    """
    path = out or scratch_path(spark, "catalog-refresh")
    raw = _raw(spark, folder)
    records = keep(refresh.exported_records(_sources(spark, folder)), "exported-records")
    refresh.without_key(raw, records.df).write.parquet(f"{path}/without_key")
    merged = refresh.merged_catalog(raw, records.df)
    merged.write.parquet(f"{path}/catalog")
    records.release()
    return spark.read.schema(merged.schema).parquet(f"{path}/catalog")


def lost_films(spark: SparkSession, folder: str) -> DataFrame:
    """Films that strict cleaning drops, and where a complete record of them was found."""
    raw = _raw(spark, folder, P.ORDER_COLUMN, P.KEY, P.TITLE, P.YEAR, P.RATING)
    return refresh.lost_films(raw, _sources(spark, folder))


def export_faults(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every faulty field or record of all exported files.

    Written as ``faults`` in ``out`` (by default a new folder under the
    session's checkpoint folder), with the faulty records beside it as
    ``set_aside`` and the typed values of all others as ``records``.
    """
    path = out or scratch_path(spark, "export-faults")
    tables = dict(zip((EXPORTS, RECRAWLS), _sources(spark, folder)))
    records = keep(intake.checked_records(tables), "checked-records")
    intake.faulty(records.df).write.parquet(f"{path}/set_aside")
    intake.sound(records.df).write.parquet(f"{path}/records")
    found = intake.faults(records.df)
    found.write.parquet(f"{path}/faults")
    records.release()
    return spark.read.schema(found.schema).parquet(f"{path}/faults")


# ----------------------------------------------------------- visit counter

def visit_counter_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Total successful visit-counter requests in the whole request log."""
    return visit_count(read_table(spark, folder, HITS, ["hit_id", "route", "status"]))


def _stream_state(spark: SparkSession, log: str, purpose: str) -> str:
    """The folder under the session's checkpoint folder that holds a stream's state for this log."""
    return f"{checkpoint_root(spark)}/reelstat/{purpose}-{sha256(log.encode()).hexdigest()[:16]}"


def visit_counter_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Running visit count of the request log read as a stream.

    The stream's position and total live in ``state``, by default one folder
    for each log under the session's checkpoint folder. A later call goes on
    from there and reads only what has been added to the log.
    """
    log = f"{folder}/{HITS}.parquet"
    base = state or _stream_state(spark, log, "visit-counter")
    schema = read_table(spark, folder, HITS).schema
    total = run_visit_counter(spark, log, f"{base}/checkpoint", f"{base}/total", schema)
    return total.select(F.col("visit_count").cast("bigint"))


# ----------------------------------------------------- request-log profiles

def visit_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per day of service and the running total."""
    return traffic.visit_daily_counts(read_table(spark, folder, HITS, ["hit_id", "hit_at", "route", "status"]))


def backend_request_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, server errors and latency percentiles per backend instance."""
    return traffic.backend_request_profile(read_table(spark, folder, HITS))


def arrival_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines per arrival-lag class."""
    return traffic.arrival_lag_profile(read_table(spark, folder, HITS, ["hit_at", "received_at"]))


def counter_outages(spark: SparkSession, folder: str) -> DataFrame:
    """When the visit counter failed, when it recovered, and how many visits each outage lost."""
    return traffic.counter_outages(read_table(spark, folder, HITS, ["hit_id", "hit_at", "route", "status"]))


def visit_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per hour of service, in batch."""
    return hourly_visit_counts(read_table(spark, folder, HITS, ["hit_id", "hit_at", "route", "status"]))


def visit_hourly_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Visits per hour of service from the log read as a stream; equals :func:`visit_hourly_counts`.

    ``state``: as for :func:`visit_counter_stream`.
    """
    log = f"{folder}/{HITS}.parquet"
    base = state or _stream_state(spark, log, "hourly-visits")
    schema = read_table(spark, folder, HITS).schema
    return run_hourly_visits(spark, log, f"{base}/checkpoint", f"{base}/hours", schema)
