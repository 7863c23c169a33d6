"""The two analysis jobs end to end, as named results.

A report profiles the raw records, cleans them once, keeps the clean table
(see :mod:`reelstat.session`) and derives every section from it. Sections
are lazy DataFrames; :meth:`Report.summary` counts the rows of all of them
in one Spark job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat import presets as P
from reelstat.plans import films
from reelstat.session import Kept, keep
from reelstat.sources.csv import FILE_ORDER, read_film_csv
from reelstat.sources.tables import schema_report

OrderBy = str | Sequence[str]

# Sections are small results, so their jobs leave most of a cluster idle one by one.
SECTIONS_AT_A_TIME = 16

STRICT_SECTIONS = [
    "schema", "preview", "missing", "audit", "summary", "top_genre_strings",
    "top_country_strings", "genre_ratings", "top_directors", "recent_year_trend",
    "decade_top_genres", "weighted_rating", "country_genre_lift",
]
# Film columns the sections read after cleaning; the long synopsis is not
# among them, so the kept tables never carry it.
STRICT_KEPT = [P.KEY, P.TITLE, P.YEAR, P.RATING, P.VOTES, P.COLLECTS, P.GENRES, P.COUNTRIES,
               P.DIRECTORS]
IMPUTING_KEPT = [P.TITLE, P.YEAR, P.RATING, P.GENRES]
IMPUTING_SECTIONS = [
    "schema", "preview", "missing", "median_year", "audit", "stats",
    "genre_distribution", "top_rated", "year_trend", "genre_top_films",
]


def _side_by_side(spark: SparkSession, work: dict[str, Callable[[], object]]) -> dict:
    """The result of each piece of work under its name, done in threads of this session."""
    with ThreadPoolExecutor(SECTIONS_AT_A_TIME) as pool:
        started = {name: pool.submit(inheritable_thread_target(spark)(do)) for name, do in work.items()}
        return {name: future.result() for name, future in started.items()}


def _cell(field: T.StructField) -> Column:
    """A column's name and value, as text or as a number."""
    value, number = F.col(f"`{field.name}`"), isinstance(field.dataType, T.NumericType)
    return F.struct(F.lit(field.name).alias("field"),
                    (F.lit(None) if number else value).cast("string").alias("text_value"),
                    (value if number else F.lit(None)).cast("double").alias("number_value"))


@dataclass
class Report:
    """Named result tables of one job run, plus the tables kept for them."""

    sections: dict[str, DataFrame]
    kept: list[Kept] = field(default_factory=list)

    def __getitem__(self, name: str) -> DataFrame:
        return self.sections[name]

    def summary(self) -> DataFrame:
        """One row per section: ``section`` and its ``row_count``."""
        counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(name).alias("section"), "row_count")
                  for name, df in self.sections.items()]
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return out

    def rows(self) -> DataFrame:
        """Every value of every section: ``section``, ``row_no``, ``field``, ``text_value``, ``number_value``.

        Rows are numbered from 1 in the section's order. Numbers stand in
        ``number_value``, text and truth values in ``text_value``. Sections are
        short result tables, so each is numbered in one task.
        """
        out = None
        for name, df in self.sections.items():
            # The position follows the section's order, within and across partitions.
            placed = df.withColumn("_at", F.monotonically_increasing_id())
            numbered = placed.withColumn("row_no", F.row_number().over(Window.orderBy("_at")).cast("bigint"))
            cells = F.array(*(_cell(f) for f in df.schema.fields))
            long = numbered.select(F.lit(name).alias("section"), "row_no", F.inline(cells))
            out = long if out is None else out.unionByName(long)
        return out

    def write(self, path: str, mode: str = "errorifexists") -> DataFrame:
        """Write every section once as Parquet under ``path/<section>``, several at a time.

        Rows are counted while they are written, into ``path/section_counts``, which is returned.
        """
        base = path.rstrip("/")
        spark = next(iter(self.sections.values())).sparkSession

        def write_section(name: str) -> int:
            seen = Observation()
            counted = self.sections[name].observe(seen, F.count(F.lit(1)).alias("row_count"))
            counted.write.mode(mode).parquet(f"{base}/{name}")
            return seen.get["row_count"]

        rows = _side_by_side(spark, {name: partial(write_section, name) for name in self.sections})
        counts = spark.createDataFrame(list(rows.items()), "section string, row_count bigint")
        counts.coalesce(1).write.mode(mode).parquet(f"{base}/section_counts")
        return spark.read.schema(counts.schema).parquet(f"{base}/section_counts")

    def show(self, n: int = 20, truncate: bool = False) -> None:
        """Print every section under its name, as the analysis jobs report them."""
        for name, df in self.sections.items():
            print(f"--- {name} ---")
            df.show(n, truncate=truncate)

    def release(self) -> None:
        """Let go of the kept tables; the sections cannot be read afterwards."""
        for k in self.kept:
            k.release()
        self.kept.clear()


def _order(order_by: OrderBy) -> list[str]:
    return [order_by] if isinstance(order_by, str) else list(order_by)


def _source(raw: DataFrame, keep_raw: bool) -> tuple[DataFrame, list[Kept]]:
    if not keep_raw:
        return raw, []
    kept = keep(raw, "raw-records")
    return kept.df, [kept]


def strict_report(raw: DataFrame, order_by: OrderBy = P.ORDER_COLUMN,
                  keep_raw: bool = False, exact_prior: bool = False) -> Report:
    """The strict job: profile the raw records, clean strictly once, run six analyses.

    ``raw`` may carry ordering columns that are not film columns (such as a
    file id and record number); they decide which copy of a film is first
    and are left out of the profile. ``keep_raw`` keeps the raw records
    once too, for inputs that are costly to produce (parsed CSV text).
    ``exact_prior``: weight ratings by the exact vote percentile.
    """
    order = _order(order_by)
    raw, held = _source(raw, keep_raw)
    profiled = raw.drop(*[c for c in order if c not in P.RAW_COLUMNS])
    clean = keep(films.clean_strict(raw, order, columns=STRICT_KEPT), "strict-films")
    movies = clean.df
    genres = films.movie_genres(movies)
    directors = films.movie_directors(movies)
    sections = {
        "schema": lambda: schema_report(profiled),
        "preview": lambda: films.preview_rows(raw, order),
        "missing": lambda: films.missing_blank(profiled),
        "audit": lambda: films.cleaning_audit(profiled, movies),
        "summary": lambda: films.strict_numeric_summary(movies),
        "top_genre_strings": lambda: films.genre_string_counts(movies),
        "top_country_strings": lambda: films.country_string_counts(movies),
        "genre_ratings": lambda: films.genre_ratings(genres),
        "top_directors": lambda: films.top_directors(directors),
        "recent_year_trend": lambda: films.recent_year_trend(movies),
        "decade_top_genres": lambda: films.decade_top_genres(genres),
        "weighted_rating": lambda: films.weighted_rating(movies, exact=exact_prior),
        "country_genre_lift": lambda: films.country_genre_lift(movies),
    }
    return Report(_side_by_side(raw.sparkSession, sections), [*held, clean])


def imputing_report(raw: DataFrame, order_by: OrderBy = P.ORDER_COLUMN,
                    relative_error: float = P.MEDIAN_RELATIVE_ERROR,
                    keep_raw: bool = False) -> Report:
    """The imputing job: profile, take the median year once, impute, run four analyses."""
    order = _order(order_by)
    raw, held = _source(raw, keep_raw)
    profiled = raw.drop(*[c for c in order if c not in P.RAW_COLUMNS])
    # One number, computed once: every section sees the same median year.
    value = films.median_year(raw, relative_error).first()["median_year"]
    median = raw.sparkSession.range(1).select(F.lit(value).cast("int").alias("median_year"))
    needed = raw.select(*order, *[c for c in IMPUTING_KEPT if c in raw.columns])
    imputed = keep(films.clean_impute(needed, median=median), "imputed-films")
    movies = imputed.df
    sections = {
        "schema": lambda: schema_report(profiled),
        "preview": lambda: films.preview_rows(raw, order, columns=None).select(*profiled.columns),
        "missing": lambda: films.missing_empty(profiled),
        "median_year": lambda: median,
        "audit": lambda: films.cleaning_audit(profiled, movies),
        "stats": lambda: films.imputed_stats(movies),
        "genre_distribution": lambda: films.genre_distribution(movies),
        "top_rated": lambda: films.top_rated(movies, order_by=order),
        "year_trend": lambda: films.year_trend(movies),
        "genre_top_films": lambda: films.genre_top_films(movies, order_by=order),
    }
    return Report(_side_by_side(raw.sparkSession, sections), [*held, imputed])


def strict_report_from_files(spark: SparkSession, path: str, dialect: str = "multiline") -> Report:
    """The strict job on CSV files, first copies taken in file order."""
    return strict_report(read_film_csv(spark, path, dialect), FILE_ORDER, keep_raw=True)


def imputing_report_from_files(spark: SparkSession, path: str, dialect: str = "lines") -> Report:
    """The imputing job on CSV files."""
    return imputing_report(read_film_csv(spark, path, dialect), FILE_ORDER, keep_raw=True)
