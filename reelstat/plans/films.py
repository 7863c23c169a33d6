"""Film-catalogue cleaning and analyses.

Two cleanings feed the analyses:

* :func:`clean_strict` keeps the first record of each film, drops films
  without a year or rating, fills unknown text and makes the year an int.
* :func:`clean_impute` keeps every record, fills missing years with the
  median year and drops records without genres.

Analyses are lazy ``DataFrame -> DataFrame`` functions; nothing is collected.
Mean ratings are rounded from exact sums of the one-decimal values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat import presets as P
from reelstat.functions.scalar import exact_mean_rounded, exact_mean_whole, floor_bucket
from reelstat.operators.cleaning import (
    cast_columns,
    dedup_by_key,
    drop_missing,
    fill_constants,
    impute_median,
    median_value,
)
from reelstat.operators.multivalue import explode_pairs, explode_raw, explode_tokens
from reelstat.operators.profiling import (
    cleaning_audit,
    missing_profile,
    numeric_stats_wide,
    numeric_summary,
    value_counts,
)
from reelstat.operators.quantiles import approx_median, approx_percentile, exact_percentile
from reelstat.operators.relational import top_k, top_k_per_group
from reelstat.operators.scoring import lift_columns, marginal_totals, pair_cells, weighted_scores
from reelstat.sources.csv import FILE_ORDER, read_film_csv
from reelstat.sources.tables import register_views, run_sql

OrderBy = str | Sequence[str] | None


def _order_list(order_by: OrderBy) -> list[str]:
    if order_by is None:
        return []
    return [order_by] if isinstance(order_by, str) else list(order_by)


def _present(df: DataFrame, columns: Sequence[str]) -> list[str]:
    have = set(df.columns)
    return [c for c in columns if c in have]


# ---------------------------------------------------------------- cleaning

def clean_strict(raw: DataFrame, order_by: OrderBy = P.ORDER_COLUMN,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """One row per film: first copy, year and rating required, unknown text filled.

    Deduplication comes first, so a film whose first copy lacks a year or a
    rating is dropped even when a later copy has both. ``order_by`` decides
    which copy is first (``None``: any copy). ``columns`` restricts the film
    columns carried, so that an analysis needing few columns never reads
    the long text ones.
    """
    order = _order_list(order_by)
    wanted = list(P.FILM_COLUMNS) if columns is None else list(columns)
    if P.KEY not in wanted:
        wanted.insert(0, P.KEY)
    for c in (P.YEAR, P.RATING):
        if c not in wanted:
            wanted.append(c)
    films = raw.select(*order, *_present(raw, wanted))
    first = dedup_by_key(films, [P.KEY], order or None)
    kept = drop_missing(first, [P.YEAR, P.RATING])
    fills = {c: v for c, v in P.STRICT_FILLS.items() if c in films.columns}
    filled = fill_constants(kept, fills)
    types = {c: t for c, t in P.STRICT_TYPES.items() if c in films.columns}
    return cast_columns(filled, types).select(*_present(films, wanted))


def median_year(raw: DataFrame, relative_error: float = P.MEDIAN_RELATIVE_ERROR) -> DataFrame:
    """One row, ``median_year``: the median release year over every record.

    Approximate with rank error ``relative_error·n``; 0 gives the exact
    lower median. NULL when no year is known.
    """
    med = median_value(raw, P.YEAR, relative_error, "median")
    return med.select(F.col("median").try_cast("int").alias("median_year"))


def clean_impute(raw: DataFrame, relative_error: float = P.MEDIAN_RELATIVE_ERROR,
                 median: DataFrame | None = None) -> DataFrame:
    """Every record with a genre list; missing years filled with the median year.

    The median is taken over all records before any is dropped. Pass
    ``median`` (a one-row frame) to share one median between several uses.
    """
    med = median if median is not None else median_year(raw, relative_error)
    with_genres = raw.where(F.col(P.GENRES).isNotNull())
    return impute_median(with_genres, P.YEAR, median=med, cast_to="int")


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per film and trimmed genre; empty, unknown and junk genres dropped."""
    keep = _present(movies, [P.KEY, P.TITLE, P.YEAR, P.RATING, P.VOTES, P.COLLECTS])
    return explode_tokens(movies, P.GENRES, "genre", P.LIST_SEP, P.GENRE_EXCLUDED, keep)


def movie_directors(movies: DataFrame) -> DataFrame:
    """One row per film and trimmed director; empty and unknown directors dropped."""
    keep = _present(movies, [P.KEY, P.TITLE, P.YEAR, P.RATING, P.VOTES])
    return explode_tokens(movies, P.DIRECTORS, "director", P.LIST_SEP, P.DIRECTOR_EXCLUDED, keep)


def register_film_views(movies: DataFrame) -> None:
    """Expose the strict table and its bridges to SQL as ``movies``, ``movie_genres`` and ``movie_directors``."""
    register_views(movies=movies, movie_genres=movie_genres(movies),
                   movie_directors=movie_directors(movies))


# Means come from the exact sum of tenths, so halves round up.
DIRECTOR_GENRE_RATINGS = """
WITH in_genre AS (
  SELECT DISTINCT movie_id, genre, CAST(round(10 * rating_score) AS BIGINT) AS tenths
  FROM movie_genres WHERE movie_id IS NOT NULL
), genre_means AS (
  SELECT genre, ((20 * sum(tenths) + count(*)) div (2 * count(*))) AS hundredths FROM in_genre GROUP BY genre
), directed AS (
  SELECT DISTINCT movie_id, director FROM movie_directors WHERE movie_id IS NOT NULL
), pairs AS (
  SELECT director, genre, count(*) AS film_count, ((20 * sum(tenths) + count(*)) div (2 * count(*))) AS hundredths
  FROM directed JOIN in_genre USING (movie_id)
  GROUP BY director, genre HAVING count(*) >= {min_count}
)
SELECT director, genre, film_count, p.hundredths / 100D AS avg_rating, g.hundredths / 100D AS genre_avg_rating,
       (p.hundredths - g.hundredths) / 100D AS rating_gap
FROM pairs p JOIN genre_means g USING (genre)
"""


def director_genre_ratings(movies: DataFrame, min_count: int = P.DIRECTOR_MIN_COUNT) -> DataFrame:
    """Mean rating of each director's films per genre, beside that of all films of the genre.

    One row per director and genre with at least ``min_count`` films in
    common. Asked in SQL of the views that :func:`register_film_views` makes
    of ``movies``; a film counts once however often it repeats a name. Views of
    these names in the session are replaced.
    """
    register_film_views(movies)
    return run_sql(movies.sparkSession, DIRECTOR_GENRE_RATINGS.format(min_count=int(min_count)))


def cleaning_audit_strict(raw: DataFrame, order_by: OrderBy = P.ORDER_COLUMN) -> DataFrame:
    """Record count before and after strict cleaning."""
    return cleaning_audit(raw, clean_strict(raw, order_by, columns=[P.KEY]))


def cleaning_audit_impute(raw: DataFrame) -> DataFrame:
    """Record count before and after imputing cleaning (which only drops missing genres)."""
    return cleaning_audit(raw, raw.where(F.col(P.GENRES).isNotNull()))


# ------------------------------------------------------- strict analyses

def genre_ratings(genres: DataFrame, min_count: int = P.GENRE_MIN_COUNT,
                  n: int = P.TOP_N) -> DataFrame:
    """Best-rated genres with at least ``min_count`` film rows."""
    stats = (genres.groupBy("genre")
             .agg(F.count(F.lit(1)).alias("movie_count"),
                  exact_mean_rounded(P.RATING, 2, P.RATING_SCALE).alias("avg_rating"),
                  exact_mean_whole(P.VOTES).alias("avg_rating_count"))
             .where(F.col("movie_count") >= min_count))
    return top_k(stats, [F.desc("avg_rating"), F.asc("genre")], n)


def top_directors(directors: DataFrame, min_count: int = P.DIRECTOR_MIN_COUNT,
                  n: int = P.TOP_N) -> DataFrame:
    """Best-rated directors with at least ``min_count`` film rows; vote totals break ties."""
    stats = (directors.groupBy("director")
             .agg(F.count(F.lit(1)).alias("movie_count"),
                  exact_mean_rounded(P.RATING, 2, P.RATING_SCALE).alias("avg_rating"),
                  F.sum(P.VOTES).alias("total_rating_count"))
             .where(F.col("movie_count") >= min_count))
    order = [F.desc("avg_rating"), F.desc_nulls_last("total_rating_count"), F.asc("director")]
    return top_k(stats, order, n)


def recent_year_trend(movies: DataFrame, since: int = P.RECENT_SINCE,
                      n: int = P.RECENT_N) -> DataFrame:
    """Film count, mean rating and vote total of the latest ``n`` years from ``since`` on."""
    stats = (movies.where(F.col(P.YEAR) >= since).groupBy(P.YEAR)
             .agg(F.count(F.lit(1)).alias("movie_count"),
                  exact_mean_rounded(P.RATING, 2, P.RATING_SCALE).alias("avg_rating"),
                  F.sum(P.VOTES).alias("total_rating_count")))
    return top_k(stats, [F.desc(P.YEAR)], n)


def decade_top_genres(genres: DataFrame, k: int = P.DECADE_K,
                      width: int = P.DECADE_WIDTH) -> DataFrame:
    """The ``k`` most frequent genres of each decade with their mean rating."""
    stats = (genres.withColumn("decade", floor_bucket(P.YEAR, width))
             .groupBy("decade", "genre")
             .agg(F.count(F.lit(1)).alias("movie_count"),
                  exact_mean_rounded(P.RATING, 2, P.RATING_SCALE).alias("avg_rating")))
    ranked = top_k_per_group(stats, ["decade"], [F.desc("movie_count"), F.asc("genre")], k, "rn")
    return ranked.orderBy(F.desc("decade"), F.asc("rn"))


def film_scores(movies: DataFrame, p: float = P.WEIGHTED_P, exact: bool = False,
                accuracy: int = P.PERCENTILE_ACCURACY) -> DataFrame:
    """Vote-weighted scores of every rated film (see :func:`weighted_scores`)."""
    return weighted_scores(movies, P.RATING, P.VOTES, p, accuracy, exact, P.RATING_SCALE)


def weighted_rating(movies: DataFrame, p: float = P.WEIGHTED_P, n: int = P.WEIGHTED_N,
                    exact: bool = False, accuracy: int = P.PERCENTILE_ACCURACY) -> DataFrame:
    """Top ``n`` rated films by a rating shrunk towards the mean by ``m`` prior votes.

    ``m`` is the ``p`` percentile of the vote counts of rated films, exact or
    approximate. Scores are rounded half up to 3 places before ranking.
    """
    scored = film_scores(movies, p, exact, accuracy).select(
        P.KEY, P.TITLE, P.YEAR, P.RATING, P.VOTES,
        F.col("weighted_score_3").alias("weighted_score"), "prior_votes")
    return top_k(scored, [F.desc("weighted_score"), F.asc_nulls_first(P.KEY)], n)


def weighted_scores_all(movies: DataFrame, p: float = P.WEIGHTED_P) -> DataFrame:
    """Unrounded vote-weighted score of every rated film, with the exact prior."""
    return film_scores(movies, p, exact=True).select(
        P.KEY, P.TITLE, P.RATING, P.VOTES, "weighted_score", "prior_mean", "prior_votes")


def vote_percentile(movies: DataFrame, p: float = P.WEIGHTED_P, exact: bool = False,
                    accuracy: int = P.PERCENTILE_ACCURACY) -> DataFrame:
    """One row, ``p75``: the ``p`` percentile of vote counts of rated films."""
    rated = movies.where(F.col(P.VOTES) > 0)
    if exact:
        out = exact_percentile(rated, P.VOTES, p, "p75")
    else:
        out = approx_percentile(rated, P.VOTES, p, accuracy, "p75")
    return out.select(F.col("p75").cast("bigint").alias("p75"))


def country_genre_pairs(movies: DataFrame, whitespace: str = "space") -> DataFrame:
    """Every (country, genre) pair each film lists; repeated pieces repeat rows."""
    return explode_pairs(movies, P.KEY, P.COUNTRIES, P.GENRES, P.LIST_SEP,
                         P.COUNTRY_EXCLUDED, P.GENRE_EXCLUDED, "country", "genre",
                         whitespace=whitespace)


def lift_totals(movies: DataFrame, whitespace: str = "space",
                unique_films: bool = True) -> DataFrame:
    """Country-genre cells with distinct-film counts and their marginal totals.

    ``cnt`` counts distinct non-NULL films per cell; ``country_cnt``,
    ``genre_cnt`` and ``total_cnt`` sum the cells, so they count pairs, not
    films. With ``unique_films`` (one row per film, as both cleanings that
    feed lift give), tokens are made distinct within each film and a plain
    count replaces the distinct count: one shuffle of partial counts.
    """
    pairs = explode_pairs(movies, P.KEY, P.COUNTRIES, P.GENRES, P.LIST_SEP,
                          P.COUNTRY_EXCLUDED, P.GENRE_EXCLUDED, "country", "genre",
                          whitespace=whitespace, distinct=unique_films)
    cells = pair_cells(pairs, P.KEY, "country", "genre", "cnt", unique_pairs=unique_films)
    return marginal_totals(cells, "country", "genre", "cnt",
                           "country_cnt", "genre_cnt", "total_cnt")


def lift_marginal_totals(movies: DataFrame) -> DataFrame:
    """Every cell with its totals and unrounded shares and lift, before thresholds."""
    totals = lift_totals(movies)
    return totals.select("country", "genre", "cnt", "country_cnt", "genre_cnt", "total_cnt",
                         *[v.alias(k) for k, v in lift_columns(
                             "cnt", "country_cnt", "genre_cnt", "total_cnt", False).items()])


def country_genre_lift(movies: DataFrame, min_country: int = P.LIFT_MIN_COUNTRY,
                       min_genre: int = P.LIFT_MIN_GENRE, min_cell: int = P.LIFT_MIN_CELL,
                       n: int = P.LIFT_N, rounded: bool = True,
                       whitespace: str = "space") -> DataFrame:
    """Genres most over-represented in a country: top ``n`` cells by lift.

    ``lift = (cnt/country_cnt) / (genre_cnt/total_cnt)``. Thresholds are
    inclusive and apply after the totals. Rounded: shares to 4 places, lift
    to 2 from the exact ratio, ranked on the rounded lift. Unrounded: totals
    are returned too.
    """
    totals = lift_totals(movies, whitespace)
    kept = totals.where((F.col("country_cnt") >= min_country) & (F.col("genre_cnt") >= min_genre)
                        & (F.col("cnt") >= min_cell))
    shares = lift_columns("cnt", "country_cnt", "genre_cnt", "total_cnt", rounded)
    cols = ["country", "genre", "cnt"] + ([] if rounded else ["country_cnt", "genre_cnt"])
    out = kept.select(*cols, *[v.alias(k) for k, v in shares.items()])
    return top_k(out, [F.desc("lift"), F.asc("country"), F.asc("genre")], n)


def lift_films(raw: DataFrame, order_by: OrderBy = P.ORDER_COLUMN) -> DataFrame:
    """The films lift needs: first copy, year and rating required, genre and country lists filled."""
    order = _order_list(order_by)
    films = raw.select(*order, P.KEY, P.YEAR, P.RATING, P.GENRES, P.COUNTRIES)
    first = dedup_by_key(films, [P.KEY], order or None)
    kept = drop_missing(first, [P.YEAR, P.RATING])
    fills = {P.GENRES: P.UNKNOWN_GENRE, P.COUNTRIES: P.UNKNOWN_COUNTRY}
    return fill_constants(kept, fills).select(P.KEY, P.GENRES, P.COUNTRIES)


def lift_unrounded(raw: DataFrame, order_by: OrderBy = P.ORDER_COLUMN,
                   min_country: int = P.LIFT_MIN_COUNTRY, min_genre: int = P.LIFT_MIN_GENRE,
                   min_cell: int = P.LIFT_MIN_CELL, n: int = P.LIFT_N) -> DataFrame:
    """Lift with Unicode trimming, no rounding and the totals kept, from raw records."""
    return country_genre_lift(lift_films(raw, order_by), min_country, min_genre, min_cell, n,
                              rounded=False, whitespace="unicode")


def lift_from_records(raw: DataFrame, order_by: OrderBy = P.ORDER_COLUMN,
                      min_country: int = P.LIFT_MIN_COUNTRY, min_genre: int = P.LIFT_MIN_GENRE,
                      min_cell: int = P.LIFT_MIN_CELL, n: int = P.LIFT_N) -> DataFrame:
    """Rounded lift ranking from raw records, cleaning only what lift reads."""
    return country_genre_lift(lift_films(raw, order_by), min_country, min_genre, min_cell, n)


def genre_string_counts(movies: DataFrame, n: int = P.TOP_N) -> DataFrame:
    """The ``n`` most frequent whole genre strings."""
    return value_counts(movies, P.GENRES, n)


def country_string_counts(movies: DataFrame, n: int = P.TOP_N) -> DataFrame:
    """The ``n`` most frequent whole country strings."""
    return value_counts(movies, P.COUNTRIES, n)


def strict_numeric_summary(movies: DataFrame) -> DataFrame:
    """Mean, stddev, min and max of year, rating, votes and collections."""
    return numeric_summary(movies, [P.YEAR, P.RATING, P.VOTES, P.COLLECTS], P.FIXED_DECIMALS)


def preview_rows(raw: DataFrame, order_by: OrderBy = P.ORDER_COLUMN, n: int = P.PREVIEW_N,
                 columns: Sequence[str] | None = P.PREVIEW_COLUMNS) -> DataFrame:
    """The first ``n`` records in export order, as stored."""
    order = [F.asc(c) for c in _order_list(order_by)]
    out = raw.orderBy(*order).limit(n) if order else raw.limit(n)
    return out.select(*columns) if columns else out


def missing_blank(raw: DataFrame) -> DataFrame:
    """Missing values per column when blanks count as missing."""
    return missing_profile(raw, "blank")


def missing_empty(raw: DataFrame) -> DataFrame:
    """Missing values per column when only NULL or empty text counts, as a percentage string."""
    return missing_profile(raw, "empty", as_percent=True)


def median_year_approx(raw: DataFrame, relative_error: float = P.MEDIAN_RELATIVE_ERROR) -> DataFrame:
    """Approximate median year with rank error ``relative_error·n``."""
    med = approx_median(raw, P.YEAR, relative_error, "median")
    return med.select(F.col("median").try_cast("int").alias("median_year"))


def median_year_exact(raw: DataFrame) -> DataFrame:
    """Exact lower median year."""
    return exact_percentile(raw, P.YEAR, 0.5, "median").select(
        F.col("median").try_cast("int").alias("median_year"))


# ------------------------------------------------------ imputing analyses

def _rating_desc():
    # NaN sorts above every number, so a descending order puts it first.
    return F.desc_nulls_last(P.RATING)


def genre_distribution(imputed: DataFrame) -> DataFrame:
    """Record count and mean rating of every raw genre token, most frequent first."""
    tokens = explode_raw(imputed, P.GENRES, "genre", P.LIST_SEP, keep=[P.RATING])
    stats = tokens.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movie_count"),
        exact_mean_rounded(P.RATING, 2, P.RATING_SCALE, keep_nan=True).alias("avg_rating"))
    return stats.orderBy(F.desc("movie_count"), F.asc("genre"))


def top_rated(imputed: DataFrame, n: int = P.TOP_N, order_by: OrderBy = P.ORDER_COLUMN) -> DataFrame:
    """The ``n`` highest-rated records, newest first among equal ratings."""
    order = [_rating_desc(), F.desc_nulls_last(P.YEAR), F.asc_nulls_last(P.TITLE),
             *[F.asc(c) for c in _order_list(order_by)]]
    return top_k(imputed, order, n).select(P.TITLE, P.RATING, P.YEAR)


def year_trend(imputed: DataFrame) -> DataFrame:
    """Record count and mean rating of every year, oldest first."""
    stats = imputed.groupBy(P.YEAR).agg(
        F.count(F.lit(1)).alias("movie_count"),
        exact_mean_rounded(P.RATING, 2, P.RATING_SCALE, keep_nan=True).alias("avg_rating"))
    return stats.orderBy(F.asc(P.YEAR))


def genre_top_films(imputed: DataFrame, k: int = P.GENRE_TOP_K,
                    order_by: OrderBy = P.ORDER_COLUMN) -> DataFrame:
    """The ``k`` best-rated records for each raw genre token."""
    order = _order_list(order_by)
    tokens = explode_raw(imputed, P.GENRES, "genre", P.LIST_SEP,
                         keep=[P.TITLE, P.RATING, P.YEAR, *order])
    ranking = [_rating_desc(), F.desc_nulls_last(P.YEAR), F.asc_nulls_last(P.TITLE),
               *[F.asc(c) for c in order]]
    ranked = top_k_per_group(tokens, ["genre"], ranking, k, "rank")
    return ranked.orderBy(F.asc("genre"), F.asc("rank")).select(
        "genre", P.TITLE, P.RATING, P.YEAR, "rank")


def imputed_stats(imputed: DataFrame) -> DataFrame:
    """One wide row of mean, deviation, minimum and maximum of rating and year."""
    return numeric_stats_wide(imputed, [P.RATING, P.YEAR], P.FIXED_DECIMALS)


def lift_from_files(spark: SparkSession, path: str, dialect: str = "multiline",
                    rounded: bool = True) -> DataFrame:
    """The lift ranking straight from CSV files (rounded, or unrounded with totals)."""
    raw = read_film_csv(spark, path, dialect)
    return lift_from_records(raw, FILE_ORDER) if rounded else lift_unrounded(raw, FILE_ORDER)
