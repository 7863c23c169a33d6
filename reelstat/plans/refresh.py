"""Bringing the film catalogue and its later CSV exports together.

Of a film's exported records the newest counts: the one from the file written
last, and on equal times the earliest source, file and record. Of its catalogue
records the first counts. Both sides then hold a film once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat import presets as P
from reelstat.functions.scalar import exact_mean_rounded, exact_mean_whole
from reelstat.operators.cleaning import dedup_by_key
from reelstat.operators.multivalue import explode_tokens
from reelstat.plans.films import clean_strict
from reelstat.sources.csv import exported_films

VALUES = [c for c in P.FILM_COLUMNS if c != P.KEY]


def exported_records(sources: Sequence[DataFrame]) -> DataFrame:
    """Film records of all files of both dialects, with the place of each: time, source, file and record."""
    parts = []
    for number, exports in enumerate(sources):
        times = exports.select("file_id", "exported_at")
        for dialect in ("multiline", "lines"):
            parts.append(exported_films(exports, dialect).join(times, "file_id")
                         .withColumn("source_no", F.lit(number)))
    records = parts[0]
    for part in parts[1:]:
        records = records.unionByName(part, allowMissingColumns=True)
    return records


def newest_by_film(records: DataFrame, columns: Sequence[str] = VALUES) -> DataFrame:
    """One exported record per film, the newest; those without a film key count as one film."""
    place = F.struct("exported_at", -F.col("source_no"), -F.col("file_id"), -F.col("record_no"))
    newest = F.max_by(F.struct(*columns), place).alias("r")
    return records.groupBy(P.KEY).agg(newest).select(P.KEY, "r.*")


def _keyed(records: DataFrame) -> DataFrame:
    return records.where(F.col(P.KEY).isNotNull())


def _first_by_film(films: DataFrame, columns: Sequence[str]) -> DataFrame:
    known = films.where(F.col(P.KEY).isNotNull()).select(P.ORDER_COLUMN, P.KEY, *columns)
    return dedup_by_key(known, [P.KEY], P.ORDER_COLUMN).drop(P.ORDER_COLUMN)


def _known(column: Column) -> Column:
    """NaN as NULL."""
    return F.when(~F.isnan(column), column)


def catalog_drift(films: DataFrame, sources: Sequence[DataFrame]) -> DataFrame:
    """Per film found on both sides: rating and votes there, and how far the export moved."""
    changed = newest_by_film(_keyed(exported_records(sources)), [P.RATING, P.VOTES]).select(
        P.KEY, _known(F.col(P.RATING)).alias("export_rating"), F.col(P.VOTES).alias("export_votes"))
    ours = _first_by_film(films, [P.TITLE, P.RATING, P.VOTES]).select(
        P.KEY, P.TITLE, _known(F.col(P.RATING)).alias("catalog_rating"), F.col(P.VOTES).alias("catalog_votes"))
    return ours.join(changed, P.KEY).select(
        P.KEY, P.TITLE, "catalog_rating", "export_rating",
        (F.col("export_rating") - F.col("catalog_rating")).alias("rating_change"),
        "catalog_votes", "export_votes", (F.col("export_votes") - F.col("catalog_votes")).alias("vote_change"))


def genre_ratings_beside_catalog(films: DataFrame, sources: Sequence[DataFrame],
                                 min_count: int = P.GENRE_MIN_COUNT) -> DataFrame:
    """Genre ratings of the exported films, and both sides' ratings of the films that the catalogue has too.

    Both sides are cleaned strictly. One row per genre with at least
    ``min_count`` exported film rows. ``shared_count`` of these are films of
    the catalogue, with the mean exported rating ``shared_avg_rating`` and the
    mean catalogue rating ``catalog_avg_rating``.
    """
    newest = newest_by_film(exported_records(sources), [P.YEAR, P.RATING, P.VOTES, P.GENRES])
    exported = clean_strict(newest, None, [P.KEY, P.VOTES, P.GENRES])
    ours = clean_strict(films, P.ORDER_COLUMN, [P.KEY]).select(P.KEY, F.col(P.RATING).alias("_catalog"))
    genres = explode_tokens(exported.join(ours, P.KEY, "left"), P.GENRES, "genre", P.LIST_SEP, P.GENRE_EXCLUDED,
                            [P.RATING, P.VOTES, "_catalog"])
    shared = F.when(F.col("_catalog").isNotNull(), F.col(P.RATING))
    return (genres.withColumn("_shared", shared).groupBy("genre")
            .agg(F.count(F.lit(1)).alias("movie_count"),
                 exact_mean_rounded(P.RATING, 2, P.RATING_SCALE).alias("avg_rating"),
                 exact_mean_whole(P.VOTES).alias("avg_rating_count"),
                 F.count("_catalog").alias("shared_count"),
                 exact_mean_rounded("_shared", 2, P.RATING_SCALE).alias("shared_avg_rating"),
                 exact_mean_rounded("_catalog", 2, P.RATING_SCALE).alias("catalog_avg_rating"))
            .where(F.col("movie_count") >= min_count))


def merged_catalog(films: DataFrame, records: DataFrame) -> DataFrame:
    """Every film of either side once: exported values, and the catalogue's where these are missing."""
    numbers = (P.YEAR, P.RATING)
    sides = [df.select(F.col(P.KEY), F.struct(*(
        (_known(F.col(c)) if c in numbers else F.col(c)).alias(c) for c in VALUES)).alias(side))
        for df, side in ((_first_by_film(films, VALUES), "ours"), (newest_by_film(_keyed(records)), "theirs"))]
    source = (F.when(F.col("theirs").isNull(), "catalog").when(F.col("ours").isNull(), "export")
              .otherwise("both").alias("source"))
    merged = [F.coalesce(f"theirs.{c}", f"ours.{c}").alias(c) for c in VALUES]
    return sides[0].join(sides[1], P.KEY, "full").select(P.KEY, *merged, source)


def without_key(films: DataFrame, records: DataFrame) -> DataFrame:
    """Records of either side that name no film, to be looked at by hand."""
    ours = films.select("*", F.lit("catalog").alias("source"))
    theirs = records.select("*", F.lit("export").alias("source"))
    return ours.unionByName(theirs, allowMissingColumns=True).where(F.col(P.KEY).isNull())


def lost_films(films: DataFrame, sources: Sequence[DataFrame]) -> DataFrame:
    """Films that strict cleaning drops because their first record lacks a year or rating.

    ``rescued_from`` tells where a record with both was found: the first such
    one of the ``catalog``, else the newest ``export``.
    """
    complete = _known(F.col(P.YEAR)).isNotNull() & _known(F.col(P.RATING)).isNotNull()
    values = F.struct(F.col(P.YEAR).try_cast("int").alias(P.YEAR), P.RATING)
    first = F.struct(P.TITLE, _known(F.col(P.YEAR)).isNull().alias("lacks_year"),
                     _known(F.col(P.RATING)).isNull().alias("lacks_rating"))
    lost = (_keyed(films).groupBy(P.KEY)
            .agg(F.min_by(first, P.ORDER_COLUMN).alias("first"),
                 F.min_by(values, F.when(complete, F.col(P.ORDER_COLUMN))).alias("ours"))
            .where("first.lacks_year or first.lacks_rating"))
    exported = newest_by_film(_keyed(exported_records(sources)).where(complete), [P.YEAR, P.RATING])
    theirs = exported.select(P.KEY, values.alias("theirs"))
    source = F.when(F.col("ours").isNotNull(), "catalog").when(F.col("theirs").isNotNull(), "export")
    return (lost.join(theirs, P.KEY, "left")
            .select(P.KEY, "first.*", source.alias("rescued_from"), F.coalesce("ours", "theirs").alias("found"))
            .select(P.KEY, P.TITLE, "lacks_year", "lacks_rating", "rescued_from", "found.*"))
