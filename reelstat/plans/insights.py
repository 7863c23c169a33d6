"""What the catalogue holds, what synopses talk about, and which films are alike.

All functions take the strict film table (one row per film).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat import presets as P
from reelstat.functions.scalar import floor_bucket, rounded_ratio, tenths
from reelstat.operators.multivalue import clean_token_set
from reelstat.operators.relational import top_k_per_group
from reelstat.session import keep

GENRES = ("genre", P.GENRES, P.GENRE_EXCLUDED)
COUNTRIES = ("country", P.COUNTRIES, ("", P.UNKNOWN_COUNTRY))
DIRECTORS = ("director", P.DIRECTORS, P.DIRECTOR_EXCLUDED)
ALIKE_N = 10
# A film with more traits than this is compared trait by trait: its subsets would be too many.
SUBSET_TRAITS = 12


def _or_all(values: Column) -> Column:
    """The values, and NULL for all of them together."""
    return F.explode(F.concat(values, F.array(F.lit(None).cast("string"))))


def catalog_cube(movies: DataFrame) -> DataFrame:
    """Film count, mean rating and votes for every country, genre and decade, with all subtotals.

    NULL in ``country``, ``genre`` or ``decade`` stands for all. A film counts
    once in every row it belongs to, so rows of several countries or genres
    overlap, while decades add up.
    """
    known = movies.where(F.col(P.KEY).isNotNull())
    countries = clean_token_set(P.COUNTRIES, P.LIST_SEP, P.COUNTRY_EXCLUDED)
    cells = (known.select(clean_token_set(P.GENRES, P.LIST_SEP, P.GENRE_EXCLUDED).alias("genres_"),
                          _or_all(countries).alias("country"), floor_bucket(P.YEAR, P.DECADE_WIDTH).alias("decade"),
                          tenths(P.RATING, P.RATING_SCALE).alias("tenths"), P.VOTES)
             .select("country", _or_all(F.col("genres_")).alias("genre"), "decade", "tenths", P.VOTES)
             .groupBy("country", "genre", "decade")
             .agg(F.count(F.lit(1)).alias("films"), F.sum("tenths").alias("tenths"), F.sum(P.VOTES).alias("votes")))
    # A film has one decade, so all decades together are the sum of the small cells.
    decades = F.explode(F.array("decade", F.lit(None).cast("bigint")))
    return (cells.select("country", "genre", decades.alias("decade"), "films", "tenths", "votes")
            .groupBy("country", "genre", "decade")
            .agg(F.sum("films").alias("film_count"),
                 rounded_ratio(F.sum("tenths"), F.sum("films") * F.lit(10**P.RATING_SCALE), 2).alias("avg_rating"),
                 F.sum("votes").alias("total_rating_count")))


def genre_keywords(movies: DataFrame, min_films: int = P.LIFT_MIN_CELL, n: int = P.TOP_N) -> DataFrame:
    """The terms most over-represented in the synopses of each genre, by lift.

    A term is two adjacent Han characters. ``lift`` is the share of the genre's
    films whose synopsis has the term, divided by that share among all
    films, rounded half up from the exact ratio. Terms with fewer than
    ``min_films`` films of the genre are left out.
    """
    adjacent = r"(?=([\p{IsHan}]{2}))"
    told = F.when(F.col(P.SUMMARY) != P.NO_SUMMARY, F.col(P.SUMMARY))
    terms = F.array_distinct(F.regexp_extract_all(told, F.lit(adjacent), F.lit(1)))
    films = (movies.where(F.col(P.KEY).isNotNull())
             .select(terms.alias("terms"), clean_token_set(P.GENRES, P.LIST_SEP, P.GENRE_EXCLUDED).alias("genres"))
             .where((F.size("terms") > 0) & (F.size("genres") > 0)))
    # With NULL for all, one count gives the films of each pair, genre and term, and their total. Those of a
    # frequent pair are at least as frequent, so the rest can go at once.
    cells = (films.select(_or_all(F.col("genres")).alias("genre"), "terms")
             .select("genre", _or_all(F.col("terms")).alias("term"))
             .groupBy("genre", "term").agg(F.count(F.lit(1)).alias("film_count"))
             .where(F.col("film_count") >= min_films))
    cells = keep(cells, "keyword-cells").df

    def films_of(axis: str, other: str) -> Column:
        return F.max(F.when(F.col(other).isNull(), F.col("film_count"))).over(Window.partitionBy(axis))

    every = cells.where("genre is null and term is null").select("film_count").scalar()
    scored = (cells.withColumn("with_term", films_of("term", "genre")).where("genre is not null")
              .withColumn("of_genre", films_of("genre", "term")).where("term is not null"))
    whole = [c.cast("decimal(38,0)") for c in (F.col("film_count"), every, F.col("of_genre"), F.col("with_term"))]
    lifted = scored.select("genre", "term", "film_count",
                           rounded_ratio(whole[0] * whole[1], whole[2] * whole[3], 2).alias("lift"))
    order = [F.desc("lift"), F.desc("film_count"), F.asc("term")]
    return top_k_per_group(lifted, ["genre"], order, n, "rank").select("genre", "rank", "term", "film_count", "lift")


def _subsets(traits: Column) -> Column:
    """All subsets of a list but the empty one."""
    nothing = F.array(F.array().cast("array<string>"))
    every = F.aggregate(traits, nothing, lambda done, t: F.concat(done, F.transform(done, lambda s: F.array_append(s, t))))
    return F.filter(every, lambda s: F.size(s) > 0)


def _likeness(common: Column, other: str | Column) -> Column:
    """Common traits, divided by all traits of a film of ``size`` traits and one of ``other``."""
    return common / (F.col("size") + (F.col(other) if isinstance(other, str) else other) - common)


def similar_films(movies: DataFrame, n: int = ALIKE_N) -> DataFrame:
    """The ``n`` films most like each film: traits that two share, divided by traits that either has.

    Traits are genres, countries and directors. Equal similarities are ordered
    by votes and then by key. Films without a common trait are never paired.

    Films are not compared two by two. For every set of traits, the films that
    have all of them are ordered by how few others they have, and the first
    ``n + 1`` are listed. What a film shares with another is a set of its own
    traits, and no film beyond that set's list can be among the ``n`` best.
    The last film of a full list also tells how alike the ``n`` best must at
    least be, so sets and films that cannot reach this are left out.

    Joins are by sorting throughout: the sets are many times larger than the
    kept table they come from, whose size would let Spark broadcast them.
    """
    traits = F.array_sort(F.concat(*(
        F.transform(clean_token_set(column, P.LIST_SEP, drop), lambda t, kind=kind: F.concat(F.lit(f"{kind} "), t))
        for kind, column, drop in (GENRES, COUNTRIES, DIRECTORS))))
    films = keep(movies.where(F.col(P.KEY).isNotNull()).select(P.KEY, P.TITLE, P.VOTES, traits.alias("traits"))
                 .withColumn("size", F.size("traits")), "film-traits").df
    few = F.col("size") <= SUBSET_TRAITS
    sets = films.where(few).select(P.KEY, P.VOTES, "size", F.explode(_subsets(F.col("traits"))).alias("shared"))
    fewest = [F.asc("size"), F.desc_nulls_last(P.VOTES), F.asc(P.KEY)]
    # A set that only one film has is of no use to others.
    films_listed = F.count(F.lit(1)).over(Window.partitionBy("shared"))
    best = keep(top_k_per_group(sets, ["shared"], fewest, n + 1, "place").withColumn("films", films_listed)
                .where(F.col("films") > 1).drop("films"), "films-by-traits").df
    common = F.size("shared")

    full = best.where(F.col("place") == n + 1).select("shared", F.col("size").alias("other"))
    least = (sets.select(P.KEY, "size", "shared").join(full.hint("merge"), "shared")
             .groupBy(P.KEY).agg(F.max(_likeness(common, "other")).alias("least")))
    reached = F.coalesce("least", F.lit(0.0))
    useful = (films.where(few).select(P.KEY, "size", "traits").join(least.hint("merge"), P.KEY, "left")
              .select(P.KEY, "size", reached.alias("least"), F.explode(_subsets(F.col("traits"))).alias("shared"))
              .where(_likeness(common, common) >= F.col("least")))
    listed = best.select("shared", F.col(P.KEY).alias("similar_id"), F.col("size").alias("other"), F.col(P.VOTES).alias("votes"))
    pairs = (useful.join(listed.hint("merge"), "shared").where(_likeness(common, "other") >= F.col("least"))
             .select(P.KEY, "similar_id", "votes", "size", "other", common.alias("common")))

    # Films with very many traits, on either side.
    single = films.select(P.KEY, P.VOTES, "size", F.explode("traits").alias("trait"))
    long = single.where(~few)
    met = _sharing(long, single).unionByName(_sharing(single.where(few), long))
    alike = (pairs.unionByName(met).where(F.col(P.KEY) != F.col("similar_id"))
             .groupBy(P.KEY, "similar_id", "votes")
             .agg(F.max(_likeness(F.col("common"), "other")).alias("similarity")))
    order = [F.desc("similarity"), F.desc_nulls_last("votes"), F.asc("similar_id")]
    titles = films.select(F.col(P.KEY).alias("similar_id"), F.col(P.TITLE).alias("similar_title"))
    return top_k_per_group(alike, [P.KEY], order, n, "rank").join(titles.hint("merge"), "similar_id").select(
        P.KEY, "rank", "similar_id", "similar_title", "similarity")


def _sharing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Films of two trait tables with at least one trait in common, and how many."""
    other = right.select("trait", F.col(P.KEY).alias("similar_id"), F.col(P.VOTES).alias("votes"), F.col("size").alias("other"))
    return (left.select(P.KEY, "size", "trait").join(other.hint("merge"), "trait")
            .groupBy(P.KEY, "similar_id", "votes", "size", "other").agg(F.count(F.lit(1)).cast("int").alias("common")))
