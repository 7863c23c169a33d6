"""Estimating a film's rating from its other attributes.

A ridge regression learns what each frequent genre, country, director and decade adds
to a rating, and how ratings move with votes and collections. Films are dealt
into folds by their key. Each fold is estimated by a model of the others, so no
film's own rating enters its estimate.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat import presets as P
from reelstat.functions.scalar import floor_bucket
from reelstat.operators.cleaning import dedup_by_key
from reelstat.operators.multivalue import clean_token_set
from reelstat.session import keep

FOLDS = 5
# Attributes that occur most often, and in so many films at least, each get a weight.
MOST_ATTRIBUTES = 1000
ATTRIBUTE_FILMS = 5
# An attribute's weight shrinks towards zero as if this many further films had no such effect.
SHRINKING_FILMS = 12.0
LOWEST, HIGHEST = 0.0, 10.0
ANY = "any"


def _attributes() -> Column:
    """A film's genres, countries, directors and decade as one list of words."""
    lists = [F.transform(F.coalesce(clean_token_set(c, P.LIST_SEP), F.array().cast("array<string>")),
                         lambda t, c=c: F.concat(F.lit(f"{c} "), t))
             for c in (P.GENRES, P.COUNTRIES, P.DIRECTORS)]
    year = F.when(~F.isnan(P.YEAR), F.col(P.YEAR))
    decade = F.concat(F.lit("decade "), F.coalesce(floor_bucket(year, P.DECADE_WIDTH).cast("string"), F.lit("unknown")))
    return F.concat(F.array(F.lit(ANY), decade), *lists)


def _amount(column: str) -> Column:
    """Logarithm of a count; a missing one is 0."""
    return F.log1p(F.greatest(F.coalesce(F.col(column), F.lit(0)), F.lit(0)).cast("double")).alias(f"log_{column}")


def rating_estimates(raw: DataFrame, folds: int = FOLDS, most: int = MOST_ATTRIBUTES) -> DataFrame:
    """Every film's known and estimated rating, from its first record.

    Estimates lie between 0 and 10, and are NULL only if fewer than two films
    are rated. The ``most`` attributes found in most films are weighted; rarer ones count nothing.
    """
    known = raw.where(F.col(P.KEY).isNotNull()).select(P.ORDER_COLUMN, P.KEY, P.TITLE, P.YEAR, P.RATING, P.VOTES,
                                                       P.COLLECTS, P.GENRES, P.COUNTRIES, P.DIRECTORS)
    films = dedup_by_key(known, [P.KEY], P.ORDER_COLUMN).select(
        P.KEY, P.TITLE, F.when(~F.isnan(P.RATING), F.col(P.RATING)).alias(P.RATING), _attributes().alias("attributes"),
        _amount(P.VOTES), _amount(P.COLLECTS), F.pmod(F.xxhash64(P.KEY), F.lit(folds)).alias("fold"))
    films = keep(films, "rated-films").df
    frequent = (films.select(F.explode("attributes").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                .where((F.col("n") >= ATTRIBUTE_FILMS) | (F.col("word") == ANY))
                .orderBy(F.desc("n"), "word").limit(most))
    words = CountVectorizerModel.from_vocabulary([row.word for row in frequent.collect()] or [ANY], "attributes", "has")
    words.setBinary(True)
    columns = VectorAssembler(inputCols=["has", f"log_{P.VOTES}", f"log_{P.COLLECTS}"], outputCol="features")
    rows = columns.transform(words.transform(films)).select(P.KEY, P.TITLE, P.RATING, "fold", "features")

    rated = {r.fold: (r.n, r.total) for r in
             films.groupBy("fold").agg(F.count(P.RATING).alias("n"), F.sum(P.RATING).alias("total")).collect()}
    n = sum(count for count, _ in rated.values())
    total = sum(part or 0.0 for _, part in rated.values())
    parts = []
    for fold in range(folds):
        mine, others = rows.where(F.col("fold") == fold), n - rated.get(fold, (0, 0.0))[0]
        if others:
            model = LinearRegression(labelCol=P.RATING, regParam=SHRINKING_FILMS / others, standardization=False)
            fitted = model.fit(rows.where((F.col("fold") != fold) & F.col(P.RATING).isNotNull()))
            parts.append(fitted.transform(mine).withColumnRenamed("prediction", "estimate"))
        else:
            # No other fold has a rating: the mean of all other rated films.
            own = F.coalesce(P.RATING, F.lit(0.0))
            rest = F.lit(n) - F.col(P.RATING).isNotNull().cast("int")
            parts.append(mine.withColumn("estimate", F.try_divide(F.lit(total) - own, rest)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    estimate = F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), F.col("estimate")))
    return out.select(P.KEY, P.TITLE, P.RATING, F.when(F.lit(n >= 2), estimate).alias("estimated_rating"))
