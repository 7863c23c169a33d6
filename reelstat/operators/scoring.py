"""Scores over any columns: vote-weighted ratings and co-occurrence lift.

Rounded outputs are computed from exact integers, so a value exactly
halfway between two rounded numbers always rounds up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions.scalar import fixed_point_mean, rounded_ratio, tenths
from reelstat.operators.quantiles import exact_percentile
from reelstat.operators.relational import attach_scalars


def vote_prior(rated: DataFrame, rating: str, votes: str, p: float = 0.75,
               accuracy: int = 10000, exact: bool = False, scale: int = 1) -> DataFrame:
    """One row: the prior mean rating and prior vote count of rated items.

    ``prior_mean`` is the plain mean of ``rating`` (from the exact sum of its
    fixed-decimal values, so independent of partitioning); ``prior_votes`` the
    ``p`` percentile of ``votes`` (exact, or approximate with rank error
    ``n/accuracy``). ``_sum`` and ``_n`` carry the mean as an exact
    fraction of whole numbers for exact rounding downstream.
    """
    moments = [
        fixed_point_mean(rating, scale).alias("prior_mean"),
        F.sum(tenths(rating, scale).cast("decimal(38,0)")).alias("_sum"),
        F.count(rating).alias("_n"),
    ]
    if not exact:
        # One pass: the sketch is one more aggregate over the same rows.
        sketch = F.percentile_approx(F.col(votes), p, accuracy).cast("bigint").alias("prior_votes")
        return rated.agg(*moments, sketch)
    m = exact_percentile(rated, votes, p, "prior_votes")
    return attach_scalars(rated.agg(*moments),
                          m.select(F.col("prior_votes").cast("bigint").alias("prior_votes")))


def weighted_scores(items: DataFrame, rating: str, votes: str, p: float = 0.75,
                    accuracy: int = 10000, exact: bool = False, scale: int = 1) -> DataFrame:
    """Every item with ``votes > 0`` and its score shrunk towards the prior.

    With ``v`` votes, rating ``R``, prior mean ``C`` and prior votes ``m``:
    ``v/(v+m)·R + m/(v+m)·C``. Adds ``weighted_score`` (unrounded),
    ``weighted_score_3`` (rounded half up to 3 places, exactly),
    ``prior_mean`` and ``prior_votes``. Items below ``m`` votes stay in.
    """
    rated = items.where(F.col(votes) > 0)
    prior = vote_prior(rated, rating, votes, p, accuracy, exact, scale)
    v = F.col(votes).cast("double")
    m = F.col("prior_votes").cast("double")
    score = v / (v + m) * F.col(rating) + m / (v + m) * F.col("prior_mean")
    # Exact: (v·r·n + m·S) / (10^scale·n·(v+m)), with r = R·10^scale and C = S/(10^scale·n).
    vd = F.col(votes).cast("decimal(38,0)")
    md = F.col("prior_votes").cast("decimal(38,0)")
    num = vd * tenths(rating, scale).cast("decimal(38,0)") * F.col("_n") + md * F.col("_sum")
    den = F.lit(10**scale) * F.col("_n") * (vd + md)
    return (attach_scalars(rated, prior)
            .withColumn("weighted_score", score)
            .withColumn("weighted_score_3", rounded_ratio(num, den, 3))
            .drop("_sum", "_n"))


def pair_cells(pairs: DataFrame, key: str, left: str, right: str, alias: str = "cnt",
               unique_pairs: bool = False) -> DataFrame:
    """Distinct non-NULL ``key`` count per (left, right) cell.

    When each (key, left, right) triple is already unique, a plain count per
    cell gives the same numbers with one shuffle of partial counts.
    """
    keyed = pairs.where(F.col(key).isNotNull())
    if unique_pairs:
        return keyed.groupBy(left, right).agg(F.count(F.lit(1)).alias(alias))
    return keyed.groupBy(left, right).agg(F.count_distinct(key).alias(alias))


def marginal_totals(cells: DataFrame, left: str, right: str, count: str = "cnt",
                    left_total: str | None = None, right_total: str | None = None,
                    grand_total: str = "total_cnt") -> DataFrame:
    """Attach each cell's row, column and grand totals of ``count``.

    The cell table has one row per distinct pair. Row and column totals are
    window sums partitioned by each axis; the grand total is a one-row
    aggregate broadcast back, so no step gathers all cells into one task.
    """
    lt = left_total or f"{left}_cnt"
    rt = right_total or f"{right}_cnt"
    c = F.col(count)
    grand = cells.agg(F.sum(c).alias(grand_total))
    return attach_scalars(cells
                          .withColumn(lt, F.sum(c).over(Window.partitionBy(left)))
                          .withColumn(rt, F.sum(c).over(Window.partitionBy(right))), grand)


def lift_columns(count: str, left_total: str, right_total: str, grand_total: str,
                 rounded: bool) -> dict[str, Column]:
    """``country_share``, ``global_share`` and ``lift`` expressions for a totals table.

    Rounded: shares to 4 places and lift to 2, each from the exact fraction.
    """
    n, nl, nr, tot = (F.col(x) for x in (count, left_total, right_total, grand_total))
    if rounded:
        big = [x.cast("decimal(38,0)") for x in (n, nl, nr, tot)]
        return {
            "country_share": rounded_ratio(big[0], big[1], 4),
            "global_share": rounded_ratio(big[2], big[3], 4),
            "lift": rounded_ratio(big[0] * big[3], big[1] * big[2], 2),
        }
    share = n.cast("double") / nl.cast("double")
    glob = nr.cast("double") / tot.cast("double")
    return {"country_share": share, "global_share": glob, "lift": share / glob}
