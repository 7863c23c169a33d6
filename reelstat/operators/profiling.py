"""Profiling operators: missing-value profile, numeric summaries, value counts, audits.

Each profile is a single aggregate over the input, so a table is scanned
once however many columns it has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions.scalar import fixed_point_mean, fixed_point_stddev, format_percent, ratio
from reelstat.operators.cleaning import is_missing
from reelstat.operators.relational import attach_scalars


def missing_profile(df: DataFrame, mode: str = "blank", as_percent: bool = False) -> DataFrame:
    """Per column: ``field``, ``missing_count`` and ``missing_ratio`` (or ``missing_pct``).

    One aggregate computes every count; the result is then unpivoted into one
    row per column, in stored order. The ratio is NULL for an empty table.
    """
    cols = df.columns
    counts = [F.count_if(is_missing(F.col(c), mode)).alias(f"_m{i}") for i, c in enumerate(cols)]
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *counts)
    pairs = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', _m{i}" for i, c in enumerate(cols))
    long = agg.selectExpr("_rows", f"stack({len(cols)}, {pairs}) as (field, missing_count)")
    if as_percent:
        share = format_percent(F.col("missing_count"), F.col("_rows")).alias("missing_pct")
    else:
        share = ratio("missing_count", "_rows").alias("missing_ratio")
    return long.select("field", F.col("missing_count").cast("bigint"), share)


def _mean(c: str, scales: Mapping[str, int] | None, keep_nan: bool = False):
    if scales and c in scales:
        return fixed_point_mean(c, scales[c], keep_nan)
    return F.avg(c)


def _stddev(c: str, scales: Mapping[str, int] | None, keep_nan: bool = False):
    if scales and c in scales:
        return fixed_point_stddev(c, scales[c], keep_nan)
    return F.stddev_samp(c)


def numeric_summary(df: DataFrame, columns: Sequence[str],
                    scales: Mapping[str, int] | None = None) -> DataFrame:
    """Four rows labelled ``mean``, ``stddev``, ``min`` and ``max``; one double column per input.

    Statistics skip NULLs; the standard deviation is the sample form, NULL
    below two values. ``scales`` names columns whose values have a fixed
    number of decimals; their mean and deviation come from exact integer
    moments and do not depend on partitioning.
    """
    stats = {"mean": lambda c: _mean(c, scales), "stddev": lambda c: _stddev(c, scales),
             "min": F.min, "max": F.max}
    aggs = [fn(c).cast("double").alias(f"_{s}_{i}")
            for s, fn in stats.items() for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    rows = []
    for s in stats:
        rows.append(f"'{s}'")
        rows.extend(f"_{s}_{i}" for i in range(len(columns)))
    names = ", ".join(f"`{c}`" for c in columns)
    return one.selectExpr(f"stack({len(stats)}, {', '.join(rows)}) as (summary, {names})")


def numeric_stats_wide(df: DataFrame, columns: Sequence[str],
                       scales: Mapping[str, int] | None = None) -> DataFrame:
    """One row: every ``<c>_mean``, then ``<c>_std``, ``<c>_min`` and ``<c>_max``.

    As in Spark's own statistics, a NaN makes mean and deviation NaN.
    ``scales`` works as in :func:`numeric_summary`.
    """
    return df.agg(
        *[_mean(c, scales, keep_nan=True).alias(f"{c}_mean") for c in columns],
        *[_stddev(c, scales, keep_nan=True).alias(f"{c}_std") for c in columns],
        *[F.min(c).alias(f"{c}_min") for c in columns],
        *[F.max(c).alias(f"{c}_max") for c in columns],
    )


def value_counts(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent whole values with their ``count``; ties by value ascending."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc(column)).limit(n)


def cleaning_audit(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: ``rows_before``, ``rows_after`` and ``rows_removed``."""
    before = raw.agg(F.count(F.lit(1)).alias("rows_before"))
    after = clean.agg(F.count(F.lit(1)).alias("rows_after"))
    return (attach_scalars(before, after)
            .withColumn("rows_removed", F.col("rows_before") - F.col("rows_after")))
