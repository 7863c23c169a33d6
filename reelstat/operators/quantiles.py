"""Approximate and exact percentiles as one-row DataFrames.

The exact percentile counts rows per distinct value and narrows down on the
wanted rank in bins, so that no task holds more than the bins of one round,
however the values are distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Logarithms are capped so that infinity has a bin, and shifted so that every double's is positive.
# The conditions on a bin's values read their counts too: so they stay above the counting, and all
# steps share it.
EXACT_PERCENTILE = """
WITH counts AS (
  SELECT v, count(*) AS c FROM {values} GROUP BY v
), magnitudes AS (
  SELECT min(v) AS lo, max(v) AS hi, sum(c) AS c FROM counts
  GROUP BY CASE WHEN v = 0 THEN 0 ELSE sign(v) * floor(64 * (1100 + least(log2(abs(double(v))), 1025))) END
), magnitude AS (
  SELECT struct(lo, hi, rank) AS at FROM (
    SELECT *, greatest(ceil(double({p}) * sum(c) OVER ()), 1) - sum(c) OVER (ORDER BY lo) + c AS rank FROM magnitudes
  ) WHERE rank BETWEEN 1 AND c
), parts AS (
  SELECT min(v) AS lo, max(v) AS hi, sum(c) AS c, max(at.rank) AS wanted
  FROM (SELECT *, (SELECT at FROM magnitude) AS at FROM counts)
  WHERE CASE WHEN v BETWEEN at.lo AND at.hi THEN c END > 0
  GROUP BY floor(1048576 * try_divide(double(v) - at.lo, double(at.hi) - at.lo))
), part AS (
  SELECT struct(lo, hi, rank) AS at FROM (
    SELECT *, wanted - sum(c) OVER (ORDER BY lo) + c AS rank FROM parts
  ) WHERE rank BETWEEN 1 AND c
), ranked AS (
  SELECT v, c, at.rank - sum(c) OVER (ORDER BY v) + c AS rank
  FROM (SELECT *, (SELECT at FROM part) AS at FROM counts)
  WHERE CASE WHEN v BETWEEN at.lo AND at.hi THEN c END > 0
)
SELECT max(v) FROM ranked WHERE rank BETWEEN 1 AND c
"""


def _known_values(df: DataFrame, column: str) -> DataFrame:
    """The non-NULL, non-NaN values of ``column`` as a one-column frame ``v``."""
    c = F.col(column)
    dtype = df.schema[column].dataType
    known = c.isNotNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        known = known & ~F.isnan(c)
    return df.select(c.alias("v")).where(known)


def approx_percentile(df: DataFrame, column: str, p: float = 0.75,
                      accuracy: int = 10000, alias: str = "value") -> DataFrame:
    """One row: an actual value whose rank is within ``n/accuracy`` of ``ceil(p·n)``.

    NULL and NaN are ignored; NULL when there are no values.
    """
    vals = _known_values(df, column)
    return vals.agg(F.percentile_approx("v", p, accuracy).alias(alias))


def approx_median(df: DataFrame, column: str, relative_error: float = 0.01,
                  alias: str = "value") -> DataFrame:
    """One row: approximate median with rank error ``relative_error·n``."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    return approx_percentile(df, column, 0.5, accuracy, alias)


def exact_percentile(df: DataFrame, column: str, p: float = 0.5, alias: str = "value") -> DataFrame:
    """One row: the smallest value ``v`` with at least ``p·n`` of the values ``<= v``.

    That is the value at position ``ceil(p·n)`` in ascending order (the
    discrete percentile) of a numeric column. NULL and NaN are ignored; NULL
    when there are none.

    Plan: the column is read once and its rows are counted per distinct value,
    with partial aggregation. These values are binned by magnitude, the bin
    with the wanted rank is divided evenly into a million bins, and a running
    count over the values of one of these gives the answer.
    """
    values = _known_values(df, column)
    return df.sparkSession.sql(EXACT_PERCENTILE, values=values, p=float(p)).toDF(alias)
