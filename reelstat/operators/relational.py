"""Scalars on every row, and the first rows overall or of each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Put the columns of a one-row frame (a global aggregate) on every row.

    Each column becomes a scalar subquery: Spark computes the one row once,
    merges subqueries over the same frame, and inlines the values, so no
    join is planned. An empty frame gives NULLs.
    """
    return df.withColumns({c: one_row.select(c).scalar() for c in one_row.columns})


def top_k_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                    k: int = 3, alias: str = "rn") -> DataFrame:
    """Number rows 1, 2, ... within each group and keep the first ``k``.

    Ties get different numbers. The literal ``rn <= k`` filter lets Spark
    place a per-group limit before the shuffle, so a hot group sends only
    ``k`` rows per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(alias, F.row_number().over(w)).where(F.col(alias) <= k)


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Global first ``k`` rows in the given order (a single top-k, no full sort)."""
    return df.orderBy(*order_by).limit(k)
