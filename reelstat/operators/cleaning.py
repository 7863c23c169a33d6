"""Cleaning operators: missing values, deduplication, filling, imputing and casts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.operators.quantiles import approx_median, exact_percentile
from reelstat.operators.relational import attach_scalars


def is_missing(col: Column | str, mode: str = "blank") -> Column:
    """Whether a value counts as missing.

    ``blank``: NULL, or text that is empty or only U+0020 spaces.
    ``empty``: NULL or exactly the empty string. Numbers are never blank and
    NaN is a value, so both modes go through the text form.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    if mode == "blank":
        return c.isNull() | (F.trim(text) == "")
    if mode == "empty":
        return c.isNull() | (text == "")
    raise ValueError(f"unknown missing mode {mode!r}")


def filter_missing(df: DataFrame, column: str, mode: str = "blank") -> DataFrame:
    """Rows whose ``column`` is missing in the given mode."""
    return df.where(is_missing(column, mode))


FIXED_WIDTH = ("tinyint", "smallint", "int", "bigint", "float", "double", "boolean", "date", "timestamp",
               "timestamp_ntz")


def dedup_by_key(df: DataFrame, keys: Sequence[str],
                 order_by: Sequence[str] | str | None = None) -> DataFrame:
    """Keep one whole row per key; NULL keys form one group.

    Without ``order_by`` any copy may survive (Spark's ``dropDuplicates``).
    With it, the row with the lowest ``order_by`` value (unique within a key)
    survives, independent of input order and partitioning. Map-side partial
    aggregation collapses a hot key before the shuffle, so a key holding a
    large share of the rows costs no more than any other.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if order_by is None:
        return df.dropDuplicates(keys)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    rest = [c for c in df.columns if c not in keys]
    kinds = dict(df.dtypes)
    if len(order) == 1 and all(kinds[c] in FIXED_WIDTH for c in rest):
        # Values of fixed width can be replaced in a hash table, so nothing is sorted.
        firsts = [F.min_by(F.col(c), F.col(order[0])).alias(c) for c in rest]
        return df.groupBy(*keys).agg(*firsts).select(*df.columns) if rest else df.dropDuplicates(keys)
    first = F.min_by(F.struct(*rest), F.struct(*order)).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, "_first.*").select(*df.columns)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with NULL, or NaN for floating columns, in any listed column."""
    return df.dropna(how="any", subset=list(columns))


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a constant per column; blank strings stay."""
    return df.fillna(dict(values))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to int, bigint or double.

    Fractions are cut off, and values that do not fit (or bad text, or NaN
    for whole-number types) become NULL instead of failing the job.
    """
    out = []
    for name in df.columns:
        if name not in types:
            out.append(F.col(name))
            continue
        target = types[name]
        src = df.schema[name].dataType
        c = F.col(name)
        if isinstance(src, T.StringType) and target in ("int", "bigint", "long"):
            c = F.coalesce(c.try_cast(target), c.try_cast("double").try_cast(target))
        else:
            c = c.try_cast(target)
        out.append(c.alias(name))
    return df.select(*out)


def median_value(df: DataFrame, column: str, relative_error: float = 0.01,
                 alias: str = "median") -> DataFrame:
    """One row: the median of ``column`` (approximate, or exact lower median when the error is 0)."""
    if relative_error <= 0:
        return exact_percentile(df, column, 0.5, alias)
    return approx_median(df, column, relative_error, alias)


def impute_median(df: DataFrame, column: str, relative_error: float = 0.01,
                  median: DataFrame | None = None, cast_to: str | None = "int") -> DataFrame:
    """Fill NULL or NaN in ``column`` with the integer part of its median.

    ``median`` may pass a one-row frame (first column the median) computed
    once elsewhere, so that every consumer uses the same value. When no value
    is known, the column stays NULL.
    """
    if median is None:
        median = median_value(df, column, relative_error)
    med_col = median.columns[0]
    fill = median.select(F.col(med_col).try_cast("int").alias("_fill"))
    c = F.col(column)
    dtype = df.schema[column].dataType
    missing = c.isNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        missing = missing | F.isnan(c)
    value = F.when(missing, F.col("_fill").cast(dtype)).otherwise(c)
    if cast_to is not None:
        value = value.try_cast(cast_to)
    filled = attach_scalars(df, fill).withColumn(column, value)
    return filled.select(*df.columns)
