"""Operators over multi-valued text columns (``a/b/c`` lists)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions.scalar import split_tokens, split_trimmed, trim_token


def explode_tokens(df: DataFrame, column: str, alias: str, sep: str = "/",
                   exclude: Sequence[str] = ("",), keep: Sequence[str] | None = None,
                   whitespace: str = "space") -> DataFrame:
    """One row per trimmed token of ``column``, minus ``exclude``; repeats stay.

    ``keep`` lists the columns copied onto each token row (default: all but
    ``column``). NULL lists give no rows.
    """
    keep = [c for c in df.columns if c != column] if keep is None else list(keep)
    exploded = df.select(*keep, F.explode(split_tokens(column, sep)).alias(alias))
    trimmed = exploded.withColumn(alias, trim_token(alias, whitespace))
    return trimmed.where(~F.col(alias).isin(list(exclude)))


def explode_raw(df: DataFrame, column: str, alias: str, sep: str = "/",
                keep: Sequence[str] | None = None) -> DataFrame:
    """One row per token exactly as written: neither trimmed nor filtered."""
    keep = [c for c in df.columns if c != column] if keep is None else list(keep)
    return df.select(*keep, F.explode(split_tokens(column, sep)).alias(alias))


def clean_token_set(col: str | Column, sep: str = "/", exclude: Sequence[str] = ("",),
                    whitespace: str = "space") -> Column:
    """The distinct trimmed tokens of a list value, without ``exclude``."""
    drop = F.array(*[F.lit(x) for x in exclude]) if exclude else F.array().cast("array<string>")
    return F.array_except(split_trimmed(col, sep, whitespace), drop)


def explode_pairs(df: DataFrame, key: str, left: str, right: str, sep: str = "/",
                  left_exclude: Sequence[str] = ("",), right_exclude: Sequence[str] = ("",),
                  left_alias: str | None = None, right_alias: str | None = None,
                  whitespace: str = "space", distinct: bool = False) -> DataFrame:
    """All (left token, right token) combinations within each row, with ``key``.

    Tokens are trimmed and filtered before the second explode, so excluded
    tokens never multiply rows. With ``distinct``, a token repeated within a
    row counts once, which makes each (key, left, right) triple unique when
    ``key`` is unique.
    """
    la, ra = left_alias or left, right_alias or right
    if distinct:
        lt = clean_token_set(left, sep, left_exclude, whitespace)
        rt = clean_token_set(right, sep, right_exclude, whitespace)
        return (df.select(key, F.explode(lt).alias(la), rt.alias("_r"))
                .select(key, la, F.explode("_r").alias(ra)))
    lefts = explode_tokens(df.select(key, left, right), left, la, sep, left_exclude,
                           keep=[key, right], whitespace=whitespace)
    return explode_tokens(lefts, right, ra, sep, right_exclude, keep=[key, la],
                          whitespace=whitespace)
