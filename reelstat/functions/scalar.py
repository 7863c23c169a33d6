"""Scalar column functions.

All of them build JVM-side expressions (no Python per row), so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Unicode calls white space: tab, line feed, vertical tab,
# form feed, carriage return, next line (U+0085) and the separator
# categories (spaces such as U+0020, U+00A0, U+3000; line and paragraph
# separators). Written so that Java and RE2 regular expressions agree.
UNICODE_SPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(col: Column | str, sep: str = "/") -> Column:
    """Split a delimited string into an array; empty tokens are kept, NULL stays NULL."""
    return F.split(_col(col), re.escape(sep), -1)


def trim_token(col: Column | str, whitespace: str = "space") -> Column:
    """Strip a token's edges.

    ``space`` strips U+0020 only (Spark's ``trim``); ``unicode`` strips every
    Unicode white-space character, as Python's ``str.strip`` does.
    """
    if whitespace == "space":
        return F.trim(_col(col))
    if whitespace == "unicode":
        edge = f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"
        return F.regexp_replace(_col(col), edge, "")
    raise ValueError(f"unknown whitespace mode {whitespace!r}")


def split_trimmed(col: Column | str, sep: str = "/", whitespace: str = "space") -> Column:
    """Split and trim every token in one regular-expression split.

    Equivalent to trimming each piece of :func:`split_tokens`, but needs no
    lambda, so it is code-generated: the whole value is trimmed, then split
    at the separator together with any padding around it.
    """
    pad = " *" if whitespace == "space" else f"{UNICODE_SPACE_CLASS}*"
    return F.split(trim_token(col, whitespace), f"{pad}{re.escape(sep)}{pad}", -1)


def round_half_up(col: Column | str, digits: int = 0) -> Column:
    """Round half away from zero to ``digits`` places."""
    return F.round(_col(col), digits)


def floor_bucket(col: Column | str, width: int = 10) -> Column:
    """Start of the ``width``-wide bucket holding a value, as bigint (year to decade)."""
    return (F.floor(_col(col) / F.lit(width)) * F.lit(width)).cast("bigint")


def ratio(a: Column | str, b: Column | str) -> Column:
    """True division; a zero or NULL divisor gives NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def int_div(a: Column | str, b: Column | str) -> Column:
    """Integral division of non-negative whole numbers, as bigint.

    The operands may be decimals of any size; the quotient must fit a bigint.
    """
    return F.call_function("div", _col(a), _col(b))


def _whole(c: Column | str | int) -> Column:
    return (F.lit(c) if isinstance(c, int) else _col(c)).cast("decimal(38,0)")


def rounded_ratio(num: Column | str, den: Column | str, digits: int) -> Column:
    """``num / den`` rounded half up to ``digits`` places, exactly, as double.

    Both operands are non-negative whole numbers. The rounding works on the
    exact rational value, so a quotient that is exactly halfway rounds up,
    which floating-point division cannot promise.
    """
    n, d = _whole(num), _whole(den)
    scale = 10**digits
    q = int_div(n * F.lit(2 * scale) + d, d * F.lit(2))
    return F.when(d > 0, q.cast("double") / F.lit(float(scale)))


def tenths(col: Column | str, scale: int = 1) -> Column:
    """A value with ``scale`` decimal places as a whole number (8.3 -> 83)."""
    return F.round(_col(col) * F.lit(10**scale)).cast("bigint")


def exact_mean_rounded(col: Column | str, digits: int = 2, scale: int = 1,
                       keep_nan: bool = False) -> Column:
    """Aggregate: mean of values with ``scale`` decimals, rounded half up exactly.

    NULLs are skipped; the mean of no values is NULL. With ``keep_nan``, a
    NaN among the values makes the mean NaN; otherwise NaN must not occur.
    """
    if isinstance(col, str):
        # One parsed expression instead of about fifty Column calls; same operations.
        c = f"`{col}`"
        finite = f"CASE WHEN NOT isnan({c}) THEN {c} END"
        total = f"CAST(sum(CAST(round({finite} * {10**scale}) AS BIGINT)) AS DECIMAL(38,0))"
        den = f"CAST(count({finite}) * {10**scale} AS DECIMAL(38,0))"
        q = f"(({total} * {2 * 10**digits} + {den}) div ({den} * 2))"
        body = f"CASE WHEN {den} > 0 THEN CAST({q} AS DOUBLE) / {float(10**digits)} END"
        return F.expr(_nan_guard_sql(col, body, keep_nan))
    c = _col(col)
    finite = F.when(~F.isnan(c), c)
    # A bigint sum of tenths holds 10^17 ratings of 10.0; the rounding widens it.
    total = F.sum(tenths(finite, scale))
    n = F.count(finite)
    mean = rounded_ratio(total, n * F.lit(10**scale), digits)
    if keep_nan:
        return F.when(F.max(F.isnan(c).cast("int")) == 1, F.lit(float("nan"))).otherwise(mean)
    return mean


def _scaled_whole_sql(col: str, scale: int) -> str:
    c = f"`{col}`"
    return f"CAST(round(CASE WHEN NOT isnan({c}) THEN {c} END * {10**scale}) AS DECIMAL(38,0))"


def _nan_guard_sql(col: str, body: str, keep_nan: bool) -> str:
    if not keep_nan:
        return body
    return f"CASE WHEN max(CAST(isnan(`{col}`) AS INT)) = 1 THEN CAST('NaN' AS DOUBLE) ELSE {body} END"


# The two fixed-point aggregates below are written as one SQL expression each:
# a report builds dozens of them, and one parsed expression costs one call
# where the same expression assembled from Column operators costs about fifty.

def fixed_point_mean(col: str, scale: int = 0, keep_nan: bool = False) -> Column:
    """Aggregate: mean of a column whose values have ``scale`` decimals, from their exact integer sum.

    The sum is exact, so the one division at the end gives the same double
    whatever the partitioning or summation order. NULL without values; with
    ``keep_nan`` a NaN among the values gives NaN.
    """
    t = _scaled_whole_sql(col, scale)
    body = (f"CASE WHEN count({t}) > 0 THEN CAST(sum({t}) AS DOUBLE) / "
            f"CAST(count({t}) * {10**scale} AS DOUBLE) END")
    return F.expr(_nan_guard_sql(col, body, keep_nan))


def fixed_point_stddev(col: str, scale: int = 0, keep_nan: bool = False) -> Column:
    """Aggregate: sample standard deviation of a column with ``scale`` decimals, from exact moments.

    ``sqrt((n·Σt² − (Σt)²) / (n·(n−1))) / 10^scale`` with ``t`` the values as
    whole numbers: the numerator is exact, so the result does not depend on
    summation order. NULL below two values.
    """
    t = _scaled_whole_sql(col, scale)
    n = f"count({t})"
    exact = f"CAST({n} AS DECIMAL(38,0)) * sum({t} * {t}) - sum({t}) * sum({t})"
    body = (f"CASE WHEN {n} > 1 THEN sqrt(CAST({exact} AS DOUBLE) / "
            f"(CAST({n} AS DOUBLE) * CAST({n} - 1 AS DOUBLE))) / {float(10**scale)} END")
    return F.expr(_nan_guard_sql(col, body, keep_nan))


def exact_mean_whole(col: Column | str) -> Column:
    """Aggregate: mean of whole numbers rounded half up to a whole number, as double."""
    c = _col(col)
    return rounded_ratio(F.sum(c.cast("decimal(38,0)")), F.count(c), 0)


def format_percent(count: Column | str, total: Column | str | None = None,
                   digits: int = 2) -> Column:
    """A share as text with ``digits`` decimals and a '%' sign, e.g. '12.50%'.

    With ``total``: ``100·count/total`` for whole numbers, rounded half up on
    the exact value, NULL when ``total`` is zero. Without: ``count`` is
    already a ratio (a double) and is shown as a percentage.
    """
    if total is None:
        r = _col(count)
        return F.when(r.isNotNull(), F.format_string(f"%.{digits}f%%", r * F.lit(100.0)))
    scale = 10**digits
    q = int_div(_whole(count) * F.lit(200 * scale) + _whole(total), _whole(total) * F.lit(2))
    whole = F.floor(q / F.lit(scale)).cast("bigint").cast("string")
    frac = F.lpad((q % F.lit(scale)).cast("string"), digits, "0")
    text = F.concat(whole, F.lit("."), frac, F.lit("%")) if digits else F.concat(whole, F.lit("%"))
    return F.when(_col(total) > 0, text)


_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def parse_number(col: Column | str, to: str = "double") -> Column:
    """Read a text field as a number.

    Text that, without surrounding spaces, is a plain decimal number gives
    that number ('1994.0' is 1994.0); 'NaN' gives NaN for doubles; any other
    text ('NA', '未知', empty) gives NULL.
    """
    t = F.trim(_col(col))
    if to == "double":
        return (F.when(t.rlike(_DECIMAL), t.try_cast("double"))
                .when(t == "NaN", F.lit(float("nan"))))
    if to in ("bigint", "long", "int"):
        target = "int" if to == "int" else "bigint"
        return (F.when(t.rlike(_INTEGER), t.try_cast(target))
                .when(t.rlike(_DECIMAL), t.try_cast("double").try_cast(target)))
    raise ValueError(f"unsupported target type {to!r}")
