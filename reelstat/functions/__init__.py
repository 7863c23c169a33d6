"""Scalar and aggregate column functions."""

from reelstat.functions.scalar import (
    UNICODE_SPACE_CLASS,
    exact_mean_rounded,
    exact_mean_whole,
    fixed_point_mean,
    fixed_point_stddev,
    floor_bucket,
    format_percent,
    int_div,
    parse_number,
    ratio,
    round_half_up,
    rounded_ratio,
    split_tokens,
    split_trimmed,
    tenths,
    trim_token,
)

__all__ = [
    "UNICODE_SPACE_CLASS",
    "exact_mean_rounded",
    "exact_mean_whole",
    "fixed_point_mean",
    "fixed_point_stddev",
    "floor_bucket",
    "format_percent",
    "int_div",
    "parse_number",
    "ratio",
    "round_half_up",
    "rounded_ratio",
    "split_tokens",
    "split_trimmed",
    "tenths",
    "trim_token",
]
