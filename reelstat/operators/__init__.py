"""DataFrame operators: relational steps, cleaning, profiling, lists, quantiles and scores."""

from reelstat.operators.cleaning import (
    cast_columns,
    dedup_by_key,
    drop_missing,
    fill_constants,
    filter_missing,
    impute_median,
    is_missing,
    median_value,
)
from reelstat.operators.multivalue import clean_token_set, explode_pairs, explode_raw, explode_tokens
from reelstat.operators.profiling import (
    cleaning_audit,
    missing_profile,
    numeric_stats_wide,
    numeric_summary,
    value_counts,
)
from reelstat.operators.quantiles import approx_median, approx_percentile, exact_percentile
from reelstat.operators.relational import attach_scalars, top_k, top_k_per_group
from reelstat.operators.scoring import (
    lift_columns,
    marginal_totals,
    pair_cells,
    vote_prior,
    weighted_scores,
)

__all__ = [
    "approx_median", "approx_percentile", "attach_scalars", "cast_columns", "clean_token_set",
    "cleaning_audit", "dedup_by_key", "drop_missing",
    "exact_percentile", "explode_pairs", "explode_raw", "explode_tokens",
    "fill_constants", "filter_missing",
    "impute_median", "is_missing", "lift_columns", "marginal_totals",
    "median_value", "missing_profile", "numeric_stats_wide", "numeric_summary", "pair_cells",
    "top_k", "top_k_per_group", "value_counts",
    "vote_prior", "weighted_scores",
]
