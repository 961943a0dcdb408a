"""Column expressions shared by the operators."""

from derrick.functions.numeric import (
    exact_mean,
    exact_sum,
    round_half_even,
    safe_ratio,
    sum_or_zero,
)
from derrick.functions.binning import equal_width_bin, bin_lower_edge

__all__ = [
    "exact_mean",
    "exact_sum",
    "round_half_even",
    "safe_ratio",
    "sum_or_zero",
    "equal_width_bin",
    "bin_lower_edge",
]
