"""Equal-width binning for chart grids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def equal_width_bin(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin index of ``value`` on [lo, hi] split into ``bins`` equal cells.

    ``floor((v - lo) / (hi - lo) * bins)``; the maximum goes to the last bin and
    a constant axis (hi == lo) to bin 0. Unlike ``width_bucket`` the maximum does
    not get a bin of its own.
    """
    raw = F.floor((value - lo) / (hi - lo) * F.lit(bins))
    return F.when(hi > lo, F.least(raw, F.lit(bins - 1))).otherwise(F.lit(0)).cast("int")


def bin_lower_edge(bin_col: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Lower edge of a bin: lo + bin * (hi - lo) / bins."""
    return lo + bin_col.cast("double") * (hi - lo) / F.lit(float(bins))
