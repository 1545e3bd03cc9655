"""Join helpers that broadcast a side only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound below which a dimension-like side (file listing, month flags,
# parameter sets) is shipped to every executor instead of shuffled.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when its size is proven small.

    Above the bound the join is left to the planner (sort-merge, or a runtime
    broadcast chosen by adaptive execution from measured sizes).
    """
    if fits_broadcast(small, max_rows):
        small = F.broadcast(small)
    return big.join(small, on, how)


def join_bounded(big: DataFrame, small: DataFrame, on, small_is_bounded: bool, how: str = "inner") -> DataFrame:
    """Join to a side whose size is bounded by an already checked table.

    Per-file and per-month decision tables have at most one row per listed
    file; callers check the listing once (a bounded read) and pass the
    answer here, so the data-derived side is never counted on its own.
    """
    return big.join(F.broadcast(small) if small_is_bounded else small, on, how)
