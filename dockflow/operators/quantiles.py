"""Exact percentiles of weighted values per group, without gathering a group in one task.

Input rows are (keys..., value, weight): a value seen ``weight`` times.  A
percentile interpolates linearly between neighbouring order statistics, as
Spark's ``percentile``, NumPy and DuckDB's ``quantile_cont`` do; the median
of an even count is the mean of the two middle values.

Spark's ``percentile(value, 0.5, weight)`` keeps a map of every distinct
value of a group and merges it in one task per group.  That is fine while
every group holds few distinct values, so it stays the fast path behind a
checked bound.  Beyond it, a group (say a station holding a third of all
trips, with jittered positions) is spread over many tasks: the values are
range-partitioned and sorted across the cluster, a global running sum of the
weights gives each value its position inside its group, and only the (at
most two) rows holding the middle positions are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import join_small
from .ranking import ranked

# Largest number of (value, weight) rows in any one group for which the
# single-task ``percentile`` aggregate is used.
MAX_VALUES_PER_GROUP = 100_000


def largest_group(df: DataFrame, keys: list[str]) -> int:
    """Rows in the largest group (0 for an empty table); one small aggregation."""
    top = df.groupBy(*keys).count().agg(F.max("count")).first()[0]
    return int(top or 0)


def weighted_percentile(df: DataFrame, keys: list[str], p: float, value: str = "value", weight: str = "freq",
                        name: str = "percentile",
                        max_values_per_group: int = MAX_VALUES_PER_GROUP) -> DataFrame:
    """One row per group (one row in all with no keys): the exact ``p`` percentile of weighted values."""
    if largest_group(df, keys) <= max_values_per_group:
        return df.groupBy(*keys).agg(F.expr(f"percentile(`{value}`, {float(p)!r}, `{weight}`)").alias(name))
    return distributed_weighted_percentile(df, keys, p, value, weight, name)


def weighted_median(df: DataFrame, keys: list[str], value: str = "value", weight: str = "freq",
                    name: str = "median", max_values_per_group: int = MAX_VALUES_PER_GROUP) -> DataFrame:
    """One row per group: keys and the exact median of ``value`` weighted by ``weight``."""
    return weighted_percentile(df, keys, 0.5, value, weight, name, max_values_per_group)


def distributed_weighted_percentile(df: DataFrame, keys: list[str], p: float, value: str = "value",
                                    weight: str = "freq", name: str = "percentile") -> DataFrame:
    """The same percentile, with no group's values held by one task.

    Repeated (keys, value) rows are summed first (combining map-side), so the
    order (keys, value) is total.  ``ranked`` then adds the running weight sum
    in that order across all groups; a group's first position is the smallest
    running sum before any of its rows.  With total weight n the target
    position is p (n - 1), 0-based; the values at its floor and ceiling are
    interpolated as Spark's ``percentile`` does.
    """
    group = list(keys) or ["_all"]
    src = df if keys else df.withColumn("_all", F.lit(0))
    values = src.where(F.col(value).isNotNull()).groupBy(*group, value).agg(
        F.sum(weight).cast("bigint").alias("_w"))
    order = [F.col(k) for k in group] + [F.col(value)]
    cum = ranked(values, order, name="_rank", running_sum="_w", sum_name="_cum")
    before = F.col("_cum") - F.col("_w")
    groups = cum.groupBy(*group).agg(F.min(before).alias("_start"), F.sum("_w").alias("_n"))
    located = join_small(cum, groups, group)
    pos = before - F.col("_start")
    position = F.lit(float(p)) * (F.col("_n") - 1)
    lo, hi = F.floor(position), F.ceil(position)
    middle = located.where((pos <= hi) & (pos + F.col("_w") > lo))
    ends = middle.groupBy(*group).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"),
                                      F.first("_n").alias("_n"))
    result = (F.when((lo == hi) | (F.col("_lo") == F.col("_hi")), F.col("_lo"))
              .otherwise((hi - position) * F.col("_lo") + (position - lo) * F.col("_hi")))
    return ends.select(*keys, result.alias(name))


def distributed_weighted_median(df: DataFrame, keys: list[str], value: str = "value", weight: str = "freq",
                                name: str = "median") -> DataFrame:
    """The median through ``distributed_weighted_percentile``."""
    return distributed_weighted_percentile(df, keys, 0.5, value, weight, name)
