"""Global ranks and running sums without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task.  Here the table is range-partitioned and sorted by the order keys
instead; each row's position inside its partition comes from
``monotonically_increasing_id`` (partition id in the upper bits, position in
the lower), and per-partition row counts and value sums - one row per
partition - give the offsets.  The sorted table is written once as a table
first, so both uses see the same partition assignment even if a task is
re-run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

_POSITION_BITS = 33


def ranked(df: DataFrame, order: list[Column], name: str = "rank", start: int = 1,
           running_sum: str | None = None, sum_name: str = "running_sum",
           partitions: int | None = None) -> DataFrame:
    """Add a dense position ``name`` (``start``-based) in ``order``.

    ``order`` must be a total order (end it with a unique key).  With
    ``running_sum`` also add ``sum_name``, the sum of that column over all rows
    up to and including this one.
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    tagged = materialize(sorted_df.withColumn("_mid", mid).select(
        "*",
        F.shiftrightunsigned(F.col("_mid"), _POSITION_BITS).alias("_pid"),
        F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"),
    ).drop("_mid"), "ranked")

    aggs = [F.count("*").alias("_n")]
    if running_sum:
        aggs.append(F.coalesce(F.sum(running_sum), F.lit(0.0)).alias("_s"))
    per_part = tagged.groupBy("_pid").agg(*aggs)
    # One row per partition: a tiny table, so this window is cheap.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_row_offset"),
        *([F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_sum_offset")] if running_sum else []),
    )
    out = tagged.join(F.broadcast(offsets), "_pid")
    out = out.withColumn(name, F.col("_row_offset") + F.col("_pos") + F.lit(start))
    if running_sum:
        local = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumn(sum_name, F.col("_sum_offset") + F.sum(running_sum).over(local))
    return out.drop("_pid", "_pos", "_row_offset", "_sum_offset")
