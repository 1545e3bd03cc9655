"""Mix text sources to target weights without repeating any source too often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import join_small
from ..session import materialize
from .texts import quoted

MAX_EPOCHS = 3.0
SEED = 17
# A source's words are near enough to their target at this share of it.
CLOSE = 0.005
# Documents get a random place of 63 bits; the upper 12 name one of 4,096 ranges, by
# which the end of a source's fractional repetition is found.
_RANGE_SHIFT = 51


def text_size(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_filling(sources: DataFrame, max_epochs: float = MAX_EPOCHS, total: float | None = None) -> DataFrame:
    """Add ``target`` to sources with a ``size`` and a positive ``weight``.

    Targets follow the weights and share ``total`` (by default all sizes).  A
    source stops at ``max_epochs`` times its size; what it cannot take goes to
    the others by weight, until no target is above its limit.  If all sources
    reach it, the total is not used up.
    """
    limit = F.col("size") * F.lit(float(max_epochs))
    if total is None:
        total = float(sources.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0])
    level = 0.0  # target for each unit of weight
    while True:
        full = limit <= level * F.col("weight")
        taken, free = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (taken or 0.0)) / free if free else level
        if not higher > level:
            return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")) if free else limit)
        level = higher


def _fitting_documents(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """For each source, the stretches of the order whose documents add up to nearly ``rest`` words.

    Documents are taken in order, and one that is too long for what is still
    missing is passed over.  Each step goes on to the first that would not fit
    any more: ``after`` and ``before`` are its ends, ``longest`` the words missing
    at its beginning.  Large sources are done after one step.
    """
    same = F.col("__s").eqNullSafe(F.col("source"))
    sized = sized.where("size > 0").withColumnRenamed("source", "__s")
    missing = plan.select("source", "target", "rest", F.lit(-1).cast("long").alias("after")).where("rest > 0")
    steps = None
    while True:
        fitting = join_small(sized, missing, same).where("order > after and size <= rest")
        # At most 4,096 rows of each source, among them the range in which the step ends.
        parts = materialize(fitting.groupBy("source", "part").agg(F.sum("size").alias("size")), "size-parts")
        earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        parts = parts.withColumn("earlier", F.coalesce(F.sum("size").over(earlier), F.lit(0))).select(F.col("source").alias("__p"), "part", "size", "earlier")
        last = parts.join(missing, F.col("__p").eqNullSafe(F.col("source"))).where("earlier <= rest and earlier + size > rest")
        last = materialize(last.select("source", "target", "rest", "after", F.col("part").alias("last_part"), "earlier"), "last-parts")
        so_far = F.col("earlier") + F.sum("size").over(Window.partitionBy("source").orderBy("order"))
        ends = join_small(sized, last, same & (F.col("part") == F.col("last_part"))).where("order > after and size <= rest").withColumn("so_far", so_far)
        ends = ends.groupBy("source", "target", "rest", "after", "earlier").agg(
            F.min(F.when(F.col("so_far") > F.col("rest"), F.col("order"))).alias("before"),
            F.max(F.when(F.col("so_far") <= F.col("rest"), F.col("so_far"))).alias("taken"))
        # Where no range holds the end, all that fits is taken.
        own = missing.alias("m").join(ends.alias("e"), F.col("m.source").eqNullSafe(F.col("e.source")), "left").select(
            "m.*", "e.before", F.coalesce("e.taken", "e.earlier").alias("taken"))
        own = materialize(own, "mixture-steps")
        step = own.select("source", F.struct("after", F.coalesce("before", F.lit((1 << 63) - 1)).alias("before"), F.col("rest").alias("longest")).alias("step"))
        steps = step if steps is None else steps.union(step)
        missing = own.where("before is not null").select("source", "target", (F.col("rest") - F.col("taken")).alias("rest"), F.col("before").alias("after")) \
            .where((F.col("rest") >= 1) & (F.col("rest") > CLOSE * F.col("target")))
        if missing.isEmpty():
            return steps.groupBy("source").agg(F.collect_list("step").alias("steps"))


def mixture(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
            max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mixture takes each document.

    ``weights`` has one row (source, weight) for each source, null included.
    Whole repetitions take all documents of a source; the fraction that is left
    takes documents in a seeded pseudo-random order, passing over those too long
    for what is missing.  Above one half, the documents to leave out are chosen
    that way, so there are always short ones to come close with.  The same rows
    and seed give the same mixture.  Texts without words have size 0; columns
    of these names are replaced.
    """
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(quoted(id_col)), F.col(quoted(text_col))), 1)
    sized = materialize(docs.select(F.col(quoted(source_col)).alias("source"), text_size(F.col(quoted(text_col))).alias("size"),
                                    order.alias("order"))
                        .withColumn("part", F.shiftright("order", _RANGE_SHIFT)), "text-sizes")
    by_source = sized.groupBy("source").agg(F.sum("size").alias("size")).alias("s") \
        .join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))).select("s.*", F.col("w.weight").cast("double").alias("weight"))
    plan = water_filling(materialize(by_source, "source-sizes"), max_epochs)
    epochs = F.coalesce(F.col("target") / F.nullif(F.col("size"), F.lit(0)), F.lit(0.0))
    plan = plan.select("source", F.col("size").alias("source_size"), "target", F.floor(epochs).alias("whole"), (epochs - F.floor(epochs)).alias("part"))
    leave = F.col("part") > 0.5
    plan = materialize(plan.select("source", "source_size", "target", "whole", leave.alias("__leave"),
                                   (F.when(leave, 1 - F.col("part")).otherwise(F.col("part")) * F.col("source_size")).alias("rest")), "source-targets")
    steps = _fitting_documents(sized, plan).withColumnRenamed("source", "__e")
    plan = materialize(plan.join(steps, F.col("source").eqNullSafe(F.col("__e")), "left").select(
        F.col("source").alias("__source"), "source_size", "target", "whole", "__leave", F.col("steps").alias("__steps")), "mixture-plan")
    kept = [quoted(c) for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    own_size = text_size(F.col(quoted(text_col)))
    chosen = F.coalesce(F.exists("__steps", lambda s: (order > s["after"]) & (order < s["before"]) & (own_size <= s["longest"])), F.lit(False))
    return join_small(docs.select(*kept), plan, F.col(quoted(source_col)).eqNullSafe(F.col("__source"))) \
        .select(*kept, own_size.alias("size"), "source_size", "target", (F.col("whole") + (chosen != F.col("__leave")).cast("int")).cast("int").alias("copies"))
