"""Prepare training documents: keep good ones, drop repeats and benchmark text, mix the sources.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder) and
returns what it keeps; ``run`` stores the result of every step as a table in
the session's checkpoint folder and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import decontamination, jobs, lines, mixing, quality, simhash
from dockflow.llm.texts import ROW_KEY, keyed, quoted
from dockflow.session import materialize
from dockflow.sources.tables import read_table


# The columns that the operators read; all others are carried along under names that no operator uses.
_READ = ("doc_id", "text", "source")


def _carried(docs: DataFrame) -> DataFrame:
    """``docs`` with its other columns renamed, so that no operator's own column takes the place of one."""
    return docs.select(*(F.col(quoted(c)).alias(c if c in _READ else f"__own_{i}") for i, c in enumerate(docs.columns)))


def _restored(left: DataFrame, docs: DataFrame, changed: bool = False) -> list[Column]:
    """The columns of ``docs`` by their names; ``n_chars`` is counted anew for ``changed`` texts."""
    return [F.length("text").cast("long").alias(c) if changed and c == "n_chars" else left[c if c in _READ else f"__own_{i}"].alias(c)
            for i, c in enumerate(docs.columns)]


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, fitted to the labels outside the held-out fifth, does not reject.

    Null and empty texts are judged like any other; rows without an id are too, though they teach nothing.
    """
    own = _carried(docs)
    model = quality.fit_quality(own, read_table(spark, folder, "labels").where(~jobs.held_out()))
    good = quality.quality_scores(own, model, own.columns).where(F.col("score") >= jobs.GOOD)
    return good.select(*_restored(good, docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of repeated line runs; those that lose all their words go.

    Texts that were null or empty before stay as they are.
    """
    left = lines.without_repeated_lines(_carried(docs))
    emptied = (F.col("n_deleted_lines") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    left = left.where(~F.coalesce(emptied, F.lit(False)))
    return left.select(*_restored(left, docs, changed=True))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    A row is known by its id and text, so repeated ids with different texts are
    judged apart, and of rows that agree in both one stays.  A document without
    an id stays only if no other of its group has one.  Null and empty texts
    form one group.
    """
    own = keyed(_carried(docs), "doc_id", "text")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY)
    groups = simhash.near_duplicates(own.select(place.alias("place"), "text"), "place")
    first = groups.where(F.col("place").eqNullSafe(F.col("component_id"))).select(*(F.col("place")[k].alias(k) for k in ROW_KEY))
    # The join leaves the rows partitioned and sorted by the key, so dropping equal rows moves nothing.
    left = own.join(first.hint("merge"), ROW_KEY, "left_semi").dropDuplicates(ROW_KEY)
    return left.select(*_restored(left, docs))


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages they share with evaluation texts; none goes, and null texts stay null."""
    left = decontamination.remove_contamination(_carried(docs), read_table(spark, folder, "benchmark"))
    return left.select(*_restored(left, docs, changed=True))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mixture takes it, numbered by ``copy``, which replaces a column of that name.

    Documents without a source are a source of their own.
    """
    mixed = mixing.mixture(_carried(docs), jobs.source_weights(docs)).where("copies > 0")
    kept = [c for c, name in zip(_restored(mixed, docs), docs.columns, strict=True) if name.lower() != "copy"]
    return mixed.select(*kept, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
