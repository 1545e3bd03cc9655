"""Delete later copies of runs of lines that repeat across a corpus.

Lines are replaced by numbers, and prefix doubling names every run of 1, 2,
4, ... lines: the name of a run is made of the names of its halves, so equal
names mean equal lines.  The suffixes of all documents that share their first
lines, up to the wanted number of words, form one longest-common-prefix
interval.  From there doubling goes on across the corpus, with no more than the
runs that still have a copy; overlapping runs that were copied from one passage
add up to that passage.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .texts import ROW_KEY, keyed, quoted

# A repeated run counts from this many words on: with one word, every line that was there before goes.
MIN_WORDS = 1

_WORD = r"[^\x20\x09-\x0D]+"


def _level(below: str, half: int) -> Column:
    """Names and word counts of runs twice as long, from those of ``half`` lines."""
    starts = F.when(F.size(below) > half, F.sequence(F.lit(0), F.size(below) - half - 1)).otherwise(F.expr("cast(array() as array<int>)"))
    at = lambda i: F.get(below, i)
    return F.transform(starts, lambda i: F.struct(F.xxhash64(at(i)["name"], at(i + half)["name"]).alias("name"),
                                                  (at(i)["words"] + at(i + half)["words"]).alias("words")))


def _shortest_runs(levels: list[str], min_words: int) -> Column:
    """For each line with words, the shortest run from there that has ``min_words`` words.

    Longer and longer runs are tried from the top level down, as in a binary
    search; what is left one line short of the goal is closed by one more line.
    """
    steps = F.array(*(F.struct(F.lit(1 << k).alias("lines"), F.col(levels[k]).alias("runs")) for k in reversed(range(len(levels)))))

    def extend(i: Column, so_far: Column, step: Column) -> Column:
        more = F.get(step["runs"], i + so_far["lines"])
        return F.when(so_far["words"] + more["words"] < min_words, F.struct(
            (so_far["lines"] + step["lines"]).alias("lines"), (so_far["words"] + more["words"]).alias("words"),
            F.xxhash64(so_far["name"], more["name"]).alias("name"))).otherwise(so_far)

    start = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words"), F.lit(0).cast("long").alias("name"))

    def run(i: Column) -> Column:
        return F.aggregate(steps, start, lambda so_far, step: extend(i, so_far, step))

    def closed(i: Column, short: Column) -> Column:
        last = F.get(levels[0], i + short["lines"])
        return F.struct(i.alias("at"), F.get("places", i).alias("first"), F.get("places", i + short["lines"]).alias("last"),
                        (short["words"] + last["words"]).alias("words"), F.xxhash64(short["name"], last["name"]).alias("name"))

    every = F.when(F.size(levels[0]) > 0, F.sequence(F.lit(0), F.size(levels[0]) - 1))
    short = F.transform(every, lambda i: F.struct(i.alias("i"), run(i).alias("short")))
    return F.filter(F.transform(short, lambda s: closed(s["i"], s["short"])), lambda r: r["last"].isNotNull())


def line_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Key, id and the shortest runs of ``min_words`` words of keyed documents.

    ``at`` numbers the lines with words; ``first`` and ``last`` number all lines.
    """
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        i.alias("place"), F.xxhash64(line).alias("name"), F.regexp_count(line, F.lit(_WORD)).alias("words"))), lambda x: x["words"] > 0)
    df = docs.select(*ROW_KEY, "id", lines.alias("lines"))
    df = df.select(*ROW_KEY, "id", F.col("lines.place").alias("places"), F.transform("lines", lambda x: F.struct(x["name"], x["words"])).alias("runs_0"))
    levels = ["runs_0"]
    while 1 << len(levels) < min_words:
        k = len(levels)
        df = df.withColumn(f"runs_{k}", _level(levels[-1], 1 << (k - 1)))
        levels.append(f"runs_{k}")
    return df.select(*ROW_KEY, "id", F.inline(_shortest_runs(levels, min_words)))


def _place() -> Column:
    return F.struct("id", *ROW_KEY, "at", "first")


def _with_copies(runs: DataFrame, name: list[str]) -> DataFrame:
    """The runs that occur at several places, with the first of these as ``original``."""
    intervals = runs.groupBy(*name).agg(F.min(_place()).alias("original"), F.max(_place()).alias("latest")).where("original <> latest")
    return runs.join(materialize(intervals.drop("latest"), "line-intervals"), name)


def copied_passages(shared: DataFrame) -> DataFrame:
    """Key and ``passages`` of the documents with later copies, from the shortest runs that have copies.

    From each line, the longest run of 1, 2, 4, ... shortest runs with an
    earlier copy counts, unless a run from a line before holds it.  Neighbours
    whose first copies lie just as far apart make one passage.
    """
    document = Window.partitionBy(*ROW_KEY)
    length, later = 1, []
    while not shared.isEmpty():
        later.append(shared.where(~_place().eqNullSafe(F.col("original"))).select(*ROW_KEY, "at", "first", "last", "original", (F.col("at") + length).alias("end")))
        ahead = document.orderBy("at").rangeBetween(length, length)
        longer = shared.select(*ROW_KEY, "id", "at", "first", F.first("last").over(ahead).alias("last"), "name", F.first("name").over(ahead).alias("next"))
        longer = longer.where("next is not null").withColumn("name", F.xxhash64("name", "next")).drop("next")
        length *= 2
        shared = materialize(_with_copies(longer, ["name"]), "longer-line-runs")
    if not later:
        later = [shared.select(*ROW_KEY, "at", "first", "last", "original", F.col("at").alias("end"))]
    in_order = document.orderBy("at", F.desc("end"))
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    outer = functools.reduce(DataFrame.unionByName, later).withColumn("reached", reached).where("reached is null or end > reached")
    source = F.struct(*(F.col("original")[k] for k in ROW_KEY), F.col("original.at") - F.col("at"))
    goes_on = F.coalesce(F.col("at") <= F.col("reached"), F.lit(False)) & F.lag(source).over(in_order).eqNullSafe(source)
    passages = outer.withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("passage", F.sum("new").over(in_order)) \
        .groupBy(*ROW_KEY, "passage").agg(F.min("first").alias("first_line"), F.max("last").alias("last_line"), F.min("original").alias("original"))
    passage = F.struct("first_line", "last_line", F.col("original.id").alias("source"), F.col("original.first").alias("source_line"))
    return passages.groupBy(*ROW_KEY).agg(F.array_sort(F.collect_list(passage)).alias("passages"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS,
                           passages: bool = False) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted, and their number in ``n_deleted_lines``.

    A run is one or more whole lines with at least ``min_words`` words; its
    first copy, by id and then by line, stays.  Where copies overlap, as in lines
    that repeat in turn, of the first one only the lines before the second
    stay.  Lines without words belong to
    the run around them.  Null texts stay null and texts without a repeated run
    stay as they are; a text may end up empty.  Rows that agree in id and text
    count as one document; null ids come first.

    With ``passages`` a column of that name lists the copied passages of each
    document: their first and last line, numbered from 0, and the id and line
    where the first copy starts.
    """
    source = keyed(docs, id_col, text_col)
    plain = source.select(*ROW_KEY, F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text"))
    runs = materialize(line_runs(plain, min_words), "line-runs")
    shared = _with_copies(runs, ["name", "words"])
    if passages:
        shared = materialize(shared, "shared-line-runs")
    later = shared.where(~_place().eqNullSafe(F.col("original")))
    deleted = later.groupBy(*ROW_KEY).agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("__deleted"))
    found = []
    if passages:
        deleted = deleted.join(copied_passages(shared).withColumnRenamed("passages", "__passages"), ROW_KEY)
        none = F.array().cast(deleted.schema["__passages"].dataType)
        found = [F.coalesce("__passages", none).alias("passages")]
    lines = F.split(F.col(quoted(text_col)), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__deleted"))
    text = F.when(F.col("__deleted").isNull(), F.col(quoted(text_col))).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    others = [F.col(quoted(c)) for c in docs.columns if c not in (text_col, "n_deleted_lines", *(["passages"] if passages else []))]
    # The list grows with the corpus, so the join is the same at every size.
    return source.join(materialize(deleted, "deleted-lines").hint("merge"), ROW_KEY, "left") \
        .select(*others, text.alias(text_col), F.coalesce(F.size("__deleted"), F.lit(0)).alias("n_deleted_lines"), *found)
