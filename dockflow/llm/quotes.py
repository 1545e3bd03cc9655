"""Rebuild conversations from messages that quote each other.

Quoted lines carry one ``>`` for each level.  Lines quoted in a row are hashed as
one passage in a normal form and matched with the latest earlier message that
holds it; the message most quoted at the outermost level is the one that was
answered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .texts import quoted

_MARKS = r"^(?:[ \t]*>)+[ \t]?"


def _lines(text: Column) -> Column:
    """Quote level, text and normal form of each line; the normal form ignores case and spacing."""
    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, _MARKS, 0)
        body = F.substring(line, F.length(marks) + 1, F.length(line))
        return F.struct((F.length(marks) - F.length(F.translate(marks, ">", ""))).alias("level"), body.alias("body"),
                        F.trim(F.regexp_replace(F.lower(body), r"\s+", " ")).alias("plain"))
    return F.transform(F.split(text, "\r?\n"), parse)


def _levels(names: Column) -> Column:
    """Names of all runs of 1, 2, 4, ... lines; each is made of the names of its halves."""
    doublings = F.floor(F.log2(F.size(names))).cast("int")

    def longer(levels: Column, k: Column) -> Column:
        below, half = F.element_at(levels, -1), F.pow(F.lit(2), k - 1).cast("int")
        return F.concat(levels, F.array(F.transform(F.slice(below, 1, F.size(below) - half), lambda x, i: F.xxhash64(x, F.get(F.element_at(levels, -1), i + half)))))

    steps = F.when(doublings > 0, F.sequence(F.lit(1), doublings)).otherwise(F.expr("cast(array() as array<int>)"))
    return F.aggregate(steps, F.array(names), longer)


def _run(levels: Column, start: Column, n: Column) -> Column:
    """Name of the run of ``n`` lines from ``start``, made of two runs that cover it."""
    k = F.floor(F.log2(n)).cast("int")
    return F.xxhash64(F.get(F.get(levels, k), start), F.get(F.get(levels, k), start + n - F.pow(F.lit(2), k).cast("int")), n)


def _passages(lines: Column, level: Column) -> Column:
    """Line names of each passage quoted at ``level``: deeper quotes inside it are left out, lines of a lower level end it."""
    marked = F.transform(lines, lambda x: F.when(x["level"] < level, "|").when((x["level"] == level) & (x["plain"] != ""), F.concat(F.xxhash64(x["plain"]).cast("string"), F.lit(","))).otherwise(""))
    parts = F.filter(F.split(F.array_join(marked, ""), r"\|+"), lambda x: x != "")
    return F.transform(parts, lambda x: F.split(F.rtrim(x, F.lit(",")), ",").cast("array<bigint>"))


def _origins(lines: DataFrame) -> DataFrame:
    """The earlier message (``origin``) that each quoted passage or line of ``c``, ``t`` comes from, with the number of lines ``n``."""
    quotes = lines.select("c", "t", "lines", F.explode(F.array_distinct(F.filter("lines.level", lambda x: x > 0))).alias("level"))
    quotes = quotes.select("c", "t", "level", F.explode(_passages(F.col("lines"), F.col("level"))).alias("names"))
    quotes = quotes.select("c", "t", "level", "names", F.size("names").alias("n"), _run(_levels(F.col("names")), F.lit(0), F.size("names")).alias("passage"))
    quotes = materialize(quotes.dropDuplicates(["c", "t", "level", "passage"]), "quoted-passages")
    single = F.transform(F.array_distinct("names"), lambda x: F.struct(_run(F.array(F.array(x)), F.lit(0), F.lit(1)).alias("name"), F.lit(1).alias("size")))
    wanted = F.when(F.col("n") > 1, F.concat(F.array(F.struct(F.col("passage").alias("name"), F.col("n").alias("size"))), single)) \
        .otherwise(F.array(F.struct(F.col("passage").alias("name"), F.col("n").alias("size"))))
    asked = quotes.select("c", "t", "level", "passage", "n", F.inline(wanted))
    # Messages are cut into runs of only those lengths that their conversation quotes.
    sizes = quotes.groupBy("c").agg(F.array_distinct(F.concat(F.array(F.lit(1)), F.collect_set("n"))).alias("sizes"))
    own = F.transform(F.filter("lines", lambda x: (x["level"] == 0) & (x["plain"] != "")), lambda x: F.xxhash64(x["plain"]))
    written = lines.select("c", "t", own.alias("own")).where("size(own) > 0").select("c", "t", _levels(F.col("own")).alias("levels"), F.size("own").alias("m")).join(sizes, "c")
    written = written.select("c", "t", "levels", "m", F.explode("sizes").alias("size")).where("size <= m")
    written = written.select("c", "t", F.explode(F.transform(F.sequence(F.lit(0), F.col("m") - F.col("size")), lambda i: _run(F.col("levels"), i, F.col("size")))).alias("name")).distinct()
    # Quotes come before what is written at the same position, so only earlier messages count.
    both = asked.withColumn("origin", F.lit(None).cast(lines.schema["t"].dataType)).unionByName(written.withColumn("origin", F.col("t")), allowMissingColumns=True)
    before = Window.partitionBy("c", "name").orderBy("t", F.col("origin").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumns({"holders": F.count("origin").over(before), "source": F.last("origin", ignorenulls=True).over(before)}).where("origin is null and source is not null")
    whole = (F.col("size") == F.col("n"))
    found = found.groupBy("c", "t", "level", "passage").agg(
        F.max(F.when(whole, F.struct(F.col("source").alias("origin"), "n"))).alias("whole"),
        F.collect_list(F.when(~whole, F.struct("holders", F.struct(F.col("source").alias("origin"), F.lit(1).alias("n")).alias("vote")))).alias("lines"))
    # Of a passage without a match, the lines that fewest messages wrote tell where it is from.
    rare = F.transform(F.filter("lines", lambda x: x["holders"] == F.array_min(F.col("lines.holders"))), lambda x: x["vote"])
    return found.select("c", "t", "level", F.inline(F.when(F.col("whole").isNotNull(), F.array("whole")).otherwise(rare)))


def conversations(messages: DataFrame, thread_col: str = "conv_id", order_col: str = "turn", text_col: str = "text") -> DataFrame:
    """``messages`` without quotes, with the message each one answers, sorted in reply order.

    ``reply_to`` is the position (``order_col``) of the answered message: of the
    earlier ones quoted at the outermost level that matches, the one with most
    lines quoted, then the latest.  A passage counts for the latest message that
    holds all of it in a row, or else by its single lines.  ``thread`` is the position where the chain of
    replies begins and ``depth`` the number of replies since.  Messages without a
    known quote begin a thread of their own.  Quoted lines whose original is not
    there go as well.  Texts that are null stay null; rows of one position are
    answered together; rows without a position are never linked.  Columns of
    these names are replaced.
    """
    place = [F.col(quoted(thread_col)).alias("c"), F.col(quoted(order_col)).alias("t")]
    lines = messages.select(*place, _lines(F.col(quoted(text_col))).alias("lines")).where("lines is not null and c is not null and t is not null")
    votes = _origins(lines).groupBy("c", "t", "level", "origin").agg(F.sum("n").alias("n"))
    answered = F.max_by("origin", F.struct(-F.col("level"), "n", "origin"))
    moving = materialize(votes.groupBy("c", "t").agg(answered.alias("parent")).select("*", F.col("parent").alias("up"), F.lit(1).alias("depth")), "replies")
    settled = moving.limit(0)
    while not moving.isEmpty():  # each round doubles the distance looked back by those not at their start yet
        above = settled.unionByName(moving).select("c", F.col("t").alias("up"), F.col("up").alias("higher"), F.col("depth").alias("more"))
        looked = materialize(moving.join(above, ["c", "up"], "left").select(
            "c", "t", "parent", F.coalesce("higher", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("higher").isNotNull().alias("moved")), "reply-chains")
        settled = settled.unionByName(looked.where("not moved").drop("moved"))
        moving = looked.where("moved").drop("moved")
    chains = settled
    own = F.array_join(F.transform(F.filter(_lines(F.col(quoted(text_col))), lambda x: x["level"] == 0), lambda x: x["body"]), "\n")
    kept = [F.col(quoted(c)) for c in messages.columns if c not in (text_col, "reply_to", "thread", "depth")]
    chains = chains.select(F.col("c").alias("__c"), F.col("t").alias("__t"), F.col("parent").alias("reply_to"), F.col("up").alias("__up"), F.col("depth").alias("__depth"))
    out = messages.join(chains, (F.col(quoted(thread_col)) == F.col("__c")) & (F.col(quoted(order_col)) == F.col("__t")), "left") \
        .select(*kept, own.alias(text_col), "reply_to", F.coalesce("__up", F.col(quoted(order_col))).alias("thread"), F.coalesce("__depth", F.lit(0)).alias("depth"))
    by = [quoted(thread_col), "thread", "depth", quoted(order_col)]
    return out.repartitionByRange(*by).sortWithinPartitions(*by)
