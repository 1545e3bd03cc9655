"""Allow or block web pages by a list of hosts and paths.

Each URL is looked up under its host and parent domains and under every start
of its path that a listed rule could have.  A blocked Bloom filter of the
listed entries drops nearly all of these keys on the spot; the few that pass
meet the list in an exact join, which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import join_small
from ..session import materialize
from .texts import quoted

# 64-bit blocks of the filter; with 8 listed entries a block about 2% of other keys pass.
FILTER_BLOCKS = 1 << 16
_BITS_SET = 5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """The bits that a key sets in its block."""
    h = F.xxhash64(key, F.lit(1))
    out = F.lit(0).cast("long")
    for i in range(_BITS_SET):
        out = out.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, 6 * i).bitwiseAND(63).cast("int")))
    return out


def bloom_filter(keys: DataFrame, key: str, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """One row (block, bits) for each block that is not empty: ``blocks`` rows at most, whatever is listed."""
    return keys.select(_block(F.col(key), blocks).alias("block"), _bits(F.col(key)).alias("b")).groupBy("block").agg(F.bit_or("b").alias("bits"))


def verdicts(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow", blocks: int = FILTER_BLOCKS) -> DataFrame:
    """``pages`` with the ``host``, ``path``, fitting ``rule`` (host and path, else null) and ``verdict`` of each URL.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's; the longest one wins,
    and of equal ones the first by text, blocking before allowing.  URLs that no
    rule fits get ``default``.  Null URLs have an empty host, which only a rule
    for the empty host fits.  Columns of these names are replaced.
    """
    rules = materialize(rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("listed"))
                        .select(F.concat_ws("\n", "host", "path").alias("key"), F.concat("host", "path").alias("rule"), "listed",
                                F.length("path").alias("size")), "url-rules")
    sizes = F.lit([r[0] for r in rules.select("size").distinct().orderBy("size").collect()] or [0])  # no more than the longest path has characters
    host, path = host_and_path(F.col(quoted(url_col)))
    kept = [quoted(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    read = pages.select(*kept, host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(sizes, lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n))
    keys = read.select("host", "path").distinct().select("host", "path", F.explode(hosts).alias("h"), starts.alias("starts")) \
        .select("host", "path", "h", F.explode("starts").alias("start")).select("host", "path", F.concat_ws("\n", "h", "start").alias("key"))
    possible = keys.withColumn("block", _block(F.col("key"), blocks)) \
        .join(F.broadcast(bloom_filter(rules, "key", blocks)), "block").where(F.col("bits").bitwiseAND(_bits(F.col("key"))) == _bits(F.col("key")))
    hits = join_small(possible.select("host", "path", "key"), rules, "key")
    best = hits.groupBy("host", "path").agg(F.min(F.struct((-F.length("rule")).alias("l"), "rule", F.when(F.col("listed") == "block", 0).otherwise(1).alias("o"), "listed")).alias("best"))
    best = materialize(best.select(F.col("host").alias("__h"), F.col("path").alias("__p"), "best.rule", "best.listed"), "url-verdicts")
    return read.join(best, (F.col("host") == F.col("__h")) & (F.col("path") == F.col("__p")), "left") \
        .select(*kept, "host", "path", "rule", F.coalesce("listed", F.lit(default)).alias("verdict"))
