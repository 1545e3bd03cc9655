"""Near-duplicate documents by SimHash fingerprints at a small bit distance.

Two fingerprints within three bits meet in the middle: one flips one of the
differing bits, the other flips the rest, and both arrive at the same variant.
All fingerprints that arrive at a variant are linked through a single one of
them, so a variant needs no pairs, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import join_small
from ..session import materialize
from .graph import components
from .texts import map_texts

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BITS = 64
# Parts of the fingerprint; neighbours are looked for by the bits outside one of them.
PARTS = 3


class Fingerprints:
    """Fingerprint of each text; words are lower-cased in A-Z and split at ASCII white space."""

    def __init__(self, shingle_words: int):
        self.size = shingle_words

    def __call__(self, texts: list[bytes | None]) -> list:
        return [np.fromiter((self.fingerprint(t) for t in texts), np.int64, len(texts))]

    def fingerprint(self, text: bytes | None) -> int:
        words = (text or b"").lower().split()
        if not words:
            return 0
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        last = max(1, len(words) - self.size + 1)
        spans = zip(starts[:last].tolist(), ends[min(self.size, len(words)) - 1 :].tolist(), strict=True)
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in spans), np.uint64, last)
        ones = np.zeros(BITS, np.int64)
        for at in range(0, last, 1 << 20):
            ones += np.unpackbits(hashes[at : at + (1 << 20)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        return int(np.packbits(2 * ones > last, bitorder="little").view(np.int64)[0])


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _edges(part: int) -> tuple[int, int]:
    return BITS * part // PARTS, BITS * (part + 1) // PARTS


def _part_keys(part: int) -> Column:
    """The bits outside one part, as they are (``flip`` 0) and with each single one flipped."""
    low, high = _edges(part)
    inside = sum(1 << b for b in range(low, high))
    outside = F.lit(_signed(((1 << BITS) - 1) ^ inside))
    flips = F.lit([0] + [_signed(1 << b) for b in range(BITS) if not inside >> b & 1])
    return F.transform(flips, lambda m, i: F.struct(F.lit(part).cast("tinyint").alias("part"), F.col("fp").bitwiseXOR(m).bitwiseAND(outside).alias("key"),
                                                    i.cast("tinyint").alias("flip")))


def _halves(part: int) -> tuple[range, range]:
    low, high = _edges(part)
    return range(low, (low + high) // 2), range((low + high) // 2, high)


def _own_bits(half: int | None = None) -> Column:
    """The fingerprint's bits inside the part, or inside one half of it."""
    masks = [_signed(sum(1 << b for b in (range(*_edges(part)) if half is None else _halves(part)[half]))) for part in range(PARTS)]
    return F.col("fp").bitwiseAND(F.get(F.lit(masks), F.col("part")))


def _flipped(bits: range, n: int) -> list[int]:
    """Masks of every choice of ``n`` bits."""
    return [_signed(sum(1 << b for b in chosen)) for chosen in combinations(bits, n)]


def _near_keys(fingerprints: DataFrame) -> DataFrame:
    """Fingerprints with the bits outside a ``part`` that they share with another one (``key``), but for one flip on either side.

    Most fingerprints end here, and each makes the same small number of keys.
    Keys at which all have flipped the same bit say no more than the plain ones.
    ``mixed`` tells that fingerprints with an odd and an even number of ones agree there in full.
    """
    odd = F.bit_count("fp") % 2
    plain = F.when(F.col("flip") == 0, odd)
    spread = fingerprints.select("fp", F.inline(F.concat(*(_part_keys(part) for part in range(PARTS)))))
    shared = spread.groupBy("part", "key").agg((F.min("flip") < F.max("flip")).alias("met"), F.coalesce(F.min(plain) < F.max(plain), F.lit(False)).alias("mixed"))
    return materialize(join_small(spread, materialize(shared.where("met or mixed").drop("met"), "shared-keys"), ["part", "key"]), "near-keys")


def _links_across(near: DataFrame) -> DataFrame:
    """Links between fingerprints that differ by one flip at most on either side outside a part, and by one inside.

    With its flip outside, a fingerprint is at a ``point``.  All that are at one
    point are linked through the smallest, and points one bit apart through
    one fingerprint of each.  That bit lies in one half of the part, so only
    points that agree in the other half look for it, and of two such points the
    one where the bit is set.
    """
    halved = near.select("fp", "part", "key", "flip", _own_bits().bitwiseOR(F.col("key")).alias("point"),
                         F.posexplode(F.array(_own_bits(0), _own_bits(1))).alias("half", "bits"))
    places = ["part", "key", "half", "bits"]
    agreeing = halved.groupBy(*places).agg((F.min("flip") < F.max("flip")).alias("met"), (F.min("point") < F.max("point")).alias("apart"))
    met = materialize(join_small(halved, materialize(agreeing.where("met").drop("met"), "shared-halves"), places)
                      .select("fp", "point", "part", "half", "apart"), "meetings")
    # The planner takes these tables for as small as the fingerprints, and would broadcast them.
    centres = materialize(met.groupBy("point").agg(F.min("fp").alias("centre")), "points").hint("merge")
    other_half = F.get(F.lit([_flipped(_halves(part)[1 - half], 1) for part in range(PARTS) for half in range(2)]), F.col("part") * 2 + F.col("half"))
    set_bits = F.filter(other_half, lambda bit: F.col("point").bitwiseAND(bit) != 0)
    apart = _spread(met.where("apart").groupBy("point", "part", "half").agg(F.min("fp").alias("fp")))
    beside = apart.select("fp", F.explode(F.transform(set_bits, F.col("point").bitwiseXOR)).alias("point"))
    return met.select("fp", "point").unionByName(beside).join(centres, "point").select("fp", "centre")


def _links_inside(near: DataFrame) -> DataFrame:
    """Links between fingerprints that differ by three flips inside a part and agree outside.

    One of the two has an odd number of ones and the other an even one.  The even
    one flips one bit, and the odd one the two others, which lie in the same half.
    """
    alike = _spread(near.where("flip = 0 and mixed").select("fp", "part"))
    one = [_flipped(range(*_edges(part)), 1) for part in range(PARTS)]
    two = [[mask for half in _halves(part) for mask in _flipped(half, 2)] for part in range(PARTS)]
    variants = lambda masks: F.explode(F.transform(F.get(F.lit(masks), F.col("part")), F.col("fp").bitwiseXOR)).alias("variant")
    even = F.bit_count("fp") % 2 == 0
    centres = materialize(alike.where(even).select("fp", variants(one)).groupBy("variant").agg(F.min("fp").alias("centre")), "variants")
    return alike.where(~even).select("fp", variants(two)).join(centres.hint("merge"), "variant").select("fp", "centre")


def _spread(fingerprints: DataFrame) -> DataFrame:
    """Small rows over all shuffle partitions, since each becomes many variants."""
    return fingerprints.repartition(int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fp")


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Edges (a, b) between distinct ``fp`` that connect exactly those within three bits of each other, directly or by others.

    Of three differing bits, either one part holds a single one, and the two
    others are one flip outside it on each side, or one part holds all, and the
    bits outside agree.  Two or fewer are one flip outside some part on each side.
    So no neighbour is missed.
    """
    near = _near_keys(_spread(fingerprints.select("fp")))
    return _links_across(near).union(_links_inside(near)).where("fp <> centre").select(F.col("fp").alias("a"), F.col("centre").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and group of every document; fingerprints link at three or fewer differing bits.

    Returns the id, ``fp`` (bigint) and ``component_id``, the smallest id that
    can be reached through links.  Texts with fewer words than a shingle are
    one shingle; null and empty texts have fingerprint 0 and link like others.
    """
    prints = materialize(map_texts(docs, Fingerprints(shingle_words), [T.StructField("fp", T.LongType())], [id_col], text_col), "fingerprints")
    distinct = materialize(prints.groupBy("fp").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    groups = components(fingerprint_links(distinct))
    named = distinct.join(groups, F.col("fp") == F.col("node"), "left") \
        .select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = materialize(named.join(least, "component").select("fp", "component_id"), "print-groups")
    return prints.join(by_print, "fp").select(id_col, "fp", "component_id")
