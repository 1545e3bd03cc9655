"""Choose documents that resemble a target text collection, by importance resampling.

Every word and pair of words counts in one of a fixed number of buckets, by
its CRC-32.  How much more often a bucket occurs in the target than in the
corpus says how much its words speak for a document.

The words are looked up with an Aho-Corasick automaton.  Its keys are the
distinct words of a stretch of text with a blank on both sides, so only whole
words match, and each match gives the word's CRC and length.  The CRC of a pair
follows from those of its two words alone.

Texts are read once.  What is kept of each is the bucket of every feature, in
two bytes; the counts and, once those are known, the weights are made from it.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ranking import ranked
from ..session import discard, materialize
from .texts import fold_words, map_texts, quoted

BUCKETS = 10_000
SEED = 7
# Documents with fewer words are never drawn; of 100 others, so many are.
LEAST_WORDS = 20
DRAWN = 25
# Text that shares one automaton, in bytes.
STRETCH_BYTES = 4 << 20

_BUCKETS = "__buckets"
FIELDS = [T.StructField("n_words", T.LongType()), T.StructField(_BUCKETS, T.BinaryType())]

_ALL = 0xFFFFFFFF
_PART = re.compile(rb"(?s).{1,%d}[0-9A-Za-z\x80-\xff]*" % STRETCH_BYTES)


def _byte_table() -> np.ndarray:
    """For each byte, what it does to a CRC-32 once it is shifted out."""
    rows = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        rows = np.where(rows & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (rows >> np.uint32(1))
    return rows


_BYTE = _byte_table()


def _looked_up(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> np.uint32(8) & 255] ^ table[2][crc >> np.uint32(16) & 255] ^ table[3][crc >> np.uint32(24)]


def _zero_tables() -> list[np.ndarray]:
    """What 1, 2, 4, ... zero bytes behind a text do to its CRC, as one table for each byte of the CRC."""
    every = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(4)])
    tables = [_BYTE[every & 255] ^ (every >> np.uint32(8))]
    while len(tables) < 31:
        tables.append(_looked_up(tables[-1], tables[-1]))
    return tables


_ZEROS = _zero_tables()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two joined texts, from the CRC of each and the length of the second."""
    first = first.copy()
    for power in range(int(length.max(initial=0)).bit_length()):
        rows = np.flatnonzero(length >> power & 1)
        first[rows] = _looked_up(_ZEROS[power], first[rows])
    return first ^ second


def with_blank(crc: np.ndarray) -> np.ndarray:
    """CRC-32 of texts with a blank behind them."""
    state = crc ^ np.uint32(_ALL)
    return _BYTE[(state ^ 32) & 255] ^ (state >> np.uint32(8)) ^ np.uint32(_ALL)


def _parts(texts: list[bytes | None]) -> Iterator[tuple[int, list[bytes], int]]:
    """Number and words of each text.  A very long one comes in parts that repeat, as their first word, the last one before them."""
    for number, text in enumerate(texts):
        last: list[bytes] = []
        for part in _PART.findall(text or b""):
            if words := fold_words(part):
                yield number, last + words, len(last)
                last = words[-1:]


def _stretches(texts: list[bytes | None]) -> Iterator[list[tuple[int, list[bytes], int]]]:
    held, size = [], 0
    for part in _parts(texts):
        held.append(part)
        size += sum(map(len, part[1]))
        if size >= STRETCH_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def features(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text number and bucket of every word and every pair of neighbouring words, and how many of them are words; in stretches."""
    for parts in _stretches(texts):
        sizes = np.array([len(own) for _, own, _ in parts])
        dictionary = ahocorasick.Automaton()
        for word in set(chain.from_iterable(own for _, own, _ in parts)):
            dictionary.add_word((b" %b " % word).decode("latin-1"), len(word) << 32 | zlib.crc32(word))
        dictionary.make_automaton()
        text = b" ".join([b"", *(b" ".join(own) for _, own, _ in parts), b""]).decode("latin-1")
        found = np.fromiter(map(itemgetter(1), dictionary.iter(text)), np.int64, sizes.sum())
        crc, length = (found & _ALL).astype(np.uint32), found >> 32
        owner = np.repeat([number for number, _, _ in parts], sizes)
        first = np.cumsum(sizes) - sizes
        single = np.ones(len(found), bool)
        single[first[[bool(repeated) for _, _, repeated in parts]]] = False
        second = np.ones(len(found), bool)
        second[first] = False
        second = np.flatnonzero(second)
        pairs = joined_crc(with_blank(crc[second - 1]), crc[second], length[second])
        yield np.concatenate([owner[single], owner[second]]), np.concatenate([crc[single], pairs]) % BUCKETS, np.count_nonzero(single)


def bucket_lists(texts: list[bytes | None]) -> list:
    """Number of words of each text, and the buckets of its features as 16-bit numbers."""
    n_words, lists = np.zeros(len(texts), np.int64), [b""] * len(texts)
    for owner, buckets, words in features(texts):
        packed = buckets.astype("<u2")
        for of, own in ((owner[:words], packed[:words]), (owner[words:], packed[words:])):
            starts = np.flatnonzero(np.diff(of, prepend=-1))
            for number, a, b in zip(of[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(of)]):
                lists[number] += own[a:b].tobytes()
        n_words += np.bincount(owner[:words], minlength=len(texts))
    return [n_words, lists]


def count_buckets(lists: list[bytes]) -> list:
    """How many features of a batch of texts each bucket has."""
    total = np.bincount(np.frombuffer(b"".join(lists), "<u2"), minlength=BUCKETS)
    used = np.flatnonzero(total)
    return [np.zeros(len(used), np.int64), used, total[used]]


class Weights:
    """Number of each text's features and their mean gain, rounded down."""

    FIELDS = [T.StructField("n_features", T.LongType()), T.StructField("weight", T.LongType())]

    def __init__(self, gains: np.ndarray):
        self.gains = gains

    def __call__(self, lists: list[bytes]) -> list:
        n_features = np.array([len(own) // 2 for own in lists], np.int64)
        ends = np.cumsum(n_features)
        sums = np.concatenate([[0], np.cumsum(self.gains[np.frombuffer(b"".join(lists), "<u2")])])
        return [n_features, (sums[ends] - sums[ends - n_features]) // np.maximum(1, n_features)]


def bucket_counts(listed: DataFrame) -> np.ndarray:
    """Features of all texts by bucket, from their lists; one number for each bucket reaches the driver."""
    fields = [T.StructField("bucket", T.LongType()), T.StructField("n", T.LongType())]
    counted = map_texts(listed, count_buckets, fields, [], _BUCKETS, many=True).groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS, np.int64)
    for r in counted:
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log of how much likelier each bucket is in the target, smoothed by one feature a bucket and rounded down."""
    corpus_size, target_size = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * corpus_size / ((s + 1) * target_size)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def resampled(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
              drawn: int = DRAWN, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """The id of every document with ``n_words``, ``n_features``, ``weight``, ``score`` and its ``rank`` in the draw.

    Adding Gumbel noise to the weights and taking the highest scores draws
    documents without replacement in proportion to how likely they are in the
    target.  ``drawn`` of 100 documents with ``least_words`` words or more are
    drawn; the others have a null rank.  The noise comes from seed and id, so a
    rerun draws the same.  Null and empty texts have weight 0 and are never
    drawn.  Ties go to the smaller id, null ids first; repeated rows are drawn one by one.
    """
    listed = materialize(map_texts(docs, bucket_lists, FIELDS, [id_col], text_col), "document-buckets")
    gains = bucket_gains(bucket_counts(listed), bucket_counts(map_texts(target, bucket_lists, FIELDS, [], target_text_col)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(quoted(id_col)).cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    weighed = map_texts(listed, Weights(gains), Weights.FIELDS, [id_col, "n_words"], _BUCKETS) \
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    weighed = materialize(weighed, "document-weights")
    discard(listed)
    eligible = F.col("n_words") >= least_words
    most = weighed.where(eligible).count() * drawn // 100
    order = [~eligible, -F.col("score"), F.col(quoted(id_col)), F.monotonically_increasing_id()]
    return ranked(weighed, order).withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")).cast("long"))
