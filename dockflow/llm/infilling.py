"""Turn documents into fill-in-the-middle training texts.

Texts are cut by character but copied by byte.  For each text a sparse index
holds only the characters of more than one byte: where they stand and how many
bytes they have beyond the first.  A cut then finds its byte by one binary
search, and plain ASCII needs no index at all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .texts import map_texts, quoted

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 1
# Of 100 documents, so many are rearranged, and of 100 of those, so many have the suffix first.
REARRANGED = 90
SUFFIX_FIRST = 20

FIELDS = [
    T.StructField("n_chars", T.LongType()),
    T.StructField("form", T.StringType()),
    T.StructField("prefix_chars", T.LongType()),
    T.StructField("middle_chars", T.LongType()),
    T.StructField("output", T.StringType()),
]


class CharacterIndex:
    """Byte positions of characters in one UTF-8 text."""

    def __init__(self, text: bytes):
        self.n_bytes = len(text)
        if text.isascii():
            self.places, self.excess = np.zeros(0, np.int64), np.zeros(1, np.int64)
            return
        data = np.frombuffer(text, np.uint8)
        leading = np.flatnonzero(data >= 0xC0)
        first = data[leading]
        self.excess = np.concatenate([[0], np.cumsum(1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0))])
        self.places = leading - self.excess[:-1]

    def __len__(self) -> int:
        return self.n_bytes - int(self.excess[-1])

    def byte_at(self, place: int) -> int:
        """The byte at which the character at ``place`` starts; the text's end for its length."""
        return place + int(self.excess[np.searchsorted(self.places, place)])


class Rearranged:
    """Cuts each text where its draws say and puts the parts into their new order."""

    def __init__(self, rearranged: int, suffix_first: int):
        self.rearranged, self.suffix_first = rearranged, suffix_first

    def __call__(self, texts: list[bytes | None], draws: pa.Array) -> list[list]:
        rows = [self.one(text or b"", [int(d[i : i + 8], 16) for i in range(0, 32, 8)]) for text, d in zip(texts, draws.to_pylist(), strict=True)]
        return [list(column) for column in zip(*rows, strict=True)] if rows else [[] for _ in FIELDS]

    def one(self, text: bytes, draws: list[int]) -> tuple:
        index = CharacterIndex(text)
        n = len(index)
        if not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= self.rearranged:
            return n, "plain", None, None, text
        start, end = sorted(d % (n + 1) for d in draws[:2])
        a, b = index.byte_at(start), index.byte_at(end)
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if draws[3] % 100 < self.suffix_first:
            return n, "spm", start, end - start, b"".join([SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle])
        return n, "psm", start, end - start, b"".join([PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED,
                   rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``docs`` without their text, with ``n_chars``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Two cuts, drawn from the id and the seed, part a text into prefix, middle
    and suffix, any of which may be empty.  ``form`` is ``psm`` (prefix, suffix,
    middle) or ``spm`` (suffix, prefix, middle); ``plain`` texts stay as they are:
    those that are not drawn, empty or null ones, and those that hold a marker,
    so that every output can be read back.  Rows that agree in id and text give
    the same output; without an id the seed alone decides.  Columns named like
    the new ones are replaced.
    """
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(quoted(id_col)).cast("string"), F.lit(""))).cast("binary"), 256)
    keep = [c for c in docs.columns if c not in (text_col, "__draws")]
    return map_texts(docs.withColumn("__draws", draws), Rearranged(rearranged, suffix_first), FIELDS, keep, text_col, also=("__draws",))


def original_text(output: str = "output", form: str = "form") -> Column:
    """The text that ``fill_in_middle`` made an output from.

    A rearranged text holds each marker once, so splitting there gives its
    three parts; the middle comes last in both forms.
    """
    parts = F.split(F.col(output), "<[PSM]>", -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(F.col(form) == "psm", F.concat(first, middle, second)) \
        .when(F.col(form) == "spm", F.concat(second, middle, first)).otherwise(F.col(output))
