"""Find the passages of evaluation texts inside a training corpus.

Each batch of documents (a shard) gets its own FM-index over word numbers.
All test phrases are searched backwards at once through wavelet-tree ranks,
their occurrences are located by sampled suffix positions, and overlapping
occurrences are merged into removal spans.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .fm_index import FMIndex
from .texts import fold_words, map_texts, quoted

WINDOW = 10
# Evaluation text held by the driver and by each task at a time.
BLOCK_BYTES = 32 << 20

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

# Column of the spans found so far.
_FOUND = "__found"
# Column of the texts while blocks of items are searched one after the other.
_TEXT = "__searched"

FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
]


class PhraseSearch:
    """The windows of one block of evaluation items, searched in batches of documents."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        phrases: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in fold_words(text)]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners = phrases.setdefault(tuple(words[i : i + window]), set())
                if item is not None:
                    owners.add(item)
        by_length: dict[int, list[tuple[int, ...]]] = {}
        for phrase in phrases:
            by_length.setdefault(len(phrase), []).append(phrase)
        self.groups = [(np.array(rows, np.int64), [phrases[r] for r in rows]) for _, rows in sorted(by_length.items())]
        self.shortest = min(by_length, default=0)

    def __call__(self, texts: list[bytes | None]) -> list:
        numbers = self.numbers
        lengths = np.zeros(len(texts), np.int64)
        parts = []
        for i, text in enumerate(texts):
            words = fold_words(text or b"")
            lengths[i] = len(words)
            parts.append(np.fromiter(map(numbers.get, words, repeat(0)), np.int32, len(words)))
            parts.append(np.zeros(1, np.int32))  # documents stay apart
        spans: list[list[dict]] = [[] for _ in texts]
        items: list[list[str]] = [[] for _ in texts]
        for doc, start, end, owners in self._matches(np.concatenate(parts) if parts else np.zeros(0, np.int32), lengths):
            if spans[doc] and start <= spans[doc][-1]["end"]:
                spans[doc][-1]["end"] = max(end, spans[doc][-1]["end"])
            else:
                spans[doc].append({"start": start, "end": end})
            items[doc].append(owners)
        return [lengths, spans, [sorted(set().union(*x)) for x in items]]

    def _matches(self, stream: np.ndarray, lengths: np.ndarray):
        """(document, first word, word after the last, items) of each occurrence, in text order."""
        known = np.concatenate([[False], stream > 0, [False]])
        starts, ends = (np.flatnonzero(x) for x in (known[1:] & ~known[:-1], known[:-1] & ~known[1:]))
        # A phrase holds known words only, so shorter runs of them cannot hold one.
        long = ends - starts >= max(1, self.shortest)
        starts, ends = starts[long], ends[long]
        if not len(starts) or not self.groups:
            return
        sizes = ends - starts
        run_starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        place = np.repeat(starts - run_starts, sizes) + np.arange(sizes.sum())
        index = FMIndex(stream[place].astype(np.int64), run_starts)
        at, size, phrase, group = [], [], [], []
        for g, (rows, _) in enumerate(self.groups):
            low, high = index.search(rows)
            n = high - low
            hits = np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            at.append(place[index.locate(hits)])
            phrase.append(np.repeat(np.arange(len(rows)), n))
            size.append(np.full(len(hits), rows.shape[1]))
            group.append(np.full(len(hits), g))
        at, size, phrase, group = map(np.concatenate, (at, size, phrase, group))
        first = np.concatenate([[0], np.cumsum(lengths + 1)])
        order = np.argsort(at, kind="stable")
        docs = np.searchsorted(first, at, side="right") - 1
        for i in order:
            start = int(at[i] - first[docs[i]])
            yield int(docs[i]), start, start + int(size[i]), self.groups[group[i]][1][phrase[i]]


class PhraseFindings:
    """What one block of items finds in each text, together with the findings of earlier blocks."""

    def __init__(self, search: PhraseSearch):
        self.search = search

    def __call__(self, texts: list[bytes | None], spans: pa.Array | None = None, items: pa.Array | None = None) -> list:
        n_words, found, names = self.search(texts)
        if spans is not None and items is not None:
            found = [merged_spans(old + new) for old, new in zip(spans.to_pylist(), found, strict=True)]
            names = [sorted({*old, *new}) for old, new in zip(items.to_pylist(), names, strict=True)]
        return [n_words, found, names]


class PhraseSpans:
    """Removal spans of one block of items, merged with those that earlier blocks found in the same texts."""

    def __init__(self, search: PhraseSearch):
        self.search = search

    def __call__(self, texts: list[bytes | None], earlier: pa.Array | None = None) -> list:
        spans = self.search(texts)[1]
        if earlier is not None:
            spans = [merged_spans(old + new) for old, new in zip(earlier.to_pylist(), spans, strict=True)]
        return [spans]


class PhraseRemoval(PhraseSpans):
    """Texts without the words in removal spans, and what lies between those words."""

    def __call__(self, texts: list[bytes | None], earlier: pa.Array | None = None) -> list:
        spans = super().__call__(texts, earlier)[0]
        return [[cut_words(t, s) if s else t for t, s in zip(texts, spans, strict=True)]]


def merged_spans(spans: list[dict]) -> list[dict]:
    """Spans in text order, those that touch or overlap as one."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(span["end"], out[-1]["end"])
        else:
            out.append(dict(span))
    return out


def cut_words(text: bytes, spans: list[dict]) -> bytes:
    words = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at : words[span["start"]][0]])
        at = words[span["end"] - 1][1]
    return b"".join([*kept, text[at:]])


def item_blocks(benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int) -> list[list]:
    """Evaluation items in blocks of about ``block_bytes``; one block for any usual benchmark.

    Items stream to the driver partition by partition.
    """
    rows = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("binary").alias("text"))
    blocks: list[list] = [[]]
    size = 0
    for item, text in rows.where("text is not null").toLocalIterator():
        if size and size + len(text) > block_bytes:
            blocks.append([])
            size = 0
        blocks[-1].append((item, bytes(text)))
        size += len(text)
    return blocks


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where each document repeats a window of an evaluation item.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window.  Returns one row per document: the id, ``n_words``,
    ``spans`` (word ranges [start, end) covered by windows, merged) and
    ``items`` (sorted ids of the items found).  A null or empty text has no
    words; items without words are never found; items without an id mark
    spans but are not listed.  Each row is judged on its own,
    so ids may be null or repeated, however many blocks of items there are.
    """
    rows = docs.select(F.col(quoted(id_col)), F.col(quoted(text_col)).alias(_TEXT))
    earlier: tuple[str, ...] = ()
    *others, last = item_blocks(benchmark, item_col, item_text_col, block_bytes)
    for block in others:
        rows = map_texts(rows, PhraseFindings(PhraseSearch(block, window)), FIELDS, [id_col, _TEXT], _TEXT, also=earlier)
        earlier = ("spans", "items")
    return map_texts(rows, PhraseFindings(PhraseSearch(last, window)), FIELDS, [id_col], _TEXT, also=earlier)


def remove_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                         item_text_col: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with every window of an evaluation item cut from the texts; other text stays as it is.

    All blocks of items are searched in the whole texts, which are cut once, at the end.
    """
    columns = docs.columns
    *others, last = item_blocks(benchmark, item_col, item_text_col, block_bytes)
    found: tuple[str, ...] = ()
    for block in others:
        docs = map_texts(docs, PhraseSpans(PhraseSearch(block, window)), [T.StructField(_FOUND, FIELDS[1].dataType)],
                         docs.columns, text_col, also=found)
        found = (_FOUND,)
    return map_texts(docs, PhraseRemoval(PhraseSearch(last, window)), [T.StructField(text_col, T.StringType())],
                     columns, text_col, also=found).select(*columns)
