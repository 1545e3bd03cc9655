"""Remove long byte strings that occur more than once in a corpus.

Windows that start at each byte are grouped by hashes; nothing is sorted by its
bytes.  Neighbouring windows that share an anchor (a position fixed by nothing
but the bytes of the window) are grouped as one run:
the first pass groups runs by the bytes that all their windows hold, the
second by all bytes of their windows, and only where those differ does the
third group single windows by all their bytes.  Groups of one leave after each
pass; what is equal then is a repeated window.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import discard, materialize
from .texts import ROW_KEY, keyed, map_texts, quoted

WINDOW = 200
_GRAM = 8  # bytes that are hashed as one unit
_PIECE = 1 << 19  # bytes worked on at a time
_POSITION_BITS = 20
_BASE = 0x9E3779B97F4A7C15 | 1

_RUN = [T.StructField("start", T.LongType()), T.StructField("n", T.IntegerType()),
        T.StructField("core", T.LongType()), T.StructField("whole", T.LongType())]


def _reach(window: int) -> int:
    """How many neighbouring positions an anchor is chosen from: half a window, so the other half is common to a run."""
    return window // 2


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base from 0, and those of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(n, base, np.uint64)
        table[0] = 1
        out.append(np.cumprod(table, out=table))
    return out[0], out[1]


class RangeHashes:
    """64-bit hashes of any byte ranges of one text, equal for equal bytes."""

    def __init__(self, text: np.ndarray):
        n = len(text) - _GRAM + 1
        x = np.ndarray((n,), "<u8", np.ascontiguousarray(text), strides=(1,)).copy()
        for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xFF51AFD7ED558CCD)):
            x ^= x >> np.uint64(shift)
            x *= np.uint64(factor)
        x ^= x >> np.uint64(32)
        self.units = x
        powers, self.inverse = _powers(1 << _POSITION_BITS)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(x * powers[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end - _GRAM + 1] - self.sums[start]) * self.inverse[start]


class WindowRuns:
    """Runs of windows that share an anchor, with the hashes that the first two passes sort by."""

    def __init__(self, window: int):
        self.window, self.reach = window, _reach(window)

    def __call__(self, texts: list[bytes | None]) -> list:
        out: list[list[np.ndarray]] = []
        group: list[tuple[int, int, bytes]] = []
        size = 0
        for i, text in enumerate(texts):
            for at in range(0, max(0, len(text or b"") - self.window + 1), _PIECE):
                part = text[at : at + _PIECE + self.window - 1]
                if size + len(part) > _PIECE + self.window and group:
                    out.append(self.runs(group))
                    group, size = [], 0
                group.append((i, at, part))
                size += len(part)
        if group:
            out.append(self.runs(group))
        if not out:
            return [np.zeros(0, np.int64)] * 5
        return [np.concatenate(columns) for columns in zip(*out, strict=True)]

    def runs(self, parts: list[tuple[int, int, bytes]]) -> list[np.ndarray]:
        hashes = RangeHashes(np.frombuffer(b"".join(p[2] for p in parts), np.uint8))
        sizes = np.array([len(p[2]) for p in parts])
        begin = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        # The smallest unit hash among the next ``reach`` positions, the leftmost if several are equal.
        low = (hashes.units >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)) | np.arange(len(hashes.units), dtype=np.uint64)
        width = 1
        while width < self.reach:
            step = min(width, self.reach - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        anchor = (low & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)
        windows = sizes - self.window + 1
        part = np.repeat(np.arange(len(parts)), windows)
        starts = np.repeat(begin - np.concatenate([[0], np.cumsum(windows)[:-1]]), windows) + np.arange(windows.sum())
        anchor = anchor[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(starts)) - 1
        a, b, p, owner = starts[first], starts[last], anchor[first], part[first]
        core = hashes.of(p, p + self.window - self.reach + 1)
        whole = hashes.of(a, b + self.window) + ((p - a) * 1024 + (b - a)).astype(np.uint64) * np.uint64(_BASE)
        numbers, offsets = np.array([x[0] for x in parts]), np.array([x[1] for x in parts])
        return [numbers[owner], a - begin[owner] + offsets[owner], (b - a + 1), core.view(np.int64), whole.view(np.int64)]


class SingleWindows:
    """Hashes of the single windows of the runs chosen in each text."""

    def __init__(self, window: int):
        self.window = window

    def __call__(self, texts: list[bytes | None], runs: pa.ListArray) -> list:
        rows: list[list[np.ndarray]] = []
        for i, text in enumerate(texts):
            own = runs[i].values
            start, n, core, known = (own.field(f).to_numpy(zero_copy_only=False) for f in ("start", "n", "core", "known"))
            for at in range(0, len(text) - self.window + 1, _PIECE):
                here = (start >= at) & (start < at + _PIECE)
                if not here.any():
                    continue
                sizes = n[here].astype(np.int64)
                starts = np.repeat(start[here] - at - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
                hashes = RangeHashes(np.frombuffer(text[at : at + _PIECE + 2 * self.window], np.uint8)).of(starts, starts + self.window)
                rows.append([np.full(len(starts), i), starts + at, np.repeat(core[here], sizes), hashes.view(np.int64), np.repeat(known[here], sizes)])
        return [np.concatenate(c) for c in zip(*rows, strict=True)] if rows else [np.zeros(0, np.int64)] * 4 + [np.zeros(0, bool)]


def cut_ranges(texts: list[bytes | None], spans: pa.ListArray) -> list:
    """Size, bytes removed, maximal removed ranges and remaining bytes of each text."""
    out: list[tuple] = []
    for i, text in enumerate(texts):
        text = text or b""
        parts, at, ranges = [], 0, 0
        if spans[i].is_valid:
            own = spans[i].values
            start, end = own.field("start").to_numpy(), own.field("end").to_numpy()
            order = np.argsort(start, kind="stable")
            for a, b in zip(start[order].tolist(), end[order].tolist(), strict=True):
                if a > at or not ranges:
                    parts.append(text[at:a])
                    ranges += 1
                at = max(at, b)
        parts.append(text[at:])
        left = b"".join(parts)
        out.append((len(text), len(text) - len(left), ranges, left))
    return [list(c) for c in zip(*out, strict=True)] if out else [[], [], [], []]


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Key and ``spans`` of the keyed documents that hold repeated windows; spans may overlap."""
    runs = materialize(map_texts(docs, WindowRuns(window), _RUN, ROW_KEY, many=True), "window-runs")
    # First pass: the bytes that all windows of a run hold.
    cores = materialize(runs.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "cores")
    tied = materialize(runs.join(cores, "core", "left_semi"), "tied-runs")
    discard(runs)
    # Second pass: all bytes of the run's windows.
    classes = tied.groupBy("core", "whole").agg(F.count("*").alias("copies"), F.min(F.struct(*ROW_KEY, "start", "n")).alias("one"))
    classes = materialize(classes.select("core", "whole", (F.col("copies") > 1).alias("known"), "one.*"), "run-classes")
    equal = tied.join(classes.where("known").select("core", "whole"), ["core", "whole"], "left_semi").select(*ROW_KEY, "start", "n")
    # Last pass: single windows, of one run from each class that differs from others with its core.
    differ = classes.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    chosen = classes.join(differ, "core", "left_semi").groupBy(*ROW_KEY).agg(F.collect_list(F.struct("start", "n", "core", "known")).alias("runs"))
    chosen = materialize(chosen, "chosen-runs")
    single = [T.StructField("start", T.LongType()), T.StructField("core", T.LongType()), T.StructField("hash", T.LongType()), T.StructField("known", T.BooleanType())]
    windows = materialize(map_texts(docs.dropDuplicates(ROW_KEY).join(chosen, ROW_KEY), SingleWindows(window), single, ROW_KEY, many=True, also=("runs",)), "windows")
    again = materialize(windows.groupBy("core", "hash").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-windows")
    alone = windows.where("not known").join(again, ["core", "hash"]).select(*ROW_KEY, "start", F.lit(1).alias("n"))
    spans = F.collect_list(F.struct("start", (F.col("start") + F.col("n") + (window - 1)).alias("end")))
    found = materialize(equal.unionByName(alone).groupBy(*ROW_KEY).agg(spans.alias("spans")), "repeated-spans")
    for table in (cores, tied, classes, chosen, windows, again):
        discard(table)
    return found


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Every document without the bytes of any ``window``-byte string that starts at another place too.

    Texts are UTF-8 bytes and matches stay within one text.  Strings are judged
    on the input, so all copies go, not all but one.  Returns the id,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed ranges) and
    ``kept``, the remaining bytes, which may end inside a character.  Null,
    empty and shorter texts keep all they have; repeated ids are allowed.
    ``window`` is at least 16.
    """
    if window < 16:
        raise ValueError("window must be at least 16 bytes")
    source = keyed(docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text")), "id", "text")
    fields = [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")] + [T.StructField("kept", T.BinaryType())]
    found = source.join(repeated_spans(source, window), ROW_KEY, "left")
    return map_texts(found, cut_ranges, fields, ["id"], also=("spans",)).withColumnRenamed("id", id_col)
