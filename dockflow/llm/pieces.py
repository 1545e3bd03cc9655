"""Exact SentencePiece encoding and decoding with merge-type (BPE) models.

Merging runs the best-scored pair first, which needs the whole text at once.
The same result is found from left to right: take the longest piece that
matches, keep it if it and the piece before it stay as they are when their
joined text is merged anew, try shorter ones if not, and step back where none
fits.  Ends of pieces from which the text cannot go on are marked in a
bitfield, so no place is tried twice.
"""

from __future__ import annotations

import codecs
import os
import re
import sys
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from .texts import map_texts

SPACE = "▁"  # stands for a blank inside pieces

# Encoded stretches, of so many characters at most, and checked pairs that each Python worker remembers.
HELD_STRETCHES = 1 << 18
LONGEST_HELD = 48
HELD_PAIRS = 1 << 17

# Every byte that belongs to no character becomes a replacement character of its own.
BYTEWISE = "dockflow-bytewise"
codecs.register_error(BYTEWISE, lambda e: ("\ufffd" * (e.end - e.start), e.end))

FIELDS = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]


class PieceModel:
    """The pieces of one model file, with what encoding and decoding need of them."""

    def __init__(self, serialized: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=serialized)  # reads the file and normalises texts
        numbers = range(self.library.vocab_size())
        if any(self.library.is_unused(i) for i in numbers):
            raise ValueError("models with unused pieces are not supported")
        self.bytes = {int(self.library.id_to_piece(i)[3:5], 16): i for i in numbers if self.library.is_byte(i)}
        special = {i for i in numbers if self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i)}
        self.piece = {i: self.library.id_to_piece(i) for i in numbers if i not in special}
        self.number = {p: i for i, p in self.piece.items()}
        self.score = {p: self.library.get_score(i) for i, p in self.piece.items()}
        self.end, self.unknown = self.library.eos_id(), self.library.unk_id()
        self.written = {i: p.replace(SPACE, " ").encode() for i, p in self.piece.items()} | {i: bytes([b]) for b, i in self.bytes.items()} \
            | {i: b"" for i in numbers if self.library.is_control(i)} | {self.unknown: self.library.decode([self.unknown]).encode()}
        singles = {p for p in self.score if len(p) == 1}
        if singles != {c for p in self.score for c in p}:
            raise ValueError("every character of a piece must be a piece itself")
        self.matches = ahocorasick.Automaton()
        for p, i in self.number.items():
            self.matches.add_word(p, (len(p) - 1, i))
        self.matches.make_automaton()
        self.size = {i: len(p) for i, p in self.piece.items()}
        # The longest piece that starts a piece and is shorter than it.
        self.shorter = {i: next((self.number[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in self.number), None)
                        for i, p in self.piece.items()}
        self.stretch = self._stretches(singles)
        self.encoded = lru_cache(HELD_STRETCHES)(self.encode_stretch)
        self.stays = lru_cache(HELD_PAIRS)(self._stays)

    def _stretches(self, characters: set[str]) -> re.Pattern:
        """Cuts texts where no piece can reach across.

        That is around characters in no piece and, as far as the pieces allow,
        before blanks and between a letter and what is none.
        """
        letters = {c for c in characters - {SPACE} if c.isalpha()}
        word, other = ("".join(map(re.escape, sorted(x))) for x in (letters, characters - letters - {SPACE}))
        inside = "\n".join(self.score)
        if re.search(f"[^{SPACE}\n]{SPACE}", inside):
            return re.compile(f"[{word}{other}{SPACE}]+|.", re.DOTALL)
        if re.search(f"[{word}][{other}]", inside):
            return re.compile(f"{SPACE}*[{word}{other}]+|{SPACE}+|.", re.DOTALL)
        return re.compile(f"{SPACE}*[{other}]*[{word}]+|{SPACE}*[{other}]+|{SPACE}+|.", re.DOTALL)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging its best-scored pair, leftmost first, until none is left."""
        parts = list(text)
        while True:
            pairs = [(-self.score[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.score]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _stays(self, left: int | None, right: int) -> bool:
        """Whether merging the text of two neighbouring pieces gives these two again."""
        pair = [self.piece[i] for i in (left, right) if i is not None]
        return self.merged("".join(pair)) == pair

    def encode_stretch(self, text: str) -> bytes:
        """Ids, as 32-bit numbers, of a stretch of known characters or of a single unknown one."""
        longest: list[int | None] = [None] * len(text)
        for last, (further, i) in self.matches.iter(text):  # later matches from the same start are longer
            longest[last - further] = i
        if longest == [None]:
            return array("i", [self.bytes[b] for b in text.encode()] if self.bytes else [self.unknown]).tobytes()
        longest.append(None)
        size, stays, shorter = self.size, self.stays, self.shorter
        dead = bytearray(len(text) // 8 + 1)
        found: list[int] = []
        before, at, candidate = None, 0, longest[0]
        while at < len(text):
            while candidate is not None:
                to = at + size[candidate]
                if not dead[to >> 3] >> (to & 7) & 1 and stays(before, candidate):
                    break
                candidate = shorter[candidate]
            if candidate is not None:
                found.append(candidate)
                before, at, candidate = candidate, to, longest[to]
            else:  # nothing fits behind the last piece, so a shorter one must take its place
                dead[at >> 3] |= 1 << (at & 7)
                candidate = found.pop()
                at -= size[candidate]
                before = found[-1] if found else None
        return array("i", found).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """All ids of a text and the end id."""
        stretches = self.stretch.findall(self.library.normalize(text))
        found = [self.encoded(s) if len(s) <= LONGEST_HELD else self.encode_stretch(s) for s in stretches]
        return np.frombuffer(b"".join([*found, self.end.to_bytes(4, sys.byteorder)]), np.int32)

    def decode(self, ids: Sequence[int]) -> str:
        """The text of some ids: bytes are put together again, and the blank that encoding sets in front goes."""
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", BYTEWISE)
        first = next((i for i in ids if self.written[i]), None)
        return text[1:] if self.piece.get(first, "").startswith(SPACE) else text


@lru_cache(1)
def piece_model(serialized: bytes) -> PieceModel:
    """The model, made once for each Python worker."""
    return PieceModel(serialized)


class Encoder:
    """Ids of a batch of texts and, if wanted, the texts they decode to."""

    def __init__(self, serialized: bytes, decode: bool):
        self.serialized, self.decode = serialized, decode

    def __call__(self, texts: list[bytes | None]) -> list[list]:
        model = piece_model(self.serialized)
        ids = [model.encode((t or b"").decode("utf-8", "replace")) for t in texts]
        return [ids, [model.decode(i.tolist()) for i in ids]] if self.decode else [ids]


def encoded(docs: DataFrame, model_path: str, text_col: str = "text", decode: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the pieces of each whole text and the end id, in place of the text.

    The ids are those of the sentencepiece library without sampling.  Null and
    empty texts have the end id alone.  With ``decode``, ``decoded`` holds the
    text that the ids stand for, made by the same worker.  Columns named like
    the new ones are replaced.
    """
    keep = [c for c in docs.columns if c != text_col]
    return map_texts(docs, Encoder(model_bytes(docs.sparkSession, model_path), decode), FIELDS[: 1 + decode], keep, text_col)


def decoder(spark: SparkSession, model_path: str) -> Callable[[Column | str], Column]:
    """A function of a column of ids that gives the text they stand for; null for null."""
    ship_package(spark)
    serialized = model_bytes(spark, model_path)

    def decode(column: pd.Series) -> pd.Series:
        model = piece_model(serialized)
        return column.map(model.decode, na_action="ignore")

    return F.pandas_udf(decode, "string")


def model_bytes(spark: SparkSession, path: str) -> bytes:
    """The model file, at most a few MB, from any storage that Spark can read or the driver's disk."""
    if os.path.isfile(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])
