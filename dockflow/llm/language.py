"""Language identification by whole words first, then by shorter and shorter character n-grams.

A known word counts with its log-frequency in each language.  An unseen word
is judged by the longest n-grams of it that are known.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import join_small
from ..session import materialize
from .texts import map_texts, quoted

LONGEST_GRAM = 5
# Documents learned from, and words and n-grams kept in the model; languages take turns in choosing them.
TRAINING_DOCUMENTS = 20_000
MODEL_WORDS = 100_000
MODEL_GRAMS = 100_000
UNDETERMINED = "und"

# Words are runs of letters: the same pattern for Spark (between words) and for Python.
_BREAKS = r"[^\p{L}]+"
_WORD = re.compile(r"[^\W\d_]+")

FIELDS = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]


def fit_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                 max_documents: int = TRAINING_DOCUMENTS, max_words: int = MODEL_WORDS, max_grams: int = MODEL_GRAMS) -> dict:
    """Log-frequencies by language of words and of character n-grams.

    Learns from ``max_documents`` documents in a fixed pseudo-random order (all,
    if there are fewer); rows without a text or language teach nothing.  The
    model holds at most ``max_words`` words and ``max_grams`` n-grams.  Each
    language has an equal share of the three, and what a small one leaves goes to
    the others, so a rare language is learned as well as a common one.
    """
    known = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text"),
                        F.col(quoted(lang_col)).alias("lang")).where("text is not null and lang is not null")
    # Of a common language some twice as many documents as the model can take are drawn
    # first, so that no task has to rank all of them.
    sizes = known.groupBy("lang").count().select(F.col("lang").alias("__lang"), (2.0 * max_documents / F.col("count")).alias("share"))
    drawn = join_small(known.select("id", "lang"), materialize(sizes, "language-sizes"), F.col("lang") == F.col("__lang")) \
        .where(F.pmod(F.xxhash64(F.lit("draw"), "id"), F.lit(1 << 30)) < F.col("share") * (1 << 30))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = drawn.select("id", turn.alias("turn")).where(F.col("turn") <= max_documents).orderBy("turn", F.xxhash64("id"), "id").limit(max_documents) \
        .select("id").distinct()
    words = known.join(F.broadcast(chosen), "id") \
        .select("lang", F.explode(F.split(F.lower("text"), _BREAKS)).alias("word")).where("word <> ''") \
        .groupBy("lang", "word").agg(F.count("*").alias("n"))
    words = materialize(words, "language-words")
    padded = F.concat(F.lit(" "), F.col("word"), F.lit(" "))
    sizes = F.sequence(F.lit(1), F.lit(LONGEST_GRAM))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("padded") - F.col("size") + 1))
    grams = words.select("lang", "n", padded.alias("padded")).select("*", F.explode(sizes).alias("size")) \
        .select("lang", "n", F.explode(F.transform(starts, lambda i: F.substring(F.col("padded"), i, F.col("size")))).alias("gram")) \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    languages = sorted(r[0] for r in words.select("lang").distinct().collect())
    return {"languages": languages, "words": _log_frequencies(words, "word", languages, max_words),
            "grams": _log_frequencies(grams, "gram", languages, max_grams)}


def _log_frequencies(counts: DataFrame, unit: str, languages: list[str], most: int) -> dict[str, np.ndarray]:
    """The most frequent units of every language, ``most`` in all, with their smoothed log-frequency in each language."""
    if not languages:
        return {}
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), unit))
    chosen = counts.select(unit, turn.alias("turn")).where(F.col("turn") <= most).groupBy(unit).agg(F.min("turn").alias("turn")).orderBy("turn", unit).limit(most)
    top = counts.join(chosen, unit).groupBy(unit).agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"))
    size = np.array([totals[x] for x in languages], float)
    return {r[unit]: np.log((np.array([r["by_lang"].get(x, 0) for x in languages]) + 0.1) / (size + 0.1 * most)) for r in top.collect()}


class WordFirst:
    """Scores whole texts with a fitted model; each unseen word of a batch is judged once."""

    def __init__(self, model: dict):
        self.languages = model["languages"]
        self.words, self.word_rows = self._numbered(model["words"])
        self.grams, self.gram_rows = self._numbered(model["grams"])

    def _numbered(self, rows: dict[str, np.ndarray]) -> tuple[dict[str, int], np.ndarray]:
        return {unit: i for i, unit in enumerate(rows)}, np.array(list(rows.values())).reshape(len(rows), len(self.languages))

    def longest_grams(self, word: str) -> list[int]:
        """The known n-grams of a word that are longest, among those of its bounds too."""
        padded = f" {word} "
        for size in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            found = [g for i in range(len(padded) - size + 1) if (g := self.grams.get(padded[i : i + size])) is not None]
            if found:
                return found
        return []

    def __call__(self, texts: list[bytes | None]) -> list:
        unseen: dict[str, int] = {}
        grams: list[int] = []
        counts: list[int] = []
        found = []
        for text in texts:
            words = _WORD.findall((text or b"").decode("utf-8", "replace").lower())
            if not self.languages or not any(c.isalpha() for w in words for c in w):
                words = []
            for word in {w for w in words if w not in self.words and w not in unseen}:
                unseen[word] = len(self.words) + len(counts)
                own = self.longest_grams(word)
                grams += own
                counts.append(len(own))
            found.append(np.fromiter((n if (n := self.words.get(w)) is not None else unseen[w] for w in words), np.int64, len(words)))
        owner = np.repeat(np.arange(len(counts)), counts)
        judged = np.column_stack([np.bincount(owner, column[grams], len(counts)) for column in self.gram_rows.T]) if grams \
            else np.zeros((len(counts), len(self.languages)))
        table = np.vstack([self.word_rows, judged / np.maximum(1, counts).reshape(-1, 1)])
        names, scores = [], []
        for words in found:
            if not len(words):
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            total = table[words].sum(axis=0)
            likely = np.exp(total - total.max())
            best = int(np.argmax(likely))
            names.append(self.languages[best])
            scores.append(float(likely[best] / likely.sum()))
        return [names, scores]


def languages(docs: DataFrame, model: dict, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep``, the likeliest language ``lang_pred`` of every whole text and its probability ``score``.

    Texts that are null or have no letter get ``und`` and 0; ties go to the
    first language by name.
    """
    return map_texts(docs, WordFirst(model), FIELDS, keep, text_col)
