"""Text quality by attention over passages, learned from document labels.

A document is a bag of passages.  Each passage is encoded by how often its
pairs of neighbouring character classes occur and how often its words repeat;
a gated attention layer weighs
the passages, and the weighted representation gives the document's score.
Labels belong to whole documents, so which passages matter is learned.
"""

from __future__ import annotations

from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .texts import fold_words, map_texts, quoted

PASSAGE_BYTES = 1024
# Labelled documents used for training; the rest of the labels can measure the model.
TRAINING_DOCUMENTS = 6000
HIDDEN, GATES, EPOCHS, BATCH, RATE, DECAY = 32, 16, 12, 64, 3e-3, 1e-4

# Character classes: each sign has its own, letters and digits share theirs.
_SINGLE = b" \n.,!?#$%&*|-_/@:;'\"()<>="
_CLASSES = len(_SINGLE) + 7


def _class_of(byte: int) -> int:
    if byte in _SINGLE:
        return _SINGLE.index(byte)
    char = chr(byte)
    kind = (0 if char in "aeiou" else 1 if "a" <= char <= "z" else 2 if "A" <= char <= "Z" else 3 if char.isdigit() and byte < 128
            else 4 if byte >= 0xC0 else 5 if byte >= 0x80 else 6)
    return len(_SINGLE) + kind


_CLASS_TABLE = bytes(map(_class_of, range(256)))


_FEATURES = _CLASSES * _CLASSES + 2


def repetition(passage: bytes) -> tuple[float, float]:
    """Shares of words that equal the word before, and that occurred anywhere before in the passage."""
    words = fold_words(passage)
    n = max(1, len(words))
    return sum(map(eq, words, words[1:])) / n, (len(words) - len(set(words))) / n


def encode(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Passage features of whole texts, and the document number of each passage.

    A passage is ``PASSAGE_BYTES`` long (the last one may be shorter); an
    empty text has one passage without any pair.
    """
    sizes = np.array([len(t or b"") for t in texts], np.int64)
    passages = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.concatenate([[0], np.cumsum(passages)])
    classes = np.frombuffer(b"".join(t or b"" for t in texts).translate(_CLASS_TABLE), np.uint8)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros((int(first[-1]), _FEATURES), np.float32)
    pairs_of = out[:, :-2]
    for i in range(len(texts)):
        own = classes[starts[i] : starts[i + 1]]
        if len(own) > 1:
            pairs = own[:-1].astype(np.int64) * _CLASSES + own[1:]
            pairs += (np.arange(len(pairs)) // PASSAGE_BYTES) * _CLASSES**2
            counts = np.bincount(pairs, minlength=int(passages[i]) * _CLASSES**2)
            pairs_of[first[i] : first[i + 1]] = counts.reshape(int(passages[i]), -1)
    pairs_of /= np.maximum(1, pairs_of.sum(axis=1, keepdims=True))
    out[:, -2:] = [repetition((t or b"")[at : at + PASSAGE_BYTES]) for t in texts for at in range(0, max(1, len(t or b"")), PASSAGE_BYTES)]
    np.sqrt(out, out=out)
    return out, np.repeat(np.arange(len(texts)), passages)


def _forward(p: dict, x: np.ndarray, first: np.ndarray, docs: np.ndarray) -> dict:
    """Scores of documents whose passages lie together, from row ``first`` of each."""
    h = np.tanh(x @ p["E"] + p["e"])
    v, u = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
    logit = (v * u) @ p["w"]
    weight = np.exp(logit - np.maximum.reduceat(logit, first)[docs])
    weight /= np.add.reduceat(weight, first)[docs]
    z = np.add.reduceat(weight[:, None] * h, first, axis=0)
    return {"h": h, "v": v, "u": u, "a": weight, "z": z, "score": 1 / (1 + np.exp(-(z @ p["c"] + p["b"])))}


def _gradients(p: dict, x: np.ndarray, first: np.ndarray, docs: np.ndarray, labels: np.ndarray) -> dict:
    f = _forward(p, x, first, docs)
    d = (f["score"] - labels) / len(labels)
    dz = d[:, None] * p["c"]
    pull = (f["h"] * dz[docs]).sum(axis=1)
    dlogit = f["a"] * (pull - np.add.reduceat(f["a"] * pull, first)[docs])
    dv = dlogit[:, None] * p["w"] * f["u"] * (1 - f["v"] ** 2)
    du = dlogit[:, None] * p["w"] * f["v"] * f["u"] * (1 - f["u"])
    dh = (f["a"][:, None] * dz[docs] + dv @ p["V"].T + du @ p["U"].T) * (1 - f["h"] ** 2)
    return {"E": x.T @ dh, "e": dh.sum(axis=0), "V": f["h"].T @ dv, "U": f["h"].T @ du,
            "w": (f["v"] * f["u"]).T @ dlogit, "c": f["z"].T @ d, "b": np.array([d.sum()])}


def train(texts: list[bytes | None], labels: np.ndarray, seed: int = 7) -> dict:
    """Model parameters fitted by Adam to document labels; the same rows and seed give the same model."""
    rng = np.random.default_rng(seed)
    shapes = {"E": (_FEATURES, HIDDEN), "e": (HIDDEN,), "V": (HIDDEN, GATES), "U": (HIDDEN, GATES), "w": (GATES,), "c": (HIDDEN,), "b": (1,)}
    p = {k: (rng.normal(0, s[0] ** -0.5, s) if len(s) > 1 or k in "wc" else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}
    if not len(texts):
        return p
    x, docs = encode(texts)
    first = np.searchsorted(docs, np.arange(len(texts) + 1))
    mean, spread = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            chosen = order[at : at + BATCH]
            sizes = first[chosen + 1] - first[chosen]
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            rows = np.repeat(first[chosen] - starts, sizes) + np.arange(sizes.sum())
            g = _gradients(p, x[rows], starts, np.repeat(np.arange(len(chosen)), sizes), labels[chosen])
            step += 1
            for k in p:
                mean[k] = 0.9 * mean[k] + 0.1 * g[k]
                spread[k] = 0.999 * spread[k] + 0.001 * g[k] ** 2
                p[k] = (p[k] - RATE * (mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8) + DECAY * p[k])).astype(np.float32)
    return p


class Scorer:
    def __init__(self, model: dict):
        self.model = model

    def __call__(self, texts: list[bytes | None]) -> list:
        if not texts:
            return [[]]
        scores, at = [], 0
        while at < len(texts):  # passages of about 16 MB of text at a time
            end, size = at, 0
            while end < len(texts) and (end == at or size + len(texts[end] or b"") <= 16 << 20):
                size += len(texts[end] or b"")
                end += 1
            x, docs = encode(texts[at:end])
            scores.append(_forward(self.model, x, np.searchsorted(docs, np.arange(end - at)), docs)["score"].astype(float))
            at = end
        return [np.concatenate(scores)]


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_documents: int = TRAINING_DOCUMENTS) -> dict:
    """Learn from the labelled documents, or from ``max_documents`` of them in a fixed pseudo-random order.

    Rows with a null id or label teach nothing.  Without labels the model
    keeps its random start.
    """
    known = labels.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(label_col)).cast("double").alias("label")).dropna()
    chosen = known.orderBy(F.xxhash64("id"), "id", "label").limit(max_documents)
    rows = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).cast("binary").alias("text")) \
        .join(F.broadcast(chosen), "id").collect()  # at most max_documents ids
    rows.sort(key=lambda r: (r["id"], r["label"], bytes(r["text"] or b"")))
    return train([bytes(r["text"] or b"") for r in rows], np.array([r["label"] for r in rows], np.float32))


def quality_scores(docs: DataFrame, model: dict, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` and a ``score`` from 0 to 1 for every document; higher means that label 1 is likelier.

    Null and empty texts get the score of a passage without characters.
    """
    return map_texts(docs, Scorer(model), [T.StructField("score", T.DoubleType())], keep, text_col)
