"""Repeated byte strings against a search of every window; all texts are made up for the test."""

import random
from collections import Counter

import pytest

from dockflow.llm.repeats import without_repeats


def expected(texts, window):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + window] for r in raw for i in range(len(r) - window + 1))
    out = []
    for r in raw:
        gone = bytearray(len(r))
        for i in range(len(r) - window + 1):
            if seen[r[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        kept = bytes(b for b, g in zip(r, gone, strict=True) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((len(r), len(r) - len(kept), runs, kept))
    return out


def corpus(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéü ") for _ in range(rng.randint(1, 9)))
    make = lambda n: " ".join(word() for _ in range(n))
    passages = [make(rng.randint(3, 30)) for _ in range(6)]
    texts = [make(rng.randint(0, 40)) + rng.choice(passages)[rng.randint(0, 9) :] + make(rng.randint(0, 40)) for _ in range(60)]
    texts += [texts[0], texts[1] + "!", "?" + texts[1], texts[2][5:], None, None, "", "a", "z" * 300, "xy" * 90, passages[0] + passages[0]]
    return texts + [passages[1][:40] + passages[2][:40], texts[0]]


@pytest.mark.parametrize("window", [16, 40, 200])
def test_equals_search_of_every_window(spark, window):
    texts = corpus(window)
    ids = [None if i % 20 == 3 else i // 2 for i in range(len(texts))]  # null and repeated ids
    df = spark.createDataFrame([(i, t, n, "x") for n, (i, t) in enumerate(zip(ids, texts, strict=True))], "doc_id int, text string, start int, core string")
    got = sorted((repr(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(df, window=window).collect())
    assert got == sorted((repr(i), *e) for i, e in zip(ids, expected(texts, window), strict=True))


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id int, text string")).collect() == []
