"""Corpus operators against plain Python; all texts and labels are made up for the test."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow.llm import decontamination, language, lines, mixing, quality, simhash

ODD = [None, "", "   \n\n", "é", "Word", "a\u00a0b\tc", "x" * 50_000, "one two " * 9_000]


def words(rng, n, of=40):
    return " ".join(f"w{rng.randrange(of)}" for _ in range(n))


def table(spark, texts, ids=None, extra="score double"):
    """Documents with a column whose name the operators use too."""
    ids = ids or list(range(len(texts)))
    return spark.createDataFrame([(i, t, 0.5) for i, t in zip(ids, texts, strict=True)], f"doc_id int, text string, {extra}")


@pytest.fixture(scope="module")
def benchmark():
    rng = random.Random(4)
    return [(i, words(rng, n)) for i, n in enumerate([25, 10, 9, 3, 1, 0, 40])] + [(7, None), (None, words(rng, 12)), (8, "w1 W2, w3!")]


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_contamination_equals_search_of_every_window(spark, benchmark, block_bytes):
    rng = random.Random(5)
    long = [t for _, t in benchmark if t and len(t) > 40]
    texts = [words(rng, rng.randrange(30)) + " zz " + " ".join(rng.choice(long).split()[rng.randrange(9) :]) + " " + words(rng, 5) for _ in range(50)] + ODD
    items = spark.createDataFrame(benchmark, "item_id int, text string")
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {}
    for item, text in benchmark:
        w = fold(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    got = {r.doc_id: r for r in decontamination.contamination(table(spark, texts), items, block_bytes=block_bytes).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        w, hit, found = fold(text), set(), set()
        for size in {len(k) for k in windows}:
            for at in range(len(w) - size + 1):
                if owners := windows.get(tuple(w[at : at + size])):
                    hit |= set(range(at, at + size))
                    found |= owners
        assert got[i].n_words == len(w)
        assert {x for s in got[i].spans for x in range(s.start, s.end)} == hit
        assert all(a.end < b.start for a, b in zip(got[i].spans, got[i].spans[1:]))
        assert got[i]["items"] == sorted(str(x) for x in found if x is not None)


def test_contamination_is_cut_and_nothing_else(spark):
    items = spark.createDataFrame([(1, "the quick brown fox")], "item_id int, text string")
    texts = ["Say: The QUICK, brown fox! Then go.", "the quick brown", None, ""]
    out = decontamination.remove_contamination(table(spark, texts), items).orderBy("doc_id").collect()
    assert [r.text for r in out] == ["Say: ! Then go.", "the quick brown", None, ""]
    assert out[0].score == 0.5
    assert decontamination.remove_contamination(table(spark, texts), items.limit(0)).count() == 4


@pytest.mark.parametrize("block_bytes", [1 << 20, 8])
def test_rows_without_an_own_id_stay_apart(spark, block_bytes):
    """Texts are made up for the test; small blocks hold one item each."""
    items = spark.createDataFrame([(1, "a b c"), (2, "c d e"), (3, "x y z")], "item_id int, text string")
    docs = spark.createDataFrame([(None, "a b c d e"), (None, "x y z"), (7, "q"), (7, "0 a b c"), (8, None)], "doc_id int, text string")
    found = decontamination.contamination(docs, items, window=3, block_bytes=block_bytes).collect()
    assert sorted((str(r.doc_id), r.n_words, [tuple(s) for s in r.spans], r.items) for r in found) == [
        ("7", 1, [], []), ("7", 4, [(1, 4)], ["1"]), ("8", 0, [], []), ("None", 3, [(0, 3)], ["3"]), ("None", 5, [(0, 5)], ["1", "2"])]


def test_items_of_different_blocks_that_share_words_are_cut_in_full(spark):
    items = spark.createDataFrame([(1, "a b c d"), (2, "c d e f"), (3, "f g h")], "item_id int, text string").coalesce(1)
    for size in (1, 1000):
        out = decontamination.remove_contamination(table(spark, ["x a b c d e f g h y", None, "b c d"]), items, window=3, block_bytes=size)
        assert [r.text for r in out.orderBy("doc_id").collect()] == ["x  y", None, ""]


def line_dedup(rows, min_words):
    """Keep the first copy of each shortest run with enough words, in the order of ids."""
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        parts = text.split("\n")
        size = [len(re.findall(r"[^\x20\x09-\x0D]+", p)) for p in parts]
        real = [k for k, n in enumerate(size) if n]
        gone = set()
        for a in range(len(real)):
            total = 0
            for b in range(a, len(real)):
                total += size[real[b]]
                if total >= min_words:
                    key = tuple(parts[k] for k in real[a : b + 1])
                    if key in seen:
                        gone |= set(range(real[a], real[b] + 1))
                    seen.add(key)
                    break
        out[i] = "\n".join(p for k, p in enumerate(parts) if k not in gone)
    return out


@pytest.mark.parametrize("min_words", [1, 2, 7, 30])
def test_line_runs_equal_a_scan_in_order(spark, min_words):
    rng = random.Random(min_words)
    pool = [words(rng, rng.randint(0, 6), 9) for _ in range(12)]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randint(1, 25))) for _ in range(40)]
    texts += [texts[3], texts[4] + "\nlast", "", "\n\n"]
    got = {r.doc_id: r.text for r in lines.without_repeated_lines(table(spark, texts), min_words=min_words).collect()}
    assert got == line_dedup(list(enumerate(texts)), min_words)


def copied_passages(texts):
    """Longest runs of 1, 2, 4, ... lines with an earlier copy; runs with one source are joined."""
    real = [[(k, p) for k, p in enumerate(t.split("\n")) if p.strip()] for t in texts]
    first, out = {}, {}
    for d, own in enumerate(real):
        for a in range(len(own)):
            for n in (1, 2, 4, 8, 16, 32):
                if a + n <= len(own):
                    first.setdefault(tuple(p for _, p in own[a : a + n]), (d, a))
    for d, own in enumerate(real):
        found, reached = [], 0
        for a in range(len(own)):
            sources = [(n, first[tuple(p for _, p in own[a : a + n])]) for n in (1, 2, 4, 8, 16, 32) if a + n <= len(own)]
            n, (sd, sa) = max([x for x in sources if x[1] != (d, a)], default=(0, (0, 0)))
            if n and a + n > reached:
                if found and a <= reached and found[-1][2:] == [sd, sa - a]:
                    found[-1][1] = a + n
                else:
                    found.append([a, a + n, sd, sa - a])
                reached = a + n
        out[d] = [(own[a][0], own[b - 1][0], sd, real[sd][a + shift][0]) for a, b, sd, shift in found]
    return out


def test_copied_passages_are_found_whole(spark):
    rng = random.Random(6)
    pool = [words(rng, rng.randint(0, 4), 9) for _ in range(30)]
    texts = ["\n".join(f"{i} {k} own" for k in range(13)) for i in range(3)]
    texts += ["\n".join(rng.choice(pool) for _ in range(rng.randint(1, 25))) for _ in range(25)]
    texts += ["new\n\n" + texts[1], texts[2] + "\n" + texts[5], "again\n" * 9, ""]
    got = {r.doc_id: [tuple(p) for p in r.passages] for r in lines.without_repeated_lines(table(spark, texts), passages=True).collect()}
    assert got[28] == [(2, 14, 1, 0)]
    assert got == copied_passages(texts)


def test_short_shared_lines_go_unless_told_otherwise(spark):
    got = lines.without_repeated_lines(table(spark, ["Share this\none", "two\nShare this", "Share this\n\nthree\nthree"])).orderBy("doc_id").collect()
    assert [(r.text, r.n_deleted_lines) for r in got] == [("Share this\none", 0), ("two", 1), ("\nthree", 2)]


def test_line_runs_keep_nulls_and_odd_rows(spark):
    df = table(spark, [*ODD, "long enough line of text", "long enough line of text"], [None, None, *range(len(ODD))])
    got = lines.without_repeated_lines(df, min_words=5)
    assert got.count() == df.count()
    assert got.where("text is null").count() == 1
    assert got.where("n_deleted_lines = 1").select("doc_id", "text").collect() == [(7, "")]
    assert lines.without_repeated_lines(df.limit(0)).count() == 0


def test_near_duplicates_equal_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    prints = list(rng.integers(-(2**63), 2**63 - 1, 60))
    for p in list(prints[:40]):
        for flips in (1, 2, 3, 4, 6):
            bits = rng.choice(64, flips, replace=False)
            prints.append(np.int64(np.uint64(np.int64(p).view(np.uint64)) ^ np.bitwise_or.reduce(np.uint64(1) << bits.astype(np.uint64))))
    values = np.unique(np.array(prints, np.int64))
    edges = simhash.fingerprint_links(spark.createDataFrame([(int(v),) for v in values], "fp long")).collect()

    def groups(pairs):
        up = {int(v): int(v) for v in values}
        def top(x):
            while up[x] != x:
                x = up[x]
            return x
        for a, b in pairs:
            up[max(top(a), top(b))] = min(top(a), top(b))
        return {x: top(x) for x in up}

    near = np.bitwise_count((values[:, None] ^ values[None, :]).view(np.uint64)) <= 3
    assert all(near[np.searchsorted(values, e.a), np.searchsorted(values, e.b)] for e in edges)
    assert groups((e.a, e.b) for e in edges) == groups((int(values[i]), int(values[j])) for i, j in np.argwhere(near))


def test_dense_groups_of_fingerprints_are_linked_in_full(spark):
    """Around one fingerprint, every link counts that the others have only through it or through each other."""
    rng = np.random.default_rng(5)
    for flips in ([1, 2], [3], [2, 3, 4]):
        centre = int(rng.integers(0, 2**62))
        near = {centre} | {centre ^ sum(1 << int(b) for b in rng.choice(62, rng.choice(flips), replace=False)) for _ in range(150)}
        edges = {(e.a, e.b) for e in simhash.fingerprint_links(spark.createDataFrame([(v,) for v in near], "fp long")).collect()}
        assert all((a ^ b).bit_count() <= 3 for a, b in edges)
        for pairs in (edges, [(a, b) for a in near for b in near if (a ^ b).bit_count() <= 3]):
            group = {v: v for v in near}
            while True:
                before = dict(group)
                for a, b in pairs:
                    group[a] = group[b] = min(group[a], group[b])
                if group == before:
                    break
            found = group if pairs is edges else found
        assert found == group


def test_near_duplicates_of_odd_rows(spark):
    texts = [*ODD, "One two  three four", "one TWO three\nfour", "one two"]
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert [got[i].component_id for i in (0, 1, 2)] == [0, 0, 0]
    assert got[8].fp == got[9].fp and got[9].component_id == 8
    assert got[1].fp == 0
    assert simhash.near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_mixture_reaches_targets_and_limits(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, rng.randint(0, 60)), s) for i, s in enumerate(["hot"] * 1500 + ["small"] * 40 + [None] * 300 + ["empty"] * 3)]
    rows = [(i, "" if s == "empty" else t, s) for i, t, s in rows] + [(None, None, "hot"), (5000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    weights = spark.createDataFrame([("hot", 1), ("small", 3), (None, 2), ("empty", 1)], "source string, weight int")
    got = mixing.mixture(docs, weights).collect()
    assert len(got) == len(rows)
    total = sum(r.size for r in got)
    by = {s: [r for r in got if r.source == s] for s in ("hot", "small", None, "empty")}
    small = 3 * by["small"][0].source_size
    rest = total - small
    none = min(rest * 2 / 3, 3 * by[None][0].source_size)  # the empty source takes nothing, so its share goes on
    assert by["small"][0].target == pytest.approx(small)
    assert sum(x[0].target for x in by.values()) == pytest.approx(total)
    for group in by.values():
        missing = abs(sum(r.size * r.copies for r in group) - group[0].target)
        assert missing <= max(0.005 * group[0].target, min((r.size for r in group if r.size), default=0)), (group[0], missing)
        assert all(0 <= r.copies <= 3 for r in group)
    assert by[None][0].target == pytest.approx(none)
    assert sorted(map(repr, got)) == sorted(map(repr, mixing.mixture(docs.repartition(7), weights).collect()))
    assert mixing.mixture(docs.limit(0), weights).count() == 0


def test_mixture_passes_over_documents_too_long_for_the_target(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, rng.choice([3, 5, 9, 40, 700])), f"s{i % 7}") for i in range(280)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    weights = spark.createDataFrame([(f"s{i}", i + 1) for i in range(7)], "source string, weight int")
    got = mixing.mixture(docs, weights).collect()
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        missing = own[0].target - sum(r.size * r.copies for r in own)
        whole = own[0].target // own[0].source_size
        # No document that could still be added, or be left out, fits what is missing.
        movable = [r.size for r in own if r.copies == whole + (missing < 0)]
        assert abs(missing) <= max(1, 0.005 * own[0].target) or min(movable) > abs(missing), source


def test_quality_learns_from_document_labels(spark):
    rng = random.Random(3)
    good = lambda: ". ".join(words(rng, 8, 900) for _ in range(rng.randint(1, 40)))
    bad = lambda: good() + " " + "BUY NOW!!! $$$ " * rng.randint(5, 80)
    rows = [(i, good() if i % 3 else bad(), int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id int, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:600]] + [(None, 1), (1, None)], "doc_id int, quality int")
    model = quality.fit_quality(docs, labels)
    score = {r.doc_id: r.score for r in quality.quality_scores(docs, model, ["doc_id"]).collect()}
    assert np.mean([(score[i] >= 0.5) == label for i, _, label in rows[600:]]) > 0.97
    odd = quality.quality_scores(table(spark, ODD), model, ["doc_id", "score"]).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert odd[0].score == pytest.approx(odd[1].score)
    untrained = quality.fit_quality(docs, labels.limit(0))
    assert quality.quality_scores(docs.limit(0), untrained, ["doc_id"]).count() == 0


def test_language_by_words_then_by_parts_of_words(spark):
    rng = random.Random(8)
    parts = {"aa": ["tion", "ing", "the", "and"], "bb": ["ßen", "über", "ung", "sch"]}
    make = lambda lang, n: " ".join("".join(rng.choice(parts[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))
    rows = [(i, make(x, 30), x) for i, x in enumerate(["aa", "bb"] * 60)] + [(900, None, "aa"), (901, "text", None)]
    model = language.fit_language(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    assert model["languages"] == ["aa", "bb"]
    texts = [make("aa", 3), make("bb", 3), "schungschungschungüber", "TIONINGTHE", None, "", "12 ² .", "щ"]
    got = language.languages(table(spark, texts), model, ["doc_id"]).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["aa", "bb", "bb", "aa", "und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got)
    nothing = language.fit_language(spark.createDataFrame([], "doc_id int, text string, lang string"))
    assert {r.lang_pred for r in language.languages(table(spark, texts), nothing, ["doc_id"]).collect()} == {"und"}


def test_rare_language_is_learned_like_a_common_one(spark):
    """One document in 2,000 is in the rare language, whose words are made of letters that the others share."""
    rng = random.Random(4)
    vocabulary = {x: ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)] for x, n in (("common", 900), ("rare", 30), ("usual", 900))}
    make = lambda lang, n: " ".join(rng.choice(vocabulary[lang]) for _ in range(n))
    rows = [(i, make(x, 20), x) for i, x in enumerate(["common", "usual"] * 1999 + ["rare"] * 2)]
    model = language.fit_language(spark.createDataFrame(rows, "doc_id int, text string, lang string"), max_documents=100, max_words=300, max_grams=300)
    assert len(model["words"]) == 300 and len(model["grams"]) == 300
    known = {w for r in rows if r[2] == "rare" for w in r[1].split()}
    assert known <= set(model["words"])
    texts = [" ".join(rng.choice(sorted(known)) for _ in range(5)) for _ in range(20)]
    assert {r.lang_pred for r in language.languages(table(spark, texts), model, ["doc_id"]).collect()} == {"rare"}


def test_language_scores_equal_plain_backoff(spark):
    rng = random.Random(6)
    make = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 7))) for _ in range(12))
    rows = [(i, make(letters), lang) for i, (lang, letters) in enumerate([("x", "abcd"), ("y", "cdef"), ("z", "aceé")] * 30)]
    model = language.fit_language(spark.createDataFrame(rows, "doc_id int, text string, lang string"), max_words=150, max_grams=400)
    seen, parts = ({x: {} for x in "xyz"} for _ in range(2))
    for _, text, lang in rows:
        for word in text.split():
            seen[lang][word] = seen[lang].get(word, 0) + 1
            for n in range(1, 6):
                for i in range(max(1, len(word) + 3 - n)):
                    gram = f" {word} "[i : i + n]
                    parts[lang][gram] = parts[lang].get(gram, 0) + 1

    def log_frequency(counts, unit, most):
        return np.array([math.log((counts[x].get(unit, 0) + 0.1) / (sum(counts[x].values()) + 0.1 * most)) for x in "xyz"])

    def plain(word):
        if word in model["words"]:
            return log_frequency(seen, word, 150)
        for n in range(5, 0, -1):
            found = [g for i in range(len(word) + 3 - n) if (g := f" {word} "[i : i + n]) in model["grams"]]
            if found:
                return np.mean([log_frequency(parts, g, 400) for g in found], axis=0)
        return np.zeros(3)

    texts = [make("abcdefé") for _ in range(40)]
    got = language.languages(table(spark, texts), model, ["doc_id"]).orderBy("doc_id").collect()
    for text, r in zip(texts, got, strict=True):
        total = sum(plain(w) for w in text.split())
        likely = np.exp(total - total.max())
        assert (r.lang_pred, r.score) == ("xyz"[int(np.argmax(total))], pytest.approx(likely.max() / likely.sum()))
