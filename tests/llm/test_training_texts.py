"""Fill-in-the-middle texts, SentencePiece ids and importance resampling against plain Python; all texts are made up for the test."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from dockflow.llm import pieces, resampling
from dockflow.llm.infilling import fill_in_middle, original_text

ODD_TEXTS = [None, "", " ", "a", "é", "漢字かな交じり文", "😀 smile 😀😀", "with <P> marker", "ends in <", "S> starts", "\x00nul\x00", "tab\tand\r\nline",
             "long " * 50_000, "ab" * 40_000, "  two  blanks  ", "▁under▁", "same", "same"]


def odd_documents(spark, texts=None, copies=1):
    rows = [(i, t, "mine") for i, t in enumerate((texts or ODD_TEXTS) * copies)] + [(None, "no id", "mine"), (None, None, "mine")]
    return spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)


def draws(seed, doc_id):
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearranged(doc_id, text):
    text = text or ""
    h = draws(1, doc_id)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    p, m, s = text[:a], text[a:b], text[b:]
    return ("spm", a, b - a, f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 20 else ("psm", a, b - a, f"<P>{p}<S>{s}<M>{m}")


def test_rearranged_texts_equal_slices_and_can_be_read_back(spark):
    docs = odd_documents(spark, copies=6)
    made = fill_in_middle(docs).withColumn("restored", original_text()).collect()
    texts = {r.doc_id: r.text for r in docs.where("doc_id is not null").collect()}
    assert len(made) == docs.count()
    for r in made:
        text = texts[r.doc_id] if r.doc_id is not None else "no id" if r.n_chars else None
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == rearranged(r.doc_id, text)
        assert (r.n_chars, r.restored) == (len(text or ""), text or "")
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_decoded_texts_equal_the_library(spark, model_path):
    rng = random.Random(8)
    mixed = ["".join(rng.choice(" ▁  thisonear\n\t.,'012é漢😀ａ") for _ in range(rng.randint(1, 60))) for _ in range(2000)]
    docs = odd_documents(spark, ODD_TEXTS + mixed).withColumn("ids", F.lit("mine"))
    ids = pieces.encoded(docs, model_path, decode=True)
    assert ids.where(F.col("decoded") != pieces.decoder(spark, model_path)("ids")).count() == 0
    got = pieces.encoded(docs, model_path).select("doc_id", "ids", pieces.decoder(spark, model_path)("ids").alias("decoded")).where("doc_id is not null").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    expected = library.encode([t or "" for t in ODD_TEXTS + mixed], add_eos=True)
    assert {r.doc_id: r.ids for r in got} == dict(enumerate(expected))
    assert {r.doc_id: r.decoded for r in got} == {i: library.decode(x) for i, x in enumerate(expected)}
    assert pieces.encoded(docs.limit(0), model_path).count() == 0


def test_stepping_back_over_pieces_that_fit_only_at_first(model_path):
    with open(model_path, "rb") as file:
        model = pieces.PieceModel(file.read())
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice("aeinorst") for _ in range(rng.randint(1, 30)))
        assert [model.piece[i] for i in np.frombuffer(model.encode_stretch(text), np.int32)] == model.merged(text)


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in runs]


@pytest.mark.parametrize("stretch", [resampling.STRETCH_BYTES, 40])
def test_buckets_equal_those_of_plain_words(monkeypatch, stretch):
    monkeypatch.setattr(resampling, "STRETCH_BYTES", stretch)
    monkeypatch.setattr(resampling, "_PART", re.compile(resampling._PART.pattern.replace(b"4194304", b"%d" % stretch)))
    texts = [*ODD_TEXTS, "Die Straße, der Fluß; " * 30, "x" * 3000 + " y"]
    found = [Counter() for _ in texts]
    for owner, buckets, _ in resampling.features([t if t is None else t.encode() for t in texts]):
        for o, b in zip(owner.tolist(), buckets.tolist()):
            found[o][b] += 1
    assert found == [Counter(plain_features(t)[1]) for t in texts]


def test_draw_equals_plain_python(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6))) for _ in range(200)]
    texts = ODD_TEXTS + [" ".join(rng.choices(vocabulary[: 20 + i % 180], k=rng.randint(5, 60))) for i in range(300)]
    target = [None, "", " ".join(vocabulary[:20]), "A b c"]
    docs = odd_documents(spark, texts)
    got = {r.doc_id: r for r in resampling.resampled(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect() if r.doc_id is not None}
    every = [*texts, "no id"]
    s, t = (Counter(b for x in side for b in plain_features(x)[1]) for side in (every, target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    scored = []
    for i, text in enumerate(texts):
        n, own = plain_features(text)
        weight = sum(map(gain, own)) // len(own) if own else 0
        score = weight + math.floor(-1000 * math.log(-math.log((draws(7, i)[0] + 0.5) / 2**32)))
        assert (got[i].n_words, got[i].n_features, got[i].weight, got[i].score) == (n, len(own), weight, score)
        scored += [(-score, i)] if n >= 20 else []
    taken = [i for _, i in sorted(scored)[: len(scored) * 25 // 100]]
    assert {i: r.rank for i, r in got.items() if r.rank is not None} == {i: n + 1 for n, i in enumerate(taken)}
    assert resampling.resampled(docs.limit(0), docs.limit(0).select("text")).count() == 0


def test_texts_are_read_once_for_a_draw(spark):
    reads = spark.sparkContext.accumulator(0)

    def text(i):
        reads.add(1)
        return f"word {i} " * 20

    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.udf(text, "string").asNondeterministic()("id").alias("text"))
    drawn = resampling.resampled(docs, spark.createDataFrame([("word 7",)], "text string"))
    assert drawn.where("rank is not null").count() == 12
    assert reads.value == 50
