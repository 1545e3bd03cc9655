"""Vector search, URL rules and quote linking against plain Python; all rows are made up for the test."""

import random
import re

import numpy as np

from dockflow.llm.quotes import conversations
from dockflow.llm.topk import nearest
from dockflow.llm.urls import verdicts


def test_nearest_equals_comparison_with_all_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = [rng.normal(size=8).astype(np.float32).tolist() for _ in range(700)] + [[0.5] * 8] * 300
    rows = [(i, v) for i, v in enumerate(vectors)] + [(2000, None), (2001, [1.0] * 7 + [None]), (2002, [float("nan")] * 8), (2003, [float("inf")] * 8), (None, [1.0] * 8), (2004, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    got = nearest(df, df.where("vec_id % 50 = 0"), block_queries=8).collect()
    whole = np.floor(np.array(vectors) * 256)
    expected = []
    for q in range(0, 1000, 50):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(1000), -score)) if i != q][:5]
        expected += [(q, r + 1, int(i), int(score[i])) for r, i in enumerate(order)]
    assert sorted(map(tuple, got)) == expected
    assert nearest(df.limit(0), df.limit(0)).count() == 0
    few = df.where("vec_id in (0, 1, 2)")
    assert nearest(few, few.where("vec_id = 0")).count() == 2


def test_url_verdicts_equal_a_scan_of_the_rules(spark):
    rules = [("com", "/", "allow"), ("bad.com", "/en/", "block"), ("www.bad.com", "/en/", "allow"), ("net", "/a", "block"), ("", "", "block"), (None, "/", "block"), ("com", "/", "block")]
    hosts = ["x.com", "bad.com", "www.bad.com", "WWW.Bad.com", "notbad.com", "a.b.net", "net", "org", ""]
    urls = [f"https://{h}{p}" for h in hosts for p in ("", "/", "/en/1?q=/en/", "/en", "/ab#x", "?a/en/")] + [None, "", "no scheme.com/", "://bad.com/en/ü", "http://x.com/a://b"]
    df = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls * 2)], "page_id int, url string, key string")
    got = {r.page_id: r for r in verdicts(df, spark.createDataFrame(rules, "host string, path string, verdict string"), blocks=4).collect()}
    assert len(got) == len(urls) * 2
    known = {(h, p): max(v for a, b, v in rules if (a, b) == (h, p)) for h, p, _ in rules if h is not None}
    for i, url in enumerate(urls * 2):
        host = path = ""
        if url and "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
            host = host.lower()
        fit = [(len(h + p), h + p, v) for (h, p), v in known.items() if (host == h or (h and host.endswith("." + h))) and path.startswith(p)]
        best = max(fit, default=(0, None, "allow"))
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, *best[1:]), url
        assert got[i].key == "mine"


def test_quotes_are_linked_and_removed(spark):
    rows = [
        (1, 0, "Hello there\nHow are you?"),
        (1, 1, "> How  are YOU?\nFine."),
        (1, 2, "I say:\n> Fine.\n> > How are you?\nGood"),
        (1, 3, "> never written\nWhat?"),
        (1, 4, ">> Fine.\nOnly the inner quote is known"),
        (2, 1, "> Hello there\nAnother conversation"),
        (2, None, "> Another conversation\nNo place"),
        (None, 1, None),
        (3, 0, "Same"), (3, 0, "Same"), (3, 1, "> Same\nTwice"),
    ]
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "conv_id int, turn int, text string, depth int")
    got = {(r.conv_id, r.turn, r.text): (r.reply_to, r.thread, r.depth) for r in conversations(df).collect()}
    assert got == {
        (1, 0, "Hello there\nHow are you?"): (None, 0, 0), (1, 1, "Fine."): (0, 0, 1), (1, 2, "I say:\nGood"): (1, 0, 2),
        (1, 3, "What?"): (None, 3, 0), (1, 4, "Only the inner quote is known"): (1, 0, 2), (2, 1, "Another conversation"): (None, 1, 0),
        (2, None, "No place"): (None, None, 0), (None, 1, None): (None, 1, 0), (3, 0, "Same"): (None, 0, 0), (3, 1, "Twice"): (0, 0, 1),
    }
    assert conversations(df).count() == len(rows)
    assert conversations(df.limit(0)).count() == 0


def test_shared_greetings_do_not_decide_what_was_answered(spark):
    # Messages made up for this test.
    rows = [(1, "Hi\nfirst\nBest,\nBob"), (2, "Hi\nsecond\nBye"), (3, "Hi\nnew text\nBest,\nBob"), (4, "Hi\nother\nBest,\nBob"),
            (5, "> Hi\n> new text\n> Best,\n> Bob\nYes"), (6, "> Hi\n> first\n> Bob\nShortened")]
    df = spark.createDataFrame([(1, *r) for r in rows], "conv_id int, turn int, text string")
    assert {r.turn: r.reply_to for r in conversations(df).collect()} == {1: None, 2: None, 3: None, 4: None, 5: 3, 6: 1}


def test_long_chain_of_replies(spark):
    rng = random.Random(1)
    said = [f"message {i} {rng.random()}" for i in range(40)]
    df = spark.createDataFrame([(1, i, f"> {said[i - 1]}\n{s}" if i else s) for i, s in enumerate(said)], "conv_id int, turn int, text string")
    assert sorted((r.turn, r.depth, r.thread) for r in conversations(df).collect()) == [(i, i, 0) for i in range(40)]
