"""The document pipeline on small tables; all texts and labels are made up for the test."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id int, text string, source string, n_chars long, score string, size int, n_deleted_lines string, `a.b` int"


def prose(rng, n=60):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(n)) + "."


def documents(spark, rows):
    """Documents that also have columns named like those of the operators."""
    return spark.createDataFrame([(i, t, s, None if t is None else len(t), "mine", 7, "own", n) for n, (i, t, s) in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables with good prose, shouting advertisements, copies, a benchmark passage and odd rows."""
    root = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(12)
    rows = [(i, prose(rng) if i % 3 else "BUY NOW!!! $$$ " * 40 + str(rng.random()), "ab"[i % 2]) for i in range(600)]
    labels = [(i, int(i % 3 > 0)) for i, *_ in rows]
    item = prose(rng, 20)
    shared = prose(rng, 50)
    rows += [(1000, prose(rng) + " " + item + " " + prose(rng), "a"), (1001, shared + "\n" + prose(rng), "a"), (1002, prose(rng) + "\n" + shared, None),
             (1003, rows[1][1], "b"), (1004, None, "a"), (1005, "", None), (None, prose(rng), None)]
    documents(spark, rows).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id int, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id int, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, item, shared


def test_whole_pipeline(spark, folder):
    root, item, shared = folder
    out = pipeline.run(spark, root)
    assert out.columns == [*pipeline.read_table(spark, root, "documents").columns, "copy"]
    rows = out.collect()
    assert not any("BUY NOW" in (r.text or "") or item in (r.text or "") for r in rows)
    assert {r.doc_id for r in rows if shared in (r.text or "")} <= {1001}
    assert 1003 not in {r.doc_id for r in rows}
    assert {(r.score, r.size, r.n_deleted_lines) for r in rows} == {("mine", 7, "own")}
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)


def test_every_stage_takes_odd_rows_and_empty_tables(spark, folder):
    rng = random.Random(3)
    text = prose(rng)
    docs = documents(spark, [(1, text, "a"), (1, text, "a"), (None, None, None), (None, text + "x", "a"), (2, "", None), (3, "long " * 20_000, "b")])
    for name, stage in pipeline.STAGES:
        for rows in (docs, docs.limit(0)):
            left = stage(spark, rows, folder[0])
            assert left.columns[: len(docs.columns)] == docs.columns, name
            assert {r.score for r in left.collect()} <= {"mine"}, name
        assert left.count() == 0, name


def test_one_document_of_each_group_stays(spark, folder):
    rng = random.Random(4)
    a, b, c = (prose(rng) for _ in range(3))
    rows = [(5, a, "s"), (3, a, "s"), (3, b, "s"), (4, b, "s"), (2, b, "s"), (None, a, "s"), (None, c, "s"), (7, None, "s"), (6, "", "s"), (2, b, "s")]
    left = pipeline.drop_near_duplicates(spark, documents(spark, rows), folder[0]).collect()
    assert sorted((repr(r.doc_id), r.text) for r in left) == sorted([("3", a), ("2", b), ("None", c), ("6", "")])


def test_clean_documents_stay(spark, folder):
    rng = random.Random(5)
    docs = documents(spark, [(i, prose(rng), "s") for i in range(50)])
    for name, stage in pipeline.STAGES[:-1]:
        assert sorted(stage(spark, docs, folder[0]).collect()) == sorted(docs.collect()), name
