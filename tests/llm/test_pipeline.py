"""The stages from raw documents to packed sequences, on small made-up rows with odd names, nulls and repeats."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, kept_id int, cut_id int, kept_text string, toxicity string, hash int, _kept_id int, `a.b` int, n_chars int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, 1, 2, "k", "as it was", 3, 4, 5, len(t or "")) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def words():
    pick = random.Random(8)
    return lambda n: [f"w{pick.randrange(5000)}" for _ in range(n)]


def ids_and_texts(found):
    rows = found.collect()
    assert all(r["toxicity"] == "as it was" and r["a.b"] == 5 and r["n_chars"] == len(r["text"] or "") for r in rows)
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=str)


def test_copies_and_near_copies(spark, words):
    long = words(100)
    near, other = " ".join([*long[:-1], "new"]), " ".join(words(60))
    long = " ".join(long)
    rows = [(3, long), (5, long), (7, other), (7, near), (8, None), (9, " "), (None, near + " more")]
    copies = pipeline.drop_copies(spark, table(spark, [*rows, (10, "")]), "")
    # A single space isn't the empty text, which the null one is.
    assert ids_and_texts(copies) == sorted([r for r in rows if r[0] != 5], key=str)
    kept = pipeline.drop_near_copies(spark, table(spark, rows), "")
    assert ids_and_texts(kept) == sorted([(3, long), (7, other), (8, None), (9, " ")], key=str)


def test_repeated_passages(spark, words):
    passage, first, second = words(30), words(10), words(10)
    rows = [(1, " ".join(first + passage)), (2, " ".join(passage + second)), (2, "short"), (3, None), (4, "")]
    cut = pipeline.drop_repeated_passages(spark, table(spark, rows), "")
    assert ids_and_texts(cut) == sorted([rows[0], (2, " ".join(second)), *rows[2:]], key=str)


def test_toxic_documents(spark, tmp_path):
    # The insults are made up for the test.
    rows = [(k, ("you vile rotten fool " if k % 2 else "the calm river runs ") * 5 + str(k)) for k in range(200)] + [(None, None), (500, "")]
    spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = ids_and_texts(pipeline.drop_toxic(spark, table(spark, rows), str(tmp_path)))
    assert [r for r in kept if r[0] is not None and r[0] < 200] == sorted([r for r in rows[:200] if r[0] % 2 == 0], key=str)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = table(spark, [])
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
