"""Small golden cases for the operators, built row by row in the tests."""

from __future__ import annotations

import math
import random
import os

import pytest
from pyspark.sql import functions as F

from wordloom.functions.text import line_terms, path_doc_name, path_label, split_hash
from wordloom.operators import metrics as M
from wordloom.operators import naive_bayes as nb
from wordloom.operators import words as W
from wordloom.operators.documents import assign_split, top_k_per_group
from wordloom.plans import classification
from wordloom.sources.corpus import documents_with_terms, read_corpus_files
from wordloom.sources.sinks import load_model, save_model, write_counts
from wordloom.sources.stored import parse_model_lines, parse_prediction_lines
from wordloom.sources.text_files import read_lines


def test_word_count_keeps_empty_words(spark):
    lines = spark.createDataFrame([("a b a",), (" a  b ",), ("",), ("   ",), ("A a, a\tb",)], "line string")
    got = {r.word: r.n for r in W.word_count(lines).collect()}
    assert got == {"": 2, "A": 1, "a": 3, "a\tb": 1, "a,": 1, "b": 2}


def test_labels_from_paths(spark):
    df = spark.createDataFrame([("/111/222",), ("/corpus/UK/",), ("file.txt",)], "path string")
    got = [(r[0], r[1]) for r in df.select(path_label("path"), path_doc_name("path")).collect()]
    assert got == [("111", "222"), ("corpus", "UK"), (None, "file.txt")]


def test_split_hash_values(spark):
    df = spark.createDataFrame([(str(i),) for i in range(6)], "doc_id string")
    got = [r.h for r in df.select(split_hash("doc_id", 42).alias("h")).collect()]
    assert got == [2836948935, 1494077868, 2010484695, 1061633326, 2667536447, 1005098948]
    sides = [r.split for r in assign_split(df).orderBy("doc_id").collect()]
    assert sides == ["test", "train", "train", "train", "test", "train"]


def test_line_terms_accept_every_line_end(spark):
    df = spark.createDataFrame(
        [("x\r\ny\r\n",), ("x\ny\n",), ("x\ry",), ("x\r\n\r\ny\r\n",), ("",), (None,)], "t string"
    )
    got = [r[0] for r in df.select(line_terms("t")).collect()]
    assert got == [["x", "y"], ["x", "y"], ["x", "y"], ["x", "", "y"], [], []]


# The training documents of a textbook example, one term per line.
BOOK = [
    (1, "C", "train", "chinese beijing chinese"),
    (2, "C", "train", "chinese chinese shanghai"),
    (3, "C", "train", "chinese macao"),
    (4, "J", "train", "tokyo japan chinese"),
    (5, "C", "test", "chinese chinese chinese tokyo japan"),
    (6, "C", "test", "beijing macao"),
    (7, "J", "test", "tokyo japan"),
    (8, "C", "test", "unseen"),
]
BOOK_SCORES = {
    ("document", "plus_one"): {5: (-5.898527, -3.413620), 6: (-2.484907, -5.780744), 7: (-4.682131, -2.197225), 8: (-2.484907, -3.583519)},
    ("document", "laplace"): {5: (-8.553332, -8.906681), 6: (-3.871201, -5.780744), 7: (-5.257495, -4.394449), 8: (-2.772589, -3.583519)},
    ("occurrence", "plus_one"): {5: (-5.946519, -3.413620), 6: (-3.060271, -6.182085), 7: (-5.083473, -2.197225), 8: (-2.685577, -3.784190)},
    ("occurrence", "laplace"): {5: (-8.107690, -8.906681), 6: (-4.179502, -5.780744), 7: (-5.565797, -4.394449), 8: (-2.926739, -3.583519)},
}


@pytest.fixture()
def book(spark):
    rows = [(i, c, s, "\r\n".join(t.split(" ")) + "\r\n") for i, c, s, t in BOOK]
    df = spark.createDataFrame(rows, "doc_id long, label string, split string, text string")
    return df.withColumn("terms", line_terms("text"))


@pytest.mark.parametrize("weighting, smoothing", sorted(BOOK_SCORES))
def test_textbook_scores(spark, book, weighting, smoothing):
    model = nb.fit(book.where("split = 'train'"), weighting=weighting, smoothing=smoothing)
    scores = nb.score_documents(model, book.where("split = 'test'"))
    got = {(r.doc_id, r.candidate): r.score for r in scores.collect()}
    for doc, (c, j) in BOOK_SCORES[(weighting, smoothing)].items():
        assert got[(doc, "C")] == pytest.approx(c, abs=1e-6)
        assert got[(doc, "J")] == pytest.approx(j, abs=1e-6)


def test_textbook_model_and_metrics(spark, book):
    model = nb.fit(book.where("split = 'train'"))
    priors = {r.label: r.prior for r in nb.class_priors(model.class_counts).collect()}
    assert priors == {"C": 0.75, "J": 0.25}
    like = {(r.label, r.term): r.likelihood for r in nb.term_likelihoods(model).collect()}
    assert like[("C", "chinese")] == pytest.approx(4 / 6)
    assert like[("J", "tokyo")] == pytest.approx(2 / 3)
    assert [tuple(r) for r in nb.corpus_totals(model.term_counts).collect()] == [(9, 7, 6)]
    preds = nb.predict(model, book.where("split = 'test'"))
    assert {r.doc_id: r.predicted for r in preds.collect()} == {5: "J", 6: "C", 7: "J", 8: "C"}
    m = M.evaluate(preds, positive="C").collect()[0]
    assert (m.tp, m.fp, m.fn, m.tn) == (2, 0, 1, 1)
    assert (m.precision, m.recall) == (1.0, pytest.approx(2 / 3))
    assert m.f1 == pytest.approx(0.8)


def test_edge_cases_of_scoring(spark, book):
    model = nb.fit(book.where("split = 'train'"))
    empty = spark.createDataFrame([(9, "C", "")], "doc_id long, label string, text string")
    scores = nb.score_documents(model, empty.withColumn("terms", line_terms("text")))
    got = {r.candidate: r.score for r in scores.collect()}
    assert got == {"C": pytest.approx(math.log(0.75)), "J": pytest.approx(math.log(0.25))}
    # A class trained on one empty document pays the unseen likelihood for every term.
    extra = spark.createDataFrame([(10, "E", "train", "")], "doc_id long, label string, split string, text string")
    with_e = book.unionByName(extra.withColumn("terms", line_terms("text")))
    model_e = nb.fit(with_e.where("split = 'train'"))
    s7 = {r.candidate: r.score for r in nb.score_documents(model_e, book.where("doc_id = 7")).collect()}
    assert s7["E"] == pytest.approx(math.log(1 / 5) + 2 * math.log(1 / 9))
    assert nb.predict(model_e, book.where("doc_id = 7")).collect()[0].predicted == "J"


def test_ties_go_to_the_smallest_label(spark):
    rows = [(1, "b", "x\r\n"), (2, "a", "x\r\n"), (3, None, "x\r\n")]
    df = spark.createDataFrame(rows, "doc_id long, label string, text string").withColumn("terms", line_terms("text"))
    model = nb.fit(df.where("doc_id < 3"))
    assert nb.predict(model, df.where("doc_id = 3")).collect()[0].predicted == "a"


@pytest.mark.parametrize("count, smaller", [(5_000_001, "b"), (5_000_000, "a")])
def test_close_priors_are_told_apart(spark, count, smaller):
    classes = spark.createDataFrame([("a", 5_000_000), ("b", count)], "label string, n_docs long")
    terms = spark.createDataFrame([("a", "x", 3), ("b", "x", 3)], "label string, term string, n long")
    docs = spark.createDataFrame([(1, None, []), (2, None, ["x", "y"])], "doc_id long, label string, terms array<string>")
    found = nb.predict(nb.NaiveBayesModel(classes, terms), docs).collect()
    assert {r.doc_id: r.predicted for r in found} == {1: smaller, 2: smaller}


@pytest.mark.parametrize("smoothing", nb.SMOOTHINGS)
@pytest.mark.parametrize("keys", [[], ["model"]])
def test_predictions_equal_the_best_of_all_classes(spark, smoothing, keys):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        label = f"c{min(int(rng.expovariate(0.08)), 60):02d}"
        words = [f"w{int(rng.expovariate(0.02))}" for _ in range(rng.choice([0, 0, 1, 2, 5, 40]))]
        rows.append((i, i % 2, label, words))
    docs = spark.createDataFrame(rows, "doc_id long, model long, label string, terms array<string>")
    # Terms that no class knows leave the choice to prior and length.
    strange = [(1000 + i, i % 2, None, ["never seen"] * (i // 2)) for i in range(80)]
    asked = docs.unionByName(spark.createDataFrame(strange, docs.schema))
    model = nb.fit(docs, smoothing=smoothing, keys=keys)
    full = nb.best_class(nb.score_documents(model, asked), keys).collect()
    got = nb.predict(model, asked).collect()
    assert {(r.doc_id, r.predicted, round(r.score, 6)) for r in got} == {(r.doc_id, r.predicted, round(r.score, 6)) for r in full}
    assert len(got) == 680


def test_scores_do_not_depend_on_the_size_of_blocks(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(i % 90, f"c{i % 7}", [f"w{int(rng.expovariate(0.05))}" for _ in range(rng.choice([0, 3, 30]))]) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, label string, terms array<string>")
    model = nb.fit(docs)

    def found():
        every = {(r.doc_id, r.label, r.candidate): r.score for r in nb.score_documents(model, docs).collect()}
        best = {(r.doc_id, r.label): (r.predicted, r.score) for r in nb.predict(model, docs).collect()}
        return every, best

    whole = found()
    # Some ids come twice, under two labels.
    assert len(whole[0]) == 700 and len(whole[1]) == 100
    monkeypatch.setattr(nb, "BLOCK_WORK", 100)
    monkeypatch.setattr(nb, "CHUNK_WORK", 20)
    assert found() == whole


def test_undefined_metrics_are_null(spark):
    preds = spark.createDataFrame([("a", "b"), ("b", "b")], "label string, predicted string")
    m = M.evaluate(preds).collect()[0]
    assert (m.positive, m.precision, m.recall, m.f1) == ("a", None, 0.0, None)
    assert M.evaluate(preds.where("false")).count() == 0
    other = spark.createDataFrame([("a", "a"), ("b", "c")], "label string, predicted string")
    m = M.confusion_counts(other).collect()[0]
    assert (m.tp, m.fp, m.fn, m.tn) == (1, 0, 0, 1)


def test_top_k_per_group_ranks_exactly(spark):
    rows = [("big", f"t{i:03d}", i % 7) for i in range(300)] + [("small", "z", 1)]
    df = spark.createDataFrame(rows, "label string, term string, n long")
    top = top_k_per_group(df, ["label"], [F.col("n").desc(), F.col("term")], 5).collect()
    got = sorted((r.label, r["rank"], r.term) for r in top)
    expected_big = sorted([r for r in rows if r[0] == "big"], key=lambda r: (-r[2], r[1]))[:5]
    assert got == sorted([("big", i + 1, r[1]) for i, r in enumerate(expected_big)] + [("small", 1, "z")])


def test_stored_model_lines_parse_and_quarantine(spark):
    # Made-up stored model lines, including malformed ones.
    rows = [
        ("m", "class_counts.tsv", 1, "A\t3"), ("m", "class_counts.tsv", 2, "B\tx"),
        ("m", "term_counts.tsv", 1, "A\tt\t2\r"), ("m", "term_counts.tsv", 2, ""),
        ("m", "term_counts.tsv", 3, "A\tt\t5"), ("m", "term_counts.tsv", 4, "A\tu\tv\t1"),
        ("m", "term_counts.tsv", 5, "A\tw"),
    ]
    parsed = parse_model_lines(spark.createDataFrame(rows, "model string, file string, line_no long, line string"))
    assert [tuple(r) for r in parsed.class_counts.collect()] == [("m", "A", 3)]
    assert [tuple(r) for r in parsed.term_counts.collect()] == [("m", "A", "t", 5)]
    reasons = sorted(r.reason for r in parsed.rejects.collect())
    assert reasons == ["bad count", "blank line", "extra field", "missing field"]


def test_prediction_lines_keep_first_copy(spark):
    rows = [("r", 1, "A\tf1\tA"), ("r", 2, "A\tf1\tB"), ("r", 3, "B\tf2\t\r"), ("r", 4, "B\tf3")]
    parsed = parse_prediction_lines(spark.createDataFrame(rows, "run string, line_no long, line string"))
    got = sorted(tuple(r) for r in parsed.predictions.collect())
    assert got == [("r", "A", "f1", "A", 1), ("r", "B", "f2", "", 3)]
    assert [r.reason for r in parsed.rejects.collect()] == ["missing field"]


def test_model_round_trips_and_tsv_refuses_tabs(spark, book, out_dir):
    model = nb.fit(book.where("split = 'train'"))
    save_model(model, f"{out_dir}/parquet")
    back = load_model(spark, f"{out_dir}/parquet")
    assert sorted(map(tuple, back.term_counts.collect())) == sorted(map(tuple, model.term_counts.collect()))
    save_model(model, f"{out_dir}/tsv", "tsv")
    back = load_model(spark, f"{out_dir}/tsv", "tsv")
    assert sorted(map(tuple, back.term_counts.collect())) == sorted(map(tuple, model.term_counts.collect()))
    tabbed = spark.createDataFrame([("a\tb", 1)], "word string, n long")
    with pytest.raises(Exception):
        write_counts(tabbed, f"{out_dir}/counts", "tsv")
    with pytest.raises(Exception):
        save_model(model, f"{out_dir}/parquet")


def test_corpus_folders_match_table_form(spark, out_dir):
    root = f"{out_dir}/corpus/region"
    files = {"UK/1.txt": b"x\r\ny\r\n", "UK/empty.txt": b"", "B c+d%/2.txt": b"\xef\xbb\xbfa\r\n\xe9\r\n"}
    for rel, body in files.items():
        os.makedirs(os.path.dirname(f"{root}/{rel}"), exist_ok=True)
        with open(f"{root}/{rel}", "wb") as fh:
            fh.write(body)
    docs = documents_with_terms(read_corpus_files(spark, root), facet=None)
    got = {r.doc_id: r.terms for r in docs.collect()}
    assert got == {"UK/1.txt": ["x", "y"], "UK/empty.txt": [], "B c+d%/2.txt": ["a", "�"]}
    lines = sorted((os.path.basename(r.path), r.line) for r in read_lines(spark, root).collect())
    # The line reader drops a leading byte-order mark, like the whole-file decoder.
    assert ("1.txt", "x") in lines and ("2.txt", "a") in lines


# Code points with the Unicode White_Space property.
WHITE_SPACE = (
    [chr(c) for c in range(0x09, 0x0E)]
    + ["\u0020", "\u0085", "\u00a0", "\u1680"]
    + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)


def _normalized_words(line: str) -> list[str]:
    import re
    import unicodedata

    text = unicodedata.normalize("NFC", line)
    pieces = re.split("[" + "".join(WHITE_SPACE) + "]+", text)
    out = []
    for p in pieces:
        i, j = 0, len(p)
        while i < j and unicodedata.category(p[i]).startswith("P"):
            i += 1
        while j > i and unicodedata.category(p[j - 1]).startswith("P"):
            j -= 1
        w = p[i:j].lower()
        if w:
            out.append(w)
    return out


def test_normalized_word_count_matches_definition(spark, sf001):
    import pandas as pd
    from collections import Counter

    lines = pd.read_parquet(f"{sf001}/text_lines.parquet")["line"]
    expected = Counter(w for line in lines for w in _normalized_words(line))
    got = {r.word: r.n for r in W.normalized_word_count(spark.read.parquet(f"{sf001}/text_lines.parquet")).collect()}
    assert got == dict(expected)


def test_normalized_word_count_odd_lines(spark):
    # Made-up lines: decomposed accents, odd spacing and punctuation.
    rows = [("Café, café!",), (" CAFÉ x-ray  it's",), ("...",)]
    got = {r.word: r.n for r in W.normalized_word_count(spark.createDataFrame(rows, "line string")).collect()}
    assert got == {"café": 3, "x-ray": 1, "it's": 1}


def test_documents_that_several_models_score_move_once(spark):
    rng = random.Random(8)
    rows = [(i, f"c{i % 5}", [f"w{int(rng.expovariate(0.1))}" for _ in range(rng.choice([0, 4, 25]))]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, label string, terms array<string>")
    model = nb.fit_subsets(docs, "third", {k: F.col("doc_id") % 3 != k for k in range(3)})
    for k in range(3):
        own = nb.fit(docs.where(F.col("doc_id") % 3 != k))
        for name in ("class_counts", "term_counts"):
            found = getattr(model, name).where(F.col("third") == k).drop("third")
            assert sorted(map(tuple, found.collect())) == sorted(map(tuple, getattr(own, name).collect()))

    each = docs.withColumn("third", F.explode(F.sequence(F.lit(0), F.lit(2)))).where("doc_id % 4 != third")
    lists = docs.withColumn("models", F.expr("transform(filter(sequence(0, 2), k -> doc_id % 4 != k), k -> named_struct('third', k))"))
    found = nb.predict(model, lists, models_col="models")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, nb.predict(model, each).collect()))
    assert found.count() == each.count() == 135


def test_experiments_with_many_models_do_not_copy_documents(spark, out_dir, monkeypatch):
    rows = [(f"/corpora/x/region/C{i % 3}/{i}.txt", i, f"a{i % 5}\nb{i % 3}\n".encode()) for i in range(40)]
    spark.createDataFrame(rows, "path string, length long, content binary").withColumn("modified", F.current_timestamp()).write.parquet(f"{out_dir}/corpus_files.parquet")
    scored, predict = [], nb.predict

    def counted(model, docs, **options):
        scored.append(docs.count())
        return predict(model, docs, **options)

    monkeypatch.setattr(nb, "predict", counted)
    for job in (classification.split_seed_stability, classification.mode_comparison, classification.cross_validation_accuracy, classification.learning_curve):
        job(spark, out_dir)
    assert len(scored) == 5 and max(scored) <= 40
